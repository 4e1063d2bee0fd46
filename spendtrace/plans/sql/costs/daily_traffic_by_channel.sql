-- Sessions per tenant, day and channel.
SELECT tenant_id, day AS traffic_date, channel, sum(sessions)::BIGINT AS sessions
FROM {{labelled_traffic}} JOIN registry ON traffic_profile = profile
GROUP BY ALL
