-- Every origin of traffic with its channel and sessions.
SELECT source, medium, network, channel, sum(sessions)::BIGINT AS sessions FROM {{labelled_traffic}} GROUP BY ALL
