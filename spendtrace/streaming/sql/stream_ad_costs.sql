-- The final search and social cost table of the stream.
FROM {{search_daily_cost}} UNION ALL FROM {{social_daily_cost}}
