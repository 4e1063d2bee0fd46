-- The final traffic table of the stream.
FROM {{daily_traffic_by_channel}}
