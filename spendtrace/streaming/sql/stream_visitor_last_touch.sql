-- The final visitor table of the stream.
FROM {{visitor_last_touch}}
