-- The final conversion table of the stream.
FROM {{upload_conversions}}
