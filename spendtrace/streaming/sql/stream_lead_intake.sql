-- The final lead table of the stream.
FROM {{localize_leads}}
