-- Site traffic with its channel.
SELECT * EXCLUDE (day) FROM {{labelled_traffic}}
