-- The report for June 2022.
SELECT * EXCLUDE (month) FROM {{channel_roi_backfill}} WHERE month = DATE '2022-06-01'
