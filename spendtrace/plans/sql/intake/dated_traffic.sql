-- Site traffic with its date, which is null when the stamp is unreadable.
SELECT *,
    CASE WHEN regexp_matches(minute_stamp, '^[0-9]{8}') AND minute_stamp NOT LIKE '0000%'
        THEN try_strptime(minute_stamp[:8], '%Y%m%d')::DATE END AS day
FROM site_traffic
