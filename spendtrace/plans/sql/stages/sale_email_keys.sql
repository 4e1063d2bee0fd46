-- Each email field of an uploaded sale, as a key.
SELECT * EXCLUDE (value), 'email' AS key_type,
    if({{normalize_emails}}, nullif(lower(trim(value, ' ')), ''), value) AS match_key
FROM {{sale_fields}}
WHERE field LIKE '%email' AND value <> ''
