-- The first number in each phone field of an uploaded sale, as a key.
SELECT * EXCLUDE (value, run), 'phone' AS key_type,
    CASE
        WHEN NOT regexp_matches(run, '^0*[23478]') THEN run
        WHEN {{strict_sale_phones}} AND length(ltrim(run, '0')) <> 9 THEN run
        ELSE '61' || ltrim(run, '0')
    END AS match_key
FROM (
    SELECT *, regexp_extract(regexp_replace(value, '[[:space:]]', '', 'g'), '[0-9]+') AS run
    FROM {{unpivot_sale_phones}}
)
WHERE run <> ''
