-- Lead and buyer emails that are one edit apart. DuckDB's own distance counts bytes, so it only narrows down.
WITH buyer_emails AS (
    SELECT DISTINCT tenant_id, match_key AS buyer_email
    FROM {{identity_keys}}
    WHERE key_type = 'email' AND record_type IN ('contact', 'sale')
),
lead_emails AS (
    SELECT tenant_id, match_key AS lead_email FROM {{identity_keys}} WHERE key_type = 'email' AND record_type = 'form'
    EXCEPT FROM buyer_emails
),
cuts AS (
    SELECT *, unnest(generate_series(0, length(lead_email))) AS kept
    FROM lead_emails JOIN buyer_emails USING (tenant_id)
    WHERE abs(length(lead_email) - length(buyer_email)) <= 1 AND levenshtein(lead_email, buyer_email) <= 4
)
SELECT DISTINCT tenant_id, lead_email, buyer_email,
    CASE
        WHEN lead_email[kept + 1:] = buyer_email[kept + 2:] THEN 'insert'
        WHEN lead_email[kept + 2:] = buyer_email[kept + 1:] THEN 'delete'
        WHEN lead_email[kept + 2:] = buyer_email[kept + 2:] THEN 'replace'
    END AS edit
FROM cuts
WHERE left(lead_email, kept) = left(buyer_email, kept) AND edit IS NOT NULL
