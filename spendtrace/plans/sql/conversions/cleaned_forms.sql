-- Every form with its cleaned fields.
SELECT tenant_id, lead_id, caller, form_name, lead_utc,
    if(regexp_full_match(digits, '0*[23478].{8}'), '61' || right(digits, 9), nullif(digits, '')) AS phone,
    if({{normalize_emails}}, nullif(lower(trim(email, ' ')), ''), trim(email, ' ')) AS email,
    if(form_name = 'Podium', 'Podium', 'Form Fill') AS method,
    regexp_replace(client_id, 'GA1\.[0-9]\.', '', 'g') AS client_id
FROM (SELECT *, regexp_replace(caller, '[^0-9]', '', 'g') AS digits FROM web_forms)
