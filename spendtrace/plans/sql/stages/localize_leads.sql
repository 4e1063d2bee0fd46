-- Form and call leads together, with their local time.
FROM {{form_leads}} UNION ALL BY NAME FROM {{call_leads}}
