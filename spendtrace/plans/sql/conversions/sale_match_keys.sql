-- Phone and email keys of uploaded sales.
FROM {{sale_phone_keys}} UNION ALL FROM {{sale_email_keys}}
