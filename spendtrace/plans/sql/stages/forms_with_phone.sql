-- Forms whose phone field holds a digit.
FROM web_forms WHERE regexp_matches(caller, '[0-9]')
