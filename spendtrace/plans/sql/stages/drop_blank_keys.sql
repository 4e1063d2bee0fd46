-- Contact phone values that are not empty.
FROM {{unpivot_contact_phones}} WHERE value <> ''
