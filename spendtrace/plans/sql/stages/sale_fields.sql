-- One row per filled phone or email column of an uploaded sale.
SELECT tenant_id, sale_id, client_name, sale_date, revenue, field, value
FROM (UNPIVOT uploaded_sales ON mobile, landline, other_phone, email, other_email INTO NAME field VALUE value)
