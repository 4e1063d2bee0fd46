-- One row per filled phone column of an uploaded sale.
FROM {{sale_fields}} WHERE field NOT LIKE '%email'
