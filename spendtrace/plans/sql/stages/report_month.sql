-- The conversions behind the report for June 2022.
FROM {{attributed_conversions}} WHERE month = DATE '2022-06-01'
