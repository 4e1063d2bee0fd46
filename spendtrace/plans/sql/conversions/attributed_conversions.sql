-- Every conversion with its visitor's last touch.
SELECT won.*, last_touch FROM {{conversions}} won LEFT JOIN {{visitor_last_touch}} USING (client_id)
