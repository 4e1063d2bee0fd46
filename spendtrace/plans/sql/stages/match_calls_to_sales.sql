-- Callers with an uploaded sale's phone.
FROM {{sale_lead_matches}} WHERE match_kind = 'call_phone'
