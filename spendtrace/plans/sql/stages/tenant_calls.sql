-- Calls under each registry row that holds their account.
SELECT tenant_id, phone_calls.* FROM phone_calls JOIN registry ON contains(call_accounts, account)
