-- Calls that showed a number.
FROM phone_calls WHERE caller <> '' AND caller <> 'anonymous'
