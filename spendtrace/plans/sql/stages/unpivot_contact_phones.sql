-- One row per filled phone column of a ledger contact.
UNPIVOT contact_phones ON phone_default, phone_direct, phone_mobile, phone_fax INTO NAME field VALUE value
