"""DataFrame transformations. `spendtrace.plans` applies them to the raw tables."""
