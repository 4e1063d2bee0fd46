"""Text preprocessing for language model training: filtering, deduplication, scoring, tokenization and sharding.

Nothing else in the library depends on this subpackage. Its operators share these conventions:

- Null text is treated as an empty string, and text is never truncated.
- Empty input produces an empty DataFrame with the usual schema.
- Operators that add columns preserve all input columns, except those with the same name as an added column.
- Intermediate results are written to `spark.checkpoint.dir`, so jobs can tolerate executor loss.
"""
