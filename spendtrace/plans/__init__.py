"""Built-in jobs. Each is a function that takes `(spark, data_dir)` and returns a DataFrame."""
