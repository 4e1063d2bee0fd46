"""Statistical models. Spark aggregates the data into bounded-size statistics, and only those are passed to NumPy."""
