"""Support for small numerical routines with no built-in Spark function, such as solving a tenant's linear system."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf


def run_kernel(kernel: Callable[..., np.ndarray], *cols: Column | str) -> Column:
    """Apply a NumPy function to each row and return an `array<double>` column.

    Each row's array columns hold the statistics of one group. A pandas UDF transfers rows in Arrow batches,
    whereas `applyInPandas` would add milliseconds of overhead per group.
    """

    def run_batch(*columns: pd.Series) -> pd.Series:
        return pd.Series([kernel(*row) for row in zip(*columns)], dtype=object)

    return pandas_udf(run_batch, "array<double>")(*cols)
