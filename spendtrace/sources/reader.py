"""Batch and streaming readers that load the raw tables with their declared schemas."""

from __future__ import annotations

from collections.abc import Callable, Collection
from datetime import date
from functools import cache, partial, reduce
from operator import or_

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from spendtrace.sources.dating import ROW_DATE_EXPRESSIONS, build_month_predicate
from spendtrace.sources.files import SharedPath, get_first_input_file
from spendtrace.sources.schemas import FEEDS, NUMERIC_ID_COLUMNS, SCHEMAS


class SourceError(Exception):
    """Raised when a raw table or one of its declared columns is missing."""


class Sources:
    """Lazily loaded raw tables and feeds, accessed by name, as in `sources["invoices"]`."""

    def __init__(self, open_table: Callable[[str], DataFrame]):
        self._open_table = cache(open_table)

    @classmethod
    def from_parquet(cls, spark: SparkSession, data_dir: str) -> Sources:
        """Read tables from `<data_dir>/<table>.parquet`, each a single file or a directory."""
        return cls(partial(read_table, spark, data_dir))

    @classmethod
    def from_load(cls, spark: SparkSession, load_dir: str) -> Sources:
        """Read an incremental load like `from_parquet`, treating missing tables as empty since a load may omit some."""
        if not SharedPath(spark, load_dir).exists():
            raise SourceError(f"there is no load at {load_dir}")

        def read_table_or_empty(table: str) -> DataFrame:
            if SharedPath(spark, f"{load_dir}/{table}.parquet").exists():
                return read_table(spark, load_dir, table)
            return _cast_ids_to_string(
                table, spark.read.schema(SCHEMAS[table]).parquet().limit(0)
            )

        return cls(read_table_or_empty)

    @classmethod
    def from_catalog(cls, spark: SparkSession, prefix: str = "") -> Sources:
        """Read tables or views named `<prefix><table>` from the Spark catalog, in any storage format."""
        return cls(partial(_read_catalog, spark, prefix))

    def __getitem__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self._open_table(name)
        for table, feeds in FEEDS.items():
            if name in feeds:
                return self._open_table(table).filter(col("feed") == name)
        raise SourceError(f"there is no source named {name}")

    def before(self, cutoff_date: date) -> Sources:
        """Filter event tables to rows dated before the cutoff. Rows without a parseable date are excluded."""
        return self._keeping(lambda table: ROW_DATE_EXPRESSIONS[table]() < cutoff_date)

    def since(self, cutoff_date: date) -> Sources:
        """Return the complement of `before`: event rows dated on or after the cutoff, or without a parseable date."""

        def filter_since_cutoff(table: str) -> DataFrame:
            is_before_cutoff = (
                ROW_DATE_EXPRESSIONS[table]() < cutoff_date
                if table in ROW_DATE_EXPRESSIONS
                else lit(True)
            )
            return self[table].filter(~is_before_cutoff.eqNullSafe(True))

        return Sources(filter_since_cutoff)

    def during(self, *months: date) -> Sources:
        """Filter event tables to the given months. This is sufficient for costs, but conversions need full history."""
        return self._keeping(
            lambda table: reduce(
                or_,
                (build_month_predicate(table, month) for month in months),
                lit(False),
            )
        )

    def but(self, **overrides: DataFrame) -> Sources:
        """Return a copy of these sources with the given tables replaced."""
        return Sources(
            lambda table: overrides[table] if table in overrides else self[table]
        )

    def _keeping(self, build_predicate: Callable) -> Sources:
        return Sources(
            lambda table: (
                self[table].filter(build_predicate(table))
                if table in ROW_DATE_EXPRESSIONS
                else self[table]
            )
        )


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a raw table and cast its numeric IDs to strings, as the operators expect."""
    return _cast_ids_to_string(table, read_parquet(spark, data_dir, table))


def read_parquet(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a raw table with its declared schema, without casting IDs.

    Spark fills declared columns that are missing from the files with nulls, which would silently produce an
    empty report, so the stored columns are validated first.
    """
    path = f"{data_dir}/{table}.parquet"
    try:
        df = spark.read.schema(SCHEMAS[table]).parquet(path)
    except AnalysisException as error:
        raise SourceError(
            f"cannot open table {table} at {path}: {error.getCondition()}"
        ) from error
    sample_file = get_first_input_file(df)
    if sample_file and not sample_file.parquet_columns().issuperset(
        SCHEMAS[table].names
    ):
        # Partition columns are stored in directory names rather than in the data files.
        _require_columns(table, spark.read.parquet(path).columns)
    return _select_declared_columns(table, df)


def stream_parquet(
    spark: SparkSession, data_dir: str, table: str, batch_bytes: int
) -> DataFrame:
    """Stream a table's existing and new files in micro-batches of about `batch_bytes`."""
    read_parquet(spark, data_dir, table)
    # Raise maxFileAge: by default the file source ignores files over a week older than the newest one.
    reader = spark.readStream.schema(SCHEMAS[table]).options(
        maxBytesPerTrigger=batch_bytes, maxFileAge="36500d"
    )
    # The file source also rejects a single-file path unless it is written as a glob pattern.
    path = f"{data_dir}/{table}.parquet"
    df = reader.parquet(
        f"{data_dir}/{{{table}.parquet}}" if SharedPath(spark, path).is_file() else path
    )
    return _cast_ids_to_string(table, _select_declared_columns(table, df))


def _read_catalog(spark: SparkSession, prefix: str, table: str) -> DataFrame:
    try:
        df = spark.table(f"{prefix}{table}")
    except AnalysisException as error:
        raise SourceError(
            f"cannot open table {prefix}{table}: {error.getCondition()}"
        ) from error
    _require_columns(table, df.columns)
    typed_df = df.select(
        *(col(field.name).cast(field.dataType) for field in SCHEMAS[table])
    )
    return _cast_ids_to_string(table, typed_df)


def _require_columns(table: str, actual_columns: Collection[str]) -> None:
    lowercase_columns = {name.lower() for name in actual_columns}
    missing_columns = [
        name for name in SCHEMAS[table].names if name not in lowercase_columns
    ]
    if missing_columns:
        raise SourceError(
            f"table {table} lacks the columns {', '.join(missing_columns)}"
        )


def _select_declared_columns(table: str, df: DataFrame) -> DataFrame:
    declared_columns = SCHEMAS[table].names
    return df if df.columns == declared_columns else df.select(*declared_columns)


def _cast_ids_to_string(table: str, df: DataFrame) -> DataFrame:
    for name in NUMERIC_ID_COLUMNS.get(table, ()):
        df = df.withColumn(name, col(name).cast("string"))
    return df
