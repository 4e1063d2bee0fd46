"""Versioned Parquet tables with atomic commits, for jobs that must tolerate interruption at any point.

Spark writes every change to a new directory, called a *layer*. A small numbered manifest then lists the
directories that make up the table. The change is not visible to readers until that manifest exists:

    <table>/layers/<id>/period=2022-06-01/part-....parquet
    <table>/versions/0000000007.json

Files are never overwritten or deleted, so a DataFrame over an earlier version stays valid. Each table
supports one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, to_date
from pyspark.sql.types import StructType

from spendtrace.functions.dates import truncate_to_month
from spendtrace.sources.files import SharedPath

UNDATED_PARTITION = "undated"


class TableLayer(NamedTuple):
    """A data directory and its active month partitions."""

    name: str
    months: Sequence[str]


class TableVersion(NamedTuple):
    """A table snapshot. `batch_id` is the last micro-batch that it includes."""

    number: int = 0
    layers: Sequence[TableLayer] = ()
    batch_id: int = -1


def to_month_partition(date_col: Column | str) -> Column:
    """Return the partition value for a date or timestamp: the first day of its month, or `undated` if null."""
    return coalesce(
        truncate_to_month(to_date(date_col)).cast("string"), lit(UNDATED_PARTITION)
    )


def collect_month_partitions(rows: DataFrame, date_col: Column | str) -> set[str]:
    """Collect a column's distinct month partitions. The result is bounded by the number of calendar months."""
    return {
        month
        for (month,) in rows.select(to_month_partition(date_col)).distinct().collect()
    }


class VersionedTable:
    """A table whose month partitions can be overwritten individually or together.

    Args:
        spark: The Spark session.
        path: The table's directory on shared storage.
        schema: The table schema, as a DDL string.
        dated_by: Optional date or timestamp column used to partition the table by month.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        dated_by: Column | str | None = None,
    ):
        self._spark = spark
        self._path = path
        self._schema = StructType.fromDDL(schema)
        self._dated_by = dated_by
        self._known = TableVersion()

    def version(self) -> TableVersion:
        """Return the latest committed version, found by exponential search instead of a directory listing."""
        version_number, step = self._known.number, 1
        while step:
            if self._version_file(version_number + step).exists():
                version_number = version_number + step
                step = step * 2
            else:
                step //= 2
        if version_number > self._known.number:
            manifest = json.loads(self._version_file(version_number).read_text())
            layers = [
                TableLayer(layer["name"], layer["months"])
                for layer in manifest["layers"]
            ]
            self._known = TableVersion(version_number, layers, manifest["batch_id"])
        return self._known

    def months(self) -> set[str]:
        """Return the month partitions that contain data."""
        return {month for layer in self.version().layers for month in layer.months}

    def read(self, months: Collection[str] | None = None) -> DataFrame:
        """Read the latest version. If `months` is given, only those partitions are scanned."""
        return self._scan(self.version().layers, months)

    def replace(self, rows: DataFrame, months: Collection[str] | None = None) -> None:
        """Overwrite the given month partitions, or the whole table. Input rows outside `months` are ignored."""
        base_version = self.version()
        retained_layers = []
        if months is not None:
            rows = rows.filter(to_month_partition(self._dated_by).isin(*months))
            pruned_layers = (
                layer._replace(months=sorted(set(layer.months) - set(months)))
                for layer in base_version.layers
            )
            retained_layers = [layer for layer in pruned_layers if layer.months]
        self._commit(
            base_version, [*retained_layers, self._write(rows)], base_version.batch_id
        )

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Append a micro-batch idempotently: a replay of the last batch after a restart is not written again."""
        base_version = self.version()
        if batch_id < base_version.batch_id:
            raise ValueError(
                f"{self._path} is already past batch {batch_id}, so it belongs to another checkpoint"
            )
        if batch_id == base_version.batch_id:
            # Streaming state is only updated when the batch is consumed, so write it to a no-op sink.
            rows.write.format("noop").mode("append").save()
        else:
            self._commit(
                base_version, [*base_version.layers, self._write(rows)], batch_id
            )

    def superseded(self) -> list[str]:
        """List layer directories unreferenced by the latest version. They can be deleted once no job is running."""
        layers_dir = SharedPath(self._spark, f"{self._path}/layers")
        unreferenced = set(layers_dir.children() if layers_dir.exists() else ()) - {
            layer.name for layer in self.version().layers
        }
        return [f"{self._path}/layers/{name}" for name in sorted(unreferenced)]

    def _write(self, rows: DataFrame) -> TableLayer:
        layer_name = uuid.uuid4().hex
        layer_dir = f"{self._path}/layers/{layer_name}"
        rows = rows.to(self._schema)
        if self._dated_by is None:
            rows.write.parquet(f"{layer_dir}/period={UNDATED_PARTITION}")
        else:
            with_period_df = rows.withColumn(
                "period", to_month_partition(self._dated_by)
            )
            with_period_df.hint("rebalance", "period").write.partitionBy(
                "period"
            ).parquet(layer_dir)
        entries = SharedPath(self._spark, layer_dir).children()
        return TableLayer(
            layer_name,
            sorted(entry.partition("=")[2] for entry in entries if "=" in entry),
        )

    def _scan(
        self, layers: Sequence[TableLayer], months: Collection[str] | None = None
    ) -> DataFrame:
        partition_paths = [
            f"{self._path}/layers/{layer.name}/period={month}"
            for layer in layers
            for month in layer.months
            if months is None or month in months
        ]
        df = self._spark.read.schema(self._schema).parquet(*partition_paths)
        # limit(0) lets the optimiser prune plan branches that depend on an empty table.
        return df if partition_paths else df.limit(0)

    def _commit(
        self, base_version: TableVersion, layers: Sequence[TableLayer], batch_id: int
    ) -> None:
        manifest = {
            "layers": [layer._asdict() for layer in layers],
            "batch_id": batch_id,
        }
        self._version_file(base_version.number + 1).publish_text(json.dumps(manifest))

    def _version_file(self, version_number: int) -> SharedPath:
        return SharedPath(
            self._spark, f"{self._path}/versions/{version_number:010}.json"
        )
