"""Incrementally update stored tables from new loads. Every function is safe to interrupt and rerun."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, struct, when

from spendtrace.operators.feeds import aggregate_feed_days, merge_feed_days
from spendtrace.operators.report import REPORT_KEY
from spendtrace.sources.scratch import materialize
from spendtrace.sources.tables import (
    VersionedTable,
    to_month_partition,
    collect_month_partitions,
)

RESTATEMENT_COLUMNS = ("revenue", "conversions", "cost")


class Restatement:
    """A changeset that replaces `old` rows with `new` rows in a table partitioned by `month`.

    Neither input may contain duplicates. `changes` holds the deleted rows (only in `old`) with a `sign` of -1 and
    the inserted rows (only in `new`) with a `sign` of 1. `months` holds the affected partition values.
    """

    def __init__(self, table: VersionedTable, old: DataFrame, new: DataFrame):
        signed_rows = old.withColumn("sign", lit(-1)).union(
            new.select(*old.columns, lit(1))
        )
        net_changes = signed_rows.groupBy(*old.columns).agg(F.sum("sign").alias("sign"))
        self.changes = materialize(net_changes.filter("sign <> 0"), "restatement")
        self.months = collect_month_partitions(self.changes, "month")
        self._table = table

    def commit(self) -> None:
        """Overwrite the affected month partitions in a single commit."""
        if months := self.months:
            deleted, inserted = (
                self.changes.filter(col("sign") == sign).drop("sign")
                for sign in (-1, 1)
            )
            is_deleted = struct(*deleted.columns) == col("gone")
            retained = self._table.read(months).join(
                deleted.select(struct("*").alias("gone")), is_deleted, "left_anti"
            )
            self._table.replace(retained.union(inserted), months)


def backfill(
    table: VersionedTable,
    report: DataFrame,
    redo: Collection[date] = (),
    months_per_commit: int = 6,
) -> None:
    """Publish the months of a full-history report that are missing from the table, oldest first.

    Months that are already published are skipped unless they are in `redo`. Every month depends on the full
    history, so the report is computed once and only its small result is split into batches.
    """
    redo_months = {month.replace(day=1).isoformat() for month in redo}
    skipped_months = table.months() - redo_months
    pending = materialize(
        report.filter(~to_month_partition("month").isin(*skipped_months)), "report"
    )
    for months in batched(
        sorted(collect_month_partitions(pending, "month") | redo_months),
        months_per_commit,
    ):
        table.replace(pending, months)


def refresh(table: VersionedTable, report: DataFrame) -> DataFrame:
    """Merge a newer full-history report into the table in a single commit and return the diff.

    Only months with an inserted, updated or deleted row are rewritten, so rerunning with the same report is
    a no-op. The result has one row per `REPORT_KEY` in either report, with the `change` type and the old and
    new values of each column in `RESTATEMENT_COLUMNS`.
    """
    diff = materialize(_join_versions(table.read(), report), "report-changes")
    stale_months = collect_month_partitions(diff.filter("NOT old <=> new"), "key.month")
    if stale_months:
        table.replace(
            diff.filter("new IS NOT NULL").select("key.*", "new.*"), stale_months
        )
    is_unchanged = " AND ".join(
        f"old.{name} <=> new.{name}" for name in RESTATEMENT_COLUMNS
    )
    change_type = (
        when(isnull("old"), "insert")
        .when(isnull("new"), "delete")
        .when(expr(is_unchanged), "same")
        .otherwise("update")
    )
    value_columns = (
        col(f"{side}.{name}").alias(f"{side}_{name}")
        for name in RESTATEMENT_COLUMNS
        for side in ("old", "new")
    )
    return diff.select("key.*", change_type.alias("change"), *value_columns)


def upsert_feed(table: VersionedTable, ad_days: DataFrame) -> None:
    """Upsert a batch of ad readings into a campaign-day table, rewriting only the month partitions in the batch."""
    months = collect_month_partitions(ad_days, "ad_date")
    if months:
        table.replace(
            merge_feed_days(table.read(months), aggregate_feed_days(ad_days)), months
        )


def _join_versions(old: DataFrame, new: DataFrame) -> DataFrame:
    """Full outer join two report versions into `(key, old, new)` structs.

    Struct comparison treats null fields as equal, which is required because the last touch can be null.
    """
    value_columns = [name for name in old.columns if name not in REPORT_KEY]

    def to_structs(report: DataFrame, side: str) -> DataFrame:
        return report.select(
            struct(*REPORT_KEY).alias("key"), struct(*value_columns).alias(side)
        )

    return to_structs(old, "old").join(to_structs(new, "new"), "key", "full")
