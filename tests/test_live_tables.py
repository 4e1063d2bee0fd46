"""Tests that a streaming result table is compacted as micro-batches accumulate."""

from __future__ import annotations

from spendtrace.streaming.live import LiveTable
from tests.support import assert_rows, write_part


class LiveContactCounts(LiveTable):
    inputs = ("contacts",)
    key = ("ledger_id",)
    schema = "ledger_id string, count bigint"
    max_layers = 2

    def changes(self, sources):
        return sources["contacts"].groupBy("ledger_id").count()


def test_stream_compacts_table_and_continues_processing(spark, tmp_path):
    for part in range(4):
        write_part(
            tmp_path, "contacts", [("busy", "C", None), (f"L{part}", "C", None)], part
        )
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    live_table = LiveContactCounts(
        session, str(tmp_path), folder=str(tmp_path / "live")
    )
    assert_rows(
        live_table.catch_up(batch_bytes=1),
        [("busy", 4), *((f"L{part}", 1) for part in range(4))],
    )
    assert (
        live_table.table.version().batch_id == 3
        and len(live_table.table.version().layers) == 2
    )
