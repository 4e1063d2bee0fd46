"""Streaming tables of visitor activity, updated as web sessions arrive."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    desc,
    explode,
    inline,
    lag,
    sequence,
    struct,
)

from spendtrace.functions.channels import first_channel_index
from spendtrace.functions.dates import floor_div, micros, to_micros
from spendtrace.operators import journeys
from spendtrace.operators.joins import union_by_name
from spendtrace.operators.leads import clean_client_ids
from spendtrace.operators.ranking import first_per_group
from spendtrace.operators.sessions import (
    RecencyEncoder,
    get_latest_sessions,
    extract_touches,
)
from spendtrace.settings import DEFAULT_SETTINGS, Settings
from spendtrace.sources import Sources
from spendtrace.streaming.live import LiveTable, TwoStageLiveTable


class LiveLastTouch(LiveTable):
    """The latest session per visitor."""

    inputs = ("web_sessions",)
    key = ("client_id",)
    schema = "client_id string, start_time timestamp_ntz, last_touch string"

    def changes(self, sources: Sources) -> DataFrame:
        return get_latest_sessions(
            sources["web_sessions"], self.settings.last_touch_rules
        )


class LiveFormSessions(LiveTable):
    """Each form with its visitor's latest session in the preceding `lookback` window, regardless of arrival order.

    Forms and sessions are joined on visitor and a time bucket of length `period`. Each session is appended once to its
    bucket, so a bot's sessions are spread across the state store and never rewritten. A form is replicated to every
    bucket that its lookback window overlaps, and is emitted once on its own and again with each matching session.
    """

    inputs = ("web_forms", "web_sessions")
    key = ("tenant_id", "lead_id", "client_id", "lead_utc")
    schema = (
        "tenant_id string, lead_id string, client_id string, lead_utc timestamp_ntz, "
        "start_time timestamp_ntz, session_channel string"
    )
    mode = "append"
    lookback = timedelta(minutes=30)
    period = timedelta(minutes=10)

    def changes(self, sources: Sources) -> DataFrame:
        rules = self.settings.session_rules
        period_micros = micros(self.period)
        lead_micros = to_micros("lead_utc")
        lookback_bounds = lead_micros - micros(self.lookback), lead_micros
        forms_df = (
            clean_client_ids(sources["web_forms"])
            .filter("lead_utc IS NOT NULL")
            .select(*self.key)
            .distinct()
        )
        bucketed_forms_df = forms_df.withColumn(
            "period",
            explode(
                sequence(
                    *(floor_div(bound, period_micros) for bound in lookback_bounds)
                )
            ),
        )
        touch_micros = col("instant")
        touches_df = extract_touches(sources["web_sessions"], rules).withColumn(
            "period", floor_div(touch_micros, period_micros)
        )
        matched_df = bucketed_forms_df.join(touches_df, ["client_id", "period"]).filter(
            touch_micros.between(*lookback_bounds)
        )
        return union_by_name(
            forms_df,
            matched_df.withColumn(
                "rank",
                RecencyEncoder(rules).rank(
                    touch_micros, first_channel_index(col("channels"))
                ),
            ),
        )

    def rows_of(self, changes: DataFrame) -> DataFrame:
        encoder = RecencyEncoder(self.settings.session_rules)
        latest_df = changes.groupBy(*self.key).agg(F.min("rank").alias("rank"))
        return latest_df.withColumns(
            {
                "start_time": encoder.time("rank"),
                "session_channel": encoder.channel("rank"),
            }
        )

    def current(self, rows: DataFrame) -> DataFrame:
        """Return the latest session for each form, regardless of which batch produced it."""
        sort_columns = (
            "latest_first",
            "session_channel",
            "start_time",
            "batch_id",
            "retracted",
        )
        with_sort_key_df = rows.withColumn("latest_first", -to_micros("start_time"))
        return first_per_group(with_sort_key_df, self.key, sort_columns).select(
            rows.columns
        )


class LiveJourneys(TwoStageLiveTable):
    """Each visitor's touches sessionized into journeys, which end after an inactivity gap of `silence`.

    The first stage aggregates distinct touches into journey fragments, at most one per visitor per week even for bots.
    The second keeps each visitor's fragments in state and re-merges them when one changes, so a late touch can merge
    two journeys.
    """

    inputs = ("web_sessions",)
    key = ("client_id",)
    schema = journeys.JOURNEY_SCHEMA
    second_mode = "update"
    silence = timedelta(hours=168)

    def changes(self, sources: Sources) -> DataFrame:
        rules = self.settings.session_rules
        return journeys.build_journey_fragments(
            extract_touches(sources["web_sessions"], rules).distinct(),
            rules,
            self.silence,
        )

    def second_step(self, changes: DataFrame, sources: Sources) -> DataFrame:
        visitors_df = changes.groupBy("client_id").agg(
            collect_set(struct(*changes.columns)).alias("spells")
        )
        # A micro-batch only retains its partitioning if the key's name differs from the source column's.
        return visitors_df.withColumnRenamed("client_id", "visitor")

    def rows_of(self, changes: DataFrame) -> DataFrame:
        # The batch is already partitioned by `visitor`, so using it as the id avoids any shuffle below.
        versions_df = changes.select("visitor", inline("spells")).withColumn(
            "client_id", col("visitor")
        )
        # A fragment only gains touches, so its latest version sorts first. The merge reuses this sort order.
        visitor_window = Window.partitionBy("client_id").orderBy(
            "journey_start", desc("touches")
        )
        period = floor_div(to_micros("journey_start"), micros(self.silence))
        flagged_df = versions_df.withColumn(
            "outdated", period.eqNullSafe(lag(period).over(visitor_window))
        )
        return journeys.merge_journey_fragments(
            flagged_df.filter("NOT outdated"), self.silence
        )


def stream_visitor_last_touch(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    folder: str | None = None,
) -> DataFrame:
    """Stream web sessions into each visitor's latest channel. An older session never replaces a newer one."""
    return LiveLastTouch(spark, data_dir, settings, folder).catch_up()


def stream_form_sessions(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    folder: str | None = None,
) -> DataFrame:
    """Stream forms and sessions into a table that links each form to the session in which it was submitted."""
    return LiveFormSessions(spark, data_dir, settings, folder).catch_up()


def stream_visitor_journeys(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    folder: str | None = None,
) -> DataFrame:
    """Stream web sessions into journeys that end after a week of inactivity, with their first and last channel."""
    return LiveJourneys(spark, data_dir, settings, folder).catch_up()
