"""Jobs over the whole load history: the maintained 52-week table, per-run
staging counts, version histories and audits of how the data arrived.

All of them replay every successful run in run order as one set-based plan
(``operators.history``); none loops over runs.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import micros
from ..operators import history, lineage52, prices, rolling
from ..schemas import MEASURE_COLUMNS, PROFILE_VALUE_COLUMNS, SYMBOL_VALUE_COLUMNS
from ..sources.storage import materialize
from .context import CANDLE_KEYS, SYMBOL_KEYS, LoadContext


class LoadHistory:
    """The replays of one landing folder over all successful runs."""

    def __init__(self, spark: SparkSession, root: str):
        self.ctx = LoadContext(spark, root)

    @cached_property
    def runs(self) -> DataFrame:
        return self.ctx.applied_runs()

    @cached_property
    def candle_replay(self) -> DataFrame:
        """The candle replay, computed once and read by every branch."""
        return materialize(history.as_stored(self.ctx.candle_replay(self.runs), CANDLE_KEYS, MEASURE_COLUMNS))

    @cached_property
    def candle_events(self) -> DataFrame:
        return self.candle_replay.where(F.col("action") != history.UNCHANGED).select(
            "symbol", "timestamp", "job_run_id", "run_created", "action", *MEASURE_COLUMNS
        )

    @cached_property
    def candle_state(self) -> DataFrame:
        """Final candles with ``first_run_id``."""
        return history.state_with_lineage(self.candle_replay, CANDLE_KEYS, MEASURE_COLUMNS)

    @cached_property
    def candles(self) -> DataFrame:
        return self.candle_state.drop("first_run_id")

    @cached_property
    def pair_actions(self) -> DataFrame:
        return lineage52.pair_actions(self.candle_events, self.candle_state)

    def candles_52wk(self) -> DataFrame:
        rolled = rolling.rolling_52wk(self.candles, lineage52.last_modifying_run(self.pair_actions))
        rows = rolling.as_52wk_rows(rolled)
        return rolled.select("job_run_id", *rows.columns)

    @cached_property
    def symbol_replay(self) -> DataFrame:
        return self.ctx.symbol_replay(self.runs)

    @cached_property
    def profile_replay(self) -> DataFrame:
        return self.ctx.profile_replay(self.runs)


def current_candles_52wk(spark: SparkSession, root: str) -> DataFrame:
    """The 52-week table as forward refreshes maintain it over every successful
    run: today's statistics, stamped with the last run that changed each row."""
    return LoadHistory(spark, root).candles_52wk()


def report_candles_52wk(spark: SparkSession, root: str) -> DataFrame:
    """The maintained 52-week table without its lineage column."""
    return rolling.as_52wk_rows(rolling.rolling_52wk(LoadContext(spark, root).current_candles()))


def latest_52wk_by_symbol(spark: SparkSession, root: str) -> DataFrame:
    """Each symbol's most recent 52-week row with its company name and industry."""
    ctx = LoadContext(spark, root)
    rolled = rolling.rolling_52wk(ctx.current_candles())
    # Picked column by column: all have a fixed width, so a task keeps one row a symbol and sorts nothing. No time is the earliest.
    time = F.coalesce(micros("timestamp"), F.lit(-(2**63)))
    picked = ("timestamp", "close", "high_52wk", "low_52wk", "volume_52wk_avg", "timestamp_52wk_count")
    latest = rolled.groupBy("symbol").agg(*[F.max_by(c, time).alias(c) for c in picked])
    profiles = ctx.current_profiles().select("symbol", "name", "industry")
    return latest.join(profiles, "symbol", "left").select(
        "symbol", "timestamp", "close", "high_52wk", "low_52wk", "volume_52wk_avg",
        "timestamp_52wk_count", "name", "industry",
    )


def staging_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per successful run and stage: distinct keys offered and keys inserted or
    updated, over the whole load history."""
    h = LoadHistory(spark, root)

    def counts(replayed: DataFrame, stage: str) -> DataFrame:
        return replayed.groupBy("job_run_id").agg(
            F.lit(stage).alias("stage"),
            F.count(F.lit(1)).alias("rows_staged"),
            F.count_if(F.col("action") != history.UNCHANGED).alias("rows_modified"),
        )

    return (
        counts(h.symbol_replay, "symbols")
        .unionByName(counts(h.candle_replay, "candles"))
        .unionByName(counts(h.profile_replay, "profiles"))
        .unionByName(counts(h.pair_actions, "candles_52wk"))
    )


def stale_52wk_rows(spark: SparkSession, root: str) -> DataFrame:
    """Audit: 52-week rows a backward-refresh history leaves stale."""
    h = LoadHistory(spark, root)
    correct = rolling.rolling_52wk(h.candles)
    return lineage52.backward_stale(h.candle_state, h.candle_events, correct)


# ---------------------------------------------------------------- version histories

def _history(replayed: DataFrame, keys, values) -> DataFrame:
    changed = history.with_validity(history.changes(replayed, keys, values), keys)
    return changed.select(
        *keys,
        "job_run_id",
        F.col("run_created").alias("valid_from"),
        "valid_to",
        *values,
    )


def symbol_change_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each symbol's display symbol and description, with
    the interval it was current."""
    h = LoadHistory(spark, root)
    return _history(h.symbol_replay, SYMBOL_KEYS, SYMBOL_VALUE_COLUMNS)


def profile_change_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each company profile, with the interval it was current."""
    h = LoadHistory(spark, root)
    return _history(h.profile_replay, SYMBOL_KEYS, PROFILE_VALUE_COLUMNS)


def bar_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Per stored bar: versions written, inserting run, last writing run and offers."""
    h = LoadHistory(spark, root)
    return h.candle_replay.groupBy(*CANDLE_KEYS).agg(
        F.count_if(F.col("action") != history.UNCHANGED).alias("versions"),
        F.first("first_run_id").alias("first_run"),
        F.max(
            F.when(
                F.col("action") != history.UNCHANGED,
                F.struct("run_created", "job_run_id"),
            )
        ).getField("job_run_id").alias("last_run"),
        F.count(F.lit(1)).alias("offers"),
    )


def _prior_latest(events: DataFrame) -> DataFrame:
    """Per (symbol, run that changed it): the symbol's latest bar time in the
    state before that run."""
    per_run = events.groupBy("symbol", "job_run_id", "run_created").agg(
        F.max(F.when(F.col("action") == history.INSERTED, F.col("timestamp"))).alias("_ins_max")
    )
    before = Window.partitionBy("symbol").orderBy("run_created", "job_run_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return per_run.select(
        "symbol", "job_run_id", F.max("_ins_max").over(before).alias("later_timestamp")
    )


def late_bars(spark: SparkSession, root: str) -> DataFrame:
    """Bars inserted after a later bar of the same symbol was already stored."""
    h = LoadHistory(spark, root)
    inserted = h.candle_events.where(F.col("action") == history.INSERTED)
    prior = _prior_latest(h.candle_events)
    return (
        inserted.join(prior, ["symbol", "job_run_id"])
        .where(F.col("later_timestamp") > F.col("timestamp"))
        .select("symbol", "timestamp", "job_run_id", "later_timestamp")
    )


def history_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Runs that updated bars older than the symbol's latest stored bar."""
    h = LoadHistory(spark, root)
    updated = h.candle_events.where(F.col("action") == history.UPDATED)
    prior = _prior_latest(h.candle_events)
    return (
        updated.join(prior, ["symbol", "job_run_id"])
        .where(F.col("timestamp") < F.col("later_timestamp"))
        .groupBy("job_run_id", "symbol")
        .agg(
            F.count(F.lit(1)).alias("corrected_bars"),
            F.min("timestamp").alias("earliest_corrected"),
        )
    )


def candle_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Trading days (days on which any symbol has a bar) missing strictly
    inside a symbol's first-to-last span."""
    return prices.missing_days(LoadContext(spark, root).current_candles())


def candle_corrections_by_run(spark: SparkSession, root: str) -> DataFrame:
    """Per successful run and symbol, the stored bars it rewrote and by how much.

    For each updated bar the change is measured against the value it
    replaced: the largest relative change of close and of volume (NULL when
    the replaced value is 0), and the span of corrected timestamps. Split
    adjustments show up as many bars with the same large close change.
    """
    replayed = LoadContext(spark, root).candle_replay(LoadContext(spark, root).applied_runs())
    updated = replayed.where(F.col("action") == history.UPDATED)

    def rel(c: str):
        old = F.col(f"prev_change.values.{c}").cast("double")
        return F.abs(F.try_divide(F.col(c).cast("double") - old, F.abs(old)))

    return updated.groupBy("job_run_id", "symbol").agg(
        F.count(F.lit(1)).alias("corrected_bars"),
        F.max(rel("close")).alias("max_close_change"),
        F.max(rel("volume")).alias("max_volume_change"),
        F.min("timestamp").alias("earliest_corrected"),
        F.max("timestamp").alias("latest_corrected"),
    )
