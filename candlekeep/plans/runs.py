"""Jobs that apply one run to the state left by the runs before it.

Each takes a run id R (default: the last run, in run order, that landed rows
in the table the job stages) and treats R as successful. The prior state is
rebuilt from the successful runs ordered before R, restricted to the keys or
symbols R touches, so the cost follows the run's size rather than the table's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import history, refresh, rolling
from ..schemas import MEASURE_COLUMNS, PROFILE_VALUE_COLUMNS
from .context import LoadContext, RunScope


def _scope(spark: SparkSession, root: str, run_id: int | None, table: str) -> RunScope:
    ctx = LoadContext(spark, root)
    return RunScope(ctx, ctx.run(run_id, ctx.landing.table(table)))


def changed_rows(spark: SparkSession, root: str, run_id: int | None = None) -> DataFrame:
    """Each bar R offers: inserted, updated or unchanged against the stored candles."""
    scope = _scope(spark, root, run_id, "landed_candles")
    return scope.candle_actions.select("symbol", "timestamp", "action")


def _upserted(actions: DataFrame, run_id: int, keys, values) -> DataFrame:
    return actions.where(F.col("action") != history.UNCHANGED).select(
        F.lit(run_id).cast("long").alias("job_run_id"),
        *keys,
        *values,
        F.col("first_created").alias("created"),
        F.col("run_created").alias("modified"),
        "action",
    )


def upsert_candles(spark: SparkSession, root: str, run_id: int | None = None) -> DataFrame:
    """The candle rows R inserts or changes, as written under R's id."""
    scope = _scope(spark, root, run_id, "landed_candles")
    return _upserted(scope.candle_actions, scope.run.id, ["symbol", "timestamp"], MEASURE_COLUMNS)


def upsert_symbols(spark: SparkSession, root: str, run_id: int | None = None) -> DataFrame:
    """The symbol rows R's listing inserts or changes; none when it repeats a symbol."""
    scope = _scope(spark, root, run_id, "landed_symbols")
    return _upserted(scope.actions("symbols"), scope.run.id, ["symbol"], ["display_symbol", "description"])


def upsert_profiles(spark: SparkSession, root: str, run_id: int | None = None) -> DataFrame:
    """The profile rows R inserts or changes."""
    scope = _scope(spark, root, run_id, "landed_profiles")
    return _upserted(scope.actions("profiles"), scope.run.id, ["symbol"], PROFILE_VALUE_COLUMNS)


def _affected(scope: RunScope, direction: str) -> DataFrame:
    return refresh.affected_keys(scope.candles_after, scope.changed_candle_keys, direction)


def affected_candles(spark: SparkSession, root: str, run_id: int | None = None) -> DataFrame:
    """Candle keys whose 52-week window contains a bar R changed."""
    return _affected(_scope(spark, root, run_id, "landed_candles"), refresh.FORWARD)


def affected_candles_backward(spark: SparkSession, root: str, run_id: int | None = None) -> DataFrame:
    """Candle keys up to 52 weeks before a bar R changed (the backward rule)."""
    return _affected(_scope(spark, root, run_id, "landed_candles"), refresh.BACKWARD)


def affected_52wk_rows(spark: SparkSession, root: str, run_id: int | None = None) -> DataFrame:
    """52-week statistics for R's affected keys, computed from full history."""
    scope = _scope(spark, root, run_id, "landed_candles")
    keys = _affected(scope, refresh.FORWARD)
    return refresh.rolling_for_keys(scope.candles_after, keys)


def refresh_52wk(spark: SparkSession, root: str, run_id: int | None = None) -> DataFrame:
    """Forward refresh for R: affected 52-week rows with their action."""
    scope = _scope(spark, root, run_id, "landed_candles")
    return refresh.refresh(scope.candles_after, scope.candles_before, scope.changed_candle_keys)


def refresh_52wk_backward(spark: SparkSession, root: str, run_id: int | None = None) -> DataFrame:
    """Backward refresh for R: the rows the backward rule recomputes."""
    scope = _scope(spark, root, run_id, "landed_candles")
    keys = _affected(scope, refresh.BACKWARD)
    return rolling.as_52wk_rows(refresh.rolling_for_keys(scope.candles_after, keys))


def upsert_52wk(spark: SparkSession, root: str, run_id: int | None = None) -> DataFrame:
    """The 52-week rows R inserts or changes under a forward refresh."""
    scope = _scope(spark, root, run_id, "landed_candles")
    rows = refresh.refresh(scope.candles_after, scope.candles_before, scope.changed_candle_keys)
    return rows.where(F.col("action") != "unchanged").select(
        F.lit(scope.run.id).cast("long").alias("job_run_id"),
        "symbol", "timestamp", "high_52wk", "low_52wk", "volume_52wk_avg",
        *MEASURE_COLUMNS, "created", "modified", "timestamp_52wk_count", "action",
    )


def staging_by_symbol(spark: SparkSession, root: str, run_id: int | None = None) -> DataFrame:
    """Per symbol of R: bars staged and changed, 52-week rows affected and modified."""
    scope = _scope(spark, root, run_id, "landed_candles")
    bars = scope.candle_actions.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("bars_staged"),
        F.count_if(F.col("action") != history.UNCHANGED).alias("bars_modified"),
    )
    wk = refresh.refresh(scope.candles_after, scope.candles_before, scope.changed_candle_keys)
    wk52 = wk.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("wk52_affected"),
        F.count_if(F.col("action") != "unchanged").alias("wk52_modified"),
    )
    return bars.join(wk52, "symbol", "left").select(
        "symbol",
        "bars_staged",
        "bars_modified",
        (F.col("bars_modified") > 0).alias("changed"),
        F.coalesce("wk52_affected", F.lit(0)).cast("long").alias("wk52_affected"),
        F.coalesce("wk52_modified", F.lit(0)).cast("long").alias("wk52_modified"),
    )
