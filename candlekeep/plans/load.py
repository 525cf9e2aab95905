"""The weekly load of one run, as a job over landed data.

``incremental_load`` takes the staged tables as the successful runs before the
run left them, puts them into a store, and loads the run into it with
``pipeline.WeeklyLoad``: the run is recorded as open, validated (decodable
bodies, unique listing keys, candle arrays of equal length), staged and closed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..pipeline import StageStore, WeeklyLoad
from ..sources.storage import new_state_dir
from .context import LoadContext


def store_before(ctx: LoadContext, run, path: str) -> StageStore:
    """A store at ``path`` that holds symbols, candles and profiles as they were before ``run``. Earlier 52-week
    rows are left out: a load works out what they were from the candles."""
    runs = ctx.applied_runs(upto=run, strictly_before=True)
    store = StageStore(ctx.spark, path)
    created = ctx.ledger.where(F.col("id") == F.lit(run.id)).select(F.unix_micros("created")).first()[0]
    tables = {"symbols": ctx.current_symbols(runs), "candles": ctx.current_candles(runs), "profiles": ctx.current_profiles(runs)}
    store.seed(tables, [created, run.id])
    return store


def incremental_load(spark: SparkSession, root: str, run_id: int | None = None, store_dir: str | None = None) -> DataFrame:
    """Load run ``run_id`` (default: the last run, in run order, that landed a
    listing) into a store at ``store_dir`` (default: a new folder under the session's checkpoint
    directory). One row per stage with the keys offered and changed, or none when the run fails validation."""
    ctx = LoadContext(spark, root)
    run = ctx.run(run_id, ctx.landing.landed_symbols)
    store = store_before(ctx, run, store_dir or new_state_dir(spark, "incremental_load"))
    load = WeeklyLoad(spark, root, store)
    return load.counts_frame(load.run(run.id))
