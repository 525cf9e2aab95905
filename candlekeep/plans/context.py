"""Shared wiring for the named jobs: the landing tables, the folded ledger,
the rows each run offers to each staged table, and the replays over them."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import history, payloads
from ..operators.ledger import (
    RunRef,
    at_or_before,
    fold_ledger,
    latest_run_with_rows,
    resolve_run,
    successful_runs,
)
from ..schemas import MEASURE_COLUMNS, PROFILE_VALUE_COLUMNS, SYMBOL_VALUE_COLUMNS
from ..sources.storage import materialize
from ..sources.tables import Landing

CANDLE_KEYS = ("symbol", "timestamp")
SYMBOL_KEYS = ("symbol",)


class LoadContext:
    """Lazy views over one landing folder. Nothing here is collected except
    single run references."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.landing = Landing(spark, root)

    # ---------------------------------------------------------------- ledger
    @cached_property
    def ledger(self) -> DataFrame:
        return fold_ledger(self.landing.job_runs)

    def run(self, run_id: int | None, *tables: DataFrame) -> RunRef:
        """The run ``run_id``, or by default the last run in run order with
        rows in ``tables``."""
        if run_id is not None:
            return resolve_run(self.ledger, run_id)
        return latest_run_with_rows(self.ledger, *tables)

    def applied_runs(self, upto: RunRef | None = None, include: RunRef | None = None,
                     strictly_before: bool = False) -> DataFrame:
        """Successful runs (optionally only those up to ``upto``), plus
        ``include`` treated as successful. Columns: job_run_id, run_created."""
        runs = successful_runs(self.ledger)
        if include is not None:
            extra = self.ledger.where(F.col("id") == F.lit(include.id)).select(
                F.col("id").alias("job_run_id"), F.col("created").alias("run_created")
            )
            runs = runs.unionByName(extra).distinct()
        if upto is not None:
            if strictly_before:
                runs = runs.where(
                    F.struct(F.col("run_created").alias("created"), F.col("job_run_id").alias("id"))
                    < upto.order_key()
                )
            else:
                runs = runs.where(at_or_before(upto))
        return runs

    # ---------------------------------------------------------------- offers
    @cached_property
    def candle_offers(self) -> DataFrame:
        """Per run, one bar per (symbol, timestamp): the last array position."""
        return payloads.last_write_wins(payloads.unnest_candles(self.landing.landed_candles))

    @cached_property
    def symbol_offers(self) -> DataFrame:
        return payloads.offered_symbols(self.landing.landed_symbols)

    @cached_property
    def profile_offers(self) -> DataFrame:
        return payloads.typed_profiles(self.landing.landed_profiles)

    # ---------------------------------------------------------------- replays
    def candle_replay(self, runs: DataFrame, offers: DataFrame | None = None) -> DataFrame:
        return history.replay(
            self.candle_offers if offers is None else offers, runs, CANDLE_KEYS, MEASURE_COLUMNS
        )

    def symbol_replay(self, runs: DataFrame) -> DataFrame:
        return history.replay(self.symbol_offers, runs, SYMBOL_KEYS, SYMBOL_VALUE_COLUMNS)

    def profile_replay(self, runs: DataFrame) -> DataFrame:
        return history.replay(self.profile_offers, runs, SYMBOL_KEYS, PROFILE_VALUE_COLUMNS)

    def current_candles(self, runs: DataFrame | None = None) -> DataFrame:
        runs = self.applied_runs() if runs is None else runs
        return history.current_state(self.candle_replay(runs), CANDLE_KEYS, MEASURE_COLUMNS)

    def current_symbols(self, runs: DataFrame | None = None) -> DataFrame:
        runs = self.applied_runs() if runs is None else runs
        return history.current_state(self.symbol_replay(runs), SYMBOL_KEYS, SYMBOL_VALUE_COLUMNS)

    def current_profiles(self, runs: DataFrame | None = None) -> DataFrame:
        runs = self.applied_runs() if runs is None else runs
        return history.current_state(self.profile_replay(runs), SYMBOL_KEYS, PROFILE_VALUE_COLUMNS)


class RunScope:
    """One run R applied after the successful runs ordered before it, R being
    treated as successful. Replays here are restricted to what R touches:
    the keys it offers, or the symbols it changes."""

    def __init__(self, ctx: LoadContext, run: RunRef):
        self.ctx = ctx
        self.run = run

    @cached_property
    def runs_through(self) -> DataFrame:
        return self.ctx.applied_runs(upto=self.run, include=self.run)

    @cached_property
    def runs_before(self) -> DataFrame:
        return self.ctx.applied_runs(upto=self.run, strictly_before=True)

    def _own(self, offers: DataFrame, keys) -> DataFrame:
        """Offers of every run, for the keys R offers."""
        mine = offers.where(F.col("job_run_id") == F.lit(self.run.id)).select(*keys).distinct()
        return offers.join(mine, list(keys), "left_semi")

    def actions(self, kind: str) -> DataFrame:
        """R's offered rows with their action against the state before R."""
        offers, keys, values = self._spec(kind)
        replayed = history.replay(self._own(offers, keys), self.runs_through, keys, values)
        return replayed.where(F.col("job_run_id") == F.lit(self.run.id))

    def _spec(self, kind: str):
        if kind == "candles":
            return self.ctx.candle_offers, CANDLE_KEYS, MEASURE_COLUMNS
        if kind == "symbols":
            return self.ctx.symbol_offers, SYMBOL_KEYS, SYMBOL_VALUE_COLUMNS
        if kind == "profiles":
            return self.ctx.profile_offers, SYMBOL_KEYS, PROFILE_VALUE_COLUMNS
        raise ValueError(kind)

    @cached_property
    def candle_replay(self) -> DataFrame:
        """One replay, through R, of every offer of the symbols R landed
        candles for; R's actions and the states before and after R all come
        from it. The symbol filter is applied to landed rows before any JSON
        is decoded."""
        landed = self.ctx.landing.landed_candles
        symbols = landed.where(F.col("job_run_id") == F.lit(self.run.id)).select("symbol").distinct()
        offers = payloads.last_write_wins(
            payloads.unnest_candles(landed.join(symbols, "symbol", "left_semi"))
        )
        replayed = history.replay(offers, self.runs_through, CANDLE_KEYS, MEASURE_COLUMNS)
        return materialize(replayed)

    @cached_property
    def candle_actions(self) -> DataFrame:
        """R's offered bars with their action against the state before R."""
        return self.candle_replay.where(F.col("job_run_id") == F.lit(self.run.id))

    @cached_property
    def changed_candle_keys(self) -> DataFrame:
        """Keys R inserts or updates (symbol, timestamp)."""
        return self.candle_actions.where(F.col("action") != history.UNCHANGED).select(*CANDLE_KEYS)

    @cached_property
    def changed_symbols(self) -> DataFrame:
        return self.changed_candle_keys.select("symbol").distinct()

    @cached_property
    def candles_after(self) -> DataFrame:
        """Candle state after R, for the symbols R changes."""
        state = history.current_state(self.candle_replay, CANDLE_KEYS, MEASURE_COLUMNS)
        return state.join(self.changed_symbols, "symbol", "left_semi")

    @cached_property
    def candles_before(self) -> DataFrame:
        """Candle state before R, for the symbols R changes."""
        state = history.state_before_last_run(self.candle_replay, self.run.id, CANDLE_KEYS, MEASURE_COLUMNS)
        return state.join(self.changed_symbols, "symbol", "left_semi")
