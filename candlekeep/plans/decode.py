"""Jobs that read and decode one run's landed bodies.

Each takes the run id (default: the last run, in run order, that landed rows
in the table it reads). The run filter sits directly on the landing scan, so
it is pushed down to Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import payloads
from .context import LoadContext


def _run_rows(ctx: LoadContext, table: DataFrame, run_id: int | None) -> DataFrame:
    run = ctx.run(run_id, table)
    return table.where(F.col("job_run_id") == F.lit(run.id))


def scan_raw_symbols(spark: SparkSession, root: str, run_id: int | None = None) -> DataFrame:
    """One run's listing entries decoded with the fixed entry schema."""
    ctx = LoadContext(spark, root)
    return payloads.decode_symbols(_run_rows(ctx, ctx.landing.landed_symbols, run_id))


def valid_symbols(spark: SparkSession, root: str, run_id: int | None = None) -> DataFrame:
    """One run's listing entries whose symbol is present and non-empty."""
    ctx = LoadContext(spark, root)
    rows = _run_rows(ctx, ctx.landing.landed_symbols, run_id)
    return payloads.valid_symbols(payloads.decode_symbols(rows))


def typed_symbols(spark: SparkSession, root: str, run_id: int | None = None) -> DataFrame:
    """One run's valid listing entries mapped to the staged symbol columns."""
    ctx = LoadContext(spark, root)
    rows = _run_rows(ctx, ctx.landing.landed_symbols, run_id)
    return payloads.typed_symbols(payloads.valid_symbols(payloads.decode_symbols(rows)))


def scan_raw_candles(spark: SparkSession, root: str, run_id: int | None = None) -> DataFrame:
    """One run's candle bodies decoded into their six parallel arrays."""
    ctx = LoadContext(spark, root)
    decoded = payloads.decode_candles(_run_rows(ctx, ctx.landing.landed_candles, run_id))
    return decoded.select(
        "job_run_id", "symbol", "from_ts", "to_ts", "status",
        "t", "open", "high", "low", "close", "volume", "corrupt",
    )


def check_candle_arrays(spark: SparkSession, root: str, run_id: int | None = None,
                        strict: bool = False) -> DataFrame:
    """Array-length check of one run's distinct decodable candle payloads.

    With ``strict`` the job raises on the first invalid payload, as a load
    does; otherwise it returns every payload with its verdict.
    """
    ctx = LoadContext(spark, root)
    checked = payloads.checked_candle_payloads(_run_rows(ctx, ctx.landing.landed_candles, run_id))
    out = checked.select(
        "job_run_id", "symbol", "from_ts", "to_ts", "n_bars", "mismatch", "valid"
    )
    if strict:
        out = out.withColumn(
            "valid",
            F.when(
                F.col("valid"), F.col("valid")
            ).otherwise(
                F.raise_error(F.concat(F.lit("candle arrays differ in length: "), F.col("mismatch")))
                .cast("boolean")
            ),
        )
    return out


def unnest_candles(spark: SparkSession, root: str, run_id: int | None = None) -> DataFrame:
    """One row per array position of one run's valid candle payloads."""
    ctx = LoadContext(spark, root)
    return payloads.unnest_candles(_run_rows(ctx, ctx.landing.landed_candles, run_id))


def last_write_wins(spark: SparkSession, root: str, run_id: int | None = None) -> DataFrame:
    """One run's bars with repeated timestamps collapsed to the last position."""
    ctx = LoadContext(spark, root)
    rows = _run_rows(ctx, ctx.landing.landed_candles, run_id)
    return payloads.last_write_wins(payloads.unnest_candles(rows))


def scan_raw_profiles(spark: SparkSession, root: str, run_id: int | None = None) -> DataFrame:
    """One run's company profiles decoded with the fixed profile schema."""
    ctx = LoadContext(spark, root)
    return payloads.decode_profiles(_run_rows(ctx, ctx.landing.landed_profiles, run_id))


def typed_profiles(spark: SparkSession, root: str, run_id: int | None = None) -> DataFrame:
    """One run's profiles mapped to the twelve staged columns, keyed on the
    requested symbol."""
    ctx = LoadContext(spark, root)
    return payloads.typed_profiles(_run_rows(ctx, ctx.landing.landed_profiles, run_id))


def undecodable_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Landed bodies, over every run and landing table, that are not one JSON object."""
    ctx = LoadContext(spark, root)
    land = ctx.landing
    return payloads.undecodable_payloads(land.landed_symbols, land.landed_candles, land.landed_profiles)
