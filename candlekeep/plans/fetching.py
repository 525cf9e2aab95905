"""Vendor fetch jobs, exercised against recorded responses.

Each job rebuilds one run's requests from the landing tables and sends them
through ``sources.fetch`` with a transport that replays what the vendor
answered to that run: the failed attempts of the error log in attempt order,
then the landed body. The result is the rows the fetch lands, which for a
faithful fetch equal that run's landed rows. A live deployment passes its own
HTTP transport and policy to ``sources.fetch.fetch`` instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources import fetch as vendor
from .context import LoadContext

RECORDED_POLICY = vendor.FetchPolicy(
    rate_per_second=None, initial_backoff_seconds=0.0, retry_budget_seconds=float("inf")
)


def replay_transport(request: dict, attempt: int):
    """Answer attempt ``attempt`` from the request's recorded attempts; a request that the vendor
    never answered ends with the last of them."""
    recorded = request.get("recorded")
    recorded = [] if recorded is None else list(recorded)
    if attempt > len(recorded):
        return None
    answer = recorded[attempt - 1]
    return answer["status"], answer["body"], answer["message"]


def _recorded(ctx: LoadContext, endpoint: str, run_id: int, loaded: DataFrame) -> DataFrame:
    """Run ``run_id``'s requests with their recorded attempts: error rows first, then the body.

    ``loaded`` holds job_run_id, symbol, from_ts, to_ts, body for those of its
    requests that succeeded."""
    errors = (
        _one_run(ctx.landing.fetch_errors, run_id).where(F.col("endpoint") == endpoint)
        .distinct()
        .select(
            "job_run_id", "symbol", "attempt",
            F.struct(
                F.col("attempt").alias("attempt"),
                F.col("status").alias("status"),
                F.lit(None).cast("string").alias("body"),
                F.col("message").alias("message"),
            ).alias("a"),
        )
    )
    errs = errors.groupBy("job_run_id", "symbol").agg(
        F.max("attempt").alias("_n"), F.collect_list("a").alias("_errs")
    )
    reqs = loaded.join(errs, ["job_run_id", "symbol"], "full_outer")
    success = F.struct(
        (F.coalesce("_n", F.lit(0)) + 1).cast("int").alias("attempt"),
        F.lit(200).alias("status"),
        F.col("body").alias("body"),
        F.lit(None).cast("string").alias("message"),
    )
    attempts = F.concat(
        F.coalesce("_errs", F.array().cast("array<struct<attempt:int,status:int,body:string,message:string>>")),
        F.when(F.col("body").isNotNull(), F.array(success)).otherwise(
            F.array().cast("array<struct<attempt:int,status:int,body:string,message:string>>")
        ),
    )
    return reqs.select(
        "job_run_id",
        F.lit(endpoint).alias("endpoint"),
        "symbol",
        "from_ts",
        "to_ts",
        F.array_sort(attempts).alias("recorded"),
    )


def _one_run(df: DataFrame, run_id: int) -> DataFrame:
    return df.where(F.col("job_run_id") == F.lit(run_id))


def fetch_candles(spark: SparkSession, root: str, run_id: int | None = None) -> DataFrame:
    """Replay run ``run_id``'s candle requests (default: the last run with
    landed candles) and return the candle rows the fetch lands."""
    ctx = LoadContext(spark, root)
    run = ctx.run(run_id, ctx.landing.landed_candles)
    loaded = _one_run(ctx.landing.landed_candles, run.id).select(
        "job_run_id", "symbol", "from_ts", "to_ts", F.col("data").alias("body")
    ).distinct()
    requests = _recorded(ctx, "candles", run.id, loaded)
    return vendor.landed_candles(vendor.fetch(requests, replay_transport, RECORDED_POLICY))


def fetch_profiles(spark: SparkSession, root: str, run_id: int | None = None) -> DataFrame:
    """Replay run ``run_id``'s profile requests and return the landed profile rows."""
    ctx = LoadContext(spark, root)
    run = ctx.run(run_id, ctx.landing.landed_profiles)
    loaded = _one_run(ctx.landing.landed_profiles, run.id).select(
        "job_run_id", "symbol",
        F.lit(None).cast("timestamp").alias("from_ts"), F.lit(None).cast("timestamp").alias("to_ts"),
        F.col("data").alias("body"),
    ).distinct()
    requests = _recorded(ctx, "profile", run.id, loaded)
    return vendor.landed_profiles(vendor.fetch(requests, replay_transport, RECORDED_POLICY))


def fetch_symbols(spark: SparkSession, root: str, run_id: int | None = None) -> DataFrame:
    """Replay run ``run_id``'s listing request (default: the last run with a
    landed listing) and return the listing entries the fetch lands.

    The recorded listing body is the run's landed entries as one JSON array,
    the shape the vendor returns."""
    ctx = LoadContext(spark, root)
    run = ctx.run(run_id, ctx.landing.landed_symbols)
    entries = _one_run(ctx.landing.landed_symbols, run.id)
    body = entries.groupBy("job_run_id").agg(
        F.concat(F.lit("["), F.concat_ws(",", F.collect_list("data")), F.lit("]")).alias("body")
    )
    loaded = body.select(
        "job_run_id",
        F.lit(None).cast("string").alias("symbol"),
        F.lit(None).cast("timestamp").alias("from_ts"),
        F.lit(None).cast("timestamp").alias("to_ts"),
        "body",
    )
    requests = _recorded(ctx, "symbols", run.id, loaded)
    return vendor.landed_symbols(vendor.fetch(requests, replay_transport, RECORDED_POLICY))
