"""Monitoring and audit jobs over the landing tables and the run ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import epoch_to_instant
from ..operators import ledger as ledger_ops
from ..operators import payloads
from ..operators.ordering import previous_run
from .context import LoadContext


def run_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Current state of every run, folded from the append-only ledger."""
    return LoadContext(spark, root).ledger


def run_status_summary(spark: SparkSession, root: str) -> DataFrame:
    """Runs per job definition and status with their mean duration in seconds."""
    ctx = LoadContext(spark, root)
    seconds = (F.unix_micros("ended") - F.unix_micros("created")) / F.lit(1e6)
    summary = ctx.ledger.groupBy("job_definition_id", "status").agg(
        F.count(F.lit(1)).alias("runs"), F.avg(seconds).alias("mean_seconds")
    )
    names = ctx.landing.job_definitions.select(F.col("id").alias("job_definition_id"), "name")
    return summary.join(names, "job_definition_id", "left").select(
        "job_definition_id", "name", "status", "runs", "mean_seconds"
    )


def successful_run_rows(spark: SparkSession, root: str) -> DataFrame:
    """Distinct landed candle rows written by runs that succeeded."""
    ctx = LoadContext(spark, root)
    ok = ledger_ops.successful_runs(ctx.ledger).select("job_run_id")
    return payloads.distinct_candle_rows(ctx.landing.landed_candles).join(ok, "job_run_id", "left_semi")


def invisible_run_rows(spark: SparkSession, root: str) -> DataFrame:
    """Distinct landed candle rows of failed, open or unknown runs."""
    ctx = LoadContext(spark, root)
    rows = payloads.distinct_candle_rows(ctx.landing.landed_candles)
    decoded = payloads.decode_candles(rows)
    status = ctx.ledger.select(F.col("id").alias("job_run_id"), F.col("status").alias("run_status"))
    joined = decoded.drop("status").join(status, "job_run_id", "left").withColumn(
        "run_status", F.coalesce("run_status", F.lit("unknown"))
    )
    return joined.where(F.col("run_status") != ledger_ops.SUCCEEDED).select(
        "job_run_id",
        F.col("run_status").alias("status"),
        "symbol",
        F.when(~F.col("corrupt"), F.coalesce(F.size("t"), F.lit(0))).cast("int").alias("n_bars"),
    )


def key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Landing keys (run, symbol) held by more than one distinct row."""
    land = LoadContext(spark, root).landing

    def by_column(df: DataFrame, name: str) -> DataFrame:
        return (
            df.distinct()
            .groupBy("job_run_id", "symbol")
            .agg(F.count(F.lit(1)).alias("distinct_rows"))
            .where(F.col("distinct_rows") > 1)
            .select(F.lit(name).alias("table_name"), "job_run_id", "symbol", "distinct_rows")
        )

    listing = payloads.duplicate_listing_symbols(payloads.distinct_symbol_rows(land.landed_symbols)).select(
        F.lit("landed_symbols").alias("table_name"),
        "job_run_id",
        "symbol",
        F.col("entries").alias("distinct_rows"),
    )
    return listing.unionByName(by_column(land.landed_candles, "landed_candles")).unionByName(
        by_column(land.landed_profiles, "landed_profiles")
    )


def orphan_rows(spark: SparkSession, root: str) -> DataFrame:
    """References to symbols, runs or job definitions that do not exist."""
    ctx = LoadContext(spark, root)
    land = ctx.landing
    symbols = ctx.current_symbols().select("symbol")

    def symbol_orphans(df: DataFrame, source: str) -> DataFrame:
        return (
            df.where(F.col("symbol").isNotNull())
            .join(symbols, "symbol", "left_anti")
            .groupBy("symbol")
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(source).alias("source"), F.col("symbol").alias("reference"), "row_count")
        )

    run_ids = land.job_runs.select(F.col("id").alias("job_run_id")).distinct()

    def run_orphans(df: DataFrame, source: str) -> DataFrame:
        return (
            df.where(F.col("job_run_id").isNotNull())
            .join(run_ids, "job_run_id", "left_anti")
            .groupBy("job_run_id")
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(
                F.lit(source).alias("source"),
                F.col("job_run_id").cast("string").alias("reference"),
                "row_count",
            )
        )

    definitions = land.job_definitions.select(F.col("id").alias("job_definition_id"))
    definition_orphans = (
        land.job_runs.where(F.col("job_definition_id").isNotNull())
        .join(definitions, "job_definition_id", "left_anti")
        .groupBy("job_definition_id")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(
            F.lit("job_runs").alias("source"),
            F.col("job_definition_id").cast("string").alias("reference"),
            "row_count",
        )
    )
    out = symbol_orphans(ctx.current_candles(), "candles").unionByName(
        symbol_orphans(ctx.current_profiles(), "profiles")
    )
    for name in ("landed_symbols", "landed_candles", "landed_profiles"):
        out = out.unionByName(run_orphans(land.table(name).distinct(), name))
    out = out.unionByName(run_orphans(land.fetch_errors, "fetch_errors"))
    return out.unionByName(definition_orphans)


def run_validation(spark: SparkSession, root: str) -> DataFrame:
    """Per run with landed data: whether a load of it passes validation and the
    first rule it breaks."""
    ctx = LoadContext(spark, root)
    land = ctx.landing
    undecodable = payloads.undecodable_payloads(
        land.landed_symbols, land.landed_candles, land.landed_profiles
    ).groupBy("job_run_id").agg(F.count(F.lit(1)).alias("undecodable"))
    duplicates = payloads.duplicate_listing_symbols(land.landed_symbols).groupBy("job_run_id").agg(
        F.count(F.lit(1)).alias("duplicate_symbols")
    )
    invalid = (
        payloads.checked_candle_payloads(land.landed_candles)
        .where(~F.col("valid"))
        .groupBy("job_run_id")
        .agg(F.count(F.lit(1)).alias("invalid_payloads"))
    )
    runs = (
        land.landed_symbols.select("job_run_id")
        .unionByName(land.landed_candles.select("job_run_id"))
        .unionByName(land.landed_profiles.select("job_run_id"))
        .distinct()
    )
    status = ctx.ledger.select(F.col("id").alias("job_run_id"), F.col("status").alias("ledger_status"))
    joined = (
        runs.join(undecodable, "job_run_id", "left")
        .join(duplicates, "job_run_id", "left")
        .join(invalid, "job_run_id", "left")
        .join(status, "job_run_id", "left")
    )
    n = {c: F.coalesce(F.col(c), F.lit(0)).cast("long") for c in ("undecodable", "duplicate_symbols", "invalid_payloads")}
    result = (
        F.when(n["undecodable"] > 0, F.lit("undecodable_body"))
        .when(n["duplicate_symbols"] > 0, F.lit("duplicate_listing_symbol"))
        .when(n["invalid_payloads"] > 0, F.lit("invalid_candle_arrays"))
        .otherwise(F.lit("ok"))
    )
    return joined.select(
        "job_run_id",
        result.alias("result"),
        n["invalid_payloads"].alias("invalid_payloads"),
        n["duplicate_symbols"].alias("duplicate_symbols"),
        n["undecodable"].alias("undecodable"),
        F.coalesce("ledger_status", F.lit("unknown")).alias("ledger_status"),
    )


def load_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per run: symbols listed, candle and profile requests made and loaded,
    and bars received."""
    land = LoadContext(spark, root).landing
    listed = payloads.decode_symbols(land.landed_symbols).where(
        ~F.col("corrupt") & F.col("symbol").isNotNull() & (F.col("symbol") != "")
    ).select("job_run_id", F.lit("listed").alias("kind"), "symbol")
    cand = land.landed_candles.select("job_run_id", "symbol")
    prof = land.landed_profiles.select("job_run_id", "symbol")
    errors = land.fetch_errors
    pairs = (
        listed.unionByName(cand.withColumn("kind", F.lit("cand_load")))
        .unionByName(cand.withColumn("kind", F.lit("cand_req")))
        .unionByName(
            errors.where(F.col("endpoint") == "candles").select("job_run_id", F.lit("cand_req").alias("kind"), "symbol")
        )
        .unionByName(prof.withColumn("kind", F.lit("prof_load")))
        .unionByName(prof.withColumn("kind", F.lit("prof_req")))
        .unionByName(
            errors.where(F.col("endpoint") == "profile").select("job_run_id", F.lit("prof_req").alias("kind"), "symbol")
        )
        # Runs of which only errors or invalid listing entries are known have a row too.
        .unionByName(errors.select("job_run_id", F.lit("seen").alias("kind"), F.lit(None).cast("string").alias("symbol")))
        .unionByName(land.landed_symbols.select("job_run_id", F.lit("seen").alias("kind"), F.lit(None).cast("string").alias("symbol")))
        .distinct()
    )

    def n(kind: str):
        return F.count(F.when((F.col("kind") == kind) & F.col("symbol").isNotNull(), 1)).alias(kind)

    counts = pairs.groupBy("job_run_id").agg(
        n("listed"), n("cand_req"), n("cand_load"), n("prof_req"), n("prof_load")
    )
    bars = (
        payloads.decode_candles(payloads.distinct_candle_rows(land.landed_candles))
        .where(~F.col("corrupt"))
        .groupBy("job_run_id")
        .agg(F.sum(F.coalesce(F.size("t"), F.lit(0))).alias("bars_received"))
    )
    return counts.join(bars, "job_run_id", "left").select(
        "job_run_id",
        F.col("listed").cast("long").alias("symbols_listed"),
        F.col("cand_req").cast("long").alias("candles_requested"),
        F.col("cand_load").cast("long").alias("candles_loaded"),
        F.col("prof_req").cast("long").alias("profiles_requested"),
        F.col("prof_load").cast("long").alias("profiles_loaded"),
        F.coalesce("bars_received", F.lit(0)).cast("long").alias("bars_received"),
    )


def fetch_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Every vendor request of every run: loaded or skipped (failed for the
    listing), with its rate-limited, error and no-response attempts."""
    land = LoadContext(spark, root).landing
    errors = land.fetch_errors.distinct().select(
        "job_run_id",
        "endpoint",
        "symbol",
        F.coalesce(F.col("status") == 429, F.lit(False)).cast("int").alias("rate_limited"),
        (F.col("status").isNotNull() & (F.col("status") != 429)).cast("int").alias("other_errors"),
        F.col("status").isNull().cast("int").alias("no_response"),
        F.lit(0).alias("loaded"),
    )

    def landed(df: DataFrame, endpoint: str, symbol) -> DataFrame:
        return df.select(
            "job_run_id",
            F.lit(endpoint).alias("endpoint"),
            symbol.alias("symbol"),
            F.lit(0).alias("rate_limited"),
            F.lit(0).alias("other_errors"),
            F.lit(0).alias("no_response"),
            F.lit(1).alias("loaded"),
        ).distinct()

    requests = (
        errors.unionByName(landed(land.landed_symbols, "symbols", F.lit(None).cast("string")))
        .unionByName(landed(land.landed_candles, "candles", F.col("symbol")))
        .unionByName(landed(land.landed_profiles, "profile", F.col("symbol")))
    )
    agg = requests.groupBy("job_run_id", "endpoint", "symbol").agg(
        F.sum("rate_limited").cast("long").alias("rate_limited"),
        F.sum("other_errors").cast("long").alias("other_errors"),
        F.sum("no_response").cast("long").alias("no_response"),
        F.max("loaded").alias("loaded"),
    )
    errors_n = F.col("rate_limited") + F.col("other_errors") + F.col("no_response")
    return agg.select(
        "job_run_id",
        "endpoint",
        "symbol",
        (errors_n + F.col("loaded")).cast("long").alias("attempts"),
        "rate_limited",
        "other_errors",
        "no_response",
        F.when(F.col("loaded") == 1, F.lit("loaded"))
        .when(F.col("endpoint") == "symbols", F.lit("failed"))
        .otherwise(F.lit("skipped"))
        .alias("outcome"),
    )


def repeated_bar_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Timestamps repeated inside one payload, with the surviving close and the range of closes.

    A run has one payload per symbol, so only payloads that repeat a timestamp are taken apart."""
    land = LoadContext(spark, root).landing
    bars = payloads.unnest_candles(land.landed_candles, repeated_only=True)
    return (
        bars.groupBy("job_run_id", "symbol", "timestamp")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.max_by("close", "position").alias("kept_close"),
            F.min("close").alias("min_close"),
            F.max("close").alias("max_close"),
        )
        .where(F.col("copies") > 1)
    )


def volume_precision_loss(spark: SparkSession, root: str) -> DataFrame:
    """Landed volumes that single precision cannot store exactly."""
    land = LoadContext(spark, root).landing
    decoded = payloads.decode_candles(payloads.distinct_candle_rows(land.landed_candles), "double")
    valid = payloads.check_arrays(decoded.where(~F.col("corrupt"))).where(F.col("valid") & (F.col("n_bars") > 0))
    bars = valid.select(
        "job_run_id",
        "symbol",
        F.explode(F.arrays_zip(F.col("t").alias("t"), F.col("volume").alias("v"))).alias("b"),
    )
    return (
        bars.where(F.col("b.v").isNotNull() & (F.col("b.v") != F.col("b.v").cast("float").cast("double")))
        .select(
            "job_run_id",
            "symbol",
            epoch_to_instant("b.t").alias("timestamp"),
            F.col("b.v").alias("landed_volume"),
            F.col("b.v").cast("float").alias("stored_volume"),
        )
        .distinct()
    )


# ---------------------------------------------------------------- listings

def _listing_sets(ctx: LoadContext) -> DataFrame:
    """Distinct typed symbols per successful run that landed listing rows."""
    ok = ledger_ops.successful_runs(ctx.ledger)
    typed = payloads.typed_symbols(
        payloads.valid_symbols(payloads.decode_symbols(ctx.landing.landed_symbols))
    ).select("job_run_id", "symbol").distinct()
    return typed.join(ok, "job_run_id")


def _listing_runs(ctx: LoadContext) -> DataFrame:
    ok = ledger_ops.successful_runs(ctx.ledger)
    with_rows = ctx.landing.landed_symbols.select("job_run_id").distinct()
    return ok.join(with_rows, "job_run_id", "left_semi")


def listing_changes(spark: SparkSession, root: str) -> DataFrame:
    """Symbols added to or removed from the listing between consecutive
    successful listing runs."""
    ctx = LoadContext(spark, root)
    sets = _listing_sets(ctx).select("job_run_id", "symbol")
    pairs = previous_run(_listing_runs(ctx)).select("job_run_id", "prev_run_id")
    previous = sets.withColumnRenamed("job_run_id", "prev_run_id").join(pairs, "prev_run_id").select(
        "job_run_id", "symbol"
    )
    current = sets.join(pairs.select("job_run_id"), "job_run_id")
    added = current.join(previous, ["job_run_id", "symbol"], "left_anti").withColumn("change", F.lit("added"))
    removed = previous.join(current, ["job_run_id", "symbol"], "left_anti").withColumn("change", F.lit("removed"))
    return added.unionByName(removed)


def latest_listing_run(ctx: LoadContext) -> ledger_ops.RunRef | None:
    """The last successful run, in run order, with landed listing rows."""
    row = _listing_runs(ctx).agg(F.max(F.struct("run_created", "job_run_id")).alias("r")).first()
    if row is None or row["r"] is None:
        return None
    return ledger_ops.RunRef(int(row["r"]["job_run_id"]), row["r"]["run_created"])


def latest_listing(ctx: LoadContext) -> DataFrame:
    """Distinct typed symbols of the latest successful listing run."""
    run = latest_listing_run(ctx)
    if run is None:
        return ctx.spark.createDataFrame([], "symbol string")
    rows = ctx.landing.landed_symbols.where(F.col("job_run_id") == F.lit(run.id))
    typed = payloads.typed_symbols(payloads.valid_symbols(payloads.decode_symbols(rows)))
    return typed.select("symbol").distinct()


def delisted_symbols(spark: SparkSession, root: str) -> DataFrame:
    """Staged symbols missing from the latest listing: kept, no longer fetched."""
    ctx = LoadContext(spark, root)
    stored = ctx.current_symbols().select("symbol")
    gone = stored.join(latest_listing(ctx), "symbol", "left_anti")
    last_listed = _listing_sets(ctx).groupBy("symbol").agg(
        F.max(F.struct("run_created", "job_run_id")).getField("job_run_id").alias("last_listed_run")
    )
    latest = ctx.current_candles().groupBy("symbol").agg(F.max("timestamp").alias("latest_timestamp"))
    return gone.join(last_listed, "symbol", "left").join(latest, "symbol", "left").select(
        "symbol", "last_listed_run", "latest_timestamp"
    )


def missing_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Staged symbols without a company profile, or with only an empty one."""
    ctx = LoadContext(spark, root)
    profiles = ctx.current_profiles().select("symbol", "name", "ticker")
    joined = ctx.current_symbols().select("symbol").join(profiles, "symbol", "left")
    reason = (
        F.when(F.col("ticker").isNull() & F.col("name").isNull(), F.lit("no_profile"))
        .when((F.col("name") == "") & (F.col("ticker") == ""), F.lit("empty_profile"))
    )
    return joined.select("symbol", reason.alias("reason")).where(F.col("reason").isNotNull())


def ticker_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Profiles whose vendor ticker differs from the symbol they are stored under."""
    profiles = LoadContext(spark, root).current_profiles()
    return profiles.where((F.col("ticker") != "") & (F.col("ticker") != F.col("symbol"))).select(
        "symbol", "ticker", "name"
    )
