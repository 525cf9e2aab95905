"""One whole run in one call: ask the vendor, land the answers, stage them and close the run.

The vendor is a function from requests (job_run_id, endpoint, symbol, from_ts, to_ts) to answers: endpoint, symbol
and data, one row per listing entry, candle body or profile, and none for a request that keeps
failing. ``from_transport`` makes one that sends each request from a Spark task; ``recorded`` answers with
the landed rows of an earlier run.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import local_midnight_before
from ..operators import payloads
from ..pipeline import Stager, StageStore
from ..schemas import DEFAULT_ZONE
from ..sources import fetch
from ..sources.landing import LandingStore
from ..sources.storage import materialize, new_state_dir
from ..sources.tables import Landing
from .context import LoadContext
from .load import store_before
from .validation import validation_failures
from .watermarks import after_watermark, resume_ranges

Vendor = Callable[[DataFrame], DataFrame]

RESULT = "endpoint string, symbol string, from_ts timestamp, to_ts timestamp, outcome string, rows_modified bigint"
_REQUEST = "job_run_id bigint, endpoint string, symbol string, from_ts timestamp, to_ts timestamp"


def from_transport(transport: fetch.Transport, policy: fetch.FetchPolicy = fetch.FetchPolicy()) -> Vendor:
    """A vendor reached through ``transport``, with the policy's rate and retries."""

    def ask(requests: DataFrame) -> DataFrame:
        # Written once: a plan that is run again must not send its requests again.
        attempts = materialize(fetch.fetch(requests, transport, policy))
        listing = fetch.landed_symbols(attempts).select(F.lit("symbols").alias("endpoint"), F.lit(None).cast("string").alias("symbol"), "data")
        others = attempts.where(F.col("loaded") & (F.col("endpoint") != "symbols")).select("endpoint", "symbol", F.col("body").alias("data"))
        return listing.union(others)

    return ask


def recorded(landing: Landing, run_id: int) -> Vendor:
    """The vendor as run ``run_id`` found it, whatever range is asked for."""
    parts = [
        landing.table(table).where(F.col("job_run_id") == F.lit(run_id)).select(F.lit(endpoint).alias("endpoint"), symbol.alias("symbol"), "data")
        for endpoint, table, symbol in (
            ("symbols", "landed_symbols", F.lit(None).cast("string")),
            ("candles", "landed_candles", F.col("symbol")),
            ("profile", "landed_profiles", F.col("symbol")),
        )
    ]

    def ask(requests: DataFrame) -> DataFrame:
        asked = requests.select(F.col("endpoint").alias("_endpoint"), F.col("symbol").alias("_symbol")).distinct()
        same = (F.col("endpoint") == F.col("_endpoint")) & F.col("symbol").eqNullSafe(F.col("_symbol"))
        return parts[0].union(parts[1]).union(parts[2]).join(asked, same, "left_semi")

    return ask


class VendorLoad:
    """Runs against a vendor, into a landing store and a store of staged tables that later sessions find again."""

    def __init__(self, spark: SparkSession, store: StageStore, landing: LandingStore, vendor: Vendor, zone: str = DEFAULT_ZONE):
        self.spark = spark
        self.stager = Stager(store)
        self.landing = landing
        self.vendor = vendor
        self.zone = zone

    def run(self, run_id: int, definition: int | None, created: int, now: _dt.datetime | None = None) -> DataFrame:
        """One row per request: its range, whether it was loaded or skipped, and how many staged rows it inserted or
        updated. Empty if the run fails. ``created`` is the run's start in epoch microseconds, ``now`` its end."""
        self.landing.reset()
        run = self.stager.open(run_id, definition, created)
        failed = self.spark.createDataFrame([], RESULT)

        # The listing first: it says what else to ask for.
        request = self.spark.createDataFrame([(run_id, "symbols", None, None, None)], _REQUEST)
        entries = self.vendor(request).select(F.lit(run_id).cast("long").alias("job_run_id"), F.get_json_object("data", "$.symbol").alias("symbol"), "data")
        self.landing.land("listing", {"landed_symbols": entries})
        listing = self.landing.table("landed_symbols")
        if listing.isEmpty() or not validation_failures(self.landing, run_id).isEmpty():
            self.stager.close(run, False, now)
            return failed
        self.stager.stage(run, "symbols", self.landing)

        symbols = payloads.valid_symbols(payloads.decode_symbols(listing)).select("symbol")
        marks = self.stager.store.current("candles", run.place).groupBy("symbol").agg(F.max("timestamp").alias("watermark"))
        last = local_midnight_before(F.timestamp_micros(F.lit(created)), self.zone)
        ranges = resume_ranges(symbols.join(marks, "symbol", "left"), after_watermark(), last)
        no_time = F.lit(None).cast("timestamp")
        requests = materialize(
            ranges.select(F.lit(run_id).cast("long").alias("job_run_id"), F.lit("candles").alias("endpoint"), "symbol", "from_ts", "to_ts").union(
                symbols.select(F.lit(run_id).cast("long"), F.lit("profile"), "symbol", no_time, no_time)
            )
        )
        answers = materialize(self.vendor(requests).join(requests, ["endpoint", "symbol"]))
        self.landing.land("answers", {"landed_candles": answers.where("endpoint = 'candles'"), "landed_profiles": answers.where("endpoint = 'profile'")})
        if not validation_failures(self.landing, run_id).isEmpty():
            self.stager.close(run, False, now)
            return failed
        self.stager.stage(run, "candles", self.landing)
        self.stager.stage(run, "profiles", self.landing)
        self.stager.refresh(run)
        self.stager.close(run, True, now)

        loaded = answers.select("endpoint", "symbol", F.lit("loaded").alias("outcome")).distinct()
        per_symbol = [
            self.stager.changed(run, table).groupBy("symbol").agg(F.count(F.lit(1)).alias("rows_modified")).withColumn("endpoint", F.lit(endpoint))
            for endpoint, table in (("candles", "candles"), ("profile", "profiles"))
        ]
        changed = per_symbol[0].union(per_symbol[1])
        others = requests.join(loaded, ["endpoint", "symbol"], "left").join(changed, ["endpoint", "symbol"], "left")
        first = self.spark.createDataFrame([("symbols", None, None, None, "loaded", run.counts["symbols"][1])], RESULT)
        return first.union(others.select("endpoint", "symbol", "from_ts", "to_ts", F.coalesce("outcome", F.lit("skipped")), F.coalesce("rows_modified", F.lit(0))))


def vendor_load(spark: SparkSession, root: str, run_id: int | None = None, state_dir: str | None = None) -> DataFrame:
    """Run ``run_id`` (default: the last run, in run order, that landed a listing) once more from the requests on, on the tables
    as they were before it, with its landed rows as the vendor's answers. Landing and staged tables go to ``state_dir`` (default: a new
    folder under the session's checkpoint directory)."""
    ctx = LoadContext(spark, root)
    run = ctx.run(run_id, ctx.landing.landed_symbols)
    entry = ctx.ledger.where(F.col("id") == F.lit(run.id)).select("job_definition_id", F.unix_micros("created")).first()
    path = state_dir or new_state_dir(spark, "vendor_load")
    store = store_before(ctx, run, f"{path}/stage")
    load = VendorLoad(spark, store, LandingStore(spark, f"{path}/landing"), recorded(ctx.landing, run.id))
    return load.run(run.id, *entry)
