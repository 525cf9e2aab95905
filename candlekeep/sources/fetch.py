"""Distributed requests to the market-data vendor.

A request DataFrame (one row per request) is spread over ``partitions``
tasks; each task sends its requests through a caller-supplied transport,
spacing them so that all tasks together respect the vendor's global rate,
and retries every failed attempt with exponential back-off until the retry
budget is spent. Every attempt becomes a row, so failures can be landed in
the error log and successes as landed bodies. This is the one place where
per-row Python runs: a request is an I/O call, not a column expression.

Tasks can be retried and lazy plans re-evaluated, so callers land the
responses once (``sources.landing``) and read everything else from landing.
Credentials belong in the transport, never in columns.
"""

from __future__ import annotations

import sys
import time
from collections.abc import Callable
from dataclasses import dataclass

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# transport(request, attempt) -> (status or None when no response, body or None, message or None),
# or None when it won't send the request again: its attempts so far are all there are.
Transport = Callable[[dict, int], tuple | None]

ATTEMPT_SCHEMA = (
    "job_run_id bigint, endpoint string, symbol string, from_ts timestamp, to_ts timestamp, "
    "attempt int, sent_at timestamp, status int, body string, message string, loaded boolean"
)

# Instants cross into Python as epoch microseconds: requests may start at the
# zero instant (year 1), outside what pandas timestamps hold.
_TASK_SCHEMA = (
    "job_run_id bigint, endpoint string, symbol string, from_us bigint, to_us bigint, "
    "attempt int, sent_us bigint, status int, body string, message string, loaded boolean"
)

#: A task passes its answers on once it holds so many, or bodies of so many characters.
ANSWERS = 1000
ANSWER_CHARACTERS = 1 << 24

REQUEST_COLUMNS = ("job_run_id", "endpoint", "symbol", "from_us", "to_us")


@dataclass(frozen=True)
class FetchPolicy:
    """Rate, timeout and retry settings of the vendor fetch.

    The defaults are the vendor's documented limits as the loader uses them:
    one request per second overall, retries with back-off from 1 s for at
    most 5 minutes per request.
    """

    rate_per_second: float | None = 1.0
    timeout_seconds: float = 30.0
    retry_budget_seconds: float = 300.0
    initial_backoff_seconds: float = 1.0
    max_attempts: int | None = None
    partitions: int = 8


def _frame(attempts: list[dict]) -> pd.DataFrame:
    frame = pd.DataFrame(attempts, columns=[f.split(" ")[0] for f in _TASK_SCHEMA.split(", ")])
    if len(frame):
        frame["status"] = frame["status"].astype("Int32")
        frame["attempt"] = frame["attempt"].astype("int32")
    return frame


def _attempts(transport: Transport, policy: FetchPolicy):
    interval = (policy.partitions / policy.rate_per_second) if policy.rate_per_second else 0.0

    def run(batches):
        next_slot = 0.0
        for pdf in batches:
            out, held = [], 0
            for request in pdf.to_dict("records"):
                started = time.monotonic()
                backoff = policy.initial_backoff_seconds
                attempt = 0
                while True:
                    attempt += 1
                    wait = next_slot - time.monotonic()
                    if wait > 0:
                        time.sleep(wait)
                    next_slot = time.monotonic() + interval
                    sent = time.time_ns() // 1000
                    try:
                        answer = transport(request, attempt)
                    except Exception as exc:  # a transport error is a failed attempt
                        answer = None, None, str(exc)
                    if answer is None:
                        break
                    status, body, message = answer
                    loaded = status == 200 and body is not None
                    out.append(
                        {
                            **{c: request.get(c) for c in REQUEST_COLUMNS},
                            "attempt": attempt,
                            "sent_us": sent,
                            "status": status,
                            "body": body if loaded else None,
                            "message": None if loaded else message,
                            "loaded": loaded,
                        }
                    )
                    if loaded:
                        break
                    elapsed = time.monotonic() - started
                    if policy.max_attempts is not None and attempt >= policy.max_attempts:
                        break
                    if elapsed + backoff > policy.retry_budget_seconds:
                        break
                    if backoff > 0:
                        time.sleep(backoff)
                    backoff *= 2
                held += len(out[-1]["body"] or "") if out else 0
                if held >= ANSWER_CHARACTERS or len(out) >= ANSWERS:
                    yield _frame(out)
                    out, held = [], 0
            yield _frame(out)

    return run


def _ship_by_value(*functions) -> None:
    """Pickle the modules defining the task code by value, so executors need
    no installed copy of them."""
    for fn in functions:
        module = sys.modules.get(getattr(fn, "__module__", ""), None)
        if module is not None and module.__name__.split(".")[0] == __name__.split(".")[0]:
            cloudpickle.register_pickle_by_value(module)


def fetch(requests: DataFrame, transport: Transport, policy: FetchPolicy = FetchPolicy()) -> DataFrame:
    """Every attempt of every request (see ATTEMPT_SCHEMA)."""
    _ship_by_value(_attempts, transport)
    def column(name: str, kind: str):
        return F.col(name) if name in requests.columns else F.lit(None).cast(kind).alias(name)

    shaped = requests.select(
        column("job_run_id", "bigint"),
        column("endpoint", "string"),
        column("symbol", "string"),
        F.unix_micros(column("from_ts", "timestamp")).alias("from_us"),
        F.unix_micros(column("to_ts", "timestamp")).alias("to_us"),
        *[c for c in requests.columns if c not in ("job_run_id", "endpoint", "symbol", "from_ts", "to_ts")],
    )
    attempts = shaped.repartition(policy.partitions).mapInPandas(
        _attempts(transport, policy), _TASK_SCHEMA
    )
    return attempts.select(
        "job_run_id", "endpoint", "symbol",
        F.timestamp_micros("from_us").alias("from_ts"),
        F.timestamp_micros("to_us").alias("to_ts"),
        "attempt",
        F.timestamp_micros("sent_us").alias("sent_at"),
        "status", "body", "message", "loaded",
    )


def failed_attempts(attempts: DataFrame) -> DataFrame:
    """Attempts that did not load, in the error-log layout."""
    return attempts.where(~F.col("loaded")).select(
        "job_run_id", "endpoint", "symbol", "attempt", "sent_at", "status", "message"
    )


def landed_symbols(attempts: DataFrame) -> DataFrame:
    """Listing bodies split into one landed row per entry, each entry's JSON
    text kept as received. Entries are landed as they come, invalid ones
    included; validation happens when the listing is staged."""
    entries = attempts.where(F.col("loaded") & (F.col("endpoint") == "symbols")).select(
        "job_run_id", F.explode(F.from_json("body", "array<string>")).alias("data")
    )
    return entries.select(
        "job_run_id", F.get_json_object("data", "$.symbol").alias("symbol"), "data"
    )


def landed_candles(attempts: DataFrame) -> DataFrame:
    """Candle bodies as received, under the requested symbol and range."""
    return attempts.where(F.col("loaded") & (F.col("endpoint") == "candles")).select(
        "job_run_id", "symbol", "from_ts", "to_ts", F.col("body").alias("data")
    )


def landed_profiles(attempts: DataFrame) -> DataFrame:
    """Profile bodies as received, under the requested symbol."""
    return attempts.where(F.col("loaded") & (F.col("endpoint") == "profile")).select(
        "job_run_id", "symbol", F.col("body").alias("data")
    )
