"""The candle stream against the batch jobs, and the vendor fetch's retries."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
from candlekeep.plans import fetching
from candlekeep.schemas import JOB_RUNS_SCHEMA
from candlekeep.sources import fetch as vendor


def _made_up_vendor(request, attempt):
    # Responses invented for the test: A is rate limited once, B always
    # fails, C gets no answer once.
    symbol = request["symbol"]
    if symbol == "A":
        return (429, None, "429 Too Many Requests") if attempt == 1 else (200, '{"s":"ok"}', None)
    if symbol == "B":
        return 500, None, "500 Internal Server Error"
    if attempt == 1:
        raise TimeoutError("no response")
    return 200, '{"s":"ok"}', None


def test_fetch_retries_and_skips(spark):
    requests = spark.createDataFrame(
        [(7, "candles", s) for s in ("A", "B", "C")], "job_run_id bigint, endpoint string, symbol string"
    )
    policy = vendor.FetchPolicy(rate_per_second=None, initial_backoff_seconds=0.0, max_attempts=3, partitions=2)
    attempts = vendor.fetch(requests, _made_up_vendor, policy).cache()
    rows = {(r.symbol, r.attempt): (r.status, r.loaded) for r in attempts.collect()}
    assert rows == {
        ("A", 1): (429, False), ("A", 2): (200, True),
        ("B", 1): (500, False), ("B", 2): (500, False), ("B", 3): (500, False),
        ("C", 1): (None, False), ("C", 2): (200, True),
    }
    landed = sorted(r.symbol for r in vendor.landed_candles(attempts).collect())
    assert landed == ["A", "C"]
    assert vendor.failed_attempts(attempts).count() == 5
    attempts.unpersist()


def test_a_replayed_request_ends_with_its_last_recorded_attempt(spark):
    # Made-up answers: A fails once and is then loaded, B only fails.
    requests = spark.sql("""
        select 7L job_run_id, 'candles' endpoint, symbol, recorded from values
            ('A', array(named_struct('status', 429, 'body', null, 'message', 'wait'), named_struct('status', 200, 'body', '{}', 'message', null))),
            ('B', array(named_struct('status', 500, 'body', cast(null as string), 'message', 'error'))) as t(symbol, recorded)
    """)
    policy = vendor.FetchPolicy(rate_per_second=None, initial_backoff_seconds=0.0, max_attempts=5, partitions=1)
    attempts = vendor.fetch(requests, fetching.replay_transport, policy)
    assert sorted((r.symbol, r.attempt, r.status) for r in attempts.collect()) == [("A", 1, 429), ("A", 2, 200), ("B", 1, 500)]


def test_profiles_are_fetched_though_a_request_only_failed(spark, scratch_dir):
    # A made-up run: A's profile is landed after one error, B has errors only.
    day = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    tables = {
        "job_runs": ([(1, 1, day, day, True)], JOB_RUNS_SCHEMA),
        "landed_profiles": ([(1, "A", '{"ticker":"A"}')], "job_run_id long, symbol string, data string"),
        "fetch_errors": (
            [(1, "profile", s, 1, day, 500, "error") for s in "AB"],
            "job_run_id long, endpoint string, symbol string, attempt int, sent_at timestamp, status int, message string",
        ),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch_dir}/{name}.parquet")
    assert [tuple(r) for r in fetching.fetch_profiles(spark, scratch_dir).collect()] == [(1, "A", '{"ticker":"A"}')]


def test_a_task_passes_answers_on_before_it_holds_too_many():
    # Made-up requests, of which each is answered at once.
    requests = pd.DataFrame({"job_run_id": 1, "endpoint": "profile", "symbol": [f"S{n}" for n in range(2 * vendor.ANSWERS + 5)]})
    policy = vendor.FetchPolicy(rate_per_second=None)
    frames = list(vendor._attempts(lambda request, attempt: (200, "{}", None), policy)(iter([requests])))
    assert [len(f) for f in frames] == [vendor.ANSWERS, vendor.ANSWERS, 5]
    assert pd.concat(frames)["symbol"].tolist() == requests["symbol"].tolist()
