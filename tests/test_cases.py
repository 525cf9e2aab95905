"""Hand-made cases: window edges, payload decoding, request ranges, upsert rules."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from candlekeep.functions.columns import local_midnight_before
from candlekeep.operators import history, payloads, rolling
from candlekeep.plans.audit import load_coverage

UTC = dt.timezone.utc


def _ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s).replace(tzinfo=UTC)


def test_window_edges(spark):
    rows = [
        ("A", _ts("2020-01-01"), 20.0, 5.0, 100.0),
        ("A", _ts("2020-06-01"), 12.0, 8.0, None),
        ("A", _ts("2020-12-30"), 11.0, 9.0, 300.0),
        ("A", _ts("2020-12-31"), 10.0, 7.0, 500.0),
    ]
    df = spark.createDataFrame(rows, "symbol string, timestamp timestamp, high float, low float, volume float")
    df = df.select(
        "*",
        F.lit(1.0).cast("float").alias("open"),
        F.lit(1.0).cast("float").alias("close"),
        F.current_timestamp().alias("created"),
        F.current_timestamp().alias("modified"),
    )
    out = rolling.rolling_52wk(df).orderBy("timestamp").collect()
    got = [(r.high_52wk, r.low_52wk, r.volume_52wk_avg, r.timestamp_52wk_count) for r in out]
    assert got == [(20, 5, 100, 1), (20, 5, 100, 2), (20, 5, 200, 3), (12, 7, 400, 3)]


def test_windows_over_several_blocks(spark):
    """Random days over five years, some exactly 364 days apart, with absent measures, against a plain loop."""
    rng = random.Random(3)
    days = {s: sorted(rng.sample(range(1800), 60)) for s in ("A", "B")}
    days["A"] = sorted({*days["A"], *[d + 364 for d in days["A"][::3]]})
    start = _ts("2018-01-01")
    values = [None, *map(float, range(1, 9))]
    rows = [(s, start + dt.timedelta(days=d), *rng.choices(values, k=3)) for s in days for d in days[s]]
    df = spark.createDataFrame(rows, "symbol string, timestamp timestamp, high float, low float, volume float")
    df = df.selectExpr("*", "cast(1 as float) open", "cast(1 as float) close", "timestamp created", "timestamp modified")
    got = {(r.symbol, r.created): (r.high_52wk, r.low_52wk, r.volume_52wk_avg, r.timestamp_52wk_count) for r in rolling.rolling_52wk(df).collect()}
    assert len(got) == len(rows)
    for symbol, day, *_ in rows:
        window = [r for r in rows if r[0] == symbol and dt.timedelta(0) <= day - r[1] <= dt.timedelta(days=364)]
        highs, lows, volumes = ([r[i] for r in window if r[i] is not None] for i in (2, 3, 4))
        high, low, mean, n = got[symbol, day.replace(tzinfo=None)]
        assert (high, low, n) == (max(highs, default=None), min(lows, default=None), len(window))
        assert mean == (pytest.approx(sum(volumes) / len(volumes)) if volumes else None)


def test_listing_validity_keeps_spaces_and_case(spark):
    # Made-up listing entries for the test.
    rows = [(1, None, '{"symbol":"A"}'), (1, None, '{"symbol":""}'), (1, None, "{}"),
            (1, None, '{"symbol":" "}'), (1, None, '{"symbol":"a","displaySymbol":"a"}'), (1, None, '{"symbol":"B"')]
    df = spark.createDataFrame(rows, "job_run_id bigint, symbol string, data string")
    decoded = payloads.decode_symbols(df)
    assert decoded.where("corrupt").count() == 1
    typed = payloads.typed_symbols(payloads.valid_symbols(decoded)).orderBy("symbol").collect()
    assert [(r.symbol, r.display_symbol, r.description) for r in typed] == [(" ", "", ""), ("A", "", ""), ("a", "a", "")]


def test_repeated_symbol_breaks_the_listing(spark):
    rows = [(1, "X", '{"symbol":"X","description":"one"}'), (1, "X", '{"symbol":"X","description":"two"}'),
            (2, "X", '{"symbol":"X"}'), (2, "X", '{"symbol":"X"}'),
            (3, "X", '{"symbol":"X"}'), (3, None, '{"symbol":""}'), (3, None, '{"symbol":""}')]
    df = spark.createDataFrame(rows, "job_run_id bigint, symbol string, data string")
    # Runs 1 and 2 name X twice, whether the entries differ or not, and offer
    # nothing; what run 3 repeats isn't a valid entry.
    assert [(r.job_run_id, r.symbol) for r in payloads.offered_symbols(df).collect()] == [(3, "X")]
    assert {r.job_run_id for r in payloads.duplicate_listing_symbols(df).collect()} == {1, 2}


def test_only_whole_json_objects_are_decoded(spark):
    # Bodies damaged on purpose for the test.
    corrupt = [None, "", " ", "null", "5", "[1]", '{"name":"x"', '{"name":"x"} junk', '{"name":"x"}{"name":"y"}',
               '{"name":"x"},{"name":"y"}', '{"name":"x"}]', '{"name":"x"}}', "{'name':'x'}", '{"marketCapitalization":NaN}']
    sound = {' {"name":"x"}\n': ("x", None), "{}": (None, None), '{"name":"x","marketCapitalization":"12"}': ("x", None),
             '{"name":"x","marketCapitalization":12}': ("x", 12.0), '{"name":null,"marketCapitalization":[1]}': (None, None)}
    rows = [(1, "P", body) for body in [*corrupt, *sound]]
    df = spark.createDataFrame(rows, "job_run_id bigint, symbol string, data string")
    decoded = payloads.decode_profiles(df).collect()
    assert [r.corrupt for r in decoded] == [True] * len(corrupt) + [False] * len(sound)
    assert [(r.name, r.market_capitalization) for r in decoded[len(corrupt):]] == list(sound.values())
    assert all(r.name is None for r in decoded[: len(corrupt)])


def test_an_array_of_another_type_is_absent(spark):
    rows = [(1, "A", '{"s":"ok","t":["x"],"o":[1]}'), (1, "B", '{"s":"ok","t":[1]} junk')]
    df = spark.createDataFrame(rows, "job_run_id bigint, symbol string, data string").select(
        "job_run_id", "symbol", F.lit(None).cast("timestamp").alias("from_ts"),
        F.lit(None).cast("timestamp").alias("to_ts"), "data",
    )
    a, b = payloads.decode_candles(df).orderBy("symbol").collect()
    assert (a.corrupt, a.status, a.t, a.open) == (False, "ok", None, [1.0])
    assert (b.corrupt, b.status, b.t) == (True, None, None)


def test_coverage_has_runs_with_invalid_entries_only(spark, scratch_dir):
    symbols = [(5, None, '{"symbol":""}')]
    empty = {
        "landed_candles": "job_run_id bigint, symbol string, from_ts timestamp, to_ts timestamp, data string",
        "landed_profiles": "job_run_id bigint, symbol string, data string",
        "fetch_errors": "job_run_id bigint, endpoint string, symbol string",
    }
    spark.createDataFrame(symbols, "job_run_id bigint, symbol string, data string").write.parquet(f"{scratch_dir}/landed_symbols.parquet")
    for name, schema in empty.items():
        spark.createDataFrame([], schema).write.parquet(f"{scratch_dir}/{name}.parquet")
    assert [tuple(r) for r in load_coverage(spark, scratch_dir).collect()] == [(5, 0, 0, 0, 0, 0, 0)]


def test_candle_array_checks(spark):
    rows = [
        (1, "E", '{"t":[],"o":[1,2]}'),
        (1, "F", '{"t":[1,2],"o":[1,2],"h":[1],"l":[1,2],"c":[1,2],"v":[1]}'),
        (1, "G", '{"t":[1,2],"h":[1,2],"l":[1,2],"c":[1,2],"v":[1,2]}'),
        (1, "H", '{"t":[86400,86400],"o":[1,1],"h":[1,1],"l":[1,1],"c":[1,2],"v":[16777217,null]}'),
    ]
    df = spark.createDataFrame(rows, "job_run_id bigint, symbol string, data string").select(
        "job_run_id", "symbol", F.lit(None).cast("timestamp").alias("from_ts"),
        F.lit(None).cast("timestamp").alias("to_ts"), "data",
    )
    checked = {r.symbol: (r.n_bars, r.mismatch, r.valid) for r in payloads.checked_candle_payloads(df).collect()}
    assert checked == {"E": (0, None, True), "F": (2, "high", False), "G": (2, "open", False), "H": (2, None, True)}
    bars = payloads.last_write_wins(payloads.unnest_candles(df)).collect()
    assert len(bars) == 1
    assert bars[0].close == 2.0 and bars[0].volume == 0.0
    both = payloads.unnest_candles(df).orderBy("position").collect()
    assert both[0].volume == 16777216.0


def test_profile_defaults_and_dates(spark):
    rows = [(1, "P", "{}"), (1, "Q", '{"ipo":"1980-12-12","ticker":"QQ"}'), (1, "R", '{"ipo":""}'),
            (1, "S", '{"ipo":"2020-02-30"}')]
    df = spark.createDataFrame(rows, "job_run_id bigint, symbol string, data string")
    out = {r.symbol: r for r in payloads.typed_profiles(df).collect()}
    assert out["P"].name == "" and out["P"].market_capitalization == 0.0 and out["P"].ipo is None
    assert out["Q"].ipo == dt.date(1980, 12, 12) and out["Q"].ticker == "QQ"
    assert out["R"].ipo is None and out["S"].ipo is None


def test_null_safe_change_detection(spark):
    rows = [(1, "K", None), (2, "K", None), (3, "K", 1.0), (4, "K", None)]
    offers = spark.createDataFrame(rows, "job_run_id bigint, symbol string, v float")
    runs = spark.createDataFrame(
        [(i, _ts(f"2021-01-0{i}")) for i in range(1, 5)], "job_run_id bigint, run_created timestamp"
    )
    replayed = history.replay(offers, runs, ["symbol"], ["v"]).orderBy("job_run_id").collect()
    assert [r.action for r in replayed] == ["inserted", "unchanged", "updated", "updated"]


def test_request_range_end_is_local_midnight_before(spark):
    cases = [
        ("2021-01-10 07:00:00", "2021-01-09 06:00:00"),
        ("2021-01-10 01:00:00", "2021-01-08 06:00:00"),
        ("2021-03-16 12:00:00", "2021-03-15 05:00:00"),
    ]
    df = spark.createDataFrame([(_ts(a),) for a, _ in cases], "now timestamp")
    got = [r[0] for r in df.select(local_midnight_before("now", "America/Chicago")).collect()]
    want = [_ts(b) for _, b in cases]
    assert [g.astimezone(UTC) if g.tzinfo else g.replace(tzinfo=UTC) for g in got] == want


def test_trailing_windows_sort_once(spark):
    """A task's memory holds one sorted copy of its candles, not one for each direction."""
    df = spark.createDataFrame([("A", _ts("2020-01-01"))], "symbol string, timestamp timestamp")
    df = df.selectExpr("*", *[f"cast(1 as float) {c}" for c in ("open", "high", "low", "close", "volume")], "timestamp created", "timestamp modified")
    plan = rolling.rolling_52wk(df)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [") == 1


def test_window_of_a_candle_without_time(spark):
    rows = [("A", None, 9.0), ("A", _ts("2020-01-01"), 1.0), ("A", _ts("2020-01-02"), 2.0)]
    df = spark.createDataFrame(rows, "symbol string, timestamp timestamp, high float")
    df = df.selectExpr("*", *[f"high as {c}" for c in ("open", "low", "close", "volume")], "timestamp created", "timestamp modified")
    got = {r.high: (r.high_52wk, r.timestamp_52wk_count) for r in rolling.rolling_52wk(df).collect()}
    assert got == {9: (9, 1), 1: (1, 1), 2: (2, 2)}


def test_replay_shuffles_each_value_once(spark):
    offers = spark.createDataFrame([(1, "A", 1.0), (2, "A", None), (3, "A", None), (4, "A", 2.0)], "job_run_id long, symbol string, close float")
    runs = offers.selectExpr("job_run_id", "timestamp_seconds(job_run_id) run_created")
    replayed = history.replay(offers, runs, ["symbol"], ["close"])
    assert [r.action for r in replayed.orderBy("job_run_id").collect()] == ["inserted", "updated", "unchanged", "updated"]
    before_sort = replayed._jdf.queryExecution().executedPlan().toString().split("Sort [symbol")[1]
    assert "struct(close" not in before_sort


def test_only_payloads_that_repeat_a_timestamp(spark):
    # Made-up payloads for the test.
    body = '{{"s":"ok","t":[{}],"o":[1,2],"h":[1,2],"l":[1,2],"c":[1,2],"v":[1,2]}}'
    rows = [(1, "A", body.format("60,60")), (1, "B", body.format("60,120"))]
    df = spark.createDataFrame(rows, "job_run_id long, symbol string, data string").selectExpr("*", "timestamp_seconds(0) from_ts", "timestamp_seconds(0) to_ts")
    assert [(r.symbol, r.close) for r in payloads.unnest_candles(df, repeated_only=True).orderBy("position").collect()] == [("A", 1), ("A", 2)]


def test_bodies_are_shuffled_once_and_two_bodies_of_a_run_offer_nothing(spark):
    # Made-up payloads: B lands another range, C a second body, D a missing one; A only repeats its row.
    body, other = '{"s":"ok","t":[60],"o":[1],"h":[2],"l":[1],"c":[2],"v":[5]}', '{"s":"ok","t":[90],"o":[1],"h":[2],"l":[1],"c":[2],"v":[5]}'
    a, b = _ts("2020-01-01"), _ts("2020-01-02")
    rows = [(1, "A", a, b, body), (1, "A", a, b, body), (1, "B", a, b, body), (1, "B", b, b, body), (1, "C", a, b, body), (1, "C", a, b, other), (1, "D", a, b, body), (1, "D", a, b, None)]
    landed = spark.createDataFrame(rows, "job_run_id long, symbol string, from_ts timestamp, to_ts timestamp, data string")
    bars = payloads.last_write_wins(payloads.unnest_candles(landed))
    assert bars._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert [(r.symbol, r.high) for r in bars.collect()] == [("A", 2.0)]


def test_bodies_are_not_sorted_by_the_tasks_that_read_them(spark):
    landed = spark.createDataFrame([(1, "A", _ts("2020-01-01"), _ts("2020-01-02"), "{}")], "job_run_id long, symbol string, from_ts timestamp, to_ts timestamp, data string")
    for rows in (payloads.single_candle_rows(landed), payloads.typed_profiles(landed)):
        read = rows._jdf.queryExecution().executedPlan().toString().split("Exchange hashpartitioning")
        assert len(read) == 2 and "Sort" not in read[1] and "Aggregate" not in read[1]


def test_many_rows_of_one_run_and_symbol(spark):
    # Made-up bodies: of many equal rows, B has one with another body and C one without any; D is landed twice.
    body, many = '{"s":"ok"}', payloads.CROWDED_ROWS
    rows = [(1, symbol, body) for symbol in ("A", "B", "C", None) for _ in range(many)]
    rows += [(1, "A", body), (1, "B", '{"s":"no_data"}'), (1, "C", None), (1, None, body), (1, "D", body), (1, "D", body), (2, "A", body)]
    landed = spark.createDataFrame(rows, "job_run_id long, symbol string, data string").selectExpr("*", "timestamp_seconds(0) from_ts", "timestamp_seconds(60) to_ts")
    single = {(r.job_run_id, r.symbol, r.data) for r in payloads.single_candle_rows(landed).collect()}
    assert single == {(1, "A", body), (1, None, body), (1, "D", body), (2, "A", body)}
    profiles = payloads.typed_profiles(landed).collect()
    assert sorted((r.job_run_id, r.symbol or "") for r in profiles) == [(1, ""), (1, "A"), (1, "D"), (2, "A")]


def test_statistics_carry_the_run_of_each_candle(spark):
    columns = "symbol string, timestamp timestamp, open float, high float, low float, close float, volume float, created timestamp, modified timestamp"
    days = [_ts(f"2020-01-0{n}") for n in (3, 1, 2)]
    candles = spark.createDataFrame([(s, d, 1.0, 2.0, 1.0, 2.0, 5.0, d, d) for s in "AB" for d in days], columns)
    runs = spark.createDataFrame([("A", days[0], 7), ("A", days[1], 8)], "symbol string, timestamp timestamp, job_run_id long")
    got = {(r.symbol, r.timestamp.day): (r.job_run_id, r.timestamp_52wk_count) for r in rolling.rolling_52wk(candles, runs).collect()}
    assert got == {("A", 1): (8, 1), ("A", 2): (None, 2), ("A", 3): (7, 3), ("B", 1): (None, 1), ("B", 2): (None, 2), ("B", 3): (None, 3)}


def test_greatest_value_before_a_candle_leaves_the_candle_out():
    rng = np.random.default_rng(5)
    span = rolling.SPAN_MICROS
    time = np.unique(np.concatenate([rng.integers(-2 * span, 3 * span, 60), [0, span, 2 * span], 9 * span + np.arange(3)]))
    values = np.where(rng.random(len(time)) < 0.2, np.nan, rng.random(len(time)))
    expected = [np.fmax.reduce(values[(time >= t - span) & (time < t)], initial=np.nan) for t in time]
    np.testing.assert_array_equal(rolling.before_window(np.fmax, values, time), expected)


def test_a_stored_replay_holds_values_once(spark):
    offers = spark.createDataFrame([(1, "A", 1.0), (2, "A", 1.0), (3, "A", 2.0)], "job_run_id long, k string, v float")
    runs = spark.createDataFrame([(n, _ts(f"2020-01-0{n}")) for n in (1, 2, 3)], "job_run_id long, run_created timestamp")
    replayed = history.replay(offers, runs, ["k"], ["v"])
    stored = history.as_stored(replayed, ["k"], ["v"])
    assert stored.schema["last_change"].dataType.names == ["job_run_id", "run_created"]
    assert [(r.job_run_id, r.v, r.last_change.job_run_id) for r in stored.orderBy("job_run_id").collect()] == [(1, 1.0, 1), (2, 1.0, 1), (3, 2.0, 3)]
    state = history.state_with_lineage(stored, ["k"], ["v"])
    assert state.drop("first_run_id").collect() == history.current_state(replayed, ["k"], ["v"]).collect()
