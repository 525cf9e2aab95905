"""Properties of the replay engine and of the job plans."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from candlekeep.operators import history

UTC = dt.timezone.utc

offers_strategy = st.lists(
    st.tuples(
        st.integers(min_value=1, max_value=6),  # run
        st.sampled_from(["A", "B", " A", "a"]),  # key, case and spaces count
        st.one_of(st.none(), st.sampled_from([0.0, 1.0, 0.1, 2.5])),  # value
    ),
    min_size=1,
    max_size=30,
    unique_by=lambda t: (t[0], t[1]),
)


def _python_replay(offers, created):
    state = {}
    for run in sorted({o[0] for o in offers}, key=lambda r: (created[r], r)):
        for _, key, value in sorted(o for o in offers if o[0] == run):
            import numpy as np

            v = None if value is None else float(np.float32(value))
            if key not in state:
                state[key] = {"job_run_id": run, "v": v, "created": created[run], "modified": created[run]}
            elif state[key]["v"] != v:
                state[key].update(job_run_id=run, v=v, modified=created[run])
    return state


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(offers=offers_strategy, order=st.permutations([1, 2, 3, 4, 5, 6]))
def test_replay_equals_applying_runs_one_by_one(spark, offers, order):
    # Run ids are deliberately not in time order.
    created = {run: dt.datetime(2021, 1, 1 + pos, tzinfo=UTC) for pos, run in enumerate(order)}
    df = spark.createDataFrame(offers, "job_run_id bigint, symbol string, v double").selectExpr(
        "job_run_id", "symbol", "cast(v as float) as v"
    )
    runs = spark.createDataFrame(list(created.items()), "job_run_id bigint, run_created timestamp")
    got = {
        r.symbol: r
        for r in history.current_state(history.replay(df, runs, ["symbol"], ["v"]), ["symbol"], ["v"]).collect()
    }
    want = _python_replay(offers, created)
    assert set(got) == set(want)
    for key, row in want.items():
        g = got[key]
        assert g.job_run_id == row["job_run_id"]
        assert (g.v is None and row["v"] is None) or g.v == row["v"]
        assert g.created.replace(tzinfo=UTC) == row["created"] and g.modified.replace(tzinfo=UTC) == row["modified"]


PYTHON_NODES = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")
