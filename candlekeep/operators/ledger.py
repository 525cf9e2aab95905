"""The run ledger: fold the append-only open/close rows into one state per run.

A run appends an open row (success NULL) when it starts and a closing row with
success true or false when it ends; a crashed run keeps only its open row. The
state of a run is its row with the latest ``modified``; among rows tied on
``modified`` a non-NULL success beats NULL and false beats true. Runs are
ordered by ``created``, then ``id`` (ids are not ordered by time across
deployments).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SUCCEEDED = "succeeded"
FAILED = "failed"
OPEN = "open"


def fold_ledger(job_runs: DataFrame) -> DataFrame:
    """One row per run id: id, job_definition_id, created, success, ended, status.

    A grouped max over a struct whose first fields are the tie-break order;
    exact repeated rows collapse in the partial aggregate before the shuffle.
    """
    rank = (
        F.when(F.col("success").isNull(), 0)
        .when(F.col("success"), 1)
        .otherwise(2)
    )
    latest = F.max(
        F.struct(
            F.col("modified").alias("modified"),
            rank.alias("rank"),
            F.col("job_definition_id").alias("job_definition_id"),
            F.col("created").alias("created"),
            F.col("success").alias("success"),
        )
    ).alias("s")
    folded = job_runs.groupBy("id").agg(latest)
    return folded.select(
        "id",
        F.col("s.job_definition_id").alias("job_definition_id"),
        F.col("s.created").alias("created"),
        F.col("s.success").alias("success"),
        F.when(F.col("s.success").isNotNull(), F.col("s.modified")).alias("ended"),
        F.when(F.col("s.success"), F.lit(SUCCEEDED))
        .when(~F.col("s.success"), F.lit(FAILED))
        .otherwise(F.lit(OPEN))
        .alias("status"),
    )


def successful_runs(ledger: DataFrame) -> DataFrame:
    """Ids and created times of runs whose state is 'succeeded'."""
    return ledger.where(F.col("status") == SUCCEEDED).select(
        F.col("id").alias("job_run_id"), F.col("created").alias("run_created")
    )


@dataclass(frozen=True)
class RunRef:
    """One run, identified by id and placed in run order by its created time."""

    id: int
    created: object  # datetime

    def order_key(self) -> Column:
        return F.struct(F.lit(self.created).alias("created"), F.lit(self.id).alias("id"))


def order_key(created: str = "run_created", run_id: str = "job_run_id") -> Column:
    return F.struct(F.col(created).alias("created"), F.col(run_id).alias("id"))


def before(run: RunRef, created: str = "run_created", run_id: str = "job_run_id") -> Column:
    """Rows of runs ordered strictly before ``run``."""
    return order_key(created, run_id) < run.order_key()


def at_or_before(run: RunRef, created: str = "run_created", run_id: str = "job_run_id") -> Column:
    return order_key(created, run_id) <= run.order_key()


def resolve_run(ledger: DataFrame, run_id: int) -> RunRef:
    """Look up one run's created time (a single-row result)."""
    row = ledger.where(F.col("id") == F.lit(run_id)).select("created").first()
    if row is None:
        raise ValueError(f"run {run_id} is not in the ledger")
    return RunRef(int(run_id), row["created"])


def latest_run_with_rows(ledger: DataFrame, *tables: DataFrame) -> RunRef:
    """The last run, in run order, that has rows in any of ``tables``.

    Each table contributes its distinct run ids (collapsed map-side), and only
    one row comes back to the driver.
    """
    ids = None
    for t in tables:
        part = t.select(F.col("job_run_id").alias("id")).distinct()
        ids = part if ids is None else ids.unionByName(part)
    last = (
        ledger.join(ids.distinct(), "id", "left_semi")
        .agg(F.max(F.struct("created", "id")).alias("r"))
        .first()
    )
    if last is None or last["r"] is None:
        raise ValueError("no run has landed rows")
    return RunRef(int(last["r"]["id"]), last["r"]["created"])


def runs_with_created(ledger: DataFrame) -> DataFrame:
    """All runs with their created time, for attaching run order to rows."""
    return ledger.select(
        F.col("id").alias("job_run_id"),
        F.col("created").alias("run_created"),
        "status",
    )
