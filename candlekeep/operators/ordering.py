"""Placing runs next to each other in run order without a global window.

Runs are bucketed by the week they were created in; the previous run is
found inside the bucket, and the first run of a bucket takes the last run of
the nearest earlier bucket. The bucket table is bounded by the calendar, so
no step sorts all runs in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def previous_run(runs: DataFrame) -> DataFrame:
    """For each run (job_run_id, run_created): ``prev_run_id``, the run just
    before it in run order among ``runs``, or NULL for the first."""
    bucketed = runs.select(
        "job_run_id", "run_created", F.date_trunc("week", "run_created").alias("_bucket")
    )
    inner = Window.partitionBy("_bucket").orderBy("run_created", "job_run_id")
    local = bucketed.withColumn("_prev", F.lag("job_run_id").over(inner))
    last_per_bucket = bucketed.groupBy("_bucket").agg(
        F.max(F.struct("run_created", "job_run_id")).getField("job_run_id").alias("_last")
    )
    # One row per calendar week: small enough to order in one task.
    carry = last_per_bucket.select(
        "_bucket",
        F.lag("_last").over(Window.partitionBy(F.lit(0)).orderBy("_bucket")).alias("_carry"),
    )
    return local.join(carry, "_bucket").select(
        "job_run_id",
        "run_created",
        F.coalesce("_prev", "_carry").alias("prev_run_id"),
    )
