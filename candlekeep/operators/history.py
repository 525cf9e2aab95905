"""Replaying runs in run order as one set-based computation.

Every staged table is "apply each successful run's offered rows in run order":
a new key is inserted, an existing key whose values differ (NULL-safely) is
updated, anything else is left alone, and nothing is deleted. After a run
offers a key, the stored values equal what it offered (either it changed them
or they were already equal), so a run's action on a key depends only on the
previous offer of that key. That makes the whole replay one window:
``lag`` over the key's offers ordered by run, with no loop over runs and no
shuffle beyond the one on the table key.

``offers`` frames carry ``job_run_id``, the key columns and the value columns,
one row per key and run. ``runs`` frames carry ``job_run_id`` and
``run_created`` for the runs to apply, in any order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"


def _values_struct(values: Sequence[str]) -> Column:
    return F.struct(*[F.col(v).alias(v) for v in values])


def replay(
    offers: DataFrame,
    runs: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
) -> DataFrame:
    """Classify every applied offer and carry what the state needs.

    Output, one row per (key, applied run): job_run_id, run_created, keys,
    values, ``action`` (inserted, updated, unchanged), ``first_run_id`` and
    ``first_created`` (the inserting run), ``last_change`` (struct of the run
    id, created time and values of the latest insert or update so far),
    ``prev_change`` (the same before this offer) and ``is_last`` (the key's
    last applied offer).
    """
    applied = offers.join(runs.select("job_run_id", "run_created"), "job_run_id")
    order = Window.partitionBy(*keys).orderBy("run_created", "job_run_id")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    vals = _values_struct(values)
    # Compared column by column: a struct of them would be shuffled and sorted along with them.
    same = F.lit(True)
    for v in values:
        same = same & F.lag(v).over(order).eqNullSafe(F.col(v))
    action = (
        F.when(F.lag(F.lit(True)).over(order).isNull(), F.lit(INSERTED))
        .when(~same, F.lit(UPDATED))
        .otherwise(F.lit(UNCHANGED))
    )
    staged = applied.withColumn("action", action)
    change = F.when(
        F.col("action") != UNCHANGED,
        F.struct(
            F.col("job_run_id").alias("job_run_id"),
            F.col("run_created").alias("run_created"),
            vals.alias("values"),
        ),
    )
    first = F.first(F.struct("job_run_id", "run_created")).over(upto)
    return (
        staged.withColumn("_first", first)
        .withColumn("last_change", F.last(change, ignorenulls=True).over(upto))
        .withColumn("prev_change", F.lag("last_change").over(order))
        .withColumn("is_last", F.lead(F.lit(1)).over(order).isNull())
        .withColumn("first_run_id", F.col("_first.job_run_id"))
        .withColumn("first_created", F.col("_first.run_created"))
        .drop("_first")
    )


def current_state(replayed: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """The stored table after every applied run: one row per key ever
    inserted, values as last written, ``job_run_id`` the last run that inserted
    or updated it, ``created`` the inserting run's created time and
    ``modified`` the created time of the last run that changed it."""
    last = replayed.where(F.col("is_last"))
    return last.select(
        F.col("last_change.job_run_id").alias("job_run_id"),
        *keys,
        *[F.col(f"last_change.values.{v}").alias(v) for v in values],
        F.col("first_created").alias("created"),
        F.col("last_change.run_created").alias("modified"),
    )


def state_before_last_run(replayed: DataFrame, run_id: int, keys: Sequence[str],
                          values: Sequence[str]) -> DataFrame:
    """The table as it was just before run ``run_id``, the last applied run:
    keys it offered take their state before its offer (absent when it
    inserted them), other keys keep their current row."""
    last = replayed.where(F.col("is_last"))
    mine = F.col("job_run_id") == F.lit(run_id)
    before = F.when(mine, F.col("prev_change")).otherwise(F.col("last_change"))
    return last.select(*keys, before.alias("_b"), "first_created").where(
        F.col("_b").isNotNull()
    ).select(
        F.col("_b.job_run_id").alias("job_run_id"),
        *keys,
        *[F.col(f"_b.values.{v}").alias(v) for v in values],
        F.col("first_created").alias("created"),
        F.col("_b.run_created").alias("modified"),
    )


def as_stored(replayed: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """A replay to be written and read again: the values stored after each offer are held once, in
    their own columns, and ``last_change`` only names the run that wrote them."""
    return replayed.select(
        "job_run_id",
        "run_created",
        *keys,
        *[F.col(f"last_change.values.{v}").alias(v) for v in values],
        "action",
        "first_run_id",
        "first_created",
        F.struct("last_change.job_run_id", "last_change.run_created").alias("last_change"),
        "is_last",
    )


def state_with_lineage(stored: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """``current_state`` of a replay ``as_stored``, plus ``first_run_id`` for
    operators that need to place rows in run order."""
    last = stored.where(F.col("is_last"))
    return last.select(
        F.col("last_change.job_run_id").alias("job_run_id"),
        *keys,
        *values,
        F.col("first_created").alias("created"),
        F.col("last_change.run_created").alias("modified"),
        "first_run_id",
    )


def changes(replayed: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """The rows each run wrote: one per insert or update, in the staged
    layout (``created`` kept from the insert, ``modified`` = the run's created
    time) plus ``action`` and ``run_created``."""
    return replayed.where(F.col("action") != UNCHANGED).select(
        "job_run_id",
        *keys,
        *values,
        F.col("first_created").alias("created"),
        F.col("run_created").alias("modified"),
        "action",
        "run_created",
    )


def with_validity(changed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Adds ``valid_to``: the created time of the next run that changed the same
    key, NULL for the current version."""
    w = Window.partitionBy(*keys).orderBy("run_created", "job_run_id")
    return changed.withColumn("valid_to", F.lead("run_created").over(w))
