"""Scalar column expressions: time conversions, narrowing, NULL-safe comparison.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schemas import SPAN_MICROS


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_to_instant(seconds: str | Column) -> Column:
    """Epoch seconds to a UTC instant; a display zone never shifts it."""
    return F.timestamp_seconds(col_(seconds))


def instant_to_epoch(ts: str | Column) -> Column:
    """Instant to epoch seconds, as sent in vendor requests."""
    return F.unix_seconds(col_(ts))


def micros(ts: str | Column) -> Column:
    """Instant as epoch microseconds: the ordering key of range windows."""
    return F.unix_micros(col_(ts))


def minus_span(ts: str | Column) -> Column:
    """The instant 52 weeks (364 days, fixed length) before ``ts``."""
    return F.timestamp_micros(micros(ts) - F.lit(SPAN_MICROS))


def plus_span(ts: str | Column) -> Column:
    return F.timestamp_micros(micros(ts) + F.lit(SPAN_MICROS))


def local_midnight_before(now: str | Column, zone: str) -> Column:
    """Instant of local midnight, in ``zone``, at the start of the day before
    ``now``'s local date. Independent of the session time zone."""
    local_wall = F.unix_micros(F.from_utc_timestamp(col_(now), zone))
    local_day = F.floor(local_wall / F.lit(86_400_000_000))
    midnight_wall = F.timestamp_micros((local_day - 1) * F.lit(86_400_000_000))
    return F.to_utc_timestamp(midnight_wall, zone)


def to_float(c: str | Column) -> Column:
    """Narrow to single precision, as the staged columns store it."""
    return col_(c).cast("float")


def text_to_date(c: str | Column) -> Column:
    """``yyyy-MM-dd`` text to a date; blank or impossible dates become NULL."""
    c = col_(c)
    return F.when(
        c.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(c, "yyyy-MM-dd")
    )


def all_equal_null_safe(left: str, right: str, columns: Iterable[str]) -> Column:
    """True when every column of struct/alias ``left`` equals ``right``, NULL
    equal only to NULL."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return cond


def run_order_key(created: str | Column = "created", run_id: str | Column = "job_run_id") -> Column:
    """Sort key of runs: by created time, then id."""
    return F.struct(col_(created).alias("created"), col_(run_id).alias("id"))
