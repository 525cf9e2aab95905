"""What the text operators share: white space, reading documents, batches.

Words are maximal runs of characters other than space, tab, line feed,
vertical tab, form feed and carriage return; this is also what Python's
``bytes.split()`` yields on UTF-8.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlekeep.sources import storage

WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"

#: Text handed to numpy or a compressor at once; one longer document is a batch of its own.
BATCH_CHARS = 4_000_000


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")


def text_or_empty(text: str = "text") -> Column:
    return F.coalesce(F.col(text), F.lit(""))


#: Whether Spark deletes the shuffle files of a query as soon as it has ended.
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(df: DataFrame) -> DataFrame:
    """``df`` written once and read again. Its shuffle files go at once rather than when the driver
    next collects its garbage, so that a job of many steps holds the disk space of one."""
    conf = df.sparkSession.conf
    before = conf.get(_CLEANUP, "false")
    conf.set(_CLEANUP, "true")
    try:
        return storage.materialize(df)
    finally:
        conf.set(_CLEANUP, before)


def small_table(df: DataFrame, max_rows: int = 200_000) -> DataFrame:
    """``df`` written once; with a broadcast hint only if it has at most ``max_rows`` rows.
    A larger one is joined by the planner's own choice."""
    df = materialize(df)
    return F.broadcast(df) if df.count() <= max_rows else df


def slices(batch: pa.RecordBatch, text: str = "text", chars: int = BATCH_CHARS) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of a batch that hold about ``chars`` of text each, so
    that what a task works on at once is bounded by that or by one document."""
    lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_pylist()
    start = held = 0
    for i, n in enumerate(lengths):
        if i > start and held + n > chars:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += n
    if start < len(lengths):
        yield batch.slice(start)


def map_texts(
    docs: DataFrame, work: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str, chars: int = BATCH_CHARS
) -> DataFrame:
    """Apply ``work`` to bounded slices of every partition, without a shuffle.
    Slices in which ``work`` finds nothing may yield an empty batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, chars=chars):
                yield work(part)

    return docs.mapInArrow(run, schema)
