"""Exact duplicates of texts, against an immutable snapshot screened by binary fuse filters.

Texts are equal when they are identical after every run of white space is replaced by
one space. Documents come in batches. What earlier batches held is an immutable snapshot:
digest and smallest id of each distinct text, and a static binary fuse filter for each
bucket of digests. The digests of a new batch are first grouped among themselves, so that
a text that occurs a million times is one row; then the filters screen them, and only
those that pass are joined with the snapshot's exact buckets.

Digests only propose: the texts of all rows whose digest repeats are then grouped by their
bytes. A bit table of bounded size, which every task gets, picks those texts where they are read; a
table that fills up lets more texts through, and the result stays exact. Copies within a task are
one row before anything is shuffled.

A null text counts as empty. Of equal texts the smallest id stays; rows that repeat an id
stay or go together. An empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlekeep.llm.fuse_filter import build_filter, may_contain
from candlekeep.llm.texts import SPACE, materialize, read_documents, text_or_empty

#: Digests per bucket; the number of buckets grows with the snapshot and with the batch.
BUCKET_KEYS = 200_000
#: Bits of a hash that choose its word in the table of repeated digests: at most 2 ** WORD_BITS rows of 64 bits.
WORD_BITS = 20


def normalised(text: str = "text") -> Column:
    return F.regexp_replace(text_or_empty(text), SPACE, " ")


def _key(digest: str = "digest") -> Column:
    """The first 60 bits of a digest as a number: what filters hold, and what deals out buckets."""
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def distinct_digests(rows: DataFrame) -> DataFrame:
    """One row per digest of (doc_id, digest): smallest id and number of rows."""
    return rows.groupBy("digest").agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("copies"))


def snapshot_filters(snapshot: DataFrame, buckets: int) -> DataFrame:
    """One binary fuse filter per bucket of the snapshot's digests."""

    def build(keys: pa.Table) -> pa.Table:
        made = build_filter(keys.column("key").to_numpy().astype(np.uint64))
        return pa.table({"bucket": keys.column("bucket")[:1], "filter": pa.array([made], pa.binary())})

    keyed = snapshot.select((_key() % buckets).cast("int").alias("bucket"), _key().alias("key"))
    return keyed.groupBy("bucket").applyInArrow(build, "bucket int, filter binary")


def screen(incoming: DataFrame, filters: DataFrame, buckets: int) -> DataFrame:
    """The rows of ``incoming`` (digest, ...) whose digest a snapshot may hold."""
    columns = incoming.columns

    def check(left: pa.Table, right: pa.Table) -> pa.Table:
        if not len(right) or not len(left):
            return left.slice(0, 0).select(columns)
        found = may_contain(right.column("filter")[0].as_py(), left.column("key").to_numpy().astype(np.uint64))
        return left.filter(pa.array(found)).select(columns)

    keyed = incoming.withColumns({"key": _key(), "bucket": (_key() % buckets).cast("int")})
    return keyed.groupBy("bucket").cogroup(filters.groupBy("bucket")).applyInArrow(check, incoming.schema)


def bucket_count(snapshot: DataFrame, batch: DataFrame, keys: int = BUCKET_KEYS) -> int:
    """Buckets in which neither side has many more than ``keys`` digests, however small the other is."""
    return max(1, -(-max(snapshot.count(), batch.count()) // keys))


def repeated_digests(snapshot: DataFrame, batch: DataFrame, keys: int = BUCKET_KEYS) -> DataFrame:
    """Digests that occur more than once in a snapshot and a new batch, both (digest, keep_id, copies)."""
    buckets = bucket_count(snapshot, batch, keys)
    positives = screen(batch, snapshot_filters(snapshot, buckets), buckets)
    across = snapshot.join(positives, "digest", "left_semi")
    return across.select("digest").union(snapshot.union(batch).where("copies > 1").select("digest")).distinct()


def _word_and_bit(texts: DataFrame) -> DataFrame:
    """``texts`` (digest, ...) with the place of each digest in a bit table."""
    return texts.withColumn("at", F.xxhash64("digest")).withColumns(
        {
            "word": F.shiftrightunsigned("at", 64 - WORD_BITS),
            "bit": F.expr(f"shiftleft(1L, cast(shiftrightunsigned(at, {58 - WORD_BITS}) & 63 as int))"),
        }
    )


def equal_texts(docs: DataFrame, repeated: DataFrame) -> DataFrame:
    """One row per text that occurs more than once: digest, another hash, smallest id, number of rows."""
    marked = _word_and_bit(repeated).groupBy("word").agg(F.bit_or("bit").alias("bits"))
    texts = docs.select("doc_id", normalised().alias("same")).withColumn("digest", F.sha2(F.col("same").cast("binary"), 256))
    groups = (
        _word_and_bit(texts)
        .join(F.broadcast(marked), "word")
        .where(F.col("bits").bitwiseAND(F.col("bit")) != 0)
        .groupBy("same")
        .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .where("group_size > 1")
    )
    return groups.select(
        F.sha2(F.col("same").cast("binary"), 256).alias("digest"), F.xxhash64("same").alias("hash"), "keep_id", "group_size"
    )


def find_copies(docs: DataFrame, earlier: Column | None = None) -> DataFrame:
    """doc_id, digest, keep_id and group_size of every row of ``docs``. Rows for which ``earlier``
    holds form the snapshot, the others the new batch; by default the lower half of the id range."""
    rows = materialize(
        docs.select("doc_id", normalised().alias("same"), *([earlier.alias("earlier")] if earlier is not None else [])).select(
            "doc_id", F.sha2(F.col("same").cast("binary"), 256).alias("digest"), F.xxhash64("same").alias("hash"),
            *(["earlier"] if earlier is not None else []),
        )
    )
    if earlier is None:
        low, high = rows.agg(F.min("doc_id"), F.max("doc_id")).first()
        rows = rows.withColumn("earlier", F.coalesce(F.col("doc_id") <= ((low or 0) + (high or 0)) // 2, F.lit(False)))
    snapshot, batch = (materialize(distinct_digests(rows.where(x))) for x in ("earlier", "not earlier"))
    groups = materialize(equal_texts(docs, materialize(repeated_digests(snapshot, batch))))
    return rows.join(groups, ["digest", "hash"], "left").select(
        "doc_id",
        "digest",
        F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns."""
    gone = find_copies(docs).where("keep_id != doc_id").select(F.col("doc_id").alias("gone"))
    return docs.join(gone, docs["doc_id"] == gone["gone"], "left_anti")


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """For every document the one that stays of its group of equal texts."""
    return find_copies(read_documents(spark, root)).select(
        "doc_id", "keep_id", "group_size", (F.col("keep_id") == F.col("doc_id")).alias("kept"), F.col("digest").alias("text_sha256")
    )
