"""Removing passages that occur earlier: every byte of a 100-byte string that also starts earlier.

Suffixes are put into buckets by their first bytes, and buckets are refined by bucket
pointers: the bucket of twice as many bytes follows from a suffix's bucket and that of the
suffix where those bytes end. Identifiers are hashes, so all tasks name a bucket alike, and
refined identifiers are reused for the next step: 1, 2, 4, ... 25, 50, 100 bytes.

Not every suffix is shuffled. Of the 50-byte buckets within a 100-byte string, the smallest
is its anchor; neighbouring strings share it, and equal strings have the same anchor at the
same place. A unit is a run of starts with one anchor.

1. Anchors are counted. Only buckets with two or more suffixes are refined further; their
   anchors are marked in bit tables that grow with their number (up to a limit, beyond which
   more units get through; the result stays exact).
2. Units of those anchors are put in order once. In a unit that equals an earlier one, all starts repeat.
3. Where an anchor has different units (at the ends of passages and around edits), the first
   occurrence of each is compared start by start.

Texts are UTF-8 bytes; null counts as empty. Strings never reach over two documents. Earlier means
a smaller id, or an earlier start in the same document; rows that repeat an id aren't earlier than
each other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlekeep.llm.texts import materialize, read_documents, text_or_empty

LENGTH = 100
#: Bytes that are refined at once, so that the arrays stay in a processor's cache; a longer text is taken whole.
BLOCK = 250_000
#: Bits of an anchor that choose its place in a table of 64-bit words: the fewest and the most.
WORD_BITS = 16, 24
_BYTES = np.random.default_rng(5).integers(0, 2**64, 256, np.uint64)


def refine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Identifiers of buckets from those of two parts that follow each other."""
    h = (left * np.uint64(0x9E3779B97F4A7C15) + right) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def buckets(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Identifiers of the 50-byte and the 100-byte bucket at each start."""
    one = _BYTES[data]
    two = refine(one[:-1], one[1:])
    four = refine(two[:-2], two[2:])
    eight = refine(four[:-4], four[4:])
    sixteen = refine(eight[:-8], eight[8:])
    most = refine(sixteen[:-8], eight[16:])
    quarter = refine(most[:-1], one[24:])
    half = refine(quarter[:-25], quarter[25:])
    return half, refine(half[:-50], half[50:])


def units(data: np.ndarray, sizes: np.ndarray) -> dict[str, np.ndarray]:
    """Units of texts that lie one after the other in ``data``: text (its number), start in ``data``,
    n (starts), anchor, and unit (an identifier of its bytes)."""
    if len(data) < LENGTH:
        return {k: np.empty(0, np.int64) for k in ("text", "start", "n")} | {k: np.empty(0, np.uint64) for k in ("anchor", "unit")}
    short, whole = buckets(data)
    low = np.uint64((1 << len(short).bit_length()) - 1)
    least = (short & ~low) | np.arange(len(short), dtype=np.uint64)
    for step in (1, 2, 4, 8, 16, 19):  # the 51 buckets that lie within 100 bytes
        least = np.minimum(least[:-step], least[step:])
    place = (least & low).astype(np.int64)
    ends = np.cumsum(sizes)
    room = np.maximum(sizes - LENGTH + 1, 0)
    text = np.repeat(np.arange(len(sizes)), room)
    starts = np.arange(len(text)) + np.repeat(ends - sizes - (np.cumsum(room) - room), room)
    at = place[starts]
    first = np.flatnonzero(np.append(True, (at[1:] != at[:-1]) | (text[1:] != text[:-1]))[: len(at)])
    n = np.diff(np.append(first, len(at)))
    start = starts[first]
    anchor = at[first]
    same = refine(refine(whole[start], whole[start + n - 1]), (n * LENGTH + anchor - start).astype(np.uint64))
    # An anchor is a small number by choice; mixed again, it is any.
    return {"text": text[first], "start": start, "n": n, "anchor": refine(short[anchor], short[anchor]), "unit": same}


def _blocks(column: pa.Array) -> Iterator[tuple[int, bytes, np.ndarray]]:
    """Texts in blocks: number of the first, their bytes joined, and their sizes."""
    first, held, size = 0, [], 0
    for i, text in enumerate(column):
        raw = text.as_buffer()
        if held and size + len(raw) > BLOCK:
            yield first, b"".join(held), np.array([len(x) for x in held])
            first, held, size = i, [], 0
        held.append(raw)
        size += len(raw)
    if held:
        yield first, b"".join(held), np.array([len(x) for x in held])


def _map_blocks(docs: DataFrame, work: Callable, schema: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id")
            for first, data, sizes in _blocks(batch.column("text")):
                yield work(ids, first, data, sizes, units(np.frombuffer(data, np.uint8), sizes))

    return docs.mapInArrow(run, schema)


def word_bits(keys: int) -> int:
    """Bits that number the words of a table for so many keys: at least four bits of the table for each key."""
    return min(max((keys // 16).bit_length(), WORD_BITS[0]), WORD_BITS[1])


def _bit_tables(keys: DataFrame, key: str, **chosen: Column) -> list[np.ndarray]:
    """For each condition, a table of bits in which those of the hashes ``key`` are set for which it holds."""
    size = word_bits(keys.count())
    bit = F.expr(f"shiftleft(1L, cast(shiftrightunsigned({key}, {58 - size}) & 63 as int))")
    words = (
        keys.groupBy(F.shiftrightunsigned(key, 64 - size).cast("int").alias("word"))
        .agg(*(F.bit_or(F.when(x, bit).otherwise(F.lit(0))).alias(name) for name, x in chosen.items()))
        .toArrow()
    )
    tables = [np.zeros(1 << size, np.uint64) for _ in chosen]
    for table, name in zip(tables, chosen, strict=True):
        table[words["word"].to_numpy()] = words[name].to_numpy().view(np.uint64)
    return tables


def repeated_anchors(docs: DataFrame) -> list[np.ndarray]:
    """Bit tables of the anchors that occur more than once, and of those that have different units."""

    def work(ids, first, data, sizes, u) -> pa.RecordBatch:
        return pa.record_batch([pa.array(u["anchor"].view(np.int64)), pa.array((u["unit"] >> np.uint64(33)).astype(np.int32))], ["anchor", "unit"])

    counted = _map_blocks(docs, work, "anchor long, unit int").groupBy("anchor").agg(
        F.count(F.lit(1)).alias("n"), F.min("unit").alias("least"), F.max("unit").alias("most")
    )
    counted = materialize(counted.where("n > 1").select("anchor", (F.col("least") != F.col("most")).alias("differs")))
    return _bit_tables(counted, "anchor", repeated=F.lit(True), differing=F.col("differs"))


def _marked(table: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    size = len(table).bit_length() - 1
    word = table[(anchor >> np.uint64(64 - size)).astype(np.int64)]
    return (word >> ((anchor >> np.uint64(58 - size)) & np.uint64(63))) & np.uint64(1) == 1


def repeated_units(docs: DataFrame, repeated: np.ndarray, differing: np.ndarray) -> DataFrame:
    """Units whose anchor is marked: anchor, unit, doc_id, start, n, and their bytes if the anchor has different units."""

    def work(ids, first, data, sizes, u) -> pa.RecordBatch:
        u = {k: v[chosen] for chosen in [_marked(repeated, u["anchor"])] for k, v in u.items()}
        begin, end = u["start"], u["start"] + u["n"] + LENGTH - 1
        needed = _marked(differing, u["anchor"]).tolist()
        parts = [data[a:b] if x else None for a, b, x in zip(begin.tolist(), end.tolist(), needed, strict=True)]
        inside = begin - (np.cumsum(sizes) - sizes)[u["text"]]
        columns = [u["anchor"].view(np.int64), u["unit"].view(np.int64)]
        return pa.record_batch(
            [*map(pa.array, columns), ids.take(pa.array(first + u["text"])), pa.array(inside.astype(np.int32)), pa.array(u["n"].astype(np.int32)), pa.array(parts, pa.binary())],
            ["anchor", "unit", "doc_id", "start", "n", "part"],
        )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return _map_blocks(docs, work, f"anchor long, unit long, doc_id {kind}, start int, n int, part binary")


def _each_start(firsts: DataFrame, marked: np.ndarray | None = None) -> DataFrame:
    """Starts in the bytes ``part`` of units: anchor, whole (100-byte bucket), doc_id and start; all, or
    those whose 100-byte bucket is marked."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, sizes in _blocks(batch.column("part")):
                whole, room = buckets(np.frombuffer(data, np.uint8))[1], sizes - LENGTH + 1
                row = np.repeat(np.arange(len(sizes)), room)
                inside = np.arange(len(row)) - np.repeat(np.cumsum(room) - room, room)
                found = whole[(np.cumsum(sizes) - sizes)[row] + inside]
                if marked is not None:
                    row, inside, found = (x[chosen] for chosen in [_marked(marked, found)] for x in (row, inside, found))
                rows = pa.array(first + row)
                start = batch.column("start").take(rows).to_numpy() + inside
                yield pa.record_batch([batch.column("anchor").take(rows), pa.array(found.view(np.int64)), batch.column("doc_id").take(rows), pa.array(start.astype(np.int32))], ["anchor", "whole", "doc_id", "start"])

    kind = firsts.schema["doc_id"].dataType.simpleString()
    return firsts.select("anchor", "doc_id", "start", "part").mapInArrow(run, f"anchor long, whole long, doc_id {kind}, start int")


def repeated_starts(docs: DataFrame) -> DataFrame:
    """Runs of starts (doc_id, start, n) whose 100-byte strings also start earlier."""
    here = F.struct("doc_id", "start")
    alike = Window.partitionBy("anchor", "unit").orderBy("doc_id", "start")
    placed = repeated_units(docs, *repeated_anchors(docs)).select(
        "anchor", "doc_id", "start", "n", "part",
        F.row_number().over(alike).alias("place"),
        (here > F.first(here).over(alike)).alias("later"),
    )
    # Of each unit, the first one's bytes are kept for comparison, and where the later ones start.
    found = materialize(
        placed.where("later or (place = 1 and part is not null)")
        .select("anchor", "doc_id", "start", "n", F.when(~F.col("later"), F.col("part")).alias("part"), "later")
    )
    later = found.where("later")

    compared = found.where("not later").select("anchor", "doc_id", "start", "part")
    twice = materialize(_each_start(compared).groupBy("whole").count().where("count > 1").select("whole"))
    each = materialize(_each_start(compared, *_bit_tables(twice, "whole", repeated=F.lit(True))))
    earliest = each.groupBy("anchor", "whole").agg(F.min(here).alias("first"), F.count(F.lit(1)).alias("times")).where("times > 1")
    single = each.join(earliest.drop("times"), ["anchor", "whole"]).where(here > F.col("first"))
    return later.select("doc_id", "start", "n").union(single.select("doc_id", "start", F.lit(1).alias("n")))


def _kept(raw: bytes, starts: list[int], counts: list[int]) -> tuple[bytes, int]:
    """What is left of a text, and the number of runs removed."""
    steps = np.zeros(len(raw) + 1, np.int64)
    starts, counts = np.array(starts), np.array(counts)
    np.add.at(steps, starts, 1)
    np.add.at(steps, starts + counts + LENGTH - 1, -1)
    gone = np.cumsum(steps[:-1]) > 0
    return np.frombuffer(raw, np.uint8)[~gone].tobytes(), int(np.count_nonzero(gone[1:] & ~gone[:-1]) + gone[0])


def remove_repeated(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, n_bytes, n_removed, n_spans, and the bytes that are left."""
    docs = docs.select("doc_id", text_or_empty().cast("binary").alias("text"))
    starts = materialize(repeated_starts(docs))
    runs = starts.groupBy("doc_id").agg(F.collect_list("start").alias("starts"), F.collect_list("n").alias("counts"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, left, spans = [], [], []
            for text, starts, counts in zip(batch.column("text"), batch.column("starts"), batch.column("counts"), strict=True):
                raw = text.as_py()
                rest, n = _kept(raw, starts.as_py(), counts.as_py()) if starts.is_valid else (raw, 0)
                sizes.append(len(raw))
                left.append(rest)
                spans.append(n)
            removed = [a - len(b) for a, b in zip(sizes, left, strict=True)]
            longs = [pa.array(x, pa.int64()) for x in (sizes, removed, spans)]
            yield pa.record_batch([batch.column("doc_id"), *longs, pa.array(left, pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.join(runs, "doc_id", "left").mapInArrow(run, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document occurs earlier, and a digest of what is left."""
    return remove_repeated(read_documents(spark, root)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
