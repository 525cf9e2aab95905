"""Near duplicates by improved consistent weighted sampling over TF-IDF shingles.

A text is the multiset of its windows of five words. A window weighs 1, or a little less if
it occurs in more than ``COMMON`` of all documents, down to ``1 - DAMPING`` (inverse document
frequency; a large group of copies must not lose its links by being common). Two texts are
linked if their weighted Jaccard similarity is ``SIMILARITY`` or more.

1. Document frequencies are counted over all texts in a table of ``WIDTH`` cells.
2. Consistent weighted sampling draws ``BANDS * ROWS`` windows from each text; similar texts
   draw the same ones. Equal texts become one row. Each band of draws is a key.
3. In each bucket of a key, every text is paired with the one that has the most companions over
   all buckets, and with the smallest id: at most two per band, never all pairs. Of a group
   that stems from one text, that text has the most companions.
4. Each pair is verified on its whole multisets; connected texts form a class.
5. Where a bucket still holds several classes, its texts are compared across classes as well. No table
   of pairs is made: a task takes two blocks of texts, gets the weights that they share from matrix
   products, and passes on only as many links as it takes to connect similar texts.

A null text counts as empty; all empty texts are equal. A text of fewer than five words is one
window. Classes are named by their smallest id; ties go to the smaller id. Rows that repeat
an id are in one class if their texts are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlekeep.llm.components import components
from candlekeep.llm.texts import map_texts, materialize, read_documents, slices, small_table, text_or_empty

WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 12, 3
WIDTH = 1 << 16
COMMON = 0.04
DAMPING = 0.2
#: Steps of a window's weight; its number is kept in the lowest bits of the window's hash.
LEVELS = 16
#: Texts of a block, and bytes of their windows; a longer text is a block of its own size.
BLOCK_TEXTS, BLOCK_BYTES = 512, 1 << 24
#: Windows that are columns of a matrix at once.
COLUMNS = 4096
_DRAWS = 1 << 12
_IDENTITY = np.uint64((1 << 40) - 1)


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0x9FB21C651E98DF25)
    return h ^ (h >> np.uint64(29))


def windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Hashes of the windows of all texts in a row, the number of windows of each, and a digest of each text's words."""
    split = pc.ascii_split_whitespace(texts)
    each = split.flatten().dictionary_encode()
    known = np.array([xxhash.xxh3_64_intdigest(w) if w else 0 for w in each.dictionary.to_pylist()], np.uint64)
    words = known[each.indices.to_numpy()] if len(each) else np.empty(0, np.uint64)
    full = words != 0  # white space at the ends of a text leaves empty strings
    bounds = np.append(0, np.cumsum(full))[split.offsets.to_numpy() - split.offsets[0].as_py()]
    words = words[full]
    n = np.diff(bounds)
    digests = [xxhash.xxh3_128_digest(words[a:b].tobytes()) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
    padded = np.append(words, np.zeros(WORDS, np.uint64))
    width = np.repeat(np.minimum(n, WORDS), n)
    hashes = np.zeros(len(words), np.uint64)
    for k in range(WORDS):
        hashes = np.where(k < width, _mix(hashes + padded[k : k + len(words)] + np.uint64(k + 1)), hashes)
    counts = np.where(n > 0, np.maximum(n - WORDS + 1, 1), 0)
    place = np.arange(len(words)) - np.repeat(bounds[:-1], n)
    return hashes[place < np.repeat(counts, n)], counts, digests


def _numbered(hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How often the same window came before in its text; and the text of each window."""
    text = np.repeat(np.arange(len(counts)), counts)
    order = np.lexsort((hashes, text))
    new = np.append(True, (hashes[order[1:]] != hashes[order[:-1]]) | (text[order[1:]] != text[order[:-1]]))[: len(order)]
    starts = np.flatnonzero(new)
    nth = np.empty(len(order), np.int64)
    nth[order] = np.arange(len(order)) - np.repeat(starts, np.diff(np.append(starts, len(order))))
    return nth, text


def document_frequencies(docs: DataFrame) -> np.ndarray:
    """Level of each of WIDTH cells: 0 for windows in few documents, up to LEVELS - 1 for those in all."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(WIDTH + 1, np.int64)
        for batch in batches:
            for part in slices(batch):
                hashes, counts, _ = windows(part.column("text"))
                first = hashes[_numbered(hashes, counts)[0] == 0]
                cells[:WIDTH] += np.bincount((first >> np.uint64(48)).astype(np.int64), minlength=WIDTH)
                cells[WIDTH] += len(part)
        used = np.flatnonzero(cells)
        yield pa.record_batch([pa.array(used), pa.array(cells[used])], ["cell", "n"])

    found = docs.select("text").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    cells = np.zeros(WIDTH + 1)
    cells[found["cell"].to_numpy()] = found["n"].to_numpy()
    # Unrelated windows share cells: what a cell holds on average isn't frequency.
    share = np.maximum(cells[:WIDTH] - np.median(cells[:WIDTH]), 0) / max(cells[WIDTH], 1)
    over = np.log(np.maximum(share, COMMON) / COMMON) / -np.log(COMMON)
    return np.rint(np.minimum(over, 1) * (LEVELS - 1)).astype(np.uint64)


def weighted_windows(texts: pa.Array, levels: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """As ``windows``, with repeated ones told apart and each one's level in its lowest bits."""
    hashes, counts, digests = windows(texts)
    level = levels[(hashes >> np.uint64(48)).astype(np.int64)]
    nth = _numbered(hashes, counts)[0].astype(np.uint64)
    own = _mix(hashes + nth * np.uint64(0x9E3779B97F4A7C15))
    return (own & ~np.uint64(LEVELS - 1)) | level, counts, digests


def _draws(seed: int) -> np.ndarray:
    """For one sample: for each level and draw, the rank of a window (smallest is taken) above bits that tell apart
    the steps of its weight, from gamma, gamma and uniform variables."""
    random = np.random.default_rng(seed)
    r, c, b = random.gamma(2, 1, _DRAWS), random.gamma(2, 1, _DRAWS), random.random(_DRAWS)
    weight = 1 - DAMPING * np.arange(LEVELS)[:, None] / (LEVELS - 1)
    t = np.floor(np.log(weight) / r + b)
    rank = np.clip((np.log(c) - r * (t - b) - r + 60) / 80 * (1 << 24), 0, (1 << 24) - 1).astype(np.uint64)
    return (rank << np.uint64(40)) | (_mix(t.astype(np.int64).view(np.uint64)) & _IDENTITY)


def band_keys(hashes: np.ndarray, counts: np.ndarray, tables: list[np.ndarray]) -> np.ndarray:
    """BANDS keys for each text that has windows, by rows."""
    starts = (np.cumsum(counts) - counts)[counts > 0]
    level = (hashes & np.uint64(LEVELS - 1)).astype(np.int64) * _DRAWS
    keys = np.zeros((len(starts), BANDS), np.uint64)
    for k, table in enumerate(tables):
        own = hashes * np.uint64(2 * k + 0x9E3779B97F4A7C15)
        value = table.ravel()[level + (own >> np.uint64(52)).astype(np.int64)] ^ ((own ^ hashes) & _IDENTITY)
        band = k // ROWS
        keys[:, band] = _mix(keys[:, band] + np.minimum.reduceat(value, starts) + np.uint64(k + 1))
    return keys


def sign(docs: DataFrame, levels: np.ndarray) -> DataFrame:
    """doc_id, digest of the words, and band keys of every row."""
    tables: list[np.ndarray] = []

    def work(part: pa.RecordBatch) -> pa.RecordBatch:
        if not tables:
            tables.extend(_draws(k) for k in range(BANDS * ROWS))
        hashes, counts, digests = weighted_windows(part.column("text"), levels)
        keys = iter(band_keys(hashes, counts, tables).view(np.int64).tolist() if len(hashes) else ())
        bands = [next(keys) if n else [] for n in counts.tolist()]
        return pa.record_batch([part.column("doc_id"), pa.array(digests, pa.binary()), pa.array(bands, pa.list_(pa.int64()))], ["doc_id", "digest", "bands"])

    return map_texts(docs, work, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, digest binary, bands array<long>")


def shared_buckets(texts: DataFrame) -> DataFrame:
    """(id, band, key, size) for each bucket of two or more texts, from (id, bands)."""
    keyed = materialize(texts.select("id", F.posexplode("bands").alias("band", "key")))
    buckets = keyed.groupBy("band", "key").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    return materialize(keyed.join(buckets, ["band", "key"]))


def leader_pairs(shared: DataFrame) -> DataFrame:
    """Pairs (a, b) of a text and a leader of one of its buckets."""
    companions = shared.groupBy("id").agg(F.sum("size").alias("companions"))
    ranked = materialize(shared.join(companions, "id"))
    leaders = ranked.groupBy("band", "key").agg(F.max(F.struct("companions", (-F.col("id")).alias("other"))).alias("top"), F.min("id").alias("least"))
    pairs = ranked.join(leaders, ["band", "key"]).select("id", F.explode(F.array(-F.col("top.other"), "least")).alias("leader"))
    return pairs.where("id != leader").select(F.least("id", "leader").alias("a"), F.greatest("id", "leader").alias("b")).distinct()


def _weights(hashes: np.ndarray) -> np.ndarray:
    return 1 - DAMPING * (hashes & np.uint64(LEVELS - 1)).astype(float) / (LEVELS - 1)


def weighted_jaccard(a: np.ndarray, b: np.ndarray) -> float:
    """Similarity of two texts from their sorted weighted windows."""
    weigh = lambda h: float(_weights(h).sum())
    common = weigh(np.intersect1d(a, b, assume_unique=True))
    return common / max(weigh(a) + weigh(b) - common, 1e-12)


def window_sets(docs: DataFrame, ids: DataFrame, levels: np.ndarray) -> DataFrame:
    """(id, windows) of the texts whose doc_id is in ``ids``: their sorted weighted windows."""

    def collect(part: pa.RecordBatch) -> pa.RecordBatch:
        hashes, counts, _ = weighted_windows(part.column("text"), levels)
        each = [np.sort(x).tobytes() for x in np.split(hashes, np.cumsum(counts)[:-1])] if len(counts) else []
        return pa.record_batch([part.column("doc_id"), pa.array(each, pa.binary())], ["id", "windows"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    needed = docs.join(small_table(ids), "doc_id", "left_semi").select("doc_id", "text")
    return materialize(map_texts(needed, collect, f"id {kind}, windows binary").dropDuplicates(["id"]))


def verified(pairs: DataFrame, docs: DataFrame, levels: np.ndarray, similarity: float = SIMILARITY) -> DataFrame:
    """The pairs (a, b) whose texts are as similar as asked."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = zip(batch.column("left"), batch.column("right"), strict=True)
            same = [weighted_jaccard(*(np.frombuffer(x.as_buffer(), np.uint64) for x in pair)) >= similarity for pair in both]
            yield batch.select(["a", "b"]).filter(pa.array(same, pa.bool_()))

    kind = docs.schema["doc_id"].dataType.simpleString()
    found = window_sets(docs, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), levels)
    left, right = (found.select(F.col("id").alias(x), F.col("windows").alias(y)) for x, y in (("a", "left"), ("b", "right")))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right").mapInArrow(compare, f"a {kind}, b {kind}")


def similar_texts(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """For all pairs of texts, given by their weighted windows, whether they are as similar as asked."""
    text = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    hashes = np.concatenate(sets)
    total = np.bincount(text, _weights(hashes), len(sets))
    known, place, times = np.unique(hashes, return_inverse=True, return_counts=True)
    # Windows of a single text are in no intersection.
    column = (np.cumsum(times > 1) - 1)[place]
    shared = times[place] > 1
    text, column, weight = text[shared], column[shared], _weights(known[times > 1])
    order = np.argsort(column, kind="stable")
    text, column = text[order], column[order]
    common = np.zeros((len(sets), len(sets)))
    for start in range(0, len(weight), COLUMNS):
        width = min(COLUMNS, len(weight) - start)
        here = slice(*np.searchsorted(column, (start, start + width)))
        holds = np.zeros((len(sets), width))
        holds[text[here], column[here] - start] = 1
        common += (holds * weight[start : start + width]) @ holds.T
    return common >= similarity * np.maximum(total[:, None] + total - common, 1e-12) - 1e-9


def spanning_links(near: np.ndarray) -> list[tuple[int, int]]:
    """Fewest links that connect what a symmetric matrix connects."""
    links: list[tuple[int, int]] = []
    new = np.ones(len(near), bool)
    for start in range(len(near)):
        reached = [start] if new[start] else []
        new[start] = False
        while reached:
            at = reached.pop()
            after = np.flatnonzero(near[at] & new).tolist()
            new[after] = False
            links += [(at, x) for x in after]
            reached += after
    return links


def links_across_classes(shared: DataFrame, classes: DataFrame, docs: DataFrame, levels: np.ndarray, similarity: float) -> DataFrame:
    """Links (a, b) that connect all similar texts of different classes that share a bucket.

    The class of a bucket's smallest id is often that of most of its texts. Its blocks are compared with
    those of the other texts only, which are compared with all."""
    named = shared.join(classes, "id", "left").select("id", "band", "key", "size", F.coalesce("component", "id").alias("class"))
    # In a bucket of two, both were compared. Buckets of the same texts count once.
    members = [F.bit_xor(F.xxhash64("id", F.lit(k))).alias(f"members{k}") for k in range(2)]
    several = (
        named.where("size > 2")
        .groupBy("band", "key")
        .agg(F.min("class").alias("least"), F.max("class").alias("most"), F.min_by("class", "id").alias("main"), F.first("size").alias("n"), *members)
        .where("least != most")
        .dropDuplicates(["n", "members0", "members1"])
    )
    rows = materialize(named.join(small_table(several.select("band", "key", "main")), ["band", "key"]).select("id", "band", "key", (F.col("class") == F.col("main")).alias("main")))
    found = window_sets(docs, rows.select(F.col("id").alias("doc_id")).distinct(), levels)
    sized = rows.join(found.select("id", F.octet_length("windows").alias("bytes")), "id")
    blocks = lambda these: F.ceil(F.greatest(F.count_if(these) / BLOCK_TEXTS, F.sum(F.when(these, F.col("bytes"))) / BLOCK_BYTES, F.lit(1e-9)))
    dealt = small_table(sized.groupBy("band", "key").agg(blocks(F.col("main")).alias("p"), blocks(~F.col("main")).alias("q")))
    hashed = F.xxhash64("id")
    own = F.when(F.col("main"), F.pmod(hashed, "p")).otherwise(F.col("p") + F.pmod(hashed, "q"))
    others = F.sequence(F.when(F.col("main"), F.col("p")).otherwise(F.lit(0)), F.col("p") + F.col("q") - 1)
    placed = rows.join(dealt, ["band", "key"]).withColumn("own", own).withColumn("other", F.explode(others)).where("own != other")
    tasks = placed.select("id", "band", "key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))

    def compare(group: pa.Table) -> pa.Table:
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in group.column("windows")]
        links = np.array(spanning_links(similar_texts(sets, similarity)), np.int64).reshape(-1, 2)
        return pa.table({"a": group.column("id").take(pa.array(links[:, 0])), "b": group.column("id").take(pa.array(links[:, 1]))})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return tasks.join(found, "id").groupBy("band", "key", "low", "high").applyInArrow(compare, f"a {kind}, b {kind}")


def near_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """doc_id and class_id of every row of ``docs``; a class is named by its smallest id."""
    docs = docs.select("doc_id", text_or_empty().alias("text"))
    levels = document_frequencies(docs)
    signed = materialize(sign(docs, levels))
    texts = materialize(signed.groupBy("digest").agg(F.min("doc_id").alias("id"), F.count(F.lit(1)).alias("copies")))
    kept = signed.join(texts.select(F.col("id").alias("doc_id"), "digest"), ["doc_id", "digest"], "left_semi").dropDuplicates(["doc_id"])
    shared = shared_buckets(kept.select(F.col("doc_id").alias("id"), "bands"))
    links = materialize(verified(materialize(leader_pairs(shared)), docs, levels, similarity))
    across = links_across_classes(shared, components(links), docs, levels, similarity)
    classes = components(links.union(across))
    named = texts.join(classes, "id", "left").select("digest", F.coalesce("component", "id").alias("class_id"), "copies", F.col("component").isNotNull().alias("linked"))
    # Most texts are in no class with another; only the others are looked up.
    grouped = materialize(named.where("copies > 1 or linked").select("digest", "class_id"))
    return signed.select("doc_id", "digest").join(grouped, "digest", "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """One row of each class, with all columns of ``docs``."""
    gone = near_classes(docs).where("class_id != doc_id").select(F.col("doc_id").alias("gone"))
    return docs.join(gone, docs["doc_id"] == gone["gone"], "left_anti")


def document_near_classes(spark: SparkSession, root: str) -> DataFrame:
    """The class of near duplicates of every document."""
    return near_classes(read_documents(spark, root))
