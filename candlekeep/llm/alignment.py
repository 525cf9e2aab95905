"""Aligning the tokens of two tokenizers over the same texts, and how often tokens are linked.

Both tokenizers cut the bytes of a text, with a space put first. Where a token of A and one of B end
at the same byte, a group of tokens closes, and its last two tokens are linked. The number of links
of a pair of ids over all documents says how well the ids stand for each other.

What is known of a stretch of bytes is a ``Fragment``: the tokens up to its first common end (which
may complete a group begun before), the groups closed after that, and the tokens after the last
common end. Fragments of neighbouring stretches combine into the fragment of both, and any order of
combining gives the same result.

* Neither tokenizer has a token that reaches over a single space between two words, so texts
  are cut there into units, and the groups of a unit are worked out once for all texts that a task has in hand.
  Most units are of Latin letters, digits and punctuation; many of these are encoded at once.
* A text of more than ``GIANT`` characters is cut into chunks at such spaces. Each chunk is encoded by
  its own task and gives one fragment for each range of ``RANGE`` bytes that it touches. These
  are combined by a tree of Spark tasks, ``FAN`` at a time. A stretch without such a space is encoded as a whole,
  since one token's place may depend on all of it.
* Linked tokens end together, so the bytes of one are the end of the other's. The number of different
  pairs is therefore bounded by the lengths of the vocabularies' tokens (under a million for two of
  50,000 tokens), whatever the texts are. This is why the table of pairs may be sent to all tasks.

Defined cases: a null or empty text has no tokens, and neither has one whose tokens don't give back its bytes
(such as one with U+2581, which B reads as a space). Strings of special tokens are ordinary
text. Rows that repeat an id each get their own result; extra columns are ignored.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlekeep.llm.texts import map_texts, materialize, read_documents, text_or_empty

MODEL_A, MODEL_B = "byte_bpe_50k.json", "piece_bpe_32k.model"
GIANT = 65_536
RANGE = 32_768
FAN = 8
#: Characters of text that a task aligns at once; groups and links take several times as much memory.
ALIGNED = 1_500_000
#: Units that are encoded at once.
JOINED = 400
#: Links that a task looks up at once.
LINKS = 200_000
#: A link is kept as A's id times this plus B's id.
SHIFT = 1 << 32

#: Single spaces between characters that aren't white space to either tokenizer.
_BETWEEN = re.compile(r"(?<=\S) (?=\S)")
#: Characters up to U+024F, with common white space between them only: every version of Unicode sorts them alike.
_LATIN = r"^[!-~\x{a1}-\x{24f}]([\t\n -~\x{a1}-\x{24f}]*[!-~\x{a1}-\x{24f}])?\z"
#: A space next to what may be white space, or at a text's end: such texts are cut one by one.
_WHITE = r"[\x00- \x7f-\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_UNEVEN = rf"(?:\A|{_WHITE}) | (?:{_WHITE}|\z)"
#: How tokenizer A splits texts before it merges bytes.
_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@dataclass
class Fragment:
    """Tokens of a stretch of bytes. ``head`` and ``tail`` are pairs of lists of ids (A's, B's); ``groups`` are the
    closed ones as text, ``links`` those of all common ends. Without a common end all tokens are in ``head``."""

    head: tuple[list[int], list[int]] = field(default_factory=lambda: ([], []))
    closed: bool = False
    groups: list[str] = field(default_factory=list)
    links: list[int] = field(default_factory=list)
    tail: tuple[list[int], list[int]] = field(default_factory=lambda: ([], []))

    def __add__(self, other: Fragment) -> Fragment:
        if not self.closed:
            head = (self.head[0] + other.head[0], self.head[1] + other.head[1])
            return Fragment(head, other.closed, other.groups, other.links, other.tail)
        middle = (self.tail[0] + other.head[0], self.tail[1] + other.head[1])
        if not other.closed:
            return Fragment(self.head, True, self.groups, self.links, middle)
        return Fragment(self.head, True, [*self.groups, written(middle), *other.groups], self.links + other.links, other.tail)

    def whole(self) -> list[str]:
        """All groups of a text that begins and ends with this fragment."""
        return [written(self.head), *self.groups] if self.closed else []


def combined(fragments: Iterable[Fragment]) -> Fragment:
    """The sum, by halves, so that long lists aren't copied for every fragment."""
    fragments = list(fragments)
    while len(fragments) > 1:
        fragments = [a + b for a, b in zip(fragments[::2], fragments[1::2], strict=False)] + fragments[len(fragments) // 2 * 2 :]
    return fragments[0] if fragments else Fragment()


def written(group: tuple[list[int], list[int]]) -> str:
    """``a1,a2|b1``: ids of A, then of B."""
    return ",".join(map(str, group[0])) + "|" + ",".join(map(str, group[1]))


def fragment(a: list[int], a_ends: list[int], b: list[int], b_ends: list[int]) -> Fragment:
    """From the ids that end in a stretch and the bytes where they end."""
    found = Fragment()
    common = sorted(set(a_ends) & set(b_ends))
    i = j = 0
    for end in common:
        x, y = a_ends.index(end, i) + 1, b_ends.index(end, j) + 1
        group = (a[i:x], b[j:y])
        if found.closed:
            found.groups.append(written(group))
        else:
            found.head, found.closed = group, True
        found.links.append(a[x - 1] * SHIFT + b[y - 1])
        i, j = x, y
    if found.closed:
        found.tail = (a[i:], b[j:])
    else:
        found.head = (a, b)
    return found


def _byte_alphabet() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others as characters from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@dataclass
class Units:
    """Of some stretches that begin and end with a group: numbers of A's and B's tokens, groups as text with a semicolon
    after each, and links."""

    a: np.ndarray
    b: np.ndarray
    groups: pa.Array
    links: pa.Array


def _lists(stops: np.ndarray | list[int], values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(0, stops), pa.int32()), values)


# A Python worker runs many tasks; it builds these once.
@lru_cache(maxsize=1)
def _models(model_a: bytes, model_b: bytes) -> tuple:
    """The libraries' tokenizers A and B, each followed by the bytes of its tokens."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    import sentencepiece
    import tokenizers

    a = tokenizers.Tokenizer.from_str(model_a.decode())
    a.encode_special_tokens = True
    alphabet = _byte_alphabet()
    bytes_a = {i: bytes(map(alphabet.get, t)) if all(c in alphabet for c in t) else t.encode() for t, i in a.get_vocab().items()}
    b = sentencepiece.SentencePieceProcessor(model_proto=model_b)
    pieces = map(b.id_to_piece, range(b.get_piece_size()))
    bytes_b = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
    return a, bytes_a, b, bytes_b


@lru_cache(maxsize=1)
def _tables(model_a: bytes, model_b: bytes) -> tuple:
    """For ``joined``: A as ranks, sizes of tokens, ids as text with what follows them in a group, and B's tokens. A's vocabulary
    numbers its tokens in the order in which they are merged, so ids serve as ranks; None if they don't."""
    import tiktoken

    _, bytes_a, _, bytes_b = _models(model_a, model_b)
    model = json.loads(model_a)
    special = {t["id"] for t in model["added_tokens"]}
    ranks = {t: i for i, t in bytes_a.items() if i not in special}
    merged = ["".join(m if isinstance(m, list) else m.split(" ")) for m in model["model"]["merges"]]
    order = [model["model"]["vocab"][m] for m in merged]
    split = model["pre_tokenizer"]
    fits = order == sorted(order) and split["type"] == "ByteLevel" and split["use_regex"] and not split["add_prefix_space"] and model["normalizer"] is None
    fast = tiktoken.Encoding("a", pat_str=_WORDS, mergeable_ranks=ranks, special_tokens={}) if fits else None
    size_a = np.zeros(max(bytes_a) + 1, np.int64)
    size_a[list(bytes_a)] = [*map(len, bytes_a.values())]
    texts = pa.array([f"{i}{end}" for n, ends in ((len(size_a), ",|"), (len(bytes_b), ",;")) for end in ends for i in range(n)])
    return fast, size_a, np.array([*map(len, bytes_b)]), texts, pa.array(bytes_b, pa.binary())


@dataclass
class Aligner:
    """Tokenizer A (a byte-level model of the tokenizers library, as JSON) and B (a SentencePiece model)."""

    model_a: bytes
    model_b: bytes

    def tokens(self, units: list[str]) -> Iterator[tuple[list[int], list[int], list[int], list[int]] | None]:
        """Per unit, with a space put first: A's ids and the bytes where they end, B's ids and ends; None if bytes get lost."""
        a, bytes_a, b, bytes_b = _models(self.model_a, self.model_b)
        by_a = a.encode_batch([" " + u for u in units], add_special_tokens=False)
        for unit, x, y in zip(units, by_a, b.encode(units, num_threads=1), strict=True):
            x, text = x.ids, b" " + unit.encode()
            parts_a, parts_b = [bytes_a[i] for i in x], [bytes_b[i] for i in y]
            if b"".join(parts_a) != text or b"".join(parts_b) != text:
                yield None
            else:
                yield x, np.cumsum([*map(len, parts_a)]).tolist(), y, np.cumsum([*map(len, parts_b)]).tolist()

    def joined(self, units: pa.Array) -> Units:
        """Of units of Latin characters, which are encoded as one text."""
        fast, size_a, size_b, texts, plain = _tables(self.model_a, self.model_b)
        model = _models(self.model_a, self.model_b)[2]
        text = " ".join(units.to_pylist())
        a, b = np.array(fast.encode_ordinary(" " + text)), model.encode(text, return_type="numpy")
        given_back = pc.binary_join(_lists([len(b)], plain.take(pa.array(b))), b"")[0].as_py()
        if given_back != b" " + text.encode():
            return self.alone(units)
        ends_a, ends_b = np.cumsum(size_a[a]), np.cumsum(size_b[b])
        closes_a = ends_b[np.searchsorted(ends_b, ends_a)] == ends_a
        closes_b = ends_a[np.searchsorted(ends_a, ends_b)] == ends_b
        # Tokens by group, A's before B's.
        group = np.concatenate([2 * (np.cumsum(closes_a) - closes_a), 2 * (np.cumsum(closes_b) - closes_b) + 1])
        code = np.concatenate([a + closes_a * len(size_a), 2 * len(size_a) + b + closes_b * len(size_b)])
        written = texts.take(pa.array(code[np.argsort(group, kind="stable")]))
        stops = np.cumsum(pc.binary_length(units).to_numpy().astype(np.int64) + 1)
        upto_a, upto_b = np.searchsorted(ends_a, stops, "right"), np.searchsorted(ends_b, stops, "right")
        groups = pc.binary_join(_lists(upto_a + upto_b, written), "")
        links = a[closes_a] * SHIFT + b[closes_b]
        return Units(np.diff(upto_a, prepend=0), np.diff(upto_b, prepend=0), groups, _lists(np.cumsum(closes_a)[upto_a - 1], pa.array(links)))

    def alone(self, units: pa.Array) -> Units:
        """Of any units, each encoded by itself. One that loses bytes has no tokens."""
        rows = []
        for found in self.tokens(units.to_pylist()):
            done = fragment(*found) if found else Fragment()
            rows.append((len(found[0]), len(found[2]), "".join(g + ";" for g in done.whole()), done.links) if found else (0, 0, "", []))
        a, b, groups, links = zip(*rows, strict=True)
        return Units(np.array(a), np.array(b), pa.array(groups), pa.array(links, pa.list_(pa.int64())))

    @staticmethod
    def cut(texts: pa.Array) -> pa.ListArray:
        """The units of each text; none of an empty one."""
        uneven = pc.match_substring_regex(texts, _UNEVEN)
        even = pc.split_pattern(texts.filter(pc.invert(uneven)), " ")
        others = pa.array([_BETWEEN.split(t) for t in texts.filter(uneven).to_pylist()], pa.list_(pa.string()))
        order = np.argsort(np.argsort(uneven.to_numpy(zero_copy_only=False), kind="stable"), kind="stable")
        lists = pa.concat_arrays([even, others]).take(pa.array(order))
        return pc.if_else(pc.equal(texts, ""), pa.scalar([], lists.type), lists)

    def texts(self, texts: pa.Array) -> Units:
        """Of whole texts: both tokenizers have a token's end where a unit ends, so what is known of units is put side by side."""
        split = self.cut(texts)
        each = split.flatten().dictionary_encode()
        if not len(each):
            none = np.zeros(len(texts), np.int64)
            return Units(none, none, pa.array([""] * len(texts)), pa.array([[]] * len(texts), pa.list_(pa.int64())))
        units = each.dictionary
        latin = pc.match_substring_regex(units, _LATIN).to_numpy(zero_copy_only=False) & (_tables(self.model_a, self.model_b)[0] is not None)
        order = np.argsort(~latin, kind="stable")
        units, many = units.take(pa.array(order)), int(latin.sum())
        parts = [self.joined(units[i : min(i + JOINED, many)]) for i in range(0, many, JOINED)]
        parts += [self.alone(units[i : i + JOINED]) for i in range(many, len(units), JOINED)]
        a, b = (np.concatenate([getattr(p, side) for p in parts]) for side in ("a", "b"))
        groups, links = (pa.concat_arrays([getattr(p, c) for p in parts]) for c in ("groups", "links"))
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        codes = place[each.indices.to_numpy()]
        stops = np.cumsum(pc.list_value_length(split).to_numpy())
        sums = [np.diff(np.append(0, np.cumsum(x[codes]))[np.append(0, stops)]) for x in (a, b, a == 0)]
        lost = sums[2] > 0
        chosen = pa.array(codes)
        written = pc.binary_join(_lists(stops, groups.take(chosen)), "")
        taken = links.take(chosen)
        sizes = np.append(0, np.cumsum(pc.list_value_length(taken).to_numpy()))
        linked = _lists(sizes[stops], taken.flatten())
        if lost.any():
            written = pc.if_else(pa.array(lost), "", written)
            linked = pa.array([[] if gone else x for gone, x in zip(lost.tolist(), linked.to_pylist(), strict=True)], pa.list_(pa.int64()))
        return Units(np.where(lost, 0, sums[0]), np.where(lost, 0, sums[1]), pc.utf8_rtrim(written, ";"), linked)


def load_aligner(folder: str | None = None) -> Aligner:
    """From the files ``MODEL_A`` and ``MODEL_B`` of a folder, by default the one that TOKENIZER_DIR names."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    models = []
    for name in (MODEL_A, MODEL_B):
        with open(os.path.join(folder, name), "rb") as f:
            models.append(f.read())
    return Aligner(*models)


_FRAGMENTS = "row long, range long, start long, fine boolean, n_a long, n_b long, head_a array<long>, head_b array<long>, closed boolean, groups string, links array<long>, tail_a array<long>, tail_b array<long>"


def _fragment_row(row: int, part: int, start: int, fine: bool, sizes: tuple[int, int], f: Fragment) -> dict:
    return {
        "row": row, "range": part, "start": start, "fine": fine, "n_a": sizes[0], "n_b": sizes[1],
        "head_a": f.head[0], "head_b": f.head[1], "closed": f.closed, "groups": ";".join(f.groups), "links": f.links, "tail_a": f.tail[0], "tail_b": f.tail[1],
    }


def _from_row(r: dict) -> Fragment:
    return Fragment((r["head_a"], r["head_b"]), r["closed"], [r["groups"]] if r["groups"] else [], r["links"], (r["tail_a"], r["tail_b"]))


def _arrow(kind: str) -> pa.DataType:
    return {"long": pa.int64(), "boolean": pa.bool_(), "string": pa.string(), "array<long>": pa.list_(pa.int64())}[kind]


_ARROW_FRAGMENTS = pa.schema([(n, _arrow(k)) for n, k in (c.split(" ") for c in _FRAGMENTS.split(", "))])


def _giant_texts(giant: DataFrame, aligner: Aligner, size: int, reach: int) -> DataFrame:
    """(row, fine, n_a, n_b, groups, links) of texts that are encoded in chunks, from (row, text)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in zip(batch.column("row").to_pylist(), batch.column("text"), strict=True):
                text, at, start = text.as_py(), 0, 0
                while at <= len(text):
                    space = _BETWEEN.search(text, at + size)
                    stop = space.start() if space else len(text)
                    chunk = text[at:stop]
                    yield pa.record_batch([pa.array([row]), pa.array([start]), pa.array([chunk])], ["row", "start", "text"])
                    at, start = stop + 1, start + 1 + len(chunk.encode())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, start, text in zip(*(batch.column(c).to_pylist() for c in ("row", "start", "text")), strict=True):
                (found,) = aligner.tokens([text])
                out = []
                if found is None:
                    out.append(_fragment_row(row, start // reach, start, False, (0, 0), Fragment()))
                else:
                    a, a_ends, b, b_ends = found
                    last = start + a_ends[-1]
                    i = j = 0
                    for part in range(start // reach, (last - 1) // reach + 1):
                        stop = (part + 1) * reach - start
                        x, y = np.searchsorted(a_ends, stop, "right"), np.searchsorted(b_ends, stop, "right")
                        piece = fragment(a[i:x], a_ends[i:x], b[j:y], b_ends[j:y])
                        out.append(_fragment_row(row, part, max(start, part * reach), True, (int(x - i), int(y - j)), piece))
                        i, j = x, y
                yield pa.RecordBatch.from_pylist(out, _ARROW_FRAGMENTS)

    def reduce(rows: pa.Table) -> pa.Table:
        parts = rows.sort_by("start").to_pylist()
        sizes = sum(p["n_a"] for p in parts), sum(p["n_b"] for p in parts)
        total = combined(map(_from_row, parts))
        fine = all(p["fine"] for p in parts)
        return pa.Table.from_pylist([_fragment_row(parts[0]["row"], parts[0]["range"] // FAN, parts[0]["start"], fine, sizes, total)], _ARROW_FRAGMENTS)

    chunks = giant.mapInArrow(cut, "row long, start long, text string").repartition("row", "start")
    found = materialize(chunks.mapInArrow(encode, _FRAGMENTS))
    ranges = (found.agg(F.max("range")).first()[0] or 0) + 1
    found = found.withColumn("range", F.floor(F.col("range") / FAN))
    while True:
        found = found.groupBy("row", "range").applyInArrow(reduce, _FRAGMENTS)
        ranges = -(-ranges // FAN)
        if ranges == 1:
            break
    head = F.concat(F.array_join("head_a", ","), F.lit("|"), F.array_join("head_b", ","))
    groups = F.concat_ws(";", head, F.when(F.col("groups") != "", F.col("groups")))
    return found.select("row", "fine", "n_a", "n_b", groups.alias("groups"), "links")


def align(docs: DataFrame, aligner: Aligner, giant: int = GIANT, reach: int = RANGE) -> DataFrame:
    """Per row: doc_id, numbers of tokens n_a and n_b, the groups as text (``a1,a2|b1;a3|b2,b3``), and the links in order
    (A's id times ``SHIFT`` plus B's id)."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    docs = docs.select("doc_id", text_or_empty().alias("text"))

    def work(part: pa.RecordBatch) -> pa.RecordBatch:
        found = aligner.texts(part.column("text"))
        return pa.record_batch([part.column("doc_id"), pa.array(found.a), pa.array(found.b), found.groups, found.links], ["doc_id", "n_a", "n_b", "groups", "links"])

    short = map_texts(docs.where(F.length("text") <= giant), work, f"doc_id {kind}, n_a long, n_b long, groups string, links array<long>", ALIGNED)
    # Written first, so that a row keeps its number when a task is repeated.
    long = materialize(docs.where(F.length("text") > giant).withColumn("row", F.monotonically_increasing_id()))
    if long.isEmpty():
        return short
    found = _giant_texts(long.select("row", "text"), aligner, reach, reach)
    none = F.lit(0).cast("long")
    return short.union(
        long.select("doc_id", "row").join(found, "row").select(
            "doc_id",
            F.when(F.col("fine"), F.col("n_a")).otherwise(none),
            F.when(F.col("fine"), F.col("n_b")).otherwise(none),
            F.when(F.col("fine"), F.col("groups")).otherwise(""),
            F.when(F.col("fine"), F.col("links")).otherwise(F.array().cast("array<long>")),
        )
    )


def _by_links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parts of the batches with at most ``LINKS`` links, or one row."""
    for batch in batches:
        upto = np.cumsum(pc.list_value_length(batch.column("links")).to_numpy(zero_copy_only=False))
        start = 0
        while start < len(batch):
            held = upto[start - 1] if start else 0
            stop = max(int(np.searchsorted(upto, held + LINKS, "right")), start + 1)
            yield batch.slice(start, stop - start)
            start = stop


def link_counts(aligned: DataFrame) -> pa.Table:
    """link and n for every pair of ids that is linked somewhere, sorted by link."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links, n = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in _by_links(batches):
            new, times = np.unique(batch.column("links").flatten().to_numpy(), return_counts=True)
            links, place = np.unique(np.concatenate([links, new]), return_inverse=True)
            n = np.bincount(place, np.concatenate([n, times]), len(links)).astype(np.int64)
        yield pa.record_batch([pa.array(links), pa.array(n)], ["link", "n"])

    counted = aligned.select("links").mapInArrow(count, "link long, n long")
    return counted.groupBy("link").agg(F.sum("n").alias("n")).toArrow().sort_by("link")


def link_strength(aligned: DataFrame) -> DataFrame:
    """``aligned`` with, per row: n_groups, n_links, count_sum (over its links, how often the pair is linked in all rows)
    and n_best (links to the id of A that the id of B is linked with most often)."""
    counted = link_counts(aligned)
    links, n = (counted.column(c).to_numpy() for c in ("link", "n"))
    b = links % SHIFT
    most = np.zeros(int(b.max(initial=0)) + 1, np.int64)
    np.maximum.at(most, b, n)
    table = aligned.sparkSession.sparkContext.broadcast((links, n, n == most[b]))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links, n, best = table.value
        for batch in _by_links(batches):
            column = batch.column("links")
            place = np.searchsorted(links, column.flatten().to_numpy())
            ends = np.append(0, np.cumsum(pc.list_value_length(column).to_numpy(zero_copy_only=False))).astype(np.int64)
            sums = [np.append(0, np.cumsum(x[place].astype(np.int64)))[ends] for x in (n, best)]
            found = [pa.array(np.diff(x)) for x in (ends, *sums)]
            others = [batch.column(c) for c in batch.schema.names if c != "links"]
            yield pa.record_batch([*others, found[0], found[2], found[1]], [*(c for c in batch.schema.names if c != "links"), "n_links", "n_best", "count_sum"])

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in aligned.schema if f.name != "links")
    return aligned.mapInArrow(look_up, f"{kept}, n_links long, n_best long, count_sum long")


def document_alignments(spark: SparkSession, root: str) -> DataFrame:
    """How the two tokenizers of TOKENIZER_DIR align over every document, with a digest of the groups."""
    groups = F.col("groups")
    aligned = align(read_documents(spark, root), load_aligner()).select(
        "doc_id",
        "n_a",
        "n_b",
        F.when(groups == "", 0).otherwise(F.length(groups) - F.length(F.replace(groups, F.lit(";"), F.lit(""))) + 1).cast("long").alias("n_groups"),
        F.when(groups == "", "").otherwise(F.sha2(groups, 256)).alias("groups_sha256"),
        "links",
    )
    return link_strength(materialize(aligned)).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
