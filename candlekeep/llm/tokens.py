"""Encoding documents with a SentencePiece model, and decoding them; giant texts in parallel.

Most texts are encoded word by word: no piece of the model reaches over such a boundary, so
each distinct word of a batch is encoded once. The ids equal those of the sentencepiece
library for the whole text.

A giant text is split into chunks that overlap, which are encoded by different tasks. Pieces near a cut that
both neighbours have, at the same place, are where their ids can be joined. That is exact: the encoding of a
text by merges is the one sequence in which every two neighbouring pieces are the encoding of their joined
text, and both sides of a common piece have that property. One task per giant text joins its chunks in
order. If two chunks have no piece in common (a long run of one character may do so), it encodes
the text whole.

A null or empty text has no ids. Decoding gives the text back except where it holds
U+2581, which the model uses for a space. Repeated rows get the same result each.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlekeep.llm.texts import map_texts, materialize, read_documents, text_or_empty

MODEL = "piece_bpe_32k.model"
#: Characters of a chunk; texts of more than twice that are giant.
CHUNK = 32_768
#: Characters on each side of a cut in which states are looked for.
OVERLAP = 256
#: Bytes of distinct words that are encoded at once.
JOINED = 10_000

_NONE = np.empty(0, np.int32)
_SPACE = "▁"


@dataclass
class Tokenizer:
    """A SentencePiece model from its file's bytes, which travel with the work."""

    model: bytes
    _ready: tuple | None = field(default=None, repr=False)

    def __getstate__(self) -> dict:
        return {"model": self.model, "_ready": None}

    def _parts(self) -> tuple:
        """The library's model, the bytes of each piece, their numbers, and whether words are encoded
        independently: no piece has a space after another character."""
        if self._ready is None:
            sp = sentencepiece.SentencePieceProcessor(model_proto=self.model)
            texts = [
                b"" if sp.is_control(i) else bytes([int(p[3:5], 16)]) if sp.is_byte(i) else p.replace(_SPACE, " ").encode()
                for i in range(sp.get_piece_size())
                for p in [sp.id_to_piece(i)]
            ]
            apart = not any(b" " in t.lstrip(b" ") for t in texts)
            self._ready = sp, texts, np.array([len(t) for t in texts]), apart
        return self._ready

    def encode_all(self, texts: pa.Array) -> list[np.ndarray]:
        """Ids of each text. Distinct words are encoded once, many at a time."""
        sp, _, sizes, apart = self._parts()
        out = [_NONE] * len(texts)
        plain = pc.and_(pc.greater(pc.binary_length(texts), 0), pc.invert(pc.match_substring_regex(texts, f"^ |  | $|{_SPACE}")))
        plain = pc.fill_null(plain, False).to_numpy(zero_copy_only=False) & apart
        for i in np.flatnonzero(~plain).tolist():
            if text := texts[i].as_py():
                out[i] = np.array(sp.encode(text), np.int32)
        if not plain.any():
            return out
        words = pc.split_pattern(texts.filter(pa.array(plain)), " ")
        each = words.flatten().dictionary_encode()
        distinct = each.dictionary
        # With the space before each; pieces end where words end.
        ends = np.cumsum(pc.binary_length(distinct).to_numpy().astype(np.int64) + 1)
        cuts = np.unique(np.append(np.searchsorted(ends, np.arange(JOINED, ends[-1], JOINED)), len(ends)))
        parts = [sp.encode(" ".join(distinct[a:b].to_pylist())) for a, b in zip([0, *cuts[:-1]], cuts, strict=True) if b > a]
        ids = np.concatenate([np.array(p, np.int32) for p in parts])
        upto = np.append(0, np.searchsorted(np.cumsum(sizes[ids]), ends) + 1)
        codes = each.indices.to_numpy()
        counts = np.diff(upto)[codes]
        after = np.append(0, np.cumsum(counts))
        flat = ids[np.repeat(upto[codes] - after[:-1], counts) + np.arange(after[-1])]
        bounds = after[words.offsets.to_numpy() - words.offsets[0].as_py()]
        for i, a, b in zip(np.flatnonzero(plain).tolist(), bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            out[i] = flat[a:b]
        return out

    def encode(self, text: str | None) -> np.ndarray:
        return self.encode_all(pa.array([text], pa.string()))[0]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids, without the space that the model puts first."""
        texts = self._parts()[1]
        return b"".join(map(texts.__getitem__, ids.tolist())).decode(errors="replace")[1:]

    def ends(self, ids: np.ndarray) -> np.ndarray:
        """Bytes up to the end of each piece."""
        return np.cumsum(self._parts()[2][ids])


def load_tokenizer(path: str | None = None) -> Tokenizer:
    """From a model's path, by default the file ``MODEL`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL), "rb") as f:
        return Tokenizer(f.read())


def border_states(tokenizer: Tokenizer, ids: np.ndarray, cut: int, near: int) -> dict[tuple[int, int], int]:
    """Pieces within ``near`` bytes of byte ``cut`` of an encoded chunk: (end relative to the cut, id) and
    their place in ``ids``."""
    ends = tokenizer.ends(ids) - cut
    first, last = np.searchsorted(ends, [-near, near])
    return {(int(ends[i]), int(ids[i])): int(i) for i in range(first, min(last + 1, len(ids)))}


def join_chunks(chunks: list[np.ndarray], left: list[dict], right: list[dict]) -> np.ndarray | None:
    """Ids of a whole text from its chunks in order and their border states; None if two have none in common."""
    starts, stops = [0], []
    for before, after in zip(right[:-1], left[1:], strict=True):
        common = before.keys() & after.keys()
        if not common:
            return None
        state = min(common, key=lambda s: (abs(s[0]), s))
        stops.append(before[state] + 1)
        starts.append(after[state] + 1)
    stops.append(len(chunks[-1]))
    return np.concatenate([c[a:b] for c, a, b in zip(chunks, starts, stops, strict=True)])


def _encoded(part: pa.RecordBatch, names: list[str], ids: list[np.ndarray], same: list[bool]) -> pa.RecordBatch:
    offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
    flat = np.concatenate(ids) if ids else np.empty(0, np.int32)
    arrays = [*(part.column(n) for n in names), pa.array([len(x) for x in ids], pa.int32()), pa.ListArray.from_arrays(offsets, pa.array(flat)), pa.array(same, pa.bool_())]
    return pa.record_batch(arrays, [*names, "n_tokens", "tokens", "round_trip"])


def encode_documents(docs: DataFrame, tokenizer: Tokenizer, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """Per row: doc_id, n_tokens, tokens, and whether decoding them gives the text back."""
    docs = docs.select("doc_id", text_or_empty().alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    result = f"doc_id {kind}, n_tokens int, tokens array<int>, round_trip boolean"

    def work(part: pa.RecordBatch) -> pa.RecordBatch:
        texts, ids = part.column("text").to_pylist(), tokenizer.encode_all(part.column("text"))
        return _encoded(part, ["doc_id"], ids, [tokenizer.decode(i) == t for i, t in zip(ids, texts, strict=True)])

    short = map_texts(docs.where(F.length("text") <= 2 * chunk), work, result)

    # Written first, so that a row keeps its number when a task is repeated.
    giant = materialize(docs.where(F.length("text") > 2 * chunk).withColumn("row", F.monotonically_increasing_id()))
    last = F.floor((F.length("text") - 1) / chunk).cast("int")
    numbered = giant.select("row", "text", last.alias("last"), F.explode(F.sequence(F.lit(0), last)).alias("nth"))
    first = F.greatest(F.col("nth") * chunk - overlap, F.lit(0))
    pieces = numbered.select(
        "row",
        "nth",
        (F.col("nth") * chunk - first).alias("before"),
        F.substring("text", first + 1, F.col("nth") * chunk - first + chunk + overlap).alias("text"),
    ).repartition("row", "nth")

    def encode_chunks(part: pa.RecordBatch) -> pa.RecordBatch:
        ids = tokenizer.encode_all(part.column("text"))
        values = [x.tobytes() for x in ids]
        cuts = [
            [1 + len(t[:b].replace(_SPACE, " ").encode()), 1 + len(t[: b + chunk].replace(_SPACE, " ").encode())]
            for t, b in zip(part.column("text").to_pylist(), part.column("before").to_pylist(), strict=True)
        ]
        return pa.record_batch([part.column("row"), part.column("nth"), pa.array(values, pa.binary()), pa.array(cuts, pa.list_(pa.int64()))], ["row", "nth", "ids", "cuts"])

    chunks = map_texts(pieces, encode_chunks, "row long, nth int, ids binary, cuts array<long>")

    def combine(encoded: pa.Table, whole: pa.Table) -> pa.Table:
        encoded = encoded.sort_by("nth")
        ids = [np.frombuffer(x, np.int32) for x in encoded.column("ids").to_pylist()]
        borders = [[border_states(tokenizer, i, cut, overlap) for cut in cuts] for i, cuts in zip(ids, encoded.column("cuts").to_pylist(), strict=True)]
        joined = join_chunks(ids, [b[0] for b in borders], [b[1] for b in borders])
        text = whole.column("text")[0].as_py()
        if joined is None:
            joined = tokenizer.encode(text)
        return pa.Table.from_batches([_encoded(whole.to_batches()[0], ["doc_id"], [joined], [tokenizer.decode(joined) == text])])

    long = chunks.groupBy("row").cogroup(giant.groupBy("row")).applyInArrow(combine, result)
    return short.union(long)


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Every document as token ids of the SentencePiece model in TOKENIZER_DIR."""
    return encode_documents(read_documents(spark, root), load_tokenizer())
