"""Language of documents by compression: which language's text helps most to encode one.

For every language, a sample of labelled rows gives a raw-content dictionary. A
text is cut into blocks, each is compressed with the dictionary of every language,
and the language with the smallest sum wins. Blocks are short so that a long text
cannot serve as its own dictionary; all of the text counts. A small margin between
the two smallest sums is reported as not confident.

Texts are compared in lower case, with letters only. A null text or one without a
letter is ``und``. Equal sums go to the language with more labelled rows, then to
the first by name. If there is nothing to learn from, every text is ``und``.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from candlekeep.llm.texts import map_texts, read_documents

#: Labelled rows to learn from per language; their whole texts are used.
ROWS = 150
BLOCK = 2000
LEVEL = 3
#: The smallest sum must be this share below the next for a confident answer.
MARGIN = 0.01
UNKNOWN = "und"

_NO_LETTERS = re.compile(r"[\W\d_]+")


def letters_only(text: str | None) -> str:
    return _NO_LETTERS.sub(" ", (text or "").lower()).strip()


@dataclass
class Languages:
    """Names in order of preference for ties, and their dictionaries."""

    names: list[str]
    contents: list[bytes]

    def __post_init__(self) -> None:
        self._coders: list = []

    def __getstate__(self) -> dict:
        return {"names": self.names, "contents": self.contents, "_coders": []}

    def coders(self) -> list:
        if not self._coders:
            for content in self.contents:
                known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                known.precompute_compress(level=LEVEL)
                self._coders.append(
                    zstandard.ZstdCompressor(level=LEVEL, dict_data=known, write_content_size=False, write_dict_id=False).compress
                )
        return self._coders

    def sizes(self, letters: str) -> list[int]:
        """Compressed bytes of a text with each language's dictionary."""
        blocks = [(" " + letters[i : i + BLOCK] + " ").encode() for i in range(0, len(letters), BLOCK)]
        return [sum(len(code(b)) for b in blocks) for code in self.coders()]

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, score from 0 to 1, and whether the margin is wide enough."""
        letters = letters_only(text)
        if not self.names or not any(map(str.isalpha, letters)):
            return UNKNOWN, 0.0, False
        sizes = self.sizes(letters)
        order = sorted(range(len(sizes)), key=sizes.__getitem__)
        best = sizes[order[0]]
        score = 1 / sum(math.exp(min(0.0, (best - s) / 2)) for s in sizes)
        confident = len(order) == 1 or best < (1 - MARGIN) * sizes[order[1]]
        return self.names[order[0]], score, confident


def fit_languages(labelled: DataFrame, rows: int = ROWS) -> Languages:
    """Learn from ``labelled`` (doc_id, text, lang): from each language the ``rows`` rows
    with the smallest hash of their id."""
    usable = labelled.where("lang is not null and text is not null")
    counts = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    nth = F.row_number().over(W.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    # Hashes are even, so the smallest ones lie below four times the share asked for: few rows are ranked.
    below = [F.struct(F.lit(k), F.lit(int(-(2**63) + min(4 * rows / n, 0.999) * 2**64))) for k, n in counts.items() if n > 4 * rows]
    limit = F.map_from_entries(F.array(*below))[F.col("lang")] if below else F.lit(None)
    few = usable.select("doc_id", "lang").where(F.coalesce(F.xxhash64("doc_id") <= limit, F.lit(True)))
    chosen = few.withColumn("nth", nth).where(F.col("nth") <= rows)
    found = (
        map_texts(usable.select("doc_id", "text", "lang").join(F.broadcast(chosen.select("doc_id").distinct()), "doc_id"), _letters, "lang string, letters string")
        .toPandas()
        .sort_values(["lang", "letters"])
    )
    names = sorted(counts, key=lambda x: (-counts[x], x))
    texts = found.groupby("lang")["letters"].agg(" ".join) if len(found) else {}
    names = [n for n in names if n in texts and len(texts[n]) >= 8]
    return Languages(names, [texts[n].encode() for n in names])


def _letters(part: pa.RecordBatch) -> pa.RecordBatch:
    letters = [letters_only(t) for t in part.column("text").to_pylist()]
    return pa.record_batch([part.column("lang"), pa.array(letters, pa.string())], ["lang", "letters"])


def predict_languages(docs: DataFrame, languages: Languages) -> DataFrame:
    """doc_id, lang_pred, score and confident for every row; only the text decides."""

    def work(part: pa.RecordBatch) -> pa.RecordBatch:
        found = [languages.predict(t) for t in part.column("text").to_pylist()]
        names, scores, sure = zip(*found, strict=True) if found else ((), (), ())
        return pa.record_batch(
            [part.column("doc_id"), pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(sure, pa.bool_())],
            ["doc_id", "lang_pred", "score", "confident"],
        )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_texts(docs.select("doc_id", "text"), work, f"doc_id {kind}, lang_pred string, score double, confident boolean")


def held_out() -> Column:
    """A quarter of the documents, by a checksum of their id, that nothing is learned from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document."""
    docs = read_documents(spark, root)
    found = predict_languages(docs, fit_languages(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "confident")
