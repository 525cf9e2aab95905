"""Quality rules for documents: counts per text, and an isolation forest over them.

Every text gets a few counts (words, symbols, repeated lines, words in repeated
five-word windows and others). Fixed rules reject texts of under ten words and
texts in which more than a fifth of the words repeat. The others are judged by
an isolation forest: trees that split a sample of labelled good documents at random
features and values. A document that such trees isolate after few splits is unlike
the sample; from which score on it is rejected is calibrated on labelled rows.

The forest is fitted on at most ``SAMPLE`` labelled rows, those with the smallest
hash of their id; everything else covers all documents in one pass without a
shuffle. A null text counts as empty. Without labels of both kinds, only the fixed
rules reject. Ties at the threshold stay.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlekeep.llm.texts import map_texts, read_documents

SAMPLE = 6000
TREES = 128
TREE_ROWS = 256
#: Share of the labelled good rows that the calibrated threshold may reject.
GOOD_LOST = 0.002
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MORE_COUNTS = ("n_upper",)
_UPPER = bytes(range(65, 91))
_SPACES = " \t\n\v\f\r"


def repeated_window_words(words: list[bytes], width: int = 5) -> int:
    """Words that lie in a window of ``width`` words found twice or more."""
    n = len(words)
    if n <= width:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, n).view(np.uint64)
    windows = np.zeros(n - width + 1, np.uint64)
    for k in range(width):
        windows = (windows ^ (windows >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + codes[k : k + len(windows)]
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    if not same.any():
        return 0
    twice = np.zeros(len(windows), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    steps = np.zeros(n + 1, np.int64)
    steps[: len(windows)] += twice
    steps[width : width + len(windows)] -= twice
    return int((np.cumsum(steps[:n]) > 0).sum())


def text_counts(text: str | None) -> tuple[int, ...]:
    """COUNTS and MORE_COUNTS of one text."""
    text = text or ""
    raw = text.encode()
    words = raw.split()
    lines = [x for x in text.split("\n") if x.strip(_SPACES)]
    return (
        len(words),
        len(text) - sum(map(text.count, _SPACES)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        repeated_window_words(words),
        len(raw) - len(raw.translate(None, _UPPER)),
    )


def features(counts: np.ndarray) -> np.ndarray:
    """What the forest splits, from rows of COUNTS and MORE_COUNTS: how words are made up. Shares don't
    grow with the text; the constants keep few characters from standing out in a short text, the roots
    spread small shares. Repetition has a fixed rule: good texts often hold a little of it."""
    c = counts.astype(float)
    return np.column_stack(
        [
            np.sqrt(c[:, 2] / (c[:, 1] + 50)),
            np.sqrt(c[:, 5] / (c[:, 1] + 200)),
            np.sqrt(np.minimum((c[:, 1] + 500) / (c[:, 0] + 100), 100)) / 10,
        ]
    )


@dataclass
class Forest:
    """Trees as arrays of nodes (tree, node): feature (-1 in a leaf), value, path length in a leaf."""

    feature: np.ndarray
    value: np.ndarray
    length: np.ndarray
    rows: int
    threshold: float = float("inf")

    def scores(self, x: np.ndarray) -> np.ndarray:
        """From 0 to 1; rows that are isolated after few splits score high."""
        total = np.zeros(len(x))
        for feature, value, length in zip(self.feature, self.value, self.length, strict=True):
            node = np.zeros(len(x), np.int64)
            while True:
                f = feature[node]
                inner = f >= 0
                if not inner.any():
                    break
                right = x[np.arange(len(x)), f] >= value[node]
                node = np.where(inner, 2 * node + 1 + right, node)
            total += length[node]
        return 2.0 ** (-total / len(self.feature) / max(_mean_path(self.rows), 1e-9))


def _mean_path(n: float) -> float:
    """Mean path length of an unsuccessful search in a tree of ``n`` rows."""
    return 0.0 if n < 2 else 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n if n > 2 else 1.0


def fit_forest(x: np.ndarray, span: np.ndarray, trees: int = TREES, rows: int = TREE_ROWS, seed: int = 7) -> Forest:
    """Trees over rows ``x``. Half of the splits are drawn from the values that a node's rows take,
    the others from all of ``span`` (lowest and highest of each feature), which parts off regions
    where ``x`` has no rows."""
    random = np.random.default_rng(seed)
    rows = min(rows, len(x))
    depth = max(1, int(np.ceil(np.log2(max(rows, 2)))))
    shape = (trees, 2 ** (depth + 1) - 1)
    forest = Forest(np.full(shape, -1), np.zeros(shape), np.zeros(shape), rows)
    for t in range(trees):
        parts = [(0, 0, x[random.choice(len(x), rows, replace=False)])]
        while parts:
            node, at, part = parts.pop()
            if at == depth or len(part) < 2:
                forest.length[t, node] = at + _mean_path(len(part))
                continue
            f = int(random.integers(part.shape[1]))
            low, high = span[:, f] if random.random() < 0.5 else (part[:, f].min(), part[:, f].max())
            forest.feature[t, node] = f
            forest.value[t, node] = v = random.uniform(low, high)
            for side, half in ((1, part[part[:, f] < v]), (2, part[part[:, f] >= v])):
                if len(half):
                    parts.append((2 * node + side, at + 1, half))
                else:
                    forest.length[t, 2 * node + side] = at + 1
    return forest


def calibrated(forest: Forest, x: np.ndarray, good: np.ndarray, good_lost: float = GOOD_LOST) -> Forest:
    """Set the threshold that parts good rows from poor ones best, losing at most ``good_lost`` of the good."""
    if not good.any() or good.all():
        return forest
    scores = forest.scores(x)
    values = np.unique(scores)
    lost = 1 - np.searchsorted(np.sort(scores[good]), values, side="right") / good.sum()
    found = 1 - np.searchsorted(np.sort(scores[~good]), values, side="right") / (~good).sum()
    best = np.argmax(np.where(lost <= good_lost, found - lost, -1.0))
    forest.threshold = float(values[best])
    return forest


def fit_rules(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Forest | None:
    """The forest and its threshold, from ``docs`` (doc_id, text) and ``labels`` (doc_id, quality)."""
    chosen = (
        labels.where("quality is not null and doc_id is not null")
        .select("doc_id", "quality")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality")
        .limit(sample)
    )
    rows = map_texts(
        docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), _labelled_counts, "quality int, counts array<long>"
    ).toPandas()
    rows = rows[[_passes(c) for c in rows["counts"]]] if len(rows) else rows
    good = rows["quality"].to_numpy() == 1
    if not good.any():
        return None
    x = features(np.array(rows["counts"].tolist()))
    order = np.lexsort(x.T)
    return calibrated(fit_forest(x[order][good[order]], np.array([x.min(axis=0), x.max(axis=0)])), x, good)


def _labelled_counts(part: pa.RecordBatch) -> pa.RecordBatch:
    counts = [text_counts(t) for t in part.column("text").to_pylist()]
    return pa.record_batch(
        [part.column("quality").cast(pa.int32()), pa.array(counts, pa.list_(pa.int64()))], ["quality", "counts"]
    )


def _passes(c: tuple[int, ...]) -> bool:
    return c[0] >= MIN_WORDS and 100 * c[4] <= MAX_REPEATED_PERCENT * c[0]


def judge(counts: np.ndarray, forest: Forest | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Whether the fixed rules reject each row of counts, its score, and whether it stays."""
    failed = (counts[:, 0] < MIN_WORDS) | (100 * counts[:, 4] > MAX_REPEATED_PERCENT * counts[:, 0])
    scores = forest.scores(features(counts)) if forest else np.zeros(len(counts))
    return failed, scores, ~failed & (scores <= (forest.threshold if forest else 1.0))


def _counts(part: pa.RecordBatch) -> np.ndarray:
    rows = [text_counts(t) for t in part.column("text").to_pylist()]
    return np.array(rows, np.int64).reshape(len(rows), len(COUNTS) + len(MORE_COUNTS))


def rate(docs: DataFrame, forest: Forest | None) -> DataFrame:
    """doc_id, the counts, base_failed, score and kept for every row."""

    def work(part: pa.RecordBatch) -> pa.RecordBatch:
        counts = _counts(part)
        failed, scores, kept = judge(counts, forest)
        columns = [part.column("doc_id"), *(pa.array(counts[:, i]) for i in range(len(COUNTS))), failed, kept, scores]
        return pa.record_batch([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], ["doc_id", *COUNTS, "base_failed", "kept", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    longs = ", ".join(f"{c} long" for c in COUNTS)
    return map_texts(docs.select("doc_id", "text"), work, f"doc_id {kind}, {longs}, base_failed boolean, kept boolean, score double")


def keep_good(docs: DataFrame, forest: Forest | None) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns."""

    def work(part: pa.RecordBatch) -> pa.RecordBatch:
        return part.filter(pa.array(judge(_counts(part), forest)[2], pa.bool_()))

    return map_texts(docs, work, docs.schema)


def read_labels(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/labels.parquet")


def rated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    docs = read_documents(spark, root)
    return rate(docs, fit_rules(docs, read_labels(spark, root)))
