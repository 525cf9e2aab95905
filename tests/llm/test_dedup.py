"""Exact copies, near copies and repeated passages against brute force."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from candlekeep.llm import exact_dedup, near_dedup, repeated_text
from candlekeep.llm.fuse_filter import build_filter, may_contain
from tests.llm.documents import prose, table


def test_fuse_filter_holds_every_key():
    for n in (0, 1, 3, 5000):
        keys = np.random.default_rng(n).integers(0, 2**60, n).astype(np.uint64)
        made = build_filter(np.append(keys, keys[:2]))
        assert may_contain(made, keys).all()
        others = np.random.default_rng(99).integers(0, 2**60, 20_000).astype(np.uint64)
        assert may_contain(made, others).mean() < 0.01


def test_exact_copies(spark):
    texts = [prose(i % 7, 20) for i in range(30)] + [None, "", " \t", "a  b", "a\nb", "a b", "a b", prose(1, 40_000)]
    found = exact_dedup.find_copies(table(spark, texts)).toPandas().set_index("doc_id")
    same = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in texts]
    for i, t in enumerate(same):
        assert found.keep_id[i] == same.index(t)
        assert found.group_size[i] == same.count(t)
        assert found.digest[i] == hashlib.sha256(t.encode()).hexdigest()
    kept = exact_dedup.drop_copies(table(spark, texts))
    assert kept.columns == table(spark, texts).columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({same.index(t) for t in same})


def test_first_batch_is_screened_in_several_buckets(spark):
    texts = [prose(i % 90, 8) for i in range(100)]
    rows = table(spark, texts).select("doc_id", F.sha2("text", 256).alias("digest"))
    batch = exact_dedup.distinct_digests(rows)
    for snapshot in (batch.limit(0), exact_dedup.distinct_digests(rows.where("doc_id = 0"))):
        assert exact_dedup.bucket_count(snapshot, batch, keys=20) == 5
        found = {r.digest for r in exact_dedup.repeated_digests(snapshot, batch, keys=20).collect()}
        assert found == {hashlib.sha256(t.encode()).hexdigest() for t in texts[:10]}


def _similarity(a: str, b: str) -> float:
    sets = [Counter(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) for w in (a.split(), b.split())]
    common = sum((sets[0] & sets[1]).values())
    return common / (sum(sets[0].values()) + sum(sets[1].values()) - common)


def test_near_copies(spark):
    texts: list[str | None] = [prose(i, 150) for i in range(20)]
    for i in range(40):
        words = texts[i % 4].split()
        for k in random.Random(i).sample(range(len(words)), i % 3):
            words[k] = f"new{i}"
        texts.append(" ".join(words))
    texts += [None, "", "one two", "one  two", "one three"]
    found = near_dedup.near_classes(table(spark, texts)).toPandas().set_index("doc_id").class_id
    for i, a in enumerate(texts[:60]):
        for j, b in enumerate(texts[:i]):
            if _similarity(a, b) >= 0.82:
                assert found[i] == found[j]
            if i < 20:
                assert found[i] != found[j]
    assert found[60] == found[61] == 60
    assert found[62] == found[63] == 62 and found[64] == 64
    assert near_dedup.drop_near_copies(table(spark, texts)).count() == found.nunique()


def test_near_copies_within_a_family(spark):
    """Texts from one template, too far from each other to be copies, each with one close copy."""
    made = random.Random(2)
    texts = []
    for i in range(60):
        words = prose(1, 300).split()
        for k in made.sample(range(300), 6):
            words[k] = f"new{i}"
        texts.append(" ".join(words))
        words[made.randrange(300)] = "other"
        texts.append(" ".join(words))
    found = near_dedup.near_classes(table(spark, texts)).toPandas().set_index("doc_id").class_id
    assert [i for i in range(0, 120, 2) if found[i] != found[i + 1]] == []


def test_links_of_a_large_family_grow_with_its_texts(spark, monkeypatch):
    """Texts from one template; blocks are small, so that there are many of them. All links are found."""
    monkeypatch.setattr(near_dedup, "BLOCK_TEXTS", 50)
    made = random.Random(3)
    texts = []
    for i in range(400):
        words = prose(1, 120).split()
        for k in made.sample(range(120), 3):
            words[k] = f"new{i}"
        texts.append(" ".join(words))
    docs = table(spark, texts)
    levels = np.zeros(near_dedup.WIDTH, np.uint64)
    shared = spark.createDataFrame([(i, 0, 1, 400) for i in range(400)], "id long, band int, key long, size long")
    alone = spark.createDataFrame([], "id long, component long")
    links = [(r.a, r.b) for r in near_dedup.links_across_classes(shared, alone, docs, levels, 0.8).collect()]
    assert len(links) < 400 * 8
    group = list(range(400))

    def top(x: int) -> int:
        while group[x] != x:
            x = group[x]
        return x

    for a, b in links:
        assert _similarity(texts[a], texts[b]) >= 0.8 - 1e-9
        group[top(a)] = top(b)
    sets = [{tuple(w[i : i + 5]) for i in range(116)} for w in map(str.split, texts)]
    for i, a in enumerate(sets):
        assert all(top(i) == top(j) for j, b in enumerate(sets[:i]) if len(a & b) >= 0.8 * len(a | b))


def _without_repeats(texts: list[str | None]) -> list[tuple[int, int, bytes]]:
    seen, out = set(), []
    for t in texts:
        raw = (t or "").encode()
        gone = np.zeros(len(raw), bool)
        for i in range(len(raw) - 99):
            part = raw[i : i + 100]
            if part in seen:
                gone[i : i + 100] = True
            seen.add(part)
        runs = int((gone & ~np.append(False, gone[:-1])).sum()) if len(raw) else 0
        out.append((int(gone.sum()), runs, np.frombuffer(raw, np.uint8)[~gone].tobytes()))
    return out


def test_repeated_passages(spark):
    parts = [prose(i, n) for i, n in enumerate((9, 20, 25, 60, 60))]
    texts = [" ".join(random.Random(i).choices(parts, k=i % 5)) for i in range(60)]
    texts += [None, "a" * 700, "ab" * 300, "x" * 100, "x" * 100 + "y", "y" + "x" * 99, prose(3, 30_000)]
    found = {r.doc_id: r for r in repeated_text.remove_repeated(table(spark, texts)).collect()}
    for i, (removed, runs, left) in enumerate(_without_repeats(texts)):
        assert (found[i].n_removed, found[i].n_spans, bytes(found[i].kept)) == (removed, runs, left), i


def test_empty_tables(spark):
    docs = table(spark, [])
    assert exact_dedup.find_copies(docs).count() == 0
    assert near_dedup.near_classes(docs).count() == 0
    assert repeated_text.remove_repeated(docs).count() == 0


def test_marks_of_repeated_anchors_stay_sparse():
    assert all(64 << repeated_text.word_bits(n) >= 4 * n for n in (0, 1_000, 60_000_000, 250_000_000))
