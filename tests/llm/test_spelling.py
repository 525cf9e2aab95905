"""Spelling variants against a comparison of all words with each other."""

from __future__ import annotations

import random
from collections import Counter

from candlekeep.llm import spelling


def _near(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def _expected(words: list[str], min_length: int, min_count: int) -> dict[str, tuple]:
    n = {w: k for w, k in Counter(words).items() if len(w) >= min_length and k >= min_count}
    near = {w: [v for v in n if _near(w, v)] for w in n}
    best = {w: min(near[w], key=lambda v: (-n[v], v)) for w in n if near[w]}
    form = {w: v for w, v in best.items() if n[v] >= 2 * n[w]}
    found = {}
    for w in n:
        root = w
        while root in form:
            root = form[root]
        found[w] = (w, form.get(w), root, n[w], len(near[w]), n[form[w]] if w in form else None)
    return found


def test_all_pairs(spark):
    pick = random.Random(3)
    words = []
    for _ in range(500):
        word = "".join(pick.choices("abé", k=pick.randint(1, 7)))
        words += [word] * pick.choice([1, 1, 2, 3, 5, 8, 16, 40])
    words += ["hello"] * 9 + ["helo", "helllo", "hellp"] * 2
    rows = spark.createDataFrame([(w, 1, "x") for w in words], "word string, n int, prefix string")
    for length, count in ((1, 1), (4, 2)):
        found = {r["word"]: tuple(r) for r in spelling.spelling_variants(rows, length, count).collect()}
        assert found == _expected(words, length, count)


def test_letter_runs_and_odd_rows(spark):
    texts = [(1, "Don't PANIC, Ébène ÉCOLE_x9"), (2, None), (3, ""), (4, "123 中文"), (1, "a" * 50_000)]
    runs = spelling.letter_runs(spark.createDataFrame(texts, "doc_id long, text string"))
    assert sorted(r["word"] for r in runs.where("length(word) < 9").collect()) == sorted(["don", "t", "panic", "Ébène", "École", "x"])
    assert spelling.spelling_variants(runs.limit(0)).count() == 0
    odd = spark.createDataFrame([(None,), ("",), ("a|b",), ("ab",)], "word string")
    assert [tuple(r) for r in spelling.spelling_variants(odd, 0, 1).where("word != ''").collect()] == [("ab", None, "ab", 1, 0, None)]
