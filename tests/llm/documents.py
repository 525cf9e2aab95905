"""Small tables of documents that tests build. All texts, credentials and personal data are made up."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, mix string, hash long"
VOCABULARY = ["".join(random.Random(i).choices("abcdefghijklmnopé", k=3 + i % 7)) for i in range(400)]


def prose(seed: int, words: int) -> str:
    return " ".join(random.Random(seed).choices(VOCABULARY, k=words))


def odd_rows(texts: list[str | None]) -> list[tuple]:
    """Rows with nulls in other columns, and columns whose names operators use themselves."""
    return [(i, t, None if i % 3 else "en", None if i % 4 == 0 else f"s{i % 3}", None, "x", 1) for i, t in enumerate(texts)]


def table(spark, texts: list[str | None]):
    return spark.createDataFrame(odd_rows(texts), SCHEMA)
