"""The mix of sources, token ids, and all stages together."""

from __future__ import annotations

import random

import corpus_pipeline
import sentencepiece
from candlekeep.llm import mixing, tokens
from tests.llm.documents import prose, table


def test_mix_reaches_targets(spark):
    sizes = {"a": 3000, "b": 3000, "c": 200, None: 3000}
    rows = [(100 * k + i, prose(i, n // 100), s) for k, (s, n) in enumerate(sizes.items()) for i in range(100)]
    docs = spark.createDataFrame([*rows, (900, None, "a"), (901, "", "d")], "doc_id long, text string, source string")
    sized = docs.select("doc_id", "source", mixing.word_count().alias("size"))
    plan = {r.source: r for r in mixing.plan_mix(sized).collect()}
    # Weights 1, 2, 3, 1 (d is empty) and 2 for null; c is full at three times its 200 words.
    assert plan["c"].target == 600 and plan["d"].target == 0
    level = (9200 - 600) / 5
    assert [round(plan[s].target) for s in ("a", "b", None)] == [round(level * w) for w in (1, 2, 2)]
    taken = mixing.with_copies(sized, mixing.plan_mix(sized)).selectExpr("source", "size", "mix.copies * size as taken").toPandas()
    assert (taken.taken <= 3 * taken["size"]).all()
    for source, target in (("a", level), ("b", 2 * level), ("c", 600)):
        assert abs(taken.taken[taken.source == source].sum() - target) <= 30
    assert mixing.mix(docs).columns == docs.columns
    assert sorted(mixing.mix(docs).collect(), key=str) == sorted(mixing.mix(docs).collect(), key=str)


def test_mix_takes_documents_by_their_inclusion_probability(spark):
    """Documents of 8 and of 128 words: the longer ones are wanted twice as often."""
    rows = [(i, s, 128 if i % 17 == 0 else 8) for s, ids in (("a", range(34_000)), ("b", range(40_000, 74_000))) for i in ids]
    sized = spark.createDataFrame(rows, "doc_id long, source string, size long")
    plan = mixing.plan_mix(sized)
    expected = {(r.source, 1 << r["class"]): r.whole + r.inclusion for r in plan.collect()}
    taken = mixing.with_copies(sized, plan).selectExpr("source", "size", "mix.copies", "mix.target").toPandas()
    for (source, size), found in taken.groupby(["source", "size"]):
        assert abs(found.copies.mean() / expected[source, size] - 1) < 0.06
        assert found.copies.max() - found.copies.min() <= 1
    for source in "ab":
        assert abs(expected[source, 128] / expected[source, 8] - 2) < 1e-9
        found = taken[taken.source == source]
        assert abs((found.copies * found["size"]).sum() - found.target.iloc[0]) <= 128


def test_tokens_equal_the_library(spark):
    tokenizer = tokens.load_tokenizer()
    library = sentencepiece.SentencePieceProcessor(model_proto=tokenizer.model)
    made = random.Random(1)
    for _ in range(2000):
        text = "".join(made.choice("abc the  \n\t_.é漢😀\u0000▁ing123") for _ in range(made.choice((1, 5, 30, 200))))
        ids = tokenizer.encode(text)
        assert ids.tolist() == library.encode(text), text
        assert "▁" in text or tokenizer.decode(ids) == text
    texts = [None, "", "a" * 5000, "漢字" * 3000, prose(1, 900), prose(1, 900), "".join(made.choices("abcdeing", k=9000))]
    found = tokens.encode_documents(table(spark, texts), tokenizer, chunk=1000, overlap=100).collect()
    assert len(found) == len(texts)
    for r in found:
        assert r.tokens == library.encode(texts[r.doc_id] or "") and r.round_trip


def test_stages_on_odd_tables(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    texts = [prose(i % 20, 60) for i in range(40)] + [None, "", prose(50, 20_000)]
    for docs in (table(spark, texts), table(spark, [])):
        columns, some = docs.columns, docs.count() > 0
        for name, stage in corpus_pipeline.STAGES:
            docs = corpus_pipeline.materialize(stage(spark, docs, root))
            assert name == "token ids" or docs.columns == columns
            assert (docs.count() > 0) == some
