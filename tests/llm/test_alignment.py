"""Alignments in units and in chunks against one that looks at whole texts."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import pytest
import sentencepiece
import tokenizers

from candlekeep.llm import alignment
from tests.llm.documents import prose, table

# Made-up texts, with strings of special tokens among them.
TEXTS = [
    None, "", " ", "a  b \n c", "x ▁y", "ab" * 700, "é ü " * 100 + "中文字符" * 50, "<|endoftext|> </s> <0x0A> <unk>",
    "\x1c \x1d a   b  c", "don't  stop\t now " * 40, prose(1, 300), prose(1, 300), prose(2, 1200) + "\n" + prose(3, 40), "end ",
]


@pytest.fixture(scope="module")
def expected() -> dict[int, tuple]:
    folder = os.environ["TOKENIZER_DIR"]
    first = tokenizers.Tokenizer.from_file(os.path.join(folder, alignment.MODEL_A))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, alignment.MODEL_B))
    found, counts = {}, Counter()
    for row, text in enumerate(TEXTS):
        found[row] = ([], [], [], [])
        if not text or "▁" in text:
            continue
        # Ends in bytes from the texts of all beginnings.
        encoded = first.encode(" " + text, add_special_tokens=False)
        a, b = encoded.ids, second.encode(text)
        level = {c: n for n, c in enumerate(sorted(alignment._byte_alphabet()))}
        size_a = [len(first.id_to_token(i)) for i in a]
        assert all(c in level for i in a for c in first.id_to_token(i))
        size_b = [1 if second.is_byte(i) else len(second.id_to_piece(i).replace("▁", " ").encode()) for i in b]
        assert sum(size_a) == sum(size_b) == len(text.encode()) + 1
        ends_a = {sum(size_a[: k + 1]): k for k in range(len(a))}
        ends_b = {sum(size_b[: k + 1]): k for k in range(len(b))}
        groups, links, i, j = [], [], 0, 0
        for end in sorted(ends_a.keys() & ends_b.keys()):
            x, y = ends_a[end] + 1, ends_b[end] + 1
            groups.append(alignment.written((a[i:x], b[j:y])))
            links.append((a[x - 1], b[y - 1]))
            i, j = x, y
        found[row] = (a, b, groups, links)
        counts.update(links)
    most = defaultdict(int)
    for (_, y), n in counts.items():
        most[y] = max(most[y], n)
    return {
        row: (len(a), len(b), ";".join(groups), len(links), sum(counts[p] == most[p[1]] for p in links), sum(counts[p] for p in links))
        for row, (a, b, groups, links) in found.items()
    }


@pytest.mark.parametrize(("giant", "reach"), [(alignment.GIANT, alignment.RANGE), (100, 60), (30, 7)])
def test_whole_texts(spark, expected, giant, reach):
    aligned = alignment.align(table(spark, TEXTS), alignment.load_aligner(), giant, reach)
    found = {r["doc_id"]: (r["n_a"], r["n_b"], r["groups"], r["n_links"], r["n_best"], r["count_sum"]) for r in alignment.link_strength(aligned).collect()}
    assert found == expected


def test_fragments_combine_in_any_order():
    pick = random.Random(1)
    for _ in range(200):
        ends = [sorted(pick.sample(range(1, 60), 25)) for _ in "ab"]
        a, b = ([pick.randrange(100) for _ in e] for e in ends)
        cuts = [0, *sorted(pick.sample(range(1, 60), 4)), 60]
        parts = []
        for low, high in zip(cuts, cuts[1:], strict=False):
            chosen = [[(i, e) for i, e in zip(ids, end, strict=True) if low < e <= high] for ids, end in zip((a, b), ends, strict=True)]
            parts.append(alignment.fragment(*(list(x) for side in chosen for x in ([i for i, _ in side], [e for _, e in side]))))
        whole = alignment.fragment(a, ends[0], b, ends[1])
        p, q, r, s, t = parts
        assert ((p + q) + r) + (s + t) == p + (q + (r + (s + t))) == alignment.combined(parts) == whole


def test_empty_table(spark):
    aligned = alignment.align(table(spark, TEXTS).limit(0), alignment.load_aligner())
    assert alignment.link_strength(aligned).count() == 0
