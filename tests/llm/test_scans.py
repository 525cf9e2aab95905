"""Personal data, secrets, licences, languages and quality against plain patterns and labels.
All credentials, numbers and addresses are made up."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from candlekeep.llm import language, licenses, personal, quality, secrets
from tests.llm.documents import prose, table


def _personal(text: str) -> dict:
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    return {
        "email": [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)],
        "ip": [m.span() for m in re.finditer(r"[0-9]+(\.[0-9]+){3}", text) if max(map(int, m[0].split("."))) < 256],
        "card": [m.span() for m in re.finditer(r"[0-9]([ -]?[0-9])+", text) if 13 <= len(digits(m)) <= 19 and personal.luhn(digits(m))],
        "phone": [m.span() for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text) if 9 <= len(digits(m)) <= 15],
    }


def test_personal_data_equals_patterns():
    made = random.Random(3)
    for _ in range(5000):
        text = "".join(made.choice("@..++ -()01234ab9é_") for _ in range(made.choice((5, 20, 60))))
        found = personal.find_spans(text)
        assert {k: found[k] for k in personal.KINDS} == _personal(text), text


def test_personal_data_rows(spark):
    texts = [None, "", "mail jörg.x@example.org", "see https://me:pw@example.org/", "IBAN GB82 WEST 1234 5698 7654 32", "1" * 9000]
    found = {r.doc_id: r.spans for r in personal.find_personal_data(table(spark, texts)).collect()}
    assert found[0] == found[1] == found[5] == ""
    assert "mailbox:5:23" in found[2] and "login:12:17" in found[3] and "iban:5:32" in found[4]


def test_secrets_equal_patterns(spark):
    made = random.Random(5)
    bits = ["password", "Token", "api_key", "=", ": ", "'", " ", "AKIA", "ABCDEFGHIJ012345", "é", "😀", "deadbeef0123", "abcdef", "\n"]
    texts = [None, *("".join(made.choice(bits) for _ in range(made.choice((0, 3, 10, 40)))) for _ in range(300))]
    found = {r.doc_id: r.spans for r in secrets.find_secrets(table(spark, texts)).collect()}
    assign = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    for i, t in enumerate(texts):
        t = t or ""
        wanted = [(m.start(), 0, "assign", m.end()) for m in re.finditer(assign, t, re.I | re.A) if len(m[2]) >= 6]
        wanted += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", t) if len(m[0]) >= 20]
        wanted += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", t) if len(m[0]) >= 24]
        spans = [s for s in found[i].split(",") if s and not s.startswith("random")]
        assert spans == [f"{k}:{a}:{b}" for a, _, k, b in sorted(wanted)], t
    assert secrets.find_secrets(table(spark, [])).count() == 0


def test_random_values_after_an_equals_sign(spark):
    made = random.Random(8)
    names = ("aws_secret_access_key=", "DB_PASS=", "x\nlong_name_of_a_setting_2=")
    texts = [name + "".join(made.choices(secrets.BASE64[:62], k=40)) for name in names for _ in range(10)]  # made up for the test
    found = {r.doc_id: r.spans.split(",") for r in secrets.find_secrets(table(spark, texts)).collect()}
    assert sum(f"random:{len(t) - 40}:{len(t)}" in found[i] for i, t in enumerate(texts)) >= 27


def test_randomness_tells_tokens_apart(spark):
    made = random.Random(1)
    rows = [("".join(made.choices(secrets.BASE64[:62], k=40)), 1) for _ in range(50)] + [("aaaaaaaaaaaaaaaaaaaabbbbbbbbbbbbbbbbbbb1", 0)] * 50
    kept = secrets.random_tokens(spark.createDataFrame(rows, "value string, good int")).groupBy("good").count().collect()
    counts = {r["good"]: r["count"] for r in kept}
    assert counts.get(1, 0) >= 45 and counts.get(0, 0) == 0


def test_licenses_differ_by_words():
    find = licenses.Matcher().notices
    assert [n.license for n in find("x y. Licensed under CC BY-NC 4.0. Released under the MIT License!")] == ["CC-BY-NC-4.0", "MIT"]
    assert find("My driving license is old and has to be renewed.") == [] == find(None) == find("")


def test_licenses_are_not_taken_for_their_neighbours():
    find = lambda text: [n.license for n in licenses.Matcher().notices(text)]
    assert "MIT" not in find("Released under the ISC License.") + find("Released under the MIT-0 License.")
    assert "BSD-3-Clause" not in find("Licensed under the BSD 2-Clause License.")
    assert "CC-BY-4.0" not in find("Licensed under CC BY 3.0.") + find("Licensed under CC BY-NC-SA 4.0.")
    assert "LGPL-3.0" not in find("Licensed under the GNU Lesser General Public License, version 2.1.")
    assert find("Licensed under the Apache License, v2") == ["Apache-2.0"]


def test_standard_license_headers():
    find = lambda text: [n.license for n in licenses.Matcher().notices(prose(1, 200) + "\n" + text + "\n" + prose(2, 200))]
    gnu = (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by the"
        " Free Software Foundation, either version {} of the License, or (at your option) any later version."
    )
    assert find(gnu.format("General Public License", 3)) == ["GPL-3.0"]
    assert find(gnu.format("General Public License", 2)) == ["GPL-2.0"]
    assert find(gnu.format("Lesser General Public License", 2.1)) == ["LGPL-2.1"]
    assert find("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.") == ["MPL-2.0"]
    assert find("Released under the ISC License.") == ["ISC"] and find("Licensed under CC BY 3.0.") == ["CC-BY-3.0"]
    bsd = licenses._BSD.replace(" 1. ", "\n * ").replace(" 2. ", "\n * ")
    end = "\nTHIS SOFTWARE IS PROVIDED BY THE AUTHORS"
    assert find(bsd + end) == ["BSD-2-Clause"]
    assert find(f"{bsd}\n * Neither the name of Some Firm nor the names of its contributors may be used to endorse products{end}") == ["BSD-3-Clause"]
    assert find("Released under the MIT License. " * 3) == ["MIT"] * 3
    assert find("// SPDX-License-Identifier: EPL-2.0") == ["EPL-2.0"]
    assert find("# SPDX-License-Identifier: (GPL-2.0-or-later WITH Classpath-exception-2.0) OR MIT") == ["GPL-2.0", "MIT"]


def test_every_template_is_found_in_a_text():
    """Each template's wording with one unmarked word replaced, against word-by-word comparison with all templates."""
    matcher, everything = licenses.Matcher(), licenses.Matcher()
    everything.ranked = lambda words, cue: sorted(range(len(everything.templates)), key=lambda i: -len(everything.templates[i].words))
    for k, (name, text) in enumerate(licenses.TEMPLATES):
        plain = re.sub("[{}]", "", text)
        if len(plain.split()) > 9:
            plain = plain.replace(" the ", " that ", 1)
        text = f"{prose(k, 80)}. {plain}. {prose(k + 1, 80)}"
        found = [n.license for n in matcher.notices(text)]
        assert found == [n.license for n in everything.notices(text)] == [name], text


def test_largest_reduction_decides():
    text = "Redistribution and use in source and binary forms, with or without modification, are permitted"
    matcher = licenses.Matcher((("short", text), ("long", text + " provided that the conditions below are met by everyone")))
    assert [n.license for n in matcher.notices(text + " provided that the conditions below are met by everyone")] == ["long"]
    assert [n.license for n in matcher.notices(text + " only on Sundays")] == ["short"]


def test_languages(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    model = language.fit_languages(docs.where(~language.held_out()))
    found = language.predict_languages(docs, model).join(docs.select("doc_id", "lang"), "doc_id").where(language.held_out())
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.93
    assert [model.predict(t)[0] for t in (None, "", "12 + 3")] == ["und"] * 3
    nothing = language.fit_languages(table(spark, []))
    assert nothing.predict("some words") == ("und", 0.0, False)


def test_counts_of_quality_rules():
    def brute(text: str) -> tuple[int, ...]:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside)

    made = random.Random(4)
    for _ in range(500):
        text = "".join(made.choice(["a ", "b ", "é\n", " ", "#", "\t", "c "]) for _ in range(made.choice((0, 4, 30, 60))))
        assert quality.text_counts(text)[:5] == brute(text), text


def test_quality_rules(spark, data_dir):
    read = lambda name: spark.read.parquet(f"{data_dir}/sf0.01/{name}.parquet")
    docs, labels = read("documents"), read("labels")
    forest = quality.fit_rules(docs, labels)
    rated = quality.rate(docs, forest).join(labels, "doc_id").where("not base_failed")
    shares = {r["quality"]: r["kept"] for r in rated.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert shares[1] > 0.98 and shares[0] < 0.2
    odd = table(spark, [None, "", prose(1, 300)])
    assert [r.kept for r in quality.rate(odd, quality.fit_rules(odd, labels.limit(0))).orderBy("doc_id").collect()] == [False, False, True]
    assert quality.keep_good(odd, forest).columns == odd.columns
