"""Quality, mixing, licences and page text on small rows that the tests build."""

import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from privlayers.llm.cotraining import fit_quality_model, with_quality
from privlayers.llm.licenses import RULES, SENTENCES, license_findings
from privlayers.llm.main_text import extract_main_text, main_text, minimum_cut
from privlayers.llm.mixing import cycled_weights, fit_budget, mix_documents, mixed_copies
from privlayers.llm.quality_rules import quality_verdicts

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, key string"
RANDOM = random.Random(3)
SYLLABLES = ["ra", "ne", "to", "li", "mu", "ska", "per", "on"]


def prose(n):
    """Made-up English-like prose of ``n`` words."""
    word = lambda: "".join(RANDOM.choices(SYLLABLES, k=RANDOM.randint(1, 3)))
    return " ".join(RANDOM.choice(["the", "of", "and", "to", word(), word(), word() + "."]) for _ in range(n))


def docs(spark, texts, lang="en"):
    rows = [(i, t, lang, f"s{i % 3}" if i % 7 else None, len(t or ""), "x", "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    held = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if held[w] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    symbols = sum((text or "").count(c) for c in "#*$%&|<>")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), failed


def test_quality_rules(spark):
    odd = [None, "", "a a a a", "a b c a b c", " lead\n\nlead\n lead \nlead", "é ß # * | x", "same line\n" * 40]
    texts = odd + [prose(200) for _ in range(20)] + [" | ".join(prose(90).upper().split())]
    got = {r.doc_id: r for r in quality_verdicts(docs(spark, texts)).collect()}
    assert {i: tuple(r)[1:7] for i, r in got.items()} == {i: plain_counts(t) for i, t in enumerate(texts)}
    assert sorted(i for i, r in got.items() if r.kept) == list(range(7, 27))
    assert quality_verdicts(docs(spark, texts).where("false")).count() == 0


def test_junk_does_not_become_the_standard(spark):
    good = [prose(200) for _ in range(30)]
    junk = [" ".join(f"{w.upper()}{i}|" for i, w in enumerate(prose(100).split())) for _ in range(300)]
    table = docs(spark, good + junk).unionByName(docs(spark, junk[:1], lang="xx").withColumn("doc_id", F.lit(900).cast("long")))
    table = table.unionByName(docs(spark, good[:1], lang="yy").withColumn("doc_id", F.lit(901).cast("long")))
    vetted = spark.createDataFrame([(i,) for i in [*range(15), *range(15), None]], "doc_id long")
    kept = quality_verdicts(table, vetted).where("kept").collect()
    assert sorted(r.doc_id for r in kept) == [*range(30), 901]


def test_classifier_on_held_out_documents(spark):
    good = [prose(120) for _ in range(150)]
    bad = [" ".join(w + "###" for w in prose(120).split()) for _ in range(150)]
    table = docs(spark, [t for pair in zip(good, bad) for t in pair] + [None, ""])
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(150)] + [(None, 1), (3, None)], "doc_id long, quality int")
    scored = with_quality(table, fit_quality_model(table, labels)).where("doc_id >= 150").collect()
    assert len(scored) == 152
    right = [(r.quality_score >= 0.5) == (r.doc_id % 2 == 0) for r in scored if r.doc_id < 300]
    assert np.mean(right) > 0.95
    unlabelled = with_quality(table, fit_quality_model(table, labels.where("false")))
    assert unlabelled.where("quality_score < 0.5").count() == 0


def test_classifier_on_labels_that_it_has_not_seen(spark, sf):
    table, labels = (spark.read.parquet(f"{sf}/{name}.parquet") for name in ("documents", "labels"))
    model = fit_quality_model(table, labels.where("doc_id % 2 = 0"))
    scored = with_quality(table, model).join(labels.where("doc_id % 2 = 1"), "doc_id")
    right = [(r.quality_score >= 0.5) == (r.quality == 1) for r in scored.select("quality_score", "quality").collect()]
    assert len(right) > 100 and np.mean(right) > 0.95


def test_budget_is_met_exactly_when_it_can_be():
    for _ in range(200):
        lengths = np.array(sorted(RANDOM.sample(range(0, 40), RANDOM.randint(1, 5))))
        counts = np.array([RANDOM.randint(1, 3) for _ in lengths])
        budget = RANDOM.randint(0, int((lengths * counts).sum()))
        take = fit_budget(lengths, counts, budget)
        sums = {sum(n * size for n, size in zip(c, lengths.tolist())) for c in product(*[range(n + 1) for n in counts])}
        assert (take >= 0).all() and (take <= counts).all()
        assert abs(int((take * lengths).sum()) - budget) == min(abs(s - budget) for s in sums)


def test_mix_meets_targets_and_repeats(spark):
    sizes = [RANDOM.randint(0, 60) for _ in range(600)]
    table = docs(spark, [" ".join("w" * n) for n in sizes])
    weights = cycled_weights(table, (5, 2, 1))
    rows = mixed_copies(table, weights).collect()
    assert len(rows) == 600 and all(r["size"] == sizes[r.doc_id] and r.taken <= 3 * r["size"] for r in rows)
    order = ["s0", "s1", "s2", None]
    source = {i: f"s{i % 3}" if i % 7 else None for i in range(600)}
    total = {s: sum(n for i, n in enumerate(sizes) if source[i] == s) for s in order}
    # Weights 5, 2, 1 and again 5: cap at three times the source, then share the excess.
    target, left = {}, dict(zip(order, (5, 2, 1, 5)))
    while left:
        level = (sum(sizes) - sum(target.values())) / sum(left.values())
        over = [s for s, w in left.items() if level * w > 3 * total[s]]
        target |= {s: 3 * total[s] for s in over} if over else {s: level * w for s, w in left.items()}
        left = {s: w for s, w in left.items() if over and s not in over}
    for s in order:
        own = [r for r in rows if source[r.doc_id] == s]
        assert own[0].target == pytest.approx(target[s]) and abs(sum(r.taken for r in own) - target[s]) <= 1
    assert sorted(map(tuple, mixed_copies(table.repartition(5), weights).collect())) == sorted(map(tuple, rows))
    assert mix_documents(table, weights).count() == sum(r.copies for r in rows)


def test_licenses(spark):
    wrapped = f"Copyright someone.\n{SENTENCES[2]}\n\n{SENTENCES[3]}".replace("documentation files", "documentation\n files")
    texts = [f"Text.\n{SENTENCES[0]}", wrapped, f"{SENTENCES[3]} {SENTENCES[2]}", "\n".join(SENTENCES[8:11]), "\n".join(SENTENCES[8:12]), "no licence", None, ""]
    got = sorted((r.doc_id, r.license) for r in license_findings(docs(spark, texts)).collect())
    assert got == [(0, "MIT"), (1, "MIT"), (3, "BSD-2-Clause"), (4, "BSD-3-Clause")]


def test_every_license_rule_holds_on_its_own_sentences(spark):
    texts = [gap.join(SENTENCES[i] for i in order) for _, order in RULES for gap in (" ", "\n")]
    texts.append("""
 * This program is free software; you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation; either version 2 of the License, or
 * (at your option) any later version.""")
    got = sorted((r.doc_id, r.license) for r in license_findings(docs(spark, texts)).collect())
    assert got == list(enumerate([name for name, _ in RULES for _ in range(2)] + ["GPL-2.0-or-later"]))
    with pytest.raises(ValueError):
        license_findings(docs(spark, texts), sentences=("One part: another part.",), rules=(("X", (0,)),))


def test_notices_as_they_stand_in_files(spark):
    gnu = """/*
 * This {what} is free software{mark} you can redistribute it and/or modify
 * it under the terms of the GNU {kind} General Public License as published by
 * the Free Software Foundation{comma} either version {version} of the License, or
 * (at your option) any later version.
 */"""
    notices = [
        ("// SPDX-License-Identifier: Apache-2.0\nimport x;", "Apache-2.0"),
        ("/* SPDX-License-Identifier: GPL-2.0-only */", "GPL-2.0-only"),
        ("Some words. SPDX-License-Identifier: MIT", "MIT"),
        ("# This Source Code Form is subject to the terms of the Mozilla Public\n# License, v. 2.0. If a copy of the MPL was not"
         " distributed with this\n# file, You can obtain one at http://mozilla.org/MPL/2.0/.", "MPL-2.0"),
        (gnu.format(what="program", mark=":", kind="Affero", comma=",", version="3"), "AGPL-3.0-or-later"),
        (gnu.format(what="library", mark=":", kind="Lesser", comma=",", version="3"), "LGPL-3.0-or-later"),
        (gnu.format(what="library", mark=";", kind="Lesser", comma=";", version="2.1"), "LGPL-2.1-or-later"),
        ("Distributed under the MIT license.", "MIT"),
        ("This project is licensed under the BSD 3-Clause License - see the LICENSE file for details.", "BSD-3-Clause"),
    ]
    others = ["The MIT License is short.", "SPDX-License-Identifier: see below", "A licensed shop under the bridge."]
    got = license_findings(docs(spark, [t for t, _ in notices] + others)).collect()
    assert sorted((r.doc_id, r.license) for r in got) == list(enumerate(name for _, name in notices))


def test_minimum_cut_matches_all_labellings():
    for _ in range(100):
        n = RANDOM.randint(1, 7)
        gain = [RANDOM.randint(-5, 5) for _ in range(n)]
        edges = [(*RANDOM.sample(range(n), 2), RANDOM.randint(1, 4)) for _ in range(n if n > 1 else 0)]

        def cost(labels):
            wrong = sum(abs(g) for g, keep in zip(gain, labels) if g and keep != (g > 0))
            return wrong + sum(c for a, b, c in edges if labels[a] != labels[b])

        assert cost(minimum_cut(gain, edges)) == min(map(cost, product([False, True], repeat=n)))


def test_main_text(spark):
    page = """<body><header><h1>Site</h1></header><nav><ul><li><a href=x>Home</a></ul></nav><div class="cookie-notice">We use
    cookies on this site to make it work and to learn how it is used.</div><article><h1>A &amp; B</h1><p>First
    <b>bold</b> line.<p>Short.</p><aside>Aside.</aside><script>var t="</p>";</script><section id="comments"><p>Nice.</p></section>
    </article><form>Name<input></form><footer>&copy; Owner</footer>"""
    assert main_text(page) == "A & B\nFirst bold line.\nShort."
    pages = spark.createDataFrame([(1, page, "old"), (2, None, None), (3, "", ""), (4, "plain words &lt", "")], "page_id int, html string, text string")
    got = {r.page_id: r.text for r in extract_main_text(pages).collect()}
    assert got[1] == main_text(page) and got[2] == got[3] == ""


def test_main_text_inside_wrappers_with_boilerplate_names():
    text = "<h1 class='entry-header'>Title</h1><p>" + "plain words of a story " * 4 + "<p>Short."
    kept = "Title\n" + ("plain words of a story " * 4).strip() + "\nShort."
    menu, end = "<nav><a href=x>Home</a></nav>", "<div class='site-footer'>Owner</div>"
    for page in (
        f"<div class='content-sidebar-wrap'><main>{text}</main></div>",
        f"<article class='post has-sidebar'>{text}</article>",
        f"<form>{menu}<main>{text}</main>{end}</form>",
        f"<form>{menu}<div class='content'>{text}</div>{end}</form>",
        f"<div class='page-overlay'><article>{text}</article></div>",
    ):
        assert main_text(f"<body>{menu}{page}{end}") == kept, page
    comment = "<div id='comments'><article>" + "words of a reader " * 5 + "</article></div>"
    assert main_text(f"<main>{text}{comment}</main>") == kept


def test_main_text_of_pages_that_leave_tags_out():
    story = "plain words of a story " * 4
    menu = "<nav><a href=x>Home</a></nav>"
    assert main_text(f"<html><head><title>T</title><meta charset=utf-8><p>{story}<p>Short.") == story.strip() + "\nShort."
    assert main_text(f"<head><title>T</title>{story}") == story.strip()
    assert main_text(f"<body>{menu}<a name=top><p>{story}<p>{story}") == "\n".join([story.strip()] * 2)
    formula = "<math><msup><mi>x</mi><mn>2</mn></msup><annotation>x^2</annotation></math>"
    assert main_text(f"<article><p>So {formula} is<script>1</script> even.</article>") == "So x2 is even."
    assert main_text(f"<body>{menu}<h1>Note</h1><p>We moved.<p>Call us.<footer>Owner</footer>") == "Note\nWe moved.\nCall us."
