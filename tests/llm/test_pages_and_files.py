"""Page text, licences and shards.  All pages and files are made up."""

from __future__ import annotations

import random
import textwrap
from collections import Counter
from itertools import product

import pytest

from marketlake.llm import html_content, license_scan, sharding

SENTENCE = "This is a sentence of the article, long enough to count as text for a reader. "

PAGE = f"""<!DOCTYPE html><html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body class="page-with-sidebar">
<header class="site-header"><h1>Site name</h1></header><nav><ul><li><a href="/">Home</a></li><li><a href="/b">About us</a></li></ul></nav>
<div class="cookie-notice"><p>We use cookies. {SENTENCE}</p></div>
<article><header><h1>Head &amp; line</h1></header><p>{SENTENCE}<b>Bold</b>\n  text.<br>More&nbsp;text.<p>Short.</p>
<div class="ad">Buy this now. {SENTENCE}</div><ul><li>First point</li><li>Second point</li></ul><p>{SENTENCE}</p>
<form><p>Sign up. {SENTENCE}</p><input name=x></form></article>
<aside><p>{SENTENCE}</p></aside><section id="comments"><h2>Comments</h2><p>A reader says: {SENTENCE}</p></section>
<footer>&copy; someone</footer><!-- the end --></body></html>"""


def test_article_without_what_surrounds_it():
    s = SENTENCE.strip()
    expected = ["Head & line", f"{s} Bold text. More text.", "Short.", "First point", "Second point", s]
    assert html_content.main_text(PAGE).split("\n\n") == expected


@pytest.mark.parametrize("start, end", [
    ('<article><header class="entry-header">', "</header>"), ('<article><div class="header">', "</div>"),
    ('<div class="post"><div class="article-header">', "</div>"),
])
def test_headline_and_lead_of_an_article_stay(start, end):
    page = f'<div class="header"><p>Site name</p></div>{start}<h1>Headline</h1><p>Lead.</p>{end}<p>{SENTENCE}</p><p>{SENTENCE}</p>'
    assert html_content.main_text(page).split("\n\n") == ["Headline", "Lead.", SENTENCE.strip(), SENTENCE.strip()]


@pytest.mark.parametrize("start, end", [
    ('<h2 id="Naval_history">', "</h2>"), ('<section id="related-work"><p>', "</p></section>"), ('<div class="side-by-side"><p>', "</p></div>"),
    ('<h3 id="Social_structure">', "</h3>"), ('<div class="notice"><p>', "</p></div>"), ('<p class="ad-hoc">', "</p>"), (f'<div id="menu"><p>{SENTENCE}', "</p></div>"),
])
def test_ordinary_names_do_not_cost_an_article_its_text(start, end):
    page = f"<article><p>{SENTENCE * 3}</p>{start}Short text of the article{end}<p>{SENTENCE * 3}</p></article>"
    (text,) = html_content.main_text(page).split("\n\n")[1:-1]
    assert text.endswith("Short text of the article")


MENU = '<li><a href="/a">Home page</a></li><li><a href="/b">All about us</a></li>'
POINTS = "".join(f"<li>Point {i}</li>" for i in range(12))
BODY = f"<h1>The headline</h1><p>{SENTENCE * 2}</p><p>Yes.</p><ul>{POINTS}</ul><p>{SENTENCE * 2}</p>"
LAYOUTS = {
    "semantic": f"<nav><ul>{MENU}</ul></nav><main><article>{BODY}</article></main><aside><p>{SENTENCE}</p></aside><footer><p>{SENTENCE}</p></footer>",
    "named boxes": f'<div id="header"><p>{SENTENCE}</p></div><ul class="nav">{MENU}</ul><div id="content">{BODY}</div><div id="sidebar"><p>{SENTENCE}</p></div>'
    f'<div class="pageFooter">{SENTENCE}</div>',
    "blog": f'<div class="site-header"><p>Blog</p></div><div class="content-sidebar-wrap"><div class="post"><div class="entry-content">{BODY}</div><div class="share-links"><ul>'
    f'{MENU}</ul></div></div><div class="comments"><div class="comment"><p>{SENTENCE}</p></div><div class="comment"><p>I agree. {SENTENCE}</p></div></div></div>',
    "table": f'<table><tr><td class="menu"><ul>{MENU}</ul></td><td class="story">{BODY}</td><td class="ads"><p>{SENTENCE}</p></td></tr></table>',
    "form around all": f'<form action="/"><div class="toolbar">{MENU}</div><main>{BODY}<form><p>Sign up. {SENTENCE}</p></form></main></form>',
    "notices": f'<div class="cookie-consent"><p>{SENTENCE}</p></div><div class="notice"><p>Site closed.</p></div><article>{BODY}<div class="advert"><p>{SENTENCE}</p></div>'
    f'<section class="related-posts"><ul>{MENU}</ul></section></article>',
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_layouts(layout):
    s = (SENTENCE * 2).strip()
    assert html_content.main_text(LAYOUTS[layout]).split("\n\n") == ["The headline", s, "Yes.", *(f"Point {i}" for i in range(12)), s]


def test_cut_corrects_single_blocks():
    plain = f"<div><p>{SENTENCE * 3}</p><p>Yes</p><p>{SENTENCE * 3}</p></div><div><ul>{MENU}<li>Open the shop, now.</li>{MENU}</ul></div>"
    page = html_content.read_page(plain)
    alone = [text for text, score in zip(page.texts, page.scores) if score > 0]
    assert "Yes" not in alone
    assert html_content.main_text(plain).split("\n\n") == [(SENTENCE * 3).strip(), "Yes", (SENTENCE * 3).strip()]


def test_formulas_stay_in_their_sentence():
    formula = "<math><semantics><mrow><mi>x</mi><mo>=</mo><mn>2</mn></mrow><annotation encoding='t'>x{=}2</annotation></semantics></math>"
    assert html_content.main_text(f"<article><p>Let {formula} here. {SENTENCE}</p></article>") == f"Let x=2 here. {SENTENCE}".strip()


@pytest.mark.parametrize("page", [None, "", "<", "<p", "<!-- open", "<script>x", "<a href='>", "</div></p>", "<div>" * 3000])
def test_broken_pages_give_no_text(page):
    assert html_content.main_text(page).strip("<") in ("", "a href='>")


def test_text_without_markup_and_very_long_pages():
    assert html_content.main_text(SENTENCE) == SENTENCE.strip()
    long_page = "<article>" + f"<p>{SENTENCE}" * 20_000 + "</article><footer><p>End</footer>"
    assert html_content.main_text(long_page).count("sentence") == 20_000


def test_cut_is_the_cheapest_labelling():
    rng = random.Random(11)
    for _ in range(150):
        n = rng.randint(1, 7)
        scores = [rng.choice([-3, -1, -0.5, 0.4, 1, 2.5]) for _ in range(n)]
        ties = [(a, b, rng.choice([0.3, 0.8, 2.0])) for a in range(n) for b in range(a + 1, n) if rng.random() < 0.5]

        def cost(labels):
            against = sum(abs(s) for s, content in zip(scores, labels) if content != (s > 0))
            return against + sum(c for a, b, c in ties if labels[a] != labels[b])

        best = min(map(cost, product([False, True], repeat=n)))
        assert cost(html_content.content_side(scores, ties)) == pytest.approx(best)


def test_pages_column(spark):
    pages = spark.createDataFrame([(1, PAGE), (2, None), (3, "")], "page_id long, html string")
    rows = pages.select("page_id", html_content.extracted_text("html").alias("text")).collect()
    assert [bool(r.text) for r in rows] == [True, False, False] and rows[1].text == ""


def test_licenses_of_files_and_directories(spark):
    files = [
        ("LICENSE", "Released under the MIT License."),
        ("readme.txt", "Nothing to say"),
        ("lib/a.c", "/* Licensed under the Apache License, Version 2.0. */\nint main;"),
        ("lib/b.c", "int x;"),
        ("lib/gpl/COPYING", "Some words first\nThis work is licensed under the GNU General Public License, version 3.\nand more"),
        ("lib/gpl/deep/er/c.c", None),
        ("lib/gpl2/d.c", "a driver's license is not a notice of this kind, and this line is about cars"),
        (None, "Licensed under CC BY-NC 4.0."),
        ("lib/b.c", "int x;"),
        ("lib/old.c", "This work is licensed under the GNU General Public License, version 2."),
    ]
    rows = license_scan.scan_licenses(spark.createDataFrame([(*f, 1.0) for f in files], "path string, text string, cosine double")).collect()
    assert Counter((r.path, r.license, r.license_path) for r in rows) == Counter([
        ("LICENSE", "MIT", "LICENSE"), ("readme.txt", "MIT", "LICENSE"), ("lib/a.c", "Apache-2.0", "lib/a.c"),
        ("lib/b.c", "MIT", "LICENSE"), ("lib/b.c", "MIT", "LICENSE"), ("lib/gpl/COPYING", "GPL-3.0", "lib/gpl/COPYING"),
        ("lib/gpl/deep/er/c.c", "GPL-3.0", "lib/gpl/COPYING"), ("lib/gpl2/d.c", "MIT", "LICENSE"), (None, None, None),
        ("lib/old.c", "GPL-2.0", "lib/old.c"),
    ])
    assert license_scan.scan_licenses(spark.createDataFrame([], "path string, text string")).count() == 0


def test_license_depends_on_neither_names_nor_other_files(spark):
    files = [
        ("a.c", "/* Copyright 2021 Acme Inc. */\n// Licensed under the Apache License, Version 2.0."),
        ("b.c", "# Copyright (c) 1999-2004 Jane Roe and others. Released under the MIT License."),
        ("c.c", "Licensed under CC BY 4.0.\nA driver's license of another kind is shown to the officer at the gate."),
    ]
    many = files + [(f"d{i}.c", f"Copyright {i} Firm{i} Inc.\nThe license number of car {i} is {i * 7}.") for i in range(3000)]
    few, among = (
        {r.path: (r.license, r.cosine) for r in license_scan.scan_licenses(spark.createDataFrame(rows, "path string, text string")).collect()}
        for rows in (files, many)
    )
    assert {path: found[0] for path, found in few.items()} == {"a.c": "Apache-2.0", "b.c": "MIT", "c.c": "CC-BY-4.0"}
    assert {path: found for path, found in among.items() if path in few} == few
    assert {found for path, found in among.items() if path not in few} == {(None, None)}


def test_whole_license_files_and_source_headers(spark):
    texts = dict(license_scan.license_texts())
    assert {"Apache-2.0", "MIT", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "LGPL-3.0", "AGPL-3.0", "MPL-2.0"} <= set(texts)
    files = {f"{name}/LICENSE": (name, "Copyright (c) 2020 Jane Roe\n" + " ".join(text.split(" "))) for name, text in texts.items()}
    files |= {f"{name}/code/x.c": (name, "int x;") for name in texts}
    for name, *terms in license_scan.GNU_LICENSES:
        header = license_scan.GNU_HEADER.format(*terms).replace("This program", "Frobnicator")
        files[f"{name}.c"] = (name, "/* Copyright (C) 2020 Jane Roe\n * " + "\n * ".join(textwrap.wrap(header, 66)) + "\n */\nint x;")
    files |= {
        "tag.c": ("BSD-2-Clause", "// SPDX-License-Identifier: BSD-2-Clause"),
        "unknown.c": (None, "// SPDX-License-Identifier: Zlib"),
        "bundle/LICENSE": ("Apache-2.0", texts["Apache-2.0"] + "\nPart of it is other work.\nReleased under the MIT License."),
    }
    rows = spark.createDataFrame([(path, text) for path, (_, text) in files.items()], "path string, text string")
    found = {r.path: r.license for r in license_scan.scan_licenses(rows).collect()}
    assert found == {path: name for path, (name, _) in files.items()}


def test_slots_are_shared_evenly_and_stay():
    shards = [f"s{i}" for i in range(10)]
    before, after = sharding.fill_table(shards, 1009), sharding.fill_table(shards[:-1], 1009)
    counts = Counter(before).values()
    assert max(counts) - min(counts) <= 1
    moved = sum(a != b for a, b in zip(before, after) if a != 9)
    assert moved < 0.15 * 1009
    for wrong in ([], ["a", "a"]):
        with pytest.raises(ValueError):
            sharding.fill_table(wrong, 1009)
    with pytest.raises(ValueError):
        sharding.fill_table(shards, 1000)


def test_placed_and_written_documents(spark, scratch):
    shards = ["a", "b", "c"]
    rows = [(i, f"t{i}", "x") for i in range(600)] + [(None, f"n{i}", "x") for i in range(60)] + [(None, None, "x"), (5, "t5", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string")
    placed = sharding.place_documents(docs, shards, slots=101)
    assert placed.columns == ["doc_id", "text", "shard", "slot", "_shard"]
    found = placed.collect()
    assert len(found) == len(rows)
    assert len({r._shard for r in found if r.doc_id == 5}) == 1
    assert len({r._shard for r in found if r.doc_id is None}) == 3
    sharding.write_shards(docs.drop("shard"), shards, f"{scratch}/out", slots=101)
    back = spark.read.parquet(f"{scratch}/out")
    assert Counter((r.doc_id, r.text, r.shard) for r in back.collect()) == Counter((r.doc_id, r.text, r._shard) for r in found)
