"""Main text of pages, fingerprints, toxicity and vector search."""

from __future__ import annotations

import hashlib
import os
import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from rillet.llm import html_blocks, nearest, syncmers, toxicity
from rillet.sources.tables import read_table
from tests.llm.conftest import words

# A made-up page with everything that surrounds an article.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{x:"</p>"}</style></head><body class="search-page">
<header><a href="/">Site</a> <p>The best site there is for all who read it every day</p></header>
<nav><ul><li><a href=a>One</a></li><li><a href=b>Two</a></li></ul></nav>
<div class="cookie-notice"><p>We use cookies to make this page better for all of you who read it.</p></div>
<article><header><h1>A &amp; B</h1></header><p>First  <b>bold</b>
 text<br>goes &eacute;ver on with <a href=x>a link</a>, and on.<p>Short.
<script>if (a < b) document.write("<p>no</p>")</script><!-- <p>no</p> --><ul><li>An item</li></ul>
<div class="comments"><p>I liked this article a lot, thank you for writing all of it down.</p></div></article>
<aside><p>Read this other long text about things that nobody has ever asked about.</p></aside>
<form><label>Name</label><input name=q><button>Go</button></form><footer>&copy; Site</footer>"""


def test_article_without_its_surroundings(spark):
    rows = [(1, PAGE, "old"), (2, None, None), (3, "", ""), (4, "<p>Only &lt;one&gt; line", "x"), (5, "<", None),
            (6, "<div>" * 3000 + "deep", None)]
    found = {r["id"]: r["text"] for r in html_blocks.extract(
        spark.createDataFrame(rows, "id int, html string, text string")).collect()}
    assert found[1] == "A & B\n\nFirst bold text goes éver on with a link, and on.\n\nShort.\n\nAn item"
    assert found[2] == found[3] == "" and found[4] == "Only <one> line" and found[6] == "deep"


def test_article_by_its_names():
    """Made-up pages without the plain tags, or with names that only seem to say something else."""
    text = "This paragraph belongs to the article, whatever the page around it may look like today."
    other = "This paragraph is something else, although it is about as long as the article's own one is."
    for page, want in [
        (f'<form id=all><main><p>{text}</p></main></form>', text),
        (f'<article class="post has-sidebar"><div class="entry-header"><h1>Name</h1></div><p>{text}</p></article>',
         f"Name\n\n{text}"),
        (f'<div class="no-sidebar content"><p>{text}</p><div class="post-comments"><p>{other}</p></div></div>', text),
        (f'<div class="sidebar"><article><p>{other}</p></article></div><div id=content><p>{text}</p></div>', text),
        (f'<div class="page-header"><p>{other}</p></div><div class="entry"><p>{text}</p></div>', text),
    ]:
        assert html_blocks.main_text(page) == want


def test_long_page_keeps_all_paragraphs():
    texts = [words(i, 1 + i % 60) for i in range(3000)]
    page = "<nav><a>x</a></nav><main>" + "".join(f"<p>{t}</p>" for t in texts) + "</main>"
    assert html_blocks.main_text(page) == "\n\n".join(texts)


def test_generated_pages_give_their_article(spark):
    """Made-up pages put together from parts; the article's own parts are what counts."""
    rng, rows, want = random.Random(4), [], {}
    frames = ['<nav><a href=x>{}</a> <a href=y>{}</a></nav>', '<div class="ad">{} {}</div>', '<footer>{}, {}</footer>',
              '<ul class=menu><li><a href="/{}">{}</a></ul>', '<form>{} <input name="{}"></form>', '<!-- {} {} -->',
              '<section id=comments><p>{}</p><p>{}</p></section>', '<script>"{}<p>{}</p>"</script>']
    for page in range(60):
        own = [words(1000 * page + i, rng.randint(1, 40)) for i in range(rng.randint(1, 8))]
        around = [rng.choice(frames).format(words(-page, 3), words(page, 2)) for _ in range(rng.randint(0, 8))]
        body = "".join(rng.choice(["<p>{}</p>", "<div>{}</div>", "<h2>{}</h2>", "<p>{}"]).format(t) for t in own)
        cut = rng.randint(0, len(around))
        rows.append((page, "".join([*around[:cut], "<article>", body, "</article>", *around[cut:]])))
        want[page] = "\n\n".join(own)
    pages = spark.createDataFrame(rows + rows[:5], "page_id int, html string")
    found = html_blocks.extract(pages).collect()
    assert len(found) == 65 and all(r["text"] == want[r["page_id"]] for r in found)
    assert html_blocks.extract(pages.where("false")).count() == 0


def test_links_are_told_by_their_text():
    tree = html_blocks.block_tree()
    menu = [html_blocks.Block("", 2, 2, 0)] * 4 + [html_blocks.Block("", 30, 0, 1)]
    assert [html_blocks._keeps(tree, row) for row in html_blocks.features(menu).tolist()] == [False] * 4 + [True]


@pytest.mark.parametrize("part", ["<div ", '<a href="x ', "</p>", "<b></i>", "<b><div></div>", "</script ", "<!x", '<a ">'])
def test_broken_pages_take_time_by_their_length(part):
    start = time.process_time()
    html_blocks.main_text("<div>" * 20_000 + part * (900_000 // len(part)))
    assert time.process_time() - start < 20  # seconds; hours if every tag looked at the whole page


def test_syncmers_do_not_depend_on_context():
    passage = words(3, 60)
    alone = syncmers.anchors(passage)
    inside = syncmers.anchors("Before it. " + passage + " After it.")
    shifted = {(p - len("Before it. "), h) for p, h in zip(*inside)}
    assert {*zip(*alone)} <= shifted and len(alone[0]) > 20


def test_short_texts_have_fingerprints_of_their_own():
    for size in range(1, 40):
        texts = {words(seed, 40)[:size] for seed in range(60)}
        prints = {t: syncmers.sketch(syncmers.anchors(t)[1]) for t in texts}
        assert all((p != 0xFFFF).any() for p in prints.values())
        if size <= syncmers.KMER // 2:  # at most one k-mer each, also where letters take two bytes
            assert len({p.tobytes() for p in prints.values()}) == len(texts)


def test_fingerprints_of_neighbours(docs, rows, no_docs):
    ordered = sorted((r for r in rows if r[0] is not None), key=lambda r: (r[0], r[1] or ""))
    alive = docs.where("doc_id is not null")
    found = sorted(syncmers.compare_with_next(alive).collect(), key=lambda r: r["doc_id"])
    assert len(found) == len(ordered)
    for i, row in enumerate(found):
        text, following = ordered[i][1] or "", ordered[(i + 1) % len(ordered)][1] or ""
        half = len(text) // 2
        changed = text[:len(text) - half] + following[:half]
        assert row["n_chars"] == len(text)
        assert row["edited_sha256"] == hashlib.sha256(changed.encode()).hexdigest()
        assert (row["fingerprint"] == row["edited_fingerprint"]) or changed != text
    assert found[0]["near_next"] == 1.0 and found[0]["fingerprint"] == found[1]["fingerprint"]
    assert syncmers.compare_with_next(no_docs).count() == 0


def plain_anchors(data: bytes) -> list[int]:
    """Places of the k-mers whose smallest inner string is the first or the last, found one by one."""
    def rank(at: int) -> int:
        x = int.from_bytes(data[at:at + syncmers.INNER], "little") * 0x9E3779B1 % 2**32
        return (x ^ x >> 15) * 0x85EBCA77 % 2**32

    last, found = syncmers.KMER - syncmers.INNER, []
    for at in range(len(data) - syncmers.KMER + 1):
        inner = [rank(at + i) for i in range(last + 1)]
        if min(inner) in (inner[0], inner[last]):
            found.append(at)
    return found


def test_anchors_and_likeness_equal_a_plain_search():
    sketches = []
    for seed in range(8):
        text = words(seed // 2, 150)[:700] + words(seed, 100)
        at, hashes = syncmers.anchors(text)
        assert at.tolist() == plain_anchors(text.encode())
        assert len({text.encode()[i:i + syncmers.KMER] for i in at}) == len(set(hashes.tolist()))
        least = {}
        for h in hashes.tolist():
            least[h % syncmers.BINS] = min(h, least.get(h % syncmers.BINS, h))
        sketches.append(({b: (h >> 8) % 0xFFFF for b, h in least.items()}, syncmers.sketch(hashes)))
    for a, own in sketches:
        for b, other in sketches:
            agree = sum(a.get(n) == b.get(n) for n in a.keys() | b.keys())
            assert syncmers.likeness(own, other) == pytest.approx(agree / len(a.keys() | b.keys()))


def test_score_equals_the_sum_over_all_pairs():
    rng = np.random.default_rng(5)
    machine = toxicity.FactorizationMachine(-0.3, rng.normal(0, 0.3, toxicity.BUCKETS), rng.normal(0, 0.3, (toxicity.BUCKETS, toxicity.FACTORS)))
    rows = [rng.choice(toxicity.BUCKETS, n, replace=False).astype(np.int32) for n in (0, 1, 2, 9, 30)]
    for row, score in zip(rows, machine.score(rows)):
        margin = machine.bias + sum(machine.weights[i] for i in row)
        margin += sum(machine.vectors[i] @ machine.vectors[j] for n, i in enumerate(row) for j in row[:n])
        assert score == pytest.approx(1 / (1 + np.exp(-margin)))


def test_pairs_of_terms_are_learned():
    rng = np.random.default_rng(1)
    rows, labels = [], []
    for _ in range(1500):  # only both terms together are marked
        a, b = (rng.random(2) < 0.5).tolist()
        rows.append(np.array([1] * a + [2] * b + [10 + int(rng.integers(20))], np.int32))
        labels.append(int(a and b))
    score = toxicity.fit(rows, np.array(labels)).score([np.array(x, np.int32) for x in ([1, 2], [1], [2], [])])
    assert score[0] > 0.7 and max(score[1:]) < 0.5


def test_pair_with_a_term_that_says_nothing_alone():
    """Made-up terms: 2 is in nine of ten texts of either label, and decides where 1 is."""
    made = [([1, 2], 1, 180), ([1, 2], 0, 20), ([1], 1, 20), ([1], 0, 180), ([2], 0, 2500), ([], 0, 100)]
    rows = [np.array(terms, np.int32) for terms, _, n in made for _ in range(n)]
    machine = toxicity.fit(rows, np.array([label for _, label, n in made for _ in range(n)]))
    both, first, second = machine.score([np.array(x, np.int32) for x in ([1, 2], [1], [2])])
    assert both > 0.9 and first < 0.8 and second < 0.5


def test_held_out_labels_are_found(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    found = toxicity.document_toxicity(spark, folder)
    both = found.where("held_out").join(read_table(spark, folder, "labels"), "doc_id").groupBy("toxic").agg(
        F.avg("predicted").alias("marked"))
    marked = {r["toxic"]: r["marked"] for r in both.collect()}
    assert marked[1] > 0.6 and marked[0] < 0.01


def test_scores_of_odd_rows(spark, docs, rows, no_docs):
    labels = spark.createDataFrame([(1, 1), (2, None), (None, 1), (12, 0), (12, 0)], "doc_id long, toxic int")
    for known in (labels, labels.limit(0)):
        scored = toxicity.with_score(docs, toxicity.train(docs, known), "score").collect()
        assert len(scored) == len(rows) and all(0 <= r["score"] <= 1 for r in scored)
    assert toxicity.with_score(no_docs, toxicity.train(no_docs, labels), "score").count() == 0


@pytest.mark.parametrize("shard_rows", [1 << 14, 150])
def test_search_matches_all_scores(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(nearest, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(nearest, "LEAF_ROWS", 16)
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(900, 6)).round(1)
    vectors[300:600] = vectors[0]  # one vector makes up a third
    table = [(i, [float(x) for x in v], 1) for i, v in enumerate(vectors)]
    odd = [(1000, None, 1), (1100, [1.0, None, 1.0, 1.0, 1.0, 1.0], 1), (1200, [float("nan")] * 6, 1), (None, [1.0] * 6, 1)]
    frame = spark.createDataFrame(table + odd, "vec_id long, embedding array<double>, score int")
    found = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in nearest.top_k(
        frame, F.col("vec_id") % 100 == 0).collect()}
    whole = np.floor(vectors * 1024).astype(int)
    for query in range(0, 900, 100):
        scores = whole @ whole[query]
        best = sorted((-s, i) for i, s in enumerate(scores.tolist()) if i != query)[:10]
        assert [found.pop((query, rank + 1)) for rank in range(10)] == [(i, -s) for s, i in best]
    assert not found
    assert nearest.top_k(frame.limit(0), F.lit(True)).count() == 0
