"""License scans against a plain search of every block."""

from __future__ import annotations

import random
import re

from rillet.llm import licenses


def plain_scan(text: str | None, phrases: dict, notices: dict, threshold: float) -> tuple:
    """Every place and every block, looked at one by one."""
    found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = [(i, label) for phrase, label in phrases.items() for i in range(len(found))
              if found[i:i + len(phrase.split())] == phrase.split()]
    step = max(len(t.split()) for t in (*phrases, *notices))
    scores = {}
    for start in range(0, len(found), step):
        block = set(found[start:start + 2 * step])
        for notice, label in notices.items():
            share = len(block & set(notice.split())) / len(set(notice.split()))
            if share >= threshold:
                scores[label] = max(share, scores.get(label, 0))
    base = sorted({label for _, label in places})
    starts = [i for i, _ in places]
    return (len(found), len(starts), min(starts, default=None), max(starts, default=None), ",".join(base),
            ",".join(sorted({*base, *scores})), 1.0 if base else max(scores.values(), default=0.0))


def test_scan_equals_a_search_of_every_block(spark, docs, rows, no_docs):
    rng = random.Random(5)
    phrases = {"a b c": "x", "b b": "y", "é 1": "x"}
    notices = {"a b c d e f": "z", "d e a g h i j k": "w", "c c d": "y"}
    made = []
    for i in range(400):
        letters = rng.choice(["abc", "abcdefghijk", "abcdeé1", "ABCDxyz"])
        made.append((i, "".join(rng.choice(letters) + rng.choice([" ", "-", "\n", " ", "", ". "]) for _ in range(rng.randint(0, 90)))))
    made += [(1000, None), (1001, ""), (1002, " .. "), (1003, "a b c " * 5000), made[3]]
    found = licenses.scan(spark.createDataFrame(made, "doc_id int, text string").repartition(3), phrases, notices).collect()
    texts = dict(made)
    assert len(found) == len(made) and sum(r["n_base"] > 0 for r in found) > 50
    for r in found:
        assert tuple(r)[1:] == plain_scan(texts[r["doc_id"]], phrases, notices, 0.8), texts[r["doc_id"]]
    whole = licenses.scan(docs).collect()
    assert len(whole) == len(rows) and licenses.scan(no_docs).count() == 0


def test_notices_with_small_changes(spark):
    """Made-up notices, one of them reworded."""
    rows = [(1, "Released under the MIT License."), (2, "CC BY-NC 4.0"), (3, "Mit dem Apachen, under the sun. License? No."),
            (4, "This text is licensed under the GNU General Public License, version 3."),
            (5, "Licensed under the Apache License, Version 2.0.")]
    found = {r["doc_id"]: (r["base_labels"], r["labels"]) for r in licenses.scan(
        spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert found == {1: ("mit", "mit"), 2: ("cc-by-nc", "cc-by-nc"), 3: ("", ""), 4: ("", "gpl"), 5: ("apache-2", "apache-2")}
