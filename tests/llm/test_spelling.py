"""Spelling variants against a plain comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa

from rillet.llm import spelling


def plain_counts(rows: list[tuple]) -> dict[str, int]:
    counts = Counter()
    for doc_id, text, *_ in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            mark = crc32(f"{'' if doc_id is None else doc_id}:{word}".encode())
            if mark % 31 == 0:
                word = word[:mark % len(word)] + word[mark % len(word) + 1:]
            counts[word] += 1
    return {w: n for w, n in counts.items() if n >= 2 and len(w) >= 7}


def one_edit(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    a, b = sorted((a, b), key=len)
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[start + 1:] == b[start + 1:] if len(a) == len(b) else a[start:] == b[start + 1:]


def plain_variants(rows: list[tuple]) -> dict[str, tuple]:
    counts = plain_counts(rows)
    near = {w: [o for o in counts if one_edit(w, o)] for w in counts}
    best = {w: min(near[w], key=lambda o: (-counts[o], o)) for w in counts if near[w]}
    form = {w: o for w, o in best.items() if counts[o] >= 10 * counts[w]}
    found = {}
    for word, n in counts.items():
        root = word
        while root in form:
            root = form[root]
        found[word] = (form.get(word), root, n, len(near[word]), counts.get(form.get(word)))
    return found


def test_variants_equal_a_comparison_of_all_pairs(spark, rows, docs, no_docs):
    rng = random.Random(8)
    stems = ["".join(rng.choice("abcdéÿz") for _ in range(rng.randint(7, 12))) for _ in range(40)]

    def slip(word: str) -> str:
        at = rng.randrange(len(word))
        return word[:at] + rng.choice(["", "a", "é", word[at] + "b"]) + word[at + 1:]

    made = []
    for i in range(600):
        chosen = [stems[int(rng.random() ** 3 * 40)] for _ in range(60)]
        text = [w if rng.random() < 0.9 else slip(w) if rng.random() < 0.8 else slip(slip(w)) for w in chosen]
        made.append((i, rng.choice([" ", "-", " 7, "]).join(w.upper() if rng.random() < 0.1 and w.isascii() else w for w in text)))
    made += [(None, "wordone wordone"), (700, None), (701, ""), (702, ("q" * 4000 + " ") * 3 + "q" * 3999 + " " + "q" * 3999), made[0]]
    want = plain_variants(made)
    found = {r["word"]: tuple(r)[1:] for r in spelling.variants(
        spark.createDataFrame(made, "doc_id int, text string").repartition(3)).collect()}
    assert found == want and sum(v[0] is not None for v in want.values()) > 50
    assert any(v[0] != v[1] for v in want.values() if v[0])
    assert {r["word"]: r["n"] for r in spelling.variants(docs).collect()} == plain_counts(rows)
    assert spelling.variants(no_docs).count() == 0


def test_neighbourhoods_hold_every_form_one_edit_away():
    symbols = [[0, 3, 3, 7, 1, 1, 5]]
    own = symbols[0]
    forms = [own, *(own[:i] + own[i + 1:] for i in range(7)), *(own[:i] + [c] + own[i + 1:] for i in range(7) for c in range(8)),
             *(own[:i] + [c] + own[i:] for i in range(8) for c in range(8))]
    want = {int(spelling.form_hashes(np.array([f]))[0]) for f in forms}
    assert {int(h) for part in spelling.neighbourhood(np.array(symbols)) for h in part.ravel()} == want


def test_counts_of_words_with_long_runs():
    rows = [(5, "A" * 60 + " béc" + "d" * 90), (6, "x" * 49 + " " + "x" * 48)] * 40
    words, counts = spelling.words_with_slips([r[0] for r in rows], pa.array([r[1] for r in rows]))
    found = Counter()
    for word, n in zip(words.to_pylist(), counts.tolist()):
        found[word] += n
    assert {w: n for w, n in found.items() if n >= 2} == plain_counts(rows)
