"""Suffix arrays, repeated substrings and repeated passages against brute force."""

from __future__ import annotations

import random
from collections import Counter
from itertools import groupby

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from rillet.llm import passages, substrings
from rillet.llm.suffix_sort import suffix_array
from tests.llm.conftest import FIELDS, words


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(0, 3), max_size=60))
def test_suffix_array_is_sorted(symbols):
    assert suffix_array(np.array(symbols, np.int64)).tolist() == sorted(
        range(len(symbols)), key=lambda i: symbols[i:])


def brute_kept(texts: list[str]) -> list[tuple[bytes, int]]:
    """What is left of each text and the number of removed runs."""
    data = [(t or "").encode() for t in texts]
    n = substrings.LENGTH
    seen = Counter(d[i:i + n] for d in data for i in range(len(d) - n + 1))
    result = []
    for d in data:
        gone = np.zeros(len(d) + 1, bool)
        for i in range(len(d) - n + 1):
            if seen[d[i:i + n]] > 1:
                gone[i:i + n] = True
        result.append((bytes(b for b, g in zip(d, gone) if not g), int((gone[1:] & ~gone[:-1]).sum() + gone[0])))
    return result


def test_repeated_bytes_go_everywhere(spark, docs, rows, no_docs, monkeypatch):
    want = dict(zip((r[0] for r in rows), brute_kept([r[1] for r in rows])))
    for most in (2048, 2):
        monkeypatch.setattr(substrings, "SURROUNDINGS", most)
        found = substrings.remove_repeats(docs).where("doc_id is not null").collect()
        assert len(found) == len(rows) - 1
        for row in found:
            assert (bytes(row["kept"]), len(row["removed"])) == want[row["doc_id"]], row["doc_id"]
    assert substrings.remove_repeats(no_docs).count() == 0


def test_an_anchor_with_many_surroundings(spark, monkeypatch):
    """Made-up texts around one common passage, some of which share a little more than that."""
    monkeypatch.setattr(substrings, "SYMBOLS", 500)
    rng, common = random.Random(6), words(1, 60)[:170]
    ends = [words(i, 30)[:70] for i in range(2, 9)]
    texts = [rng.choice(ends)[rng.randint(0, 40):] + str(i) * rng.randint(0, 1) + common + rng.choice(ends)[:rng.randint(0, 70)] + str(i)
             for i in range(120)]
    want = brute_kept(texts)
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").repartition(3)
    for most in (2048, 20, 1):
        monkeypatch.setattr(substrings, "SURROUNDINGS", most)
        found = {r["doc_id"]: (bytes(r["kept"]), len(r["removed"])) for r in substrings.remove_repeats(frame).collect()}
        assert found == dict(enumerate(want))
    assert 20 < sum(n > 0 for _, n in want) < 120


def test_anchors_do_not_depend_on_blocks(monkeypatch):
    data = np.frombuffer(words(3, 3000).encode(), np.uint8)
    whole = substrings.anchors(data)
    monkeypatch.setattr(substrings, "BLOCK", 700)
    assert all(np.array_equal(a, b) for a, b in zip(whole, substrings.anchors(data)))


def test_passages_stay_in_the_first_document_only(docs, rows, no_docs):
    texts = {r[0]: r[1] for r in rows}
    passage = words(2, 80)
    found = {r["doc_id"]: r for r in passages.remove_passages(docs).collect()}
    assert passages.remove_passages(docs).columns == [c for c in docs.columns if c != "removed"] + ["removed"]
    assert found[1]["text"] == texts[1] and found[2]["text"] == ""
    assert found[5]["text"] is None and found[6]["text"] == "" and found[7]["text"] == texts[7]
    assert passage in found[10]["text"]  # inside document 11 the middle of the passage is gone
    inner = ". ".join(passage.split(". ")[1:-1])
    assert inner in texts[11] and inner not in found[11]["text"]
    assert found[11]["text"].startswith(words(6, 55)) and found[11]["text"].endswith(words(7, 60)[-200:])
    for doc_id, row in found.items():
        left, at = "", 0
        for span in row["removed"]:
            left, at = left + texts[doc_id][at:span["first"]], span["end"]
        assert row["text"] is None or doc_id is None or left + texts[doc_id][at:] == row["text"]
    assert passages.remove_passages(no_docs).count() == 0


def plain_passages(docs: list[list[list[str]]]) -> list[list[str]]:
    """The sentences that stay of documents given as lines of sentences, found one by one."""
    seen_lines, seen_sentences, left = set(), set(), []
    for lines in docs:
        flat, gone = [], []
        for line in lines:
            whole = " ".join(line).casefold()
            for sentence in line:
                flat.append((sentence, sentence.casefold() in seen_sentences))
                gone.append(whole in seen_lines)
                seen_sentences.add(sentence.casefold())
            seen_lines.add(whole)
        at = 0
        for repeated, run in groupby(flat, lambda s: s[1]):
            run = list(run)
            if repeated and sum(len(s) + 1 for s, _ in run) >= passages.MIN_CHARS:
                gone[at:at + len(run)] = [True] * len(run)
            at += len(run)
        left.append([s for (s, _), g in zip(flat, gone) if not g])
    return left


def test_passages_equal_a_search_one_by_one(spark):
    rng = random.Random(9)
    known = [" ".join(rng.choice(["ab", "Cd", "éf", "gh"]) for _ in range(rng.randint(1, 12))) + "." for _ in range(150)]
    docs = [[[rng.choice(known) for _ in range(rng.randint(1, 4))] for _ in range(rng.randint(0, 6))] for _ in range(120)]
    texts = [(i, "\n".join("  ".join(line) for line in lines)) for i, lines in enumerate(docs)]
    found = passages.remove_passages(spark.createDataFrame(texts, "doc_id int, text string").repartition(3)).collect()
    left = plain_passages(docs)
    assert len(found) == len(docs) and 0 < sum(map(len, left)) < sum(len(line) for d in docs for line in d)
    for row in found:
        assert row["text"].split() == " ".join(left[row["doc_id"]]).split()


def test_repeated_lines_go_whatever_their_length(spark):
    texts = [(i, f"All rights reserved.\n{words(i, 40)}\nThe  end.\n\nthe end.", *[None] * 5) for i in range(20)]
    found = passages.remove_passages(spark.createDataFrame(texts, FIELDS)).collect()
    assert {r["doc_id"]: r["text"] for r in found} == {
        i: f"All rights reserved.\n{words(0, 40)}\nThe  end.\n\n" if i == 0 else f"{words(i, 40)}\n" for i in range(20)}


def test_short_phrases_inside_lines_stay(spark):
    texts = [(i, f"All rights reserved. {words(i, 40)}. The end.", *[None] * 5) for i in range(20)]
    found = passages.remove_passages(spark.createDataFrame([*texts, (20, "The end.", *[None] * 5)], FIELDS)).collect()
    assert {r["doc_id"]: r["text"] for r in found} == {**{t[0]: t[1] for t in texts}, 20: "The end."}


def test_repeats_in_a_script_without_spaces(spark):
    """Made-up sentences, repeated as a line and inside other lines."""
    passage = "山中有一條很長的河流，河水從北方的雪山一直流到南方的大海，沿岸住著許多打魚的人家。"
    texts = [(1, passage, *[None] * 5), (2, f"今天下雨。{passage}明天放晴。", *[None] * 5), (3, f"新的一行\n{passage}", *[None] * 5)]
    found = passages.remove_passages(spark.createDataFrame(texts, FIELDS)).collect()
    assert {r["doc_id"]: r["text"] for r in found} == {1: passage, 2: "今天下雨。明天放晴。", 3: "新的一行\n"}
