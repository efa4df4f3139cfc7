"""Text jobs: lines, single-space word counts, any-space tokens, word messages."""

from __future__ import annotations

import datetime as dt
from collections import Counter


from rillet import schemas
from rillet.operators import words
from rillet.plans import batch, streams
from tests import brute

# Made-up file contents covering the line-break, BOM and space rules.
ODD_CONTENTS = [
    "Belt belt belt.",
    " a  b ",
    "",
    "a\tb",
    "﻿BOM first\r\nsecond line\r\n",
    "cr\rline\r",
    "only\n",
    "\n",
    "mixed\r\nbreaks\nand\rmore",
    "no break em　ideo  double",
    "trailing space \nx",
    "﻿",
    "café café CAFE",
]


def _files(spark, contents):
    rows = [(f"/texts/f{i:02d}.txt", dt.datetime(2026, 3, 5, 10, 20, 30, 120000), c)
            for i, c in enumerate(contents)]
    return spark.createDataFrame(rows, schemas.TEXT_FILES)


def _as_counter(df):
    return Counter({r.word: r["count"] for r in df.collect()})


def test_word_count_golden_cases(spark):
    files = _files(spark, ["Belt belt belt.", " a  b ", "", "a\tb"])
    got = _as_counter(words.word_count(words.file_lines(files)))
    assert got == Counter({"Belt": 1, "belt": 1, "belt.": 1, "": 3, "a": 1, "b": 1,
                           "a\tb": 1})


def test_word_count_matches_plain_python_on_odd_contents(spark):
    files = _files(spark, ODD_CONTENTS)
    expected = brute.word_count([{"content": c} for c in ODD_CONTENTS])
    assert _as_counter(words.word_count(words.file_lines(files))) == expected


def test_text_lines_rules(spark):
    files = _files(spark, ODD_CONTENTS)
    got = {(r.path, r.line_no): r.value for r in words.text_lines(files).collect()}
    expected = {}
    for i, c in enumerate(ODD_CONTENTS):
        for n, line in enumerate(brute.lines_of(c), 1):
            expected[(f"/texts/f{i:02d}.txt", n)] = line
    assert got == expected
    # An empty file and a file holding only a byte-order mark have no lines.
    assert not any(p == "/texts/f02.txt" for p, _ in got)
    assert got[("/texts/f07.txt", 1)] == ""


def test_any_space_tokens(spark):
    files = _files(spark, ODD_CONTENTS)
    got = _as_counter(words.word_count_any_space(files))
    expected = brute.any_space_count([{"content": c} for c in ODD_CONTENTS])
    assert got == expected
    assert "" not in got
    assert got["no"] == 1 and got["break"] == 1 and got["ideo"] == 1


def test_text_to_messages_keys_and_values(spark):
    files = _files(spark, ["x y x", "  "])
    got = [(bytes(r.key), bytes(r.value)) for r in words.text_to_messages(files).collect()]
    assert sorted(got) == sorted([(b"2026-03-05 10:20:30Z", b"x")] * 2
                                 + [(b"2026-03-05 10:20:30Z", b"y")])


def test_jobs_match_plain_python_on_odd_tables(spark, odd_dir):
    files = brute.rows(odd_dir, "text_files")
    wc = batch.word_count(spark, odd_dir)
    assert _as_counter(wc) == brute.word_count(files)
    counts = [r["count"] for r in wc.collect()]
    assert counts == sorted(counts, reverse=True)
    assert _as_counter(batch.word_count_any_space(spark, odd_dir)) == \
        brute.any_space_count(files)
    lines = batch.text_lines(spark, odd_dir).collect()
    assert len(lines) == sum(len(brute.lines_of(f["content"])) for f in files)


def test_top20_order_and_cut(spark, odd_dir):
    expected = sorted(brute.word_count(brute.rows(odd_dir, "text_files")).items(),
                      key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:20]
    got = [(r.word, r["count"]) for r in batch.word_count_top20(spark, odd_dir).collect()]
    assert got == expected


def test_published_word_messages_decode_to_any_space_counts(spark, odd_dir):
    published = streams.text_to_messages(spark, odd_dir)
    decoded = Counter(bytes(r.value).decode("utf-8") for r in published.collect())
    assert decoded == brute.any_space_count(brute.rows(odd_dir, "text_files"))


def test_word_count_plan_prunes_and_stays_in_the_jvm(spark, odd_dir):
    plan = batch.word_count(spark, odd_dir)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<content:string>" in plan
    assert "Python" not in plan
