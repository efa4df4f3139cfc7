"""The corpus pipeline over small tables with odd rows."""

from __future__ import annotations

import tempfile
from collections import defaultdict
from zlib import crc32

import numpy as np
import pytest

import corpus_pipeline
from rillet.llm import byte_bpe, packing
from tests.llm.conftest import words

FIELDS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def folder(spark, rows) -> str:
    """Made-up documents: those of the other tests, and two hundred of which every fourth has a marked word."""
    made = [(*r[:4], None if r[1] is None else len(r[1])) for r in rows]
    for i in range(100, 300):
        text = words(i, 80) + (" qzinsult" if i % 4 == 0 else "")
        made.append((i, text, "en", f"s{i % 5}", len(text)))
    path = tempfile.mkdtemp(prefix="rillet-corpus-")
    spark.createDataFrame(made, FIELDS).repartition(3).write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(i % 4 == 0)) for i in range(100, 300)]
    spark.createDataFrame([*labels, (5, None), (None, 1)], "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_every_stage_takes_effect_and_sequences_hold_the_cleaned_texts(spark, folder, rows):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, left = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns
        left[name] = docs.collect()
        docs = spark.createDataFrame(left[name], FIELDS)
    ids = {name: [r["doc_id"] for r in kept] for name, kept in left.items()}
    assert not [i for i in ids["toxicity"] if i and i >= 100 and i % 4 == 0] and len(ids["toxicity"]) == len(rows) + 150
    assert 1 in ids["near copies"] and not {2, 3} & set(ids["near copies"])
    cleaned = left["repeated passages"]
    assert sorted(map(str, ids["repeated passages"])) == sorted(map(str, ids["near copies"]))
    assert all(r["n_chars"] == (None if r["text"] is None else len(r["text"])) for r in cleaned)
    passage = words(2, 80)
    assert sum(passage.split(". ")[2] in (r["text"] or "") for r in cleaned) == 1

    encoding = byte_bpe.load_encoding(byte_bpe.rank_file(packing.RANKS))
    tokens = defaultdict(list)
    for r in cleaned:
        tokens[r["doc_id"]].append(np.array([*encoding.encode_ordinary(r["text"] or ""), 0], "<u4"))
    placed = defaultdict(int)
    for piece in corpus_pipeline.run(spark, folder).collect():
        start, end = piece["start"], piece["start"] + piece["length"]
        assert piece["ids_crc32"] in {crc32(own[start:end].tobytes()) for own in tokens[piece["doc_id"]]}
        placed[piece["doc_id"]] += piece["length"]
    assert placed == {i: sum(map(len, own)) for i, own in tokens.items()}


def test_empty_tables_give_no_sequences(spark):
    path = tempfile.mkdtemp(prefix="rillet-corpus-")
    spark.createDataFrame([], FIELDS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    assert corpus_pipeline.run(spark, path).count() == 0
