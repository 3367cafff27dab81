"""The corpus pipeline on the small odd tables and on empty ones, and near duplicates in large clusters."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline
from conftest import data_dir
from effortlens.llm import near_duplicates


@pytest.mark.parametrize("rows", [None, 0])
def test_stages_keep_the_columns_of_documents(spark, scratch_dir, rows):
    for name in ("documents", "labels"):
        table = spark.read.parquet(os.path.join(data_dir("odd"), f"{name}.parquet"))
        (table if rows is None else table.limit(rows)).write.parquet(f"{scratch_dir}/{name}.parquet")
    documents = spark.read.parquet(f"{scratch_dir}/documents.parquet")
    docs, before = documents, documents.count()
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, scratch_dir)
        if name != "packing":
            assert result.columns == documents.columns
        docs = corpus_pipeline.staged(result, name.replace(" ", "-"))
        if name in ("quality classifier", "exact dedup", "near dedup"):
            assert docs.count() <= before
            before = docs.count()
    used = docs.groupBy("sequence_id").sum("length").toDF("sequence", "used")
    assert used.filter("used > 2048").isEmpty() and docs.isEmpty() == (rows == 0)


def test_large_clusters_lose_no_link(spark, monkeypatch):
    # Documents made up for the test: much shared text, few of them alike, chains of near copies among them.
    for limit, value in (("UNIT_DOCUMENTS", 12), ("PIVOTS", 2), ("BAND_ROWS", 15), ("TASK_DOCUMENTS", 30)):
        monkeypatch.setattr(near_duplicates, limit, value)
    chance = random.Random(6)
    shared = [f"s{i}" for i in range(60)]
    texts = []
    for family in range(12):
        words = shared + [f"f{family}w{i}" for i in range(18)]
        for _ in range(chance.choice([1, 2, 12])):
            texts.append(" ".join(words))
            words = list(words)
            for place in chance.sample(range(60, 78), 3):
                words[place] = f"x{chance.random()}"
    rows = list(enumerate(texts))
    chance.shuffle(rows)
    found = near_duplicates.near_duplicate_components(spark.createDataFrame(rows, "doc_id long, text string"), words=1, percent=80)
    sets, root = [set(t.split()) for t in texts], list(range(len(texts)))
    for a, one in enumerate(sets):
        for b, other in enumerate(sets[:a]):
            if 100 * len(one & other) >= 80 * len(one | other):
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    assert {r.doc_id: r.component_id for r in found.collect()} == dict(enumerate(root))
