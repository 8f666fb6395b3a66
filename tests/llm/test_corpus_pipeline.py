from __future__ import annotations

import random

import pytest

import corpus_pipeline
from procura.llm.staging import staged

DOCS = "doc_id long, text string, lang string, source string"


def test_only_near_copies_are_removed(spark):
    # Made-up texts.
    one, two, three = (" ".join(f"{name}{i}" for i in range(60)) for name in "abc")
    rows = [(5, one), (3, one + " more"), (7, two), (7, three), (7, three), (8, three), (None, one), (None, "no id"), (9, None)]
    docs = spark.createDataFrame([(i, text, "en", "s") for i, text in rows], DOCS)
    kept = [(r.doc_id, r.text) for r in corpus_pipeline.without_near_duplicates(spark, docs, "").collect()]
    wanted = [(3, one + " more"), (7, two), (7, three), (None, one), (None, "no id"), (9, None)]
    assert sorted(kept, key=str) == sorted(wanted, key=str)


def test_tokens_keep_the_order_of_training(spark):
    # Made-up texts, longer ones last, so that the written files differ in size.
    draw = random.Random(9)
    rows = [(i, " ".join(f"w{draw.randrange(10**6)}" for _ in range(1 + i % 90)), "en", "abc"[i % 3]) for i in range(600)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # several files from few rows
    try:
        mix = corpus_pipeline.mixed(spark, spark.createDataFrame(rows, DOCS), "")
        written, wanted = staged(mix, "mix"), [r.doc_id for r in mix.collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(written.inputFiles()) > 1
    tokens = corpus_pipeline.tokenized(spark, written, "").collect()
    assert len({r.position for r in tokens}) == len(tokens)
    assert [r.doc_id for r in sorted(tokens, key=lambda r: r.position)] == wanted


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_stages_keep_columns_of_any_name(spark, name):
    # Made-up texts.
    names = ["_id", "_content", "_spans", "_position", "_positions", "_key", "detected", "row", "component"]
    text = "the house of a friend is by the river and we go there every summer, write to a.b@example.com "
    rows = [(i, text + f"{i} " * 40, "en", "s", *[f"{n}{i}" for n in names]) for i in range(5)]
    docs = spark.createDataFrame(rows, DOCS + "".join(f", `{n}` string" for n in names))
    kept = dict(corpus_pipeline.STAGES)[name](spark, docs, "").collect()
    assert kept and list(kept[0].asDict()) == docs.columns
    assert all(r[n] == f"{n}{r.doc_id}" for r in kept for n in names)


def test_whole_pipeline(spark, small):
    tokens = corpus_pipeline.run(spark, small)
    ids = {r.doc_id for r in spark.read.parquet(f"{small}/documents.parquet").select("doc_id").collect()}
    rows = tokens.collect()
    assert rows and {r.doc_id for r in rows} <= ids
    assert all(r.n_tokens == len(r["ids"]) for r in rows)
