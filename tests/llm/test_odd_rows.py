"""Odd rows through every corpus operator and pipeline stage: nulls, repeats, clashing columns, empty tables.

All texts are made up for the tests.
"""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from salesmatch.llm import (
    decontaminate,
    html_text,
    language_model,
    licenses,
    mixing,
    near_duplicates,
    quality_classifier,
    quality_rules,
    repeated_spans,
    url_filter,
)
from tests.llm.test_operators import prose

ITEM = prose(23, 40)
GOOD = prose(21, 200)
WITH_ITEM = prose(22, 200) + " " + ITEM
ROWS = [
    (1, GOOD, "a"),
    (2, GOOD, "b"),
    (3, WITH_ITEM, "a"),
    (3, WITH_ITEM, "a"),
    (4, None, None),
    (5, "", ""),
    (None, prose(24, 200), "b"),
    (6, "short text", "b"),
    (7, prose(25, 20_000), "a"),
]
#: Names that operators use for results or on the way.
CLASHES = (
    "kept quality base_failed n_words component_id score predicted labels host path rule verdict html url total size passes"
    " left turn more n_blocks block row hash rank edits item_id held_out"
).split()


@pytest.fixture()
def docs(spark):
    frame = spark.createDataFrame(ROWS, "doc_id long, text string, source string")
    frame = frame.withColumns({"lang": F.lit("en"), "n_chars": F.length("text")})
    return frame.withColumns({name: F.lit("own") for name in CLASHES})


def _items(docs):
    return docs.sparkSession.createDataFrame([(7, ITEM, "own"), (None, None, None)], "item_id long, text string, edits string")


FLAT_MODEL = ([0.0] * quality_classifier.N_FEATURES, 0.0)
PER_ROW = {
    "url filter": lambda d: url_filter.judge_urls(d, url_filter.rule_table(d.sparkSession, url_filter.PAGE_RULES), url="text"),
    "near duplicates": near_duplicates.near_duplicates,
    "licences": licenses.scan_licenses,
    "quality rules": quality_rules.judge_quality,
    "quality classifier": lambda d: quality_classifier.score_quality(d, FLAT_MODEL),
    "repeated spans": repeated_spans.remove_repeats,
    "language model": lambda d: language_model.score_texts(d, F.coalesce(F.col("doc_id") % 3, F.lit(2))),
    "page text": lambda d: html_text.extract_text(d, url="source", html="text"),
}


@pytest.mark.parametrize("name", PER_ROW)
def test_every_row_gets_a_result(docs, name):
    found = PER_ROW[name](docs)
    assert len(set(found.columns)) == len(found.columns)
    assert len(found.collect()) == len(ROWS)
    assert PER_ROW[name](docs.limit(0)).count() == 0


def test_items_are_found_in_repeated_rows(docs):
    found = decontaminate.find_items(docs, _items(docs))
    assert [(r.doc_id, r.item_id) for r in found.collect()] == [(3, 7), (3, 7)]
    assert decontaminate.find_items(docs.limit(0), _items(docs)).count() == 0
    assert decontaminate.find_items(docs, _items(docs).limit(0)).count() == 0


def test_classifier_without_examples_answers_the_prior(docs):
    model = quality_classifier.train(docs.limit(0), docs.limit(0), prior=0.25)
    assert {round(r.score, 6) for r in quality_classifier.score_quality(docs, model).collect()} == {0.25}


#: The long text has few different words, so most of its three-word runs repeat and the quality rules reject it.
STAGED_IDS = {
    "quality rules": [1, 2, 3, 3, None],
    "near duplicates": [1, 3, 4, 5, 6, 7, None],
    "repeated passages": [1, 3, 4, 5, 6, 7, None],
    "decontamination": [1, 2, 4, 5, 6, 7, None],
}


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES, ids=[name for name, _ in corpus_pipeline.STAGES])
def test_stages_keep_clean_documents_and_all_columns(spark, docs, scratch, name, stage):
    _items(docs).write.parquet(scratch + "/benchmark.parquet")
    found = stage(spark, docs, scratch)
    rows = found.collect()
    assert all(r[c] == "own" for r in rows for c in CLASHES)
    if name == "mixing":
        assert found.columns == [*docs.columns, "n_tokens", "epoch", "position"]
        assert {r.doc_id for r in rows} <= {r[0] for r in ROWS}
        assert all(r.text == text for r in rows for i, text, _ in ROWS if i == r.doc_id)
    else:
        assert found.columns == docs.columns
        assert Counter(r.doc_id for r in rows) == Counter(STAGED_IDS[name])
    assert stage(spark, docs.limit(0), scratch).count() == 0


def test_mixing_takes_rows_without_source_or_tokens(docs):
    mixed = mixing.mix_sources(docs, mixing.count_tokens(), ["doc_id"], budget_share=2.0, target_entropy=0.0)
    assert {r.doc_id for r in mixed.collect()} == {r[0] for r in ROWS}


def test_missing_and_reused_ids_keep_their_different_texts(spark, scratch):
    texts = [prose(60 + i, 150) + " � é" for i in range(5)]
    rows = [(None, texts[0]), (None, texts[1]), (8, texts[2]), (8, texts[3]), (8, texts[3]), (9, texts[4]), (10, texts[4] + " more")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    _items(docs).write.parquet(scratch + "/benchmark.parquet")
    for stage in (corpus_pipeline.drop_near_duplicates, corpus_pipeline.cut_repeated_passages, corpus_pipeline.drop_contaminated):
        found = {(r.doc_id, r.text) for r in stage(spark, docs, scratch).collect()}
        assert set(rows[:6]) <= found


def test_cuts_take_only_the_characters_they_break(spark, scratch):
    # The last byte of "é" and "ĩ" is the same, so the repeated passage starts within a character.
    passage = "".join(random.Random(1).choices("äöüßñ", k=60))
    docs = spark.createDataFrame([(1, "é" + passage), (2, "�ĩ" + passage + "�")], "doc_id long, text string")
    found = {r.doc_id: r.text for r in corpus_pipeline.cut_repeated_passages(spark, docs, scratch).collect()}
    assert found == {1: "é" + passage, 2: "��"}


def test_the_pipeline_runs_all_stages(spark, scratch):
    good = [(i, prose(500 + i, 200), "a") for i in range(12)]
    rows = [*good, (20, good[0][1], "a"), (21, prose(530, 100) + " " + ITEM, "a"), (22, "too short", "a"), (None, prose(531, 200), "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("lang", F.lit("en"))
    docs.write.parquet(scratch + "/documents.parquet")
    _items(docs).write.parquet(scratch + "/benchmark.parquet")
    mix = corpus_pipeline.run(spark, scratch)
    assert mix.columns == ["doc_id", "text", "source", "lang", "n_tokens", "epoch", "position"]
    assert {r.doc_id for r in mix.collect()} == {*range(12), None}
