"""Stages of the corpus pipeline on small rows made up for the test."""

from __future__ import annotations

from corpus_pipeline import keep_known_languages, keep_one_of_each_group

SCHEMA = "doc_id long, text string, lang string"


def test_one_document_of_each_group_stays(spark):
    named, unnamed, alone = "a text that has an id", "some other words without one", "this stands quite alone here"
    rows = [(4, named, "en"), (2, named, "en"), (2, named, "en"), (None, named, "en"), (None, unnamed, None),
            (None, unnamed, None), (None, alone, None), (7, None, None), (None, None, None), (2, "one id with two texts", None)]
    kept = keep_one_of_each_group(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert kept.columns == ["doc_id", "text", "lang"]
    assert sorted(map(str, kept.select("doc_id", "text").collect())) == sorted(map(str, kept.sparkSession.createDataFrame(
        [(2, named), (None, unnamed), (None, alone), (7, None), (2, "one id with two texts")], "doc_id long, text string").collect()))


def test_texts_stay_when_no_document_has_a_label(spark):
    rows = [(1, "plain words", None), (2, "日本", None), (3, "12 !!", None), (4, "", None), (5, None, None)]
    kept = keep_known_languages(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert {r["doc_id"] for r in kept.collect()} == {1, 2}
