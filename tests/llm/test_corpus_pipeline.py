"""The corpus pipeline as a whole and each of its stages. Invented rows are made up for these tests."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerloom.llm.row_ids import with_unique_ids

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def rows_of(spark, *texts, first=0):
    return spark.createDataFrame([(first + k, text, "en", None, 0) for k, text in enumerate(texts)], SCHEMA)


def sentence(*words: int) -> str:
    return " ".join(f"word{w}" for w in words)


def test_every_row_gets_its_own_id(spark):
    rows = [(1, "a"), (1, "a"), (1, "b"), (1, None), (2, "a"), (None, "a"), (None, "a"), (None, None), (-7, "c"), (None, "")]
    documents = spark.createDataFrame([(i, text, 1, "x") for i, text in rows], "doc_id int, text string, place int, n string")
    got = with_unique_ids(documents)
    assert got.columns == documents.columns
    found = [(r.doc_id, r.text) for r in got.collect()]
    assert sorted(map(str, (text for _, text in found))) == sorted(map(str, ["a", "b", None, "a", "a", None, "c", ""]))
    ids = [i for i, _ in found]
    assert len(set(ids)) == len(ids)
    assert {i for i in ids if i >= -7} == {1, 2, -7}
    assert (2, "a") in found
    assert (-7, "c") in found
    whole = documents.filter("doc_id > 1")
    assert with_unique_ids(whole) is whole


def test_quality_stage_leaves_out_texts_without_words(spark, small):
    documents = spark.read.parquet(f"{small}/documents.parquet")
    empty = rows_of(spark, None, "", " \n\t ", first=10**9).select(*documents.columns)
    kept = corpus_pipeline.keep_good_quality(spark, documents.unionByName(empty), small)
    assert kept.columns == documents.columns
    assert kept.filter(F.col("doc_id") >= 10**9).count() == 0
    labelled = kept.join(spark.read.parquet(f"{small}/labels.parquet"), "doc_id")
    assert labelled.filter("quality = 0").count() <= 0.05 * labelled.count()


def test_one_document_of_each_group_stays(spark, small):
    copy = sentence(*range(200))
    documents = rows_of(spark, sentence(*range(300, 400)), copy, copy.upper(), copy.replace(" ", "\n"), sentence(*range(500, 700)))
    kept = corpus_pipeline.keep_one_of_each_group(spark, documents, small)
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 4]


def test_documents_with_benchmark_items_go(spark, small):
    item = spark.read.parquet(f"{small}/benchmark.parquet").orderBy("item_id").first().text
    documents = rows_of(spark, f"{sentence(*range(50))} {item} {sentence(*range(50, 99))}", sentence(*range(100)), None)
    kept = corpus_pipeline.leave_out_benchmarks(spark, documents, small)
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2]


def test_masked_and_encoded(spark, small):
    masked = corpus_pipeline.mask_people(spark, rows_of(spark, "Write to ann@example.org today", None), small)
    assert masked.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    coded = {r.doc_id: r for r in corpus_pipeline.encode(spark, masked, small).collect()}
    assert coded[0].decoded == "Write to <email> today"
    assert coded[1].decoded == ""
    assert len(coded[1].ids) == 1


@pytest.fixture()
def corpus(spark, small, scratch):
    """Stores a corpus folder with the small tables and the given documents."""

    def store(name, documents):
        folder = os.path.join(scratch, name)
        for table in ("labels", "benchmark"):
            spark.read.parquet(f"{small}/{table}.parquet").write.parquet(f"{folder}/{table}.parquet")
        documents.write.parquet(f"{folder}/documents.parquet")
        return folder

    return store


def test_a_table_delivered_twice_comes_out_once(spark, small, corpus):
    documents = spark.read.parquet(f"{small}/documents.parquet")
    without_id = documents.filter("doc_id % 3 = 0").withColumn("doc_id", F.lit(None).cast("long"))
    twice = documents.unionByName(documents).unionByName(without_id)
    once = corpus_pipeline.run(spark, small).select("decoded").collect()
    again = corpus_pipeline.run(spark, corpus("twice", twice)).select("doc_id", "decoded").collect()
    assert len(once) == len(again) == len({r.doc_id for r in again})
    assert len(once) > 50


def test_an_empty_table_stays_empty(spark, small, corpus):
    documents = spark.read.parquet(f"{small}/documents.parquet")
    assert corpus_pipeline.run(spark, corpus("none", documents.limit(0))).count() == 0
