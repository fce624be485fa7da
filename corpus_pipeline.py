"""Cleaning a document corpus and encoding it for training.

``run(spark, location)`` takes the ``documents`` table of a corpus folder
through ``STAGES``. Each stage gets the stored result of the one before it.
Stages that leave documents out go by ``doc_id``. The first one therefore sees to
it that every row has its own: repeated rows become one, and rows without id, or
with the id of another text, get a negative one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.benchmark_overlap import benchmark_matches
from ledgerloom.llm.corpus_jobs import PIECE_VOCABULARY, vocabulary
from ledgerloom.llm.personal_data import mask_personal_data
from ledgerloom.llm.piece_encoding import encode_and_decode
from ledgerloom.llm.quality_neighbours import quality_scores
from ledgerloom.llm.row_ids import with_unique_ids
from ledgerloom.llm.simhash import near_duplicates
from ledgerloom.llm.texts import read_table
from ledgerloom.sources.store import Stage


def without(documents: DataFrame, found: DataFrame) -> DataFrame:
    """The documents whose ``doc_id`` is not in ``found``."""
    return documents.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(*documents.columns)


def keep_good_quality(spark: SparkSession, documents: DataFrame, location: str) -> DataFrame:
    """Leave out documents without words or whose nearest labelled neighbours are of poor quality."""
    documents = with_unique_ids(documents)
    scores = quality_scores(documents, read_table(spark, location, "labels"))
    return without(documents, scores.filter(F.col("predicted") == 0))


def keep_one_of_each_group(spark: SparkSession, documents: DataFrame, location: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    return without(documents, near_duplicates(documents).filter("doc_id != component_id"))


def leave_out_benchmarks(spark: SparkSession, documents: DataFrame, location: str) -> DataFrame:
    """Leave out documents that hold a benchmark item."""
    return without(documents, benchmark_matches(documents, read_table(spark, location, "benchmark")))


def mask_people(spark: SparkSession, documents: DataFrame, location: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return mask_personal_data(documents)


def encode(spark: SparkSession, documents: DataFrame, location: str) -> DataFrame:
    """``doc_id, ids, decoded``: piece ids for training, and the text they stand for."""
    return encode_and_decode(documents, vocabulary(PIECE_VOCABULARY))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", leave_out_benchmarks),
    ("personal data", mask_people),
    ("piece encoding", encode),
]


def run(spark: SparkSession, location: str) -> DataFrame:
    """Apply all stages to the corpus at ``location``; returns the encoded documents."""
    documents = read_table(spark, location, "documents")
    for name, stage in STAGES:
        documents = Stage(spark, name.replace(" ", "-")).keep(stage(spark, documents, location))
    return documents
