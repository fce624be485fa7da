"""Corpus jobs: each applies one operator to the whole ``documents`` table.

Every job takes ``(spark, location)``, where ``location`` is the folder with
the corpus tables. Vocabulary files are read from ``tokenizers``, which
defaults to the folder named by the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_path
from .benchmark_overlap import benchmark_matches
from .html_extraction import extract_main_text
from .lexical_search import ranked_documents
from .personal_data import find_personal_data, personal_data_summary
from .piece_encoding import encode_and_decode
from .quality_neighbours import quality_scores
from .quality_rules import apply_quality_rules
from .repeated_spans import remove_repeated
from .simhash import near_duplicates
from .texts import read_table
from .token_counts import count_tokens
from .token_files import read_token_files, write_token_files
from .toxicity import toxicity_scores

WORD_VOCABULARY = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"


def vocabulary(name: str, tokenizers: str | None = None) -> bytes:
    return Path(tokenizers or os.environ["TOKENIZER_DIR"], name).read_bytes()


def document_token_counts(spark: SparkSession, location: str, tokenizers: str | None = None) -> DataFrame:
    """How many tokens each document has, and whether it is over 2048 tokens."""
    return count_tokens(read_table(spark, location, "documents"), vocabulary(WORD_VOCABULARY, tokenizers).decode())


def document_quality(spark: SparkSession, location: str) -> DataFrame:
    """Quality of each document by its nearest labelled neighbours."""
    return quality_scores(read_table(spark, location, "documents"), read_table(spark, location, "labels"))


def document_toxicity(spark: SparkSession, location: str) -> DataFrame:
    """Toxicity of each document, independent of the groups it mentions."""
    return toxicity_scores(read_table(spark, location, "documents"), read_table(spark, location, "labels"))


def document_pieces(spark: SparkSession, location: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of each document's SentencePiece ids and of the text decoded from them."""
    model = vocabulary(PIECE_VOCABULARY, tokenizers)
    return encode_and_decode(read_table(spark, location, "documents"), model).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_quality_rules(spark: SparkSession, location: str) -> DataFrame:
    """Countable quality measures of each document and whether it is kept."""
    return apply_quality_rules(read_table(spark, location, "documents"), read_table(spark, location, "labels"))


def document_token_files(spark: SparkSession, location: str, tokenizers: str | None = None) -> DataFrame:
    """Store all token ids in word-aligned files and report each document from them."""
    path = scratch_path(spark, "token-files")
    write_token_files(read_table(spark, location, "documents"), vocabulary(WORD_VOCABULARY, tokenizers).decode(), path)
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def document_groups(spark: SparkSession, location: str) -> DataFrame:
    """Fingerprint of each document and the group of near copies it belongs to."""
    return near_duplicates(read_table(spark, location, "documents"))


def benchmark_leaks(spark: SparkSession, location: str) -> DataFrame:
    """Documents that hold benchmark items, with the items found in each."""
    return benchmark_matches(read_table(spark, location, "documents"), read_table(spark, location, "benchmark"))


def document_personal_data(spark: SparkSession, location: str) -> DataFrame:
    """Where each document has personal data, by kind."""
    return personal_data_summary(find_personal_data(read_table(spark, location, "documents")))


def document_repeated_spans(spark: SparkSession, location: str) -> DataFrame:
    """How much of each document stands earlier in the corpus, and a digest of the rest."""
    done = remove_repeated(read_table(spark, location, "documents"))
    return done.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, location: str) -> DataFrame:
    """The main text of each web page."""
    return extract_main_text(read_table(spark, location, "pages"))


def item_search(spark: SparkSession, location: str) -> DataFrame:
    """The ten documents that rank highest for each benchmark item."""
    return ranked_documents(read_table(spark, location, "documents"), read_table(spark, location, "benchmark"))
