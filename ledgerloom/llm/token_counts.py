"""Token counts of documents under a word-level BPE vocabulary."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .texts import map_texts
from .word_tokens import WordTable, kept_table, single_token_words


def count_tokens(documents: DataFrame, vocabulary: str, limit: int = 2048) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit``, one row per document row.

    ``vocabulary`` is the text of a ``tokenizers`` JSON file. It is proven
    once, on the driver, which vocabulary strings encode alone as one token;
    tasks count those pre-tokens directly and merge only the others. Counts
    equal the library's ``encode`` without added special tokens.

    A NULL or empty text counts 0 bytes and 0 tokens. Repeated rows are
    counted each; a NULL ``doc_id`` is kept. An empty table gives no rows.
    """
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast((vocabulary, single_token_words(vocabulary)))
    job = uuid.uuid4().hex

    def work(ids: list, texts: list) -> dict:
        table = kept_table(job, lambda: WordTable(*shared.value, convert=len))
        counts = [sum(table.values_of(text)) for text in texts]
        return {"doc_id": ids, "n_bytes": [len(t.encode()) for t in texts], "n_tokens": counts}

    counted = map_texts(documents, work, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
