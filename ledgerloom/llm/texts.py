"""Reading document tables and passing their texts to Python in Arrow batches."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Everything but letters, digits and apostrophes of lower-case UTF-8 text becomes a blank.
PLAIN = bytes(b if chr(b) in string.ascii_lowercase + string.digits + "'" or b > 127 else 32 for b in range(256))
# Texts handled together inside a task; longer groups only cost memory.
SLICE_BYTES = 4_000_000


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """One table of the corpus folder ``location``."""
    return spark.read.parquet(f"{location}/{name}.parquet")


def plain_words(text: bytes) -> list[bytes]:
    """The words of a text in lower case, without punctuation and symbols."""
    return text.decode().lower().encode().translate(PLAIN).split()


def slices(batches: Iterator[pa.RecordBatch], text_column: int = 1) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches where their texts pass ``SLICE_BYTES``, so that memory
    stays bounded when a batch holds many long documents."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        step = max(1, int(batch.num_rows * SLICE_BYTES / max(batch.column(text_column).nbytes, 1)))
        for start in range(0, batch.num_rows, step):
            yield batch.slice(start, step)


def map_texts(
    documents: DataFrame, work: Callable[[list, list], dict[str, object]], schema: str, as_bytes: bool = False
) -> DataFrame:
    """Apply ``work(doc_ids, texts)`` to slices of the documents.

    ``work`` returns one value list or Arrow array per column of ``schema``,
    in any number of rows. A NULL text arrives as the empty text. Only the
    two columns leave the scan, so other columns cannot clash.
    """
    kind = "binary" if as_bytes else "string"
    rows = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text"), F.lit("")).cast(kind).alias("text")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            done = work(part.column(0).to_pylist(), part.column(1).to_pylist())
            if len(next(iter(done.values()))):
                yield pa.RecordBatch.from_pydict(done)

    return rows.mapInArrow(run, schema)
