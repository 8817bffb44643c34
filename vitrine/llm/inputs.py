"""Reading corpus tables and running array functions over their texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.words import SLICE_BYTES, text_slices
from vitrine.sources.tables import table_path


def read_corpus(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def map_texts(docs: DataFrame, per_slice: Callable[..., dict], schema: str, text: str = "text",
              key: str = "doc_id", slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """``per_slice(bytes, offsets)`` over runs of texts; its arrays become columns after the key.

    ``schema`` declares those columns.  Each array has one value per text.
    """
    kind = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch, "_text", slice_bytes):
                columns = {key: rows.column("_key"), **per_slice(data, offsets)}
                yield pa.RecordBatch.from_pydict(columns)

    narrow = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"))
    return narrow.mapInArrow(run, f"{key} {kind}, {schema}")


def training_fold(folds: int, held_out: int, key: str = "doc_id"):
    """Whether a row may be learnt from: all but one remainder of a checksum of its key."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds != held_out
