"""From raw documents to token ids: filter, deduplicate, decontaminate, mask, encode.

Each stage is written as Parquet before the next one reads it, so a run that is stopped
or loses machines repeats one stage at most, and no stage computes another again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import decontamination, discriminant, identifiers, near_copies, pieces
from vitrine.llm.inputs import read_corpus
from vitrine.session import new_scratch_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    return discriminant.keep_good(docs, read_corpus(spark, base_dir, "labels"))


def row_of_file() -> Column:
    """What tells a row of a stored table from all others, whatever its ids."""
    return F.struct("_metadata.file_path", "_metadata.row_index")


def keep_one_copy(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The first document of every group of near copies: five-word runs, similarity 0.8."""
    return near_copies.keep_one_of_each(docs, size=5, percent=80, row=row_of_file())


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without passages of benchmark items."""
    return decontamination.drop_contaminated(docs, read_corpus(spark, base_dir, "benchmark"), row=row_of_file())


def mask_personal_data(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents, with personal identifiers masked in their texts and lengths to match."""
    return identifiers.mask_identifiers(docs).withColumn("n_chars", F.char_length("text").cast("bigint"))


def encode(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of every document."""
    return pieces.encode_documents(docs, pieces.model_path())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good_quality),
    ("near_copies", keep_one_copy),
    ("decontamination", drop_benchmark_text),
    ("personal_data", mask_personal_data),
    ("encoding", encode),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token ids of the documents that all stages keep: doc_id, ids."""
    docs = read_corpus(spark, base_dir, "documents")
    for name, stage in STAGES:
        path = new_scratch_path(spark, name)
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
