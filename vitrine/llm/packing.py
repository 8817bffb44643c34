"""Packing documents into training sequences of a fixed length, best fit first.

Only documents longer than a sequence are cut.  The rest is planned over the histogram of
lengths: the longest go first, each into the fullest sequence that still has room.  All
documents of one length are alike to the plan, and so are sequences filled alike, so the
plan has a few rows per length however many documents there are.  Each piece then takes a
planned place by its rank among the pieces of its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.llm.inputs import read_corpus
from vitrine.llm.word_ids import load_encoder, read_vocabulary
from vitrine.llm.words import text_slices
from vitrine.operators.lineage import materialized

CAPACITY = 2048
END_ID = 0
#: Pieces of one length are numbered in so many groups, as one length may hold most pieces.
_GROUPS = 1024


class Slots(NamedTuple):
    """Places for the pieces of ``length`` with ranks ``first`` to ``last``, the end excluded.

    ``each`` of them lie side by side in one sequence, from ``offset`` on, and the next ones
    in the next sequence, starting with ``sequence_id``.
    """

    length: int
    first: int
    last: int
    each: int
    sequence_id: int
    offset: int


def plan_sequences(histogram: dict[int, int], capacity: int) -> list[Slots]:
    """Best-fit decreasing over counts: where the pieces of every length go."""
    plan: list[Slots] = []
    open_runs: dict[int, list[tuple[int, int]]] = {}  # by room left: (first sequence, how many)
    sequences = 0

    def fill(length: int, rank: int, last: int, room: int, start: int, count: int) -> int:
        """Put pieces into ``count`` sequences with equal room, one after the other; returns the next rank."""
        most = room // length
        for each in (most, (last - rank) % most):  # the last sequence may get fewer
            used = min(count, (last - rank) // each) if each else 0
            if used:
                plan.append(Slots(length, rank, rank + used * each, each, start, capacity - room))
                open_runs.setdefault(room - each * length, []).append((start, used))
                rank, start, count = rank + used * each, start + used, count - used
        if count:
            open_runs.setdefault(room, []).append((start, count))
        return rank

    for length in sorted(histogram, reverse=True):
        rank, last = 0, histogram[length]
        for room in sorted(r for r in open_runs if r >= length):
            runs = open_runs.pop(room)
            while runs and rank < last:
                rank = fill(length, rank, last, room, *runs.pop())
            if runs:
                open_runs.setdefault(room, []).extend(runs)
            if rank == last:
                break
        if rank < last:
            new = -(-(last - rank) // (capacity // length))
            fill(length, rank, last, capacity, sequences, new)
            sequences += new
    return plan


def cut_documents(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, end_id: int = END_ID,
                  key: str = "doc_id", text: str = "text") -> DataFrame:
    """Token ids of every document in pieces of at most ``capacity``: key, piece, start, length, ids.

    Each text is encoded whole and ends with ``end_id``; a null or empty one has that id only.
    ``start`` counts the document's ids before the piece; ``ids`` holds them as little-endian
    unsigned 32-bit integers.  Repeated rows are each answered, with a null key too.
    """
    kind = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(vocabulary)
        for batch in batches:
            for rows, data, offsets in text_slices(batch, "_text"):
                found, ends = encoder.encode(data, offsets)
                ids = np.insert(found, ends[1:], end_id).astype("<u4")
                first = ends + np.arange(len(ends))  # of every text's ids
                pieces = -(-np.diff(first) // capacity)
                owner = np.repeat(np.arange(len(pieces)), pieces)
                piece = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * capacity
                begin = first[owner] + start
                bounds = np.r_[begin, first[-1]] * 4
                yield pa.RecordBatch.from_pydict({
                    key: rows.column("_key").take(pa.array(owner)), "piece": piece.astype(np.int32),
                    "start": start, "length": np.diff(bounds) // 4,
                    "ids": pa.LargeBinaryArray.from_buffers(
                        pa.large_binary(), len(owner), [None, pa.py_buffer(bounds), pa.py_buffer(ids)]).cast(pa.binary())})

    return docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")).mapInArrow(
        run, f"{key} {kind}, piece int, start bigint, length bigint, ids binary")


def place_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with their ``sequence_id`` and ``offset``, as few sequences as best fit finds.

    ``pieces`` has a ``length`` from 1 to ``capacity``; its other columns stay as they are,
    whatever they hold.  Every sequence is filled from offset 0 without gaps.
    """
    spark = pieces.sparkSession
    numbered = materialized(pieces.select(F.struct("*").alias("_piece"), F.col("length").alias("_length"),
                                          F.monotonically_increasing_id().alias("_row")))
    groups = numbered.withColumn("_group", F.pmod(F.hash("_row"), F.lit(_GROUPS)))
    counts = materialized(groups.groupBy("_length", "_group").count())
    histogram = {row["_length"]: row["n"] for row in  # one row per length
                 counts.groupBy("_length").agg(F.sum("count").alias("n")).collect()}
    plan = spark.createDataFrame(plan_sequences(histogram, capacity),
                                 "_length bigint, _first bigint, _last bigint, _each bigint, _sequence bigint, _offset bigint")
    earlier = Window.partitionBy("_length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("_length", "_group", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy("_length", "_group").orderBy("_row")
    ranked = (groups.withColumn("_rank", F.row_number().over(within) - 1).join(before, ["_length", "_group"])
              .withColumn("_rank", F.col("_rank") + F.col("_before")))
    placed = ranked.join(F.broadcast(plan), "_length").where("_rank >= _first and _rank < _last")
    return placed.select("_piece.*", F.expr("_sequence + (_rank - _first) div _each").alias("sequence_id"),
                         F.expr("_offset + (_rank - _first) % _each * _length").alias("offset"))


def join_sequences(placed: DataFrame) -> DataFrame:
    """The packed sequences: sequence_id, length, ids.  ``placed`` has the pieces' ids."""
    parts = F.sort_array(F.collect_list(F.struct("offset", F.hex("ids").alias("ids"))))  # at most one per place
    return placed.groupBy("sequence_id").agg(F.sum("length").alias("length"), parts.alias("parts")).select(
        "sequence_id", "length", F.unhex(F.array_join("parts.ids", "")).alias("ids"))


def run_packing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place of every document in the packed sequences, with a checksum of its ids."""
    pieces = cut_documents(read_corpus(spark, base_dir, "documents"), read_vocabulary())
    return place_pieces(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
