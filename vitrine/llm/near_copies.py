"""Groups of near copies, by an exact join of word n-gram sets cut into fragments.

All n-grams have one global order, rarest first.  It comes from a sketch of all n-grams,
whose counters get coarse in a large corpus, and from an exact count of those that stand
early in it: the ones that several texts share go behind all others.  Two sets that overlap
enough share an n-gram within the first fragment of that order, so overlaps are counted
there first and summed for each pair of texts.  Pairs that can no longer reach the threshold drop out.
The rest form small clusters; the members of a cluster meet in blocks, where the
remaining fragments are counted one by one and added up to the exact overlap.

Texts with equal sets are one class from the start.  N-grams that very many classes
share make no pairs: their classes are put in one cluster, and large clusters are dealt
to several blocks, each of which reports links that connect its members, not all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.inputs import read_corpus
from vitrine.llm.words import SPACED_FOLDED, Words, mix, split_words, text_slices, windows
from vitrine.operators.graph import connected_components
from vitrine.operators.lineage import materialized

SHINGLE = 4
PERCENT = 85
#: Counters of the frequency sketch.  Their number changes the order and the cost, not the result.
CELL_BITS = 20
#: N-grams early in the order that stand in more texts than this go behind all others.  They are
#: marked by the upper bits of their hash.  Both numbers change the cost, not the result.
SHARED, MARK_BITS = 8, 25
#: An n-gram shared by more classes than this makes a cluster instead of pairs.
CROWD = 96
#: Aims for the size of a block.
BLOCK_SHINGLES, BLOCK_CLASSES = 400_000, 1200
#: Text looked at together; its arrays stay in a processor's cache.
SLICE_BYTES = 512 << 10
_SEGMENTS = 16
_FAN_IN = 64


class Order(NamedTuple):
    """Global order of n-grams: rank of every sketch cell, and one bit for each mark."""

    rank: np.ndarray
    marks: np.ndarray

    def places(self, gram: np.ndarray) -> np.ndarray:
        """Six bits for every hash, smaller for n-grams that come earlier."""
        mark = gram >> np.uint64(64 - MARK_BITS)
        marked = self.marks[(mark >> np.uint64(3)).astype(np.int64)] >> (7 - (mark & np.uint64(7))).astype(np.uint8) & 1
        return (self.rank[(gram >> np.uint64(64 - CELL_BITS)).astype(np.int64)] | marked << 5).astype(np.uint64)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(first, hash) of all runs of ``size`` words, text by text; of a shorter text, its only run."""
    _, gram = windows(words, size)
    n = np.diff(words.first)
    first = np.r_[0, np.cumsum(np.maximum(n - size + 1, np.minimum(n, 1)))]
    short = np.flatnonzero((n > 0) & (n < size))
    if len(short):
        total = np.zeros(len(short), np.uint64)
        for k in range(size - 1):
            more = n[short] > k
            total[more] = mix(total[more] + words.hash[words.first[short[more]] + k] + n[short[more]].astype(np.uint64))
        whole = np.ones(first[-1], bool)
        whole[first[short]] = False
        every = np.empty(first[-1], np.uint64)
        every[whole], every[first[short]] = gram, total
        gram = every
    return first, gram


def _sets(data: np.ndarray, offsets: np.ndarray, size: int,
          order: Order | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first, grams, signature) of the sets of all texts, each in global order.

    The upper bits of a gram are its place in the order, so grams sort rarest first.
    """
    first, gram = shingles(split_words(data, offsets, SPACED_FOLDED), size)
    gram = mix(gram)
    key = gram >> np.uint64(6)
    if order is not None:
        key |= order.places(gram) << np.uint64(58)
    for start, end in zip(first[:-1].tolist(), first[1:].tolist()):  # far faster than one sort by text and key
        key[start:end].sort()
    once = np.ones(len(key) + 1, bool)
    once[1:-1] = key[1:] != key[:-1]
    once[first] = True
    key = key[once[:-1]]
    first = np.r_[0, np.cumsum(once[:-1])][first]
    bare = mix((key << np.uint64(6)) + np.uint64(1))  # the same in any order
    total = np.zeros(len(key) + 1, np.uint64)
    np.cumsum(bare, out=total[1:])
    return first, key, mix(total[first[1:]] - total[first[:-1]] + np.diff(first).astype(np.uint64)).view(np.int64)


def describe_sets(docs: DataFrame, size: int = SHINGLE) -> tuple[DataFrame, Order]:
    """Set size and signature of every text, and the order of n-grams by their frequency in a sketch.

    The sketch counts all n-grams of all texts.  Partial sketches are added in steps of
    ``_FAN_IN``, so no task holds more than that many.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches):
        counts = np.zeros(1 << CELL_BITS, np.int64)
        for batch in batches:
            for rows, data, offsets in text_slices(batch, "_text", SLICE_BYTES):
                first, key, signature = _sets(data, offsets, size, None)
                counts += np.bincount((key >> np.uint64(58 - CELL_BITS)).astype(np.int64), minlength=len(counts))
                n = np.diff(first)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": rows.column("doc_id"), "n": n, "set_id": pa.array(signature, mask=n == 0),
                    "part": pa.nulls(len(n), pa.int64()), "segment": pa.nulls(len(n), pa.int32()),
                    "counts": pa.nulls(len(n), pa.binary())})
        if counts.any():
            pieces = np.minimum(counts, 2**31 - 1).astype(np.int32).reshape(_SEGMENTS, -1)
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(_SEGMENTS, ids), pa.nulls(_SEGMENTS, pa.int64()), pa.nulls(_SEGMENTS, pa.int64()),
                 pa.array([TaskContext.get().partitionId()] * _SEGMENTS, pa.int64()),
                 pa.array(range(_SEGMENTS), pa.int32()), pa.array([p.tobytes() for p in pieces], pa.binary())],
                ["doc_id", "n", "set_id", "part", "segment", "counts"])

    from pyspark.sql.pandas.types import to_arrow_type
    ids = to_arrow_type(docs.schema["doc_id"].dataType)
    both = materialized(docs.select("doc_id", F.col("text").alias("_text")).mapInArrow(
        run, f"doc_id {kind}, n bigint, set_id bigint, part bigint, segment int, counts binary"))

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros((1 << CELL_BITS) // _SEGMENTS, np.int64)
        for piece in rows["counts"]:
            total += np.frombuffer(piece, np.int32)
        return rows[["part", "segment"]].head(1).assign(
            part=rows["part"].iloc[0] // _FAN_IN, counts=np.minimum(total, 2**31 - 1).astype(np.int32).tobytes())

    sketch = both.where("segment is not null").select("part", "segment", "counts")
    parts = both.rdd.getNumPartitions()
    while True:
        sketch = sketch.groupBy("segment", F.floor(F.col("part") / _FAN_IN).alias("_group")).applyInPandas(
            add, "part bigint, segment int, counts binary")
        parts = math.ceil(parts / _FAN_IN)
        if parts <= 1:
            break
    counts = np.zeros((_SEGMENTS, (1 << CELL_BITS) // _SEGMENTS), np.int64)
    for row in sketch.collect():  # always the fixed size of the sketch
        counts[row["segment"]] = np.frombuffer(row["counts"], np.int32)
    rank = np.log2(counts.ravel() + 1.0).astype(np.uint8)
    return both.where("segment is null").select("doc_id", "n", "set_id"), Order(rank, np.zeros(1 << MARK_BITS - 3, np.uint8))


def prefix_length(n: np.ndarray, percent: int) -> np.ndarray:
    """Size of the first fragment: two linked sets share one of their first so many members.

    A set too small to be linked with any but an equal one has none.
    """
    return np.where(100 * n >= percent * (n + 1), n - (percent * n + 99) // 100 + 1, 0)


def _first_grams(batches: Iterator[pa.RecordBatch], order: Order, size: int,
                 length: Callable[[np.ndarray], np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(gram, set_id, n) of the first ``length(n)`` members of every class, each class once."""
    seen = np.zeros(0, np.int64)
    for batch in batches:
        for _, data, offsets in text_slices(batch, "_text", SLICE_BYTES):
            first, key, signature = _sets(data, offsets, size, order)
            n = np.diff(first)
            new = np.zeros(len(n), bool)
            new[np.unique(signature, return_index=True)[1]] = True
            new &= (n > 0) & ~np.isin(signature, seen)
            seen = np.r_[seen, signature[new]]
            place = np.arange(len(key)) - np.repeat(first[:-1], n)
            take = np.repeat(new, n) & (place < np.repeat(length(n), n))
            owner = np.repeat(np.arange(len(n)), n)[take]
            yield key[take], signature[owner], n[owner]


def mark_shared(docs: DataFrame, table: DataFrame, order: Order, size: int, percent: int) -> Order:
    """The order with the n-grams marked that several texts have in or near their first fragment.

    Tasks count their own n-grams first.  The counts are added by range of hashes; the number
    of ranges grows with the corpus, so each stays small.
    """
    grams = table.agg(F.sum("n")).first()[0] or 0
    bits = min(max(4, math.ceil(math.log2(grams + 1)) - 23), MARK_BITS - 3)

    def count(batches):
        # Half as much again as the fragment, as what is marked makes room for what comes next.
        for gram, _, _ in _first_grams(batches, order, size, lambda n: 3 * prefix_length(n, percent) // 2 + 8):
            gram, times = np.unique(gram << np.uint64(6), return_counts=True)
            times = np.minimum(times, 255).astype(np.uint8)
            cuts = np.searchsorted(gram >> np.uint64(64 - bits), np.arange((1 << bits) + 1))
            filled = np.flatnonzero(np.diff(cuts))
            yield pa.RecordBatch.from_pydict({
                "part": pa.array(filled, pa.int32()),
                "grams": pa.array([gram[cuts[i]:cuts[i + 1]].tobytes() for i in filled], pa.binary()),
                "times": pa.array([times[cuts[i]:cuts[i + 1]].tobytes() for i in filled], pa.binary())})

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        gram = np.frombuffer(b"".join(rows["grams"]), np.uint64)
        by_gram = np.argsort(gram)
        gram, times = gram[by_gram], np.frombuffer(b"".join(rows["times"]), np.uint8)[by_gram]
        start = np.flatnonzero(np.r_[True, gram[1:] != gram[:-1]])
        shared = gram[start[np.add.reduceat(times, start, dtype=np.int64) > SHARED]]
        marks = np.zeros(1 << MARK_BITS - bits, bool)
        marks[(shared >> np.uint64(64 - MARK_BITS)).astype(np.int64) % len(marks)] = True
        return rows[["part"]].head(1).assign(marks=np.packbits(marks).tobytes())

    marks = np.zeros((1 << bits, 1 << MARK_BITS - bits - 3), np.uint8)
    counted = docs.select(F.col("text").alias("_text")).mapInArrow(count, "part int, grams binary, times binary")
    for row in counted.groupBy("part").applyInPandas(add, "part int, marks binary").collect():  # a fixed size in all
        marks[row["part"]] = np.frombuffer(row["marks"], np.uint8)
    return order._replace(marks=marks.ravel())


def first_fragments(docs: DataFrame, order: Order, size: int, percent: int) -> DataFrame:
    """The first fragment of every class: gram, set_id, n.  A task puts out a class once."""
    def run(batches):
        for gram, set_id, n in _first_grams(batches, order, size, lambda n: prefix_length(n, percent)):
            yield pa.RecordBatch.from_pydict({
                "gram": gram.view(np.int64), "set_id": set_id, "n": n.astype(np.int32)})

    return docs.select(F.col("text").alias("_text")).mapInArrow(run, "gram bigint, set_id bigint, n int")


def _pairs(low: np.ndarray, high: np.ndarray, crowded: bool, percent: int) -> pa.RecordBatch:
    """Candidate rows from two sides, each (gram, set_id, n) by row; the smaller set_id is a."""
    swap = low[1] > high[1]
    low, high = np.where(swap, high, low), np.where(swap, low, high)
    fits = (low[1] != high[1]) & (crowded | (100 * np.minimum(low[2], high[2])
                                             >= percent * np.maximum(low[2], high[2])))
    return pa.RecordBatch.from_pydict({
        "a": low[1][fits], "b": high[1][fits], "na": low[2][fits].astype(np.int32),
        "nb": high[2][fits].astype(np.int32), "crowded": np.full(int(fits.sum()), crowded)})


def _whole_groups(rows: np.ndarray, percent: int, crowd: int) -> Iterator[pa.RecordBatch]:
    """Candidates of complete groups, sorted by gram."""
    start = np.flatnonzero(np.r_[True, rows[0, 1:] != rows[0, :-1]]) if rows.shape[1] else np.zeros(0, int)
    size = np.diff(np.r_[start, rows.shape[1]])
    crowded = np.repeat(size > crowd, size)
    yield _pairs(rows[:, np.repeat(start, size)[crowded]], rows[:, crowded], True, percent)
    left = np.repeat(start + size, size) - np.arange(rows.shape[1])  # rows to the end of the group
    at = np.flatnonzero((left > 1) & ~crowded)
    low, high = [at], [at + 1]
    for step in range(2, crowd):
        at = at[left[at] > step]
        if not len(at):
            break
        low.append(at)
        high.append(at + step)
    yield _pairs(rows[:, np.concatenate(low)], rows[:, np.concatenate(high)], False, percent)


def candidates(fragments: DataFrame, percent: int, crowd: int) -> DataFrame:
    """Pairs of classes that share a gram of their first fragments: a, b, na, nb, crowded.

    A pair stands once for every gram it shares.  Of a gram with more than ``crowd`` classes
    each one is paired with the first only, and ``crowded`` is set.
    """
    def run(batches):
        none = np.zeros((3, 0), np.int64)
        rest, head = none, None  # an unfinished group, or the first row of a crowded one
        for batch in batches:
            rows = np.concatenate([rest, np.stack([c.to_numpy().astype(np.int64) for c in batch.columns])], 1)
            rows = rows[:, np.r_[True, (rows[:2, 1:] != rows[:2, :-1]).any(0)]] if rows.shape[1] else rows
            rest = none
            if head is not None:
                same = int(np.searchsorted(rows[0], head[0, 0], "right"))
                yield _pairs(np.repeat(head, same, 1), rows[:, :same], True, percent)
                rows = rows[:, same:]
            if not rows.shape[1]:
                continue
            last = int(np.searchsorted(rows[0], rows[0, -1]))
            yield pa.Table.from_batches(_whole_groups(rows[:, :last], percent, crowd)).combine_chunks().to_batches()
            rest, head = rows[:, last:], None
            if rest.shape[1] > crowd:
                head = rest[:, :1]
                yield _pairs(np.repeat(head, rest.shape[1], 1), rest, True, percent)
                rest = none
        yield pa.Table.from_batches(_whole_groups(rest, percent, crowd)).combine_chunks().to_batches()

    def flat(batches):
        for out in run(batches):
            yield from out if isinstance(out, list) else [out]

    return (fragments.repartition("gram").sortWithinPartitions("gram", "set_id")
            .mapInArrow(flat, "a bigint, b bigint, na int, nb int, crowded boolean"))


def close_pairs(pairs: DataFrame, percent: int) -> DataFrame:
    """Pairs that may reach the threshold: what the first fragments share and all of the rest."""
    rest = F.greatest(*(F.col(n) - prefix_length_column(n, percent) for n in ("na", "nb")))
    enough = F.ceil(percent * (F.col("na") + F.col("nb")) / F.lit(100 + percent) - 1e-6)
    return (pairs.groupBy("a", "b", "na", "nb")
            .agg(F.count(F.lit(1)).alias("shared"), F.max("crowded").alias("crowded"))
            .where(F.col("crowded") | (F.col("shared") + rest >= enough)).select("a", "b"))


def prefix_length_column(n: str, percent: int):
    return F.col(n) - F.ceil(percent * F.col(n) / F.lit(100) - 1e-6) + 1


def deal_blocks(clusters: DataFrame, classes: DataFrame) -> DataFrame:
    """The blocks in which each class is compared: set_id, home, i, j.

    Small clusters share blocks.  A large one is cut into parts, and any two parts meet in
    a block, so a class stands in one block fewer than there are parts.
    """
    members = materialized(clusters.join(classes, clusters["node"] == classes["set_id"])
                           .select("set_id", "component", "n"))
    amount = F.greatest(F.sum("n") / BLOCK_SHINGLES, F.count(F.lit(1)) / BLOCK_CLASSES)
    sizes = members.groupBy("component").agg(F.ceil(amount).cast("int").alias("parts"))
    buckets = int(members.agg(F.ceil(amount)).first()[0] or 1)
    part = F.pmod(F.xxhash64("set_id"), F.col("parts")).cast("int")

    def block(home, i, j):
        return F.struct(home.alias("home"), i.alias("i"), j.alias("j"))

    shared = F.array(block(F.pmod(F.xxhash64("component"), F.lit(buckets)), F.lit(-1), F.lit(-1)))
    own = F.transform(F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda k: k != part),
                      lambda k: block(F.col("component"), F.least(k, part), F.greatest(k, part)))
    return members.join(sizes, "component").select(
        "set_id", F.inline(F.when(F.col("parts") == 1, shared).otherwise(own)))


def whole_sets(docs: DataFrame, wanted: DataFrame, order: Order, size: int) -> DataFrame:
    """All grams of the classes in ``wanted`` (set_id), and of a few others: set_id, grams.

    A bitmap of fixed size tells the tasks which classes to put out; its chance hits are
    for the caller to drop.
    """
    bits = 23
    place = F.shiftrightunsigned("set_id", 64 - bits)
    bitmap = np.zeros(1 << bits, bool)
    for row in wanted.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect():
        piece = np.unpackbits(np.frombuffer(row["bits"], np.uint8), bitorder="little")
        # Buckets count from 1 and start at 1, but for place 0, which is alone in bucket 0.
        at = np.flatnonzero(piece) + (row["bucket"] - 1) * len(piece) + 1 if row["bucket"] else np.zeros(1, int)
        bitmap[at] = True
    packed = np.packbits(bitmap)

    def run(batches):
        chosen, seen = np.unpackbits(packed).astype(bool), np.zeros(0, np.int64)
        for batch in batches:
            for _, data, offsets in text_slices(batch, "_text", SLICE_BYTES):
                first, key, signature = _sets(data, offsets, size, order)
                new = np.zeros(len(signature), bool)
                new[np.unique(signature, return_index=True)[1]] = True
                new &= chosen[(signature.view(np.uint64) >> np.uint64(64 - bits)).astype(np.int64)]
                new &= (np.diff(first) > 0) & ~np.isin(signature, seen)
                seen = np.r_[seen, signature[new]]
                yield pa.RecordBatch.from_pydict({
                    "set_id": signature[new],
                    "grams": pa.array([key[first[i]:first[i + 1]].tobytes() for i in np.flatnonzero(new)],
                                      pa.binary())})

    return docs.select(F.col("text").alias("_text")).mapInArrow(run, "set_id bigint, grams binary")


def count_overlaps(grams: list[np.ndarray]) -> np.ndarray:
    """Common members of any two sets, summed over fragments of the global order."""
    n = len(grams)
    owner = np.repeat(np.arange(n), [len(g) for g in grams])
    key = np.concatenate(grams)
    order = np.argsort(key, kind="stable")
    owner, key = owner[order], key[order]
    start = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
    size = np.diff(np.r_[start, len(key)])
    total = np.zeros(n * n, np.int32)
    rare = np.repeat(size <= 12, size)  # few sets have these: count their pairs one by one
    left = np.repeat(start + size, size) - np.arange(len(key))
    for step in range(1, 12):
        at = np.flatnonzero(rare & (left > step))
        code, times = np.unique(owner[at] * n + owner[at + step], return_counts=True)
        total[code] += times.astype(np.int32)
    total = total.reshape(n, n)
    total += total.T
    common = np.flatnonzero(size > 12)
    for at in range(0, len(common), 2048):  # many sets have these: multiply incidence matrices
        groups = common[at:at + 2048]
        table = np.zeros((n, len(groups)), np.float32)
        column = np.repeat(np.arange(len(groups)), size[groups])
        rows = np.concatenate([owner[s:s + k] for s, k in zip(start[groups], size[groups])])
        table[rows, column] = 1
        total += (table @ table.T).astype(np.int32)
    return total


def connect_block(sets: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Exact links within a block, as edges from each class to the first of its group."""
    sets = sets.drop_duplicates("set_id")
    grams = [np.frombuffer(g, np.uint64) for g in sets["grams"]]
    n = np.array([len(g) for g in grams])
    common = count_overlaps(grams)
    a, b = np.nonzero(np.triu(100 * common.astype(np.int64) >= percent * (n[:, None] + n - common), 1))
    label = np.arange(len(n))
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == label).all():
            break
        label = new
    ids = sets["set_id"].to_numpy()
    far = np.flatnonzero(label != np.arange(len(n)))
    return pd.DataFrame({"a": ids[far], "b": ids[label[far]]})


def group_near_copies(docs: DataFrame, size: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """Group of every document: doc_id, n_shingles, component_id.

    Two documents are linked if their sets of ``size``-word runs have a Jaccard similarity
    of at least ``percent`` / 100.  ``component_id`` is the smallest doc_id reachable by
    links.  Only A-Z are lower-cased; words stand between ASCII white space.  A text with
    fewer words has one run, and a null or empty text is linked with nothing.  Repeated
    rows are each answered; a null doc_id is in a group but never names it.
    """
    table, order = describe_sets(docs, size)
    order = mark_shared(docs, table, order, size, percent)
    pairs = candidates(first_fragments(docs, order, size, percent), percent, CROWD)
    clusters = connected_components(close_pairs(pairs, percent))
    classes = table.where("n > 0").groupBy("set_id").agg(F.max("n").alias("n"))
    blocks = materialized(deal_blocks(clusters, classes))
    links = (whole_sets(docs, blocks.select("set_id"), order, size).join(blocks, "set_id")
             .groupBy("home", "i", "j").applyInPandas(
                 lambda sets: connect_block(sets, percent), "a bigint, b bigint"))
    groups = connected_components(links).select(F.col("node").alias("set_id"), "component")
    placed = materialized(table.join(groups, "set_id", "left").select(
        "doc_id", "n", F.coalesce("component", "set_id").alias("_group")))
    # Materialised, so that the join below deals its rows anew and a group of very many copies is split.
    names = materialized(placed.where("_group is not null").groupBy("_group")
                         .agg(F.min("doc_id").alias("_name")))
    return placed.join(names, "_group", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("_name", "doc_id").alias("component_id"))


def keep_one_of_each(docs: DataFrame, size: int = SHINGLE, percent: int = PERCENT,
                     row: Column | None = None) -> DataFrame:
    """One row of every group of near copies, with all its columns: the one with the smallest doc_id.

    Rows may share a doc_id or have none.  ``row`` is different for every row and the same
    whenever ``docs`` is read; without it the rows are numbered in a stored copy.
    """
    if row is None:
        keyed = materialized(docs.withColumn("_row", F.monotonically_increasing_id()))
    else:
        keyed = docs.withColumn("_row", row)
    named = keyed.select(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row").alias("doc_id"), "text")
    copies = (group_near_copies(named, size, percent).where("doc_id != component_id")
              .select(F.col("doc_id._row").alias("_row")))
    return keyed.join(copies, "_row", "left_anti").select(*docs.columns)


def run_near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-copy group of every document."""
    return group_near_copies(read_corpus(spark, base_dir, "documents"))
