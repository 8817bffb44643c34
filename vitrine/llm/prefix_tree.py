"""The tree of all prefixes that conversations share, and the tokens that sharing them saves.

Every distinct sequence of first turns is a node.  Conversations are sorted by the digests of
their turns and dealt out in runs, so that a very common first turn spreads over many tasks.
Each run becomes a tree of balanced parentheses.  Nodes of a run's first and last conversation
may go on in the neighbouring runs: these spines are kept open, with what hangs on them summed
up, and are joined in the same way until one tree is left.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.llm.inputs import read_corpus
from vitrine.llm.parentheses import Parentheses
from vitrine.operators.lineage import materialized

FAMILY = 5
LONGEST_HEAD = 8
RUN_TURNS = 1 << 18  # turns of one tree in memory
_RUN_LEAST = 8  # conversations of one tree, so that every step leaves a fraction of them
_ID_BITS = 14  # so many bits of neighbouring ids are listed in one row
_DIGEST = 16
_NOBODY = int(np.iinfo(np.int64).max)
_NO_ENDS = hashlib.sha256().hexdigest()

_COUNTS = ("members", "children", "leaves", "saved")  # what hangs on a node and is finished
_NODE = ("conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
         "saved_tokens bigint, ends_sha256 string, name binary, parent_name binary")
_STRAND = ("path binary, sizes array<bigint>, " + ", ".join(f"{c} array<bigint>" for c in _COUNTS)
           + ", least array<bigint>, ends array<string>")
_LISTS = pa.list_(pa.int64())
_ARROW = {
    "node": pa.struct([*[(c.split()[0], pa.int64()) for c in _NODE.split(", ")[:7]], ("ends_sha256", pa.string()),
                       ("name", pa.binary()), ("parent_name", pa.binary())]),
    "strand": pa.struct([("path", pa.binary()), ("sizes", _LISTS), *[(c, _LISTS) for c in _COUNTS],
                         ("least", _LISTS), ("ends", pa.list_(pa.string()))]),
}


def rebuilt_conversations(conversations: DataFrame, family: int = FAMILY, longest_head: int = LONGEST_HEAD) -> DataFrame:
    """Conversations that branch off from the first one of their family: conv_id, path, sizes.

    ``path`` strings together a 16-byte digest of each turn's role and text, ``sizes`` has the
    texts' bytes.  A conversation starts with the first turns of the family's first one, up to
    ``longest_head`` by a checksum of its id, and goes on with its own turns after as many.
    Turns are in order of ``turn``, null first, and equal ones by digest.  Null roles and texts
    are empty; rows without a conv_id are left out.  A conversation's digests meet in one row.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary"), 256)
    turns = (conversations.where("conv_id is not null")
             .select((F.col("conv_id") - F.col("conv_id") % family).alias("_family"), "conv_id",
                     F.struct("turn", F.substring(digest, 1, 2 * _DIGEST).alias("digest"),
                              F.octet_length(text).cast("bigint").alias("size")).alias("_turn")))
    own = (turns.repartition("_family").groupBy("_family", "conv_id")
           .agg(F.sort_array(F.collect_list("_turn")).alias("_own")))
    first = F.first(F.when(F.col("conv_id") == F.col("_family"), F.col("_own")), ignorenulls=True)
    head = (F.crc32(F.col("conv_id").cast("string").cast("binary")) % (longest_head + 1)).cast("int")
    whole = (own.withColumn("_first", first.over(Window.partitionBy("_family"))).withColumn("_head", head)
             .withColumn("_turns", F.concat(F.coalesce(F.slice("_first", 1, F.col("_head")), F.slice("_own", 1, 0)),
                                            F.slice("_own", F.col("_head") + 1, F.size("_own")))))
    return whole.select("conv_id", F.unhex(F.array_join("_turns.digest", "")).alias("path"),
                        F.col("_turns.size").alias("sizes"))


def distinct_paths(rebuilt: DataFrame) -> DataFrame:
    """Equal conversations as one: path, sizes, members, least (id), ends (hash of the ids in order).

    Ids are listed in short runs where they lie; the hash then reads one row per run, in order.
    """
    runs = (rebuilt.groupBy("path", F.shiftright("conv_id", _ID_BITS).alias("run"))
            .agg(F.first("sizes").alias("sizes"), F.sort_array(F.collect_list("conv_id")).alias("ids"))
            .select("path", "run", "sizes", F.size("ids").alias("members"), F.col("ids")[0].alias("least"),
                    F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids")))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current: dict | None = None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                ids = row.pop("ids").encode()
                if current and row["path"] == current["path"]:
                    current["members"] += row["members"]
                    current["ends"].update(b"," + ids)
                else:
                    done += [current] if current else []
                    current = row | {"ends": hashlib.sha256(ids)}
            yield listed(done)
        yield listed([current] if current else [])

    def listed(rows: list[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({
            "path": pa.array([r["path"] for r in rows], pa.binary()), "sizes": pa.array([r["sizes"] for r in rows], _LISTS),
            "members": pa.array([r["members"] for r in rows], pa.int64()), "least": pa.array([r["least"] for r in rows], pa.int64()),
            "ends": pa.array([r["ends"].hexdigest() for r in rows], pa.string())})

    return (runs.repartition("path").sortWithinPartitions("path", "run")
            .mapInArrow(finish, "path binary, sizes array<bigint>, members bigint, least bigint, ends string"))


class Run:
    """The tree of a sorted run of strands: distinct paths of turns with values for all nodes on them."""

    def __init__(self, strands: pa.Table):
        self._column = {name: strands.column(name).combine_chunks() for name in strands.column_names}
        turns = pc.list_value_length(self._column["sizes"]).to_numpy().astype(np.int64)
        digests = np.frombuffer(b"".join(self._column["path"].to_pylist()), np.uint64).reshape(-1, _DIGEST // 8)
        nodes = turns + 1  # with the root
        shared = self._shared_nodes(digests, turns)
        new = nodes - shared
        ends = np.cumsum(new)
        self.count = int(ends[-1])
        self.depth = np.arange(self.count) + np.repeat(shared - ends + new, new)
        steps = np.stack([np.r_[0, nodes[:-1] - shared[1:]], new], axis=1).ravel()
        opening = np.repeat(np.tile([False, True], len(nodes)), steps)
        self.tree = Parentheses(np.r_[opening, np.zeros(nodes[-1], bool)])

        self._by_depth = np.argsort(self.depth, kind="stable")
        self._keys = self.depth[self._by_depth] * self.count + self._by_depth
        self.parent = self._last(self.depth - 1, np.arange(self.count))
        self.parent[0] = 0
        self._starts = np.r_[0, np.cumsum(nodes)]
        at = np.arange(self._starts[-1]) - np.repeat(self._starts[:-1], nodes)
        self._places = self._last(at, np.repeat(ends, nodes))
        self.size = np.zeros(self.count, np.int64)
        self.size[self._places[at > 0]] = self._values("sizes")

    @staticmethod
    def _shared_nodes(digests: np.ndarray, turns: np.ndarray) -> np.ndarray:
        """For every strand how many nodes the one before it has as well."""
        strand = np.repeat(np.arange(len(turns)), turns)
        at = np.arange(len(strand)) - np.repeat(np.cumsum(turns) - turns, turns)
        before = turns[strand - 1]
        same = (strand > 0) & (at < before)
        places = np.flatnonzero(same)
        same[places] = (digests[places] == digests[places - before[places]]).all(axis=1)
        shared = turns + 1
        np.minimum.at(shared, strand[~same], at[~same] + 1)
        shared[0] = 0
        return shared

    def _values(self, name: str) -> np.ndarray:
        return self._column[name].flatten().to_numpy(zero_copy_only=False)

    def _last(self, depth: np.ndarray, before: np.ndarray) -> np.ndarray:
        """The last node of a depth that stands before another place."""
        return self._by_depth[np.searchsorted(self._keys, depth * self.count + before) - 1]

    def nodes_of(self, strand: int) -> np.ndarray:
        """The nodes on a strand, from the root on."""
        return self._places[self._starts[strand]:self._starts[strand + 1]]

    def hanging(self, name: str) -> np.ndarray:
        """Per node what the strands say hangs on it."""
        total = np.zeros(self.count, np.int64)
        np.add.at(total, self._places, self._values(name))
        return total

    def own_least(self) -> np.ndarray:
        least = np.full(self.count, _NOBODY)
        np.minimum.at(least, self._places, self._values("least"))
        return least

    def least_below(self, least: np.ndarray) -> np.ndarray:
        """The smallest value in every node's subtree, handed up from the deepest nodes."""
        least = least.copy()
        steps = np.flatnonzero(np.diff(self.depth[self._by_depth])) + 1
        for nodes in reversed(np.split(self._by_depth, steps)[1:]):
            np.minimum.at(least, self.parent[nodes], least[nodes])
        return least

    def ends(self) -> np.ndarray:
        found, values = np.full(self.count, None, object), self._values("ends")
        there = np.flatnonzero([value is not None for value in values])
        found[self._places[there]] = values[there]
        return found

    def names(self, strands: range | set[int]) -> np.ndarray:
        """Digests that name the strands' nodes alike in every run."""
        found = np.full(self.count, None, object)
        for strand in strands:
            digest, path = hashlib.sha256(), self._column["path"][strand].as_py()
            for at, node in enumerate(self.nodes_of(strand)):
                found[node] = digest.digest()[:_DIGEST]
                digest.update(path[at * _DIGEST:(at + 1) * _DIGEST])
        return found

    def strand(self, strand: int, values: dict[str, np.ndarray], told: np.ndarray) -> dict:
        """A strand with new values for its nodes; those that another strand has ``told`` have none."""
        nodes = self.nodes_of(strand)
        empty = {"least": _NOBODY, "ends": None}
        return {"path": self._column["path"][strand].as_py(), "sizes": self.size[nodes[1:]].tolist()} | {
            name: [empty.get(name, 0) if told[node] else value[node] for node in nodes.tolist()]
            for name, value in values.items()}


def join_run(strands: pa.Table, whole: bool, named: bool) -> Iterator[pa.RecordBatch]:
    """The finished nodes of a run, and its two open strands unless the run is the ``whole`` tree."""
    run, last = Run(strands), len(strands) - 1
    is_open = np.zeros(run.count, bool)
    if not whole:
        is_open[run.nodes_of(0)] = is_open[run.nodes_of(last)] = True
    hanging = {name: run.hanging(name) for name in _COUNTS}
    own_least, ends = run.own_least(), run.ends()
    least = run.least_below(own_least)
    below = {"members": run.tree.subtree_sums(hanging["members"])}
    below["children"] = hanging["children"] + np.bincount(run.parent[1:], minlength=run.count)
    leaf = run.tree.is_leaf() & (hanging["children"] == 0) & ~is_open
    below["leaves"] = run.tree.subtree_sums(leaf + hanging["leaves"])
    repeats = np.where(is_open, 0, (below["members"] - 1) * run.size)
    below["saved"] = run.tree.subtree_sums(repeats + hanging["saved"])

    names = run.names(range(last + 1) if named else {0, last})
    done = np.flatnonzero(~is_open)
    up = run.parent[done]
    node = pa.StructArray.from_arrays([
        pa.array(least[done]), pa.array(run.depth[done]), pa.array(least[up], mask=is_open[up] | (done == 0)),
        *[pa.array(below[name][done]) for name in _COUNTS],
        pa.array([value or _NO_ENDS for value in ends[done]], pa.string()),
        pa.array(names[done], pa.binary()), pa.array(np.where(is_open[up], names[up], None), pa.binary()),
    ], fields=list(_ARROW["node"]))
    yield pa.RecordBatch.from_arrays([node, pa.nulls(len(node), _ARROW["strand"])], ["node", "strand"])
    if whole:
        return

    top = done[is_open[up]]
    for name in _COUNTS:
        np.add.at(hanging[name], run.parent[top], 1 if name == "children" else below[name][top])
    np.minimum.at(own_least, run.parent[top], least[top])
    values, told = hanging | {"least": own_least, "ends": ends}, np.zeros(run.count, bool)
    spines = [run.strand(0, values, told)]
    if last:
        told[run.nodes_of(0)] = True
        spines.append(run.strand(last, values, told))
    yield pa.RecordBatch.from_arrays([pa.nulls(len(spines), _ARROW["node"]), pa.array(spines, _ARROW["strand"])],
                                     ["node", "strand"])


def runs_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Consecutive strands with about ``RUN_TURNS`` turns together."""
    held, turns, strands = [], 0, 0
    for batch in batches:
        upto = np.r_[0, np.cumsum(pc.list_value_length(batch.column("sizes")).to_numpy().astype(np.int64) + 1)]
        at = 0
        while at < len(batch):
            to = max(at + 1, int(np.searchsorted(upto, upto[at] + RUN_TURNS - turns, "right")) - 1)
            held.append(batch.slice(at, to - at))
            turns, strands, at = turns + upto[to] - upto[at], strands + to - at, to
            if turns >= RUN_TURNS and strands >= _RUN_LEAST:
                yield pa.Table.from_batches(held)
                held, turns, strands = [], 0, 0
    if held:
        yield pa.Table.from_batches(held)


def prefix_tree(conversations: DataFrame) -> DataFrame:
    """Every distinct sequence of first turns of the rebuilt conversations, the empty one too.

    Columns: conv_id (smallest member), depth, parent_conv_id, n_convs (members), n_children,
    n_leaves (nodes without children in the subtree), saved_tokens (over the subtree, the bytes
    of each node's text times its members but one) and ends_sha256 (of the comma-joined ids of
    the members without further turns).  How conversations are rebuilt, and what nulls and
    repeated rows mean, is told at ``rebuilt_conversations``.  No conversations, no nodes.
    """
    paths = materialized(distinct_paths(rebuilt_conversations(conversations)))
    turns = F.size("sizes")

    def at_end(value, others) -> F.Column:
        return F.concat(F.array_repeat(others, turns), F.array(value))

    none = F.lit(0).cast("bigint")
    strands = paths.select(
        "path", "sizes", at_end(F.col("members"), none).alias("members"),
        *[at_end(none, none).alias(name) for name in _COUNTS[1:]],
        at_end(F.col("least"), F.lit(_NOBODY)).alias("least"),
        at_end(F.col("ends"), F.lit(None).cast("string")).alias("ends"))
    levels: list[DataFrame] = []
    whole = False
    while not whole:
        if levels:
            count, size = strands.agg(F.count(F.lit(1)), F.sum(turns + 1)).first()
            runs = min(-(-(size or 0) // RUN_TURNS), count // _RUN_LEAST)
            whole = runs <= 1
            dealt = strands.repartition(1) if whole else strands.repartitionByRange(runs, "path")
        else:
            dealt = strands.repartitionByRange("path")

        def join(batches, whole=whole, named=bool(levels)):
            for run in runs_of(batches):
                yield from join_run(run, whole, named)

        level = materialized(dealt.sortWithinPartitions("path").mapInArrow(
            join, f"node struct<{_ddl(_NODE)}>, strand struct<{_ddl(_STRAND)}>"))
        levels.append(level.where("node is not null").select("node.*"))
        strands = level.where("strand is not null").select("strand.*")

    nodes = reduce(DataFrame.union, levels)
    parents = reduce(DataFrame.union, levels[1:]).select(F.col("name").alias("parent_name"), F.col("conv_id").alias("_parent"))
    waiting = nodes.where("parent_name is not null").join(parents, "parent_name")
    columns = [name.split()[0] for name in _NODE.split(", ")[:8]]
    return nodes.where("parent_name is null").select(*columns).union(
        waiting.withColumn("parent_conv_id", F.col("_parent")).select(*columns))


def _ddl(columns: str) -> str:
    return ", ".join(column.replace(" ", ": ", 1) for column in columns.split(", "))


def run_prefix_tree(spark: SparkSession, base_dir: str) -> DataFrame:
    """The prefix tree of all conversations."""
    return prefix_tree(read_corpus(spark, base_dir, "conversations"))
