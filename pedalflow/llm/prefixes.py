"""Prefix trie of conversations: where they part, and how many words their shared beginnings repeat.

Truncation peeling: from the longest conversations down, those that end at a depth join
the nodes that survive from below, equal prefixes are merged, and each loses its last
turn.  A node's figures are complete when it is found, in one pass over all prefixes.

Conversations are sorted by their turns first, so equal prefixes are neighbours and each
run of rows is peeled alone.  Only prefixes of the first and the last conversation of a
run can reach into other runs; these few are merged and peeled once more at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalflow.llm.batches import written

#: One turn in a path: a digest of its role and text, then its number of words.
TURN = np.dtype([("a", ">u8"), ("b", ">u8"), ("words", ">u4")])

#: Bytes of paths that are peeled at once.
RUN_BYTES = 16 << 20

#: Conversation ids that one row holds on the way to their node.
JOINED_IDS = 20_000

#: What ``ends_sha256`` is where no conversation ends.
NOTHING = hashlib.sha256().hexdigest()

SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
COLUMNS = ["conv_id", "depth", "parent_conv_id", *SUMS, "ends_sha256"]
NODE = f"conv_id long, depth long, parent_conv_id long, {', '.join(f'{c} long' for c in SUMS)}, ends_sha256 string"

#: A prefix that other runs may share has a digest (``node``); so has a parent of that kind.
PEELED = f"{NODE}, words long, run long, node binary, parent binary"


def gathered(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id`` with its ``turns`` in order (null first; ties by role, then text)."""
    return turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))


def paths(conversations: DataFrame) -> DataFrame:
    """``path``, the turns of each conversation as bytes in the form of ``TURN``, and ``conv_id``."""
    def turn(t):
        role, text = (F.coalesce(t[name], F.lit("")) for name in ("role", "text"))
        digest = F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"), 256)
        n_words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))
        return F.concat(F.substring(digest, 1, 32), F.lpad(F.hex(n_words), 8, "0"))

    turns = F.coalesce(F.array_join(F.transform("turns", turn), ""), F.lit(""))
    return conversations.where("conv_id is not null").select(F.unhex(turns).alias("path"), F.col("conv_id").cast("long"))


def rows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of all batches as tuples."""
    return chain.from_iterable(zip(*(c.to_pylist() for c in batch.columns)) for batch in batches)


def join_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted rows of one path as few rows with their ids joined, so copies of a conversation travel together."""
    def joined():
        for path, same in groupby(rows_of(batches), key=lambda row: row[0]):
            while ids := [conv_id for _, conv_id in islice(same, JOINED_IDS)]:
                yield {"path": path, "conv_id": ids[0], "n": len(ids), "ids": ",".join(map(str, ids))}

    rows = joined()
    while some := list(islice(rows, 1000)):
        yield pa.RecordBatch.from_pylist(some)


def leading_turns_shared(turns: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """How many leading turns each path (``sizes`` turns from ``first`` on) has in common with the one before it."""
    shared = np.minimum(sizes, np.append(0, sizes[:-1]))
    path = np.repeat(np.arange(len(sizes)), shared)
    at = np.arange(len(path)) - np.repeat(np.cumsum(shared) - shared, shared)
    here, before = turns[first[path] + at], turns[first[path - 1] + at]
    differs = np.flatnonzero((here["a"] != before["a"]) | (here["b"] != before["b"]))
    np.minimum.at(shared, path[differs], at[differs])
    return shared


def prefix_digests(path: bytes) -> np.ndarray:
    """A digest of every prefix of ``path``, by depth."""
    state = hashlib.sha256()
    found = [state.digest()[:16]]
    for at in range(0, len(path), TURN.itemsize):
        state.update(path[at:at + TURN.itemsize])
        found.append(state.digest()[:16])
    return np.array(found, object)


def peel(run: int, found: list[tuple[bytes, int, int, str]]) -> Iterator[pd.DataFrame]:
    """The nodes of sorted, distinct paths, each with its smallest conversation, their number and the digest of their ids.

    Yields the nodes of each depth, deepest first, once their parents are known.  Nodes
    with a ``node`` digest may go on in other runs and hold only what this run adds.
    """
    texts, conv_id, n_convs, ends = (list(x) for x in zip(*found))
    sizes = np.array([len(t) // TURN.itemsize for t in texts])
    turns, first = np.frombuffer(b"".join(texts), TURN), np.cumsum(sizes) - sizes
    shared = leading_turns_shared(turns, first, sizes)
    whole = pd.DataFrame({"path": np.arange(len(texts)), "conv_id": conv_id, "n_convs": n_convs, "n_children": 0,
                          "n_leaves": 0, "saved_tokens": 0, "ends_sha256": ends})
    ended = dict(iter(whole.groupby(sizes)))
    edges = {0: prefix_digests(texts[0]), len(texts) - 1: prefix_digests(texts[-1])}
    below = whole[:0].assign(node=None)
    for depth in range(sizes.max(), -1, -1):
        closed = below["node"].isna()
        up = below.drop(columns="node").assign(n_children=closed.astype(int), ends_sha256=NOTHING)
        up.loc[~closed, ["n_convs", "n_leaves", "saved_tokens"]] = 0
        level = pd.concat([up, ended[depth]]) if depth in ended else up
        level = level.sort_values("path")
        places = level["path"].to_numpy()
        starts = np.flatnonzero(np.append(True, shared[places[1:]] < depth))
        nodes = level.iloc[starts].reset_index(drop=True)
        nodes[SUMS] = np.add.reduceat(level[SUMS].to_numpy(), starts)
        nodes["conv_id"] = np.minimum.reduceat(level["conv_id"].to_numpy(), starts)
        nodes = nodes.assign(depth=depth, words=turns["words"][first[nodes["path"]] + depth - 1].astype(int) if depth else 0,
                             run=run, node=None, parent=None, parent_conv_id=None)
        node_at = lambda path: np.searchsorted(places[starts], path, side="right") - 1
        for path, digests in edges.items():
            if depth < len(digests):
                nodes.loc[node_at(path), "node"] = digests[depth]
        finish(nodes, nodes["node"].isna())
        if len(below):
            over = nodes.iloc[node_at(below["path"])]
            yield below.assign(parent=over["node"].to_numpy(), parent_conv_id=over["conv_id"].to_numpy())
        below = nodes
    yield below


def finish(nodes: pd.DataFrame, which: pd.Series) -> None:
    """Completes the figures of those nodes whose children have all been added."""
    nodes.loc[which & (nodes["n_children"] == 0), "n_leaves"] = 1
    nodes.loc[which, "saved_tokens"] += (nodes["n_convs"] - 1) * nodes["words"]


def peel_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Peels sorted rows of ``join_ids`` in runs of bounded size; a path is never split."""
    schema = pa.schema([(name, {"string": pa.string(), "binary": pa.binary()}.get(kind, pa.int64()))
                        for name, kind in (c.split() for c in PEELED.split(", "))])

    def distinct():
        for path, same in groupby(rows_of(batches), key=lambda row: row[0]):
            smallest, total, ids = None, 0, hashlib.sha256()
            for _, conv_id, n, text in same:
                ids.update(("," if total else "").encode() + text.encode())
                smallest, total = conv_id if smallest is None else smallest, total + n
            yield path, smallest, total, ids.hexdigest()

    def runs():
        run, size = [], 0
        for row in distinct():
            run.append(row)
            size += len(row[0]) + 100
            if size > RUN_BYTES:
                yield run
                run, size = [], 0
        if run:
            yield run

    for i, run in enumerate(runs()):
        for nodes in peel((TaskContext.get().partitionId() << 32) + i, run):
            yield pa.RecordBatch.from_pandas(nodes[schema.names], schema, preserve_index=False)


def peel_shared(parts: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Merges what the runs hold of nodes at their edges and peels these; one row for each run and node, the ``main`` one first."""
    parts = list(parts)
    if not parts:
        return
    rows = pd.concat(parts)
    rows["ends_sha256"] = rows["ends_sha256"].replace(NOTHING, "")
    how = dict.fromkeys(SUMS, "sum") | {"conv_id": "min", "ends_sha256": "max"} | dict.fromkeys(["depth", "words", "parent"], "first")
    nodes = rows.groupby("node").agg(how)
    nodes["ends_sha256"] = nodes["ends_sha256"].replace("", NOTHING)
    for depth in range(nodes["depth"].max(), -1, -1):
        level = nodes["depth"] == depth
        finish(nodes, level)
        if depth:
            up = nodes[level].assign(n_children=1).groupby("parent").agg(dict.fromkeys(SUMS, "sum") | {"conv_id": "min"})
            nodes.loc[up.index, SUMS] += up[SUMS]
            nodes.loc[up.index, "conv_id"] = np.minimum(nodes.loc[up.index, "conv_id"], up["conv_id"])
    nodes["parent_conv_id"] = nodes["conv_id"].reindex(nodes["parent"]).astype("Int64").to_numpy()
    found = rows[["run", "node"]].assign(main=~rows["node"].duplicated()).merge(nodes, left_on="node", right_index=True)
    yield found[["run", "node", "main", *COLUMNS]]


def prefix_nodes(conversations: DataFrame) -> DataFrame:
    """Every distinct sequence of leading turns (role and text) that conversations start with, from the empty one on.

    ``conversations`` has one row per ``conv_id`` with its ``turns``, an array of structs
    with ``role`` and ``text`` (null: empty; other fields and columns are ignored), as
    ``gathered`` makes them.  Rows without an id are left out; without or with null turns
    a conversation belongs to the root alone.  Returns for each node its smallest ``conv_id``, ``depth``, the
    ``parent_conv_id``, ``n_convs`` that start with it, ``n_children``, ``n_leaves`` below
    it (itself, if childless), ``saved_tokens`` (words that a cache of shared prefixes
    need not repeat, over the whole subtree) and ``ends_sha256``, the digest of the
    ascending ids of conversations that end there.

    Copies of a conversation are spread by id and joined before they meet, and a prefix
    that many conversations share is split over runs.  One conversation's turns must fit
    into a row; of long texts only digests travel.  The last step holds, for each 16 MB
    of digests, the prefixes of two conversations in one task.
    """
    found = paths(conversations).repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    joined = found.mapInArrow(join_ids, "path binary, conv_id long, n long, ids string")
    ordered = joined.repartitionByRange("path").sortWithinPartitions("path", "conv_id")
    peeled = written(ordered.mapInArrow(peel_runs, PEELED), "prefixes")
    edges = peeled.where("node is not null").repartition(1).mapInPandas(peel_shared, f"run long, node binary, main boolean, {NODE}")
    edges = written(edges, "shared-prefixes")
    inner = peeled.where("node is null")
    over = edges.select("run", F.col("node").alias("parent"), F.col("conv_id").alias("over_conv_id"))
    at_edge = inner.where("parent is not null").join(over, ["run", "parent"]).withColumn("parent_conv_id", F.col("over_conv_id"))
    return inner.where("parent is null").select(COLUMNS).unionByName(at_edge.select(COLUMNS)).unionByName(
        edges.where("main").select(COLUMNS))
