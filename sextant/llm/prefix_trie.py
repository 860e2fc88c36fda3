"""Prefix trie of conversations: which openings many conversations share.

A conversation is a row of turn numbers.  Rows are dealt into shards by their
order, so a node of the trie, all conversations with one opening, is a run of
rows.  A shard makes padded matrices of its rows, sorts them, and finds where
nodes start from the columns in which neighbouring rows first differ.  Nodes
that run over the edge of a shard are put together from their pieces.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sextant.llm.tables import saved
from sextant.session import ship_library

# Turns in a shard: it is handled in memory, at about 100 bytes a turn.
TURNS_PER_SHARD = 500_000
# Columns of a matrix; longer rows take several.
WIDTH = 8

PIECES = """depth int, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long,
saved_tokens long, ends array<long>, length long, node binary, parent binary, shard int"""


def _matrix(turn: np.ndarray, first: np.ndarray, length: np.ndarray, rows: np.ndarray, start: int) -> np.ndarray:
    """Turns ``start`` to ``start + WIDTH`` of some rows, padded with 0."""
    at = start + np.arange(WIDTH)
    inside = at < length[rows][:, None]
    return np.where(inside, turn[np.where(inside, first[rows][:, None] + at, 0)], 0) if len(turn) else inside.astype(np.int64)


def sorted_rows(turn: np.ndarray, first: np.ndarray, length: np.ndarray, name: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of rows by their turns and then by name, and for each sorted
    row the number of leading turns that it shares with the one before.

    Turn numbers are above 0, a row holds ``length`` of them from ``first`` on,
    and a row comes before the longer ones that it begins.
    """
    by_name = np.argsort(name, kind="stable")
    order = np.empty(0, dtype=np.int64)
    top = -(-int(length.max(initial=0)) // WIDTH) * WIDTH
    for start in range(top - WIDTH, -1, -WIDTH):  # the last columns first: later sorts keep their order
        ending = by_name[(length[by_name] > start) & (length[by_name] <= start + WIDTH)]
        rows = np.concatenate([ending, order])
        order = rows[np.lexsort(_matrix(turn, first, length, rows, start).T[::-1])]
    order = np.concatenate([by_name[length[by_name] == 0], order])
    shared = np.zeros(len(order), dtype=np.int64)
    pairs = np.arange(1, len(order))
    for start in range(0, top, WIDTH):
        pairs = pairs[(length[order[pairs]] > start) & (length[order[pairs - 1]] > start)]
        change = _matrix(turn, first, length, order[pairs], start) != _matrix(turn, first, length, order[pairs - 1], start)
        same = (~np.logical_or.accumulate(change, axis=1)).sum(axis=1)
        shared[pairs] += same
        pairs = pairs[same == WIDTH]
    shared[1:] = np.minimum(shared[1:], np.minimum(length[order[1:]], length[order[:-1]]))
    return order, shared


def _digests(row: np.ndarray, depth: int) -> list[bytes]:
    """A name for each of the first openings of a row, the empty one included."""
    state = hashlib.blake2b(digest_size=16)
    out = [state.digest()]
    for turn in row[:depth]:
        state.update(turn.tobytes())
        out.append(state.digest())
    return out


def shard_nodes(shard: pa.Table) -> Iterator[pa.RecordBatch]:
    """The nodes of one shard, the deepest first.

    ``before`` and ``after`` say how many leading turns the first and last row
    share with the neighbouring shards, -1 if there is none.  Nodes up to there
    are pieces: they have a name, and their sums leave out such nodes.
    """
    number, before, after = (shard["shard"][0].as_py(), shard["before"][0].as_py(), shard["after"][0].as_py())
    paths, sizes = shard["path"].combine_chunks(), shard["lengths"].combine_chunks()
    flat = np.ascontiguousarray(paths.flatten().to_numpy().reshape(-1, 2))
    size = sizes.flatten().to_numpy()
    length = np.diff(sizes.offsets.to_numpy()).astype(np.int64)
    first = np.cumsum(length) - length
    name = shard["conv_id"].to_numpy()
    # turns numbered from 1 in the order of their hashes
    by_hash = np.lexsort((flat[:, 1], flat[:, 0]))
    new = np.ones(len(flat), dtype=bool)
    new[1:] = (flat[by_hash[1:]] != flat[by_hash[:-1]]).any(axis=1)
    turn = np.empty(len(flat), dtype=np.int64)
    turn[by_hash] = np.cumsum(new)
    order, shared = sorted_rows(turn, first, length, name)
    name, length, first = name[order], length[order], first[order]
    shared[0] = -1
    heads = _digests(flat[first[0] :], before) if before >= 0 else []
    tails = _digests(flat[first[-1] :], after) if after >= 0 else []

    leaves, spared, child = (np.zeros(len(name), dtype=np.int64) for _ in range(3))
    deep = np.argsort(-length, kind="stable")
    reach = np.searchsorted(-length[deep], -np.arange(int(length[deep[0]]) + 1), side="right")
    top: dict[int, int] = {}
    inner: list[tuple[int, np.ndarray, dict]] = []
    for depth in range(len(reach) - 1, -1, -1):
        rows = np.sort(deep[: reach[depth]])  # those of so many turns, in order
        at = np.flatnonzero(shared[rows] < depth)
        start = rows[at]
        total = lambda x: np.add.reduceat(x[rows], at)
        n = np.diff(np.append(at, len(rows)))
        open_head, open_tail = depth <= before, depth <= after
        whole = np.ones(len(at), dtype=bool)
        whole[0] &= not open_head
        whole[-1] &= not open_tail
        children = total(child)
        chars = size[first[start] + depth - 1].astype(np.int64) if depth else np.zeros(len(at), dtype=np.int64)
        sums = total(leaves) + (whole & (children == 0)), total(spared) + np.where(whole, (n - 1) * chars, 0)
        leaves[rows] = spared[rows] = child[rows] = 0
        leaves[start], spared[start], child[start] = *sums, whole
        least = np.minimum.reduceat(name[rows], at)
        key = np.full(len(at), None, dtype=object)
        if open_tail:
            key[-1] = tails[depth]
        if open_head:
            key[0] = heads[depth]
        ending = length[rows] == depth
        ends = pa.ListArray.from_arrays(np.append(0, np.cumsum(np.add.reduceat(ending.astype(np.int32), at))).astype(np.int32), name[rows[ending]])
        inner.append((depth, start, {"conv_id": least, "n_convs": n, "n_children": children, "n_leaves": sums[0],
                                     "saved_tokens": sums[1], "ends": ends, "length": chars, "node": key}))
        if len(inner) > 1:
            yield _batch(number, inner.pop(0), start, least, key)
    yield _batch(number, inner.pop(), None, None, None)


def _batch(number: int, level: tuple[int, np.ndarray, dict], above: np.ndarray | None, least, key) -> pa.RecordBatch:
    """The nodes of one depth with their parents, those that start at the last
    of the rows ``above`` not after their own."""
    depth, start, columns = level
    n = len(start)
    parent = np.searchsorted(above, start, side="right") - 1 if above is not None else None
    name = np.full(n, None, dtype=object) if parent is None else key[parent]
    absent = np.ones(n, dtype=bool) if parent is None else np.not_equal(name, None)
    columns |= {
        "depth": np.full(n, depth, dtype=np.int32),
        "parent_conv_id": pa.array(np.zeros(n, dtype=np.int64) if parent is None else least[parent], mask=absent),
        "parent": name,
        "shard": np.full(n, number, dtype=np.int32),
    }
    names = [x.split()[0] for x in PIECES.split(",")]
    kinds = {"node": pa.binary(), "parent": pa.binary()}
    return pa.RecordBatch.from_arrays([x if isinstance(x := columns[c], pa.Array) else pa.array(x, type=kinds.get(c)) for c in names], names)


def _shared_turns(a, b):
    """Leading turns, two hashes each, that two paths have in common."""
    differs = F.array_position(F.zip_with(a, b, lambda x, y: ~x.eqNullSafe(y)), True)
    return F.when(differs == 0, F.size(a) / 2).otherwise(F.floor((differs - 1) / 2)).cast("int")


def prefix_trie(
    messages: DataFrame, conversations: DataFrame | None = None, turns_per_shard: int = TURNS_PER_SHARD
) -> tuple[DataFrame, DataFrame]:
    """The trie of all conversations' openings, as two tables.

    ``messages`` has conv_id, turn, role and text; other columns are ignored.
    ``conversations`` may list more conv_ids, for conversations without a turn.

    Nodes: every distinct sequence of first turns (role and text), the empty one
    of depth 0 included.  A node is known by its least conv_id and its depth.
    parent_conv_id goes with depth - 1; n_convs conversations begin so;
    n_children nodes are one turn longer; n_leaves nodes at or below it have no
    child; saved_tokens sums, over the nodes at and below it, the code points of
    the node's last text times all its conversations but one: what needn't be
    computed anew if openings are shared.

    Ends: conv_id and depth of a node, and in ``ends`` the conversations that
    have no turn after it, ascending; a node has a row for each ``shard`` that
    holds some.

    Turns count in the order of ``turn``, a null one first, and those of one turn
    in an order of their own content.  Null roles and texts count as empty.
    Equal messages all count.  Messages without a conv_id are left out.  No
    conversations give no nodes.  Two different turns are told apart by 128 bits
    of hash.  A conversation's hashes, 20 bytes a turn, are one row.
    """
    spark = messages.sparkSession
    said = [F.coalesce(F.col(c), F.lit("")) for c in ("role", "text")]
    content = F.struct("turn", F.xxhash64(*said).alias("a"), F.xxhash64(F.lit(1), *said).alias("b"), F.char_length(said[1]).alias("length"))
    turns = messages.select("conv_id", content.alias("said"))
    if conversations is not None:
        turns = turns.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    rows = turns.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said")).select(
        F.col("conv_id").cast("long"),
        F.flatten(F.transform("said", lambda t: F.array(t["a"], t["b"]))).alias("path"),
        F.transform("said", lambda t: t["length"]).alias("lengths"),
    )
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-messages.count() // turns_per_shard))
    # the shards' order is that of the paths, and equal paths may fall to several shards
    dealt = saved(rows.repartitionByRange(parts, "path", "conv_id").withColumn("shard", F.spark_partition_id()), "trie_rows")
    by_shard = Window.orderBy("shard")  # a row per shard
    edges = dealt.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last")).select(
        "shard",
        F.coalesce(_shared_turns(F.lag("last").over(by_shard), F.col("first")), F.lit(-1)).alias("before"),
        F.coalesce(_shared_turns(F.col("last"), F.lead("first").over(by_shard)), F.lit(-1)).alias("after"),
    )
    ship_library(spark)
    make = lambda shard: pa.Table.from_batches(shard_nodes(shard)).combine_chunks()
    pieces = saved(dealt.join(edges, "shard").groupBy("shard").applyInArrow(make, PIECES), "trie_pieces")
    joined = _joined(pieces, edges.select("shard"))

    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    inner = pieces.where("node is null")
    above = joined.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    below = inner.where("parent is not null").select(*columns, "parent").unionByName(joined.select(*columns, "parent"))
    below = below.join(above, "parent", "left").withColumn("parent_conv_id", F.col("above"))
    nodes = inner.where("parent is null").select(columns).unionByName(below.select(columns))

    some = pieces.where(F.size("ends") > 0)
    ends = some.where("node is null").select("conv_id", "depth", "shard", "ends").unionByName(
        some.select("node", "depth", "shard", "ends").join(joined.select("node", "conv_id"), "node").select("conv_id", "depth", "shard", "ends")
    )
    return nodes, ends


def _joined(pieces: DataFrame, shards: DataFrame) -> DataFrame:
    """The nodes that lie in several shards, from their pieces.

    Pieces hold the sums over the nodes below that lie in one shard.  What is
    missing are such nodes among themselves.  Those that first appear in one
    shard are all openings of its last row, so the ones below a node are the
    deeper ones of its first shard, and all that first appear in the shards
    between its first and its last.
    """
    whole = pieces.where("node is not null").groupBy("node").agg(
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
        *[F.min(c).alias(c) for c in ("conv_id", "depth", "length", "parent")],
        F.min("shard").alias("head"),
        F.max("shard").alias("tail"),
    )
    children = whole.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("more"))
    whole = saved(
        whole.join(children, "node", "left")
        .withColumn("n_children", F.col("n_children") + F.coalesce("more", F.lit(0)))
        .withColumn("leaf", (F.col("n_children") == 0).cast("long"))
        .withColumn("spared", (F.col("n_convs") - 1) * F.col("length")),
        "trie_joined",
    )
    new = whole.groupBy(F.col("head").alias("shard")).agg(F.sum("leaf").alias("leaf"), F.sum("spared").alias("spared"))
    by_shard = Window.orderBy("shard")  # a row per shard
    so_far = shards.join(new, "shard", "left").select(
        "shard",
        *[F.coalesce(F.sum(c).over(by_shard), F.lit(0)).alias(f"{c}_to") for c in ("leaf", "spared")],
        *[F.coalesce(c, F.lit(0)).alias(f"{c}_at") for c in ("leaf", "spared")],
    )
    head = so_far.select(F.col("shard").alias("head"), F.col("leaf_to").alias("leaf_head"), F.col("spared_to").alias("spared_head"))
    tail = so_far.select(
        F.col("shard").alias("tail"), (F.col("leaf_to") - F.col("leaf_at")).alias("leaf_tail"), (F.col("spared_to") - F.col("spared_at")).alias("spared_tail")
    )
    deeper = Window.partitionBy("head").orderBy(F.desc("depth"))
    return (
        whole.withColumn("leaf", F.sum("leaf").over(deeper))
        .withColumn("spared", F.sum("spared").over(deeper))
        .join(head, "head")
        .join(tail, "tail")
        .withColumn("n_leaves", F.col("n_leaves") + F.col("leaf") + F.col("leaf_tail") - F.col("leaf_head"))
        .withColumn("saved_tokens", F.col("saved_tokens") + F.col("spared") + F.col("spared_tail") - F.col("spared_head"))
        .withColumn("parent_conv_id", F.lit(None).cast("long"))
    )
