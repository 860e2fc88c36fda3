"""Graph operators over an edge table (src, dst): adjacency parsing, degree
counts and breadth-first search by frontier joins.

Searches run one join per level against edges stored in buckets.  Each new frontier is
checkpointed to the shared folder, so the plan of level k never contains the
plans of the levels before it and a lost executor recomputes one level at
most.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sextant.session import run_dir, shared_dir, ship_library

# The edges of a vertex are dealt into so many groups, so that a hub's are
# followed by several tasks; a frontier vertex is copied to each.
HUB_GROUPS = 16

# Page rank deals the vertices into so many blocks, and the edges into a cell for
# every two blocks.  A round moves each score once per block.
RANK_BLOCKS = 8
# Edges in one row of a cell.
CELL_EDGES = 1 << 20


def adjacency_to_edges(lines: DataFrame, line: str = "line") -> DataFrame:
    """(src, dst) for every neighbour token of every adjacency line.

    A line is split at spaces (empty tokens dropped); its first token is the
    vertex and each further token one directed edge.  Repeats and self loops
    are kept; a line with a single token gives nothing.
    """
    # trimming and splitting at runs of spaces leaves no empty tokens, so
    # the neighbours are simply every token after the first
    tokens = F.split(F.trim(F.col(line)), " +")
    return lines.select(
        F.get(tokens, 0).try_cast("bigint").alias("src"),
        F.explode(F.slice(tokens, F.lit(2), F.size(tokens) - 1)).alias("_dst"),
    ).select("src", F.col("_dst").try_cast("bigint").alias("dst"))


def out_degrees(edges: DataFrame, name: str = "connections") -> DataFrame:
    """Edges per source vertex, repeats counted."""
    return edges.groupBy(F.col("src").alias("vertex")).agg(F.count(F.lit(1)).alias(name))


def total_degrees(edges: DataFrame, name: str = "degree") -> DataFrame:
    """In-degree plus out-degree per vertex; a self loop counts twice."""
    ends = edges.select(F.explode(F.array("src", "dst")).alias("vertex"))
    return ends.groupBy("vertex").agg(F.count(F.lit(1)).alias(name))


@contextmanager
def edge_table(edges: DataFrame, near: str = "src") -> Iterator[DataFrame]:
    """The distinct ``edges`` as a table that joins on (near, part) without being
    moved: near is the end to start from, far the other one.

    The edges are shuffled once and written in buckets below the shared folder, so
    a lost executor costs no recomputation.  The table's name is dropped on
    leaving; its files stay with the application's.
    """
    spark = edges.sparkSession
    name = f"edges_{uuid.uuid4().hex}"
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    far = "dst" if near == "src" else "src"
    ends = edges.where(F.col(near).isNotNull()).select(F.col(near).cast("long").alias("near"), F.col(far).cast("long").alias("far"))
    dealt = ends.withColumn("part", F.pmod(F.xxhash64("far"), F.lit(HUB_GROUPS)).cast("int")).repartition(parts, "near", "part").distinct()
    dealt.write.bucketBy(parts, "near", "part").option("path", run_dir(spark, "edges")).saveAsTable(name)
    try:
        yield spark.table(name)
    finally:
        spark.sql(f"DROP TABLE {name}")


def along(links: DataFrame, vertices: DataFrame) -> DataFrame:
    """Every edge of an :func:`edge_table` that starts at one of ``vertices``, with
    their other columns.  Only the vertices are moved, a copy for each group of a
    hub's edges, and the edges are streamed past them."""
    groups = F.explode(F.array(*[F.lit(i) for i in range(HUB_GROUPS)])).alias("part")
    copies = vertices.withColumnRenamed("vertex", "near").select("*", groups)
    return links.join(copies.hint("shuffle_hash"), ["near", "part"])


def _step(links: DataFrame, frontier: DataFrame, visited: DataFrame) -> DataFrame:
    """Vertices one edge from the frontier that weren't visited before."""
    reached = along(links, frontier).select(F.col("far").alias("vertex")).where("vertex is not null").distinct()
    return reached.join(visited, "vertex", "left_anti").checkpoint()


def _single(spark: SparkSession, vertex: int) -> DataFrame:
    return spark.range(1).select(F.lit(vertex).cast("long").alias("vertex")).checkpoint()


def hop_distances(edges: DataFrame, source: int, max_hops: int = 10) -> DataFrame:
    """(vertex, hops) of every vertex that ``source`` reaches over directed edges
    within ``max_hops``, by breadth-first search."""
    shared_dir(edges.sparkSession)
    frontier = visited = _single(edges.sparkSession, source)
    levels = frontier.withColumn("hops", F.lit(0))
    with edge_table(edges) as links:
        for hops in range(1, max_hops + 1):
            frontier = _step(links, frontier, visited)
            if frontier.isEmpty():
                break
            # a union of checkpointed levels: its plan grows by one scan per level
            levels = levels.unionByName(frontier.withColumn("hops", F.lit(hops)))
            visited = visited.unionByName(frontier)
    return levels


def separation(edges: DataFrame, source: int, target: int, max_hops: int = 10) -> tuple[int, int] | None:
    """Length of the shortest directed path from ``source`` to ``target``, and how
    many vertices next to the target lie on one; None beyond ``max_hops``.

    The search goes from both ends, each time from the one with the smaller
    frontier, until the two meet.  A hub is then seldom followed outwards, and
    each side only sees half of the distance.
    """
    spark = edges.sparkSession
    shared_dir(spark)
    if source == target:
        return 0, 0
    ahead, behind = [_single(spark, source)], [_single(spark, target)]
    seen = [ahead[0], behind[0]]
    sizes = [1, 0]  # the target's neighbours come first, as they are asked for
    stored = ["near as src", "far as dst"]
    with edge_table(edges) as out, edge_table(out.selectExpr(*stored), near="dst") as into:
        for hops in range(1, max_hops + 1):
            side = 0 if sizes[0] < sizes[1] else 1
            levels, links = ((ahead, out), (behind, into))[side]
            levels.append(_step(links, levels[-1], seen[side]))
            seen[side] = seen[side].unionByName(levels[-1])
            other = (behind, ahead)[side][-1].withColumn("met", F.lit(1))
            sizes[side], met = levels[-1].join(other, "vertex", "left").agg(F.count("*"), F.count("met")).first()
            if sizes[side] == 0:
                return None
            if met:
                on_path = ahead[-1].join(behind[-1], "vertex", "left_semi")
                for level in reversed(behind[1:-1]):  # the part of the paths that leads on to the target
                    nearer = along(out, on_path).select(F.col("far").alias("vertex")).distinct()
                    on_path, met = nearer.join(level, "vertex", "left_semi"), 0
                return hops, met or on_path.count()
    return None


def _stored(rows: DataFrame, job: str) -> DataFrame:
    """``rows`` written to a new folder below the shared one, and read back."""
    path = run_dir(rows.sparkSession, job)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _pack_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edges (giver, taker, a, b) as one row for many edges of a cell, with the places
    a and b as arrays of 32-bit integers."""

    def packed(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        giver, taker, a, b = (np.concatenate([h.column(i).to_numpy() for h in held]) for i in range(4))
        cell = giver * RANK_BLOCKS + taker
        found = np.unique(cell)
        places = [[x[cell == c].tobytes() for c in found] for x in (a, b)]
        return pa.RecordBatch.from_arrays(
            [pa.array(found // RANK_BLOCKS, pa.int32()), pa.array(found % RANK_BLOCKS, pa.int32()), *[pa.array(x, pa.binary()) for x in places]],
            ["giver", "taker", "a", "b"],
        )

    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(h.num_rows for h in held) >= CELL_EDGES:
            yield packed(held)
            held = []
    if held:
        yield packed(held)


def _block_rows(rows: list[dict]) -> pa.RecordBatch:
    """Rows of :data:`_BLOCK`; what a row leaves out is null."""
    kinds = {"block": pa.int32(), "out": pa.binary(), "score": pa.binary(), "received": pa.binary(), "unlinked": pa.float64(), "change": pa.float64()}
    return pa.RecordBatch.from_arrays([pa.array([r.get(k) for r in rows], t) for k, t in kinds.items()], list(kinds))


_BLOCK = "block int, out binary, score binary, received binary, unlinked double, change double"


def pagerank(edges: DataFrame, damping: float = 0.85, tolerance: float = 5e-5, max_rounds: int = 200) -> DataFrame:
    """PageRank (vertex, score) of distinct directed ``edges``; scores sum to 1.

    The score of vertices without edges out is shared by all.  Rounds end when
    no score changes by more than ``tolerance`` of itself, which leaves an error
    of a few times that.  Edges stay where they are.  A round moves the scores as
    packed arrays, one per block of vertices, and adds up what a block receives
    before it is moved, so that it grows with the vertices and not with the edges.
    """
    spark = edges.sparkSession
    shared_dir(spark)
    ship_library(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    links = _stored(edges.where("src is not null").select(F.col("src").cast("long"), F.col("dst").cast("long")).distinct(), "links")
    ends = links.select(F.col("src").alias("vertex"), F.lit(1).alias("out")).unionByName(links.select(F.col("dst").alias("vertex"), F.lit(0).alias("out")))
    vertices = ends.groupBy("vertex").agg(F.sum("out").cast("int").alias("out")).withColumn("block", F.pmod(F.xxhash64("vertex"), F.lit(RANK_BLOCKS)).cast("int"))
    place = F.row_number().over(Window.partitionBy("block").orderBy("vertex")) - 1
    vertices = _stored(vertices.withColumn("place", place), "vertices")
    sizes = {r["block"]: r["count"] for r in vertices.groupBy("block").count().collect()}
    n = sum(sizes.values())
    if not n:
        return vertices.select("vertex", F.lit(0.0).alias("score"))

    def start(batches):
        out = {}
        for batch in batches:
            block, at, count = (batch.column(i).to_numpy() for i in range(3))
            for b in np.unique(block).tolist():
                own = out.setdefault(b, np.zeros(sizes[b], dtype=np.int32))
                own[at[block == b]] = count[block == b]
        for b, own in out.items():
            yield _block_rows([{"block": b, "out": own.tobytes(), "score": np.full(len(own), 1 / n).tobytes(), "unlinked": float((own == 0).sum() / n)}])

    def give(batches):
        received = {}
        for batch in batches:
            for i in range(batch.num_rows):
                taker, a, b, out, score = (c[i].as_py() for c in batch.columns)
                share = np.frombuffer(score) / np.maximum(np.frombuffer(out, dtype=np.int32), 1)
                sums = np.bincount(np.frombuffer(b, dtype=np.int32), weights=share[np.frombuffer(a, dtype=np.int32)], minlength=sizes[taker])
                received[taker] = received[taker] + sums if taker in received else sums
        for taker, sums in received.items():
            yield _block_rows([{"block": taker, "received": sums.tobytes()}])

    def settle(unlinked: float):
        def work(batches):
            before, received = {}, {}
            for batch in batches:
                for i in range(batch.num_rows):
                    block, out, score, sums = (batch.column(k)[i].as_py() for k in range(4))
                    if sums is None:
                        before[block] = out, np.frombuffer(score)
                    else:
                        received[block] = received.get(block, 0.0) + np.frombuffer(sums)
            for block, (out, old) in before.items():
                score = np.zeros(len(old)) + (1 - damping + damping * unlinked) / n + damping * received.get(block, 0.0)
                lost = float(score[np.frombuffer(out, dtype=np.int32) == 0].sum())
                yield _block_rows([{"block": block, "out": out, "score": score.tobytes(), "unlinked": lost, "change": float(np.max(np.abs(score - old) / score))}])

        return work

    def unpack(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                score = np.frombuffer(batch.column(1)[i].as_py())
                for at in range(0, len(score), 100_000):
                    some = score[at : at + 100_000]
                    places = np.arange(at, at + len(some), dtype=np.int32)
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(some), batch.column(0)[i].as_py(), dtype=np.int32)), pa.array(places), pa.array(some)], ["block", "place", "score"])

    at = lambda end, block, place: vertices.select(F.col("vertex").alias(end), F.col("block").alias(block), F.col("place").alias(place)).hint("shuffle_hash")
    placed = links.join(at("src", "giver", "a"), "src").join(at("dst", "taker", "b"), "dst").select("giver", "taker", "a", "b")
    packed = placed.repartition(parts, "giver", "taker").mapInArrow(_pack_edges, "giver int, taker int, a binary, b binary")
    name = f"cells_{uuid.uuid4().hex}"
    packed.write.bucketBy(parts, "giver", "taker").option("path", run_dir(spark, "cells")).saveAsTable(name)
    try:
        cells = spark.table(name)
        scores = _stored(vertices.select("block", "place", "out").repartition(RANK_BLOCKS, "block").mapInArrow(start, _BLOCK), "scores")
        unlinked = scores.agg(F.sum("unlinked")).first()[0]
        takers = F.explode(F.array(*[F.lit(i) for i in range(RANK_BLOCKS)])).alias("taker")
        for _ in range(max_rounds):
            copies = scores.select(F.col("block").alias("giver"), "out", "score", takers)
            met = cells.join(copies.hint("shuffle_hash"), ["giver", "taker"]).select("taker", "a", "b", "out", "score")
            both = scores.unionByName(met.mapInArrow(give, _BLOCK)).repartition(RANK_BLOCKS, "block")
            scores = _stored(both.mapInArrow(settle(unlinked), _BLOCK), "scores")
            unlinked, change = scores.agg(F.sum("unlinked"), F.max("change")).first()
            if change <= tolerance:
                break
    finally:
        spark.sql(f"DROP TABLE {name}")
    return scores.select("block", "score").mapInArrow(unpack, "block int, place int, score double").join(vertices, ["block", "place"]).select("vertex", "score")


def clustering(edges: DataFrame) -> DataFrame:
    """(vertex, partners, triangles, clustering) of the graph without directions,
    self loops and repeats; clustering is null below two partners.

    Every link points from the end with fewer partners to the one with more.  No
    vertex then has more than the square root of twice all links going out, hubs
    included, and each triangle is found once, at the end that has two of them: it
    sends the nearer of the two its list of those above, to compare with its own.
    """
    ends = edges.where("src is not null and dst is not null")
    # self loops make no partner, but may be all that a vertex has
    links = ends.select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct().checkpoint()
    sides = links.select(F.explode(F.array("a", "b")).alias("vertex"), (F.col("a") != F.col("b")).cast("long").alias("partner"))
    partners = sides.groupBy("vertex").agg(F.sum("partner").alias("partners")).checkpoint()
    size = lambda end: partners.select(F.col("vertex").alias(end), F.col("partners").alias(f"_{end}"))
    sized = links.where("a <> b").join(size("a"), "a").join(size("b"), "b")
    a, b = (F.struct(F.col(f"_{end}").alias("partners"), F.col(end).alias("vertex")) for end in ("a", "b"))
    out = sized.select(F.least(a, b)["vertex"].alias("low"), F.greatest(a, b).alias("high"))
    above = out.groupBy("low").agg(F.array_sort(F.collect_list("high"))["vertex"].alias("highs")).checkpoint()
    pairs = above.select("low", "highs", F.posexplode("highs").alias("at", "mid")).where("at + 1 < size(highs)")
    sent = pairs.select("low", "mid", F.slice("highs", F.col("at") + 2, F.size("highs")).alias("rest"))
    met = sent.join(above.select(F.col("low").alias("mid"), "highs"), "mid")
    closed = met.select("low", "mid", F.explode(F.array_intersect("rest", "highs")).alias("top"))
    triangles = closed.select(F.explode(F.array("low", "mid", "top")).alias("vertex")).groupBy("vertex").agg(F.count(F.lit(1)).alias("triangles"))
    counted = partners.join(triangles, "vertex", "left").select("vertex", "partners", F.coalesce("triangles", F.lit(0)).alias("triangles"))
    possible = F.col("partners") * (F.col("partners") - 1) / 2
    return counted.withColumn("clustering", F.when(F.col("partners") > 1, F.col("triangles") / possible))
