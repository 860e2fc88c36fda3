"""Item-to-item cosine similarity over co-rating users.

A pair of items is scored over the users who rated both: every rating row
of the first item is paired with every rating row of the second item by the
same user.  Scores use raw rating values (not centred).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sextant.operators.relational import PAIR_ROWS_PER_BUCKET, top_k_per_group
from sextant.session import shared_dir, ship_library

# Ratings in a block of items; every two blocks meet in one task.  Smaller tables
# are dealt into a few blocks too, to keep several cores busy.
BLOCK_ROWS, LEAST_BLOCKS = 1_000_000, 6
# Pairs of items whose sums a task holds at a time, and rows it returns at once.
CELLS, RESULT_ROWS = 2**20, 100_000


def cosine(sxy: Column, sxx: Column, syy: Column) -> Column:
    """``sxy / sqrt(sxx * syy)``, at most 1 and NULL when the denominator is 0.
    One root of the exact product keeps equal scores equal."""
    den = F.sqrt(sxx * syy)
    return F.when(den != 0, F.least(F.lit(1.0), sxy / den))


def user_item_sums(
    ratings: DataFrame, user: str, item: str, value: str, suffix: str
) -> DataFrame:
    """Per (user, item): rating rows ``c``, their sum ``s`` and sum of squares
    ``q``, with the item column renamed to ``movie{suffix}``.

    All rating rows of one user and item pair with all rows of another item,
    so the pair sums factor: sum(x*y) = s1*s2, sum(x*x) = q1*c2,
    sum(y*y) = q2*c1 and the pair count is c1*c2.  Collapsing repeated and
    re-rated rows first shrinks the quadratic pairing step, and happens before
    any shuffle, so a prolific user's raw rows never meet in one task.
    """
    v = F.col(value).cast("long")
    return (
        ratings.groupBy(user, item)
        .agg(
            F.count(F.lit(1)).alias(f"c{suffix}"),
            F.sum(v).alias(f"s{suffix}"),
            F.sum(v * v).alias(f"q{suffix}"),
        )
        .withColumnRenamed(item, f"movie{suffix}")
    )


def _scores(pairs: DataFrame, group: list[str]) -> DataFrame:
    c1, s1, q1 = F.col("c1"), F.col("s1"), F.col("q1")
    c2, s2, q2 = F.col("c2"), F.col("s2"), F.col("q2")
    return pairs.groupBy(*group).agg(
        F.sum(s1 * s2).alias("_sxy"),
        F.sum(q1 * c2).alias("_sxx"),
        F.sum(q2 * c1).alias("_syy"),
        F.sum(c1 * c2).alias("num_pairs"),
    ).select(
        *group,
        cosine(
            F.col("_sxy").cast("double"), F.col("_sxx").cast("double"), F.col("_syy").cast("double")
        ).alias("score"),
        "num_pairs",
    )


def with_support(sums: DataFrame, user: str, min_pairs: int) -> DataFrame:
    """The rows of items that may be in a pair of more than ``min_pairs``.

    A user adds to the pairs of an item, with any other item, their rating rows
    of it times at most their largest number of rows for one item.  An item
    whose bound over all its users doesn't exceed ``min_pairs`` has no such
    pair, and leaves before pairs are formed.
    """
    most = sums.groupBy(user).agg(F.max("c1").alias("_most"))
    bound = sums.join(most, user).groupBy("movie1").agg(F.sum(F.col("c1") * F.col("_most")).alias("_bound"))
    return sums.join(bound.where(F.col("_bound") > min_pairs), "movie1", "left_semi")


def _packed(numbers: np.ndarray) -> bytes:
    """Whole numbers in the fewest bytes that hold them all."""
    most = int(max(numbers.max(), -1 - numbers.min()))
    return numbers.astype(np.min_scalar_type(-1 - most)).tobytes()


def _pack_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sums of a partition as one row: its items, and by user the place of an
    item among them with its sums."""
    table = pa.Table.from_batches(batches)
    table = table.take(np.argsort(table["user"].to_numpy(), kind="stable"))
    item = pa.concat_arrays(table["item"].chunks).dictionary_encode()
    columns = {"at": item.indices.to_numpy()} | {x: table[x].to_numpy() for x in ("user", "c", "s", "q")}
    items = pa.ListArray.from_arrays(pa.array([0, len(item.dictionary)], pa.int32()), item.dictionary)
    packed = {x: pa.array([_packed(columns[x])], pa.binary()) for x in ("user", "at", "c", "s", "q")}
    yield pa.RecordBatch.from_pydict({"block": table["block"][:1].combine_chunks(), "items": items, "rows": pa.array([len(table)], pa.int64())} | packed)


def _item_blocks(sums: DataFrame, user: str, blocks: int) -> DataFrame:
    """The items dealt into ``blocks``, each with all its sums in one row."""
    item = sums.schema["movie1"].dataType.simpleString()
    known = sums.where(F.col(user).isNotNull() & F.col("movie1").isNotNull()).select(
        F.pmod(F.xxhash64("movie1"), F.lit(blocks)).cast("int").alias("block"),
        F.xxhash64(user).alias("user"),  # different for any two whole numbers
        F.col("movie1").alias("item"),
        *[F.coalesce(f"{x}1", F.lit(0)).alias(x) for x in "csq"],
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filled = [b for b in batches if b.num_rows]
        return _pack_block(filled) if filled else iter(())

    numbers = ", ".join(f"{x} binary" for x in ("user", "at", "c", "s", "q"))
    return known.repartitionById(blocks, F.col("block")).mapInArrow(pack, f"block int, items array<{item}>, rows long, {numbers}")


def _meet(packed: DataFrame, blocks: int) -> DataFrame:
    """Every two blocks, and each with itself, as the structs ``one`` and ``two``.  A
    block is one packed row, which is sent to each of the ``blocks`` it meets."""
    shared_dir(packed.sparkSession)
    stored = packed.select("block", F.struct("*").alias("packed")).checkpoint()
    copies = stored.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    tasks = blocks * (blocks + 1) // 2
    one = copies.where("block <= other").select(F.col("block").alias("first"), F.col("other").alias("second"), F.col("packed").alias("one"))
    two = copies.where("other <= block").select(F.col("other").alias("first"), F.col("block").alias("second"), F.col("packed").alias("two"))
    keys = ["first", "second"]
    return one.repartition(tasks, *keys).join(two.repartition(tasks, *keys), keys).select("one", "two")


def pair_sums(one: dict, two: dict, min_pairs: int) -> Iterator[tuple[np.ndarray, ...]]:
    """For items of two blocks, some at a time: their places, and the sums of x*y,
    x*x, y*y and the number of pairs of rows, where there are more than ``min_pairs``.

    Sums are laid out as a matrix of items by items, of ``CELLS`` cells at most
    unless a single item has more, and formed from ``CELLS`` pairs or so at a time.
    """
    a, b = ({x: np.frombuffer(t[x], f"i{len(t[x]) // t['rows']}") for x in ("user", "at", "c", "s", "q")} for t in (one, two))
    width, same = len(two["items"]), one["block"] == two["block"]
    start = np.searchsorted(b["user"], a["user"], "left")
    met = np.searchsorted(b["user"], a["user"], "right") - start
    order = np.argsort(a["at"], kind="stable")
    order = order[met[order] > 0]
    at, c, s, q = (a[x][order].astype(np.int64) for x in ("at", "c", "s", "q"))
    start, met = start[order], met[order]
    others = [b[x].astype(np.int64) for x in ("at", "c", "s", "q")]
    before = np.concatenate([[0], np.cumsum(met)])
    height = max(1, CELLS // width)
    for top in range(0, len(one["items"]), height):
        low, high = np.searchsorted(at, [top, top + height])
        sums = np.zeros((4, height * width), dtype=np.int64)
        while low < high:
            stop = min(high, max(low + 1, int(np.searchsorted(before, before[low] + CELLS, "right")) - 1))
            i = np.repeat(np.arange(low, stop), met[low:stop])
            j = np.arange(before[low], before[stop]) + (start - before[:-1])[i]
            at2, c2, s2, q2 = (x[j] for x in others)
            cell = (at[i] - top) * width + at2
            for total, values in zip(sums, (s[i] * s2, q[i] * c2, c[i] * q2, c[i] * c2)):
                np.add.at(total, cell, values)
            low = stop
        found = np.flatnonzero(sums[3] > min_pairs)
        first, second = found // width + top, found % width
        if same:
            found, first, second = (x[first < second] for x in (found, first, second))
        yield first, second, *sums[:, found]


def item_similarity(
    ratings: DataFrame,
    user: str = "user_id",
    item: str = "movie_id",
    value: str = "rating",
    rows_per_bucket: int = BLOCK_ROWS,
    min_pairs: int = 0,
) -> DataFrame:
    """(movie1, movie2, score, num_pairs) for every item pair with movie1 <
    movie2 that shares at least one user and has more than ``min_pairs`` pairs of
    rating rows.

    The pairs of users' items, of which there are far more than ratings, never
    leave the task that forms them, nor its memory: items are dealt into blocks of
    about ``rows_per_bucket`` ratings, and a task adds up all pairs of two blocks, some
    items at a time.  The sums are exact integers.
    """
    sums = user_item_sums(ratings, user, item, value, "1")
    if min_pairs > 0:
        sums = with_support(sums, user, min_pairs)
    rows = ratings.count()
    blocks = max(1, -(-rows // rows_per_bucket), min(LEAST_BLOCKS, rows // PAIR_ROWS_PER_BUCKET))
    ship_library(ratings.sparkSession)
    kind = sums.schema["movie1"].dataType.simpleString()

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                one, two = (
                    {f.name: v if f.name == "items" else v.as_py() for f in side.type if (v := side[k][f.name]) is not None}
                    for side in (batch.column("one"), batch.column("two"))
                )
                one["items"], two["items"] = one["items"].values, two["items"].values
                for first, second, *totals in pair_sums(one, two, min_pairs):
                    for i in range(0, len(first), RESULT_ROWS):
                        part = slice(i, i + RESULT_ROWS)
                        columns = [one["items"].take(pa.array(first[part])), two["items"].take(pa.array(second[part]))]
                        columns += [pa.array(x[part]) for x in totals]
                        yield pa.RecordBatch.from_arrays(columns, ["a", "b", "_sxy", "_sxx", "_syy", "num_pairs"])

    met = _meet(_item_blocks(sums, user, blocks), blocks)
    found = met.mapInArrow(pairs, f"a {kind}, b {kind}, _sxy long, _sxx long, _syy long, num_pairs long")
    # x is the item of the first block, and the score is the same both ways
    score = cosine(*[F.col(x).cast("double") for x in ("_sxy", "_sxx", "_syy")])
    return found.select(F.least("a", "b").alias("movie1"), F.greatest("a", "b").alias("movie2"), score.alias("score"), "num_pairs")


def _second(sums: DataFrame, user: str, item: str = "movie2") -> DataFrame:
    """The sums named as those of the second item of a pair."""
    return sums.select(user, F.col("movie1").alias(item), *[F.col(f"{x}1").alias(f"{x}2") for x in "csq"])


def neighbours_of_items(
    ratings: DataFrame, items: DataFrame, user: str = "user_id", item: str = "movie_id", value: str = "rating"
) -> DataFrame:
    """(movie_id, neighbour_id, score, num_pairs) of every item listed in
    ``items`` against every other item.

    Only users who rated a listed item count, and only their rows of listed items
    are paired with the rest.
    """
    wanted = items.select(F.col(items.columns[0]).alias("movie1")).distinct()
    raters = ratings.join(wanted.withColumnRenamed("movie1", item), item, "left_semi").select(user).distinct()
    sums = user_item_sums(ratings.join(raters, user, "left_semi"), user, item, value, "1")
    parts = int(ratings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    mine = sums.join(wanted, "movie1", "left_semi").withColumnRenamed("movie1", "movie_id").repartition(parts, user)
    rest = _second(sums, user, "neighbour_id").repartition(parts, user)
    pairs = mine.join(rest, user).where(F.col("movie_id") != F.col("neighbour_id"))
    return _scores(pairs, ["movie_id", "neighbour_id"])


def neighbours_of(
    ratings: DataFrame,
    target,
    user: str = "user_id",
    item: str = "movie_id",
    value: str = "rating",
) -> DataFrame:
    """(neighbour, score, num_pairs) of one item against every other item.

    The ratings are first cut down to the users who rated the target (a
    semi-join, which Spark broadcasts when that user list is small), and only
    the target's rows are paired with the rest, so the work is linear in the
    co-raters' ratings instead of quadratic in every user's ratings.
    """
    raters = ratings.where(F.col(item) == F.lit(target)).select(user).distinct()
    co_rated = ratings.join(raters, on=user, how="left_semi")
    sums = user_item_sums(co_rated, user, item, value, "1")
    mine = sums.where(F.col("movie1") == F.lit(target)).drop("movie1")
    rest = sums.where(F.col("movie1") != F.lit(target)).select(
        user,
        F.col("movie1").alias("neighbour"),
        F.col("c1").alias("c2"),
        F.col("s1").alias("s2"),
        F.col("q1").alias("q2"),
    )
    pairs = mine.join(rest, on=user, how="inner")
    return _scores(pairs, ["neighbour"])


def strong(scores: DataFrame, min_score: float, min_pairs: int) -> DataFrame:
    """Pairs above both thresholds (strict)."""
    return scores.where((F.col("score") > min_score) & (F.col("num_pairs") > min_pairs))


def neighbour_order() -> list[Column]:
    """score descending, then strength descending, then neighbour id."""
    return [F.col("score").desc(), F.col("strength").desc(), F.col("neighbour_id").asc()]


def top_neighbours(pairs: DataFrame, k: int) -> DataFrame:
    """Top ``k`` neighbours per movie from thresholded (movie1, movie2) pairs,
    each pair making both movies neighbours of each other."""
    way = lambda a, b: F.struct(F.col(a).alias("movie_id"), F.col(b).alias("neighbour_id"))
    ways = F.explode(F.array(way("movie1", "movie2"), way("movie2", "movie1"))).alias("way")
    both = pairs.select(ways, "score", F.col("num_pairs").alias("strength")).select("way.*", "score", "strength")
    return top_k_per_group(both, ["movie_id"], neighbour_order(), k)
