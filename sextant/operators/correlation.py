"""Pearson correlation between all members of a large table, by matrix products.

Pairing rows under each key costs a row per pair and key.  Here members are
dealt into blocks, and a task reads every two blocks and lays them out as
matrices of members by keys.  Products of these matrices give the sums of all
their pairs at once.  A key that a member lacks is a zero in every matrix.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sextant.functions.numeric import cents
from sextant.operators.blocks import every_two
from sextant.operators.relational import top_k_per_group
from sextant.session import ship_library

# Members in a block, and keys laid out at a time: a matrix of two blocks takes 16 MB.
# Fewer members are dealt into a few blocks too, to keep several cores busy.
MEMBERS, KEYS, LEAST_BLOCKS, LEAST_MEMBERS = 1024, 1024, 6, 128

RESULT_ROWS = 100_000
PAIRS = "member1 string, member2 string, n long, corr double"


def _pack_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The members of a partition as one row."""
    filled = [b for b in batches if b.num_rows]
    if filled:
        table = pa.Table.from_batches(filled)
        members = pa.concat_arrays(table.drop_columns("block").to_struct_array().chunks)
        lists = pa.ListArray.from_arrays(pa.array([0, len(members)], pa.int32()), members)
        yield pa.RecordBatch.from_arrays([table["block"][:1].combine_chunks(), lists], ["block", "members"])


def _compare(
    df: DataFrame, key: str, member: str, value: str, places: int, members: int, found: Callable[[pa.Table], pa.Table]
) -> DataFrame:
    """What ``found`` returns for every two blocks of members.  It gets the members of
    both with their sums per key, and the numbers of the two blocks."""
    v = cents(value, places)
    known = df.where(F.col(key).isNotNull() & F.col(member).isNotNull() & F.col(value).isNotNull())
    n = known.select(member).distinct().count()
    blocks = max(1, -(-n // members), min(LEAST_BLOCKS, n // LEAST_MEMBERS))
    sums = known.groupBy(F.col(member).alias("member"), F.xxhash64(key).alias("key")).agg(
        F.count(F.lit(1)).alias("c"), F.sum(v).alias("s"), F.sum(v * v).alias("q")
    )
    names = ("key", "c", "s", "q")
    rows = sums.groupBy("member").agg(F.collect_list(F.struct(*names)).alias("r")).select(
        F.pmod(F.xxhash64("member"), F.lit(blocks)).cast("int").alias("block"), "member", *[F.col(f"r.{x}").alias(x) for x in names]
    )
    ship_library(df.sparkSession)
    lists = ", ".join(f"{x}: array<long>" for x in names)
    packed = rows.repartitionById(blocks, F.col("block")).mapInArrow(_pack_block, f"block int, members array<struct<member: string, {lists}>>")

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for one, two in zip(batch.column("one"), batch.column("two")):
                first, second = one["block"], two["block"]
                tables = []
                for side in (one, two)[: 1 if first == second else 2]:
                    table = pa.Table.from_struct_array(side["members"].values)
                    tables.append(table.append_column("block", pa.repeat(side["block"], len(table))))
                table = pa.concat_tables(tables)
                for name, block in (("first", first), ("second", second)):
                    table = table.append_column(name, pa.repeat(block, len(table)))
                yield from found(table).to_batches(max_chunksize=RESULT_ROWS)

    return every_two(packed).mapInArrow(pairs, PAIRS)


def _matrices(table: pa.Table, kind: type):
    """Counts, sums and sums of squares of members by keys, some keys at a time."""
    lists = {x: table[x].combine_chunks() for x in ("key", "c", "s", "q")}
    keys, at = np.unique(lists["key"].flatten().to_numpy(), return_inverse=True)
    row = np.repeat(np.arange(table.num_rows), np.diff(lists["key"].offsets.to_numpy()))
    flat = [lists[x].flatten().to_numpy() for x in "csq"]
    for start in range(0, len(keys), KEYS):
        inside = (at >= start) & (at < start + KEYS)
        out = []
        for x in flat:
            matrix = np.zeros((table.num_rows, min(KEYS, len(keys) - start)), dtype=kind)
            matrix[row[inside], at[inside] - start] = x[inside]
            out.append(matrix)
        yield out


def _centred(table: pa.Table) -> pa.Table:
    """The sums of values less their member's mean, rounded: correlations stay the
    same, and the numbers become small enough for exact products."""
    c, s, q = (table[x].combine_chunks() for x in "csq")
    offsets = c.offsets.to_numpy()
    count, total = (np.add.reduceat(x.flatten().to_numpy(), offsets[:-1] - offsets[0]) for x in (c, s))
    mean = np.repeat(total // count, np.diff(offsets))
    n, x, xx = (a.flatten().to_numpy() for a in (c, s, q))
    lists = lambda v: pa.ListArray.from_arrays(pa.array(offsets - offsets[0], pa.int32()), pa.array(v))
    table = table.set_column(table.schema.get_field_index("s"), "s", lists(x - mean * n))
    return table.set_column(table.schema.get_field_index("q"), "q", lists(xx - 2 * mean * x + mean * mean * n))


def block_correlation(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Members of the first and the second block in binary order, and for every
    two of them the number of pairs and the correlation, NaN if either is constant."""
    table = _centred(table.take(np.argsort(np.array(table["member"].to_pylist(), dtype=object))))
    first, second = (table["block"].to_numpy() == table[x][0].as_py() for x in ("first", "second"))
    most = {x: float(np.abs(table[x].combine_chunks().flatten().to_numpy()).max()) for x in "csq"}
    n_keys = len(np.unique(table["key"].combine_chunks().flatten().to_numpy()))
    size = n_keys * max(most["s"] ** 2, most["q"] * most["c"], most["s"] * most["c"], most["c"] ** 2)
    # floats hold whole numbers up to 2**53, and Python's integers any
    sums = [0] * 6
    for c, s, q in _matrices(table, np.float64 if size < 2**53 else object):
        a, b = [x[first] for x in (c, s, q)], [x[second].T for x in (c, s, q)]
        for i, (x, y) in enumerate(((0, 0), (1, 0), (0, 1), (1, 1), (2, 0), (0, 2))):
            sums[i] = sums[i] + a[x] @ b[y]
    whole = np.int64 if size * n_keys * most["c"] ** 2 < 2**62 else object  # the products below are no greater
    n, sx, sy, sxy, sxx, syy = (x.astype(np.int64).astype(whole) for x in sums) if size < 2**53 else sums
    cov, vx, vy = ((n * xy - x * y).astype(np.float64) for xy, x, y in ((sxy, sx, sy), (sxx, sx, sx), (syy, sy, sy)))
    with np.errstate(divide="ignore", invalid="ignore"):
        corr = np.where((vx > 0) & (vy > 0), np.clip(cov / np.sqrt(vx * vy), -1.0, 1.0), np.nan)
    members = np.array(table["member"].to_pylist(), dtype=object)
    return members[first], members[second], n.astype(np.int64), corr


def correlation_of_all(
    df: DataFrame, key: str, member: str, value: str, places: int = 2, members: int = MEMBERS
) -> DataFrame:
    """Correlation of ``value`` between every two members over the keys, such as
    dates, that both have: member1 > member2, the number of pairs of rows ``n``
    (repeated rows pair separately) and ``corr``, null if either is constant.

    Values count to ``places`` decimal places, and sums are exact.  A member's sums,
    one for each of its keys, are a row.
    """

    def pairs(table: pa.Table) -> pa.Table:
        one, two, n, corr = block_correlation(table)
        within = table["first"][0].as_py() == table["second"][0].as_py()
        i, j = np.nonzero((n > 0) & ((one[:, None] > two[None, :]) if within else True))
        swap = one[i] < two[j]
        a, b = np.where(swap, two[j], one[i]), np.where(swap, one[i], two[j])
        values = pa.array(corr[i, j], from_pandas=True)
        return pa.table({"member1": pa.array(a, pa.string()), "member2": pa.array(b, pa.string()), "n": n[i, j], "corr": values})

    return _compare(df, key, member, value, places, members, pairs)


def closest_members(
    df: DataFrame, key: str, member: str, value: str, k: int, min_pairs: int = 0, places: int = 2, members: int = MEMBERS
) -> DataFrame:
    """For every member the ``k`` others with the greatest correlation: member1,
    member2, n, corr and rank from 1, ties by member2.

    Only pairs of more than ``min_pairs`` rows and with a correlation count.  A task
    keeps the best ``k`` of each of its members, so few pairs leave it.
    """

    def best(table: pa.Table) -> pa.Table:
        one, two, n, corr = block_correlation(table)
        found = {"member1": [], "member2": [], "n": [], "corr": []}
        within = table["first"][0].as_py() == table["second"][0].as_py()
        for a, b, count, r in ((one, two, n, corr), (two, one, n.T, corr.T))[: 1 if within else 2]:
            r = np.where((count > min_pairs) & (a[:, None] != b[None, :]), r, np.nan)
            top = np.argsort(-r, axis=1, kind="stable")[:, :k]  # NaN comes last, and equals stay in the order of b
            i, j = np.repeat(np.arange(len(a)), top.shape[1]), top.ravel()
            i, j = (x[~np.isnan(r[i, j])] for x in (i, j))
            for name, values in zip(found, (a[i], b[j], count[i, j], r[i, j])):
                found[name].append(values)
        columns = {name: np.concatenate(values) for name, values in found.items()}
        return pa.table({name: pa.array(v, pa.string()) if name.startswith("member") else v for name, v in columns.items()})

    pairs = _compare(df, key, member, value, places, members, best)
    return top_k_per_group(pairs, ["member1"], [F.col("corr").desc(), F.col("member2").asc()], k)
