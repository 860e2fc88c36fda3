"""Structure repair of conversations: the cheapest edits that leave turns in the
order system (optional), user, assistant, user, assistant, and so on.

The search is a shortest path over the places in a conversation and the role
said last.  It keeps costs to the end at about the square root of all places
and works out the rest again, block by block, while it walks forward.  A
conversation that lies in several parts of the data is walked in pieces: each
piece first says what it costs to get from any role at its start to any at its
end, so that the pieces can be searched side by side.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sextant.llm.tables import column, map_arrow, saved
from sextant.session import ship_library

DELETE, INSERT, REROLE, TRUNCATED = 2, 5, 1, 5
#: Said last: nothing, system, user, assistant.  What may follow, and then is said last.
NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
#: The role that can be put in place after each of these.
PUT = ("u", "u", "a", "u")
#: A conversation may end after nothing and after an assistant; else turns are inserted.
END = (0, 2 * INSERT, INSERT, 0)
FAR = 1 << 40
# So many first characters of a text decide its place among messages of one turn and role.
TEXT_ORDER = 50

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def _with_inserts(cost: Sequence[int]) -> tuple[int, ...]:
    """Costs to the end when turns may also be inserted first."""
    after_user = min(cost[2], INSERT + cost[3])
    to_user = INSERT + after_user
    return min(cost[0], to_user), min(cost[1], to_user), after_user, min(cost[3], to_user)


def _keeps(initial: str, fault: str, said: int, after: Sequence[int]) -> tuple[int, int]:
    """Costs of keeping a row and of giving it another role."""
    if fault in "bd":
        return FAR, FAR
    extra = TRUNCATED if fault == "t" else 0
    then = NEXT[said].get(initial)
    return FAR if then is None else extra + after[then], REROLE + extra + after[NEXT[said][PUT[said]]]


def costs_before(initial: str, fault: str, after: Sequence[int]) -> tuple[int, ...]:
    """Costs to the end before a row, by what was said last, from those after it."""
    return _with_inserts([min(DELETE + after[q], *_keeps(initial, fault, q, after)) for q in range(4)])


def crossing_costs(initials: str, faults: str) -> list[int]:
    """The cost of getting through a piece from each role to each role."""
    out = []
    for last in range(4):
        cost = _with_inserts([0 if q == last else FAR for q in range(4)])
        for initial, fault in zip(reversed(initials), reversed(faults)):
            cost = costs_before(initial, fault, cost)
        out.append(cost)
    return [min(FAR, out[last][said]) for said in range(4) for last in range(4)]


def cheapest_edits(initials: str, faults: str, said: int, end: Sequence[int] | None) -> tuple[list[str], int]:
    """The edits of every row of a piece, of all cheapest ones the least in
    ASCII, and what is said last.

    ``end`` has the costs after the piece, None at the end of a conversation.
    Edits are D, I, K and R; after I and R comes the role that the row gets.
    Inserted turns stand with the row that they precede, the last with the last.
    """
    n = len(initials)
    step = max(1, math.isqrt(n))
    last = END if end is None else tuple(end)
    cost, stored = last, {}
    for i in range(n - 1, -1, -1):
        if (i + 1) % step == 0 or i == n - 1:
            stored[i // step] = cost  # costs after the last row of a block
        cost = costs_before(initials[i], faults[i], cost)
    edits = []
    for block in range(-(-n // step)):
        first, stop = block * step, min(n, block * step + step)
        after = [stored[block]]
        for i in range(stop - 1, first, -1):
            after.append(costs_before(initials[i], faults[i], after[-1]))
        for i in range(first, stop):
            now = after.pop()
            row = ""
            while True:
                left = cost[said]
                keep, rerole = _keeps(initials[i], faults[i], said, now)
                if left == DELETE + now[said]:
                    row += "D"
                elif left == INSERT + cost[NEXT[said][PUT[said]]]:
                    row += "I" + PUT[said]
                    said = NEXT[said][PUT[said]]
                    continue
                elif left == keep:
                    row += "K"
                    said = NEXT[said][initials[i]]
                else:
                    assert left == rerole
                    row += "R" + PUT[said]
                    said = NEXT[said][PUT[said]]
                break
            edits.append(row)
            cost = now
    while end is None and edits and END[said]:
        edits[-1] += "I" + PUT[said]
        said = NEXT[said][PUT[said]]
    return edits, said


def _entries(pieces: DataFrame) -> DataFrame:
    """For conversations of several pieces: what was said before each piece and
    the costs after it (null at the end of the conversation)."""
    split = pieces.join(pieces.groupBy("conv_id").agg(F.count("*").alias("n")).where("n > 1").select("conv_id"), "conv_id", "left_semi")

    def cross(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for b in batches:
            costs = [crossing_costs(*x) for x in zip(column(b, "initials").to_pylist(), column(b, "faults").to_pylist())]
            yield {"conv_id": column(b, "conv_id"), "shard": column(b, "shard"), "costs": costs}

    def ends(group: pa.Table) -> pa.Table:
        group = group.sort_by("shard")
        after: list = [None]
        for costs in reversed(group["costs"].to_pylist()[1:]):
            end = after[-1] or END
            after.append([min(costs[4 * said + last] + end[last] for last in range(4)) for said in range(4)])
        return group.select(["conv_id", "shard"]).append_column("after", pa.array(after[::-1], pa.list_(pa.int64())))

    def exits(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for b in batches:
            rows = zip(*[column(b, c).to_pylist() for c in ("initials", "faults", "after")])
            yield {
                "conv_id": column(b, "conv_id"), "shard": column(b, "shard"), "after": column(b, "after"),
                "exits": [[cheapest_edits(i, f, said, after)[1] for said in range(4)] for i, f, after in rows],
            }

    def entries(group: pa.Table) -> pa.Table:
        group = group.sort_by("shard")
        said = [0]
        for out in group["exits"].to_pylist()[:-1]:
            said.append(out[said[-1]])
        return group.select(["conv_id", "shard", "after"]).append_column("said", pa.array(said, pa.int32()))

    # a group has a row of a few numbers for each shard that the conversation lies in
    crossing = map_arrow(split, cross, "conv_id long, shard int, costs array<long>")
    after = saved(crossing.groupBy("conv_id").applyInArrow(ends, "conv_id long, shard int, after array<long>"), "repair_costs")
    out = map_arrow(split.join(after, ["conv_id", "shard"]), exits, "conv_id long, shard int, after array<long>, exits array<int>")
    return saved(out.groupBy("conv_id").applyInArrow(entries, "conv_id long, shard int, after array<long>, said int"), "repair_entries")


def _first_fault(text: Column, copy: Column) -> Column:
    """b for a blank text, d for one that came before, t for one without an end, else -."""
    last = F.regexp_extract(text, r"([^ \t-\r])[ \t-\r]*\z", 1)
    return F.when(last == "", "b").when(copy, "d").when(last.isin(".", "!", "?"), "-").otherwise("t")


def repair_conversations(messages: DataFrame, rows_per_shard: int = 1_000_000) -> tuple[DataFrame, DataFrame]:
    """What to do with every message, and a report of every conversation.

    ``messages`` has conv_id, turn, role and text; other columns are ignored.  A
    message is blank if it has nothing but white space, else a duplicate if its
    role and text came before in the conversation, else truncated if its last
    character besides white space isn't one of . ! ?

    Edits: a row for each message with conv_id, ``at`` (ascending in the order of
    the conversation), fault (b, d, t or -), edits (letters of what is done from
    the message before to this one: D delete, I insert an empty turn, K keep,
    R change the role to user or assistant) and turns (role and text of what
    stands in its place).  Blank and duplicate messages are deleted; a deleted
    one costs 2, an inserted 5, a changed role 1, and a truncated message that
    stays 5.  Of equally cheap edits the least in ASCII is taken.

    Report: conv_id, gaps (turn numbers missing between the least and the
    greatest), blank, duplicate, truncated, illegal (neighbours whose roles may
    not follow each other) and cost.

    Messages stand in the order of their turn, a null one first, and those of one
    turn in that of role and text (by a hash where ``TEXT_ORDER`` characters agree).  Null roles and texts count as empty; a role
    counts by its first letter, and an empty one must be changed or deleted.
    Messages without a conv_id form one conversation.  No messages give no rows.
    """
    spark = messages.sparkSession
    ship_library(spark)
    texts = messages.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    ).withColumn("row", F.monotonically_increasing_id())
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-messages.count() // rows_per_shard))
    # the row number parts equal messages, so that any number of them can be dealt out
    order = ["conv_id", "turn", "role", "start", "mark", "row"]
    placed = saved(
        texts.withColumns({"start": F.substring("text", 1, TEXT_ORDER), "mark": F.xxhash64("text")})
        .repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .drop(*order[3:])
        .withColumn("at", F.monotonically_increasing_id())
        .withColumn("said", F.md5(F.concat_ws("\0", F.length("role"), "role", "text"))),
        "repair_rows",
    )
    same = F.col("a.conv_id").eqNullSafe(F.col("b.conv_id"))
    again = placed.groupBy("conv_id", "said").agg(F.min("at").alias("seen"), F.count("*").alias("n")).where("n > 1").drop("n")
    marked = placed.alias("a").join(again.alias("b"), same & (F.col("a.said") == F.col("b.said")), "left")
    rows = marked.select(
        "a.conv_id", "at", "turn",
        F.substring("role", 1, 1).alias("initial"),
        _first_fault(F.col("text"), F.coalesce(F.col("at") > F.col("seen"), F.lit(False))).alias("fault"),
    )
    rows = saved(rows.withColumn("shard", F.shiftright("at", _ROW_BITS).cast("int")), "repair_faults")

    letters = lambda c: F.array_join(F.transform("rows", lambda r: F.when(r[c].isin(*"suabdt-"), r[c]).otherwise("?")), "")
    pieces = rows.groupBy("conv_id", "shard").agg(F.sort_array(F.collect_list(F.struct("at", "initial", "fault"))).alias("rows"))
    pieces = saved(pieces.select("conv_id", "shard", F.col("rows")[0]["at"].alias("first"), letters("initial").alias("initials"), letters("fault").alias("faults")), "repair_pieces")
    entries = _entries(pieces).alias("b")
    known = pieces.alias("a").join(entries, same & (F.col("a.shard") == F.col("b.shard")), "left").select("a.*", "b.after", "b.said")

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for b in batches:
            at, edits = [], []
            for first, initials, faults, after, said in zip(*[column(b, c).to_pylist() for c in ("first", "initials", "faults", "after", "said")]):
                at += range(first, first + len(initials))
                edits += cheapest_edits(initials, faults, said or 0, after)[0]
            yield {"at": at, "edits": edits}

    steps = map_arrow(known, walk, "at long, edits string")
    name = lambda letter: F.when(letter == "u", "user").otherwise("assistant")
    turn = lambda e: F.when(e == "K", F.struct("role", "text")).otherwise(
        F.struct(name(F.substring(e, 2, 1)).alias("role"), F.when(e.startswith("I"), "").otherwise(F.col("text")).alias("text"))
    )
    each = F.filter(F.regexp_extract_all("edits", F.lit("[DIKR][ua]?"), F.lit(0)), lambda e: e != "D")
    repaired = placed.join(steps, "at").join(rows.select("at", "fault"), "at").select(
        "conv_id", "at", "fault", F.regexp_replace("edits", "[ua]", "").alias("edits"), F.transform(each, turn).alias("turns")
    )
    repaired = saved(repaired, "repaired")
    return repaired, _report(rows, pieces, repaired)


def _report(rows: DataFrame, pieces: DataFrame, repaired: DataFrame) -> DataFrame:
    """Counts of what was wrong with each conversation, and the cost of its repair."""
    times = lambda letter: F.length("edits") - F.length(F.replace("edits", F.lit(letter), F.lit("")))
    stays = (F.col("fault") == "t") & ~F.col("edits").contains("D")
    costs = DELETE * times("D") + INSERT * times("I") + REROLE * times("R") + F.when(stays, TRUNCATED).otherwise(0)
    fault = lambda letter, name: F.count_if(F.col("fault") == letter).alias(name)
    found = repaired.groupBy("conv_id").agg(
        fault("b", "blank"), fault("d", "duplicate"), fault("t", "truncated"), F.sum(costs).cast("long").alias("cost")
    )
    turns = rows.groupBy("conv_id", "turn").agg(F.count("*")).groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps")
    )
    # neighbours in different shards meet through the last letter of the piece before
    before = F.lag(F.right("initials", F.lit(1)), 1, "").over(Window.partitionBy("conv_id").orderBy("shard"))
    said = pieces.select("conv_id", F.concat(before, "initials").alias("said"))
    legal = F.regexp_count("said", F.lit("s(?=u)|u(?=a)|a(?=u)"))
    illegal = said.groupBy("conv_id").agg(F.sum(F.length("said") - 1 - legal).alias("illegal"))
    one, two, three = found.alias("f"), turns.alias("t"), illegal.alias("i")
    match = lambda other: F.col("f.conv_id").eqNullSafe(F.col(f"{other}.conv_id"))
    return one.join(two, match("t")).join(three, match("i")).select(
        "f.conv_id", *[F.col(c).cast("long").alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    )
