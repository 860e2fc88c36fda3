"""Readers, writers, catalog tables and streams: round trips, quarantine,
rerun safety, and stream restarts from a checkpoint."""

from __future__ import annotations

import datetime as dt
import glob
import os
import random
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sextant.plans.heroes import load_hero_names
from sextant.plans.movies import load_movie_titles
from sextant.plans.people import load_people_csv
from sextant.sources.catalog import (
    create_database,
    external_table,
    overwrite_table,
    read_avro,
    write_avro,
)
from sextant.sources.keyed import KeyedTable, newest_row
from sextant.sources.schemas import ORDER_LINES, POSTS, QUOTES, RETAIL_ORDERS
from sextant.sources.tables import read_table
from sextant.streaming.hashtags import sliding_tag_counts, tag_events
from sextant.streaming.keyed_tables import order_totals_stream
from sextant.streaming.quotes import quotes_stream_ingest
from sextant.streaming.runner import append_to_files, file_stream

# made-up quotes with awkward values: separators and quotes inside a symbol,
# a repeated row, NULLs, an empty string and a non-round double
QUOTE_ROWS = [
    ("M&M", "EQ", 1.5, 2.25, 1.0, 2.0, None, None, 300000, 4.219452503e7, "2017-01-02", None, "ZZ1"),
    ("A-B", "BL", 86.80000000000001, 87.0, 86.0, 86.5, 86.5, 86.0, 10, 865.0, "2016-05-03", 3, None),
    ("A-B", "BL", 86.80000000000001, 87.0, 86.0, 86.5, 86.5, 86.0, 10, 865.0, "2016-05-03", 3, None),
    ('Q"X,Y', "EQ", 1e-3, 2.0, 0.5, 1.0, 1.0, 1.0, 0, 0.0, "2017-12-31", 0, ""),
]


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_avro_at_most_two_files(spark, scratch_dir):
    df = spark.range(1000).select(F.col("id"), (F.col("id") / 7).cast("decimal(38,2)").alias("v"))
    out = os.path.join(scratch_dir, "avro")
    write_avro(df.repartition(9), out, max_files=2)
    assert len(glob.glob(os.path.join(out, "part-*"))) <= 2
    assert _rows(read_avro(spark, out)) == _rows(df)


def test_catalog_tables_rerun(spark, scratch_dir):
    data = os.path.join(scratch_dir, "quotes_files")
    spark.createDataFrame(QUOTE_ROWS, QUOTES).write.parquet(data)
    create_database(spark, "cat_test", os.path.join(scratch_dir, "cat_test.db"))
    for _ in range(2):
        raw = external_table(spark, "cat_test", "raw", data)
        eq = overwrite_table(raw.where(F.col("series") == "EQ"), "cat_test.eq")
        assert eq.count() == 2
    assert os.path.exists(data)


def test_text_loaders(spark, scratch_dir):
    # made-up names, titles and people in the three file layouts
    heroes = os.path.join(scratch_dir, "names.txt")
    with open(heroes, "w", encoding="utf-8") as f:
        f.write('1 "DR. SÁQUI/GALTATA ""JR"""\n2\n3 "A  B "\n')
    got = sorted(map(tuple, load_hero_names(spark, heroes).collect()))
    assert got == [(1, 'DR. SÁQUI/GALTATA "JR"'), (3, "A  B ")]

    titles = os.path.join(scratch_dir, "titles.txt")
    with open(titles, "w", encoding="latin-1") as f:
        f.write("1|Ulul (1984)|26-May-1984\n2||\n3|Zoë à la plage (1999)|\n")
    got = sorted(map(tuple, load_movie_titles(spark, titles).collect()))
    assert got == [(1, "Ulul (1984)"), (3, "Zoë à la plage (1999)")]

    ppl = os.path.join(scratch_dir, "people.csv")
    with open(ppl, "w", encoding="utf-8") as f:
        f.write('id,name,age,friends\n0,"Miqui  Thonecorro",38,326\n1,"Ixmu ",55,\n')
    df = load_people_csv(spark, ppl)
    assert df.dtypes == [("id", "bigint"), ("name", "string"), ("age", "int"), ("friends", "int")]
    assert sorted(map(tuple, df.collect())) == [(0, "Miqui  Thonecorro", 38, 326), (1, "Ixmu ", 55, None)]


def _write_part(spark, rows, schema, folder, name):
    tmp = os.path.join(folder, "_staging_" + name)
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(tmp)
    part = glob.glob(os.path.join(tmp, "part-*.parquet"))[0]
    os.rename(part, os.path.join(folder, name + ".parquet"))


def test_stream_ingest_restarts_without_loss_or_duplicates(spark, scratch_dir):
    src = os.path.join(scratch_dir, "arriving")
    os.makedirs(src)
    out = os.path.join(scratch_dir, "ingest")
    _write_part(spark, QUOTE_ROWS[:2], QUOTES, src, "q1")
    first = quotes_stream_ingest(spark, scratch_dir, out_dir=out, source=src, glob="q*.parquet")
    assert first.count() == 2
    _write_part(spark, QUOTE_ROWS[2:], QUOTES, src, "q2")
    again = quotes_stream_ingest(spark, scratch_dir, out_dir=out, source=src, glob="q*.parquet")
    assert _rows(again) == _rows(spark.createDataFrame(QUOTE_ROWS, QUOTES))


def test_keyed_tables_keep_each_key_once_across_restarts(spark, scratch_dir):
    from sextant.sources.schemas import POSTS, RATINGS
    from sextant.streaming.keyed_tables import current_ratings_stream, posts_stream_deduplicated

    at = dt.datetime(2024, 3, 1)
    posts = [(1, at, at, "a", None, " x\n"), (2, at, at, "b", "en", " x\n"), (1, at, at, "a", None, " x\n")]
    # the newer rating arrives first, then an older one and two of one time
    ratings = [[(1, 1, 3, 20)], [(1, 1, 5, 10), (1, 2, 1, 5), (1, 2, 4, 5)], [(1, 2, 2, 5), (1, 1, 3, 20)]]
    for i in range(3):
        spark.createDataFrame([posts[i]], POSTS).write.mode("append").parquet(f"{scratch_dir}/posts")
        spark.createDataFrame(ratings[i], RATINGS).write.mode("append").parquet(f"{scratch_dir}/ratings")
        seen = posts_stream_deduplicated(spark, "", f"{scratch_dir}/p", source=f"{scratch_dir}/posts")
        latest = current_ratings_stream(spark, "", f"{scratch_dir}/r", source=f"{scratch_dir}/ratings")
    assert sorted(r["post_id"] for r in seen.collect()) == [1, 2]
    assert {r["text"] for r in seen.collect()} == {" x\n"}
    assert sorted(tuple(r) for r in latest.collect()) == [(1, 1, 3, 20), (1, 2, 4, 5)]
    # the ids seen are kept on disk
    with open(f"{scratch_dir}/p/checkpoint/offsets/0") as f:
        assert "RocksDBStateStoreProvider" in f.read()
    assert "RocksDB" not in spark.conf.get("spark.sql.streaming.stateStore.providerClass", "")


def test_order_totals_whichever_side_arrives_first(spark, scratch_dir):
    # made-up orders and lines: a line before its order, one sent again after a restart, one of no order
    orders = [[], [(1, "2023-01-01", None, "NEW")], [(2, "2023-01-02", 7, "CLOSED")]]
    lines = [[(10, 1, 5, 1, 5.0, 5.0), (11, 1, 5, 1, 2.5, 2.5)], [(12, 9, 5, 1, 1.0, 1.0), (13, 1, 5, 1, None, 1.0)], [(10, 1, 5, 1, 5.0, 5.0)]]
    for new_orders, new_lines in zip(orders, lines):
        spark.createDataFrame(new_orders, RETAIL_ORDERS).write.mode("append").parquet(f"{scratch_dir}/orders")
        spark.createDataFrame(new_lines, ORDER_LINES).write.mode("append").parquet(f"{scratch_dir}/lines")
        got = order_totals_stream(spark, "", f"{scratch_dir}/o", f"{scratch_dir}/orders", f"{scratch_dir}/lines")
    assert {tuple(r) for r in got.collect()} == {
        (1, "2023-01-01", None, "NEW", 3, Decimal("7.50")), (2, "2023-01-02", 7, "CLOSED", 0, None)
    }


def test_keyed_table_rewrites_only_the_buckets_of_a_change(spark, scratch_dir):
    schema = StructType.fromDDL("k long, part string, v int, at int")
    table = KeyedTable(spark, f"{scratch_dir}/t", schema, ["k", "part"], newest_row(["k", "part"], ["at"]), buckets=8)
    assert table.read().count() == 0 and table.replaced_folders() == []
    rng = random.Random(6)
    want = {}
    for number in range(4):
        # made-up changes, some older than what is stored, one with a null key
        rows = [(rng.randint(0, 30), rng.choice("ab"), rng.randint(0, 9), rng.randint(0, 99)) for _ in range(40 if number < 3 else 1)]
        rows += [(None, "a", 1, number)]
        before = {r[0] for r in table.read().select(F.input_file_name()).distinct().collect()}
        for _ in range(2):  # a batch that runs again changes nothing
            table.apply(spark.createDataFrame(rows, schema), number)
        for k, part, v, at in rows:
            want[k, part] = max(want.get((k, part), (-1, -1)), (at, v))
        got = table.read().collect()
        assert len(got) == len(want) and {(r["k"], r["part"]): (r["at"], r["v"]) for r in got} == want
    after = {r[0] for r in table.read().select(F.input_file_name()).distinct().collect()}
    assert len(after - before) <= 2 < len(after & before)
    assert len(table.replaced_folders()) > 0 and not any(f in x for f in table.replaced_folders() for x in after)


def test_keyed_table_computes_a_change_once(spark, scratch_dir):
    schema = StructType.fromDDL("k long, at int")
    table = KeyedTable(spark, f"{scratch_dir}/t", schema, ["k"], newest_row(["k"], ["at"]), buckets=4)
    read = spark.sparkContext.accumulator(0)

    def watch(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    for number in range(2):
        # made-up changes: a key that repeats, one without a value
        rows = [(i % 20, i + number) for i in range(30)] + [(None, number)]
        table.apply(spark.createDataFrame(rows, schema).mapInArrow(watch, schema), number)
    assert read.value == 2 * len(rows)
    assert {tuple(r) for r in table.read().collect()} == {(i, i + 21 if i < 10 else i + 1) for i in range(20)} | {(None, 1)}


def test_streams_over_an_empty_folder_return_no_rows(spark, scratch_dir):
    from sextant.streaming.logs import status_counts_per_hour_stream

    src = os.path.join(scratch_dir, "nothing_yet")
    os.makedirs(src)
    got = quotes_stream_ingest(spark, scratch_dir, out_dir=os.path.join(scratch_dir, "q"), source=src)
    assert got.count() == 0 and got.columns == [f.name for f in QUOTES.fields]
    hourly = status_counts_per_hour_stream(
        spark, scratch_dir, out_dir=os.path.join(scratch_dir, "h"), source=src
    )
    assert hourly.count() == 0


def test_stream_reads_a_table_stored_as_a_folder(spark, scratch_dir):
    tables = os.path.join(scratch_dir, "tables")
    df = spark.createDataFrame(QUOTE_ROWS, QUOTES)
    df.repartition(3).write.parquet(os.path.join(tables, "quotes.parquet"))
    got = quotes_stream_ingest(spark, tables, out_dir=os.path.join(scratch_dir, "ingest"))
    assert _rows(got) == _rows(df)


def test_sliding_counts_with_late_posts_and_restart(spark, scratch_dir):
    src = os.path.join(scratch_dir, "posts")
    os.makedirs(src)
    t0 = dt.datetime(2024, 3, 1, 0, 0, 0)

    def post(pid, minute, text):
        ts = t0 + dt.timedelta(minutes=minute)
        return (pid, ts, ts, "@a", None, text)

    # made-up posts; the second file holds one post far behind the watermark
    _write_part(spark, [post(1, 0, "#a x"), post(2, 1, "#a #b"), post(3, 20, "#c")], POSTS, src, "p1")
    _write_part(spark, [post(4, 2, "#late"), post(5, 31, "#d")], POSTS, src, "p2")
    out = os.path.join(scratch_dir, "counts")

    def run():
        posts = file_stream(spark, src, POSTS, glob="p*.parquet", max_files_per_trigger=1)
        counts = sliding_tag_counts(tag_events(posts), "300 seconds", "60 seconds", "10 minutes")
        append_to_files(counts, out + "/rows", out + "/cp")
        return spark.read.parquet(out + "/rows")

    got = {(r["window_start"], r["tag"]): r["n"] for r in run().collect()}
    assert got[(t0, "#a")] == 2 and got[(t0 - dt.timedelta(minutes=4), "#a")] == 1
    assert got[(t0, "#b")] == 1
    # a post behind the watermark may be dropped; if kept it counts once
    assert all(n == 1 for (_, tag), n in got.items() if tag == "#late")
    assert all(start + dt.timedelta(minutes=5) <= t0 + dt.timedelta(minutes=21) for start, _ in got)
    again = {(r["window_start"], r["tag"]): r["n"] for r in run().collect()}
    assert again == got


@pytest.mark.parametrize("slide", [1, 7, 60])
def test_windows_added_up_from_panes_equal_the_direct_count(spark, scratch_dir, slide):
    rng = random.Random(slide)
    t0 = dt.datetime(2024, 3, 1)
    # made-up posts of an hour, some of them minutes late, in two files
    seconds = sorted(rng.randint(0, 3600) for _ in range(120))
    rows = [(i, t0 + dt.timedelta(seconds=s - rng.choice([0, 0, 200])), t0, "@a", None, f"#{s % 3} x #{s % 2}") for i, s in enumerate(seconds)]
    spark.createDataFrame(rows, POSTS).coalesce(1).write.parquet(f"{scratch_dir}/posts")
    posts = file_stream(spark, f"{scratch_dir}/posts", POSTS)
    append_to_files(sliding_tag_counts(tag_events(posts), "300 seconds", f"{slide} seconds", "10 minutes"), f"{scratch_dir}/out", f"{scratch_dir}/cp")
    want = Counter()
    for _, at, _, _, _, text in rows:
        second = int((at - t0).total_seconds())
        for start in range(second - (second + int(t0.timestamp())) % slide, second - 300, -slide):
            for tag in (text.split()[0], text.split()[2]):
                want[start, tag] += 1
    closed = max(int((r[1] - t0).total_seconds()) for r in rows) - 600
    got = {(int((r["window_start"] - t0).total_seconds()), r["tag"]): r["n"] for r in spark.read.parquet(f"{scratch_dir}/out").collect()}
    assert got == {k: n for k, n in want.items() if k[0] + 300 <= closed} and got


def test_files_of_any_age_are_streamed(spark, sf_mid, scratch_dir):
    rows = read_table(spark, sf_mid, "quotes").limit(10).coalesce(1)
    folder, out = os.path.join(scratch_dir, "arriving"), os.path.join(scratch_dir, "out")
    rows.write.parquet(folder)
    assert quotes_stream_ingest(spark, sf_mid, out_dir=out, source=folder).count() == 10
    before = set(os.listdir(folder))
    rows.write.mode("append").parquet(folder)
    for name in set(os.listdir(folder)) - before:
        old = os.path.getmtime(os.path.join(folder, name)) - 30 * 86400
        os.utime(os.path.join(folder, name), (old, old))
    assert quotes_stream_ingest(spark, sf_mid, out_dir=out, source=folder).count() == 20

def test_always_on_stream_picks_up_new_files(spark, scratch_dir):
    src = os.path.join(scratch_dir, "live")
    os.makedirs(src)
    out = os.path.join(scratch_dir, "live_out")
    _write_part(spark, QUOTE_ROWS[:1], QUOTES, src, "q1")
    stream = file_stream(spark, src, QUOTES, glob="q*.parquet")
    query = append_to_files(stream, out + "/rows", out + "/cp", once=False, interval="1 second")
    try:
        query.processAllAvailable()
        _write_part(spark, QUOTE_ROWS[1:], QUOTES, src, "q2")
        query.processAllAvailable()
    finally:
        query.stop()
    got = spark.read.schema(QUOTES).parquet(out + "/rows")
    assert _rows(got) == _rows(spark.createDataFrame(QUOTE_ROWS, QUOTES))


def test_log_streams_restart_without_double_counting(spark, scratch_dir):
    from sextant.sources.schemas import ACCESS_LOG
    from sextant.streaming.logs import (
        access_log_status_counts_stream,
        status_counts_per_hour_stream,
    )

    src = os.path.join(scratch_dir, "logs")
    os.makedirs(src)
    # made-up log lines; the second file holds a line hours late
    first = [
        ("a.log", 1, 'h1 - - [01/Mar/2024:00:10:00 +0000] "GET / HTTP/1.1" 200 5'),
        ("a.log", 2, 'h2 - - [01/Mar/2024:00:20:00 +0000] "GET /x HTTP/1.1" 404 -'),
        ("a.log", 3, "junk"),
    ]
    second = [
        ("b.log", 1, 'h1 - - [01/Mar/2024:03:00:00 +0000] "GET / HTTP/1.1" 200 7'),
        ("b.log", 2, 'h3 - - [01/Mar/2024:00:59:59 +0000] "GET / HTTP/1.1" 200 1'),
    ]
    counts_dir = os.path.join(scratch_dir, "counts")
    hourly_dir = os.path.join(scratch_dir, "hourly")
    _write_part(spark, first, ACCESS_LOG, src, "a")
    access_log_status_counts_stream(spark, scratch_dir, out_dir=counts_dir, source=src, glob="*.parquet")
    status_counts_per_hour_stream(spark, scratch_dir, out_dir=hourly_dir, source=src, glob="*.parquet")
    _write_part(spark, second, ACCESS_LOG, src, "b")
    counts = access_log_status_counts_stream(
        spark, scratch_dir, out_dir=counts_dir, source=src, glob="*.parquet"
    )
    hourly = status_counts_per_hour_stream(
        spark, scratch_dir, out_dir=hourly_dir, source=src, glob="*.parquet"
    )
    assert sorted(map(tuple, counts.collect()), key=repr) == sorted(
        [(200, 3), (404, 1), (None, 1)], key=repr
    )
    t0 = dt.datetime(2024, 3, 1)
    got = sorted((r["window_start"], r["status"], r["n"]) for r in hourly.collect())
    assert got == [(t0, 200, 2), (t0, 404, 1), (t0 + dt.timedelta(hours=3), 200, 1)]
