"""Tables that hold every key once, kept up to date by a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sextant.session import run_dir
from sextant.sources.keyed import KeyedTable, newest_row
from sextant.sources.schemas import ORDER_LINES, POSTS, RATINGS, RETAIL_ORDERS
from sextant.streaming.runner import append_to_files, for_each_batch, read_output, table_stream


def posts_stream_deduplicated(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, source: str | None = None, glob: str | None = None
) -> DataFrame:
    """Ingest the post stream into a table that holds every post_id once.

    The ids seen are kept in the stream's state on disk without a time limit, so a
    copy is recognised however late it comes, also after a restart with the same
    ``out_dir``.
    """
    run = out_dir or run_dir(spark, "posts_stream_deduplicated")
    posts = table_stream(spark, data_dir, "posts", POSTS, source=source, glob=glob).dropDuplicates(["post_id"])
    append_to_files(posts, f"{run}/table", f"{run}/checkpoint", name="posts_once", disk_state=True)
    return read_output(spark, f"{run}/table", POSTS)


def current_ratings_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, source: str | None = None, glob: str | None = None
) -> DataFrame:
    """Every user's latest rating of each movie, from ratings in any order; of
    ratings given at the same time the greatest counts.

    The table holds one row per user and movie.  A batch is merged into the
    buckets of its keys, and a batch that runs again after a stop is skipped if it
    was merged before.  No state is kept besides the table.
    """
    run = out_dir or run_dir(spark, "current_ratings_stream")
    keys = ["user_id", "movie_id"]
    table = KeyedTable(spark, f"{run}/table", RATINGS, keys, newest_row(keys, ["rated_at", "rating"]))
    arriving = table_stream(spark, data_dir, "ratings", RATINGS, source=source, glob=glob)
    for_each_batch(arriving, table.apply, f"{run}/checkpoint", mode="append", name="current_ratings")
    return table.read()


def _added_up(rows: DataFrame) -> DataFrame:
    """One row per order: the columns of the order itself, which one row has, and
    the sums over its lines."""
    told = [F.max(c).alias(c) for c in ("order_date", "order_customer_id", "order_status", "known")]
    sums = [F.sum("lines").alias("lines"), F.sum("total").cast("decimal(38,2)").alias("total")]
    return rows.groupBy("order_id").agg(*told, *sums).select(rows.columns)


def order_totals_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    orders_source: str | None = None,
    lines_source: str | None = None,
) -> DataFrame:
    """Every order with the number of its lines and their total, from a stream of
    orders and one of order lines, which may arrive in any order.

    Line ids are kept on disk without a time limit, so a line sent again never
    counts twice.  What is new adds up in a table with a row per order; lines
    whose order hasn't arrived wait there and aren't returned.
    """
    run = out_dir or run_dir(spark, "order_totals_stream")
    orders = table_stream(spark, data_dir, "retail_orders", RETAIL_ORDERS, source=orders_source)
    lines = table_stream(spark, data_dir, "order_lines", ORDER_LINES, source=lines_source).dropDuplicates(["order_item_id"])
    amount = F.col("subtotal").cast("decimal(18,2)").cast("decimal(38,2)")
    news = orders.select("*", F.lit(True).alias("known"), F.lit(0).cast("long").alias("lines")).unionByName(
        lines.select("order_id", F.lit(False).alias("known"), F.lit(1).cast("long").alias("lines"), amount.alias("total")),
        allowMissingColumns=True,
    )
    table = KeyedTable(spark, f"{run}/table", news.schema, ["order_id"], _added_up)
    for_each_batch(news, table.apply, f"{run}/checkpoint", mode="append", name="order_totals", disk_state=True)
    return table.read().where("known").select(*orders.columns, "lines", "total")


# ------------------------------------------------------ expected-result SQL

POSTS_ONCE_SQL = "SELECT DISTINCT ON (post_id) * FROM posts"

CURRENT_RATINGS_SQL = """
SELECT user_id, movie_id, rating, rated_at FROM ratings
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, rating DESC) = 1
"""

ORDER_TOTALS_SQL = """
WITH l AS (SELECT DISTINCT ON (order_item_id) * FROM order_lines),
t AS (SELECT order_id, count(*) AS lines, sum(CAST(subtotal AS DECIMAL(18,2))) AS total FROM l GROUP BY order_id)
SELECT o.*, coalesce(lines, 0) AS lines, total FROM retail_orders o LEFT JOIN t ON o.order_id = t.order_id
"""
