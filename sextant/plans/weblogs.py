"""Web-server access logs: structured fields from raw lines and distinct
client hosts per hour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sextant.functions.text import log_fields
from sextant.operators.relational import spread
from sextant.sources.tables import read_table


def parse_access_log(lines: DataFrame) -> DataFrame:
    """(log_file, line_no) and the parsed fields of every line, junk included.
    Works unchanged on a streaming DataFrame."""
    return lines.select("log_file", "line_no", *log_fields(F.col("line")))


def access_log_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every access-log line with host, time, request parts, status and size."""
    return parse_access_log(spread(read_table(spark, data_dir, "access_log")))


def hour_start(ts: str) -> F.Column:
    """Start of the UTC hour holding ``ts`` (epoch-aligned, independent of
    the session time zone); NULL without a time."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(F.col(ts)) / 3600) * 3600)


def approx_distinct_hosts_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct client hosts per UTC hour of event time; lines
    without a host or a time are left out.

    HyperLogLog++ with a 1.5% relative standard deviation: estimates stay
    within a few percent, and the sketch is half the size of a 1% one, which
    halves the cost of updating and merging it.  Lines are left out after
    counting, as a filter before it would run the patterns twice."""
    host = F.when(F.col("host") != "", F.col("host"))
    per_hour = access_log_parse(spark, data_dir).groupBy(hour_start("event_time").alias("window_start"))
    hosts = per_hour.agg(F.approx_count_distinct(host, rsd=0.015).alias("hosts"))
    return hosts.where(F.col("window_start").isNotNull() & (F.col("hosts") > 0))


def endpoint_traffic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, distinct client hosts and bytes sent per page, busiest first.
    A page is an endpoint without its query string; lines without one count
    under ''."""
    lines = access_log_parse(spark, data_dir).select(
        F.substring_index("endpoint", "?", 1).alias("path"), F.when(F.col("host") != "", F.col("host")).alias("host"), "content_size"
    )
    # one row per page and host first, so that a busy page is many tasks' work
    visits = lines.groupBy("path", "host").agg(F.count(F.lit(1)).alias("n"), F.sum("content_size").alias("size"))
    report = visits.groupBy("path").agg(
        F.sum("n").alias("requests"), F.count("host").alias("hosts"), F.coalesce(F.sum("size"), F.lit(0)).alias("bytes")
    )
    return report.orderBy(F.col("requests").desc(), "path")


def visits_by_slot(lines: DataFrame, gap_seconds: int) -> DataFrame:
    """The visits of each client host, a row for each slot of time in which it sent
    requests: host, slot, visit, and the first, last and number of requests.

    A request more than ``gap_seconds`` after the host's last one begins a new
    visit.  Requests within one slot as long as the gap always share a visit, so
    they are counted per host and slot first; ordering a host's visits then takes
    one row per slot, however many requests it sends."""
    slots = (
        lines.groupBy("host", slot_of("event_time", gap_seconds).alias("slot"))
        .agg(F.min("event_time").alias("first"), F.max("event_time").alias("last"), F.count(F.lit(1)).alias("n"))
        .where((F.col("host") != "") & F.col("slot").isNotNull())
    )
    by_time = Window.partitionBy("host").orderBy("slot")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(by_time))
    begins = slots.withColumn("begins", (pause > gap_seconds * 1_000_000).cast("int"))
    return begins.withColumn("visit", F.coalesce(F.sum("begins").over(by_time), F.lit(0))).drop("begins")


def slot_of(time: str, seconds: int) -> Column:
    return F.floor(F.unix_seconds(time) / seconds)


def visitor_sessions(spark: SparkSession, data_dir: str, gap_seconds: int = 1800) -> DataFrame:
    """Visits per client host, parted by more than ``gap_seconds`` without a request.
    Lines without host or time are left out."""
    return (
        visits_by_slot(access_log_parse(spark, data_dir), gap_seconds)
        .groupBy("host", "visit")
        .agg(F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.sum("n").alias("requests"))
        .drop("visit")
    )


def checkout_funnel(spark: SparkSession, data_dir: str, gap_seconds: int = 1800) -> DataFrame:
    """How many visits of each day went on from the products to the cart and to the
    checkout, in this order.

    Only the seconds in which a host asked for one of these pages are followed, so
    a busy host adds no more rows than its visit has seconds.
    """
    lines = access_log_parse(spark, data_dir)
    slots = visits_by_slot(lines, gap_seconds)
    path = F.substring_index("endpoint", "?", 1)
    page = F.when((path == "/products") | path.startswith("/products/"), 1).when(path == "/cart", 2).when(path == "/checkout", 3)
    asked = lines.select("host", slot_of("event_time", gap_seconds).alias("slot"), "event_time", page.alias("page")).where("page is not null").distinct()
    visit = Window.partitionBy("host", "visit")
    at = lambda page, since=None: F.when((F.col("page") == page) & (F.lit(True) if since is None else F.col("event_time") >= F.col(since)), F.col("event_time"))
    reached = asked.join(slots.select("host", "slot", "visit"), ["host", "slot"])
    for page_number, since in ((1, None), (2, "t1"), (3, "t2")):
        reached = reached.withColumn(f"t{page_number}", F.min(at(page_number, since)).over(visit))
    depth = reached.groupBy("host", "visit").agg(*[F.max(F.col(f"t{i}").isNotNull().cast("int")).alias(f"s{i}") for i in (1, 2, 3)])
    starts = slots.groupBy("host", "visit").agg(F.to_date(F.min("first")).alias("visit_date"))
    counts = starts.join(depth, ["host", "visit"], "left").groupBy("visit_date").agg(
        F.count(F.lit(1)).alias("s0"), *[F.coalesce(F.sum(f"s{i}"), F.lit(0)).alias(f"s{i}") for i in (1, 2, 3)]
    )
    steps = F.array(*[F.struct(F.lit(i).alias("step"), F.lit(p).alias("page"), F.col(f"s{i}").alias("visits")) for i, p in enumerate(("visit", "products", "cart", "checkout"))])
    return counts.select("visit_date", "s0", F.explode(steps).alias("x")).select("visit_date", "x.*", (F.col("x.visits") / F.col("s0")).alias("share"))


# ------------------------------------------------------ expected-result SQL
# DuckDB's regular expressions have no look-behind, so the status pattern
# captures the white space around the number instead.

ACCESS_LOG_PARSE_SQL = r"""
WITH p AS (
  SELECT log_file, line_no, line,
         regexp_extract(line, '^(\S+)\s', 1) AS host,
         regexp_extract(line, '\[(\d{2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4})\]', 1) AS timestamp,
         regexp_extract(line, '"([^"\s]+) ([^"\s]+)(?: ([^"\s]+))?"', 1) AS method,
         regexp_extract(line, '"([^"\s]+) ([^"\s]+)(?: ([^"\s]+))?"', 2) AS endpoint,
         regexp_extract(line, '"([^"\s]+) ([^"\s]+)(?: ([^"\s]+))?"', 3) AS protocol,
         regexp_extract(line, '\s(\d{3})\s', 1) AS status_text,
         regexp_extract(line, '\s(\d+)$', 1) AS size_text
  FROM access_log)
SELECT log_file, line_no, host, timestamp,
       CASE WHEN timestamp <> '' THEN strptime(timestamp, '%d/%b/%Y:%H:%M:%S %z') END AS event_time,
       method, endpoint, protocol,
       TRY_CAST(nullif(status_text, '') AS INTEGER) AS status,
       TRY_CAST(nullif(size_text, '') AS INTEGER) AS content_size
FROM p
"""

STATUS_COUNTS_SQL = (
    "SELECT status, count(*) AS n FROM (" + ACCESS_LOG_PARSE_SQL + ") GROUP BY status"
)

STATUS_COUNTS_PER_HOUR_SQL = (
    "SELECT time_bucket(INTERVAL 1 HOUR, event_time) AS window_start, "
    "time_bucket(INTERVAL 1 HOUR, event_time) + INTERVAL 1 HOUR AS window_end, status, count(*) AS n "
    "FROM (" + ACCESS_LOG_PARSE_SQL + ") WHERE event_time IS NOT NULL GROUP BY 1, 2, 3"
)

ENDPOINT_TRAFFIC_SQL = (
    "SELECT split_part(endpoint, '?', 1) AS path, count(*) AS requests, "
    "count(DISTINCT nullif(host, '')) AS hosts, CAST(coalesce(sum(content_size), 0) AS BIGINT) AS bytes "
    "FROM (" + ACCESS_LOG_PARSE_SQL + ") GROUP BY 1 ORDER BY requests DESC, path"
)

VISITOR_SESSIONS_SQL = (
    "WITH l AS (SELECT host, event_time, event_time - lag(event_time) OVER w > INTERVAL 30 MINUTE AS begins "
    "FROM (" + ACCESS_LOG_PARSE_SQL + ") WHERE host <> '' AND event_time IS NOT NULL "
    "WINDOW w AS (PARTITION BY host ORDER BY event_time)), "
    "s AS (SELECT *, count(*) FILTER (begins) OVER (PARTITION BY host ORDER BY event_time) AS visit FROM l) "
    "SELECT host, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS requests "
    "FROM s GROUP BY host, visit"
)

CHECKOUT_FUNNEL_SQL = (
    "WITH l AS (SELECT host, event_time, split_part(endpoint, '?', 1) AS path, event_time - lag(event_time) OVER w > INTERVAL 30 MINUTE AS begins "
    "FROM (" + ACCESS_LOG_PARSE_SQL + """) WHERE host <> '' AND event_time IS NOT NULL WINDOW w AS (PARTITION BY host ORDER BY event_time)),
s AS (SELECT *, count(*) FILTER (begins) OVER (PARTITION BY host ORDER BY event_time) AS visit FROM l),
a AS (SELECT *, min(event_time) FILTER (path = '/products' OR path LIKE '/products/%') OVER (PARTITION BY host, visit) AS t1 FROM s),
b AS (SELECT *, min(event_time) FILTER (path = '/cart' AND event_time >= t1) OVER (PARTITION BY host, visit) AS t2 FROM a),
v AS (SELECT CAST(min(event_time) AT TIME ZONE 'UTC' AS DATE) AS visit_date, true AS s0, max(t1) IS NOT NULL AS s1, max(t2) IS NOT NULL AS s2,
             coalesce(bool_or(path = '/checkout' AND event_time >= t2), false) AS s3 FROM b GROUP BY host, visit),
n AS (SELECT visit_date, unnest([0, 1, 2, 3]) AS step, unnest(['visit', 'products', 'cart', 'checkout']) AS page,
             unnest([count(*), count(*) FILTER (s1), count(*) FILTER (s2), count(*) FILTER (s3)]) AS visits, count(*) AS every FROM v GROUP BY visit_date)
SELECT visit_date, step, page, visits, visits / every AS share FROM n
"""
)
