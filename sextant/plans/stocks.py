"""Stock study on daily exchange quotes.

Question 1 extracts one symbol, question 2 reports yearly close statistics of
the EQ series, and question 3 screens liquid days of one year, keeps ten
sector symbols and correlates every pair of them over the dates they share.
Each job is a function of ``(spark, data_dir)`` over ``quotes.parquet``;
jobs that save intermediate results write below the shared checkpoint folder
and replace their earlier outputs when rerun, or write into a caller's
``out_dir``, which they never clear.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sextant.functions.numeric import cents
from sextant.operators.correlation import closest_members
from sextant.operators.relational import (
    count_rows,
    filter_equals,
    filter_in,
    pair_within_key,
)
from sextant.operators.stats import approx_quantiles, correlation_within_key, group_statistics
from sextant.session import database_dir, job_dir, run_dir
from sextant.sources.catalog import create_database, external_table, overwrite_table
from sextant.sources.delimited import (
    export_delimited,
    export_report,
    read_delimited,
    read_delimited_checked,
)
from sextant.sources.schemas import QUOTE_COLUMNS, QUOTES
from sextant.sources.tables import read_table, table_path

# The ten sector symbols of question 3.
SECTOR_SYMBOLS = (
    "QUANTEX",
    "NIMBUSIT",
    "ORBITSYS",
    "CODEVA",
    "DATAFLUX",
    "TEKNOVA",
    "MINDARC",
    "SOFTLAB",
    "INFRAWAVE",
    "CYBERLN",
)
DATABASE = "stocks"


def quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "quotes")


def in_year(year: int):
    """trade_date inside ``year``, written as a string range so that Parquet
    row-group statistics can skip other years."""
    return (F.col("trade_date") >= f"{year:04d}-01-01") & (F.col("trade_date") < f"{year + 1:04d}-01-01")


def year_of_trade() -> F.Column:
    return F.substring("trade_date", 1, 4).cast("int")


def _database(spark: SparkSession) -> str:
    create_database(spark, DATABASE, database_dir(spark, DATABASE))
    return DATABASE


def _outputs(spark: SparkSession, job: str, out_dir: str | None) -> tuple[str, str]:
    """Output folder and write mode of a job that saves files.

    By default the job writes to its own folder of this application and a
    rerun replaces what the earlier run wrote there.  A folder given by the
    caller is never cleared: writing into existing outputs there fails.
    """
    if out_dir is None:
        return job_dir(spark, job), "overwrite"
    return out_dir, "errorifexists"


# ---------------------------------------------------------------- filters


def quotes_for_series(spark: SparkSession, data_dir: str, series: str = "EQ") -> DataFrame:
    """Every quote of one series (exact match)."""
    return filter_equals(quotes(spark, data_dir), "series", series)


def quotes_for_symbol_any_case(
    spark: SparkSession, data_dir: str, symbol: str = "quantex"
) -> DataFrame:
    """Quotes of one symbol, letter case ignored on both sides."""
    return filter_equals(quotes(spark, data_dir), "symbol", symbol, ignore_case=True)


def quotes_in_symbol_list(
    spark: SparkSession, data_dir: str, symbols: Sequence[str] = SECTOR_SYMBOLS
) -> DataFrame:
    """Quotes whose symbol is a member of ``symbols``."""
    return filter_in(quotes(spark, data_dir), "symbol", symbols)


def quotes_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of quote rows as a one-row table."""
    return count_rows(quotes(spark, data_dir))


def symbol_ohlc(spark: SparkSession, data_dir: str, symbol: str = "QUANTEX") -> DataFrame:
    """Symbol, open, high, low and close of every quote of one symbol."""
    return filter_equals(quotes(spark, data_dir), "symbol", symbol).select(
        "symbol", "open", "high", "low", "close"
    )


def symbol_row_count(spark: SparkSession, data_dir: str, symbol: str = "QUANTEX") -> DataFrame:
    """Number of quotes of one symbol (0 when it has none)."""
    return count_rows(filter_equals(quotes(spark, data_dir), "symbol", symbol))


def liquid_days(
    spark: SparkSession, data_dir: str, year: int = 2017, min_qty: int = 300_000
) -> DataFrame:
    """Quote rows of ``year`` whose own traded quantity reaches ``min_qty``."""
    q = quotes(spark, data_dir)
    return q.where(in_year(year) & (F.col("tottrdqty") >= min_qty))


def liquid_days_preview(
    spark: SparkSession, data_dir: str, year: int = 2017, min_qty: int = 300_000, n: int = 25
) -> DataFrame:
    """Any ``n`` rows of the liquid-day screen (a preview; feeds nothing)."""
    return liquid_days(spark, data_dir, year, min_qty).limit(n)


def liquid_symbols(
    spark: SparkSession, data_dir: str, year: int = 2017, min_avg_qty: int = 300_000
) -> DataFrame:
    """Quote rows of ``year`` for symbols whose mean daily traded quantity
    (summed over a day's rows first) reaches ``min_avg_qty``.

    The qualifying symbols are found by two partial aggregations and returned
    to the rows by a left-semi join, which Spark broadcasts when the symbol
    list is small.
    """
    rows = quotes(spark, data_dir).where(in_year(year))
    daily = rows.groupBy("symbol", "trade_date").agg(F.sum("tottrdqty").alias("qty"))
    qualifying = (
        daily.groupBy("symbol")
        .agg(F.avg("qty").alias("avg_qty"))
        .where(F.col("avg_qty") >= min_avg_qty)
        .select("symbol")
    )
    return rows.join(qualifying, on="symbol", how="left_semi")


# ----------------------------------------------------------- question 1


def stock_symbol_extract(
    spark: SparkSession, data_dir: str, symbol: str = "QUANTEX", out_dir: str | None = None
) -> DataFrame:
    """Question 1: every quote of one symbol.

    Writes the rows as headerless comma-separated text (``rows``), the
    symbol/open/high/low/close projection (``ohlc``) and the row count
    (``count``), replacing a rerun's outputs, and returns the rows.  The quote
    table is scanned once: the selected rows are saved as Parquet
    (``selected``) and the three outputs are derived from that copy.
    """
    out, mode = _outputs(spark, "stock_symbol_extract", out_dir)
    filter_equals(quotes(spark, data_dir), "symbol", symbol).write.mode(mode).parquet(
        f"{out}/selected"
    )
    rows = spark.read.schema(QUOTES).parquet(f"{out}/selected")
    export_delimited(rows, f"{out}/rows", mode=mode)
    export_delimited(rows.select("symbol", "open", "high", "low", "close"), f"{out}/ohlc", mode=mode)
    count_rows(rows).write.mode(mode).option("header", True).csv(f"{out}/count")
    return rows


# ----------------------------------------------------------- question 2


def yearly_stats(df: DataFrame, series: str = "EQ", ddof: int = 0) -> DataFrame:
    """Per symbol and year of the ``series`` rows: min, max, mean and
    deviation of the close (unordered; see :func:`report_order`)."""
    eq = filter_equals(df, "series", series).withColumn("year", year_of_trade())
    stats = group_statistics(eq, ["symbol", "year"], "close", ddof=ddof)
    return stats.select("symbol", "year", "min", "max", "mean", "std")


def report_order() -> list:
    """Report order of the yearly statistics: symbol, then year descending."""
    return [F.col("symbol").asc(), F.col("year").desc()]


def stock_yearly_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Question 2: yearly close statistics of the EQ series.

    Saves the EQ rows and the statistics as delimited text and registers the
    statistics as catalog table ``stocks.yearly_stats``; returns the table in
    report order.  The statistics are computed once, into the table, and
    the text copy is written from the table.
    """
    out, mode = _outputs(spark, "stock_yearly_stats", out_dir)
    q = quotes(spark, data_dir)
    export_delimited(filter_equals(q, "series", "EQ"), f"{out}/eq_rows", mode=mode)
    db = _database(spark)
    saved = overwrite_table(yearly_stats(q), f"{db}.yearly_stats")
    ordered = saved.orderBy(*report_order())
    export_delimited(ordered, f"{out}/stats", mode=mode)
    return ordered


def yearly_stats_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly close statistics (population deviation) per symbol, series and
    year, so BE and BL rows are reported beside EQ instead of dropped;
    ordered by symbol, series, then year descending."""
    q = quotes(spark, data_dir).withColumn("year", year_of_trade())
    stats = group_statistics(q, ["symbol", "series", "year"], "close")
    return stats.select("symbol", "series", "year", "min", "max", "mean", "std").orderBy(
        F.col("symbol").asc(), F.col("series").asc(), F.col("year").desc()
    )


def yearly_stats_sample_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question 2 with the sample standard deviation (NULL for one row)."""
    return yearly_stats(quotes(spark, data_dir), ddof=1).orderBy(*report_order())


def yearly_stats_report_file(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Question 2 as one comma-separated file with a header line
    ``symbol,min,max,mean,std,year``, rows in report order; returns the rows
    read back from that file in file order."""
    out = out_dir or run_dir(spark, "yearly_stats_report_file")
    stats = yearly_stats(quotes(spark, data_dir)).select(
        "symbol", "min", "max", "mean", "std", "year"
    )
    export_report(stats, out, order_by=report_order())
    schema = "symbol string, min double, max double, mean double, std double, year int"
    return spark.read.schema(schema).option("header", True).csv(out)


def approx_daily_qty_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of daily traded quantity per EQ
    symbol and year."""
    eq = filter_equals(quotes(spark, data_dir), "series", "EQ").withColumn("year", year_of_trade())
    return approx_quantiles(eq, ["symbol", "year"], "tottrdqty", {"p50": 0.5, "p90": 0.9})


def daily_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The EQ close of each symbol and trading day, once however often it was sent."""
    eq = filter_equals(quotes(spark, data_dir), "series", "EQ")
    return eq.groupBy("symbol", "trade_date").agg(F.max("close").alias("close"))


def symbol_risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volatility of daily returns, beta to the mean return of all symbols, and the
    deepest fall from a peak, per symbol.

    A symbol's history is one row a trading day, which is what its window holds.
    """
    by_date = Window.partitionBy("symbol").orderBy("trade_date")
    closes = daily_closes(spark, data_dir).where("close > 0")
    peak = F.max("close").over(by_date)
    days = closes.withColumn("fall", 1 - F.col("close") / peak).withColumn("r", F.col("close") / F.lag("close").over(by_date) - 1)
    market = days.groupBy("trade_date").agg(F.avg("r").alias("m"))
    moves = days.join(market, "trade_date").withColumn("m", F.when(F.col("r").isNotNull(), F.col("m")))
    spread = F.var_samp("m")
    return moves.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("days"),
        F.stddev_samp("r").alias("volatility"),
        F.when(spread > 0, F.covar_samp("r", "m") / spread).alias("beta"),
        F.max("fall").alias("max_drawdown"),
    )


def moving_average_signals(spark: SparkSession, data_dir: str, short: int = 50, long: int = 200) -> DataFrame:
    """Days on which the mean close of a symbol's latest ``short`` quotes crosses that
    of its latest ``long`` ones, compared exactly."""
    by_date = Window.partitionBy("symbol").orderBy("trade_date")
    last = lambda n: F.sum(cents("close")).over(by_date.rowsBetween(1 - n, 0))
    sums = daily_closes(spark, data_dir).withColumns({"a": last(short), "b": last(long), "n": F.row_number().over(by_date)})
    gap = F.col("a") * long - F.col("b") * short
    state = F.when(gap > 0, "up").when(gap < 0, "down")
    told = sums.where(F.col("n") >= long).withColumn("state", F.last(state, ignorenulls=True).over(by_date))
    changed = told.withColumn("before", F.lag("state").over(by_date)).where(F.col("state") != F.col("before"))
    average = lambda c, n: F.col(c) / F.lit(100.0 * n)
    return changed.select(
        "symbol", "trade_date", F.col("state").alias("signal"), average("a", short).alias("short_avg"), average("b", long).alias("long_avg")
    )


# ----------------------------------------------------------- question 3


def sector_subset(
    spark: SparkSession,
    data_dir: str,
    year: int = 2017,
    min_qty: int = 300_000,
    symbols: Sequence[str] = SECTOR_SYMBOLS,
) -> DataFrame:
    """Liquid-day rows of ``year`` for the listed symbols."""
    return filter_in(liquid_days(spark, data_dir, year, min_qty), "symbol", symbols)


def pairs_by_date(rows: DataFrame) -> DataFrame:
    """Every pair of rows on the same trade_date with symbol1 > symbol2
    (binary order); repeated rows multiply pairs."""
    a = rows.select("trade_date", F.col("symbol").alias("symbol1"), F.col("close").alias("close1"))
    b = rows.select("trade_date", F.col("symbol").alias("symbol2"), F.col("close").alias("close2"))
    return pair_within_key(a, b, ["trade_date"], F.col("symbol1") > F.col("symbol2")).select(
        "symbol1", "close1", "symbol2", "close2", "trade_date"
    )


def quote_pairs_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of screened sector quotes of different symbols on one date."""
    return pairs_by_date(sector_subset(spark, data_dir))


def correlation_report(rows: DataFrame, scale: int | None) -> DataFrame:
    corr = correlation_within_key(rows, "trade_date", "symbol", "close", scale=scale)
    return corr.orderBy(
        F.col("corr").desc_nulls_last(), F.col("symbol1").asc(), F.col("symbol2").asc()
    )


def symbol_pair_correlation(
    spark: SparkSession, data_dir: str, symbols: Sequence[str] = SECTOR_SYMBOLS
) -> DataFrame:
    """Pearson correlation of EQ closes for every pair of listed symbols over
    all dates both traded (not rounded)."""
    eq = filter_in(filter_equals(quotes(spark, data_dir), "series", "EQ"), "symbol", symbols)
    return correlation_report(eq, scale=None)


def market_price_peers(spark: SparkSession, data_dir: str, k: int = 10, min_pairs: int = 50) -> DataFrame:
    """For every symbol of the market the ``k`` others whose EQ closes correlate
    most with its own, over more than ``min_pairs`` shared quotes."""
    eq = filter_equals(quotes(spark, data_dir), "series", "EQ")
    return closest_members(eq, "trade_date", "symbol", "close", k, min_pairs).select(
        F.col("member1").alias("symbol"), "rank", F.col("member2").alias("peer"), "n", "corr"
    )


def sector_correlation_report(
    spark: SparkSession,
    data_dir: str,
    year: int = 2017,
    min_qty: int = 300_000,
    symbols: Sequence[str] = SECTOR_SYMBOLS,
    out_dir: str | None = None,
) -> DataFrame:
    """Question 3 end to end.

    Saves the liquid-day screen of ``year`` as table ``stocks.liquid_days``,
    exports 25 screened rows as a preview, saves the sector subset as
    ``stocks.sector_quotes`` and the correlations (rounded to 8 places) as
    ``stocks.sector_correlation``.  Every save replaces the previous one.
    Each stage reads the table saved before it, so a failure late in the job
    never recomputes the scan.
    """
    out, mode = _outputs(spark, "sector_correlation_report", out_dir)
    db = _database(spark)
    screened = overwrite_table(liquid_days(spark, data_dir, year, min_qty), f"{db}.liquid_days")
    export_delimited(screened.limit(25), f"{out}/preview", mode=mode)
    subset = overwrite_table(filter_in(screened, "symbol", symbols), f"{db}.sector_quotes")
    report = correlation_report(subset, scale=8)
    saved = overwrite_table(report, f"{db}.sector_correlation")
    return saved.orderBy(
        F.col("corr").desc_nulls_last(), F.col("symbol1").asc(), F.col("symbol2").asc()
    )


def sector_correlation_by_average_volume(
    spark: SparkSession,
    data_dir: str,
    year: int = 2017,
    min_avg_qty: int = 300_000,
    symbols: Sequence[str] = SECTOR_SYMBOLS,
) -> DataFrame:
    """Question 3 with the screen as the task states it: keep the year's rows
    of symbols whose mean daily traded quantity reaches ``min_avg_qty``, then
    correlate closes of every pair of listed symbols over shared dates
    (rounded to 8 places)."""
    rows = filter_in(liquid_symbols(spark, data_dir, year, min_avg_qty), "symbol", symbols)
    return correlation_report(rows, scale=8)


# ------------------------------------------------------- files and catalog


def quotes_catalog_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Register the quote files as external table ``stocks.quotes_raw`` (no
    copy) and overwrite managed table ``stocks.quotes_eq`` with its EQ rows.
    Safe to rerun: the managed table is replaced, never appended to."""
    out = out_dir or job_dir(spark, "quotes_catalog_tables")
    db = _database(spark)
    raw = external_table(spark, db, "quotes_raw", table_path(data_dir, "quotes"), source="parquet")
    return overwrite_table(filter_equals(raw, "series", "EQ"), f"{db}.quotes_eq")


def quotes_delimited_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    sep: str = ",",
    null_token: str = "\\N",
    mode: str = "error",
) -> DataFrame:
    """Write every quote as headerless delimited part files with ``null_token``
    for NULL, then read them back with the declared schema.  ``mode='error'``
    refuses to replace an existing target."""
    out = out_dir or run_dir(spark, "quotes_delimited_export")
    export_delimited(quotes(spark, data_dir), out, sep=sep, null_token=null_token, mode=mode)
    return read_delimited(spark, out, QUOTES, sep=sep, null_value=null_token).select(*QUOTE_COLUMNS)


def load_quotes_csv(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Load headerless comma-separated quote files with the declared schema.

    Good rows are written to the folder ``table`` and returned; blank lines
    and those with the wrong field count or an unparsable value go to the
    folder ``quarantine`` with their text.  Empty fields become NULL.
    """
    out = out_dir or run_dir(spark, "quotes_csv_load")
    typed, bad = read_delimited_checked(spark, path, QUOTES)
    typed.write.mode("errorifexists").parquet(f"{out}/table")
    bad.write.mode("errorifexists").text(f"{out}/quarantine")
    return spark.read.schema(QUOTES).parquet(f"{out}/table")


def monthly_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open, high, low, close, volume and turnover per symbol, series and
    month.  A day's quote that was sent twice counts once."""
    daily = read_table(spark, data_dir, "quotes").dropDuplicates(["symbol", "series", "trade_date"])
    return daily.groupBy("symbol", "series", F.substring("trade_date", 1, 7).alias("month")).agg(
        F.count(F.lit(1)).alias("days"),
        F.min_by("open", "trade_date").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "trade_date").alias("close"),
        F.sum("tottrdqty").alias("volume"),
        F.sum(F.col("tottrdval").cast("decimal(24,2)")).cast("double").alias("turnover"),
    )


# ------------------------------------------------------ expected-result SQL
# Plain SQL statements of what the jobs above return, over the tables
# registered as views under their own names; the tests run them on DuckDB.

QUOTES_FOR_SERIES_SQL = "SELECT * FROM quotes WHERE series = 'EQ'"

QUOTES_FOR_SYMBOL_ANY_CASE_SQL = "SELECT * FROM quotes WHERE lower(symbol) = 'quantex'"

QUOTES_IN_SYMBOL_LIST_SQL = """
SELECT * FROM quotes WHERE symbol IN ('QUANTEX', 'NIMBUSIT', 'ORBITSYS', 'CODEVA', 'DATAFLUX',
  'TEKNOVA', 'MINDARC', 'SOFTLAB', 'INFRAWAVE', 'CYBERLN')
"""

QUOTES_ROW_COUNT_SQL = "SELECT count(*) AS num_rows FROM quotes"

SYMBOL_ROWS_SQL = "SELECT * FROM quotes WHERE symbol = 'QUANTEX'"

SYMBOL_OHLC_SQL = "SELECT symbol, open, high, low, close FROM quotes WHERE symbol = 'QUANTEX'"

SYMBOL_ROW_COUNT_SQL = "SELECT count(*) AS num_rows FROM quotes WHERE symbol = 'QUANTEX'"

LIQUID_DAYS_SQL = """
SELECT * FROM quotes
WHERE trade_date >= '2017-01-01' AND trade_date < '2018-01-01' AND tottrdqty >= 300000
"""

LIQUID_SYMBOLS_SQL = """
WITH y AS (SELECT * FROM quotes WHERE substr(trade_date, 1, 4) = '2017'),
daily AS (SELECT symbol, trade_date, sum(tottrdqty) AS qty FROM y GROUP BY symbol, trade_date),
ok AS (SELECT symbol FROM daily GROUP BY symbol HAVING avg(qty) >= 300000)
SELECT y.* FROM y WHERE symbol IN (SELECT symbol FROM ok)
"""

YEARLY_STATS_SQL = """
SELECT symbol, CAST(substr(trade_date, 1, 4) AS INTEGER) AS year, min(close) AS min,
       max(close) AS max, round(avg(close), 6) AS mean, round(stddev_pop(close), 6) AS std
FROM quotes WHERE series = 'EQ'
GROUP BY 1, 2 ORDER BY symbol, year DESC
"""

YEARLY_STATS_SAMPLE_DEVIATION_SQL = """
SELECT symbol, CAST(substr(trade_date, 1, 4) AS INTEGER) AS year, min(close) AS min,
       max(close) AS max, round(avg(close), 6) AS mean, round(stddev_samp(close), 6) AS std
FROM quotes WHERE series = 'EQ'
GROUP BY 1, 2 ORDER BY symbol, year DESC
"""

YEARLY_STATS_REPORT_SQL = """
SELECT symbol, min(close) AS min, max(close) AS max, round(avg(close), 6) AS mean,
       round(stddev_pop(close), 6) AS std, CAST(substr(trade_date, 1, 4) AS INTEGER) AS year
FROM quotes WHERE series = 'EQ'
GROUP BY symbol, year ORDER BY symbol, year DESC
"""

_SECTOR_SUBSET = """
SELECT * FROM quotes
WHERE trade_date >= '2017-01-01' AND trade_date < '2018-01-01' AND tottrdqty >= 300000
  AND symbol IN ('QUANTEX', 'NIMBUSIT', 'ORBITSYS', 'CODEVA', 'DATAFLUX',
                 'TEKNOVA', 'MINDARC', 'SOFTLAB', 'INFRAWAVE', 'CYBERLN')
"""

QUOTE_PAIRS_BY_DATE_SQL = f"""
WITH s AS ({_SECTOR_SUBSET})
SELECT a.symbol AS symbol1, a.close AS close1, b.symbol AS symbol2, b.close AS close2, a.trade_date
FROM s a JOIN s b ON a.trade_date = b.trade_date AND a.symbol > b.symbol
"""

SECTOR_CORRELATION_SQL = f"""
WITH s AS ({_SECTOR_SUBSET}),
p AS (SELECT a.symbol AS symbol1, b.symbol AS symbol2, a.close AS x, b.close AS y
      FROM s a JOIN s b ON a.trade_date = b.trade_date AND a.symbol > b.symbol)
SELECT symbol1, symbol2, count(*) AS n,
       round(covar_pop(x, y) / nullif(stddev_pop(x) * stddev_pop(y), 0), 8) AS corr
FROM p GROUP BY symbol1, symbol2
ORDER BY corr DESC NULLS LAST, symbol1, symbol2
"""

SYMBOL_PAIR_CORRELATION_SQL = """
WITH s AS (SELECT * FROM quotes WHERE series = 'EQ' AND symbol IN ('QUANTEX', 'NIMBUSIT',
           'ORBITSYS', 'CODEVA', 'DATAFLUX', 'TEKNOVA', 'MINDARC', 'SOFTLAB', 'INFRAWAVE', 'CYBERLN')),
p AS (SELECT a.symbol AS symbol1, b.symbol AS symbol2, a.close AS x, b.close AS y
      FROM s a JOIN s b ON a.trade_date = b.trade_date AND a.symbol > b.symbol)
SELECT symbol1, symbol2, count(*) AS n,
       covar_pop(x, y) / nullif(stddev_pop(x) * stddev_pop(y), 0) AS corr
FROM p GROUP BY symbol1, symbol2
ORDER BY corr DESC NULLS LAST, symbol1, symbol2
"""

QUOTES_EQ_SQL = "SELECT * FROM quotes WHERE series = 'EQ'"

QUOTES_ALL_SQL = "SELECT * FROM quotes"

YEARLY_STATS_BY_SERIES_SQL = """
SELECT symbol, series, CAST(substr(trade_date, 1, 4) AS INTEGER) AS year, min(close) AS min,
       max(close) AS max, round(avg(close), 6) AS mean, round(stddev_pop(close), 6) AS std
FROM quotes
GROUP BY symbol, series, year ORDER BY symbol, series, year DESC
"""

SECTOR_CORRELATION_BY_AVERAGE_VOLUME_SQL = """
WITH y AS (SELECT * FROM quotes WHERE substr(trade_date, 1, 4) = '2017'),
daily AS (SELECT symbol, trade_date, sum(tottrdqty) AS qty FROM y GROUP BY symbol, trade_date),
ok AS (SELECT symbol FROM daily GROUP BY symbol HAVING avg(qty) >= 300000),
s AS (SELECT * FROM y WHERE symbol IN (SELECT symbol FROM ok)
        AND symbol IN ('QUANTEX', 'NIMBUSIT', 'ORBITSYS', 'CODEVA', 'DATAFLUX',
                       'TEKNOVA', 'MINDARC', 'SOFTLAB', 'INFRAWAVE', 'CYBERLN')),
p AS (SELECT a.symbol AS symbol1, b.symbol AS symbol2, a.close AS x, b.close AS y
      FROM s a JOIN s b ON a.trade_date = b.trade_date AND a.symbol > b.symbol)
SELECT symbol1, symbol2, count(*) AS n,
       round(covar_pop(x, y) / nullif(stddev_pop(x) * stddev_pop(y), 0), 8) AS corr
FROM p GROUP BY symbol1, symbol2
ORDER BY corr DESC NULLS LAST, symbol1, symbol2
"""

MONTHLY_PRICE_BARS_SQL = """
WITH q AS (SELECT DISTINCT symbol, series, trade_date, open, high, low, close, tottrdqty, tottrdval FROM quotes)
SELECT symbol, series, left(trade_date, 7) AS month, count(*) AS days,
       arg_min(open, trade_date) AS open, max(high) AS high, min(low) AS low, arg_max(close, trade_date) AS close,
       CAST(sum(tottrdqty) AS BIGINT) AS volume, sum(tottrdval) AS turnover
FROM q GROUP BY ALL
"""

MARKET_PRICE_PEERS_SQL = """
WITH eq AS (SELECT symbol, trade_date, CAST(round(close * 100) AS HUGEINT) AS c FROM quotes WHERE series = 'EQ'),
d AS (SELECT symbol, trade_date, count(*)::HUGEINT AS k, sum(c) AS s, sum(c * c) AS q FROM eq GROUP BY ALL),
p AS (SELECT a.symbol, b.symbol AS peer, sum(a.k * b.k) AS n, sum(a.s * b.k) AS sx, sum(a.k * b.s) AS sy,
             sum(a.s * b.s) AS sxy, sum(a.q * b.k) AS sxx, sum(a.k * b.q) AS syy
      FROM d a JOIN d b ON a.trade_date = b.trade_date AND a.symbol <> b.symbol GROUP BY ALL),
r AS (SELECT symbol, peer, n, (n * sxy - sx * sy)::DOUBLE / sqrt((n * sxx - sx * sx)::DOUBLE * (n * syy - sy * sy)::DOUBLE) AS corr
      FROM p WHERE n > 50 AND n * sxx > sx * sx AND n * syy > sy * sy)
SELECT symbol, CAST(row_number() OVER (PARTITION BY symbol ORDER BY corr DESC, peer) AS INTEGER) AS rank,
       peer, CAST(n AS BIGINT) AS n, greatest(-1, least(1, corr)) AS corr
FROM r QUALIFY rank <= 10
"""

_DAILY_CLOSES = "SELECT symbol, trade_date, max(close) AS close FROM quotes WHERE series = 'EQ' GROUP BY ALL"

SYMBOL_RISK_SQL = "WITH c AS (" + _DAILY_CLOSES + """ HAVING max(close) > 0),
d AS (SELECT *, close / lag(close) OVER w - 1 AS r, 1 - close / max(close) OVER w AS fall FROM c
      WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)),
m AS (SELECT trade_date, avg(r) AS m FROM d GROUP BY trade_date)
SELECT symbol, count(*) AS days, CASE WHEN count(r) > 1 THEN stddev_samp(r) END AS volatility,
       CASE WHEN count(r) > 1 AND var_samp(m) FILTER (r IS NOT NULL) > 0
            THEN covar_samp(r, m) / var_samp(m) FILTER (r IS NOT NULL) END AS beta,
       max(fall) AS max_drawdown
FROM d JOIN m USING (trade_date) GROUP BY symbol
"""

MOVING_AVERAGE_SIGNALS_SQL = "WITH c AS (" + _DAILY_CLOSES + """),
a AS (SELECT *, sum(CAST(round(close * 100) AS BIGINT)) OVER (PARTITION BY symbol ORDER BY trade_date ROWS 49 PRECEDING) AS s,
             sum(CAST(round(close * 100) AS BIGINT)) OVER (PARTITION BY symbol ORDER BY trade_date ROWS 199 PRECEDING) AS l,
             row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS n FROM c),
k AS (SELECT *, CASE WHEN 4 * s > l THEN 'up' ELSE 'down' END AS signal FROM a WHERE n >= 200 AND 4 * s <> l),
g AS (SELECT *, lag(signal) OVER (PARTITION BY symbol ORDER BY trade_date) AS before FROM k)
SELECT symbol, trade_date, signal, s / 5000.0 AS short_avg, l / 20000.0 AS long_avg FROM g WHERE signal <> before
"""
