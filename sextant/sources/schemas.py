"""Declared schemas of the datasets the jobs read.

Text inputs are always read with one of these instead of schema inference, so
a scan never makes an extra pass over the data and a malformed value cannot
silently change a column's type.
"""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


QUOTES = _schema(
    ("symbol", StringType()),
    ("series", StringType()),
    ("open", DoubleType()),
    ("high", DoubleType()),
    ("low", DoubleType()),
    ("close", DoubleType()),
    ("last", DoubleType()),
    ("prevclose", DoubleType()),
    ("tottrdqty", LongType()),
    ("tottrdval", DoubleType()),
    ("trade_date", StringType()),
    ("totaltrades", LongType()),
    ("isin", StringType()),
)

QUOTE_COLUMNS = [f.name for f in QUOTES.fields]

PEOPLE = _schema(
    ("id", LongType()),
    ("name", StringType()),
    ("age", IntegerType()),
    ("friends", IntegerType()),
)

RATINGS = _schema(
    ("user_id", LongType()),
    ("movie_id", LongType()),
    ("rating", IntegerType()),
    ("rated_at", LongType()),
)

ACCESS_LOG = _schema(
    ("log_file", StringType()),
    ("line_no", LongType()),
    ("line", StringType()),
)

POSTS = _schema(
    ("post_id", LongType()),
    ("created_at", TimestampType()),
    ("received_at", TimestampType()),
    ("author", StringType()),
    ("lang", StringType()),
    ("text", StringType()),
)

RETAIL_ORDERS = _schema(
    ("order_id", LongType()),
    ("order_date", StringType()),
    ("order_customer_id", LongType()),
    ("order_status", StringType()),
)

ORDER_LINES = _schema(
    ("order_item_id", LongType()),
    ("order_id", LongType()),
    ("product_id", LongType()),
    ("quantity", IntegerType()),
    ("subtotal", DoubleType()),
    ("product_price", DoubleType()),
)

PRODUCTS = _schema(
    ("product_id", LongType()),
    ("product_category_id", IntegerType()),
    ("product_name", StringType()),
    ("product_description", StringType()),
    ("product_price", DoubleType()),
    ("product_image", StringType()),
)

HERO_NAMES = _schema(("hero_id", LongType()), ("name", StringType()))

MOVIE_TITLES = _schema(("movie_id", LongType()), ("title", StringType()))
