"""Text column helpers: words and web-server log fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of ASCII letters, digits and underscore.
WORD_RUN = r"[A-Za-z0-9_]+"

# Common log format fields, each extracted on its own so that a damaged line
# still yields whatever parts it has.
HOST = r"^(\S+)\s"
TIMESTAMP = r"\[(\d{2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4})\]"
TIMESTAMP_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"
# The inside of the first quoted "A B C" or "A B" group; its parts are then
# cut at the single spaces, so the pattern runs once per line.
REQUEST = r"\"([^\"\s]+ [^\"\s]+(?: [^\"\s]+)?)\""
STATUS = r"(?<=\s)(\d{3})(?=\s)"
CONTENT_SIZE = r"\s(\d+)$"


def log_fields(line: Column) -> list[Column]:
    """Columns host, timestamp, event_time, method, endpoint, protocol, status
    and content_size of a common-log-format line.

    Text fields that are missing are '', numbers that are missing are NULL.
    ``event_time`` is the instant in UTC, NULL when the time does not parse.
    """
    ts = F.regexp_extract(line, TIMESTAMP, 1)
    status = F.regexp_extract(line, STATUS, 1)
    size = F.regexp_extract(line, CONTENT_SIZE, 1)
    parts = F.split(F.regexp_extract(line, REQUEST, 1), " ")
    return [
        F.regexp_extract(line, HOST, 1).alias("host"),
        ts.alias("timestamp"),
        F.when(ts != "", F.try_to_timestamp(ts, F.lit(TIMESTAMP_FORMAT))).alias("event_time"),
        F.coalesce(F.get(parts, 0), F.lit("")).alias("method"),
        F.coalesce(F.get(parts, 1), F.lit("")).alias("endpoint"),
        F.coalesce(F.get(parts, 2), F.lit("")).alias("protocol"),
        F.when(status != "", status.try_cast("int")).alias("status"),
        F.when(size != "", size.try_cast("int")).alias("content_size"),
    ]
