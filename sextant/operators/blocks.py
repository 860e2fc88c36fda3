"""Compare all parts of a large table with each other, two at a time.

The table is dealt into blocks of one row each, which are stored once below the
shared folder.  A task reads the two blocks that it compares, so nothing is copied
or shuffled for it, however many blocks there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sextant.session import shared_dir


def every_two(blocks: DataFrame) -> DataFrame:
    """The rows of every two blocks, and of each block with itself, as the structs
    ``one`` and ``two``.  Column ``block`` tells blocks apart."""
    shared_dir(blocks.sparkSession)
    stored = blocks.select(F.struct("*").alias("one")).checkpoint()
    others = stored.withColumnRenamed("one", "two")
    return stored.join(others.hint("shuffle_replicate_nl"), F.col("one.block") <= F.col("two.block"))
