"""Text jobs over documents and posts: word counts and hashtag counts.

Tokens are produced by one generator per row and filtered by plain column
predicates, so tokenising, filtering and the partial count all run inside
one code-generated stage before the shuffle.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sextant.functions.text import WORD_RUN
from sextant.operators.relational import spread, top_k_per_group
from sextant.session import ship_library
from sextant.sources.tables import read_table

# Texts whose words a task counts before it passes them on.
COUNTED_TEXTS = 1000


def count_words(words: DataFrame) -> DataFrame:
    """(word, n) over a one-column DataFrame of words."""
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def space_words(texts: DataFrame, text: str = "text") -> DataFrame:
    """Tokens cut at line feeds and single spaces, empty ones dropped; case,
    tabs and punctuation stay inside tokens."""
    return (
        texts.select(F.explode(F.split(F.col(text), "[ \n]")).alias("word"))
        .where(F.col("word") != "")
    )


def normalized_words(texts: DataFrame, text: str = "text") -> DataFrame:
    """Lower-cased runs of ASCII letters, digits and underscore; every other
    character, accented letters included, separates words."""
    runs = F.regexp_extract_all(F.col(text), F.lit(WORD_RUN), 0)
    return texts.select(F.explode(runs).alias("_w")).select(F.lower("_w").alias("word"))


def tag_rows(posts: DataFrame, keep: Sequence[str] = (), text: str = "text") -> DataFrame:
    """One row per hashtag occurrence (column ``tag``) with the ``keep``
    columns: tokens split at single spaces that start with '#', kept exactly
    (case, trailing punctuation, accents)."""
    return (
        posts.select(*keep, F.explode(F.split(F.col(text), " ")).alias("tag"))
        .where(F.col("tag").startswith("#"))
    )


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "documents").select("text"))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document split at line feeds and single spaces, case
    and punctuation kept, empty tokens dropped."""
    return count_words(space_words(documents(spark, data_dir)))


def word_count_normalized_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased words split at runs of characters other than ASCII
    letters, digits and underscore; least frequent first."""
    counts = count_words(normalized_words(documents(spark, data_dir)))
    return counts.orderBy(F.col("n").asc(), F.col("word").asc())


def hashtag_counts_all_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each hashtag over all posts, most frequent first."""
    posts = spread(read_table(spark, data_dir, "posts").select("text"))
    counts = tag_rows(posts).groupBy("tag").agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.col("n").desc(), F.col("tag").asc())


def words_by_document(texts: DataFrame) -> DataFrame:
    """(doc_id, lang, word, n): how often each word occurs in each document.  A word is
    a longest run of letters, combining marks and digits, lower-cased.

    A text is counted where it is read, so its words aren't shuffled or held for it.
    Only if ids repeat are the counts of equal doc_id and lang added up.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, COUNTED_TEXTS):
                part = batch.slice(start, COUNTED_TEXTS)
                counts = [Counter(words) for words in part.column("words").to_pylist()]
                row = pa.array([i for i, c in enumerate(counts) for _ in c], pa.int64())
                columns = [part.column(x).take(row) for x in ("doc_id", "lang")]
                columns.append(pa.array([w for c in counts for w in c], pa.string()))
                columns.append(pa.array([n for c in counts for n in c.values()], pa.int64()))
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang", "word", "n"])

    runs = F.regexp_extract_all("text", F.lit(r"[\p{L}\p{M}\p{Nd}]+"), F.lit(0))
    words = texts.where(F.col("text").isNotNull()).select("doc_id", "lang", F.transform(runs, F.lower).alias("words"))
    ids, lang = (texts.schema[x].dataType.simpleString() for x in ("doc_id", "lang"))
    ship_library(texts.sparkSession)
    counts = words.mapInArrow(count, f"doc_id {ids}, lang {lang}, word string, n long")
    if words.groupBy("doc_id", "lang").count().where("count > 1").isEmpty():
        return counts
    return counts.groupBy("doc_id", "lang", "word").agg(F.sum("n").alias("n"))


def document_keywords(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` words that tell each document apart from the others in its
    language: frequent in it, rare in them."""
    texts = spread(read_table(spark, data_dir, "documents").select("doc_id", "lang", "text").where(F.col("text").isNotNull()))
    counts = words_by_document(texts)
    spread_of = counts.groupBy(F.col("lang").alias("_lang"), F.col("word").alias("_word")).agg(F.count(F.lit(1)).alias("d"))
    sizes = texts.groupBy(F.col("lang").alias("_group")).agg(F.count(F.lit(1)).alias("size"))
    rare = spread_of.join(sizes, F.col("_lang").eqNullSafe(F.col("_group"))).where("d < size").select(
        "_lang", "_word", F.log((F.col("size") + 1) / (F.col("d") + 1)).alias("weight")
    )
    scored = counts.join(rare, F.col("lang").eqNullSafe(F.col("_lang")) & (F.col("word") == F.col("_word")))
    scored = scored.select("doc_id", "word", "n", (F.col("n") * F.col("weight")).alias("score"))
    return top_k_per_group(scored, ["doc_id"], [F.col("score").desc(), F.col("word").asc()], k).select("doc_id", "rank", "word", "n", "score")


# ------------------------------------------------------ expected-result SQL

WORD_COUNT_SQL = """
SELECT w AS word, count(*) AS n
FROM (SELECT unnest(regexp_split_to_array(text, '[ \\n]')) AS w FROM documents)
WHERE w <> '' GROUP BY w
"""

WORD_COUNT_NORMALIZED_SORTED_SQL = """
SELECT lower(w) AS word, count(*) AS n
FROM (SELECT unnest(regexp_split_to_array(text, '[^A-Za-z0-9_]+')) AS w FROM documents)
WHERE w <> '' GROUP BY lower(w) ORDER BY n, word
"""

HASHTAG_COUNTS_ALL_TIME_SQL = """
SELECT t AS tag, count(*) AS n
FROM (SELECT unnest(string_split(text, ' ')) AS t FROM posts)
WHERE starts_with(t, '#') GROUP BY t ORDER BY n DESC, tag
"""

DOCUMENT_KEYWORDS_SQL = """
WITH w AS (SELECT doc_id, lang, lower(unnest(regexp_extract_all(text, '[\\p{L}\\p{M}\\p{Nd}]+'))) AS word FROM documents),
c AS (SELECT doc_id, lang, word, count(*) AS n FROM w GROUP BY ALL),
d AS (SELECT lang, word, count(*) AS d FROM c GROUP BY ALL),
g AS (SELECT lang, count(*) AS size FROM documents WHERE text IS NOT NULL GROUP BY lang),
s AS (SELECT c.doc_id, c.word, c.n, c.n * ln((g.size + 1) / (d.d + 1)) AS score
      FROM c JOIN d ON c.word = d.word AND c.lang IS NOT DISTINCT FROM d.lang JOIN g ON c.lang IS NOT DISTINCT FROM g.lang)
SELECT doc_id, CAST(row_number() OVER (PARTITION BY doc_id ORDER BY score DESC, word) AS INTEGER) AS rank, word, n, score
FROM s WHERE score > 0 QUALIFY rank <= 10
"""
