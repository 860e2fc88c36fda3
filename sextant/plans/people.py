"""Social-network members: age filters, counts and mean friends per age,
derived columns, SQL over a registered view and CSV loading with a header."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sextant.operators.relational import (
    filter_range,
    mean_by_key,
    sql_over_views,
    value_counts,
)
from sextant.sources.delimited import read_inferred
from sextant.sources.tables import read_table


def people(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "people")


def friends_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of the non-null friend counts per age, rounded half-up to 2
    places, ordered by age."""
    return (
        mean_by_key(people(spark, data_dir), "age", "friends", scale=2, name="avg_friends")
        .orderBy(F.col("age").asc_nulls_first())
    )


def friends_by_age_truncated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean friend count per age as the floor of the integer quotient."""
    return (
        mean_by_key(people(spark, data_dir), "age", "friends", truncate=True, name="avg_friends")
        .orderBy(F.col("age").asc_nulls_first())
    )


TEENAGERS_SQL = "SELECT id, name, age, friends FROM people WHERE age >= 13 AND age <= 19"


def teen_people_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Teenagers (13 to 19 inclusive) selected by SQL over the temporary view
    ``people``."""
    return sql_over_views(spark, TEENAGERS_SQL, people=people(spark, data_dir))


def people_under_21(spark: SparkSession, data_dir: str) -> DataFrame:
    """People strictly younger than 21."""
    return filter_range(people(spark, data_dir), "age", high=21, high_inclusive=False)


def people_count_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of people per age."""
    return value_counts(people(spark, data_dir), "age", name="n")


def people_age_plus_ten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names with the age ten years on."""
    return people(spark, data_dir).select("id", "name", (F.col("age") + 10).alias("age_plus_10"))


def load_people_csv(spark: SparkSession, path: str) -> DataFrame:
    """A people CSV file with header ``id,name,age,friends``: column names from
    the header and types inferred from the values.  The inferred columns are
    then cast to the people schema, so the result keeps one schema even when
    inference picks a narrower integer for the ids or sees a column that is
    empty in every line."""
    loaded = read_inferred(spark, path)
    return loaded.select(
        F.col("id").cast("bigint").alias("id"),
        F.col("name").cast("string").alias("name"),
        F.col("age").try_cast("int").alias("age"),
        F.col("friends").try_cast("int").alias("friends"),
    )


# ------------------------------------------------------ expected-result SQL

FRIENDS_BY_AGE_SQL = """
SELECT age, round(sum(friends) * 1.0 / count(friends), 2) AS avg_friends
FROM people GROUP BY age ORDER BY age
"""

FRIENDS_BY_AGE_TRUNCATED_SQL = """
SELECT age, CAST(floor(sum(friends) / count(friends)) AS BIGINT) AS avg_friends
FROM people GROUP BY age ORDER BY age
"""

PEOPLE_UNDER_21_SQL = "SELECT * FROM people WHERE age < 21"

PEOPLE_COUNT_BY_AGE_SQL = "SELECT age, count(*) AS n FROM people GROUP BY age"

PEOPLE_AGE_PLUS_TEN_SQL = "SELECT id, name, age + 10 AS age_plus_10 FROM people"

PEOPLE_ALL_SQL = "SELECT id, name, age, friends FROM people"
