"""Consumer filters."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions import utc_date


def consumers_over_age(consumers: DataFrame, as_of: date, threshold: int = 30) -> DataFrame:
    """id, user_id, name, age of consumers strictly older than ``threshold``
    whole years on ``as_of`` (a birthday on ``as_of`` counts as reached)."""
    born = utc_date("born_date")
    not_yet = (F.lit(as_of.month) < F.month(born)) | (
        (F.lit(as_of.month) == F.month(born)) & (F.lit(as_of.day) < F.dayofmonth(born))
    )
    age = (F.lit(as_of.year) - F.year(born) - F.when(not_yet, 1).otherwise(0)).cast("bigint")
    return (
        consumers.where(F.col("born_date").isNotNull())
        .select("id", "user_id", "name", age.alias("age"))
        .where(F.col("age") > F.lit(threshold))
    )


# DuckDB statement used to check the Spark job (as_of 2024-04-01, threshold 30).
CONSUMERS_OVER_AGE_SQL = """
SELECT id, user_id, name, age FROM (
  SELECT id, user_id, name, CAST(2024 - year(d)
         - CASE WHEN 4 < month(d) OR (4 = month(d) AND 1 < day(d)) THEN 1 ELSE 0 END AS BIGINT) AS age
  FROM (SELECT *, CAST(timezone('UTC', born_date) AS DATE) AS d FROM consumer_data
        WHERE born_date IS NOT NULL))
WHERE age > 30
"""
