"""Typed access to JSON message fields through Spark's VARIANT type.

``try_parse_json`` turns a body into a VARIANT (null when the text is not
JSON).  It stops after the first value, so the body is parsed as the first item
of a list that must end right after it; text behind the value makes it null.  Each field a job needs is extracted once (:func:`json_fields`) and its
type name taken once (``schema_of_variant``): BIGINT and smaller for JSON
integers, DECIMAL(p,s) or DOUBLE for other numbers, STRING, VOID for a JSON
null; SQL null when the key is absent.  ``get_json_object`` cannot make these
distinctions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def json_fields(df: DataFrame, body: str, keys: list[str], keep: list[str]) -> DataFrame:
    """``keep`` columns plus, per key, ``_v_<key>`` (the field as a VARIANT) and
    ``_t_<key>`` (its type name).  The body is parsed once per row."""
    listed = df.select(*keep, F.try_parse_json(F.concat(F.lit("["), F.col(body), F.lit(",0]"))).alias("_list"))
    alone = F.try_variant_get("_list", "$[1]", "int").eqNullSafe(0) & F.variant_get("_list", "$[2]", "variant").isNull()
    parsed = listed.select(*keep, F.when(alone, F.col("_list")).alias("_doc"))
    fields = parsed.select(
        *keep,
        "_doc",
        *[F.variant_get(F.col("_doc"), f"$[0].{k}", "variant").alias(f"_v_{k}") for k in keys],
    )
    return fields.select(
        *keep,
        "_doc",
        *[F.col(f"_v_{k}") for k in keys],
        *[F.schema_of_variant(F.col(f"_v_{k}")).alias(f"_t_{k}") for k in keys],
    )


def value(key: str) -> Column:
    return F.col(f"_v_{key}")


def json_type(key: str) -> Column:
    return F.col(f"_t_{key}")


def has_json_key(key: str) -> Column:
    return value(key).isNotNull()


def is_json_null(key: str) -> Column:
    return F.coalesce(json_type(key) == "VOID", F.lit(False))


def is_json_integer(key: str) -> Column:
    """True when the field holds a JSON integer that fits in 64 bits."""
    return F.coalesce(json_type(key).isin(*INTEGER_TYPES), F.lit(False))


def is_json_number(key: str) -> Column:
    """True when the field holds any JSON number."""
    t = json_type(key)
    return F.coalesce(
        t.isin(*INTEGER_TYPES) | t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT"), F.lit(False)
    )


def as_type(key: str, sql_type: str) -> Column:
    """The field cast to ``sql_type``, null when it cannot be."""
    return F.try_variant_get(value(key), "$", sql_type)
