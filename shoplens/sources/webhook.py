"""Webhook behaviour posts: JSON bodies to typed behaviour rows.

A body is valid when it is one JSON object with the keys user_author_id,
action, button_product_id and date; date is a JSON number of epoch seconds;
each id is a JSON integer, a string of decimal digits, or null; action is a
string or null.  Other keys are ignored.  Invalid posts keep their body and get
a ``reason``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions import (
    as_type,
    epoch_decimal_to_timestamp,
    has_json_key,
    is_json_integer,
    is_json_null,
    is_json_number,
    json_fields,
    json_type,
    parse_log_timestamp,
)
from shoplens.sources.log_lines import first_failure, one_pass

WEBHOOK_COLUMNS = ["received_at", "user_author_id", "action", "button_product_id", "date"]
WEBHOOK_REJECT_COLUMNS = ["received_at", "body", "reason"]
REQUIRED_KEYS = ["user_author_id", "action", "button_product_id", "date"]


def _flexible_id(key: str) -> tuple[Column, Column]:
    """(value, ok) of an id that may be a JSON integer, a digit string or null."""
    text = as_type(key, "string")
    number = F.when(is_json_integer(key), as_type(key, "bigint"))
    value = number.when(
        (json_type(key) == "STRING") & text.rlike(r"^[0-9]+\z"), text.try_cast("bigint")
    )
    return value, is_json_null(key) | value.isNotNull()


def classify_behavior_messages(messages: DataFrame, text_dates: bool = False) -> DataFrame:
    """received_at, body, the typed behaviour fields and ``reason`` (null when
    valid).  Each body is parsed once and each field extracted once.  ``text_dates``
    also accepts a date written as text, in the format of the log files."""
    keep = ["received_at", "body"]
    fields = json_fields(messages, "body", REQUIRED_KEYS, keep)
    uid, uid_ok = _flexible_id("user_author_id")
    pid, pid_ok = _flexible_id("button_product_id")
    date = epoch_decimal_to_timestamp(as_type("date", "decimal(38,9)"))
    has_date = is_json_number("date")
    if text_dates:
        written = F.when(json_type("date") == "STRING", parse_log_timestamp(as_type("date", "string")))
        date, has_date = F.when(has_date, date).otherwise(written), has_date | written.isNotNull()
    missing = None
    for key in REQUIRED_KEYS:
        gap = ~has_json_key(key)
        missing = gap if missing is None else missing | gap
    reason = first_failure(
        [
            (F.col("_doc").isNull(), "not JSON"),
            (missing, "not an object with the required keys"),
            (~has_date, "date is not a number"),
            (date.isNull(), "date out of range"),
            (~uid_ok, "user_author_id is not an integer"),
            (~pid_ok, "button_product_id is not an integer"),
            (~json_type("action").isin("STRING", "VOID"), "action is not a string"),
        ]
    )
    return one_pass(
        fields,
        keep,
        [
            uid.alias("user_author_id"),
            as_type("action", "string").alias("action"),
            pid.alias("button_product_id"),
            date.alias("date"),
            reason.alias("reason"),
        ],
    )


def parsed_behavior_messages(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNull()).select(WEBHOOK_COLUMNS)


def rejected_behavior_messages(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select(WEBHOOK_REJECT_COLUMNS)


# DuckDB statements of the same validity rules, used to check the Spark jobs.
def _sql_flexible_id(key: str) -> str:
    return (
        f"CASE WHEN json_type(j, '$.{key}') IN ('UBIGINT', 'BIGINT') "
        f"THEN TRY_CAST(json_extract_string(j, '$.{key}') AS BIGINT) "
        f"WHEN json_type(j, '$.{key}') = 'VARCHAR' "
        f"AND regexp_matches(json_extract_string(j, '$.{key}'), '^[0-9]+$') "
        f"THEN TRY_CAST(json_extract_string(j, '$.{key}') AS BIGINT) END"
    )


def _sql_flexible_id_ok(key: str) -> str:
    return f"(json_type(j, '$.{key}') = 'NULL' OR {_sql_flexible_id(key)} IS NOT NULL)"


BEHAVIOR_MESSAGES_CLASSIFIED_SQL = f"""
SELECT received_at, body,
       {_sql_flexible_id('user_author_id')} AS user_author_id,
       json_extract_string(j, '$.action') AS action,
       {_sql_flexible_id('button_product_id')} AS button_product_id,
       CASE WHEN json_type(j, '$.date') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN
         timezone('UTC', make_timestamp(CAST(round(
           CAST(json_extract_string(j, '$.date') AS DECIMAL(38, 9)) * 1000000) AS BIGINT))) END AS date,
       coalesce(json_type(j) = 'OBJECT'
         AND json_type(j, '$.date') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
         AND json_type(j, '$.action') IN ('VARCHAR', 'NULL')
         AND {_sql_flexible_id_ok('user_author_id')}
         AND {_sql_flexible_id_ok('button_product_id')}, false) AS valid
FROM (SELECT *, TRY_CAST(body AS JSON) AS j FROM behavior_messages)
"""

INGEST_BEHAVIOR_WEBHOOK_SQL = f"""
SELECT received_at, user_author_id, action, button_product_id, date
FROM ({BEHAVIOR_MESSAGES_CLASSIFIED_SQL}) WHERE valid
"""

BEHAVIOR_WEBHOOK_REJECTS_KEYS_SQL = f"""
SELECT received_at, body FROM ({BEHAVIOR_MESSAGES_CLASSIFIED_SQL}) WHERE NOT valid
"""
