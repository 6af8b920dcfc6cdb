"""Purchase-queue messages: JSON bodies to typed purchases for the reward rule.

All shop queues are one input (the queue name is a column).  A body is valid
when it is one JSON object whose user_id, shop_id and price are JSON integers
and whose purchase_date is a JSON number of epoch seconds; product_id and
quantity are kept when they are JSON integers.  Everything else, including the
other producer's ``value``/``timestamp``/``store_id`` messages, is quarantined
with a ``reason``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions import (
    as_type,
    epoch_decimal_to_timestamp,
    has_json_key,
    is_json_integer,
    is_json_number,
    json_fields,
)
from shoplens.sources.log_lines import first_failure, one_pass

PURCHASE_COLUMNS = [
    "queue",
    "published_at",
    "user_id",
    "product_id",
    "quantity",
    "shop_id",
    "price",
    "purchase_date",
]
PURCHASE_REJECT_COLUMNS = ["queue", "published_at", "body", "reason"]
FOREIGN_KEYS = ["value", "timestamp", "store_id"]
INTEGER_KEYS = ["user_id", "product_id", "quantity", "shop_id", "price"]


def classify_purchase_messages(messages: DataFrame) -> DataFrame:
    """queue, published_at, body, the typed purchase fields and ``reason``
    (null when valid).  Each body is parsed once and each field extracted once."""
    keep = ["queue", "published_at", "body"]
    fields = json_fields(messages, "body", INTEGER_KEYS + ["purchase_date"] + FOREIGN_KEYS, keep)

    def integer(key: str):
        return F.when(is_json_integer(key), as_type(key, "bigint"))

    date = epoch_decimal_to_timestamp(as_type("purchase_date", "decimal(38,9)"))
    foreign = has_json_key(FOREIGN_KEYS[0])
    for key in FOREIGN_KEYS[1:]:
        foreign = foreign & has_json_key(key)
    reason = first_failure(
        [
            (F.col("_doc").isNull(), "not JSON"),
            (foreign, "other producer's keys"),
            (~is_json_integer("user_id"), "user_id is not an integer"),
            (~is_json_integer("shop_id"), "shop_id is not an integer"),
            (~is_json_integer("price"), "price is not an integer"),
            (~is_json_number("purchase_date"), "purchase_date is not a number"),
            (date.isNull(), "purchase_date out of range"),
        ]
    )
    return one_pass(
        fields,
        keep,
        [
            *[integer(k).alias(k) for k in ["user_id", "product_id", "quantity", "shop_id", "price"]],
            date.alias("purchase_date"),
            reason.alias("reason"),
        ],
    )


def parsed_purchase_messages(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNull()).select(PURCHASE_COLUMNS)


def rejected_purchase_messages(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select(PURCHASE_REJECT_COLUMNS)


# DuckDB statements of the same validity rules, used to check the Spark jobs.
def _sql_int(key: str) -> str:
    return (
        f"CASE WHEN json_type(j, '$.{key}') IN ('UBIGINT', 'BIGINT') "
        f"THEN TRY_CAST(json_extract_string(j, '$.{key}') AS BIGINT) END"
    )


PURCHASE_MESSAGES_CLASSIFIED_SQL = f"""
SELECT queue, published_at, body,
       {_sql_int('user_id')} AS user_id, {_sql_int('product_id')} AS product_id,
       {_sql_int('quantity')} AS quantity, {_sql_int('shop_id')} AS shop_id,
       {_sql_int('price')} AS price,
       CASE WHEN json_type(j, '$.purchase_date') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN
         timezone('UTC', make_timestamp(CAST(round(
           CAST(json_extract_string(j, '$.purchase_date') AS DECIMAL(38, 9)) * 1000000) AS BIGINT)))
       END AS purchase_date,
       coalesce(json_type(j) = 'OBJECT'
         AND NOT (json_type(j, '$.value') IS NOT NULL AND json_type(j, '$.timestamp') IS NOT NULL
                  AND json_type(j, '$.store_id') IS NOT NULL)
         AND {_sql_int('user_id')} IS NOT NULL AND {_sql_int('shop_id')} IS NOT NULL
         AND {_sql_int('price')} IS NOT NULL
         AND json_type(j, '$.purchase_date') IN ('UBIGINT', 'BIGINT', 'DOUBLE'), false) AS valid
FROM (SELECT *, TRY_CAST(body AS JSON) AS j FROM purchase_messages)
"""

INGEST_PURCHASE_QUEUE_SQL = f"""
SELECT queue, published_at, user_id, product_id, quantity, shop_id, price, purchase_date
FROM ({PURCHASE_MESSAGES_CLASSIFIED_SQL}) WHERE valid
"""

PURCHASE_QUEUE_REJECTS_KEYS_SQL = f"""
SELECT queue, published_at, body FROM ({PURCHASE_MESSAGES_CLASSIFIED_SQL}) WHERE NOT valid
"""


def read_purchase_feed(spark, folder: str, stream: bool = False) -> DataFrame:
    """Purchase messages stored as text, one folder per queue
    (``queue=<name>/part-*.txt``), as ``(queue, published_at, body)``.

    All queues are read as one input; ``published_at`` is the time the file
    holding the message was written.  With ``stream=True`` new files are picked
    up as they land.
    """
    reader = spark.readStream if stream else spark.read
    if stream:
        reader = reader.schema("value string, queue string")
    files = reader.text(folder)
    return files.select(
        F.col("queue").cast("string").alias("queue"),
        F.col("_metadata.file_modification_time").alias("published_at"),
        F.col("value").alias("body"),
    )
