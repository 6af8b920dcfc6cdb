"""Typed reads of comma-separated log lines with a fixed layout.

Lines are never schema-inferred: each kind has an explicit field layout, every
field is parsed strictly, and a line that does not fit gets a ``reason`` and
goes to quarantine with its file name and line number.  Classification is one
projection, so a single scan yields both the parsed rows and the rejects.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions import parse_log_timestamp, split_fields, strict_bigint

BEHAVIOR_COLUMNS = ["file_name", "line_no", "user_author_id", "action", "button_product_id", "date"]
AUDIT_COLUMNS = [
    "file_name",
    "line_no",
    "user_author_id",
    "action",
    "action_description",
    "text_content",
    "date",
]
FAILURE_COLUMNS = ["file_name", "line_no", "component", "severity", "message", "text_content", "date"]
DEBUG_COLUMNS = ["file_name", "line_no", "message", "text_content", "date"]
REJECT_COLUMNS = ["file_name", "line_no", "line", "reason"]

#: Folder prefix of each application log kind.
APP_LOG_KINDS = ("audit", "failure", "debug")


def first_failure(checks: list[tuple[Column, str]]) -> Column:
    """Name of the first failed check, or null when every check passes."""
    reason = None
    for failed, text in checks:
        reason = F.when(failed, F.lit(text)) if reason is None else reason.when(failed, F.lit(text))
    return reason


def one_pass(rows: DataFrame, keep: list[str], fields: list[Column]) -> DataFrame:
    """``keep`` columns plus ``fields``, evaluated once per row.

    The fields are built inside a one-element ``inline`` generator, so a later
    filter on any of them (``reason IS NULL``) stays above the generator instead
    of being pushed below it with the parsing expressions copied into it.
    """
    return rows.select(*keep, F.inline(F.array(F.struct(*fields))))


def classify_behavior_lines(lines: DataFrame) -> DataFrame:
    """UI-action lines in the 7-field layout (user_author_id, action,
    button_product_id, stimulus, component, text_content, date) or the legacy
    4-field one (user_author_id, action, button_product_id, date).

    Returns file_name, line_no, line, the typed fields and ``reason`` (null
    when the line parsed).
    """
    split = lines.select("file_name", "line_no", "line", split_fields("line").alias("_f"))
    f = F.col("_f")
    n = F.size(f)
    date_text = F.when(n == 7, F.get(f, 6)).when(n == 4, F.get(f, 3))
    user = strict_bigint(F.get(f, 0))
    product = strict_bigint(F.get(f, 2))
    date = parse_log_timestamp(date_text)
    reason = first_failure(
        [
            (F.col("line") == "", "empty line"),
            (~n.isin(4, 7), "field count is not 7 or 4"),
            (user.isNull(), "user_author_id is not an integer"),
            (product.isNull(), "button_product_id is not an integer"),
            (date.isNull(), "unreadable date"),
        ]
    )
    return one_pass(
        split,
        ["file_name", "line_no", "line"],
        [
            user.alias("user_author_id"),
            F.get(f, 1).alias("action"),
            product.alias("button_product_id"),
            date.alias("date"),
            reason.alias("reason"),
        ],
    )


def parsed_behavior_lines(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNull()).select(BEHAVIOR_COLUMNS)


def rejected_lines(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select(REJECT_COLUMNS)


def app_log_kind(kind: str) -> Column:
    return F.col("file_name").startswith(f"{kind}/")


#: Field layout of each application log kind.
APP_LOG_LAYOUTS = {
    "audit": ["user_author_id", "action", "action_description", "text_content", "date"],
    "failure": ["component", "severity", "message", "text_content", "date"],
    "debug": ["message", "text_content", "date"],
}


def classify_app_log_lines(lines: DataFrame, kind: str) -> DataFrame:
    """Application log lines of one kind (``audit``, ``failure`` or ``debug``);
    lines of other kinds are dropped.  Adds the typed fields and ``reason``."""
    if kind not in APP_LOG_LAYOUTS:
        raise ValueError(f"unknown log kind {kind!r}")
    layout = APP_LOG_LAYOUTS[kind]
    split = lines.where(app_log_kind(kind)).select(
        "file_name", "line_no", "line", split_fields("line").alias("_f")
    )
    f = F.col("_f")
    n = F.size(f)
    values = {name: F.get(f, i) for i, name in enumerate(layout)}
    values["date"] = parse_log_timestamp(values["date"])
    checks = [
        (F.col("line") == "", "empty line"),
        (n != len(layout), f"field count is not {len(layout)}"),
    ]
    if "user_author_id" in values:
        values["user_author_id"] = strict_bigint(values["user_author_id"], signed=True)
        checks.append((values["user_author_id"].isNull(), "user_author_id is not an integer"))
    checks.append((values["date"].isNull(), "unreadable date"))
    fields = [values[name].alias(name) for name in layout]
    return one_pass(
        split, ["file_name", "line_no", "line"], [*fields, first_failure(checks).alias("reason")]
    )


APP_LOG_COLUMNS = {"audit": AUDIT_COLUMNS, "failure": FAILURE_COLUMNS, "debug": DEBUG_COLUMNS}


def parsed_app_log_lines(classified: DataFrame, kind: str) -> DataFrame:
    return classified.where(F.col("reason").isNull()).select(APP_LOG_COLUMNS[kind])


def failures_per_hour(failures: DataFrame) -> DataFrame:
    """component, severity, hour, failures: parsed failure lines counted by full UTC hour."""
    micros = F.unix_micros("date")
    hour = F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000)))
    return failures.groupBy("component", "severity", hour.alias("hour")).agg(F.count(F.lit(1)).alias("failures"))


def read_log_files(spark: SparkSession, folder: str, stream: bool = False, **options) -> DataFrame:
    """Log files as ``(file_name, line_no, line)`` rows.

    Each file is read whole (log files are small) and split into lines, so line
    numbers are exact; ``file_name`` is the path relative to ``folder``'s parent
    (``behavior/log_12.txt``).  With ``stream=True`` newly arrived files are
    picked up by Spark's file source, each file exactly once.
    """
    reader = spark.readStream if stream else spark.read
    for key, value in options.items():
        reader = reader.option(key, value)
    files = reader.text(folder, wholetext=True)
    name = F.regexp_extract(F.input_file_name(), r"([^/]+/[^/]+)$", 1)
    body = F.regexp_replace(F.col("value"), r"\r?\n$", "")
    return files.select(
        name.alias("file_name"),
        F.posexplode(F.split(body, r"\r?\n", -1)).alias("pos", "line"),
    ).select("file_name", (F.col("pos") + 1).cast("bigint").alias("line_no"), "line")


# DuckDB statements of the same parsing rules, used to check the Spark jobs.
LOG_DATE_SQL_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$"


def _sql_date(expr: str) -> str:
    return (
        f"CASE WHEN regexp_matches({expr}, '{LOG_DATE_SQL_PATTERN}') "
        f"THEN timezone('UTC', TRY_CAST({expr} AS TIMESTAMP)) END"
    )


def _sql_id(expr: str) -> str:
    return f"CASE WHEN regexp_matches({expr}, '^[0-9]+$') THEN TRY_CAST({expr} AS BIGINT) END"


BEHAVIOR_LINES_CLASSIFIED_SQL = f"""
SELECT file_name, line_no, line, n,
       {_sql_id('p[1]')} AS user_author_id,
       p[2] AS action,
       {_sql_id('p[3]')} AS button_product_id,
       {_sql_date("CASE WHEN n = 7 THEN p[7] WHEN n = 4 THEN p[4] END")} AS date
FROM (SELECT *, len(p) AS n FROM (SELECT *, string_split(line, ',') AS p FROM behavior_lines))
"""

INGEST_BEHAVIOR_LOG_FILES_SQL = f"""
SELECT file_name, line_no, user_author_id, action, button_product_id, date
FROM ({BEHAVIOR_LINES_CLASSIFIED_SQL})
WHERE n IN (4, 7) AND user_author_id IS NOT NULL AND button_product_id IS NOT NULL
  AND date IS NOT NULL
"""

BEHAVIOR_LOG_REJECTS_KEYS_SQL = f"""
SELECT file_name, line_no, line FROM ({BEHAVIOR_LINES_CLASSIFIED_SQL})
WHERE NOT (n IN (4, 7) AND user_author_id IS NOT NULL AND button_product_id IS NOT NULL
           AND date IS NOT NULL)
"""

INGEST_AUDIT_LOG_FILES_SQL = f"""
SELECT file_name, line_no, user_author_id, action, action_description, text_content, date FROM (
  SELECT file_name, line_no, len(p) AS n, {_sql_id('p[1]')} AS user_author_id, p[2] AS action,
         p[3] AS action_description, p[4] AS text_content, {_sql_date('p[5]')} AS date
  FROM (SELECT *, string_split(line, ',') AS p FROM app_log_lines WHERE starts_with(file_name, 'audit/')))
WHERE n = 5 AND user_author_id IS NOT NULL AND date IS NOT NULL
"""

INGEST_FAILURE_LOG_FILES_SQL = f"""
SELECT file_name, line_no, component, severity, message, text_content, date FROM (
  SELECT file_name, line_no, len(p) AS n, p[1] AS component, p[2] AS severity, p[3] AS message,
         p[4] AS text_content, {_sql_date('p[5]')} AS date
  FROM (SELECT *, string_split(line, ',') AS p FROM app_log_lines WHERE starts_with(file_name, 'failure/')))
WHERE n = 5 AND date IS NOT NULL
"""

FAILURE_LOG_SUMMARY_SQL = f"""
SELECT component, severity, date_trunc('hour', date) AS hour, count(*) AS failures
FROM ({INGEST_FAILURE_LOG_FILES_SQL}) GROUP BY 1, 2, 3
"""

INGEST_DEBUG_LOG_FILES_SQL = f"""
SELECT file_name, line_no, message, text_content, date FROM (
  SELECT file_name, line_no, len(p) AS n, p[1] AS message, p[2] AS text_content,
         {_sql_date('p[3]')} AS date
  FROM (SELECT *, string_split(line, ',') AS p FROM app_log_lines WHERE starts_with(file_name, 'debug/')))
WHERE n = 3 AND date IS NOT NULL
"""
