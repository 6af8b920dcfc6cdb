"""UI actions in rejected log lines and posts whose meaning is still clear.

Three faults can be mended without a guess: commas in a line's text, a day-first date in
a line, and a date written as text in a post.  A mended row must then pass every check
that its intake makes, so what stays unclear stays rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions import split_fields
from shoplens.operators.staging import stage_behavior_log
from shoplens.sources import log_lines, webhook

DAY_FIRST = r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}:\d{2})\z"


def mended_line() -> Column:
    """A behaviour line in the four-field layout; null where its fields can't be told apart.

    Only the text, the last field but one, may hold commas, so in a longer line the first
    three fields and the last are still those of the usual layout.
    """
    fields = split_fields("line")
    date = F.regexp_replace(F.element_at(fields, -1), DAY_FIRST, "$3-$2-$1 $4:00")
    clear = (F.size(fields) == 4) | (F.size(fields) >= 7)
    return F.when(clear, F.concat_ws(",", F.slice(fields, 1, 3), date))


def recovered_actions(rejected_lines: DataFrame, rejected_posts: DataFrame) -> DataFrame:
    """The rejects that can be mended, as rows of the staged behaviour table."""
    lines = rejected_lines.select("file_name", "line_no", mended_line().alias("line")).where(F.col("line").isNotNull())
    return stage_behavior_log(
        log_lines.parsed_behavior_lines(log_lines.classify_behavior_lines(lines)),
        webhook.parsed_behavior_messages(webhook.classify_behavior_messages(rejected_posts, text_dates=True)),
    )
