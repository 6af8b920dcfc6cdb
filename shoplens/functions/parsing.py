"""Strict field parsing for comma-separated log lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNSIGNED_DIGITS = r"^[0-9]+\z"
SIGNED_DIGITS = r"^-?[0-9]+\z"


def split_fields(line: Column | str) -> Column:
    """Split on every comma, keeping empty fields (no quoting)."""
    c = F.col(line) if isinstance(line, str) else line
    return F.split(c, ",", -1)


def strict_bigint(text: Column, signed: bool = False) -> Column:
    """A base-10 integer with no blanks (and no sign unless ``signed``); null
    when the text is anything else or does not fit in 64 bits."""
    pattern = SIGNED_DIGITS if signed else UNSIGNED_DIGITS
    return F.when(text.rlike(pattern), text.try_cast("bigint"))
