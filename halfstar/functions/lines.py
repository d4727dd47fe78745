"""Parsing of raw ``::``-delimited text lines. Quoting is not supported."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = "::"

# Valid field formats. Each is bounded to fit its target type, so a cast can't overflow.
ID_PATTERN = r"[0-9]{1,18}"
RATING_PATTERN = r"0*(?:0\.50*|[1-4](?:\.[05]0*)?|5(?:\.0+)?)"
EPOCH_PATTERN = r"[0-9]{1,10}"


def has_fields(line: Column, patterns: Iterable[str]) -> Column:
    """Check that the line has exactly one matching field per pattern, allowing spaces around the fields."""
    line_pattern = SEPARATOR.join(f" *(?:{pattern}) *" for pattern in patterns)
    return line.rlike(rf"\A{line_pattern}\z")


def split_fixed(line: Column, n_fields: int) -> list[Column]:
    """Split a line into exactly ``n_fields`` fields. Extra text stays in the last field; missing fields are empty."""
    parts = F.split(line, SEPARATOR, n_fields)
    return [F.coalesce(F.get(parts, index), F.lit("")) for index in range(n_fields)]
