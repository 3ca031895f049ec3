"""Text cleaning and number parsing as built-in column expressions.

All of these stay inside Spark's generated code; none calls Python per row.
Numbers are parsed strictly: a value is a number only when its whole text,
untrimmed, has the number's shape, so ' 12' or '2.5e6' as a year is null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Markers the movie CSV leaves on its values: the link suffix of the site and
# the no-break space (U+00A0) after every title.
LINK_SUFFIX = "?ref_"
NO_BREAK_SPACE = "\u00a0"

# Whole-text shapes of numbers: an integer and a decimal (fraction and
# exponent allowed).
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def cut_at(col: Column, marker: str) -> Column:
    """The text before the first ``marker``; the whole text when it is absent."""
    return F.substring_index(col, marker, 1)


def clean_text(col: Column) -> Column:
    """Cut at the first link suffix, then at the first no-break space. No trimming."""
    return cut_at(cut_at(col, LINK_SUFFIX), NO_BREAK_SPACE)


def parse_integer(col: Column, dtype: str = "bigint") -> Column:
    """The value as an integer of ``dtype`` when its whole text is one, else null."""
    return F.when(col.rlike(INTEGER_PATTERN), col.try_cast(dtype))


def parse_decimal(col: Column) -> Column:
    """The value as a double when its whole text is a decimal number, else null."""
    return F.when(col.rlike(DECIMAL_PATTERN), col.try_cast("double"))
