"""Parsing of wide-file lines and cells with Spark's regular expressions.

A cell, once spaces, tabs and carriage returns are trimmed from both ends:

- empty, ``:`` or ``:`` then one space and letters is *missing*: no value,
  the letters (if any) as its flag;
- an optional minus, digits, optionally a point and digits, optionally one
  space and letters is *ok*: the number rounded half away from zero to
  three decimals, the letters as its flag;
- anything else, and any number whose rounded absolute value reaches 10^9,
  is *bad*.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelkit.functions.columns import VALUE_TYPE

MISSING_CELL = r"^(:( [A-Za-z]+)?)?$"
NUMBER_CELL = r"^(-?[0-9]+(\.[0-9]+)?)( ([A-Za-z]+))?$"
BLANKS = " \t\r"


def trim_cell(cell: Column) -> Column:
    """The cell without spaces, tabs and carriage returns at either end."""
    return F.trim(cell, F.lit(BLANKS))


def parse_cell(cell: Column) -> Column:
    """A struct (value decimal(12,3), flag string, status string) for a raw cell."""
    # Most cells are plain numbers: plain comparisons spare them the patterns for missing cells and flags.
    c = trim_cell(cell)
    is_missing = (c == "") | (c.startswith(":") & c.rlike(MISSING_CELL))
    number = F.regexp_extract(c, NUMBER_CELL, 1).try_cast(VALUE_TYPE)
    ok = number.isNotNull()
    flag = F.when(c.contains(" "), F.when(is_missing, F.ltrim(F.regexp_extract(c, MISSING_CELL, 2))).when(
        ok, F.nullif(F.regexp_extract(c, NUMBER_CELL, 4), F.lit(""))))
    status = F.when(is_missing, F.lit("missing")).when(ok, F.lit("ok")).otherwise(F.lit("bad"))
    return F.struct(number.alias("value"), flag.alias("flag"),
                    status.alias("status"))


def strip_trailing_cr(line: Column) -> Column:
    return F.rtrim(line, F.lit("\r"))


def header_pattern(periods: list[int]) -> str:
    """A header: one field, then exactly the given periods, tab-separated, in order."""
    return "^[^\\t]*" + "".join(f"\\t{p}" for p in periods) + "$"


def header_ok(line: Column, periods: list[int]) -> Column:
    """Whether a header line, without trailing CR and blanks, names exactly ``periods``."""
    return F.rtrim(line, F.lit(BLANKS)).rlike(header_pattern(periods))
