"""Column functions for account ids written as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed around lines, pieces and fields: space, tab and carriage return.
EDGE_WHITESPACE = " \t\r"

# An id token: an optional minus sign, then decimal digits (leading zeros allowed).
ID_TOKEN_PATTERN = r"^-?[0-9]+$"

# A degree field: an integer, optionally followed by a point and only zeros (7.0 is 7).
INTEGRAL_FIELD_PATTERN = r"^-?[0-9]+(\.0+)?$"


def strip_ws(col: Column) -> Column:
    """Remove spaces, tabs and carriage returns at both ends."""
    return F.btrim(col, F.lit(EDGE_WHITESPACE))


def parse_id(token: Column) -> Column:
    """The token as a BIGINT, or null unless it is ``-?digits`` that fits signed 64 bits.

    ``try_cast`` alone would accept ``+5``, `` 5`` or ``12.0``; the pattern rules those out
    and the cast rules out values beyond 64 bits.
    """
    return F.when(token.rlike(ID_TOKEN_PATTERN), token.try_cast("bigint"))


def parse_integral(field: Column) -> Column:
    """A trimmed degree field as BIGINT: ``-?digits`` with an optional ``.000`` tail, else null."""
    f = strip_ws(field)
    digits = F.regexp_extract(f, r"^(-?[0-9]+)", 1)
    return F.when(f.rlike(INTEGRAL_FIELD_PATTERN), digits.try_cast("bigint"))
