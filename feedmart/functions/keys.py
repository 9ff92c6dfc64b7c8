"""Normalised keys and text cleaning.

The feed's links are dirty: nulls, empty text, lower case and trailing spaces. Jobs that
group by person or household compare the links trimmed and upper-cased; the published
products keep them exactly as delivered.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space that may surround a value: space, tab, line ends, form feed, vertical tab.
WHITE_SPACE = " \t\n\r\f\v"
# Address link that the vendor uses for "address not resolved"; it is not a household.
UNRESOLVED_ADDRESS = "0000000000000000"


def strip_text(value: Column) -> Column:
    """Text without leading and trailing spaces."""
    return F.trim(value)


def _blank_to_null(value: Column) -> Column:
    return F.when(value != F.lit(""), value)


def consumer_key(link: Column) -> Column:
    """Consumer link trimmed and upper-cased; null for null or blank links."""
    return _blank_to_null(F.upper(F.btrim(link, F.lit(WHITE_SPACE))))


def household(link: Column) -> Column:
    """Address link trimmed and upper-cased; null for null, blank or unresolved links."""
    norm = F.upper(F.btrim(link, F.lit(WHITE_SPACE)))
    return F.when((norm != F.lit("")) & (norm != F.lit(UNRESOLVED_ADDRESS)), norm)


def normalise_state(state: Column) -> Column:
    """State code trimmed and upper-cased; null when null or blank."""
    return _blank_to_null(F.upper(F.trim(state)))


def normalise_city(city: Column) -> Column:
    """City trimmed, upper-cased, runs of inner white space made one space; null if blank."""
    squeezed = F.regexp_replace(F.upper(F.trim(city)), r"\s+", " ")
    return _blank_to_null(F.trim(squeezed))
