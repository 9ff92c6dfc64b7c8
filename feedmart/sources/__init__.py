"""Reading the raw zone and writing the product zone."""

from feedmart.sources.delimited import read_delimited, to_delimited_lines, write_delimited
from feedmart.sources.pointer import PointerListing, pointer_lines, resolve_pointer
from feedmart.sources.tables import FeedTables

__all__ = [
    "FeedTables",
    "PointerListing",
    "pointer_lines",
    "resolve_pointer",
    "read_delimited",
    "to_delimited_lines",
    "write_delimited",
]
