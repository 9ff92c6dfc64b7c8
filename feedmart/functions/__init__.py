"""Column expressions shared by all jobs."""

from feedmart.functions.convert import TARGET_TYPES, convert, is_lost, lost_flag
from feedmart.functions.keys import consumer_key, household, strip_text, normalise_state

__all__ = [
    "TARGET_TYPES",
    "convert",
    "is_lost",
    "lost_flag",
    "consumer_key",
    "household",
    "strip_text",
    "normalise_state",
]
