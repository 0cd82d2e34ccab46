"""Column-level helpers built only from Spark's built-in functions.

Everything here returns a ``Column`` so it stays inside whole-stage code
generation; nothing evaluates Python per row.
"""

from loadstar.functions.numbers import parse_number, parse_whole_number
from loadstar.functions.text import (
    split_first, strip_prefix, parent_directory, join_fields, json_string,
    partition_path, calendar_day, epoch_millis_text, timestamp_text,
)
from loadstar.functions.months import (
    MONTH_ABBREVIATIONS, month_start, month_label, month_index, month_from_index,
    previous_month_label, prior_december_label,
)

__all__ = [
    "parse_number", "parse_whole_number",
    "split_first", "strip_prefix", "parent_directory", "join_fields", "json_string",
    "partition_path", "calendar_day", "epoch_millis_text", "timestamp_text",
    "MONTH_ABBREVIATIONS", "month_start", "month_label", "month_index",
    "month_from_index", "previous_month_label", "prior_december_label",
]
