"""Reading numbers out of warehouse text fields.

Loaded tables keep every field as text, so numbers arrive as ``' 59.90'``,
``'0.00'``, ``'N/A'`` or ``'¥59.90'``. The rule used throughout: trim white
space, accept an optional sign, digits with an optional fraction and an
optional exponent; anything else (including the empty string) reads as null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with optional sign, fraction and exponent, surrounded by
# optional white space.
DECIMAL_TEXT = r"^\s*([+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?)\s*$"
# A whole number with optional sign, surrounded by optional white space.
WHOLE_TEXT = r"^\s*([+-]?\d+)\s*$"



def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_number(c: Column | str) -> Column:
    """Text → double by the decimal rule; null when the text is not a number."""
    digits = F.regexp_extract(_col(c), DECIMAL_TEXT, 1)
    return F.nullif(digits, F.lit("")).try_cast("double")


def parse_whole_number(c: Column | str) -> Column:
    """Text → bigint when it is a trimmed whole number, else null."""
    digits = F.regexp_extract(_col(c), WHOLE_TEXT, 1)
    return F.nullif(digits, F.lit("")).try_cast("bigint")
