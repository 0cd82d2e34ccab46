"""Month labels of the form ``Sep16`` as used in scorecard column headers.

Parsing is explicit rather than locale-driven: an English three-letter
abbreviation followed by a two-digit year, read as 20yy. Months are handled
as an integer index (year * 12 + month - 1) so that "one calendar month
earlier" and "December of the previous year" are plain arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month abbreviations, January to December, as they appear in headers.
MONTH_ABBREVIATIONS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun",
                       "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

MONTH_LABEL = r"^(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)(\d{2})$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_index(label: Column | str) -> Column:
    """'Sep16' → 2016 * 12 + 8; null when the label is not of that form."""
    label = _col(label)
    names = F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS])
    month = F.array_position(names, F.regexp_extract(label, MONTH_LABEL, 1)).cast("int")
    year = F.regexp_extract(label, MONTH_LABEL, 2).try_cast("int") + 2000
    return F.when(label.rlike(MONTH_LABEL), year * 12 + month - 1)


def month_from_index(idx: Column | str) -> Column:
    """Month index → 'YYYY-MM'."""
    idx = _col(idx)
    year = F.floor(idx / 12).cast("int")
    month = (idx - year * 12 + 1).cast("int")
    return F.when(idx.isNotNull(),
                  F.concat(F.lpad(year.cast("string"), 4, "0"), F.lit("-"),
                           F.lpad(month.cast("string"), 2, "0")))


def month_start(label: Column | str) -> Column:
    """'Sep16' → DATE 2016-09-01."""
    idx = month_index(label)
    return F.make_date(F.floor(idx / 12).cast("int"), (idx % 12 + 1).cast("int"), F.lit(1))


def month_label(label: Column | str) -> Column:
    """'Sep16' → '2016-09'; null when not a month label."""
    return month_from_index(month_index(label))


def _label_from_index(idx: Column) -> Column:
    names = F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS])
    year = F.floor(idx / 12).cast("int")
    month = (idx - year * 12 + 1).cast("int")
    yy = F.lpad(F.pmod(year, F.lit(100)).cast("string"), 2, "0")
    return F.when(idx.isNotNull(), F.concat(F.element_at(names, month), yy))


def previous_month_label(label: Column | str) -> Column:
    """'Jan16' → 'Dec15'."""
    return _label_from_index(month_index(label) - 1)


def prior_december_label(label: Column | str) -> Column:
    """'Sep16' → 'Dec15': December of the previous year, not a year back."""
    idx = month_index(label)
    return F.when(idx.isNotNull(), _label_from_index(F.floor(idx / 12).cast("int") * 12 - 1))
