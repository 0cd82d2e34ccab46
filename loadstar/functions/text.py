"""String helpers: splitting labels, paths and building partition paths."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_first(c: Column | str, sep: str = "_") -> tuple[Column, Column]:
    """Split at the first ``sep``: (head, rest). The rest stays whole.

    Without a separator the head is the whole text and the rest is null.
    """
    c = _col(c)
    parts = F.split(c, F.lit(sep), 2)
    head = F.when(c.isNotNull(), F.element_at(parts, 1))
    rest = F.when(F.size(parts) == 2, F.element_at(parts, 2))
    return head, rest


def strip_prefix(c: Column | str, prefix: str) -> Column:
    """Remove ``prefix`` when the text starts with it, else keep the text."""
    c = _col(c)
    return F.when(c.startswith(prefix), F.substring(c, len(prefix) + 1, 1 << 30)).otherwise(c)


def parent_directory(c: Column | str) -> Column:
    """The path up to (not including) its last '/'; '' for a bare name."""
    return F.regexp_extract(_col(c), r"^(.*)/[^/]*$", 1)


def join_fields(cols: Sequence[Column | str], sep: str, null_as: str = "") -> Column:
    """Join fields with ``sep``, writing a null as ``null_as``.

    ``concat_ws`` would skip nulls and shift later fields left, so every field
    is coalesced first.
    """
    return F.concat_ws(sep, *[F.coalesce(_col(c).cast("string"), F.lit(null_as)) for c in cols])


def json_string(c: Column | str) -> Column:
    """Render text as a JSON string literal, quotes and escapes included."""
    return F.regexp_extract(F.to_json(F.array(_col(c))), r"(?s)^\[(.*)\]$", 1)


def partition_path(spec: Sequence[tuple[str, Column | str]]) -> Column:
    """Build ``k1=v1/k2=v2`` in spec order; '' for an empty spec.

    A null value gives '' for the whole path, the convention the stored
    tables use for rows whose partition value is missing. Values are kept
    raw here; Spark escapes them only in directory names.
    """
    if not spec:
        return F.lit("")
    pieces = []
    for i, (name, value) in enumerate(spec):
        pieces += [F.lit(("/" if i else "") + f"{name}="), _col(value)]
    return F.coalesce(F.concat(*pieces), F.lit(""))


def calendar_day(c: Column | str) -> Column:
    """Text written YYYY-MM-DD or YYYY/MM/DD → date; any other text, and days that do not exist, → null."""
    text = _col(c)
    written = text.rlike(r"^[0-9]{4}(-[0-9]{2}-|/[0-9]{2}/)[0-9]{2}\z")
    return F.when(written, F.try_to_date(F.translate(text, "/", "-"), "yyyy-MM-dd"))


def iso_day(c: Column | str) -> Column:
    """Text written YYYY-MM-DD → date; any other text, and days that do not exist, → null."""
    return F.when(_col(c).contains("-"), calendar_day(c))


def moment(c: Column | str) -> Column:
    """Text written YYYY-MM-DD hh:mm:ss or YYYY/MM/DD hh:mm:ss → timestamp without zone; any other text → null."""
    text = _col(c)
    written = text.rlike(r"^[0-9]{4}(-[0-9]{2}-|/[0-9]{2}/)[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z")
    return F.when(written, F.translate(text, "/", "-").try_cast("timestamp_ntz"))


def timestamp_text(c: Column | str) -> Column:
    """Timestamp → 'yyyy-MM-ddTHH:mm:ss' (literal T, no zone, no fraction)."""
    return F.date_format(_col(c), "yyyy-MM-dd'T'HH:mm:ss")


def epoch_millis_text(c: Column | str) -> Column:
    """Epoch milliseconds → 'yyyy-MM-ddTHH:mm:ss' in the session time zone."""
    return timestamp_text(F.timestamp_millis(_col(c)))
