"""Staged CSV files, held as one row per physical line.

A staged delivery is a tree of comma-separated files under
``stg.db/<table>/``. The lines table carries ``path``, ``line_no`` (0-based),
``line`` and ``file_mtime``; line 0 of each file is its header. Parsing is
proper CSV: double-quote quoting (a doubled quote escapes one), a trailing
carriage return stripped, empty lines skipped, empty fields null, short rows
padded with nulls, extra fields dropped, nothing trimmed.

Only the handful of distinct header lines ever reaches the Spark driver;
every data line is parsed by ``from_csv`` inside the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STAGING_ROOT = "stg.db/"

CSV_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


# One field and the comma that ends it: quoted text (a doubled quote inside) or anything up to a comma.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^,]*+),'


class HeaderMismatchError(ValueError):
    """Staged files of one table disagree on their header (or there are none)."""


def without_cr(c: Column | str) -> Column:
    """Strip one trailing carriage return (files written with CRLF endings)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, "\r$", "")


def table_name_of(path: Column | str) -> Column:
    """The staged table a file belongs to: the path segment after 'stg.db/'."""
    path = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(path, r"(?:^|/)stg\.db/([^/]+)/", 1)


def files_of_table(lines: DataFrame, table: str) -> DataFrame:
    """Lines of every file under ``stg.db/<table>/``, in all subfolders."""
    return lines.where(F.col("path").startswith(f"{STAGING_ROOT}{table}/"))


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file: path, table_name and its header line."""
    return (lines.where(F.col("line_no") == 0)
            .select("path", table_name_of("path").alias("table_name"),
                    without_cr("line").alias("header")))


def header_summary(lines: DataFrame) -> DataFrame:
    """Per (table_name, header): files with it, distinct headers, loadable flag."""
    per_header = file_headers(lines).groupBy("table_name", "header").agg(
        F.count("*").alias("files"))
    per_table = per_header.groupBy("table_name").agg(F.count("*").alias("headers"))
    return (per_header.join(per_table, "table_name")
            .select("table_name", "header", "files", "headers",
                    (F.col("headers") == 1).alias("ok")))


def column_names(header: str) -> list[str]:
    """Loaded column names from a header line: blank names become X_<position>."""
    return [name if name != "" else f"X_{i}"
            for i, name in enumerate(header.split(","), start=1)]


def field_count(text: Column | str) -> Column:
    """Fields of a CSV line as written: trailing empty ones count, and a quoted comma separates nothing."""
    text = F.col(text) if isinstance(text, str) else text
    return F.regexp_count(F.concat(text, F.lit(",")), F.lit(_FIELD))


def header_columns(lines: DataFrame) -> DataFrame:
    """For each distinct (table_name, header): one row per field with its name."""
    headers = file_headers(lines).select("table_name", "header").distinct()
    return (headers.select("table_name", "header",
                           F.posexplode(F.split("header", ",", -1)).alias("pos", "field"))
            .select("table_name", "header",
                    (F.col("pos") + 1).cast("int").alias("position"),
                    F.when(F.col("field") == "", F.concat(F.lit("X_"), (F.col("pos") + 1).cast("string")))
                    .otherwise(F.col("field")).alias("column_name")))


def require_single_header(lines: DataFrame, table: str) -> str:
    """The one header shared by all files of ``table``; raise otherwise.

    At most two distinct headers are fetched, so the check costs one small
    aggregate whatever the number of files.
    """
    headers = [r["header"] for r in
               file_headers(files_of_table(lines, table)).select("header").distinct().limit(2).collect()]
    if len(headers) != 1:
        raise HeaderMismatchError(
            f"staged table {table!r} has {'no files' if not headers else 'differing headers'}")
    return headers[0]


def parse_lines(lines: DataFrame, names: list[str], keep: tuple[str, ...] = ("path", "line_no")) -> DataFrame:
    """Parse data lines (line_no >= 1, non-empty) into string columns ``names``."""
    schema = ", ".join("`" + n.replace("`", "``") + "` STRING" for n in names)
    text = without_cr("line")
    data = lines.where((F.col("line_no") >= 1)).select(*keep, text.alias("_text")).where(F.col("_text") != "")
    return data.select(*keep, F.from_csv("_text", schema, CSV_OPTIONS).alias("_row")) \
        .select(*keep, *[F.col("_row")[n].alias(n) for n in names])


def read_staged_table(lines: DataFrame, table: str, keep: tuple[str, ...] = ("path", "line_no"),
                      check_header: bool = True) -> DataFrame:
    """Parse all files of a staged table, naming columns from their header."""
    files = files_of_table(lines, table)
    if check_header:
        header = require_single_header(lines, table)
    else:
        header = file_headers(files).select("header").limit(1).collect()[0]["header"]
    return parse_lines(files, column_names(header), keep)


def staged_lines_from_files(spark, warehouse_root: str, staging_folder: str = "stg.db") -> DataFrame:
    """Staged files under ``<warehouse_root>/<staging_folder>/`` as a lines table.

    Returns (path, line_no, line, file_mtime) with paths relative to the
    warehouse root (``stg.db/<table>/...``), ready for the parsers above.
    Files are read by the splittable text source, so a large file is spread
    over many tasks; exact 0-based line numbers come from counting each
    split's lines and adding the counts of the file's earlier splits (one
    small row per split), never from gathering a file in one task. The text
    source ends lines at \\n, \\r\\n or \\r.
    """
    root = warehouse_root.rstrip("/")
    raw = (spark.read.option("recursiveFileLookup", "true").text(f"{root}/{staging_folder}")
           .select(F.col("value").alias("line"),
                   F.col("_metadata.file_path").alias("_file"),
                   F.col("_metadata.file_block_start").alias("_block"),
                   F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("file_mtime"),
                   F.monotonically_increasing_id().alias("_id")))
    splits = raw.groupBy("_file", "_block").agg(F.min("_id").alias("_first"), F.count("*").alias("_n"))
    earlier = Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("_file", "_block", "_first",
                            F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    relative = F.regexp_extract("_file", rf"(?:^|/)({staging_folder}/.*)$", 1)
    return (raw.join(offsets, ["_file", "_block"])
            .select(relative.alias("path"),
                    (F.col("_offset") + F.col("_id") - F.col("_first")).cast("int").alias("line_no"),
                    "line", "file_mtime"))


def doubtful_rows(lines: DataFrame, keyed_tables: tuple[str, ...]) -> DataFrame:
    """Data lines that a load would silently pad, cut or collapse: one row per line and reason.

    ``field_count``: the line has more or fewer fields than its file's header.
    In ``keyed_tables``, whose first field is the key, ``missing_key``: the key is
    empty; ``repeated_key``: another line of the table has the same key.
    Returns (table_name, path, line_no, reason, line).
    """
    texts = lines.select(F.regexp_extract("path", r"(?:^|/)stg\.db/([^/]+)", 1).alias("table_name"),
                         "path", "line_no", without_cr("line").alias("line")).where("table_name <> ''")
    data = texts.where("line_no >= 1 AND line <> ''")
    headers = texts.where("line_no = 0").select("path", field_count("line").alias("_fields"))
    uneven = (data.join(headers, "path").where(field_count("line") != F.col("_fields"))
              .select(*data.columns, F.lit("field_count").alias("reason")))
    key = F.coalesce(F.from_csv("line", "k STRING", CSV_OPTIONS)["k"], F.lit(""))
    keyed = data.where(F.col("table_name").isin(*keyed_tables)).withColumn("_key", key)
    missing = keyed.where("_key = ''").select(*data.columns, F.lit("missing_key").alias("reason"))
    shared = (keyed.where("_key <> ''").groupBy("table_name", "_key").agg(F.count("*").alias("_n"))
              .where("_n > 1").select("table_name", "_key"))
    repeated = (keyed.join(shared, ["table_name", "_key"], "left_semi")
                .select(*data.columns, F.lit("repeated_key").alias("reason")))
    return uneven.union(missing).union(repeated).select("table_name", "path", "line_no", "reason", "line")


def read_by_own_header(lines: DataFrame, table: str, columns: dict[str, tuple[str, ...]]) -> DataFrame:
    """Data lines of a staged table whose files name or order their columns differently.

    ``columns`` maps each result column to the header names accepted for it; the
    first one that a file's header has is read, and a column that a file lacks is
    null. Files without a header line give no rows. Returns path, line_no and
    ``columns``.
    """
    files = files_of_table(lines, table).select("path", "line_no", without_cr("line").alias("_text"))
    headers = files.where("line_no = 0")
    width = headers.agg(F.max(field_count("_text"))).first()[0] or 1
    names = [f"f{i}" for i in range(width)]

    def split(part: DataFrame, *keep: str) -> DataFrame:
        row = F.from_csv("_text", ", ".join(f"{n} STRING" for n in names), CSV_OPTIONS)
        return part.select(*keep, row.alias("_row")).select(*keep, F.array(*[F.col("_row")[n] for n in names]).alias("_f"))

    def position(accepted: tuple[str, ...]) -> Column:
        return F.coalesce(*[F.nullif(F.array_position("_f", F.lit(name)), F.lit(0)) for name in accepted])

    places = split(headers, "path").select("path", *[position(a).cast("int").alias(f"_at_{c}") for c, a in columns.items()])
    data = split(files.where("line_no >= 1 AND _text <> ''"), "path", "line_no")
    return data.join(places, "path").select(
        "path", "line_no", *[F.get("_f", F.col(f"_at_{c}") - 1).alias(c) for c in columns])
