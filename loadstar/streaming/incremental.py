"""Keeping loaded tables current as staged files arrive.

Each incremental job is a file-source stream with a checkpoint, run with an
``availableNow`` trigger (process whatever has arrived, then stop) or on a
schedule. The checkpoint records which source files were consumed, so a
stopped job resumes without losing or repeating a file, and the sinks are
written so that replaying a batch changes nothing:

* partition loads keep every staged row seen so far in a history table,
  partitioned like the target, and recompute each touched partition from
  all of its staged input; a later batch touching a partition therefore
  keeps that partition's earlier rows;
* merge loads fold each batch into the dimension as a new table version; a
  replayed batch finds its keys already merged and leaves them as they are;
* derived features are appended through the file sink, whose commit log
  makes each batch land exactly once, in each row's own partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstar.functions.text import partition_path
from loadstar.operators import derive as dv
from loadstar.operators import merge as mg
from loadstar.sinks.tables import overwrite_partitions, publish_version, register_table
from loadstar.sources import staging as st

LINES_SCHEMA = "path STRING, line_no INT, line STRING, file_mtime TIMESTAMP_NTZ"


def _stream(spark: SparkSession, source: str, schema: str, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema).format("parquet")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.load(source)


HEADERS_SCHEMA = "path STRING, header STRING"


def _run(query_builder, checkpoint: str, trigger_once: bool = True):
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="1 minute")
    q = writer.start()
    if trigger_once:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
    return q


def _agreed_header(spark: SparkSession, lines: DataFrame, staged_table: str, folder: str) -> str:
    """The one header of all files that ever arrived; fails on another one before anything is loaded.

    ``folder`` keeps the headers of earlier batches.
    """
    headers = st.file_headers(lines).select("path", "header")
    spark.createDataFrame([], HEADERS_SCHEMA).write.mode("append").parquet(folder)
    seen = spark.read.schema(HEADERS_SCHEMA).parquet(folder).union(headers)
    distinct = [r["header"] for r in seen.select("header").distinct().limit(2).collect()]
    if len(distinct) != 1:
        raise st.HeaderMismatchError(f"staged table {staged_table!r} has differing headers or none")
    headers.write.mode("append").parquet(folder)
    return distinct[0]


def incremental_partition_load(spark: SparkSession, landing: str, staged_table: str, table_name: str,
                               path: str, history: str, checkpoint: str,
                               spec: Sequence[tuple[str, int]], files_per_batch: int | None = None,
                               trigger_once: bool = True):
    """Stream staged lines (Parquet files of path, line_no, line, file_mtime) into a partitioned table.

    ``history`` holds every staged row consumed so far, parsed and stored
    partitioned like the table itself, plus each file's header. Per batch:
    check every header seen agrees, append the batch's rows to the history,
    then rewrite exactly the partitions the batch touches from their full
    history (read with partition pruning, so a batch costs its own size plus
    the partitions it touches, not the whole history). Rows are deduplicated
    by (path, line_no), so replaying a batch changes nothing.
    """
    prefix = f"{st.STAGING_ROOT}{staged_table}/"
    pcols = [n for n, _ in spec]

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        lines = batch.where(F.col("path").startswith(prefix))
        if lines.isEmpty():
            return
        names = st.column_names(_agreed_header(spark, lines, staged_table, f"{history}/headers"))
        parts = [(name, F.col(f"`{names[pos]}`")) for name, pos in spec]
        parsed = st.parse_lines(lines, names, keep=("path", "line_no"))
        rows = parsed.select("path", "line_no", partition_path(parts).alias("prt_path"),
                             *[F.col(f"`{n}`") for n in names], *[c.alias(n) for n, c in parts])
        rows.write.mode("append").partitionBy(*pcols).parquet(f"{history}/rows")
        if rows.isEmpty():
            return
        affected = spark.read.schema(rows.schema).parquet(f"{history}/rows")
        if pcols:
            # An empty partition value is stored, and read back, as null.
            touched = rows.select(*[F.nullif(F.col(c), F.lit("")).alias(f"_t_{c}") for c in pcols]).distinct()
            affected = affected.join(touched, [F.col(c).eqNullSafe(F.col(f"_t_{c}")) for c in pcols], "left_semi")
        affected = affected.dropDuplicates(["path", "line_no"]).drop("path", "line_no")
        overwrite_partitions(affected, path, pcols)
        register_table(spark, table_name, path, affected, pcols)

    stream = _stream(spark, landing, LINES_SCHEMA, files_per_batch)
    return _run(stream.writeStream.foreachBatch(load_batch), checkpoint, trigger_once)


def incremental_merge_load(spark: SparkSession, landing: str, staged_table: str, table_name: str,
                           table_root: str, checkpoint: str, key_columns: Sequence[str],
                           order_columns: Sequence[str] = ("updated_at", "path", "line_no"),
                           header_columns: Sequence[str] | None = None,
                           files_per_batch: int | None = None, trigger_once: bool = True):
    """Stream staged lines into a keyed dimension, one merge per micro-batch.

    Within a batch the last file to arrive (file_mtime, then path) decides a
    key's values, then ``order_columns`` within that file. New keys get ids
    after the dimension's current maximum. All files must have the header of the
    first ones, whose lines are kept beside the checkpoint; it names the columns
    unless ``header_columns`` does.
    """
    prefix = f"{st.STAGING_ROOT}{staged_table}/"

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        lines = batch.where(F.col("path").startswith(prefix))
        if lines.isEmpty():
            return
        header = _agreed_header(spark, lines, staged_table, f"{checkpoint.rstrip('/')}-headers")
        names = list(header_columns or st.column_names(header))
        staged = st.parse_lines(lines, names, keep=("path", "line_no", "file_mtime"))
        collapsed = mg.collapse_latest(staged, key_columns, names,
                                       ("file_mtime", "path", *[c for c in order_columns if c != "path"]))
        stored = spark.table(table_name)
        merged = mg.merge_dimension(stored, collapsed.drop("file_mtime"), key_columns, names)
        publish_version(spark, merged, table_name, table_root)

    stream = _stream(spark, landing, LINES_SCHEMA, files_per_batch)
    return _run(stream.writeStream.foreachBatch(merge_batch), checkpoint, trigger_once)


def incremental_derive(spark: SparkSession, source: str, source_schema: str, output: str,
                       checkpoint: str, partition_keys: Sequence[str] = ("p_date",),
                       files_per_batch: int | None = None, trigger_once: bool = True):
    """Stream the order table into the feature table, appending to partitions.

    The JSON file sink appends each batch once (its commit log records every
    batch), rows landing in the partition named by their own ``prt_path``.
    """
    orders = _stream(spark, source, source_schema, files_per_batch)
    features = dv.discount_features(orders)
    with_keys = features.select("*", *[
        F.when(F.col("prt_path").rlike(rf"(?:^|/){k}=([^/]*)"),
               F.regexp_extract("prt_path", rf"(?:^|/){k}=([^/]*)", 1)).alias(k) for k in partition_keys])
    writer = (with_keys.writeStream.format("json").option("path", output)
              .option("ignoreNullFields", "false").partitionBy(*partition_keys).outputMode("append"))
    return _run(writer, checkpoint, trigger_once)
