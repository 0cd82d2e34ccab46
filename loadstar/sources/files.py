"""File listings as queryable tables: files, their sizes and leaf folders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadstar.functions.text import parent_directory, timestamp_text


def file_manifest(lines: DataFrame) -> DataFrame:
    """One row per staged file: folder, line count, byte length, modification time.

    The byte length counts each line's UTF-8 bytes plus its newline, which is
    the file's size on disk.
    """
    return (lines.groupBy("path").agg(
                F.count("*").alias("lines"),
                F.sum(F.octet_length("line") + 1).cast("bigint").alias("bytes"),
                F.max("file_mtime").alias("modified"))
            .select("path", parent_directory("path").alias("directory"), "lines", "bytes",
                    "modified", timestamp_text("modified").alias("modified_text")))


def leaf_directories(lines: DataFrame) -> DataFrame:
    """Folders that directly hold files: the partitions a load will read."""
    per_file = lines.groupBy("path").agg(
        F.sum(F.octet_length("line") + 1).cast("bigint").alias("bytes"),
        F.max("file_mtime").alias("modified"))
    return (per_file.groupBy(parent_directory("path").alias("directory"))
            .agg(F.count("*").alias("files"), F.sum("bytes").cast("bigint").alias("bytes"),
                 F.max("modified").alias("latest")))


def list_files(spark, root: str) -> DataFrame:
    """List real files under ``root`` with length and modification time.

    Uses the binary-file source with its content column pruned, so only file
    metadata is read.
    """
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
            .select("path", "length", "modificationTime",
                    parent_directory("path").alias("directory")))
