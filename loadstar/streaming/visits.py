"""Daily visits from a stream of app events, exact whatever the order of arrival.

Each batch is reduced to pieces: the first and last event of a user within one
half hour of the clock. Two events in the same half hour are never further
apart than a visit's longest pause, so a piece always lies within one visit and
nothing but its ends matters. Pieces of all batches are merged when visits are
read, which lets a late event close the gap between two of them.

A user has at most 48 pieces a day however many events they send. Each batch has
a partition of its own that a repeated batch replaces, so a stop and restart
neither loses nor doubles anything.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadstar.sinks.tables import overwrite_partitions
from loadstar.streaming.incremental import _run

EVENTS_SCHEMA = "user_id BIGINT, ts TIMESTAMP_NTZ"
PIECES_SCHEMA = "user_id BIGINT, slot BIGINT, first BIGINT, last BIGINT, batch BIGINT"
SECOND = 1_000_000
PAUSE = 30 * 60 * SECOND
DAY = 24 * 60 * 60 * SECOND


def clock_micros(ts: str) -> Column:
    """Microseconds from 1970 to what the clock showed at ``ts``, in no time zone."""
    seconds = F.unix_date(F.to_date(ts)).cast("bigint") * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60
    return seconds * SECOND + (F.date_part(F.lit("SECOND"), ts) * SECOND).cast("bigint")


def visit_pieces(events: DataFrame) -> DataFrame:
    """(user_id, slot, first, last) per user and half hour; events without user or time take no part."""
    return (events.where("user_id IS NOT NULL AND ts IS NOT NULL").select("user_id", clock_micros("ts").alias("_at"))
            .groupBy("user_id", F.floor(F.col("_at") / PAUSE).alias("slot"))
            .agg(F.min("_at").alias("first"), F.max("_at").alias("last")))


def daily_visits(pieces: DataFrame) -> DataFrame:
    """(user_id, day, visits, stay_seconds) from the pieces of any number of batches.

    A visit counts whole on the day it starts.
    """
    merged = pieces.groupBy("user_id", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    in_time = Window.partitionBy("user_id").orderBy("slot")
    starts = F.coalesce(F.col("first") - F.lag("last").over(in_time) > PAUSE, F.lit(True))
    visits = (merged.withColumn("_starts", starts.cast("int")).withColumn("_visit", F.sum("_starts").over(in_time))
              .groupBy("user_id", "_visit").agg(F.min("first").alias("first"), F.max("last").alias("last")))
    return (visits.groupBy("user_id", F.date_from_unix_date(F.floor(F.col("first") / DAY).cast("int")).alias("day"))
            .agg(F.count("*").alias("visits"), (F.sum(F.col("last") - F.col("first")) / SECOND).alias("stay_seconds")))


def collect_visits(spark: SparkSession, source: str, store: str, checkpoint: str, files_per_batch: int | None = None,
                   trigger_once: bool = True):
    """Stream event files (Parquet with user_id and ts) from ``source`` into the pieces kept in ``store``."""
    spark.createDataFrame([], PIECES_SCHEMA).write.mode("append").partitionBy("batch").parquet(store)
    reader = spark.readStream.schema(EVENTS_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))

    def keep(batch: DataFrame, batch_id: int) -> None:
        overwrite_partitions(visit_pieces(batch).withColumn("batch", F.lit(batch_id)), store, ["batch"])

    return _run(reader.parquet(source).writeStream.foreachBatch(keep), checkpoint, trigger_once)


def stored_visits(spark: SparkSession, store: str) -> DataFrame:
    """Daily visits of all events collected in ``store`` so far."""
    return daily_visits(spark.read.schema(PIECES_SCHEMA).parquet(store))
