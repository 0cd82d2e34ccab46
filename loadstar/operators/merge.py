"""Keyed-dimension merge (slowly changing dimension, type 1).

Staged rows are upserted into a dimension by business key. A stored row
whose key is staged keeps its surrogate id and takes every staged value,
nulls included; stored rows with no staged match stay as they are; staged
keys that are new get ids that continue, gap-free, after the stored maximum
in ascending key order. Nothing is deleted.

Scale notes:

* Repeated staged keys are collapsed with a ``max(struct(...))`` aggregate,
  which pre-aggregates map-side, so a hot key costs one row per map task.
* Matched/retained rows come from one left join and new rows from one
  left-anti join on the same key; the two share their shuffles.
* Ids are numbered without a global sort: new rows are range-partitioned by
  key into buckets, the bucketing is checkpointed (range bounds are sampled
  and must not change between actions), per-bucket counts become offsets,
  and each bucket numbers its own rows. Only the bucket-count table (one row
  per bucket) is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadstar.session import checkpoint_root

KEY = "_key"


def key_column(key_columns: Sequence[str]) -> Column:
    """Normalised business key: null and empty text are one key.

    A composite key joins its parts with U+0000, which cannot occur in text
    fields, so the joined key orders like the tuple of parts.
    """
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in key_columns]
    return parts[0] if len(parts) == 1 else F.concat_ws("\u0000", *parts)


def collapse_latest(staged: DataFrame, key_columns: Sequence[str], value_columns: Sequence[str],
                    order_columns: Sequence[str] = ("updated_at", "path", "line_no")) -> DataFrame:
    """One staged row per key: the one with the greatest ``order_columns``."""
    ordered = [c for c in order_columns if c not in value_columns]
    winner = F.max(F.struct(*[F.col(c) for c in order_columns],
                            *[F.col(c).alias(f"_v_{c}") for c in value_columns]))
    return (staged.withColumn(KEY, key_column(key_columns))
            .groupBy(KEY).agg(winner.alias("_w"))
            .select(KEY, *[F.col(f"_w._v_{c}").alias(c) for c in value_columns],
                    *[F.col(f"_w.{c}").alias(c) for c in ordered]))


def settle_repeats(rows: DataFrame, key_columns: Sequence[str], repeats: str = "all",
                   latest_by: str | None = None) -> DataFrame:
    """What to do with rows that share a key: ``fail``, keep the ``latest`` by a named column, or keep ``all``.

    Of rows equally late, the one with the greatest other values stays. Null and
    empty keys are one key.
    """
    if repeats == "all":
        return rows
    if repeats == "fail":
        shared = rows.groupBy(key_column(key_columns).alias(KEY)).count().where("count > 1").limit(5).collect()
        if shared:
            raise ValueError(f"repeated keys: {sorted(r[KEY] for r in shared)}")
        return rows
    if repeats == "latest" and latest_by is not None:
        order = (latest_by, *[c for c in rows.columns if c != latest_by])
        return collapse_latest(rows, key_columns, rows.columns, order).select(*rows.columns)
    raise ValueError(f"repeats must be fail, all, or latest with a column to go by, not {repeats!r}")


def max_surrogate_key(stored: DataFrame, id_column: str = "dw_id") -> DataFrame:
    """One row: the numeric maximum id, 0 for an empty table."""
    return stored.agg(F.coalesce(F.max(F.col(id_column).cast("bigint")), F.lit(0).cast("bigint"))
                      .alias(f"max_{id_column}"))


def classify_keys(stored: DataFrame, staged: DataFrame, key_columns: Sequence[str],
                  key_name: str) -> DataFrame:
    """Every key on either side as matched, new or retained, with row counts."""
    s = stored.groupBy(key_column(key_columns).alias(KEY)).agg(F.count("*").alias("stored_rows"))
    n = staged.groupBy(key_column(key_columns).alias(KEY)).agg(F.count("*").alias("staged_rows"))
    j = s.join(n, KEY, "full_outer")
    status = (F.when(F.col("stored_rows").isNotNull() & F.col("staged_rows").isNotNull(), "matched")
              .when(F.col("stored_rows").isNull(), "new").otherwise("retained"))
    return j.select(F.col(KEY).alias(key_name), status.alias("status"),
                    F.coalesce("stored_rows", F.lit(0)).alias("stored_rows"),
                    F.coalesce("staged_rows", F.lit(0)).alias("staged_rows"))


def new_rows(stored: DataFrame, staged_collapsed: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Collapsed staged rows whose key matches no stored row."""
    stored_keys = stored.select(key_column(key_columns).alias(KEY))
    return staged_collapsed.join(stored_keys, KEY, "left_anti")


def bucket_offsets(df: DataFrame, bucket: Column | str) -> DataFrame:
    """Rows per bucket and the number of rows in all earlier buckets.

    Buckets order ascending with null first. The window runs over the
    aggregated counts (one row per bucket), never over the rows themselves.
    """
    bucket = F.col(bucket) if isinstance(bucket, str) else bucket
    counts = df.groupBy(bucket.alias("bucket")).agg(F.count("*").alias("rows"))
    before = Window.orderBy(F.asc_nulls_first("bucket")).rowsBetween(Window.unboundedPreceding, -1)
    return counts.select("bucket", "rows",
                         F.coalesce(F.sum("rows").over(before), F.lit(0)).cast("bigint").alias("offset"))


def assign_surrogate_keys(rows: DataFrame, order_key: str, start: int, id_column: str = "dw_id",
                          buckets: int | None = None) -> DataFrame:
    """Number rows ``start + 1 .. start + n`` in ascending ``order_key`` order.

    ``order_key`` must be unique. The result does not depend on how the input
    is partitioned.
    """
    spark = rows.sparkSession
    n_buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    checkpoint_root(spark)
    tagged = (rows.repartitionByRange(n_buckets, F.asc_nulls_first(order_key))
              .withColumn("_bucket", F.spark_partition_id())
              .checkpoint(eager=True))
    offsets = bucket_offsets(tagged, "_bucket").withColumnRenamed("bucket", "_bucket")
    local = Window.partitionBy("_bucket").orderBy(F.asc_nulls_first(order_key))
    return (tagged.join(F.broadcast(offsets.select("_bucket", "offset")), "_bucket")
            .withColumn(id_column, (F.lit(start) + F.col("offset") + F.row_number().over(local)).cast("bigint"))
            .drop("_bucket", "offset"))


def merge_dimension(stored: DataFrame, staged_collapsed: DataFrame, key_columns: Sequence[str],
                    value_columns: Sequence[str], id_column: str = "dw_id",
                    system_columns: dict[str, Column] | None = None) -> DataFrame:
    """Upsert collapsed staged rows into the stored dimension.

    ``staged_collapsed`` must carry the normalised key column (see
    ``collapse_latest``). Output columns: system columns, the id, then
    ``value_columns``. Fails when these are not the dimension's own columns,
    since a missing one would be lost from every stored row.
    """
    system_columns = system_columns or {"prt_path": F.lit("")}
    differing = set(value_columns) ^ (set(stored.columns) - {id_column, *system_columns})
    if differing:
        raise ValueError(f"staged and stored columns differ: {sorted(differing)}")
    stg = staged_collapsed.select(KEY, *[F.col(c).alias(f"_s_{c}") for c in value_columns],
                                  F.lit(True).alias("_staged"))
    existing = (stored.withColumn(KEY, key_column(key_columns)).join(stg, KEY, "left")
                .select(*[F.col(c) for c in system_columns],
                        F.col(id_column).cast("bigint").alias(id_column),
                        *[F.when(F.col("_staged"), F.col(f"_s_{c}")).otherwise(F.col(c)).alias(c)
                          for c in value_columns]))
    start = max_surrogate_key(stored, id_column).first()[0]
    fresh = assign_surrogate_keys(new_rows(stored, staged_collapsed, key_columns), KEY, start, id_column)
    added = fresh.select(*[expr.alias(name) for name, expr in system_columns.items()],
                         id_column, *value_columns)
    return existing.unionByName(added)
