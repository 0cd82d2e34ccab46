"""Wide KPI scorecards → a long monthly series with period deltas.

A score sheet has one row per ``<entity>_<channel>`` label and one column
per ``<kpi>_<MMMyy>`` header. Unpivoting gives one row per present value;
each value then gets its change against the previous calendar month
(``score_pp``) and against December of the previous year (``score_lp``), a
missing baseline counting as zero.

Baselines are found with one window per series (workbook, row, kpi): the
series' (month, score) pairs are gathered once and probed by month index.
A series has at most one value per header column, so the gathered list is
bounded by the sheet width, and the lookups share the unpivot's shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadstar.functions.months import month_from_index, month_index
from loadstar.functions.text import split_first
from loadstar.sources.workbook import labels, scan_workbooks

SERIES = ["workbook", "row_num", "kpi"]


def split_label(label: Column | str) -> tuple[Column, Column]:
    """'E1_Modern_Trade' → ('E1', 'Modern_Trade'); no '_' → (label, null)."""
    return split_first(label, "_")


def unpivot_scorecard(cells: DataFrame) -> DataFrame:
    """One row per (workbook, data row, header) holding a number.

    A header repeated within a sheet keeps the value of its rightmost column.
    Adds the month index ``_m`` used by the delta lookups. Cells are
    hash-partitioned by series (workbook, row, kpi) once; both the
    rightmost-column choice and the later per-series window reuse that
    partitioning, so the long table costs a single shuffle.
    """
    kpi, month = split_first(F.col("column_name"), "_")
    cells_ = (scan_workbooks(cells).where(F.col("label").isNotNull())
              .select("workbook", "row_num", kpi.alias("kpi"), month_index(month).alias("_m"),
                      "column_name", "col_num", "value", "label")
              .repartition(*SERIES))
    rightmost = (cells_.groupBy(*SERIES, "column_name")
                 .agg(F.max(F.struct("col_num", "value", "label", "_m")).alias("_c")))
    entity, channel = split_label(F.col("_c.label"))
    return rightmost.select(
        "workbook", "row_num", "kpi", month_from_index(F.col("_c._m")).alias("date"),
        entity.alias("entity"), channel.alias("channel"), F.col("_c.value").alias("score"),
        F.col("_c._m").alias("_m"))


def entity_groups(groups: DataFrame) -> DataFrame:
    """entity → its group; an entity listed twice takes the later listing."""
    return groups.groupBy("entity").agg(F.max_by("group_name", "list_pos").alias("entity_group"))


def group_conflicts(groups: DataFrame) -> DataFrame:
    """Entities listed under two or more distinct groups, and the winning group."""
    return (groups.groupBy("entity")
            .agg(F.array_sort(F.collect_set("group_name")).alias("groups"),
                 F.max_by("group_name", "list_pos").alias("winner"))
            .where(F.size("groups") >= 2))


def scorecard_entities(cells: DataFrame) -> DataFrame:
    """Distinct entities named by the score sheets' row labels."""
    entity, _ = split_label(F.col("label"))
    return labels(cells).select(entity.alias("entity")).distinct()


def with_baselines(long: DataFrame, lag_months: int | None = None) -> DataFrame:
    """Adds ``base_pp`` (previous calendar month), ``base_lp`` (prior December)
    and optionally ``lag_score`` (exactly ``lag_months`` back); null across gaps."""
    history = F.collect_list(F.struct(F.col("_m").alias("m"), F.col("score").alias("s"))) \
        .over(Window.partitionBy(*SERIES))
    out = long.withColumn("_h", history)

    def score_at(target: Column) -> Column:
        hit = F.filter(F.col("_h"), lambda x: x["m"] == target)
        return F.try_element_at(hit, F.lit(1))["s"]

    out = out.withColumn("base_pp", score_at(F.col("_m") - 1)) \
             .withColumn("base_lp", score_at(F.floor(F.col("_m") / 12).cast("int") * 12 - 1))
    if lag_months is not None:
        out = out.withColumn("lag_score", score_at(F.col("_m") - lag_months))
    return out.drop("_h")


def scorecard_long(cells: DataFrame, groups: DataFrame, missing_baseline: float | None = 0.0) -> DataFrame:
    """The long scorecard: date, group, entity, channel, kpi, score and deltas.

    ``missing_baseline`` stands in for an earlier score that does not exist; with
    None such a delta is null.
    """
    instead = F.lit(missing_baseline).cast("double")
    long = with_baselines(unpivot_scorecard(cells))
    tagged = long.join(entity_groups(groups), "entity", "left")
    return tagged.select(
        "workbook", "row_num", "kpi", "date", "entity_group", "entity", "channel", "score",
        (F.col("score") - F.coalesce("base_pp", instead)).alias("score_pp"),
        (F.col("score") - F.coalesce("base_lp", instead)).alias("score_lp"))


def series_uniqueness(long: DataFrame) -> DataFrame:
    """(entity, channel, kpi, date) series values found on more than one sheet row."""
    return (long.groupBy("entity", "channel", "kpi", "date")
            .agg(F.count("*").alias("copies"), F.count_distinct("workbook").alias("workbooks"),
                 (F.min("score") != F.max("score")).alias("differ"),
                 F.count_distinct(F.struct("workbook", "row_num")).alias("_rows"))
            .where(F.col("_rows") > 1).drop("_rows"))


def score_forecast(long: DataFrame) -> DataFrame:
    """Next month's score per series from a least-squares line over its history.

    Per (workbook, row, kpi): slope and intercept of score against month index
    (SQL's regr_slope / regr_intercept, computed as partial aggregates); the
    forecast is the line's value one month after the latest month. A series
    with one month (or a flat month index) forecasts its latest score.
    """
    m = F.col("_m").cast("double")
    s = F.col("score")
    stats = (long.where(F.col("_m").isNotNull())
             .groupBy("workbook", "row_num", "kpi", "entity", "channel")
             .agg(F.count("*").alias("months"), F.max("_m").alias("_last"),
                  F.max_by("score", "_m").alias("last_score"),
                  F.regr_slope(s, m).alias("slope"), F.regr_intercept(s, m).alias("intercept")))
    nxt = F.col("_last") + 1
    line = F.col("intercept") + F.col("slope") * nxt.cast("double")
    return stats.select(
        "workbook", "row_num", "entity", "channel", "kpi",
        month_from_index("_last").alias("last_date"), month_from_index(nxt).alias("forecast_date"),
        "months", "last_score",
        F.when(F.col("slope").isNull(), F.col("last_score")).otherwise(line).alias("forecast"))
