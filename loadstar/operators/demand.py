"""Daily demand forecasts from order lines.

Demand repeats by weekday, so a day is forecast as the median of the same
weekday over the past weeks. A median follows a lasting change within a few
weeks, while a single sale day, which sells several times the usual quantity,
leaves it alone.

Order lines are summed to days first. A warehouse's history is then one short
list of fixed length, so every further step works within a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadstar.functions.numbers import parse_number
from loadstar.operators.orders import partition_day

WEEK = 7
PAST_WEEKS = 5


def daily_quantities(orders: DataFrame) -> DataFrame:
    """(warehouse_id, day, quantity) over all lines in dated partitions; unreadable quantities add nothing."""
    day = F.when(F.col("p_date").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date("p_date", "yyyy-MM-dd"))
    return (partition_day(orders).select("warehouse_id", day.alias("day"), parse_number("quantity").alias("_q"))
            .where(F.col("day").isNotNull())
            .groupBy("warehouse_id", "day").agg(F.coalesce(F.sum("_q"), F.lit(0.0)).alias("quantity")))


def forecast_week(daily: DataFrame, past_weeks: int = PAST_WEEKS) -> DataFrame:
    """Forecast the latest week of ``daily`` from the days before it: (warehouse_id, day, forecast, actual).

    Covers every warehouse that sold anything before that week. Days without
    sales count as 0, but not those before a warehouse's first day.
    """
    last = daily.agg(F.max("day")).first()[0]
    age = F.date_diff(F.lit(last), "day") - WEEK   # 0 on the last day before the test week, negative within it
    recent = F.when(F.col("_age") < past_weeks * WEEK, F.struct("_age", "quantity"))
    houses = (daily.where(F.col("warehouse_id").isNotNull()).withColumn("_age", age).groupBy("warehouse_id")
              .agg(F.max("_age").alias("_oldest"), F.map_from_entries(F.collect_list(recent)).alias("_sold"))
              .where("_oldest >= 0"))
    weekday = F.col("_weekday")   # counted back from the last day
    weeks = F.greatest(F.least(F.floor((F.col("_oldest") - weekday) / WEEK) + 1, F.lit(past_weeks)), F.lit(1))
    past = F.array_sort(F.transform(F.sequence(F.lit(0), (weeks - 1).cast("int")),
                                    lambda w: F.coalesce(F.try_element_at("_sold", w * WEEK + weekday), F.lit(0.0))))
    middle = (F.get("_past", F.expr("(size(_past) - 1) div 2")) + F.get("_past", F.expr("size(_past) div 2"))) / 2
    return (houses.select("*", F.explode(F.sequence(F.lit(0), F.lit(WEEK - 1))).alias("_weekday"))
            .withColumn("_past", past)
            .select("warehouse_id", F.date_sub(F.lit(last), weekday).alias("day"), middle.alias("forecast"),
                    F.coalesce(F.try_element_at("_sold", weekday - WEEK), F.lit(0.0)).alias("actual")))
