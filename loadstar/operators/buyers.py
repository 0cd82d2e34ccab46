"""How likely each customer is to order again within a week.

A customer's habit is the number of days on which they ordered, each day
counting half as much for every ``HALF_LIFE`` days that have passed since. The
past weeks show how often customers with a given habit ordered in the week that
followed, and that share is the prediction.

Orders are first reduced to one row per customer and day, and all weeks are
then measured in one aggregate. The table of shares has one row per step of
habit: a habit never exceeds the sum of all day weights, so it stays tiny.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadstar.functions.text import iso_day
from loadstar.operators.orders import partition_day

WEEK = 7
HALF_LIFE = 60
PAST_WEEKS = 8
STEPS_PER_DOUBLING = 4
PRIOR_WEIGHT = 5   # customers with the average share that are added to each step


def order_days(orders: DataFrame) -> DataFrame:
    """Distinct (user_id, day) of all order lines in dated partitions."""
    return (partition_day(orders).select("user_id", iso_day("p_date").alias("day"))
            .where("day IS NOT NULL").distinct())


def weekly_habits(days: DataFrame, week_start: dt.date, past_weeks: int = PAST_WEEKS) -> DataFrame:
    """(user_id, weeks_ago, habit, ordered) for the week from ``week_start`` and the weeks before it.

    ``habit`` counts only days before the week in question; customers who had
    not ordered by then have no row for it.
    """
    measures = []
    for weeks_ago in range(past_weeks + 1):
        age = F.date_diff(F.lit(week_start), "day") - WEEK * weeks_ago   # above 0 before that week
        measures.append(F.struct(
            F.lit(weeks_ago).alias("weeks_ago"),
            F.sum(F.when(age > 0, F.pow(F.lit(0.5), age / HALF_LIFE))).alias("habit"),
            F.max(age.between(1 - WEEK, 0)).alias("ordered")))
    return (days.where("user_id IS NOT NULL").groupBy("user_id").agg(F.array(*measures).alias("_weeks"))
            .select("user_id", F.inline("_weeks")).where("habit IS NOT NULL"))


def next_week_buyers(days: DataFrame) -> DataFrame:
    """Predict who orders in the latest week of ``days`` from the days before it: (user_id, probability, ordered).

    Without any earlier week to learn from, every probability is 0.5.
    """
    last = days.agg(F.max("day")).first()[0]
    week_start = (last or dt.date(1970, 1, 1)) - dt.timedelta(WEEK - 1)   # without orders any week will do
    step = F.floor(STEPS_PER_DOUBLING * F.log2(1 + F.col("habit"))).alias("_step")
    habits = weekly_habits(days, week_start).select("user_id", "weeks_ago", "ordered", step)
    past = (habits.where("weeks_ago > 0").groupBy("_step")
            .agg(F.count("*").alias("_n"), F.count_if("ordered").alias("_k")))
    overall = past.agg(F.try_divide(F.sum("_k"), F.sum("_n"))).first()[0]
    overall = 0.5 if overall is None else overall
    share = (F.col("_k") + PRIOR_WEIGHT * F.lit(overall)) / (F.col("_n") + PRIOR_WEIGHT)
    return (habits.where("weeks_ago = 0").join(past.select("_step", share.alias("_share")), "_step", "left")
            .select("user_id", F.coalesce("_share", F.lit(overall)).alias("probability"), "ordered"))
