"""What active users do next: whether they come back, and whether they buy.

Activity is first reduced to one row per user and day. A user then has at most
as many rows as there are days, however busy they are, and no step joins days
with days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadstar.functions.text import calendar_day

RETURN_DAYS = 7


def active_days(activity: DataFrame) -> DataFrame:
    """Distinct (user_id, day) of the activity table; rows without a readable day take no part."""
    return (activity.select("user_id", calendar_day("p_date").alias("day"))
            .where(F.col("day").isNotNull()).distinct())


def retention(activity: DataFrame, within: int = RETURN_DAYS) -> DataFrame:
    """Per day: active users, and those active again on one of the ``within`` following calendar days."""
    following = F.lead("day").over(Window.partitionBy("user_id").orderBy("day"))
    returns = F.col("user_id").isNotNull() & (F.date_diff("_next", "day") <= within)
    return (active_days(activity).withColumn("_next", following)
            .groupBy("day").agg(F.count("user_id").alias("users"), F.count_if(returns).alias("returned")))


def conversion(activity: DataFrame, orders: DataFrame) -> DataFrame:
    """Per day: active users, those of them who paid for an order that day, and their share."""
    paid = (orders.select("user_id", calendar_day(F.substring("pay_date", 1, 10)).alias("day"))
            .where(F.col("user_id").isNotNull() & F.col("day").isNotNull())
            .distinct().withColumn("_paid", F.lit(True)))
    return (active_days(activity).join(paid, ["user_id", "day"], "left")
            .groupBy("day").agg(F.count("user_id").alias("users"), F.count("_paid").alias("buyers"))
            .withColumn("conversion", F.try_divide("buyers", "users")))
