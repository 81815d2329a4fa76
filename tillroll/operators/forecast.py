"""Daily revenue of each site for the coming weeks, from its weekdays so far.

A canteen's sales follow the week. A day's forecast is the mean of the site's same weekdays,
days without sales included, where a week counts half as much as one ``HALF_LIFE`` weeks
later; so the level follows the season. A weekday without history takes the site's mean.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.aggs import exact_sum
from tillroll.functions.text import strip_ws
from tillroll.sources.scratch import materialize

HALF_LIFE = 8


def daily_revenue(clean: DataFrame) -> DataFrame:
    """Revenue per site and day with a line; lines without a time are left out."""
    return clean.where(F.col("ts").isNotNull()).groupBy(strip_ws(F.col("cost_center")).alias("site"), F.to_date("ts").alias("day")).agg(
        F.coalesce(exact_sum(F.col("gross_revenue")), F.lit(0.0)).alias("revenue"))


def _days(first: Column, last: Column) -> Column:
    return F.explode(F.when(first <= last, F.sequence(first, last)))


def weekday_means(calendar: DataFrame, last: Column) -> DataFrame:
    """Per site, the weighted mean of each weekday (``typical``) and of all days (``overall``) up to ``last``."""
    weight = F.pow(F.lit(0.5), F.floor(F.datediff(last, F.col("day")) / 7) / HALF_LIFE)
    sums = (calendar.where(F.col("day") <= last).groupBy("site", F.weekday("day").alias("weekday"))
            .agg(exact_sum(weight * F.col("revenue")).alias("amount"), exact_sum(weight).alias("weight")))
    overall = sums.groupBy("site").agg((exact_sum(F.col("amount")) / exact_sum(F.col("weight"))).alias("overall"))
    return sums.join(overall, "site").select("site", "weekday", (F.col("amount") / F.col("weight")).alias("typical"), "overall")


def forecast_revenue(daily: DataFrame, days: int = 28) -> DataFrame:
    """Forecasts for the last ``days`` days, made from the days before them, and for as many
    days to come, made from all; with the actual revenue where it is known."""
    daily = materialize(daily, "daily")
    last = daily.agg(F.max("day")).scalar()
    sites = daily.groupBy("site").agg(F.min("day").alias("first"))
    calendar = materialize(sites.select("site", _days(F.col("first"), last).alias("day")).join(daily, ["site", "day"], "left")
                           .select("site", "day", F.coalesce("revenue", F.lit(0.0)).alias("revenue")), "calendar")

    def ahead(end: Column) -> DataFrame:
        wanted = sites.select("site", _days(F.date_add(end, 1), F.date_add(end, days)).alias("day")).withColumn("weekday", F.weekday("day"))
        means = weekday_means(calendar, end)
        overall = means.groupBy("site").agg(F.max("overall").alias("overall"))
        return (wanted.join(means.drop("overall"), ["site", "weekday"], "left").join(overall, "site", "left")
                .select("site", "day", F.coalesce("typical", "overall", F.lit(0.0)).alias("forecast")))

    tested = ahead(F.date_sub(last, days)).join(daily, ["site", "day"], "left").select(
        "site", "day", F.coalesce("revenue", F.lit(0.0)).alias("actual"), "forecast")
    return tested.unionByName(ahead(last).select("site", "day", F.lit(None).cast("double").alias("actual"), "forecast"))
