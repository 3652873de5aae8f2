"""Take the usual seasonal pattern out of monthly series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

ADJUSTED_SUFFIX = "_sa"


def seasonal_adjustment(fact: DataFrame) -> DataFrame:
    """Monthly values with trend, seasonal factor and adjusted value, beside the published adjusted series.

    The trend is a centred mean over a year. Around it, a calendar month's usual effect
    is the median over all years: a ratio if the trend is always positive, else a
    difference. A series that lacks effects for some calendar month gets no factors.
    Keys that end in ``_sa`` name the published adjusted series.
    """
    monthly = fact.where((F.dayofmonth("date_id") == 1) & F.col("value").isNotNull()).select("series_key", "date_id", "value")
    is_adjusted = F.col("series_key").endswith(ADJUSTED_SUFFIX)
    month = (12 * F.year("date_id") + F.month("date_id")).cast("int")
    series = Window.partitionBy("series_key")
    inner, outer = (series.orderBy("month").rangeBetween(-reach, reach) for reach in (5, 6))
    year_sum = (F.sum("value").over(inner) + F.sum("value").over(outer)).cast("double")
    trended = monthly.where(~is_adjusted).withColumn("month", month).select("*", F.when(F.count("value").over(outer) == 13, year_sum / 24).alias("trend"))
    scaled = trended.withColumn("is_ratio", F.coalesce(F.min("trend").over(series) > 0, F.lit(False)))
    value = F.col("value").cast("double")
    effect = F.when(F.col("is_ratio"), F.try_divide(value, F.col("trend"))).otherwise(value - F.col("trend"))
    usual = scaled.where("trend is not null").groupBy("series_key", "is_ratio", F.month("date_id").alias("calendar_month")).agg(F.median(effect).alias("effect"))
    level = F.avg("effect").over(series)
    factor = F.when(F.col("is_ratio"), F.try_divide(F.col("effect"), level)).otherwise(F.col("effect") - level)
    factors = usual.select("series_key", "calendar_month", F.when(F.count("effect").over(series) == 12, factor).alias("factor"))
    joined = scaled.withColumn("calendar_month", F.month("date_id")).join(factors, ["series_key", "calendar_month"], "left")
    published = monthly.where(is_adjusted).select(F.expr(f"left(series_key, length(series_key) - {len(ADJUSTED_SUFFIX)})").alias("series_key"), "date_id", F.col("value").alias("published_adjusted"))
    adjusted = F.when(F.col("is_ratio"), F.try_divide(value, F.col("factor"))).otherwise(value - F.col("factor"))
    return joined.withColumn("adjusted", adjusted).join(published, ["series_key", "date_id"], "left").select("series_key", "date_id", "value", "trend", "factor", "adjusted", "published_adjusted")
