"""A seasonal model for forecasting hourly message volume."""

from dataclasses import dataclass
from datetime import datetime

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, get, greatest, lit, pmod

from rosterflow.functions.dates import HOUR, as_utc, time_bucket

HOURS_PER_WEEK = 7 * 24

_HALF_LIFE_DAYS = 28


def hourly_counts(messages: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the message ``count`` for each non-empty ``hour``, where hour 0 contains ``cutoff``."""
    return messages.groupBy(
        (time_bucket("msg_ts", HOUR) - to_epoch_hour(cutoff)).alias("hour")
    ).count()


def to_epoch_hour(timestamp: datetime) -> int:
    return int(as_utc(timestamp).timestamp() // HOUR)


@dataclass(frozen=True)
class TrafficModel:
    """Hourly message volume = (weekday level + growth * day) * hour-of-day share.

    The small parameter count avoids overfitting to isolated bursts. Days are weighted by recency and
    by volume, so an outlier timestamp far in the past does not skew the fit.
    """

    weekday_levels: list[float]
    growth_per_day: float
    hour_shares: list[float]

    @classmethod
    def fit(cls, counts: DataFrame) -> "TrafficModel":
        """Fit by weighted least squares on the hours before hour 0, using sums aggregated by hour of week."""
        history = (
            counts.filter("hour < 0")
            .withColumn("day", floor(col("hour") / 24))
            .withColumn("total", F.sum("count").over(Window.partitionBy("day")))
            .withColumn("weight", expr(f"count * pow(2, day / {_HALF_LIFE_DAYS})"))
        )
        terms = ("1", "day", "total", "day * day", "day * total", "total * total")
        stats = history.groupBy(pmod("hour", lit(HOURS_PER_WEEK))).agg(
            *(expr(f"sum(weight * {t})") for t in terms)
        )
        sums = np.zeros((7, 24, len(terms)))
        for hour, *values in stats.collect():
            sums[divmod(hour, 24)] = values

        weight, day, total, day_squared, day_total, total_squared = sums.sum(axis=1).T
        mean_day, mean_total = (
            np.divide(s, weight, out=np.zeros(7), where=weight > 0)
            for s in (day, total)
        )
        day_variance = (day_squared - day * mean_day).sum()
        total_variance = (total_squared - total * mean_total).sum()
        covariance = (day_total - day * mean_total).sum()
        # The trend is estimated within each weekday, so it needs more than one week of history. The
        # slope is shrunk by R-squared, the fraction of within-weekday variance it explains.
        growth = 0.0
        if day_variance > weight.sum() and total_variance > 0:
            r_squared = min(1.0, covariance**2 / (day_variance * total_variance))
            growth = r_squared * covariance / day_variance
        shares = sums[:, :, 0].sum(axis=0) / (weight.sum() or 1.0)
        return cls(
            (mean_total - growth * mean_day).tolist(), float(growth), shares.tolist()
        )

    def forecast(self, hour: Column) -> Column:
        day = floor(hour / 24)
        level = (
            get(lit(self.weekday_levels), pmod(day, lit(7)).cast("int"))
            + day * self.growth_per_day
        )
        return greatest(level, lit(0.0)) * get(
            lit(self.hour_shares), pmod(hour, lit(24)).cast("int")
        )
