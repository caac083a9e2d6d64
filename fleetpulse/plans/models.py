"""Models over counter series: hourly forecasts, joint anomaly scores, level shifts and workload clusters.

All of them start from the hourly rollup (one row per series and hour), so the
model work grows with series x hours, not with raw readings.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpulse.functions import time as t
from fleetpulse.plans.alerts import observed_values
from fleetpulse.plans.counters import BATCH_REQUESTS, CPU, hourly_rollup, rates, store_readings
from fleetpulse.sources.tables import Store

SERIES = ["server_id", "counter_id", "instance"]


# ---------------------------------------------------------------- forecast

def hourly_forecast(readings: DataFrame) -> DataFrame:
    """Forecast every series for each UTC hour of the day after the last reading of the whole input.

    The forecast of hour-of-day ``h`` is the mean of the series' hourly means at
    ``h``, shifted by the series' daily trend (least-squares slope of its daily
    means) times the days ahead.  An hour at which the series was never read takes
    the mean of all its hours.  The band is two standard deviations of those means.
    The end of the period is a scalar subquery, so no table is joined to a one-row table.
    """
    hourly = hourly_rollup(readings).select(*SERIES, "hour_start", "mean_value")
    end_day = readings.select(F.max(t.unix_day("collected_at"))).scalar()
    days = hourly.withColumn("_d", t.unix_day("hour_start"))
    prof = days.groupBy(*SERIES, t.utc_hour_of_day("hour_start").alias("hour")).agg(
        F.avg("mean_value").alias("_m"), F.stddev_samp("mean_value").alias("_sd"), F.count(F.lit(1)).alias("n"),
        F.avg("_d").alias("_dbar"))
    daily = days.groupBy(*SERIES, "_d").agg(F.avg("mean_value").alias("_dm"))
    trend = daily.groupBy(*SERIES).agg(F.coalesce(F.regr_slope("_dm", "_d"), F.lit(0.0)).alias("_slope"))
    whole = days.groupBy(*SERIES).agg(F.avg("mean_value").alias("_all"), F.stddev_samp("mean_value").alias("_all_sd"),
                                      F.avg("_d").alias("_all_dbar"))
    hours = whole.join(trend, SERIES).withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
    j = hours.join(prof.withColumn("hour", F.col("hour").cast("int")), [*SERIES, "hour"], "left").withColumn("n", F.coalesce("n", F.lit(0)))
    target = end_day + 1
    ahead = F.lit(target).cast("double") - F.coalesce("_dbar", "_all_dbar")
    fc = F.coalesce("_m", "_all") + F.col("_slope") * ahead
    band = 2 * F.coalesce(F.when(F.col("_m").isNull(), F.col("_all_sd")).otherwise(F.col("_sd")), F.lit(0.0))
    at = F.timestamp_micros((F.lit(target).cast("long") * t.MICROS_PER_DAY) + F.col("hour").cast("long") * t.MICROS_PER_HOUR)
    return j.select(*SERIES, at.alias("forecast_at"), fc.alias("forecast"), (fc - band).alias("lower"),
                    (fc + band).alias("upper"), "n")


def counter_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return hourly_forecast(store_readings(Store(spark, folder)))


# ---------------------------------------------------------------- joint anomaly score

#: Added to each counter's variance, so that counters that always move together can be told apart.
RIDGE = 0.01


def _unusual(hours: pd.DataFrame) -> pd.DataFrame:
    """Score one server's hours by their distance from its usual combinations of values."""
    table = hours.pivot(index="hour_start", columns="counter_id", values="v")
    table = table.loc[:, table.std() > 0]
    z = ((table - table.mean()) / table.std()).to_numpy()
    seen = ~np.isnan(z)
    filled = np.where(seen, z, 0.0)
    together = filled.T @ filled / max(1, len(z) - 1)
    together += np.diag(1 - np.diag(together) + RIDGE)
    score, top, deviation = np.zeros(len(z)), np.zeros(len(z), int), np.zeros(len(z))
    for pattern in np.unique(seen, axis=0):
        own = (seen == pattern).all(1)
        if pattern.any():
            inverse = np.linalg.inv(together[np.ix_(pattern, pattern)])
            pull = z[np.ix_(own, pattern)] @ inverse
            apart = np.abs(pull) / np.sqrt(np.diag(inverse))
            score[own] = np.sqrt((pull * z[np.ix_(own, pattern)]).sum(1) / pattern.sum())
            top[own], deviation[own] = table.columns[pattern].to_numpy()[apart.argmax(1)], apart.max(1)
    out = pd.DataFrame({"server_id": hours["server_id"].iloc[0], "hour_start": table.index, "score": score,
                        "features": seen.sum(1), "top_counter_id": top, "top_deviation": deviation})
    return out[out["features"] > 0]


def anomaly_scores(observed: DataFrame) -> DataFrame:
    """Score each server-hour by how unusual its counters are together, against that server's other hours.

    Features are the hourly means of every counter that varies (rates for cumulative ones,
    instances averaged).  The score is the Mahalanobis distance over the features read in that
    hour, per feature: an hour in which two counters break their usual relation stands out even
    if each alone is within its range.  ``top_counter_id`` deviates most from what the others let
    expect, by ``top_deviation`` standard deviations.

    Readings are aggregated before a server's hours meet in one task: some 9,000 rows a year and counter.
    """
    h = observed.groupBy("server_id", t.hour_start("collected_at").alias("hour_start"), "counter_id").agg(F.avg("observed").alias("v"))
    return h.groupBy("server_id").applyInPandas(
        _unusual, "server_id long, hour_start timestamp, score double, features int, top_counter_id int, top_deviation double")


def multivariate_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    names = s.perf_counters.select(F.col("counter_id").alias("top_counter_id"), F.col("counter_name").alias("top_counter"))
    return anomaly_scores(observed_values(store_readings(s))).join(names, "top_counter_id", "left")


# ---------------------------------------------------------------- change points

def change_points(readings: DataFrame, span_hours: int = 12, min_score: float = 4.0) -> DataFrame:
    """Hours at which a series' level shifts: the mean of the next ``span`` hourly means differs from the
    previous ``span`` by more than ``min_score`` pooled standard errors, at the locally strongest hour.
    A shift between two perfectly level stretches is the strongest there is (score infinity).

    Windows run per series over hourly means (a few hundred rows per series per
    week), so no raw reading is sorted.
    """
    hourly = hourly_rollup(readings).select(*SERIES, "hour_start", "mean_value")
    w = Window.partitionBy(*SERIES).orderBy("hour_start")
    before = w.rowsBetween(-span_hours, -1)
    after = w.rowsBetween(0, span_hours - 1)
    v = F.col("mean_value")
    s = hourly.select(
        "*", F.avg(v).over(before).alias("level_before"), F.avg(v).over(after).alias("level_after"),
        F.var_samp(v).over(before).alias("_vb"), F.var_samp(v).over(after).alias("_va"),
        F.count(v).over(before).alias("_nb"), F.count(v).over(after).alias("_na"))
    se = F.sqrt(F.col("_vb") / F.col("_nb") + F.col("_va") / F.col("_na"))
    shift = F.col("level_after") - F.col("level_before")
    scored = s.filter((F.col("_nb") == span_hours) & (F.col("_na") == span_hours)).withColumn(
        "score", F.when(se > 0, F.abs(shift) / se).when(shift != 0, F.lit(float("inf")))).withColumn("shift", shift)
    local = Window.partitionBy(*SERIES).orderBy("hour_start").rowsBetween(-span_hours, span_hours)
    peaks = scored.withColumn("_best", F.max("score").over(local)).filter(
        (F.col("score") >= min_score) & (F.col("score") == F.col("_best")))
    return peaks.select(*SERIES, F.col("hour_start").alias("change_at"), "level_before", "level_after", "shift", "score")


def series_change_points(spark: SparkSession, folder: str) -> DataFrame:
    return change_points(store_readings(Store(spark, folder), kinds=["gauge"]))


# ---------------------------------------------------------------- workload clusters

def workload_clusters(readings: DataFrame, k: int = 3, seed: int = 7) -> DataFrame:
    """Cluster servers by their daily CPU busy and batch request profile with k-means on standardised features.

    Features per server: mean and 95th percentile of daily mean CPU, and mean and
    95th percentile of daily mean batch request rate.  Fewer servers than ``k``
    get one cluster each.
    """
    cpu = readings.filter(F.col("counter_id") == CPU).groupBy("server_id", t.utc_date("collected_at").alias("day")).agg(
        F.avg("value").alias("cpu"))
    rate = rates(readings.filter(F.col("counter_id") == BATCH_REQUESTS)).filter(F.col("rate").isNotNull()).groupBy(
        "server_id", t.utc_date("collected_at").alias("day")).agg(F.avg("rate").alias("batch"))
    daily = cpu.join(rate, ["server_id", "day"], "full")
    feats = daily.groupBy("server_id").agg(
        F.coalesce(F.avg("cpu"), F.lit(0.0)).alias("cpu_mean"),
        F.coalesce(F.percentile("cpu", 0.95), F.lit(0.0)).alias("cpu_p95"),
        F.coalesce(F.avg("batch"), F.lit(0.0)).alias("batch_mean"),
        F.coalesce(F.percentile("batch", 0.95), F.lit(0.0)).alias("batch_p95"))
    cols = ["cpu_mean", "cpu_p95", "batch_mean", "batch_p95"]
    n = feats.count()
    if n == 0:
        return feats.withColumn("cluster", F.lit(None).cast("int")).select("server_id", "cluster", *cols)
    vec = VectorAssembler(inputCols=cols, outputCol="_raw").transform(feats)
    scaled = StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True).fit(vec).transform(vec)
    model = KMeans(k=max(1, min(k, n)), seed=seed, featuresCol="_x", predictionCol="cluster").fit(scaled)
    return model.transform(scaled).select("server_id", F.col("cluster").cast("int").alias("cluster"), *cols)


def server_workload_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return workload_clusters(store_readings(Store(spark, folder), counter_ids=[CPU, BATCH_REQUESTS]))
