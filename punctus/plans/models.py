"""Predictive jobs: leg problem forecast, destination delay model, train delay profiles.

All three train Spark ML estimators, so fitting is a distributed
aggregation over the executors rather than a driver-side fit:

* the forecast fits a logistic regression on (route group, weekday) cells
  weighted by their problem and non-problem leg counts, which gives the
  same likelihood as one row per leg while the training set stays bounded
  by the number of cells, however many legs there are;
* the delay model fits a linear regression with the normal-equation
  solver, one pass that sums a small Gram matrix over all training legs;
* the train profiles standardise per-train features and cluster them with
  k-means, whose iterations are distributed aggregations too.

Model quality is judged on held-out data: the forecast and the delay
model train on legs before a cut-off day and predict the days after it.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctus.config import RunConfig
from punctus.operators.routes import GROUP
from punctus.plans.context import PunctualityRun
from punctus.plans.runs import materialize

CATEGORICAL = ("origin", "destination", "hour", "weekday")


def _encoders(columns: tuple[str, ...] = CATEGORICAL) -> list:
    """Index and one-hot encode ``columns``; values unseen in training get their own slot."""
    indexed = [f"{c}_idx" for c in columns]
    return [StringIndexer(inputCols=list(columns), outputCols=indexed, handleInvalid="keep",
                          stringOrderType="alphabetAsc"),
            OneHotEncoder(inputCols=indexed, outputCols=[f"{c}_vec" for c in columns], handleInvalid="keep")]


# -- leg problem forecast ------------------------------------------------------

FORECAST_SCHEMA = ("origin string, destination string, hour int, day date, legs bigint, problems bigint, "
                   "observed_share double, forecast_share double")


def leg_problem_forecast(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None,
                         horizon_days: int = 14, prior_legs: float = 20.0,
                         config: RunConfig = RunConfig()) -> DataFrame:
    """Chance that a leg of a route group on a day is cancelled or 20+ minutes late.

    Trained on legs before ``as_of - horizon_days``; forecasts every route
    group and day from the cut-off on that had legs, next to the observed
    share, so the forecast can be checked.
    """
    run = PunctualityRun(spark, tables_dir, as_of, config)
    days = materialize(spark, run.legs().groupBy(*GROUP, "day").agg(
        F.count(F.lit(1)).alias("legs"), F.count_if("problem").alias("problems")))
    return forecast_problems(days, run.as_of - dt.timedelta(days=horizon_days), prior_legs)


def forecast_problems(days: DataFrame, cutoff: dt.date, prior_legs: float = 20.0) -> DataFrame:
    """Problem shares of route groups from ``cutoff`` on, learnt from the days before it.

    ``days`` holds the legs and problems of every group and day.  Features
    are origin, destination, hour, weekday, and the group's own share,
    shrunk toward the overall one by ``prior_legs`` pseudo-legs.  That share
    is taken from the earlier half of the training days and the model fitted
    on the later half, so it learns how well the share foretells new days.
    The lasso penalty is the level that chance alone reaches with so many
    legs and features; without real differences the overall share remains.
    """
    spark = days.sparkSession
    days = days.withColumn("weekday", F.dayofweek("day"))
    train = days.where(F.col("day") < F.lit(cutoff))
    totals = train.agg(F.sum("legs").alias("n"), F.sum("problems").alias("p"), F.min("day").alias("first")).first()
    if not totals.n:
        return spark.createDataFrame([], FORECAST_SCHEMA)
    middle = totals.first + (cutoff - totals.first) // 2
    base = min(max(totals.p / totals.n, 0.5 / (totals.n + prior_legs)), 1 - 0.5 / (totals.n + prior_legs))

    def with_share(df: DataFrame, before: dt.date) -> DataFrame:
        earlier = train.where(F.col("day") < F.lit(before)).groupBy(*GROUP).agg(
            ((F.sum("problems") + F.lit(prior_legs * base)) / (F.sum("legs") + F.lit(prior_legs))).alias("share"))
        share = F.coalesce("share", F.lit(base))
        return (df.join(earlier, list(GROUP), "left").withColumn("group_logit", F.log(share / (1 - share)))
                  .withColumn("hour", F.col("hour").cast("string"))
                  .withColumn("weekday", F.col("weekday").cast("string")))

    # Each cell becomes one positive and one negative row, weighted by leg counts.
    cells = (train.where(F.col("day") >= F.lit(middle)).groupBy(*GROUP, "weekday")
             .agg(F.sum("legs").alias("legs"), F.sum("problems").alias("problems")))
    rows = materialize(spark, with_share(cells, middle).select("*", F.inline(F.array(
        F.struct(F.lit(1.0).alias("label"), F.col("problems").cast("double").alias("w")),
        F.struct(F.lit(0.0).alias("label"), (F.col("legs") - F.col("problems")).cast("double").alias("w")))))
        .where(F.col("w") > 0))
    size = rows.agg(F.sum("w").alias("n"), *[F.count_distinct(c).alias(c) for c in CATEGORICAL]).first()
    if not size.n:
        return spark.createDataFrame([], FORECAST_SCHEMA)
    features = 1 + sum(size[c] for c in CATEGORICAL)
    penalty = math.sqrt(2 * base * (1 - base) * math.log(features) / size.n)
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in CATEGORICAL] + ["group_logit"],
                                outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", weightCol="w", regParam=penalty,
                            elasticNetParam=1.0, maxIter=100)
    model = Pipeline(stages=_encoders() + [assembler, lr]).fit(rows)
    scored = model.transform(with_share(days.where(F.col("day") >= F.lit(cutoff)), cutoff))
    return scored.select("origin", "destination", F.col("hour").cast("int").alias("hour"),
                         "day", "legs", "problems", (F.col("problems") / F.col("legs")).alias("observed_share"),
                         vector_to_array("probability")[1].alias("forecast_share"))


# -- destination delay model -------------------------------------------------

def destination_delay_model(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None,
                            horizon_days: int = 14, config: RunConfig = RunConfig()) -> DataFrame:
    """Predicted arrival delay at the destination of every held-out, not cancelled leg.

    A linear model of the destination delay on the origin departure delay
    and one-hot origin, destination, hour and weekday, fitted on legs
    before ``as_of - horizon_days``.  Cancelled legs carry no measured
    delay and are left out of fitting and prediction.
    """
    run = PunctualityRun(spark, tables_dir, as_of, config)
    legs = materialize(spark, run.legs().where(~F.col("cancelled")).select(
        "ride_id", "day", "origin", "destination", F.col("hour").cast("string").alias("hour"),
        F.dayofweek("day").cast("string").alias("weekday"), F.col("origin_delay").cast("double").alias("origin_delay"),
        F.col("delay").cast("double").alias("label")))
    cutoff = F.lit(run.as_of - dt.timedelta(days=horizon_days))
    fit_rows = legs.where(F.col("day") < cutoff)
    out_schema = ("ride_id string, day date, origin string, destination string, hour int, weekday int, "
                  "origin_delay bigint, delay bigint, predicted_delay double")
    if fit_rows.isEmpty():
        return spark.createDataFrame([], out_schema)
    assembler = VectorAssembler(inputCols=["origin_delay"] + [f"{c}_vec" for c in CATEGORICAL],
                                outputCol="features")
    lr = LinearRegression(featuresCol="features", labelCol="label", solver="normal", regParam=0.001)
    model = Pipeline(stages=_encoders() + [assembler, lr]).fit(fit_rows)
    scored = model.transform(legs.where(F.col("day") >= cutoff))
    return scored.select("ride_id", "day", "origin", "destination", F.col("hour").cast("int").alias("hour"),
                         F.col("weekday").cast("int").alias("weekday"),
                         F.col("origin_delay").cast("long").alias("origin_delay"),
                         F.col("label").cast("long").alias("delay"), F.col("prediction").alias("predicted_delay"))


# -- train delay profiles ------------------------------------------------------

BANDS = 6  # four-hour bands of the planned time of day


def train_profile_features(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None,
                           config: RunConfig = RunConfig()) -> DataFrame:
    """Per kept train: mean arrival delay per four-hour band, problem share and station spread.

    A band without stops takes the train's overall mean delay, so only the
    shape of its day enters the profile.  The station spread is the
    standard deviation of the train's per-station mean delays: high when
    trouble concentrates at a few stations.
    """
    run = PunctualityRun(spark, tables_dir, as_of, config)
    train = ("train_type", "train_number")
    ld = (run.long_distance().where(F.col("train_number").isNotNull())
          .withColumn("band", F.floor(F.hour(F.coalesce("arrival_planned_time", "departure_planned_time")) / 4)
                                .cast("int")))
    totals = ld.groupBy(*train).agg(F.count(F.lit(1)).alias("samples"), F.count_if("is_problem").alias("problems"),
                                    F.avg("arrival_delay_min").alias("avg_delay"))
    bands = ld.groupBy(*train).pivot("band", list(range(BANDS))).agg(F.avg("arrival_delay_min"))
    spread = (ld.groupBy(*train, "station_name").agg(F.avg("arrival_delay_min").alias("m"))
                .groupBy(*train).agg(F.coalesce(F.stddev_pop("m"), F.lit(0.0)).alias("station_spread")))
    kept = totals.where(F.col("samples") >= F.lit(config.min_train_samples))
    joined = kept.join(bands, list(train), "left").join(spread, list(train), "left")
    band_delays = F.array(*[F.coalesce(F.col(str(b)), F.col("avg_delay")) for b in range(BANDS)])
    return joined.select(*train, "samples", (F.col("problems") / F.col("samples") * 100.0).alias("pct"),
                         "avg_delay", band_delays.alias("band_delays"), "station_spread")


def train_delay_profiles(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None,
                         clusters: int = 4, seed: int = 7, config: RunConfig = RunConfig()) -> DataFrame:
    """Kept trains with their delay profile and the cluster of similar profiles they fall in.

    Features (band delays, problem share, station spread) are standardised
    so each weighs alike, then clustered by k-means with a fixed seed.
    """
    features = materialize(spark, train_profile_features(spark, tables_dir, as_of, config))
    out_schema = ("train_type string, train_number string, samples bigint, pct double, avg_delay double, "
                  "band_delays array<double>, station_spread double, cluster int")
    if features.isEmpty():
        return spark.createDataFrame([], out_schema)
    cols = [F.col("band_delays")[b].alias(f"band{b}") for b in range(BANDS)]
    flat = features.select("*", *cols)
    assembler = VectorAssembler(inputCols=[f"band{b}" for b in range(BANDS)] + ["pct", "station_spread"],
                                outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    kmeans = KMeans(featuresCol="features", predictionCol="cluster", k=clusters, seed=seed)
    model = Pipeline(stages=[assembler, scaler, kmeans]).fit(flat)
    return (model.transform(flat)
                 .select("train_type", "train_number", "samples", "pct", "avg_delay", "band_delays",
                         "station_spread", F.col("cluster").cast("int").alias("cluster")))
