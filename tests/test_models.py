"""Predictive jobs judged on held-out days, and train profiles checked against brute force."""

import datetime as dt
import math
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from punctus.plans import models
from punctus.plans.context import PunctualityRun


def test_forecast_is_calibrated_and_no_worse_than_the_base_rate(spark, sf_small):
    run = PunctualityRun(spark, sf_small)
    cutoff = run.as_of - dt.timedelta(days=14)
    got = models.leg_problem_forecast(spark, sf_small, run.as_of, horizon_days=14).collect()
    legs = run.legs()
    held = legs.where(F.col("day") >= F.lit(cutoff))
    assert sum(r.legs for r in got) == held.count()
    assert all(r.day >= cutoff and 0.0 < r.forecast_share < 1.0 for r in got)
    train = legs.where(F.col("day") < F.lit(cutoff)).agg(F.avg(F.col("problem").cast("double"))).first()[0]

    def log_loss(p_of):
        total = sum(r.legs for r in got)
        loss = sum(-(r.problems * math.log(p_of(r)) + (r.legs - r.problems) * math.log(1 - p_of(r))) for r in got)
        return loss / total

    model_loss, base_loss = log_loss(lambda r: r.forecast_share), log_loss(lambda r: train)
    assert model_loss <= base_loss
    mean_forecast = sum(r.forecast_share * r.legs for r in got) / sum(r.legs for r in got)
    observed = sum(r.problems for r in got) / sum(r.legs for r in got)
    assert abs(mean_forecast - observed) < 0.05


def test_forecast_learns_which_groups_have_problems(spark):
    start = dt.date(2026, 1, 1)
    days = spark.createDataFrame(
        [(o, "Z", h, start + dt.timedelta(days=d), 20, 10 if o == "A" else 1)
         for o in "ABCD" for h in (8, 17) for d in range(40)],
        "origin string, destination string, hour int, day date, legs long, problems long")
    got = models.forecast_problems(days, start + dt.timedelta(days=30)).collect()
    assert len(got) == 80
    assert all(abs(r.forecast_share - r.observed_share) < 0.1 for r in got)


def test_delay_model_beats_the_training_mean_on_held_out_legs(spark, sf_small):
    run = PunctualityRun(spark, sf_small)
    cutoff = run.as_of - dt.timedelta(days=14)
    got = models.destination_delay_model(spark, sf_small, run.as_of, horizon_days=14).collect()
    legs = run.legs()
    held = legs.where((F.col("day") >= F.lit(cutoff)) & ~F.col("cancelled"))
    assert len(got) == held.count() > 0
    mean = legs.where((F.col("day") < F.lit(cutoff)) & ~F.col("cancelled")).agg(F.avg("delay")).first()[0]
    model_mae = sum(abs(r.delay - r.predicted_delay) for r in got) / len(got)
    mean_mae = sum(abs(r.delay - mean) for r in got) / len(got)
    assert model_mae < mean_mae


def test_train_profiles_match_brute_force_features_and_nearest_centres(spark, odd_dir):
    run = PunctualityRun(spark, odd_dir)
    stops = run.long_distance().where(F.col("train_number").isNotNull()).select(
        "train_type", "train_number", "station_name", "arrival_delay_min", "is_problem",
        F.coalesce("arrival_planned_time", "departure_planned_time").alias("t")).collect()
    per_train = defaultdict(list)
    for r in stops:
        per_train[(r.train_type, r.train_number)].append(r)
    got = {(r.train_type, r.train_number): r for r in models.train_delay_profiles(spark, odd_dir).collect()}
    kept = {k: v for k, v in per_train.items() if len(v) >= 20}
    assert set(got) == set(kept) and got
    vectors = []
    for key, rows in kept.items():
        g = got[key]
        mean = sum(r.arrival_delay_min for r in rows) / len(rows)
        assert g.samples == len(rows) and math.isclose(g.avg_delay, mean)
        assert math.isclose(g.pct, sum(r.is_problem for r in rows) / len(rows) * 100.0)
        for band in range(models.BANDS):
            in_band = [r.arrival_delay_min for r in rows if r.t is not None and r.t.hour // 4 == band]
            want = sum(in_band) / len(in_band) if in_band else mean
            assert math.isclose(g.band_delays[band], want, abs_tol=1e-9)
        by_station = defaultdict(list)
        for r in rows:
            by_station[r.station_name].append(r.arrival_delay_min)
        assert math.isclose(g.station_spread, float(np.std([sum(v) / len(v) for v in by_station.values()])),
                            abs_tol=1e-9)
        vectors.append((key, list(g.band_delays) + [g.pct, g.station_spread]))
    # Every train sits in the cluster whose standardised centre is nearest.
    x = np.array([v for _, v in vectors])
    z = (x - x.mean(axis=0)) / np.where(x.std(axis=0, ddof=1) > 0, x.std(axis=0, ddof=1), 1.0)
    labels = np.array([got[k].cluster for k, _ in vectors])
    centres = {c: z[labels == c].mean(axis=0) for c in set(labels)}
    for row, label in zip(z, labels):
        nearest = min(centres, key=lambda c: float(np.sum((row - centres[c]) ** 2)))
        assert np.isclose(np.sum((row - centres[label]) ** 2), np.sum((row - centres[nearest]) ** 2))
