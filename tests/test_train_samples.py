"""Trains kept by a run, from counts that several runs share."""

from punctus.operators import trains


def test_shared_counts_keep_the_same_trains(spark):
    # Made-up stop rows: (train number, month, rows).
    counts = [("1", "2026-01", 3), ("1", "2026-02", 2), ("2", "2026-01", 4), ("2", "2026-03", 9), (None, "2026-01", 9)]
    stops = spark.createDataFrame([("IC", number, month, 0, False) for number, month, n in counts for _ in range(n)],
                                  "train_type string, train_number string, month string, arrival_delay_min long, is_problem boolean")
    samples = trains.month_samples(stops)
    for months in (["2026-01"], ["2026-02", "2026-01"], ["2026-03", "2026-01"], ["2025-12"]):
        want = trains.train_stats(stops.where(stops.month.isin(months)), 5).select("train_number", "samples").collect()
        got = trains.kept_trains(samples, months, 5).select("train_number", "samples").collect()
        assert sorted(got) == sorted(want)
