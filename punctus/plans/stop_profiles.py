"""Aggregate views over individual stop rows of all months.

Each job groups the (enriched) stop rows on a small key - category,
station, day, month, position - with built-in aggregates that Spark
combines map-side, so hot keys (a busy station, a daily train) are
reduced before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from punctus.config import NEEDED_COLUMNS, RunConfig
from punctus.functions.dates import month_of, planned_day
from punctus.functions.delays import round1
from punctus.operators.stops import keep_categories, with_delays
from punctus.plans.sql_fragments import ENRICHED, round1_sql
from punctus.sources.tables import apply_aliases, read_table

ALL_ROWS = "WITH" + ENRICHED


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stop_events")


def _ld(spark: SparkSession, tables_dir: str, config: RunConfig) -> DataFrame:
    return with_delays(keep_categories(_events(spark, tables_dir), config), config)


def _rounded_figures(stops: str = "stops"):
    return [round1(f"_problems / {stops} * 100.0D").alias("pct"),
            round1(f"_delay_sum / {stops}").alias("avg_delay")]


def category_stats(spark: SparkSession, tables_dir: str, config: RunConfig = RunConfig()) -> DataFrame:
    """Punctuality of every delivered category (null and misspelt ones included)."""
    rows = with_delays(_events(spark, tables_dir), config)
    agg = rows.groupBy("train_type").agg(
        F.count(F.lit(1)).alias("stops"), F.count_if("is_canceled").alias("cancelled_stops"),
        F.count_if("is_problem").alias("_problems"), F.sum("arrival_delay_min").alias("_delay_sum"))
    return agg.select("train_type", "stops", "cancelled_stops", *_rounded_figures())


CATEGORY_STATS_SQL = ALL_ROWS + f"""
SELECT train_type, count(*) AS stops, count(*) FILTER (WHERE is_canceled) AS cancelled_stops,
       {round1_sql('count(*) FILTER (WHERE is_problem) / count(*) * 100.0')} AS pct,
       {round1_sql('sum(arrival_delay_min) / count(*)')} AS avg_delay
FROM flagged GROUP BY train_type"""


def line_punctuality(spark: SparkSession, tables_dir: str, config: RunConfig = RunConfig()) -> DataFrame:
    """Punctuality of every regional line as labelled in the deliveries, all categories and months."""
    rows = with_delays(_events(spark, tables_dir).where(F.col("line_number").isNotNull()), config)
    agg = rows.groupBy("line_number").agg(
        F.count(F.lit(1)).alias("stops"), F.count_if("is_canceled").alias("cancelled_stops"),
        F.count_if("is_problem").alias("_problems"), F.sum("arrival_delay_min").alias("_delay_sum"))
    return agg.select("line_number", "stops", "cancelled_stops", *_rounded_figures())


LINE_PUNCTUALITY_SQL = ALL_ROWS + f"""
SELECT line_number, count(*) AS stops, count(*) FILTER (WHERE is_canceled) AS cancelled_stops,
       {round1_sql('count(*) FILTER (WHERE is_problem) / count(*) * 100.0')} AS pct,
       {round1_sql('sum(arrival_delay_min) / count(*)')} AS avg_delay
FROM flagged WHERE line_number IS NOT NULL GROUP BY line_number"""


def delivery_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether all rows that the source sent for a month have arrived.

    The source states a row count and the sum of the CRC-32 of all ids; a
    lost, doubled or exchanged row changes one of them, whatever the order.
    A month without a statement has null in ``complete``.
    """
    sent = read_table(spark, tables_dir, "file_manifests").groupBy("month").agg(
        F.sum("row_count").alias("sent_rows"), F.sum("id_checksum").alias("sent_checksum"),
        F.lit(0).cast("long").alias("arrived_rows"), F.lit(0).cast("long").alias("arrived_checksum"))
    arrived = _events(spark, tables_dir).groupBy("month").agg(
        F.lit(None).cast("long").alias("sent_rows"), F.lit(None).cast("long").alias("sent_checksum"),
        F.count(F.lit(1)).alias("arrived_rows"),
        F.coalesce(F.sum(F.crc32(F.col("id").cast("binary"))), F.lit(0)).alias("arrived_checksum"))
    figures = ("sent_rows", "arrived_rows", "sent_checksum", "arrived_checksum")
    both = sent.unionByName(arrived).groupBy("month").agg(*[F.sum(c).alias(c) for c in figures])
    return both.select("month", *figures, ((F.col("sent_rows") == F.col("arrived_rows"))
                                           & (F.col("sent_checksum") == F.col("arrived_checksum"))).alias("complete"))


def daily_cancellations(spark: SparkSession, tables_dir: str, config: RunConfig = RunConfig()) -> DataFrame:
    """Long-distance stops and cancelled stops per planned day and category."""
    rows = _ld(spark, tables_dir, config).withColumn("day", planned_day()).where(F.col("day").isNotNull())
    return rows.groupBy("day", "train_type").agg(
        F.count(F.lit(1)).alias("stops"), F.count_if("is_canceled").alias("cancelled_stops"))


DAILY_CANCELLATIONS_SQL = ALL_ROWS + """
SELECT CAST(COALESCE(arrival_planned_time, departure_planned_time) AS DATE) AS day, train_type,
       count(*) AS stops, count(*) FILTER (WHERE is_canceled) AS cancelled_stops
FROM ld_all WHERE COALESCE(arrival_planned_time, departure_planned_time) IS NOT NULL GROUP BY ALL"""


def delay_by_stop_position(spark: SparkSession, tables_dir: str, config: RunConfig = RunConfig()) -> DataFrame:
    """Mean arrival delay and problem share by category and position along the ride."""
    rows = _ld(spark, tables_dir, config).where(
        F.col("train_line_station_num").isNotNull() & F.col("arrival_planned_time").isNotNull())
    agg = rows.groupBy("train_type", F.col("train_line_station_num").alias("position")).agg(
        F.count(F.lit(1)).alias("stops"), F.sum("arrival_delay_min").alias("_d"), F.count_if("is_problem").alias("_p"))
    return agg.select("train_type", "position", "stops",
                      (F.col("_d") / F.col("stops")).alias("mean_arrival_delay"),
                      (F.col("_p") / F.col("stops") * F.lit(100.0)).alias("problem_pct"))


DELAY_BY_STOP_POSITION_SQL = ALL_ROWS + """
SELECT train_type, train_line_station_num AS position, count(*) AS stops,
       sum(arrival_delay_min) / count(*) AS mean_arrival_delay,
       count(*) FILTER (WHERE is_problem) / count(*) * 100.0 AS problem_pct
FROM ld_all WHERE train_line_station_num IS NOT NULL AND arrival_planned_time IS NOT NULL GROUP BY ALL"""


def delay_bucket(delay: F.Column) -> F.Column:
    """Histogram bucket of a rounded delay in minutes."""
    return (F.when(delay < 0, "early").when(delay <= 4, "0-4").when(delay <= 9, "5-9")
             .when(delay <= 19, "10-19").when(delay <= 59, "20-59").otherwise("60+"))


def delay_distribution(spark: SparkSession, tables_dir: str, config: RunConfig = RunConfig()) -> DataFrame:
    """Histogram of long-distance arrival delays per category."""
    rows = _ld(spark, tables_dir, config).withColumn("bucket", delay_bucket(F.col("arrival_delay_min")))
    return rows.groupBy("train_type", "bucket").agg(
        F.count(F.lit(1)).alias("stops"), F.count_if("is_canceled").alias("cancelled_stops"))


DELAY_DISTRIBUTION_SQL = ALL_ROWS + """
SELECT train_type,
       CASE WHEN arrival_delay_min < 0 THEN 'early' WHEN arrival_delay_min <= 4 THEN '0-4'
            WHEN arrival_delay_min <= 9 THEN '5-9' WHEN arrival_delay_min <= 19 THEN '10-19'
            WHEN arrival_delay_min <= 59 THEN '20-59' ELSE '60+' END AS bucket,
       count(*) AS stops, count(*) FILTER (WHERE is_canceled) AS cancelled_stops
FROM ld_all GROUP BY ALL"""


def punctuality_rollup(spark: SparkSession, tables_dir: str, config: RunConfig = RunConfig()) -> DataFrame:
    """Problem share per (category, month), per category, per month and overall, in one pass."""
    rows = with_delays(_events(spark, tables_dir).where(F.col("train_type").isNotNull()), config)
    agg = rows.cube("train_type", "month").agg(
        F.grouping_id().alias("_g"), F.count(F.lit(1)).alias("stops"), F.count_if("is_problem").alias("problems"))
    level = (F.when(F.col("_g") == 0, "type_month").when(F.col("_g") == 1, "type")
              .when(F.col("_g") == 2, "month").otherwise("all"))
    return agg.select(level.alias("level"), "train_type", "month", "stops", "problems",
                      (F.col("problems") / F.col("stops") * F.lit(100.0)).alias("problem_pct"))


PUNCTUALITY_ROLLUP_SQL = ALL_ROWS + """
SELECT CASE grouping(train_type, month) WHEN 0 THEN 'type_month' WHEN 1 THEN 'type'
            WHEN 2 THEN 'month' ELSE 'all' END AS level,
       train_type, month, count(*) AS stops, count(*) FILTER (WHERE is_problem) AS problems,
       count(*) FILTER (WHERE is_problem) / count(*) * 100.0 AS problem_pct
FROM flagged WHERE train_type IS NOT NULL
GROUP BY GROUPING SETS ((train_type, month), (train_type), (month), ())"""


def station_punctuality(spark: SparkSession, tables_dir: str, config: RunConfig = RunConfig()) -> DataFrame:
    """Problem share and mean delay of long-distance stops per canonical station."""
    rows = apply_aliases(_ld(spark, tables_dir, config).where(F.col("station_name").isNotNull()),
                         spark, tables_dir)
    agg = rows.groupBy("station_name").agg(
        F.count(F.lit(1)).alias("stops"), F.count_if("is_canceled").alias("cancelled_stops"),
        F.count_if("is_problem").alias("_problems"), F.sum("arrival_delay_min").alias("_delay_sum"))
    return agg.select("station_name", "stops", "cancelled_stops", *_rounded_figures())


STATION_PUNCTUALITY_SQL = ALL_ROWS + f"""
SELECT COALESCE(a.canonical_name, l.station_name) AS station_name, count(*) AS stops,
       count(*) FILTER (WHERE is_canceled) AS cancelled_stops,
       {round1_sql('count(*) FILTER (WHERE is_problem) / count(*) * 100.0')} AS pct,
       {round1_sql('sum(arrival_delay_min) / count(*)')} AS avg_delay
FROM ld_all l LEFT JOIN station_aliases a ON l.station_name = a.alias
WHERE l.station_name IS NOT NULL GROUP BY 1"""


def city_punctuality(spark: SparkSession, tables_dir: str, config: RunConfig = RunConfig()) -> DataFrame:
    """Punctuality of long-distance stops per city of the station register."""
    stations = read_table(spark, tables_dir, "stations").select("eva", "city")
    rows = _ld(spark, tables_dir, config).where(F.col("eva").isNotNull()).join(stations, "eva")
    agg = rows.groupBy("city").agg(
        F.countDistinct("eva").alias("stations_used"), F.count(F.lit(1)).alias("stops"),
        F.count_if("is_problem").alias("problems"), F.sum("arrival_delay_min").alias("_d"))
    return agg.select("city", "stations_used", "stops", "problems",
                      (F.col("problems") / F.col("stops") * F.lit(100.0)).alias("pct"),
                      (F.col("_d") / F.col("stops")).alias("avg_delay"))


CITY_PUNCTUALITY_SQL = ALL_ROWS + """
SELECT s.city, count(DISTINCT l.eva) AS stations_used, count(*) AS stops,
       count(*) FILTER (WHERE is_problem) AS problems,
       count(*) FILTER (WHERE is_problem) / count(*) * 100.0 AS pct,
       sum(arrival_delay_min) / count(*) AS avg_delay
FROM ld_all l JOIN stations s ON l.eva = s.eva GROUP BY s.city"""


def train_daily_delay(spark: SparkSession, tables_dir: str, config: RunConfig = RunConfig()) -> DataFrame:
    """Daily stops, problems and mean arrival delay of each long-distance train number."""
    rows = (_ld(spark, tables_dir, config).where(F.col("train_number").isNotNull())
            .withColumn("day", planned_day()).where(F.col("day").isNotNull()))
    agg = rows.groupBy("train_type", "train_number", "day").agg(
        F.count(F.lit(1)).alias("stops"), F.count_if("is_problem").alias("problems"),
        F.sum("arrival_delay_min").alias("_d"))
    return agg.select("train_type", "train_number", "day", "stops", "problems",
                      (F.col("_d") / F.col("stops")).alias("mean_arrival_delay"))


TRAIN_DAILY_DELAY_SQL = ALL_ROWS + """
SELECT train_type, train_number, CAST(COALESCE(arrival_planned_time, departure_planned_time) AS DATE) AS day,
       count(*) AS stops, count(*) FILTER (WHERE is_problem) AS problems,
       sum(arrival_delay_min) / count(*) AS mean_arrival_delay
FROM ld_all WHERE train_number IS NOT NULL AND COALESCE(arrival_planned_time, departure_planned_time) IS NOT NULL
GROUP BY ALL"""


def train_stats_by_month(spark: SparkSession, tables_dir: str, config: RunConfig = RunConfig()) -> DataFrame:
    """Each train number's rounded punctuality per monthly file, no sample minimum."""
    rows = _ld(spark, tables_dir, config).where(F.col("train_number").isNotNull())
    agg = rows.groupBy("month", "train_type", "train_number").agg(
        F.count(F.lit(1)).alias("samples"), F.count_if("is_problem").alias("_problems"),
        F.sum("arrival_delay_min").alias("_delay_sum"))
    return agg.select("month", "train_type", "train_number", "samples", *_rounded_figures("samples"))


TRAIN_STATS_BY_MONTH_SQL = ALL_ROWS + f"""
SELECT month, train_type, train_number, count(*) AS samples,
       {round1_sql('count(*) FILTER (WHERE is_problem) / count(*) * 100.0')} AS pct,
       {round1_sql('sum(arrival_delay_min) / count(*)')} AS avg_delay
FROM ld_all WHERE train_number IS NOT NULL GROUP BY ALL"""


def network_delay_anomalies(spark: SparkSession, tables_dir: str, config: RunConfig = RunConfig(),
                            baseline_days: int = 28, min_baseline: int = 14, z_limit: float = 3.0) -> DataFrame:
    """Days whose network-wide mean arrival delay departs from the previous four weeks.

    The daily series has one row per calendar day, so the trailing window
    over it is small whatever the input size.
    """
    rows = _ld(spark, tables_dir, config).where(F.col("arrival_planned_time").isNotNull())
    daily = (rows.groupBy(F.col("arrival_planned_time").cast("date").alias("day"))
                 .agg(F.avg("arrival_delay_min").alias("mean_delay"))
                 .withColumn("_dn", F.datediff("day", F.lit("1970-01-01").cast("date"))))
    w = Window.orderBy("_dn").rangeBetween(-baseline_days, -1)
    base = (daily.withColumn("baseline_days", F.count("mean_delay").over(w).cast("int"))
                 .withColumn("baseline_mean", F.avg("mean_delay").over(w))
                 .withColumn("baseline_std", F.stddev_pop("mean_delay").over(w)))
    usable = (F.col("baseline_days") >= min_baseline) & (F.col("baseline_std") != 0)
    z = F.when(usable, (F.col("mean_delay") - F.col("baseline_mean")) / F.col("baseline_std"))
    return (base.withColumn("z", z)
                .withColumn("is_anomaly", F.coalesce(F.abs("z") >= z_limit, F.lit(False)))
                .select("day", "mean_delay", "baseline_days", "baseline_mean", "baseline_std", "z", "is_anomaly"))


NETWORK_DELAY_ANOMALIES_SQL = ALL_ROWS + """,
daily AS (
  SELECT CAST(arrival_planned_time AS DATE) AS day, avg(arrival_delay_min) AS mean_delay
  FROM ld_all WHERE arrival_planned_time IS NOT NULL GROUP BY 1
),
base AS (
  SELECT day, mean_delay,
    CAST(count(mean_delay) OVER w AS INTEGER) AS baseline_days,
    avg(mean_delay) OVER w AS baseline_mean,
    stddev_pop(mean_delay) OVER w AS baseline_std
  FROM daily
  WINDOW w AS (ORDER BY day RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
)
SELECT *, CASE WHEN baseline_days >= 14 AND baseline_std <> 0
               THEN (mean_delay - baseline_mean) / baseline_std END AS z,
       COALESCE(abs(CASE WHEN baseline_days >= 14 AND baseline_std <> 0
               THEN (mean_delay - baseline_mean) / baseline_std END) >= 3, false) AS is_anomaly
FROM base"""


def late_delivered_stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per (delivering monthly file, planned month), exposing late deliveries."""
    planned = F.coalesce(F.col("arrival_planned_time"), F.col("departure_planned_time"))
    rows = _events(spark, tables_dir).withColumn("planned_month", month_of(planned))
    return rows.groupBy("month", "planned_month").agg(F.count(F.lit(1)).alias("stop_rows"))


LATE_DELIVERED_STOPS_SQL = """
SELECT month, strftime(COALESCE(arrival_planned_time, departure_planned_time), '%Y-%m') AS planned_month,
       count(*) AS stop_rows
FROM stop_events GROUP BY ALL"""


def month_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listed monthly file: status, rows held and the planned days they span."""
    files = read_table(spark, tables_dir, "month_files").select("month", "http_status")
    per_month = (_events(spark, tables_dir).withColumn("_day", planned_day())
                 .groupBy("month").agg(F.count(F.lit(1)).alias("_rows"), F.min("_day").alias("first_day"),
                                       F.max("_day").alias("last_day"),
                                       F.countDistinct("_day").alias("_days")))
    return (files.join(per_month, "month", "left")
                 .select("month", "http_status", F.coalesce("_rows", F.lit(0)).cast("long").alias("stop_rows"),
                         "first_day", "last_day", F.coalesce("_days", F.lit(0)).cast("long").alias("distinct_days")))


MONTH_COVERAGE_SQL = """
WITH m AS (
  SELECT month, count(*) AS stop_rows,
    min(CAST(COALESCE(arrival_planned_time, departure_planned_time) AS DATE)) AS first_day,
    max(CAST(COALESCE(arrival_planned_time, departure_planned_time) AS DATE)) AS last_day,
    count(DISTINCT CAST(COALESCE(arrival_planned_time, departure_planned_time) AS DATE)) AS distinct_days
  FROM stop_events GROUP BY month
)
SELECT f.month, f.http_status, COALESCE(m.stop_rows, 0) AS stop_rows, m.first_day, m.last_day,
       COALESCE(m.distinct_days, 0) AS distinct_days
FROM month_files f LEFT JOIN m USING (month)"""


def stop_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values per monthly file in each needed column, in one aggregation pass."""
    events = _events(spark, tables_dir)
    agg = events.groupBy("month").agg(
        F.count(F.lit(1)).alias("stop_rows"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in NEEDED_COLUMNS])
    return agg.unpivot(["month", "stop_rows"], list(NEEDED_COLUMNS), "column_name", "null_rows") \
              .select("month", "column_name", "stop_rows", "null_rows")


STOP_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT month, '{c}' AS column_name, count(*) AS stop_rows, count(*) FILTER (WHERE {c} IS NULL) AS null_rows "
    f"FROM stop_events GROUP BY month" for c in NEEDED_COLUMNS)

# Every stored column except the delivery position and the month of the file.
CONTENT_COLUMNS = (
    "id", "station_name", "xml_station_name", "eva", "train_number", "line_number",
    "final_destination_station", "delay_in_min", "time", "arrival_is_canceled", "departure_is_canceled",
    "train_type", "train_line_ride_id", "train_line_station_num", "arrival_planned_time",
    "arrival_change_time", "departure_planned_time", "departure_change_time",
)


def content_digest() -> Column:
    """SHA-256 of all content columns, 32 bytes in place of a whole row.  Nulls differ from every value."""
    parts = [F.coalesce(F.concat(F.char_length(F.col(c).cast("string")).cast("string"), F.lit(":"), F.col(c).cast("string")),
                        F.lit("-")) for c in CONTENT_COLUMNS]
    return F.unhex(F.sha2(F.concat(*parts), 256))


def duplicate_stop_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per monthly file: rows, distinct ids, ids reported more than once, exact copies.

    A row is an exact copy when an earlier-delivered row has the same
    content (all columns but position and month, nulls equal).  Both
    measures are two-level aggregations, never a per-row self-join.
    """
    events = _events(spark, tables_dir)
    per_id = (events.groupBy("month", "id").agg(F.count(F.lit(1)).alias("n"))
                    .withColumn("total", F.sum("n").over(Window.partitionBy("id"))))
    ids = per_id.groupBy("month").agg(
        F.sum("n").alias("stop_rows"), F.count(F.lit(1)).alias("distinct_ids"),
        F.count_if(F.col("total") > 1).alias("repeated_ids"))
    content = F.struct(*CONTENT_COLUMNS).alias("content")
    per_content = (events.groupBy(content, "month")
                         .agg(F.count(F.lit(1)).alias("n"), F.min("source_order").alias("first_so"))
                         .withColumn("global_first", F.min("first_so").over(Window.partitionBy("content"))))
    copies = per_content.groupBy("month").agg(
        F.sum(F.col("n") - F.when(F.col("first_so") == F.col("global_first"), 1).otherwise(0))
         .alias("exact_copies"))
    return (ids.join(copies, "month", "left")
               .select("month", "stop_rows", "distinct_ids", "repeated_ids",
                       F.coalesce("exact_copies", F.lit(0)).cast("long").alias("exact_copies")))


DUPLICATE_STOP_REPORT_SQL = f"""
WITH per_id AS (
  SELECT month, id, count(*) AS n, sum(count(*)) OVER (PARTITION BY id) AS total
  FROM stop_events GROUP BY month, id
),
ids AS (
  SELECT month, CAST(sum(n) AS BIGINT) AS stop_rows, count(*) AS distinct_ids,
         count(*) FILTER (WHERE total > 1) AS repeated_ids
  FROM per_id GROUP BY month
),
ranked AS (
  SELECT month, row_number() OVER (PARTITION BY {', '.join(CONTENT_COLUMNS)} ORDER BY source_order) AS rn
  FROM stop_events
),
copies AS (SELECT month, count(*) FILTER (WHERE rn > 1) AS exact_copies FROM ranked GROUP BY month)
SELECT i.month, i.stop_rows, i.distinct_ids, i.repeated_ids, COALESCE(c.exact_copies, 0) AS exact_copies
FROM ids i LEFT JOIN copies c USING (month)"""


def report_revisions(spark: SparkSession, tables_dir: str, config: RunConfig = RunConfig()) -> DataFrame:
    """How re-reports of a stop change its delay and cancel state, per id reported twice or more."""
    rows = with_delays(_events(spark, tables_dir), config).select(
        "id", "source_order", "arrival_delay_min", "is_canceled", content_digest().alias("content"),
        F.when(F.col("month").isNotNull(), F.xxhash64("month")).alias("month"))
    # Single numbers and flags as results let Spark aggregate by hash instead of sorting whole rows.
    agg = rows.groupBy("id").agg(
        F.count(F.lit(1)).alias("reports"),
        F.min_by("arrival_delay_min", "source_order").alias("first_delay"),
        F.max_by("arrival_delay_min", "source_order").alias("last_delay"),
        F.min_by("is_canceled", "source_order").alias("_first_canc"),
        F.max_by("is_canceled", "source_order").alias("_last_canc"),
        F.countDistinct("content").alias("_distinct"),
        F.min("month").alias("_low"), F.max("month").alias("_high"))
    return (agg.where(F.col("reports") >= 2)
               .select("id", "reports", "first_delay", "last_delay",
                       (F.col("last_delay") - F.col("first_delay")).alias("delay_change"),
                       (F.col("_first_canc") != F.col("_last_canc")).alias("cancel_flipped"),
                       (F.col("reports") - F.col("_distinct")).alias("exact_copies"),
                       F.coalesce(F.col("_low") < F.col("_high"), F.lit(False)).alias("cross_month")))


REPORT_REVISIONS_SQL = ALL_ROWS + f"""
SELECT id, count(*) AS reports,
  arg_min(arrival_delay_min, source_order) AS first_delay,
  arg_max(arrival_delay_min, source_order) AS last_delay,
  arg_max(arrival_delay_min, source_order) - arg_min(arrival_delay_min, source_order) AS delay_change,
  arg_min(is_canceled, source_order) <> arg_max(is_canceled, source_order) AS cancel_flipped,
  count(*) - count(DISTINCT {{{', '.join(f"'{c}': {c}" for c in CONTENT_COLUMNS)}}}) AS exact_copies,
  count(DISTINCT month) > 1 AS cross_month
FROM flagged GROUP BY id HAVING count(*) >= 2"""


def alias_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows each alias spelling rewrites, per monthly file (all categories)."""
    aliases = read_table(spark, tables_dir, "station_aliases").select(
        F.col("alias"), F.col("canonical_name"))
    rows = _events(spark, tables_dir).join(aliases, F.col("station_name") == F.col("alias"))
    return rows.groupBy("month", "alias", "canonical_name").agg(F.count(F.lit(1)).alias("stop_rows")) \
               .select("month", "alias", "canonical_name", "stop_rows")


ALIAS_USAGE_SQL = """
SELECT e.month, a.alias, a.canonical_name, count(*) AS stop_rows
FROM stop_events e JOIN station_aliases a ON e.station_name = a.alias GROUP BY ALL"""


def station_register_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stops whose (aliased) reported name differs from the register name of their station number."""
    register = read_table(spark, tables_dir, "stations").select("eva", F.col("station_name").alias("register_name"))
    rows = apply_aliases(_events(spark, tables_dir).where(F.col("eva").isNotNull() & F.col("station_name").isNotNull())
                         .select("eva", "station_name"), spark, tables_dir)
    counted = rows.groupBy("eva", "station_name").agg(F.count(F.lit(1)).alias("stop_rows"))
    joined = counted.join(register, "eva", "left")
    return (joined.where(F.col("register_name").isNull() | (F.col("station_name") != F.col("register_name")))
                  .select("eva", "station_name", "register_name", "stop_rows"))


STATION_REGISTER_MISMATCH_SQL = """
WITH r AS (
  SELECT e.eva, COALESCE(a.canonical_name, e.station_name) AS station_name
  FROM stop_events e LEFT JOIN station_aliases a ON e.station_name = a.alias
  WHERE e.eva IS NOT NULL AND e.station_name IS NOT NULL
)
SELECT r.eva, r.station_name, s.station_name AS register_name, count(*) AS stop_rows
FROM r LEFT JOIN stations s ON r.eva = s.eva
WHERE s.station_name IS NULL OR r.station_name <> s.station_name
GROUP BY ALL"""
