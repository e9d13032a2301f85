"""Shared pieces of the reference SQL that states what the jobs return.

The SQL is plain DuckDB-compatible text over views named like the input
tables.  Each job module composes these pieces into a top-level
``*_SQL`` constant that the tests run against the same tables and compare
with the Spark result.  They use the same default run date as the jobs:
the day the newest delivered monthly file was published.
"""

# Run date and the three requested months with their request position.
PARAMS = """
params AS (
  SELECT CAST(max(published_at) AS DATE) AS as_of FROM month_files WHERE http_status = 200
),
req AS (
  SELECT strftime(date_trunc('month', as_of) - INTERVAL 1 MONTH, '%Y-%m') AS month, 1 AS request_position FROM params
  UNION ALL SELECT strftime(date_trunc('month', as_of) - INTERVAL 2 MONTH, '%Y-%m'), 2 FROM params
  UNION ALL SELECT strftime(as_of, '%Y-%m'), 3 FROM params
)"""


def delay_sql(planned: str, changed: str) -> str:
    """Whole minutes rounded half to even, 0 when a time is missing."""
    return (f"COALESCE(CAST(round_even(CAST(date_diff('microsecond', {planned}, {changed}) AS DOUBLE)"
            f" / 60000000.0, 0) AS BIGINT), 0)")


def round1_sql(x: str) -> str:
    """One-decimal rounding of the double's exact binary value, ties to even."""
    return f"(CAST(printf('%.1f', {x}) AS DOUBLE) + 0.0)"


CANCELLED = "(COALESCE(arrival_is_canceled, false) OR COALESCE(departure_is_canceled, false))"

# Every stop row with delay columns, all months.
ENRICHED = f"""
enriched AS (
  SELECT e.*,
    {delay_sql('arrival_planned_time', 'arrival_change_time')} AS arrival_delay_min,
    {delay_sql('departure_planned_time', 'departure_change_time')} AS departure_delay_min,
    {CANCELLED} AS is_canceled
  FROM stop_events e
),
flagged AS (
  SELECT *, (is_canceled OR arrival_delay_min >= 20) AS is_problem FROM enriched
),
ld_all AS (
  SELECT * FROM flagged WHERE train_type IN ('ICE', 'IC')
)"""

# Long-distance rows of the requested months, aliases applied, hub rows.
LEGS = PARAMS + "," + ENRICHED + """,
ld AS (
  SELECT f.* REPLACE (COALESCE(a.canonical_name, f.station_name) AS station_name), r.request_position AS request_pos
  FROM ld_all f JOIN req r ON f.month = r.month
  LEFT JOIN station_aliases a ON f.station_name = a.alias
),
hub AS (
  SELECT * FROM ld WHERE station_name IN (SELECT hub_name FROM hub_stations)
),
dep AS (
  SELECT ride_id, origin, origin_num, day, hour, departure_time, source_order, origin_delay FROM (
    SELECT train_line_ride_id AS ride_id, station_name AS origin, train_line_station_num AS origin_num,
      CAST(departure_planned_time AS DATE) AS day, CAST(hour(departure_planned_time) AS INTEGER) AS hour,
      strftime(departure_planned_time, '%H:%M') AS departure_time, source_order,
      departure_delay_min AS origin_delay,
      row_number() OVER (PARTITION BY train_line_ride_id, station_name, CAST(departure_planned_time AS DATE)
                         ORDER BY request_pos, source_order) AS rn
    FROM hub WHERE departure_planned_time IS NOT NULL) WHERE rn = 1
),
arr AS (
  SELECT ride_id, destination, dest_num, day, delay, cancelled, source_order FROM (
    SELECT train_line_ride_id AS ride_id, station_name AS destination, train_line_station_num AS dest_num,
      CAST(COALESCE(arrival_planned_time, departure_planned_time) AS DATE) AS day,
      arrival_delay_min AS delay, is_canceled AS cancelled, source_order,
      row_number() OVER (PARTITION BY train_line_ride_id, station_name,
                                      CAST(COALESCE(arrival_planned_time, departure_planned_time) AS DATE)
                         ORDER BY request_pos DESC, source_order DESC) AS rn
    FROM hub) WHERE rn = 1
),
legs AS (
  SELECT d.ride_id, d.day, d.origin, d.origin_num, a.destination, a.dest_num, d.hour, d.departure_time,
         a.delay, a.cancelled, (a.cancelled OR a.delay >= 20) AS problem, d.origin_delay
  FROM dep d JOIN arr a
    ON d.ride_id IS NOT DISTINCT FROM a.ride_id AND d.day = a.day AND a.dest_num > d.origin_num
)"""

# Route groups with at least 15 legs, with rounded figures and mode.
ROUTE_STATS = LEGS + f""",
groups AS (
  SELECT origin, destination, hour, count(*) AS samples,
         sum(CASE WHEN problem THEN 1 ELSE 0 END) AS problems, sum(delay) AS delay_sum
  FROM legs GROUP BY ALL
),
times AS (
  SELECT origin, destination, hour, departure_time, count(*) AS n FROM legs GROUP BY ALL
),
modes AS (
  SELECT origin, destination, hour, first(departure_time ORDER BY n DESC, departure_time) AS typical_time
  FROM times GROUP BY ALL
),
stats AS (
  SELECT g.origin, g.destination, g.hour, g.samples,
         {round1_sql('g.problems / g.samples * 100.0')} AS pct,
         {round1_sql('g.delay_sum / g.samples')} AS avg_delay, m.typical_time
  FROM groups g JOIN modes m USING (origin, destination, hour)
  WHERE g.samples >= 15
),
recent AS (
  SELECT l.* FROM legs l SEMI JOIN stats s USING (origin, destination, hour)
  WHERE l.day >= (SELECT as_of FROM params) - INTERVAL 30 DAY
),
daily AS (
  SELECT origin, destination, hour, day,
         CASE WHEN bool_or(cancelled) THEN NULL
              ELSE CAST(round_even(CAST(avg(delay) AS DOUBLE), 0) AS BIGINT) END AS delay,
         bool_or(cancelled) AS cancelled
  FROM recent GROUP BY ALL
),
cancelled_days AS (
  SELECT s.origin, s.destination, s.hour,
         CAST(COALESCE(count(d.day) FILTER (WHERE d.cancelled), 0) AS BIGINT) AS cancelled_count
  FROM stats s LEFT JOIN daily d USING (origin, destination, hour)
  GROUP BY ALL
),
series AS (
  SELECT s.origin, s.destination, s.hour,
    CASE WHEN s.avg_delay >= 10 OR s.pct >= 20 THEN
      COALESCE((SELECT list({{'date': strftime(d.day, '%Y-%m-%d'), 'delay': d.delay, 'cancelled': d.cancelled}}
                            ORDER BY d.day)
                FROM daily d WHERE d.origin = s.origin AND d.destination = s.destination AND d.hour = s.hour),
               [])
    END AS days
  FROM stats s
),
trains AS (
  SELECT train_type, train_number, count(*) AS samples,
         {round1_sql('sum(CASE WHEN is_problem THEN 1 ELSE 0 END) / count(*) * 100.0')} AS pct,
         {round1_sql('sum(arrival_delay_min) / count(*)')} AS avg_delay
  FROM ld WHERE train_number IS NOT NULL GROUP BY ALL HAVING count(*) >= 20
)"""
