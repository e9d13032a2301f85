"""Shared inputs of one punctuality run.

A :class:`PunctualityRun` resolves the run date and the requested months
once, and exposes the lazily built DataFrames the
jobs compose: long-distance stops, main-station stops, departures,
arrivals, legs and route partials.  Nothing here triggers an action except
finding the run date.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from punctus.config import RunConfig
from punctus.functions.dates import requested_months, window_start
from punctus.operators import legs as leg_ops
from punctus.operators import routes as route_ops
from punctus.operators.stops import keep_categories, with_delays
from punctus.sources.months import scan_months
from punctus.sources.tables import apply_aliases, at_hubs, read_table, resolve_as_of


class PunctualityRun:
    """Inputs and intermediate plans of a run for one ``as_of`` date."""

    def __init__(self, spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None,
                 config: RunConfig = RunConfig(), month_calls: dict[str, DataFrame] | None = None):
        """``month_calls``: calls of the requested months (see :func:`legs.calls_by_ride`) that several runs share."""
        self.month_calls = month_calls
        self.spark = spark
        self.tables_dir = tables_dir
        self.config = config
        self.as_of = resolve_as_of(spark, tables_dir, as_of)
        self.months = requested_months(self.as_of, config.months_back)
        self.since = window_start(self.as_of, config.days_window)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    # -- stops -----------------------------------------------------------
    def requested_stops(self) -> DataFrame:
        """Stop events of the requested months, with ``request_pos``."""
        return scan_months(self.spark, self.tables_dir, self.months)

    def long_distance(self) -> DataFrame:
        """Requested months, configured categories, with delay columns."""
        return with_delays(keep_categories(self.requested_stops(), self.config), self.config)

    def category_rows(self) -> DataFrame:
        """Requested months in the configured categories, aliases applied."""
        return apply_aliases(keep_categories(self.requested_stops(), self.config), self.spark, self.tables_dir)

    def hub_stops(self, months: list[str] | None = None) -> DataFrame:
        """Category rows at main stations, under their canonical names.

        ``months`` narrows the scan to some of the requested months (their
        ``request_pos`` then counts within that list).
        """
        stops = self.requested_stops() if months is None else scan_months(self.spark, self.tables_dir, months)
        return at_hubs(keep_categories(stops, self.config), self.spark, self.tables_dir)

    # -- legs ------------------------------------------------------------
    def departures(self) -> DataFrame:
        return leg_ops.hub_departures(self.hub_stops())

    def arrivals(self) -> DataFrame:
        return leg_ops.hub_arrivals(self.hub_stops())

    def legs(self) -> DataFrame:
        found = None if self.month_calls is None else leg_ops.merged_calls([self.month_calls[m] for m in self.months])
        return leg_ops.one_pass_legs(self.hub_stops(), self.config, found)

    # -- route groups ----------------------------------------------------
    def partials(self) -> DataFrame:
        return route_ops.route_partials(self.legs())

    @cached_property
    def groups(self) -> DataFrame:
        return route_ops.grouped_partials(self.partials())

    def route_stats(self, min_samples: int | None = None) -> DataFrame:
        m = self.config.min_route_samples if min_samples is None else min_samples
        return route_ops.stats_from_groups(self.groups, m)

    def route_daily(self, days_window: int | None = None) -> DataFrame:
        since = self.since if days_window is None else window_start(self.as_of, days_window)
        return route_ops.daily_from_groups(self.groups, since, self.config.min_route_samples)

    def route_summaries(self, days_window: int | None = None) -> DataFrame:
        since = self.since if days_window is None else window_start(self.as_of, days_window)
        return route_ops.group_summaries(self.groups, since, self.config)

    def route_entries(self) -> DataFrame:
        return route_ops.report_entries(self.route_summaries())
