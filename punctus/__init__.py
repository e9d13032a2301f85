"""Railway punctuality analytics on Spark.

The package turns monthly tables of train stop events into delay and
cancellation figures: per stop, per train number, per origin-destination
leg between main stations, per departure hour and per day, plus data
quality audits and a published JSON report.  Every job is a composition of
built-in DataFrame operations, so Catalyst plans it and it scales with the
cluster.

Sub-packages:

* ``functions`` - column expressions (delays, rounding, text tests, months).
* ``sources``   - table loading, month selection, bounded lookups.
* ``operators`` - ``DataFrame -> DataFrame`` building blocks.
* ``plans``     - jobs that read a folder of tables and return results.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__all__ = []
