"""Spark jobs for a docked bike-share service.

The package turns the service's raw inputs (trip extracts, station feed
snapshots, district polygons and daily sign-up and usage sheets) into clean
tables and the reports built on them.  Every job is a function from
DataFrames to a DataFrame, written with Spark's built-in operators so that
Catalyst plans it and the work is spread over the cluster.

Layout:

- ``sources``: declared schemas, readers and writers for the inputs and the
  CSV hand-off files.
- ``functions``: column expressions (time parsing, calendar levels, strict
  null rules, map projections).
- ``operators``: reusable DataFrame operators (reshaping, ranking, profiling,
  bounded broadcast joins, point-in-polygon join).
- ``plans``: the jobs themselves, one module per subject.
- ``streaming``: Structured Streaming versions of the traffic and station jobs.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
