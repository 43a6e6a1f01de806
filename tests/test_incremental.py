"""Loading arriving extract files: repeats and restarts add nothing twice."""

from __future__ import annotations

import os
import uuid

from dockwise.plans import incremental, trips
from dockwise.sources.schemas import TRIP_EXTRACT_SCHEMA


def _rows(spark):
    rows = []
    for f, month in (("trips_a.json", 3), ("trips_b.json", 4), ("trips_c.json", 6)):
        for i in range(5):
            rows.append((f"{f}-{i}", "u", 1 + i, 1, 2, 1, f"2019-{month:02d}-0{i + 1} 08:00:00", 60, 1, 1, "", f))
    # a copy inside one file stays a copy, and an unusable row is dropped
    rows.append(rows[0])
    rows.append(("bad", "u", 2008, 1, 2, 1, "2019-03-01 08:00:00", 60, 1, 1, "", "trips_a.json"))
    return spark.createDataFrame(rows, TRIP_EXTRACT_SCHEMA)


def test_reloads_and_restarts_add_nothing_twice(spark, scratch):
    ext = _rows(spark)
    table = os.path.join(scratch, f"t-{uuid.uuid4().hex}")
    log = os.path.join(scratch, f"l-{uuid.uuid4().hex}")
    assert incremental.read_loaded_trips(spark, table, log).count() == 0

    def offer(*names):
        return ext.where(ext.source_file.isin(*names))

    assert incremental.load_extract_files(spark, offer("trips_b.json"), table, log) == ["trips_b.json"]
    # stopped after writing, before logging
    incremental.stage_files(offer("trips_a.json"), ["trips_a.json"], table)
    assert incremental.read_loaded_trips(spark, table, log).count() == 5
    assert incremental.load_extract_files(spark, offer("trips_c.json", "trips_a.json", "trips_b.json"), table, log) == [
        "trips_a.json", "trips_c.json"]
    assert incremental.load_extract_files(spark, ext, table, log) == []
    got = incremental.read_loaded_trips(spark, table, log)
    assert got.columns == trips.CLEAN_TRIP_COLUMNS
    assert sorted(got.collect()) == sorted(trips.clean_trips(ext).collect())
