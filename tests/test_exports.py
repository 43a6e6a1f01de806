"""Raw exports under their own field names.  All files are made up for the tests."""

from __future__ import annotations

import pytest

from dockwise.plans import stations, trips
from dockwise.sources.exports import read_station_feed, read_trip_exports


def test_trip_files_are_read_by_column_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        ",user_type,idplug_station,idunplug_station,unplug_hourTime,travel_time,ageRange\n"
        "1,1,20,10,2019-3-1 8:00:00,300,4\n"
        "2,1,NA,10,2019-03-01 08:00:00,5,0\n"
    )
    (tmp_path / "b.csv").write_text(
        "X,ageRange,travel_time,note,unplug_hourTime,idunplug_station,idplug_station,user_type\n"
        '1,NA,NA,"x, y",2019-04-02 09:00:00.000,30,40,2\n'
    )
    cleaned = trips.clean_trips(read_trip_exports(spark, str(tmp_path)))
    found = cleaned.select("user_type", "origin_id", "dest_id", "travel_time", "age_range", "month", "hour").collect()
    assert sorted(map(tuple, found)) == [(1, 10, 20, 300, 4, 3, 8), (2, 30, 40, None, None, 4, 9)]


@pytest.mark.parametrize("note", ["first", "last"])
def test_line_break_inside_a_value_fails_the_read(spark, tmp_path, note):
    names = ["user_type", "idplug_station", "idunplug_station", "unplug_hourTime", "travel_time", "ageRange"]
    values = ["1", "20", "10", "2019-03-01 08:00:00", "300", "4"]
    place = 0 if note == "first" else len(names)
    names.insert(place, "note")
    values.insert(place, '"one\ntwo"')
    (tmp_path / "a.csv").write_text(",".join(names) + "\n" + ",".join(values) + "\n")
    with pytest.raises(Exception, match="MALFORMED"):
        read_trip_exports(spark, str(tmp_path)).select("user_type").collect()


def test_large_trip_file_is_split(spark, tmp_path):
    header = "user_type,idplug_station,idunplug_station,unplug_hourTime,travel_time,ageRange\n"
    (tmp_path / "a.csv").write_text(header + "1,20,10,2019-03-01 08:00:00,300,4\n" * 50_000)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200k")
    try:
        found = read_trip_exports(spark, str(tmp_path))
        assert found.count() == 50_000 and found.selectExpr("spark_partition_id() AS p").distinct().count() > 4
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_station_feed_takes_the_newest_document(spark, tmp_path):
    (tmp_path / "feed.json").write_text(
        '{"stations": [{"id": 1, "name": "Sol \\"A\\" ", "latitude": "40.4", "longitude": "x"}], "_id": "2019-05-01T10:00:00.5"}\n'
        '{"_id": "2019-05-01T10:00:00", "stations": [{"id": 2, "name": "old"}]}\n'
    )
    found = stations.latest_stations(read_station_feed(spark, str(tmp_path))).collect()
    assert [(r["station_id"], r["name"], r["latitude"], r["longitude"]) for r in found] == [(1, 'Sol "A" ', 40.4, None)]
