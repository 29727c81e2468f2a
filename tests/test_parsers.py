"""Raw trip lines, account lines and follow lines, including the dirty lines each parser must drop or reject."""

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.utils import CapturedException

from tallyho.sources.graph_lines import follow_lines, parse_follow_lines, parse_user_lines, user_lines
from tallyho.sources.trip_lines import parse_trip_lines, reject_trip_lines

HEADER = ("ride_id,rideable_type,started_at,ended_at,start_station_name,start_station_id,end_station_name,"
          "end_station_id,start_lat,start_lng,end_lat,end_lng,member_casual")

# Made-up trip lines for the test, one per case the parser must handle.
LINES = [
    HEADER,
    "r1,classic_bike,2021-12-05 00:00:00,2021-12-05 00:01:10,A,S1,A,S1,40.700000,-74.000000,40.700000,-74.000000,member",
    "",
    "r2,classic_bike,2021-12-05 00:00:00,2021-12-05 00:01:10,A,S1,B,S2,40.7,-74.0,40.71,-74.0",
    "r3,classic_bike,2021-12-05T00:00:00,2021-12-05 00:01:10,A,S1,B,S2,40.7,-74.0,40.71,-74.0,member",
    "r4,classic_bike,2021-12-05 00:00:00.5,2021-12-05 00:01:10,A,S1,B,S2,40.7,-74.0,40.71,-74.0,member",
    "r5,classic_bike,2021-12-05 00:00:00,2021-12-05 00:01:10,A,S1,B,S2,n/a,-74.0,40.71,-74.0,member",
    "r6,classic_bike,2021-12-05 00:00:00,2021-12-05 00:01:10,A,S1,B,S2,,-74.0,40.71,-74.0,member",
    "r7,electric_bike,2021-12-05 00:00:00,2021-12-05 00:01:10,,,B,S2,40.7,-74.0,40.71,-74.0,member",
    "r8,classic_bike,2021-12-05 00:00:00,2021-12-04 23:58:30,A,S1,B,S2,40.7,-74.0,40.71,-74.0,member,x,y",
    'r9,classic_bike,2021-12-05 00:00:00,2021-12-05 00:10:00,"Pier 9, North Slip",S3,B,S2,40.7,-74.0,40.71,-74.0,member',
    "r10,classic_bike,2021-12-05 00:00:00,2021-12-05 00:10:00,A,S1,B,S2,40.7,-74.0,40.71,-74.0,member\r",
    "r11,classic_bike,2021-02-30 00:00:00,2021-03-01 00:10:00,A,S1,B,S2,40.7,-74.0,40.71,-74.0,member",
    'r12,classic_bike,2021-12-05 00:00:00,2021-12-05 00:10:00,"Say ""Hi"", Pier",S3,B,S2,40.7,-74.0,40.71,-74.0,m\r',
]


def _lines(spark):
    return spark.createDataFrame([("f.csv", i + 1, v) for i, v in enumerate(LINES)],
                                 "source_file string, line_no long, value string")


def test_plain_parse_keeps_and_drops(spark):
    kept = {r.ride_id: r for r in parse_trip_lines(_lines(spark)).collect()}
    assert sorted(kept) == ["r1", "r10", "r2", "r7", "r8"]
    assert kept["r7"].start_station == ""
    assert kept["r8"].duration_min == -1
    assert kept["r1"].started_at == dt.datetime(2021, 12, 5, 0, 0, 0)
    assert kept["r1"].duration_min == 1


def test_rejects_cover_the_rest_with_first_reason(spark):
    lines = _lines(spark)
    rejects = {r.line_no: r.reason for r in reject_trip_lines(lines).collect()}
    assert rejects[1] == "bad_timestamp"
    assert rejects[3] == "too_few_fields"
    assert rejects[5] == "bad_timestamp" and rejects[6] == "bad_timestamp" and rejects[13] == "bad_timestamp"
    assert rejects[7] == "bad_coordinate" and rejects[8] == "bad_coordinate"
    assert rejects[11] == "bad_coordinate"
    assert parse_trip_lines(lines).count() + len(rejects) == len(LINES)


def test_quoted_parse_keeps_names_with_commas(spark):
    kept = {r.ride_id: r for r in parse_trip_lines(_lines(spark), quoted=True).collect()}
    assert kept["r9"].start_station == "Pier 9, North Slip"
    assert kept["r12"].start_station == 'Say "Hi", Pier'
    assert "r10" in kept and "r4" not in kept


def test_user_lines_default_nickname_and_round_trip(spark):
    # Made-up accounts for the test.
    users = spark.createDataFrame(
        [(1, "ann", "Ann A"), (2, "bob", None), (3, "cy", ""), (4, "dee", "a,b"), (5, "", None)],
        "id long, name string, nickname string")
    got = {r.id: (r.name, r.nickname) for r in parse_user_lines(user_lines(users)).collect()}
    assert got == {1: ("ann", "Ann A"), 2: ("bob", "NOT DEFINED"), 3: ("cy", "NOT DEFINED"),
                   4: ("dee", "a"), 5: ("", "NOT DEFINED")}


def test_follow_lines_weight_and_extra_fields(spark):
    lines = spark.createDataFrame([("1 2",), ("3 3 extra",), ("1 2",)], "value string")
    got = [(r.src, r.dst, r.weight) for r in parse_follow_lines(lines).collect()]
    assert got == [(1, 2, 1), (3, 3, 1), (1, 2, 1)]
    follows = spark.createDataFrame([(7000000000001, 5)], "src long, dst long")
    assert parse_follow_lines(follow_lines(follows)).first().src == 7000000000001


@pytest.mark.parametrize("bad", ["x 2", "1 2.5", "", "99999999999999999999 1"])
def test_follow_lines_fail_on_bad_ids(spark, bad):
    lines = spark.createDataFrame([("1 2",), (bad,)], "value string")
    with pytest.raises((PySparkException, CapturedException)):
        parse_follow_lines(lines).collect()


def test_user_lines_fail_on_bad_id(spark):
    lines = spark.createDataFrame([("1,ann",), ("x1,bob",)], "value string")
    with pytest.raises((PySparkException, CapturedException)):
        parse_user_lines(lines).collect()


def test_line_ends_and_long_quoted_names(spark):
    from pyspark.sql import functions as F
    from tallyho.sources.trip_lines import parse_trip_lines
    start = "r1,classic_bike,2021-12-01 00:00:00,2021-12-01 00:10:00,"
    long_name = "x, " * 40_000
    rows = [(1, start + "A,a,B,b,1.0,2.0,3.0,4.0\r"), (2, start + "A,a,B,b,1.0,2.0,3.0,4.0,member\r"),
            (3, start + f'"{long_name}""q""",a,B,b,1.0,2.0,3.0,4.0,member\r'), (4, start + "A,a,B,b,1.0,2.0,3.0,4.0\r\r")]
    lines = spark.createDataFrame(rows, "line_no long, value string").withColumn("source_file", F.lit("f"))
    assert [r.line_no for r in parse_trip_lines(lines).collect()] == [2]
    quoted = {r.line_no: r.start_station for r in parse_trip_lines(lines, quoted=True).collect()}
    assert quoted == {1: "A", 2: "A", 3: long_name + '"q"'}
    plan = parse_trip_lines(lines)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") == 1
