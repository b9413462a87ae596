"""Column functions on small rows built here, odd ones included.

The profiles and email addresses below are made up for the tests.
"""

import datetime

from pyspark.sql import functions as F

from tidewell.functions.arrays import burst_totals, plus_one, relative_to, weighted_by_position
from tidewell.functions.json import profile_fields
from tidewell.functions.sql import email_url, register_name_length, register_url_function
from tidewell.functions.time import parse_utc, utc_day, utc_day_of_epoch, utc_month_of_epoch
from tidewell.operators.maintenance import interleave

PROFILES = [
    (1, '{"first_name": "Ana", "last_name": "Lu", "gender": "F", "address": {"street": "1 Road", "city": "B\\u00edd", "country": "X"}}'),
    (2, '{"first_name": "Cut", "last_na'),
    (3, '{"First_Name": "Up", "address": null, "last_name": null}'),
    (4, None),
    (5, '[1, 2]'),
    (6, '{"first_name": "N", "address": "not an object", "notes": "long"}'),
    (7, '{}'),
]


def test_profile_fields_on_odd_documents(spark):
    df = profile_fields(spark.createDataFrame(PROFILES, "customer_id BIGINT, profile STRING"))
    got = {r.customer_id: r for r in df.collect()}
    assert (got[1].first_name, got[1].city, got[1].country, got[1].valid_json) == ("Ana", "Bíd", "X", True)
    assert (got[2].first_name, got[2].valid_json) == (None, False)
    assert (got[3].first_name, got[3].last_name, got[3].country, got[3].valid_json) == (None, None, None, True)
    assert (got[4].first_name, got[4].valid_json) == (None, False)
    assert got[5].valid_json is False
    assert (got[6].first_name, got[6].city) == ("N", None)
    assert (got[7].first_name, got[7].valid_json) == (None, True)


def test_url_function_from_sql_and_columns(spark):
    emails = [("a@b.com",), ("  Mixed@Case.ORG ",), ("no-at-sign",), (None,), ("x@y@z",), ("@only",)]
    df = spark.createDataFrame(emails, "email STRING")
    df.createOrReplaceTempView("emails_for_url")
    fn = register_url_function(spark)
    got = [r.u for r in spark.sql(f"SELECT {fn}(email) AS u FROM emails_for_url").collect()]
    assert got == ["https://www.b.com", "https://www.Case.ORG ", None, None, "https://www.y", "https://www.only"]
    assert [r.u for r in df.select(email_url(F.col("email")).alias("u")).collect()] == got


def test_name_length_counts_code_points(spark):
    fn = register_name_length(spark)
    spark.createDataFrame([("Ñandú ü",), ("",), (None,), ("𝔘",)], "name STRING").createOrReplaceTempView("names")
    got = [r.n for r in spark.sql(f"SELECT {fn}(name) AS n FROM names").collect()]
    assert got == [7, 0, None, 1]


def test_array_lambdas_keep_shape_and_nulls(spark):
    rows = [([1, None, 3], 10, [[1, 2], [], None, [None, 4]]), ([], None, []), (None, 5, [[7]])]
    df = spark.createDataFrame(rows, "s ARRAY<INT>, h INT, g ARRAY<ARRAY<INT>>")
    out = df.select(plus_one(F.col("s")).alias("p"), relative_to(F.col("s"), F.col("h")).alias("r"),
                    weighted_by_position(F.col("s")).alias("w"), burst_totals(F.col("g")).alias("b")).collect()
    assert [list(r.p) if r.p is not None else None for r in out] == [[2, None, 4], [], None]
    assert [list(r.r) if r.r is not None else None for r in out] == [[-9, None, -7], [], None]
    assert [list(r.w) if r.w is not None else None for r in out] == [[0, None, 6], [], None]
    assert [list(r.b) for r in out] == [[3, 0, None, 4], [], [7]]


def test_utc_calendar_ignores_session_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        # 2026-03-01 00:30:00 UTC is still February in Los Angeles.
        epoch = int(datetime.datetime(2026, 3, 1, 0, 30, tzinfo=datetime.timezone.utc).timestamp())
        df = spark.createDataFrame([(epoch, "2026-03-01 00:30:00")], "e BIGINT, t STRING")
        r = df.select(utc_day_of_epoch(F.col("e")).alias("d"), utc_month_of_epoch(F.col("e")).alias("m"),
                      utc_day(F.timestamp_seconds("e")).alias("d2"),
                      F.unix_seconds(parse_utc(F.col("t"), "yyyy-MM-dd HH:mm:ss")).alias("p")).first()
        assert (r.d, r.m, r.d2, r.p) == (datetime.date(2026, 3, 1), datetime.date(2026, 3, 1),
                                         datetime.date(2026, 3, 1), epoch)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_interleave_is_morton_order(spark):
    df = spark.createDataFrame([(x, y) for x in range(4) for y in range(4)], "x INT, y INT")
    z = {(r.x, r.y): r.z for r in df.select("x", "y", interleave([F.col("x"), F.col("y")], 2).alias("z")).collect()}
    assert z[(0, 0)] == 0 and z[(0, 1)] == 1 and z[(1, 0)] == 2 and z[(1, 1)] == 3 and z[(3, 3)] == 15
    assert sorted(z.values()) == list(range(16))
