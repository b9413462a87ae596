"""The receipts flow on a few lines made up for the tests."""

from datetime import datetime

import pytest
from tidewell.streaming.files import follow_schema

CSV = "sale_id,book_id,customer_id,quantity,sale_date"
LINES = [
    ("a.csv", 1, CSV, 1), ("a.csv", 2, "1,B1,7,2,2026-01-01 10:00:00", 1), ("a.csv", 3, "2,B1,7,two,2026-01-01 10:00:00", 1),
    ("a.csv", 4, "", 1), ("a.csv", 5, "1,B1,7,2,2026-01-01 10:00:00", 1),
    ("b.json", 1, '{"sale_id": 3, "book_id": "B2", "customer_id": 7, "quantity": 1, "sale_date": "2026-01-02T10:00:00Z"}', 2),
    ("b.json", 2, '{"sale_id": 4', 2), ("empty.csv", 1, CSV, 2),
    ("c.csv", 1, CSV + ",channel,voucher", 3), ("c.csv", 2, "3,B2,7,1,2026-01-02 10:00:00,web,V1", 3),
    ("c.csv", 3, "5,B3,8,1,2026-01-03 10:00:00,shop,V2", 3),
]
ACCOUNTS = {("a.csv", 3, 1, 1, 1), ("b.json", 2, 1, 0, 1), ("empty.csv", 0, 0, 0, 0), ("c.csv", 2, 1, 1, 0)}


@pytest.fixture(scope="module")
def lines(spark):
    rows = [(f, n, line, datetime(2026, 1, day)) for f, n, line, day in LINES]
    return spark.createDataFrame(rows + rows[:1], "file_path string, line_no int, line string, modified timestamp")


def test_new_columns_are_followed_and_known_types_kept(spark, tmp_path):
    landing, location = tmp_path / "landing", str(tmp_path / "schema")
    landing.mkdir()
    steps = [('{"a": 1, "b": null}', "struct<a:bigint>"), ('{"a": "x", "b": 2.5}', "struct<a:bigint,b:double>"),
             ('{"c": ["y"]}', "struct<a:bigint,b:double,c:array<string>>")]
    for i, (text, expected) in enumerate(steps):
        (landing / f"{i}.json").write_text(text + "\n")
        for _ in range(2):
            assert follow_schema(spark, str(landing), "json", location).simpleString() == expected
