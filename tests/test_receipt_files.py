"""How the receipt jobs read their files, on a few files made up for the tests."""

import re
from tidewell.sources.files import text_lines


def plan_of(df) -> str:
    return df.sparkSession._jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_lines_name_their_file_as_it_is_listed(spark, tmp_path):
    names = {"plain.txt", "a+b.txt", "a b.txt", "50%.txt", "a+b c%2B.txt"}
    for name in names:
        (tmp_path / name).write_text(name + "\n")
    assert {(r.source_file, r.value) for r in text_lines(spark, str(tmp_path)).collect()} == {(n, n) for n in names}
