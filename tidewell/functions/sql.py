"""Reusable SQL functions, registered in the session like ``CREATE FUNCTION``.

They are SQL-bodied, so Spark inlines them into the plan: a call costs
what the expression costs, with no Python in the query.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

DEFAULT_URL_PREFIX = "https://www."


def _sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def register_url_function(spark: SparkSession, prefix: str = DEFAULT_URL_PREFIX, name: str = "url") -> str:
    """``name(email [, prefix])``: the prefix followed by the email's domain.

    The domain is the text between the first and the second '@' (to the end
    if there is only one). NULL email or no '@' gives NULL. Text is used as
    stored: no trimming, case kept.
    """
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(email STRING, prefix STRING DEFAULT {_sql_string(prefix)}) "
        "RETURNS STRING RETURN CASE WHEN instr(email, '@') = 0 THEN NULL "
        "ELSE concat(prefix, get(split(email, '@'), 1)) END")
    return name


def register_name_length(spark: SparkSession, name: str = "name_length") -> str:
    """``name(text)``: number of characters (code points), spaces included; NULL gives NULL."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(name STRING) RETURNS INT RETURN char_length(name)")
    return name


def email_url(email: Column, prefix: str = DEFAULT_URL_PREFIX) -> Column:
    """The same rule as a Column expression, for DataFrame code."""
    return F.when(F.instr(email, "@") == 0, F.lit(None)).otherwise(
        F.concat(F.lit(prefix), F.get(F.split(email, "@"), 1)))
