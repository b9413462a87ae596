"""Customer and catalog dimension jobs: profile fields, derived web
addresses, author-name lengths and the catalog's key check."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.functions.json import PROFILE_FIELDS, profile_fields
from tidewell.functions.sql import DEFAULT_URL_PREFIX, register_name_length, register_url_function
from tidewell.operators.quality import check_key
from tidewell.sources.tables import read_table


def customer_profile_fields(spark: SparkSession, root: str) -> DataFrame:
    """The customers' JSON profiles flattened into columns, with ``valid_json``."""
    return profile_fields(read_table(spark, root, "customer_profiles")).select(
        "customer_id", *PROFILE_FIELDS, "valid_json")


def customer_homepage_url(spark: SparkSession, root: str, prefix: str = DEFAULT_URL_PREFIX) -> DataFrame:
    """A web address per customer from the email's domain, through the SQL function ``url``."""
    fn = register_url_function(spark, prefix)
    read_table(spark, root, "customer_profiles").createOrReplaceTempView("customer_profiles_src")
    return spark.sql(f"SELECT customer_id, email, {fn}(email) AS url FROM customer_profiles_src")


def author_name_length(spark: SparkSession, root: str) -> DataFrame:
    """Character length of every distinct author name, through the SQL function ``name_length``."""
    fn = register_name_length(spark)
    read_table(spark, root, "book_catalog").createOrReplaceTempView("book_catalog_src")
    return spark.sql(
        f"SELECT author, {fn}(author) AS name_length FROM book_catalog_src WHERE author IS NOT NULL GROUP BY author")


def catalog_key_check(spark: SparkSession, root: str) -> DataFrame:
    """Book ids of the catalog that are NULL or held by more than one row."""
    return check_key(read_table(spark, root, "book_catalog"), "book_id")


# Reference SQL (DuckDB over the tables as views).
CUSTOMER_PROFILE_FIELDS_SQL = """
SELECT customer_id, pj->>'$.first_name' AS first_name, pj->>'$.last_name' AS last_name, pj->>'$.gender' AS gender,
       pj->>'$.address.street' AS street, pj->>'$.address.city' AS city, pj->>'$.address.country' AS country,
       pj IS NOT NULL AS valid_json
FROM (SELECT customer_id,
             CASE WHEN (CASE WHEN json_valid(profile) THEN json_type(profile) = 'OBJECT' END) THEN profile END AS pj
      FROM customer_profiles)
"""

CUSTOMER_HOMEPAGE_URL_SQL = """
SELECT customer_id, email,
       CASE WHEN strpos(email, '@') = 0 THEN NULL ELSE 'https://www.' || split_part(email, '@', 2) END AS url
FROM customer_profiles
"""

AUTHOR_NAME_LENGTH_SQL = """
SELECT author, CAST(length(author) AS INTEGER) AS name_length FROM book_catalog WHERE author IS NOT NULL GROUP BY author
"""

CATALOG_KEY_CHECK_SQL = """
SELECT book_id, count(*) AS rows FROM book_catalog GROUP BY book_id HAVING count(*) > 1 OR book_id IS NULL
"""
