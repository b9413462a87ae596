"""Fields of JSON documents stored as text.

``json_tuple`` parses a document once for several top-level fields, so a
profile is parsed twice (the document, then its ``address`` object) instead
of once per field. Paths are case-sensitive; a NULL, cut-off or non-object
document, a missing key or a JSON null gives NULL; escaped Unicode is
decoded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PROFILE_FIELDS = ["first_name", "last_name", "gender", "street", "city", "country"]


def is_json_object(doc: Column) -> Column:
    """TRUE when the text parses as a JSON object; FALSE for NULL or anything else."""
    return F.coalesce(F.json_object_keys(doc).isNotNull(), F.lit(False))


def json_path(doc: Column, path: str) -> Column:
    """The value at a dotted path (``address.country``) as text, like ``doc:address:country``."""
    return F.get_json_object(doc, "$." + path)


def profile_fields(customers: DataFrame, profile: str = "profile") -> DataFrame:
    """Add the customer-profile fields as columns and ``valid_json``.

    first_name, last_name and gender are top-level keys; street, city and
    country sit in the ``address`` object.
    """
    others = [c for c in customers.columns]
    top = customers.select(
        *others, F.json_tuple(F.col(profile), "first_name", "last_name", "gender", "address")
        .alias("first_name", "last_name", "gender", "_address"))
    full = top.select(
        *others, "first_name", "last_name", "gender",
        F.json_tuple(F.col("_address"), "street", "city", "country").alias("street", "city", "country"))
    return full.withColumn("valid_json", is_json_object(F.col(profile)))
