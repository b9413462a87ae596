import pytest

from tidewell.plans import author_revenue, customers, orders, sales
from tests.conftest import assert_same, rows_of

CASES = [
    (orders.orders_cleaned, orders.ORDERS_CLEANED_SQL),
    (orders.order_items_exploded, orders.ORDER_ITEMS_EXPLODED_SQL),
    (orders.orders_per_country, orders.ORDERS_PER_COUNTRY_SQL),
    (orders.customer_order_activity, orders.CUSTOMER_ORDER_ACTIVITY_SQL),
    (orders.orders_unmatched_customers, orders.ORDERS_UNMATCHED_CUSTOMERS_SQL),
    (orders.daily_orders, orders.DAILY_ORDERS_SQL),
    (orders.orders_late_arrivals, orders.ORDERS_LATE_ARRIVALS_SQL),
    (orders.orders_key_check, orders.ORDERS_KEY_CHECK_SQL),
    (orders.orders_expectation_report, orders.ORDERS_EXPECTATION_REPORT_SQL),
    (orders.orders_violation_counts, orders.ORDERS_EXPECTATION_REPORT_SQL),
    (orders.orders_expect_fail, orders.ORDERS_EXPECT_FAIL_SQL),
    (orders.orders_quality_per_refresh, orders.ORDERS_QUALITY_PER_REFRESH_SQL),
    (orders.orders_parquet_in_place, orders.ORDERS_PARQUET_IN_PLACE_SQL),
    (orders.orders_avro_round_trip, orders.ORDERS_ROUND_TRIP_SQL),
    (orders.orders_orc_round_trip, orders.ORDERS_ROUND_TRIP_SQL),
    (sales.order_items_book_version, sales.ORDER_ITEMS_BOOK_VERSION_SQL),
    (sales.books_bought_together, sales.BOOKS_BOUGHT_TOGETHER_SQL),
    (author_revenue.author_revenue_changes, author_revenue.AUTHOR_REVENUE_CHANGES_SQL),
    (sales.books_sales, sales.BOOKS_SALES_SQL),
    (sales.book_units_sold, sales.BOOK_UNITS_SOLD_SQL),
    (sales.author_revenue, sales.AUTHOR_REVENUE_SQL),
    (sales.category_sales, sales.CATEGORY_SALES_SQL),
    (sales.sales_per_title, sales.SALES_PER_TITLE_SQL),
    (customers.customer_profile_fields, customers.CUSTOMER_PROFILE_FIELDS_SQL),
    (customers.customer_homepage_url, customers.CUSTOMER_HOMEPAGE_URL_SQL),
    (customers.author_name_length, customers.AUTHOR_NAME_LENGTH_SQL),
    (customers.catalog_key_check, customers.CATALOG_KEY_CHECK_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, medium, job, sql):
    assert_same(job(spark, medium), medium, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_on_odd_rows(spark, job, sql):
    import os
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_same(job(spark, odd), odd, sql)
