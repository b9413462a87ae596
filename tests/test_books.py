from tidewell.plans import books
from tests.conftest import assert_same, rows_of


def test_books_silver_matches_sql(spark, medium):
    assert_same(books.books_silver(spark, medium), medium, books.BOOKS_SILVER_SQL)


def test_author_counts_state_publishes_counts(spark, medium):
    df = books.author_counts_state(spark, medium)
    assert_same(df.drop("updated_time"), medium, books.AUTHOR_COUNTS_SQL)
    assert df.select("updated_time").distinct().count() == 1


def test_scd2_history_matches_sql(spark, medium):
    assert_same(books.books_scd2_history(spark, medium), medium, books.BOOKS_SCD2_HISTORY_SQL)


def test_as_of_and_retention(spark, medium):
    assert_same(books.books_as_of(spark, medium), medium, books.BOOKS_AS_OF_SQL)
    assert_same(books.books_history_retention(spark, medium), medium, books.BOOKS_HISTORY_RETENTION_SQL)


def test_change_summary(spark, medium):
    assert_same(books.books_change_summary(spark, medium), medium, books.BOOKS_CHANGE_SUMMARY_SQL)


def test_author_counts_per_refresh(spark, medium):
    assert_same(books.author_counts_per_refresh(spark, medium), medium, books.AUTHOR_COUNTS_PER_REFRESH_SQL)


def test_open_history_equals_current_state(spark, medium):
    history = books.books_scd2_history(spark, medium)
    open_rows = history.filter("__END_AT IS NULL").drop("__START_AT", "__END_AT")
    assert rows_of(open_rows) == rows_of(books.books_silver(spark, medium))


def test_tombstones(spark, medium):
    assert_same(books.books_tombstones(spark, medium), medium, books.BOOKS_TOMBSTONES_SQL)
