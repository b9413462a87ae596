"""Change data capture on small feeds built here, including the classic
out-of-order example: late updates and a late update after a delete."""

import itertools

from hypothesis import given, settings, strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tidewell.operators import cdc
from tests.conftest import rows_of

# Shelf places of invented books: a late update, one after a delete, and one with a newer follower.
EXAMPLE = [
    (7, "Atlas", "hall", "INSERT", 10),
    (8, "Bestiary", "cellar", "INSERT", 11),
    (9, "Codex", "tower", "INSERT", 12),
    (9, "Codex", "vault", "UPDATE", 30),
    (9, "Codex", "attic", "UPDATE", 20),
    (7, None, None, "DELETE", 40),
    (7, "Atlas", "porch", "UPDATE", 25),
    (10, "Diary", "study", "INSERT", 12),
]
SCHEMA = "shelf_id INT, name STRING, place STRING, change STRING, moved_at INT"


def apply(spark, rows, **kw):
    df = spark.createDataFrame(rows, SCHEMA)
    return cdc.apply_changes(df, "shelf_id", "moved_at", delete_when=F.col("change") == "DELETE",
                             except_columns=["change"], **kw)


def test_type1_example(spark):
    assert rows_of(apply(spark, EXAMPLE)) == [
        (10, "Diary", "study"), (8, "Bestiary", "cellar"), (9, "Codex", "vault")]


def test_type1_one_event_per_batch(spark):
    schema = "shelf_id INT, _seq INT, _is_delete BOOLEAN, name STRING, place STRING"
    state = spark.createDataFrame([], schema)
    for row in EXAMPLE:
        batch = spark.createDataFrame([row], SCHEMA)
        state = cdc.merge_state(state, batch, "shelf_id", "moved_at",
                                delete_when=F.col("change") == "DELETE", except_columns=["change"])
        state = spark.createDataFrame(state.collect(), schema)
    current = state.filter("NOT _is_delete").drop("_seq", "_is_delete")
    assert rows_of(current) == rows_of(apply(spark, EXAMPLE))


def test_type2_example(spark):
    df = spark.createDataFrame(EXAMPLE, SCHEMA)
    hist = cdc.scd2_history(df, "shelf_id", "moved_at", delete_when=F.col("change") == "DELETE",
                            except_columns=["change"])
    got = rows_of(hist.select("shelf_id", "place", cdc.START_AT, cdc.END_AT))
    assert got == sorted([
        (7, "hall", 10, 25), (7, "porch", 25, 40), (8, "cellar", 11, None), (9, "tower", 12, 20), (9, "attic", 20, 30),
        (9, "vault", 30, None), (10, "study", 12, None)], key=repr)


def test_truncate_discards_earlier_events(spark):
    rows = EXAMPLE + [(None, None, None, "TRUNCATE", 12)]
    got = apply(spark, rows, truncate_when=F.col("change") == "TRUNCATE")
    assert rows_of(got) == [(9, "Codex", "vault")]


def test_null_sequence_is_an_error(spark):
    import pytest
    with pytest.raises(Exception, match="NULL key or sequence"):
        apply(spark, EXAMPLE + [(11, "X", "Y", "INSERT", None)]).collect()


def test_next_in_sequence_matches_a_window(spark, tmp_path):
    """One hot key, a payload column and enough rows that nothing is sampled or cached whole."""
    rows = (spark.range(300_000).select((F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 5000)).alias("k"),
                                        F.col("id").cast("string").alias("payload"), (F.xxhash64("id") % 10_000_000).alias("t"))
            .dropDuplicates(["k", "t"]))
    rows.write.parquet(f"{tmp_path}/rows")
    rows = spark.read.parquet(f"{tmp_path}/rows")
    got = cdc.next_in_sequence(rows, ["k"], "t", "after", width=250_000.0)
    want = rows.withColumn("after", F.lead("t").over(Window.partitionBy("k").orderBy("t")))
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_links_between_slices_are_not_broadcast(spark):
    rows = spark.range(200).selectExpr("id % 9 AS k", "id * 7 AS t")
    linked = cdc.next_in_sequence(rows, ["k"], "t", "after", width=50)
    assert linked.filter("after IS NOT NULL").count() == 191
    linked.collect()
    assert "Broadcast" not in linked._jdf.queryExecution().executedPlan().toString()


events = st.lists(
    st.tuples(st.integers(1, 4), st.sampled_from(["a", "b", None]), st.sampled_from(["x", "y"]),
              st.sampled_from(["INSERT", "UPDATE", "DELETE"]), st.integers(1, 6)),
    min_size=1, max_size=25)


@settings(max_examples=15, deadline=None)
@given(events, st.randoms(use_true_random=False))
def test_type1_ignores_order_batching_and_replay(spark, rows, rnd):
    want = rows_of(apply(spark, rows))
    shuffled = list(rows)
    rnd.shuffle(shuffled)
    replayed = shuffled + shuffled[: len(shuffled) // 2]
    assert rows_of(apply(spark, replayed)) == want
    schema = "shelf_id INT, _seq INT, _is_delete BOOLEAN, name STRING, place STRING"
    state = spark.createDataFrame([], schema)
    for chunk in itertools.batched(replayed, 7):
        batch = spark.createDataFrame(list(chunk), SCHEMA)
        state = cdc.merge_state(state, batch, "shelf_id", "moved_at",
                                delete_when=F.col("change") == "DELETE", except_columns=["change"])
    assert rows_of(state.filter("NOT _is_delete").drop("_seq", "_is_delete")) == want
