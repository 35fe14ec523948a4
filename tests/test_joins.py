import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, count, count_distinct, xxhash64

from clubtally.operators.joins import join_many_to_many, join_dimension, join_children
from clubtally.operators.rows import fits_broadcast, repeat_rows
from clubtally.operators.skew import KeyProfile, find_hot_keys
from clubtally.operators.sieve import split_by_bloom_filter
from tests.support import largest_task_share, settings, tuples


@pytest.fixture(autouse=True)
def many_tasks(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        yield


@pytest.fixture
def facts(spark):
    """Return a skewed fact table: a third of the rows have key 7 and a third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 1000 END"
    return spark.range(60_000).selectExpr("id", f"{key_expr} AS key")


@pytest.fixture
def dimension(spark):
    return spark.range(5, 1100).selectExpr("id AS key", "id * 2 AS value")


def test_find_hot_keys_returns_only_skewed_keys(facts):
    hash_by_key = dict(facts.select("key", xxhash64("key")).distinct().collect())
    assert {key.hash for key in find_hot_keys(["key"], facts)} == {
        hash_by_key[7],
        hash_by_key[None],
    }
    assert find_hot_keys(["id"], facts) == []
    assert find_hot_keys(["key"], facts.where("false")) == []


@pytest.mark.parametrize(("n_sampled", "n_heavy"), [(25, 1), (15, 0)])
def test_hot_key_is_detected_when_slightly_undersampled(spark, n_sampled, n_heavy):
    """One salt bucket corresponds to 30 of the 1,920 sampled rows."""
    sample_df = spark.range(1_920).selectExpr(f"greatest(id, {n_sampled - 1}) AS key")
    assert (
        len(find_hot_keys(["key"], KeyProfile(["key"], lambda: sample_df))) == n_heavy
    )


def test_fits_broadcast_accepts_only_small_tables(spark, dimension):
    assert fits_broadcast(dimension)
    assert not fits_broadcast(spark.range(10**9))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_dimension_join_matches_plain_join(facts, dimension, no_broadcast, how):
    assert tuples(join_dimension(facts, dimension, "key", how)) == tuples(
        facts.join(dimension, "key", how)
    )


def test_salted_dimension_join_balances_hot_and_null_keys(
    facts, dimension, no_broadcast
):
    assert largest_task_share(facts.join(dimension, "key", "left")) > 1 / 3
    assert largest_task_share(join_dimension(facts, dimension, "key", "left")) < 1 / 6


def test_many_to_many_join_salts_keys_by_output_size(spark, no_broadcast):
    left_df = spark.range(30_000).selectExpr(
        "id AS a", "if(id % 50 = 0, -1, id) AS key"
    )
    right_df = left_df.withColumnRenamed("a", "b")
    joined_df = join_many_to_many(left_df, right_df, "key")
    checksum = [count("*"), bit_xor(xxhash64("a", "b"))]
    assert (
        joined_df.agg(*checksum).first()
        == left_df.join(right_df, "key").agg(*checksum).first()
    )
    assert largest_task_share(joined_df) < 1 / 5


def test_many_to_many_join_salts_skewed_right_side_instead_of_replicating_it(
    facts, dimension, no_broadcast
):
    joined_df = join_many_to_many(dimension, facts, "key")
    assert tuples(joined_df) == tuples(dimension.join(facts, "key"))
    assert largest_task_share(joined_df) < 1 / 5


def test_join_children_matches_left_join(facts, dimension, no_broadcast):
    joined_df = join_children(dimension, facts, "key")
    assert tuples(joined_df) == tuples(dimension.join(facts, "key", "left"))


def test_repeat_rows_distributes_large_count_across_tasks(spark, no_broadcast):
    df = spark.range(3).selectExpr("id", "array(0, 2, 500001)[int(id)] AS times")
    repeated_df = repeat_rows(df, "times", "copy_no")
    summary_df = repeated_df.groupBy("id").agg(
        count("*"), count_distinct("copy_no"), F.max("copy_no")
    )
    assert tuples(summary_df) == [(1, 2, 2, 2), (2, 500_001, 500_001, 500_001)]
    assert largest_task_share(repeated_df) < 1 / 5


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    matched, unmatched = map(
        tuples,
        split_by_bloom_filter(spark.range(20_000), spark.range(0, 20_000, 10), "id"),
    )
    assert sorted(matched + unmatched) == [(key,) for key in range(20_000)]
    assert not any(key % 10 == 0 for (key,) in unmatched) and len(matched) < 2_300
