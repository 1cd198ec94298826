import pytest
from pyspark.sql import functions as F

from tabulab.operators.joins import (
    BROADCAST_BYTES_CONF,
    fits_broadcast,
    filter_known_keys,
    lookup_join,
    full_outer_join_all,
    expand_group_levels,
)
from tests.support import settings, collect_sorted, table


@pytest.fixture
def facts(spark):
    """Return a skewed fact table in which a third of the rows have key 1 and some have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 1 WHEN id % 100 != 1 THEN id END AS key"
    return spark.range(30_000, numPartitions=8).selectExpr(key_expr, "id")


@pytest.fixture
def lookup(spark):
    return spark.range(1, 30_000, 2).selectExpr("id AS key", "-id AS found")


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_large_lookup_join_matches_regular_join(facts, lookup, no_broadcast, how):
    actual = lookup_join(facts, lookup, ["key"], how)
    expected = facts.join(lookup, "key", how)
    assert actual.columns == expected.columns
    assert collect_sorted(actual) == collect_sorted(expected)


def test_skewed_key_is_split_across_partitions(spark, facts, lookup, no_broadcast):
    # Scale the AQE skew join thresholds down to the size of this table.
    skew_conf = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    partitioned_lookup = lookup.groupBy("key").max("found")
    with settings(spark, skew_conf):
        joined = lookup_join(facts, partitioned_lookup, ["key"]).checkpoint()
    partition_counts = joined.filter("key = 1").groupBy(F.spark_partition_id()).count()
    assert partition_counts.agg(F.max("count")).first()[0] < 2_000


def test_chained_large_lookups_compute_fact_table_once(
    spark, facts, lookup, no_broadcast
):
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    first_join = lookup_join(
        facts.mapInArrow(count_rows, facts.schema), lookup, ["key"]
    )
    second_join = lookup_join(first_join, lookup.toDF("id", "also_found"), ["id"])
    assert len(second_join.toArrow()) == row_counter.value == 30_000


def test_fits_broadcast_counts_string_bytes(spark):
    with settings(spark, {BROADCAST_BYTES_CONF: "1000"}):
        assert fits_broadcast(table(spark, "x string", "short", None))
        assert not fits_broadcast(table(spark, "x string", "long" * 300))


def test_lookup_join_without_keys_adds_single_row_to_every_fact(spark):
    facts = table(spark, "x int", 1, 2)
    assert collect_sorted(lookup_join(facts, table(spark, "y int", 7), [])) == [
        (1, 7),
        (2, 7),
    ]
    assert collect_sorted(lookup_join(facts, table(spark, "y int"), [])) == [
        (1, None),
        (2, None),
    ]
    assert lookup_join(facts, table(spark, "y int"), [], "inner").isEmpty()


def test_filter_known_keys_does_not_duplicate_rows(spark):
    matched = filter_known_keys(
        table(spark, "k int", 1, 1, 2, None), table(spark, "k int", 1, 1, None), "k"
    )
    assert collect_sorted(matched) == [(1,), (1,)]


def test_full_outer_join_all_keeps_unmatched_rows(spark):
    left = table(spark, "k int, a int", (1, 10), (2, None))
    right = table(spark, "k int, b int", (1, 11), (3, 33))
    joined = full_outer_join_all(["k"], left, right)
    assert collect_sorted(joined) == [(1, 10, 11), (2, None, None), (3, None, 33)]


def test_expand_group_levels_includes_levels_from_all_pages(spark, no_broadcast):
    expanded = expand_group_levels(table(spark, "x int", 1, 2), spark.range(3000), "id")
    assert collect_sorted(expanded) == [
        (x, level) for x in (1, 2) for level in range(3000)
    ]
