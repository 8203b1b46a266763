"""Surrogate keys: dense dimension keys, positional fact keys, insert-only growth."""

import os

from stowage.operators.dimensions import distinct_codes, max_key, new_members


def test_dimension_growth_keeps_existing_keys(spark):
    empty = spark.createDataFrame([], "vendor_key int, vendor_id int")
    first = new_members(empty, spark.createDataFrame([(2,)], "vendor_id int"), "vendor_id", "vendor_key")
    assert [tuple(r) for r in first.collect()] == [(1, 2)]
    existing = first
    grown = new_members(existing, spark.createDataFrame([(1,), (2,)], "vendor_id int"), "vendor_id", "vendor_key")
    assert [tuple(r) for r in grown.collect()] == [(2, 1)]
    after = existing.unionByName(grown)
    assert new_members(after, spark.createDataFrame([(1,), (2,)], "vendor_id int"), "vendor_id", "vendor_key").count() == 0
    assert max_key(after, "vendor_key") == 2


def test_distinct_codes_round_before_distinct(spark):
    df = spark.createDataFrame([(2.0,), (2.4,), (2.5,), (3.5,), (None,)], "c float")
    assert sorted(r[0] for r in distinct_codes(df, "c", "id").collect()) == [2, 4]
