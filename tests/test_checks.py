"""Data tests report offending values and counts; NULL is not tested."""

from stowage.operators import checks


def test_relationship_ignores_null_and_repeated_parents(spark):
    child = spark.createDataFrame([(1,), (2,), (2,), (None,), (9,)], "loc int")
    parent = spark.createDataFrame([(1,), (1,), (2,)], "id int")
    assert [tuple(r) for r in checks.relationship(child, "loc", parent, "id").collect()] == [(9, 1)]


def test_accepted_values(spark):
    df = spark.createDataFrame([(0,), (10,), (11,), (11,), (None,), (-1,)], "p int")
    assert sorted(tuple(r) for r in checks.accepted_values(df, "p", range(0, 11)).collect()) == [(-1, 1), (11, 2)]


def test_not_null_counts(spark):
    df = spark.createDataFrame([(1, None), (None, None)], "a int, b int")
    assert [tuple(r) for r in checks.not_null(df, ["a", "b"]).collect()] == [("a", 1, False), ("b", 2, False)]


def test_unique_keys_lists_repeats_and_nulls(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,), (None,)], "k int")
    got = sorted((r["key_value"] is None, r["key_value"], r["occurrences"]) for r in checks.unique_keys(df, "t", ["k"]).collect())
    assert got == [(False, 1, 2), (True, None, 2)]


def test_value_range_counts_months(spark):
    df = spark.createDataFrame([(2015, 1), (2015, 1), (2014, 2), (None, 3)], "source_year int, source_month int")
    r = checks.value_range(df, "source_year", 2015, 2025, unit=["source_year", "source_month"]).first()
    assert (r["months"], r["failing_months"], r["passed"]) == (3, 2, False)


def test_source_ready_when_absent(spark, scratch_dir):
    r = checks.source_ready(spark, scratch_dir + "/no-such-table").first()
    assert (r["table_exists"], r["row_count"], r["ready"]) == (False, 0, False)
