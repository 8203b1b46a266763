"""Column statistics: exact upper median, missing-value counts, table profile."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

# A value range is finished by counting its distinct values once it holds at
# most this many values.
EXACT_RANGE_ROWS = 200_000
# Quantile cut points per narrowing pass.
NARROWING_BUCKETS = 64


def _is_floating(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, (DoubleType, FloatType))


def _missing(df: DataFrame, c: str) -> Column:
    col = F.col(c)
    return col.isNull() | F.isnan(col) if _is_floating(df, c) else col.isNull()


def _long_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_name, value)`` for every present, non-missing value, as double."""
    parts = [
        df.where(~_missing(df, c)).select(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"))
        for c in columns
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def upper_median(
    df: DataFrame,
    columns: Sequence[str],
    exact_range_rows: int = EXACT_RANGE_ROWS,
    buckets: int = NARROWING_BUCKETS,
) -> DataFrame:
    """Per column: the value at 0-based position ``floor(n / 2)`` of its sorted
    non-missing values, and ``n``.  For 1, 2, 3, 4 it is 3.

    Exact and distributed.  While a column's candidate range holds more than
    ``exact_range_rows`` values, one pass cuts it at approximate quantiles and
    counts each piece exactly; the piece holding the wanted rank becomes the new
    range.  The last range is settled by counting its distinct values.  Only
    per-piece counts and the final range's distinct values reach one task.
    A column with no non-missing value is an error.
    """
    missing_cols = [c for c in columns if c not in df.columns]
    if missing_cols:
        raise ValueError(f"missing columns: {missing_cols}")
    long = _long_values(df, columns)
    counts = {r["column_name"]: int(r["n"]) for r in long.groupBy("column_name").agg(F.count(F.lit(1)).alias("n")).collect()}
    empty = [c for c in columns if counts.get(c, 0) == 0]
    if empty:
        raise ValueError(f"no non-missing value in columns: {empty}")

    # Per column: values strictly above ``lo`` and at most ``hi`` remain; ``below``
    # values lie under the range; the wanted 1-based rank is ``rank``.
    state = {c: {"lo": None, "hi": None, "below": 0, "size": counts[c], "rank": counts[c] // 2 + 1} for c in columns}

    def in_range(c: str) -> Column:
        cond = F.col("column_name") == F.lit(c)
        if state[c]["lo"] is not None:
            cond = cond & (F.col("value") > F.lit(state[c]["lo"]))
        if state[c]["hi"] is not None:
            cond = cond & (F.col("value") <= F.lit(state[c]["hi"]))
        return cond

    settled: dict[str, float] = {}
    for _ in range(16):
        wide = [c for c in columns if c not in settled and state[c]["size"] > exact_range_rows]
        if not wide:
            break
        cond = None
        for c in wide:
            cond = in_range(c) if cond is None else cond | in_range(c)
        part = long.where(cond)
        fractions = [i / buckets for i in range(1, buckets)]
        cuts = {
            r["column_name"]: sorted(set(r["cuts"]))
            for r in part.groupBy("column_name").agg(F.percentile_approx("value", fractions, 10 * buckets).alias("cuts")).collect()
        }
        cut_map = F.create_map(*[x for c in wide for x in (F.lit(c), F.array(*[F.lit(float(v)) for v in cuts[c]]))])
        piece = F.size(F.filter(F.element_at(cut_map, F.col("column_name")), lambda b: b < F.col("value")))
        stats = (
            part.withColumn("piece", piece)
            .groupBy("column_name", "piece")
            .agg(F.count(F.lit(1)).alias("n"), F.min("value").alias("vmin"), F.max("value").alias("vmax"))
            .collect()
        )
        for c in wide:
            rows = sorted((r for r in stats if r["column_name"] == c), key=lambda r: r["piece"])
            cum = state[c]["below"]
            for r in rows:
                if cum + r["n"] >= state[c]["rank"]:
                    if r["vmin"] == r["vmax"]:
                        settled[c] = float(r["vmin"])
                    else:
                        edges = cuts[c]
                        lo = edges[r["piece"] - 1] if r["piece"] > 0 else state[c]["lo"]
                        hi = edges[r["piece"]] if r["piece"] < len(edges) else state[c]["hi"]
                        state[c].update(lo=lo, hi=hi, below=cum, size=int(r["n"]))
                    break
                cum += r["n"]

    remaining = [c for c in columns if c not in settled]
    if remaining:
        cond = None
        for c in remaining:
            cond = in_range(c) if cond is None else cond | in_range(c)
        below = F.create_map(*[x for c in remaining for x in (F.lit(c), F.lit(state[c]["below"]))])
        rank = F.create_map(*[x for c in remaining for x in (F.lit(c), F.lit(state[c]["rank"]))])
        w = Window.partitionBy("column_name").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
        found = (
            long.where(cond)
            .groupBy("column_name", "value")
            .agg(F.count(F.lit(1)).alias("n"))
            .withColumn("reach", F.element_at(below, F.col("column_name")) + F.sum("n").over(w))
            .where(F.col("reach") >= F.element_at(rank, F.col("column_name")))
            .groupBy("column_name")
            .agg(F.min("value").alias("value"))
            .collect()
        )
        settled.update({r["column_name"]: float(r["value"]) for r in found})

    spark = df.sparkSession
    rows = [(c, settled[c], counts[c]) for c in columns]
    return spark.createDataFrame(rows, "column_name string, upper_median double, non_missing bigint")


def fill_with_upper_median(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace missing values (NULL, NaN) of each column by its upper median,
    cast back to the column's type."""
    medians = {r["column_name"]: r["upper_median"] for r in upper_median(df, columns).collect()}
    return df.withColumns(
        {
            c: F.when(_missing(df, c), F.lit(medians[c]).cast(df.schema[c].dataType)).otherwise(F.col(c))
            for c in columns
        }
    )


def null_counts(df: DataFrame) -> DataFrame:
    """Per column, in schema order: ``column_name``, 1-based ``position`` and
    ``missing`` (NULL, or NaN in floating-point columns).  One aggregation pass."""
    cols = df.columns
    agg = df.agg(*[F.count_if(_missing(df, c)).alias(f"m{i}") for i, c in enumerate(cols)])
    pairs = ", ".join(f"'{c.replace(chr(39), chr(39) * 2)}', {i + 1}, m{i}" for i, c in enumerate(cols))
    return agg.selectExpr(f"stack({len(cols)}, {pairs}) as (column_name, position, missing)").select(
        "column_name", F.col("position").cast("int"), F.col("missing").cast("bigint")
    )


def profile(df: DataFrame) -> DataFrame:
    """Per column: name, position, SQL type name, table row count and
    non-missing count.  One aggregation pass."""
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("row_count")]
    aggs += [F.count_if(~_missing(df, c)).alias(f"k{i}") for i, c in enumerate(cols)]
    agg = df.agg(*aggs)
    types = [df.schema[c].dataType.simpleString() for c in cols]
    pairs = ", ".join(
        f"'{c.replace(chr(39), chr(39) * 2)}', {i + 1}, '{t}', k{i}" for i, (c, t) in enumerate(zip(cols, types))
    )
    return agg.selectExpr("row_count", f"stack({len(cols)}, {pairs}) as (column_name, position, data_type, non_missing)").select(
        "column_name",
        F.col("position").cast("int"),
        "data_type",
        F.col("row_count").cast("bigint"),
        F.col("non_missing").cast("bigint"),
    )
