"""Named row rules: keep passing rows, list or count each row's failures."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A named predicate; a row passes when it is true.  NULL fails."""

    name: str
    check: Callable[[], Column]

    def passes(self) -> Column:
        return F.coalesce(self.check(), F.lit(False))

    def fails(self) -> Column:
        return ~self.passes()


def keep_passing(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Rows passing every rule.

    The predicates are combined as a plain conjunction (a NULL comparison drops
    the row, as in SQL), which lets simple comparisons reach the Parquet scan
    as pushed filters.
    """
    cond = None
    for r in rules:
        cond = r.check() if cond is None else cond & r.check()
    return df if cond is None else df.where(cond)


def keep_failing(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Rows failing at least one rule."""
    cond = None
    for r in rules:
        cond = r.fails() if cond is None else cond | r.fails()
    return df.where(F.lit(False) if cond is None else cond)


def failed_rule_names(rules: Sequence[Rule]) -> Column:
    """Array of the names of the rules a row fails, in rule order."""
    return F.filter(
        F.array(*[F.when(r.fails(), F.lit(r.name)) for r in rules]),
        lambda x: x.isNotNull(),
    )


def failure_counts(df: DataFrame, rules: Sequence[Rule], by: Sequence[str], prefix: str = "bad_") -> DataFrame:
    """Per group: row count, rows failing each rule, rows failing any rule.

    A single aggregation pass; counts are partial-aggregated before the
    shuffle, so a hot group costs no more than any other.
    """
    any_fail = None
    for r in rules:
        any_fail = r.fails() if any_fail is None else any_fail | r.fails()
    aggs = [F.count(F.lit(1)).alias("raw_rows")]
    aggs += [F.count_if(r.fails()).alias(f"{prefix}{r.name}") for r in rules]
    aggs.append(F.count_if(F.lit(False) if any_fail is None else any_fail).alias("rejected"))
    return df.groupBy(*by).agg(*aggs)
