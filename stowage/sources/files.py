"""Reading landed Parquet and CSV files and stored tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

# Whole-cell texts that mean "no value" in delivered lookup files.
DEFAULT_NULL_TOKENS = ("NA", "N/A")


def read_parquet(spark: SparkSession, path: str | Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """Read Parquet files; with ``columns`` only those are scanned."""
    paths = [path] if isinstance(path, str) else list(path)
    df = spark.read.parquet(*paths)
    return df.select(*columns) if columns else df


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    null_tokens: Iterable[str] = DEFAULT_NULL_TOKENS,
) -> DataFrame:
    """Read CSV with a header row.

    With a schema no inference pass runs.  Text cells equal to one of
    ``null_tokens`` become NULL, as spreadsheet tools read them.
    """
    reader = spark.read.option("header", True).option("mode", "FAILFAST")
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return null_tokens_to_null(reader.csv(path), null_tokens)


def null_tokens_to_null(df: DataFrame, tokens: Iterable[str] = DEFAULT_NULL_TOKENS, columns: Sequence[str] | None = None) -> DataFrame:
    """Replace whole string values equal to one of ``tokens`` by NULL."""
    tokens = list(tokens)
    if not tokens:
        return df
    targets = columns or [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    return df.withColumns({c: F.when(F.col(c).isin(tokens), F.lit(None).cast("string")).otherwise(F.col(c)) for c in targets})


def read_table(spark: SparkSession, name_or_path: str) -> DataFrame:
    """A stored table: a catalog name, or a Parquet folder when it holds a '/'."""
    if "/" in name_or_path:
        return spark.read.parquet(name_or_path)
    return spark.table(name_or_path)


def table_exists(spark: SparkSession, name_or_path: str) -> bool:
    """True when the table or Parquet folder can be read."""
    if "/" not in name_or_path:
        return spark.catalog.tableExists(name_or_path)
    try:
        spark.read.parquet(name_or_path)
        return True
    except AnalysisException:
        return False


def with_row_position(df: DataFrame, file_col: str = "_file", row_col: str = "_row") -> DataFrame:
    """Add each row's source file and 0-based position within it.

    Must be applied to a DataFrame read straight from Parquet files.  The pair
    identifies a delivered row even when another row has identical values, and
    it is the same every time the file is read, so anything derived from it
    survives task retries.
    """
    meta: Column = F.col("_metadata")
    return df.withColumns({file_col: meta.getField("file_path"), row_col: meta.getField("row_index")})


def month_predicates(months: Sequence[tuple[int, int]], year_col: str = "source_year", month_col: str = "source_month") -> list[str]:
    """One SQL predicate per load month, for a partitioned database read."""
    return [f"{year_col} = {int(y)} AND {month_col} = {int(m)}" for y, m in months]


def read_jdbc_months(
    spark: SparkSession,
    url: str,
    table: str,
    months: Sequence[tuple[int, int]],
    properties: dict[str, str] | None = None,
    year_col: str = "source_year",
    month_col: str = "source_month",
) -> DataFrame:
    """Read the given load months of a database table, one Spark partition
    (and one database query) per month, so months are fetched in parallel."""
    return spark.read.jdbc(url, table, predicates=month_predicates(months, year_col, month_col), properties=properties or {})
