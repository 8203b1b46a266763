"""Writing tables.

Options are set per write, never on the shared session.  Partitioned writes
replace only the partitions present in the written rows
(``partitionOverwriteMode=dynamic``), so writing a month again replaces that
month alone and an empty write clears nothing.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def gather_partitions(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Bring the rows of each partition together, in tasks of bounded size.

    A partitioned write sorts every task's rows and writes a file for each
    partition it meets.  After this shuffle, adaptive execution splits large
    partitions and joins small ones, so neither a task's memory nor the number
    of small files grows with the input.
    """
    return df.hint("rebalance", *[F.col(c) for c in partition_cols])


def overwrite_partitions(
    df: DataFrame,
    path: str,
    partition_cols: Sequence[str],
    max_records_per_file: int | None = None,
    cluster_tasks: int | None = None,
) -> None:
    """Replace the partitions of ``path`` that ``df`` has rows for; keep the rest.

    The rows are gathered by partition first (see :func:`gather_partitions`);
    a month holding a third of all rows is still written by many tasks.  With
    ``cluster_tasks`` that many tasks take ranges of the partition columns and
    a row hash instead.  Each partition is swapped in when the job commits.
    """
    if cluster_tasks:
        spread = F.xxhash64(*[F.col(c) for c in df.columns])
        df = df.repartitionByRange(cluster_tasks, *partition_cols, spread)
    else:
        df = gather_partitions(df, partition_cols)
    writer = (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
    )
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    writer.parquet(path)


# Rows per file when a write knows how many rows it holds.
ROWS_PER_FILE = 1_000_000


def replace_partitioned(df: DataFrame, path: str, partition_cols: Sequence[str]) -> None:
    """Replace the whole table at ``path`` with ``df``, partitioned."""
    df = gather_partitions(df, partition_cols)
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*partition_cols).parquet(path)


def append_rows(df: DataFrame, path: str, partition_cols: Sequence[str] = (), known_rows: int | None = None) -> None:
    """Append ``df`` to the Parquet table at ``path``.

    With ``known_rows`` (a count taken before the write) the rows are spread
    over one task per ``ROWS_PER_FILE`` rows, so a small append writes one
    file rather than one per upstream partition.
    """
    if known_rows is not None:
        df = df.repartition(max(1, -(-known_rows // ROWS_PER_FILE)))
    elif partition_cols:
        df = gather_partitions(df, partition_cols)
    writer = df.write.mode("append")
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.parquet(path)


def replace_table(df: DataFrame, path: str, max_records_per_file: int | None = None) -> None:
    """Replace the whole Parquet table at ``path`` with ``df``.

    ``max_records_per_file`` bounds every written file, the last partial batch
    included.
    """
    writer = df.write.mode("overwrite")
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    writer.parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Replace ``path`` with ``df`` as CSV files with a header row."""
    df.write.mode("overwrite").option("header", True).csv(path)


def export_table(df: DataFrame, fmt: str, options: Mapping[str, str], mode: str = "overwrite") -> None:
    """Write ``df`` through any data source, e.g. ``jdbc`` with ``url``,
    ``dbtable`` and ``batchsize``; the default mode replaces the target."""
    df.write.format(fmt).options(**dict(options)).mode(mode).save()


def write_clustered(
    df: DataFrame,
    path: str,
    partition_cols: Sequence[str],
    order_cols: Sequence[str],
    tiebreak_cols: Sequence[str] = (),
    files_hint: int | None = None,
) -> None:
    """Write ``df`` partitioned by ``partition_cols`` with rows ordered by
    ``order_cols`` inside every file.

    A range repartition on the partition, order and tie-break columns splits
    each partition into contiguous slices of the order column, so a hot
    partition spreads over many tasks, and a unique tie-break column keeps
    even a run of identical order values from landing in one task.  Each file
    then covers a narrow range, so Parquet min/max statistics let range reads
    skip most row groups.  Only the partitions present in ``df`` are replaced.
    """
    n = files_hint or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [*partition_cols, *order_cols, *tiebreak_cols]
    ordered = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    (
        ordered.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def ensure_table(df_or_schema, path: str) -> bool:
    """Create an empty Parquet table at ``path`` with the given DataFrame's or
    DDL schema when none exists; returns True when it was created."""
    from pyspark.errors import AnalysisException
    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession()
    try:
        spark.read.parquet(path)
        return False
    except AnalysisException:
        pass
    empty = df_or_schema.limit(0) if isinstance(df_or_schema, DataFrame) else spark.createDataFrame([], df_or_schema)
    empty.write.mode("ignore").parquet(path)
    return True


# How each model layer is stored unless a model says otherwise.
LAYER_MATERIALIZATION = {"bronze": "table", "silver": "view", "gold": "table"}


def materialize(df: DataFrame, name: str, layer: str, path: str | None = None, kind: str | None = None) -> DataFrame:
    """Store a model as a table (Parquet at ``path``) or as a temporary view
    named ``name``, by its layer's default unless ``kind`` overrides it.
    Returns the stored model as a DataFrame."""
    kind = kind or LAYER_MATERIALIZATION[layer]
    if kind == "view":
        df.createOrReplaceTempView(name)
        return df.sparkSession.table(name)
    if path is None:
        raise ValueError(f"table model {name} needs a path")
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def empty_partitions(df: DataFrame, path: str, partition_values: Sequence[Mapping[str, object]]) -> None:
    """Replace each listed partition of the table at ``path`` with no rows.

    A dynamic partition overwrite only replaces partitions that receive rows;
    this overwrites the given partitions' folders with an empty result (with
    ``df``'s data columns as schema), one write per partition.
    """
    partition_cols = list(partition_values[0]) if partition_values else []
    empty = df.drop(*partition_cols).limit(0)
    for values in partition_values:
        folder = "/".join(f"{c}={v}" for c, v in values.items())
        empty.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{folder}")
