"""The star schema: insert-only dimensions and an incrementally loaded fact.

Dimensions are updated first, from every raw trip, valid or not.  The fact
then receives the valid trips of raw months it does not hold yet.  Surrogate
keys of dimension members are dense and never change; fact ``trip_key``
values come from each raw row's place in the stored raw files, offset above
the fact's largest key, so keys are unique, deterministic under task retries,
and computed without moving trip rows between tasks.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.operators import checks
from stowage.operators.dimensions import max_key
from stowage.operators.keys import key_by_position, number_within_groups
from stowage.plans import reports, trips
from stowage.plans.raw_load import Month, ingest_raw, load_deliveries, load_raw_months, month_filter, month_order, reload_revised
from stowage.plans.warehouse import Warehouse, new_warehouse, read_fact, read_raw
from stowage.settings import BROADCAST_ROW_LIMIT, passing_work_dir
from stowage.sinks import append_rows, materialize, overwrite_partitions, write_clustered
from stowage.sinks.writers import ROWS_PER_FILE
from stowage.sources.files import table_exists, with_row_position


@dataclass(frozen=True)
class Dimension:
    name: str
    code_col: str  # raw column holding the natural code
    id_col: str  # natural key in the dimension
    key_col: str  # surrogate key
    fact_code: str  # code column of fact-shaped rows
    label_col: str | None = None
    label: Callable[[Column], Column] | None = None

    def schema(self) -> str:
        cols = f"{self.key_col} int, {self.id_col} int"
        return cols + (f", {self.label_col} string" if self.label_col else "")


DIMENSIONS = [
    Dimension("dim_vendor", "vendorid", "vendor_id", "vendor_key", "vendor_id", "vendor_name", trips.vendor_name),
    Dimension("dim_payment_type", "payment_type", "payment_id", "payment_key", "payment_id", "payment_description", trips.payment_description),
    Dimension("dim_pickup_location", "pulocationid", "location_id", "pickup_key", "pickup_id"),
    Dimension("dim_dropoff_location", "dolocationid", "location_id", "dropoff_key", "dropoff_id"),
]
DIMENSION_BY_NAME = {d.name: d for d in DIMENSIONS}


class StarBuildRefused(RuntimeError):
    """The raw table is missing, empty or holds years outside the allowed range."""


def read_dimension(spark: SparkSession, wh: Warehouse, dim: Dimension) -> DataFrame:
    """A stored dimension, or an empty one when it was never written.

    The schema is known, so no file footer is read to infer it."""
    try:
        return spark.read.schema(dim.schema()).parquet(wh.dimension(dim.name))
    except AnalysisException:
        return spark.createDataFrame([], dim.schema())


@dataclass
class DimensionUpdate:
    added: dict[str, int]  # members added per dimension
    sizes: dict[str, int]  # members per dimension after the update


def update_dimensions(spark: SparkSession, wh: Warehouse, raw: DataFrame, names: list[str] | None = None) -> DimensionUpdate:
    """Add unseen codes of ``raw`` to each dimension.

    One plan finds the new members of all four dimensions: the distinct codes
    of one pass over the raw rows, minus the stored members, numbered above
    each dimension's largest key.  Only the per-dimension counts reach the
    driver; each dimension with new members gets one append.
    """
    dims = [d for d in DIMENSIONS if not names or d.name in names]
    stored = None
    for dim in dims:
        part = read_dimension(spark, wh, dim).select(
            F.lit(dim.name).alias("dimension"), F.col(dim.id_col).alias("code"), F.col(dim.key_col).alias("key")
        )
        stored = part if stored is None else stored.unionByName(part)
    stats = stored.groupBy("dimension").agg(F.max("key").alias("_start"), F.count(F.lit(1)).alias("_size")).collect()
    before = {r["dimension"]: int(r["_size"]) for r in stats}
    starts = spark.createDataFrame([(r["dimension"], r["_start"]) for r in stats], "dimension string, _start long")
    codes = reports.dimension_codes(raw).where(F.col("dimension").isin([d.name for d in dims]))
    fresh = codes.join(stored.select("dimension", "code"), on=["dimension", "code"], how="left_anti")
    # The new members are fixed in the shared checkpoint folder before any
    # dimension is appended to: a recomputation after a lost executor would
    # otherwise read dimensions this update has already extended.
    numbered = number_within_groups(fresh, "dimension", "code", starts, "key", max_groups=len(dims)).checkpoint(eager=True)
    counts = {r["dimension"]: r["n"] for r in numbered.groupBy("dimension").agg(F.count(F.lit(1)).alias("n")).collect()}
    for dim in dims:
        if counts.get(dim.name):
            rows = numbered.where(F.col("dimension") == dim.name)
            cols = [F.col("key").alias(dim.key_col), F.col("code").alias(dim.id_col)]
            if dim.label is not None:
                cols.append(dim.label(F.col("code")).alias(dim.label_col))
            append_rows(rows.select(*cols), wh.dimension(dim.name), known_rows=counts[dim.name])
    added = {d.name: int(counts.get(d.name, 0)) for d in dims}
    return DimensionUpdate(added=added, sizes={d.name: before.get(d.name, 0) + added[d.name] for d in dims})


def dimension_sizes(spark: SparkSession, wh: Warehouse) -> dict[str, int]:
    """Row count of every dimension, in one job."""
    parts = None
    for dim in DIMENSIONS:
        part = read_dimension(spark, wh, dim).select(F.lit(dim.name).alias("dimension"))
        parts = part if parts is None else parts.unionByName(part)
    counted = {r[0]: int(r[1]) for r in parts.groupBy("dimension").count().collect()}
    return {d.name: counted.get(d.name, 0) for d in DIMENSIONS}


def months_of(df: DataFrame) -> list[Month]:
    """Distinct load months of a table, sorted (one row per month reaches the driver)."""
    rows = df.select(*trips.PARTITION_COLUMNS).distinct().collect()
    return sorted(((r[0], r[1]) for r in rows), key=month_order)


def keyed_facts(spark: SparkSession, wh: Warehouse, raw: DataFrame, start_key: int, sizes: dict[str, int] | None = None) -> DataFrame:
    """Fact rows for the valid trips of raw rows carrying ``_file``/``_row``.

    Natural codes are swapped for surrogate keys by left joins against the
    dimensions (a missing or NULL code keeps the row with a NULL key).  A
    dimension is broadcast when its counted size is within the limit, else
    joined by shuffle.  ``trip_key`` values lie above ``start_key``.
    """
    if sizes is None or any(d.name not in sizes for d in DIMENSIONS):
        sizes = dimension_sizes(spark, wh)
    facts = trips.fact_trips(trips.valid_trips(raw), carry=["_file", "_row"])
    for dim in DIMENSIONS:
        lookup = read_dimension(spark, wh, dim).select(F.col(dim.id_col).alias(dim.fact_code), dim.key_col)
        if sizes[dim.name] <= BROADCAST_ROW_LIMIT:
            lookup = F.broadcast(lookup)
        facts = facts.join(lookup, on=dim.fact_code, how="left")
    positions = raw.select("_file", "_row")
    return key_by_position(facts, start_key, "trip_key", sizes_from=positions).select(*trips.FACT_COLUMNS)


def fact_rows(spark: SparkSession, wh: Warehouse, months: list[Month], start_key: int, sizes: dict[str, int] | None = None) -> DataFrame:
    """Fact rows for the valid raw trips of ``months``, keyed above ``start_key``."""
    raw = with_row_position(read_raw(spark, wh)).where(month_filter(months))
    return keyed_facts(spark, wh, raw, start_key, sizes)


def fact_state(spark: SparkSession, wh: Warehouse) -> tuple[list[Month], int]:
    """Load months present in the fact and its largest ``trip_key`` (0 when
    empty), from one aggregation with one row per month."""
    if not table_exists(spark, wh.fact):
        return [], 0
    rows = read_fact(spark, wh).groupBy(*trips.PARTITION_COLUMNS).agg(F.max("trip_key").alias("k")).collect()
    months = sorted(((r[0], r[1]) for r in rows), key=month_order)
    top = max((int(r["k"]) for r in rows if r["k"] is not None), default=0)
    return months, top


def raw_month_counts(spark: SparkSession, wh: Warehouse) -> dict[Month, int] | None:
    """Rows per load month of the raw table; None when the table is absent."""
    if not table_exists(spark, wh.raw_trips):
        return None
    rows = read_raw(spark, wh).groupBy(*trips.PARTITION_COLUMNS).count().collect()
    return {(r[0], r[1]): int(r[2]) for r in rows}


def fact_max_key(spark: SparkSession, wh: Warehouse) -> int:
    return fact_state(spark, wh)[1]


def append_fact_months(
    spark: SparkSession, wh: Warehouse, months: list[Month], start: int | None = None, sizes: dict[str, int] | None = None
) -> list[Month]:
    """Write fact rows for ``months`` (replacing those month partitions),
    keyed above ``start`` (default: the fact's largest key).

    Returns the months that now have rows; a month without valid trips gets
    none."""
    if not months:
        return []
    if start is None:
        start = fact_max_key(spark, wh)
    overwrite_partitions(fact_rows(spark, wh, months, start, sizes), wh.fact, trips.PARTITION_COLUMNS)
    return months_of(read_fact(spark, wh).where(month_filter(months)))


def missing_fact_months(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Raw load months with no fact row, in order."""
    raw = read_raw(spark, wh).select(*trips.PARTITION_COLUMNS).distinct()
    if not table_exists(spark, wh.fact):
        return raw.orderBy(*trips.PARTITION_COLUMNS)
    fact = read_fact(spark, wh).select(*trips.PARTITION_COLUMNS).distinct()
    return raw.join(fact, on=trips.PARTITION_COLUMNS, how="left_anti").orderBy(*trips.PARTITION_COLUMNS)


def append_missing_fact_months(
    spark: SparkSession, wh: Warehouse, raw_months: list[Month] | None = None, sizes: dict[str, int] | None = None
) -> list[Month]:
    """Add fact rows for raw months the fact lacks; a no-op when there are none.

    The month list and the largest key are fixed before the fact is written.
    """
    if raw_months is None:
        raw_months = sorted(raw_month_counts(spark, wh) or {}, key=month_order)
    done, top = fact_state(spark, wh)
    missing = sorted(set(raw_months) - set(done), key=month_order)
    return append_fact_months(spark, wh, missing, top, sizes)


@dataclass
class StarBuild:
    added_members: dict[str, int]
    added_months: list[Month]
    quality: DataFrame


def precheck(spark: SparkSession, wh: Warehouse) -> dict[Month, int]:
    """Refuse the build unless the raw table exists, has rows, and every load
    month's year lies in the allowed range.  Returns rows per raw month."""
    counts = raw_month_counts(spark, wh)
    if not counts:
        raise StarBuildRefused(f"raw table not ready: exists={counts is not None} rows=0")
    lo, hi = trips.YEAR_RANGE
    bad = [m for m in counts if m[0] is None or not lo <= m[0] <= hi]
    if bad:
        raise StarBuildRefused(f"{len(bad)} load months have a year outside {trips.YEAR_RANGE}")
    return counts


def build_star(spark: SparkSession, wh: Warehouse) -> StarBuild:
    """Precheck, update the dimensions, append missing fact months, store the fact quality report."""
    counts = precheck(spark, wh)
    update = update_dimensions(spark, wh, read_raw(spark, wh))
    months = append_missing_fact_months(spark, wh, sorted(counts, key=month_order), update.sizes)
    quality = reports.fact_quality_report(read_fact(spark, wh), "vendor_key", "payment_key")
    stored = materialize(quality, "fact_quality", "gold", path=wh.report("fact_quality"))
    return StarBuild(added_members=update.added, added_months=months, quality=stored)


def refresh_fact_months(spark: SparkSession, wh: Warehouse, months: list[Month]) -> list[Month]:
    """Rebuild the fact rows of ``months`` from the raw table.

    New codes of those months join the dimensions first.  Other months and
    their keys are untouched; the refreshed months are replaced whole, with
    keys above every existing key, and a month with no valid trip left is
    emptied.
    """
    if not months:
        return []
    raw = read_raw(spark, wh).where(month_filter(months))
    update = update_dimensions(spark, wh, raw)
    kept = {(r[0], r[1]) for r in trips.valid_trips(raw).select(*trips.PARTITION_COLUMNS).distinct().collect()}
    refreshed = append_fact_months(spark, wh, [m for m in months if m in kept], sizes=update.sizes)
    _empty_months(spark, wh.fact, read_fact(spark, wh), [m for m in months if m not in kept])
    return refreshed + [m for m in months if m not in kept]


def _empty_months(spark: SparkSession, path: str, like: DataFrame, months: list[Month]) -> None:
    """Leave no rows in the given month partitions of the table at ``path``."""
    from stowage.sinks import empty_partitions

    known = [{"source_year": y, "source_month": m} for y, m in months if y is not None and m is not None]
    if known and table_exists(spark, path):
        empty_partitions(like, path, known)


def cluster_fact(spark: SparkSession, wh: Warehouse, months: list[Month] | None = None) -> None:
    """Rewrite the fact partitioned by load month with rows ordered by pickup
    time in every file; rows and keys are unchanged.  With ``months`` only
    those partitions are read and rewritten (e.g. the months just appended).

    The rows are first copied to a new folder and the rewrite reads that copy,
    so a failure while months are swapped in loses nothing: the error names
    the folder that still holds every row.  The copy goes once the stored rows
    are counted.  The number of tasks follows the number of rows.
    """
    fact = read_fact(spark, wh)
    if months:
        fact = fact.where(month_filter(months))
    with passing_work_dir(spark, "fact-copy") as copy:
        fact.write.parquet(copy)
        rows = spark.read.schema(trips.FACT_SCHEMA).parquet(copy)
        n = rows.count()
        tasks = max(1, -(-n // ROWS_PER_FILE))
        try:
            write_clustered(rows, wh.fact, trips.PARTITION_COLUMNS, ["tpep_pickup_datetime"], ["trip_key"], tasks)
        except Exception as error:
            raise RuntimeError(f"rewriting {wh.fact} failed; all its rewritten months are kept in {copy}") from error
        written = fact_rows_stored(spark, wh, months)
        if written != n:
            raise RuntimeError(f"{wh.fact} holds {written} of {n} rewritten rows; all are kept in {copy}")


def fact_rows_stored(spark: SparkSession, wh: Warehouse, months: list[Month] | None = None) -> int:
    """Rows of the stored fact, or of some of its months."""
    fact = read_fact(spark, wh)
    return (fact.where(month_filter(months)) if months else fact).count()


def quarantine_rejected(spark: SparkSession, wh: Warehouse, months: list[Month] | None = None, raw: DataFrame | None = None) -> None:
    """Store the raw trips the fact load rejects, each with the rules it fails.

    With ``months`` only those month partitions are replaced (a month with no
    rejected rows left is emptied); without, the whole quarantine table is
    rebuilt.  Either way a rerun never duplicates rows.  The trips come from
    ``raw``, by default the stored raw table.
    """
    from stowage.operators.rules import failed_rule_names, keep_failing
    from stowage.sinks import replace_partitioned

    raw = read_raw(spark, wh) if raw is None else raw
    if months:
        raw = raw.where(month_filter(months))
    rejected = keep_failing(raw, trips.TRIP_RULES).withColumn("reasons", failed_rule_names(trips.TRIP_RULES))
    rows = rejected.select(*trips.RAW_COLUMNS, "reasons")
    if months:
        with_rejects = {(r[0], r[1]) for r in rows.select(*trips.PARTITION_COLUMNS).distinct().collect()}
        overwrite_partitions(rows, wh.rejected, trips.PARTITION_COLUMNS)
        if table_exists(spark, wh.rejected):
            _empty_months(spark, wh.rejected, spark.read.parquet(wh.rejected), [m for m in months if m not in with_rejects])
    else:
        replace_partitioned(rows, wh.rejected, trips.PARTITION_COLUMNS)


# ---------------------------------------------------------------------------
# Jobs over the delivered tables


def _ingested(spark: SparkSession, data_dir: str, name: str) -> Warehouse:
    wh = new_warehouse(spark, name)
    load_deliveries(spark, wh, trips.first_deliveries(spark, data_dir), trips.re_deliveries(spark, data_dir))
    return wh


def _built(spark: SparkSession, data_dir: str, name: str) -> Warehouse:
    wh = _ingested(spark, data_dir, name)
    build_star(spark, wh)
    return wh


def build_star_schema_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_fact(spark, _built(spark, data_dir, "star")).select(*trips.FACT_COLUMNS)


def _dimension_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    wh = new_warehouse(spark, name)
    update_dimensions(spark, wh, trips.raw_trips(spark, data_dir), [name])
    dim = DIMENSION_BY_NAME[name]
    return read_dimension(spark, wh, dim).select(*[c.split()[0] for c in dim.schema().split(", ")])


def dim_vendor_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _dimension_table(spark, data_dir, "dim_vendor")


def dim_payment_type_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _dimension_table(spark, data_dir, "dim_payment_type")


def dim_pickup_location_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _dimension_table(spark, data_dir, "dim_pickup_location")


def dim_dropoff_location_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _dimension_table(spark, data_dir, "dim_dropoff_location")


def grow_dimension_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup locations loaded from the first deliveries, then from the re-deliveries."""
    wh = new_warehouse(spark, "grow")
    dim = DIMENSION_BY_NAME["dim_pickup_location"]
    update_dimensions(spark, wh, trips.conform_raw(trips.first_deliveries(spark, data_dir)), [dim.name])
    first_max = max_key(read_dimension(spark, wh, dim), dim.key_col)
    update_dimensions(spark, wh, trips.conform_raw(trips.re_deliveries(spark, data_dir)), [dim.name])
    grown = read_dimension(spark, wh, dim)
    added_in = F.when(F.col(dim.key_col) <= F.lit(first_max), F.lit(1)).otherwise(F.lit(2)).cast("int")
    return grown.select(dim.key_col, dim.id_col, added_in.alias("added_in"))


def check_source_ready_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.source_ready(spark, _ingested(spark, data_dir, "ready").raw_trips)


def check_unique_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _built(spark, data_dir, "unique")
    parts = [checks.unique_keys(trips.zone_lookup(spark, data_dir), "taxi_zones", ["LocationID"])]
    for dim in DIMENSIONS:
        parts.append(checks.unique_keys(read_dimension(spark, wh, dim), dim.name, [dim.key_col, dim.id_col]))
    parts.append(checks.unique_keys(read_fact(spark, wh), "fact_trips", ["trip_key"]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def backfill(
    spark: SparkSession,
    wh: Warehouse,
    first: DataFrame,
    later: DataFrame | None = None,
    start_year: int = trips.SPINE_START_YEAR,
    cap_year: int = trips.SPINE_END_YEAR,
    step_years: int = 1,
) -> DataFrame:
    """Ingest ``step_years`` years at a time from ``start_year`` up to, not
    including, ``cap_year``, each after the previous one, then build the star
    once; returns raw and fact rows per load month."""
    for year in range(start_year, cap_year, step_years):
        ingest_raw(spark, wh, first, later, start_year=year, end_year=min(year + step_years, cap_year))
    build_star(spark, wh)
    return backfill_report(spark, wh)


def backfill_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each year in turn, build the star once, report rows per month."""
    wh = new_warehouse(spark, "backfill")
    return backfill(spark, wh, trips.first_deliveries(spark, data_dir), trips.re_deliveries(spark, data_dir))


def backfill_report(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Raw and fact rows per load month (both counted per month, then joined)."""
    raw = read_raw(spark, wh).groupBy(*trips.PARTITION_COLUMNS).agg(F.count(F.lit(1)).alias("raw_rows"))
    fact = read_fact(spark, wh).groupBy(*trips.PARTITION_COLUMNS).agg(F.count(F.lit(1)).alias("fact_rows"))
    return raw.join(fact, on=trips.PARTITION_COLUMNS, how="left").select(
        *trips.PARTITION_COLUMNS,
        F.col("raw_rows").cast("bigint"),
        F.coalesce(F.col("fact_rows"), F.lit(0)).cast("bigint").alias("fact_rows"),
    )


def refresh_fact_months_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Star built from the first deliveries; the re-delivered months are then
    reloaded into raw and refreshed in the fact."""
    wh = new_warehouse(spark, "refresh")
    load_raw_months(spark, wh, trips.conform_raw(trips.first_deliveries(spark, data_dir)))
    build_star(spark, wh)
    reloaded = reload_revised(spark, wh, trips.re_deliveries(spark, data_dir))
    months = [(r["source_year"], r["source_month"]) for r in reloaded.plan]
    refresh_fact_months(spark, wh, months)
    return read_fact(spark, wh).where(month_filter(months)).select(*trips.FACT_COLUMNS)


def cluster_fact_layout_job(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _built(spark, data_dir, "cluster")
    cluster_fact(spark, wh)
    return read_fact(spark, wh).select(*trips.FACT_COLUMNS)


def quarantine_rejected_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = new_warehouse(spark, "quarantine")
    quarantine_rejected(spark, wh, raw=trips.raw_trips(spark, data_dir))
    schema = f"{trips.RAW_SCHEMA}, reasons array<string>"
    return spark.read.schema(schema).parquet(wh.rejected).select(*trips.RAW_COLUMNS, "reasons")


def star_facts(spark: SparkSession, wh: Warehouse, months: list[Month] | None = None) -> DataFrame:
    """The stored fact with each surrogate key swapped back for its natural
    code (``vendor_id``, ``payment_id``, ``pickup_id``, ``dropoff_id``), the
    shape every report in ``reports`` takes.

    The dimensions are joined by broadcast after their sizes are counted, so
    fact rows are never shuffled; ``months`` prunes fact partitions.
    """
    fact = read_fact(spark, wh)
    if months:
        fact = fact.where(month_filter(months))
    sizes = dimension_sizes(spark, wh)
    for dim in DIMENSIONS:
        lookup = read_dimension(spark, wh, dim).select(dim.key_col, F.col(dim.id_col).alias(dim.fact_code))
        if sizes[dim.name] <= BROADCAST_ROW_LIMIT:
            lookup = F.broadcast(lookup)
        fact = fact.join(lookup, on=dim.key_col, how="left")
    return fact.select(
        *[d.fact_code for d in DIMENSIONS],
        *[c for c in trips.FACT_COLUMNS if c != "trip_key" and not c.endswith("_key")],
        "trip_key",
    )


def reconcile_fact_months(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Per raw load month: raw rows, rows the cleaning rules reject, fact rows,
    and whether raw - rejected equals the fact (``balanced``).

    Each side is counted per month (partial aggregation) and the three
    one-row-per-month tables are joined, so no trip row is shuffled.
    """
    raw = read_raw(spark, wh)
    counts = reports.rejected_trip_reasons(raw).select(*trips.PARTITION_COLUMNS, "raw_rows", "rejected")
    if table_exists(spark, wh.fact):
        fact = read_fact(spark, wh).groupBy(*trips.PARTITION_COLUMNS).agg(F.count(F.lit(1)).alias("fact_rows"))
        counts = counts.join(fact, on=trips.PARTITION_COLUMNS, how="full")
    else:
        counts = counts.withColumn("fact_rows", F.lit(0).cast("bigint"))
    return counts.select(
        *trips.PARTITION_COLUMNS,
        F.coalesce("raw_rows", F.lit(0)).cast("bigint").alias("raw_rows"),
        F.coalesce("rejected", F.lit(0)).cast("bigint").alias("rejected_rows"),
        F.coalesce("fact_rows", F.lit(0)).cast("bigint").alias("fact_rows"),
    ).withColumn("balanced", F.col("raw_rows") - F.col("rejected_rows") == F.col("fact_rows"))


def fact_month_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile_fact_months(spark, _built(spark, data_dir, "reconcile"))
