"""Loading a landing folder in which some monthly files may be damaged.

Every expected month has one file, a single Parquet file or a folder of parts.
Footers are judged one file at a time.  Files that look sound are loaded
together; when reading them fails, they are halved until the damaged ones stand
alone, so one bad file costs a few more jobs and never another month.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from stowage.plans import trips
from stowage.plans.raw_load import load_raw_months, stored_counts
from stowage.plans.warehouse import Warehouse
from stowage.sinks import materialize
from stowage.sources.deliveries import union_drifting

FILE_TEMPLATE = "trips_{year:04d}-{month:02d}.parquet"
LOADED, MISSING, UNREADABLE, MISSING_COLUMN, BAD_VALUE = "loaded", "missing", "unreadable", "missing column", "bad value"

# Spark's names for errors that come from a file's bytes, and from its values.
_DAMAGE = ("FAILED_READ_FILE", "ParquetDecodingException", "CANNOT_READ_FILE_FOOTER", "is not a Parquet file", "CRC checksum")
_VALUES = ("CAST_OVERFLOW", "CAST_INVALID_INPUT", "NUMERIC_VALUE_OUT_OF_RANGE", "ARITHMETIC_OVERFLOW")


@dataclass(frozen=True)
class MonthFile:
    year: int
    month: int
    path: str
    schema: StructType


def _read(spark: SparkSession, path: str) -> DataFrame:
    """A file read strictly: damage is an error whatever the session tolerates."""
    strict = {"ignoreCorruptFiles": "false", "ignoreMissingFiles": "false", "parquet.page.verify-checksum.enabled": "true"}
    return spark.read.options(**strict).parquet(path)


def open_month(spark: SparkSession, path: str, year: int, month: int) -> MonthFile | str:
    """The month's file, or why it cannot be loaded as far as its footer tells."""
    try:
        schema = _read(spark, path).schema
    except AnalysisException as error:
        return MISSING if error.getCondition() == "PATH_NOT_FOUND" else UNREADABLE
    except (PySparkException, Py4JJavaError):
        return UNREADABLE
    present = {name.lower() for name in schema.names}
    return MonthFile(year, month, path, schema) if all(c.lower() in present for c in trips.SOURCE_COLUMNS) else MISSING_COLUMN


def _texts(file: MonthFile) -> list[str]:
    """Kept columns that the file holds as text; all of them should be numbers or times."""
    types = {f.name.lower(): f.dataType for f in file.schema.fields}
    return [c for c in trips.SOURCE_COLUMNS if isinstance(types[c.lower()], StringType)]


def _rows(spark: SparkSession, files: list[MonthFile]) -> DataFrame:
    """Delivered rows of the files; text that is no number or time becomes NULL."""
    frames = []
    for file in files:
        texts = _texts(file)
        kinds = {c: "timestamp_ntz" if trips.RAW_TYPES[c.lower()] == "timestamp_ntz" else "double" for c in texts}
        columns = [F.col(c).try_cast(kinds[c]).alias(c) if c in kinds else F.col(c).alias(c) for c in trips.SOURCE_COLUMNS]
        wrong = [F.col(c).isNotNull() & F.col(c).try_cast(k).isNull() for c, k in kinds.items()]
        name = F.lit(FILE_TEMPLATE.format(year=file.year, month=file.month)).alias(trips.FILE_COLUMN)
        frames.append(_read(spark, file.path).select(*columns, name, reduce(or_, wrong, F.lit(False)).alias("wrong")))
    return union_drifting(frames)


def _apart(files: list[MonthFile], work: Callable[[list[MonthFile]], None]) -> dict[MonthFile, str]:
    """Do ``work`` for all files; returns the files that make it fail, and why."""
    if not files:
        return {}
    try:
        work(files)
        return {}
    except (PySparkException, Py4JJavaError) as error:
        told = str(error)
        reason = UNREADABLE if any(s in told for s in _DAMAGE) else BAD_VALUE if any(s in told for s in _VALUES) else None
        if reason is None:
            raise
    if len(files) == 1:
        return {files[0]: reason}
    half = len(files) // 2
    return _apart(files[:half], work) | _apart(files[half:], work)


def load_landing(
    spark: SparkSession,
    wh: Warehouse,
    landing_dir: str,
    start_year: int = trips.SPINE_START_YEAR,
    end_year: int = trips.SPINE_END_YEAR,
    template: str = FILE_TEMPLATE,
) -> DataFrame:
    """Load every month of ``[start_year, end_year)`` whose file is sound.

    A month loads whole or not at all; other files in the folder are ignored.
    Returns, and stores as the report ``landed_months``, one row per month:
    ``source_year``, ``source_month``, ``status`` and ``rows_loaded``, the rows
    the raw table holds of a loaded month.  ``status`` is ``loaded``,
    ``missing`` (no file), ``unreadable``, ``missing column`` or ``bad value``
    (text that is no number in a number column, or a number out of range).
    Run it again after a file is repaired: that month loads, and months with
    all their rows stored are not written again.
    """
    months = [(y, m) for y in range(start_year, end_year) for m in range(1, 13)]
    opened = {m: open_month(spark, f"{landing_dir.rstrip('/')}/{template.format(year=m[0], month=m[1])}", *m) for m in months}
    status = {m: found for m, found in opened.items() if isinstance(found, str)}
    files = [found for found in opened.values() if isinstance(found, MonthFile)]

    # Only files that hold numbers as text need a look at their values first.
    wrong: set[str] = set()

    def look(some: list[MonthFile]) -> None:
        found = _rows(spark, some).where("wrong").select(trips.FILE_COLUMN).distinct()
        wrong.update(r[0] for r in found.collect())

    failed = _apart([f for f in files if _texts(f)], look)
    failed |= {f: BAD_VALUE for f in files if FILE_TEMPLATE.format(year=f.year, month=f.month) in wrong}
    sound = [f for f in files if f not in failed]
    failed |= _apart(sound, lambda some: load_raw_months(spark, wh, trips.conform_raw(_rows(spark, some).drop("wrong"))))
    status |= {(f.year, f.month): reason for f, reason in failed.items()}

    stored = {(r["source_year"], r["source_month"]): r["n"] for r in stored_counts(spark, wh).collect()}
    rows = [(y, m, status.get((y, m), LOADED), 0 if (y, m) in status else stored.get((y, m), 0)) for y, m in months]
    report = spark.createDataFrame(rows, "source_year int, source_month int, status string, rows_loaded bigint")
    return materialize(report, "landed_months", "gold", path=wh.report("landed_months"))
