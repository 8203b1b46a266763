"""Predicting how long a trip will last from what is known at its pickup.

A linear model over all learning trips: the planned distance with bends, its
pace at different times of the week, and the trip's codes hashed into a fixed
number of columns, so unseen zones or vendors need no new model.  Fitting is one pass
that sums a small matrix, whatever the number of trips.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher, SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.plans import trips
from stowage.settings import new_work_dir

# Miles at which the pace may change; hours of one time slot; columns for hashed codes.
BENDS = (0, 1, 2, 4, 8, 16, 32)
SLOT_HOURS = 3
CODE_COLUMNS = 512
LEARN_UNTIL = 2016

CODES = ["vendor_id", "ratecodeid", "passenger_count", "pickup_id", "dropoff_id"]


def _features() -> tuple[str, list[str]]:
    """SQL that adds the numeric features, and their names."""
    miles = "coalesce(trip_distance, 0D)"
    slot = f"(CASE WHEN weekday(tpep_pickup_datetime) > 4 THEN 1 ELSE 0 END * 24 + hour(tpep_pickup_datetime)) div {SLOT_HOURS}"
    parts = {f"beyond_{b}": f"greatest({miles} - {b}, 0D)" for b in BENDS}
    parts |= {f"slot_{s}": f"CASE WHEN {slot} = {s} THEN {miles} ELSE 0D END" for s in range(48 // SLOT_HOURS)}
    parts |= {f"code_{c}": f"coalesce(CAST({c} AS STRING), 'none')" for c in CODES}
    return "SELECT *, " + ", ".join(f"{sql} AS {name}" for name, sql in parts.items()) + " FROM __THIS__", list(parts)


def known_trips(raw: DataFrame) -> DataFrame:
    """Fact trips with all that the model reads, from raw-shaped rows."""
    return trips.fact_trips(trips.valid_trips(raw), carry=["ratecodeid"])


def fit_durations(facts: DataFrame, path: str) -> None:
    """Learn from ``facts`` (see :func:`known_trips`) and store the model in the new folder ``path``."""
    if facts.isEmpty():
        raise ValueError("no trips to learn from")
    sql, names = _features()
    codes = [n for n in names if n.startswith("code_")]
    stages = [
        SQLTransformer(statement=sql),
        FeatureHasher(inputCols=codes, outputCol="codes", numFeatures=CODE_COLUMNS, categoricalCols=codes),
        VectorAssembler(inputCols=[*[n for n in names if n not in codes], "codes"], outputCol="features"),
        LinearRegression(labelCol="trip_duration_minutes", solver="normal", regParam=0.01),
    ]
    Pipeline(stages=stages).fit(facts).write().save(path)


def predict_durations(spark: SparkSession, path: str, facts: DataFrame) -> DataFrame:
    """Add ``predicted_minutes`` to ``facts`` by the model stored in ``path``.

    Predictions stay within the durations that a valid trip can have.  Null or
    unseen codes count as one more code.
    """
    found = PipelineModel.load(path).transform(facts)
    minutes = F.least(F.greatest("prediction", F.lit(float(trips.MIN_MINUTES))), F.lit(float(trips.MAX_MINUTES)))
    return found.select(*facts.columns, minutes.alias("predicted_minutes"))


def predict_trip_duration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn from the trips up to 2016 and predict all later ones with the stored model."""
    facts = known_trips(trips.raw_trips(spark, data_dir))
    path = new_work_dir(spark, "duration-model")
    fit_durations(facts.where(F.col("source_year") <= LEARN_UNTIL), path)
    later = predict_durations(spark, path, facts.where(F.col("source_year") > LEARN_UNTIL))
    return later.select(
        *trips.PARTITION_COLUMNS,
        "tpep_pickup_datetime",
        F.col("pickup_id").alias("pickup_location"),
        F.col("dropoff_id").alias("dropoff_location"),
        "trip_distance",
        F.col("trip_duration_minutes").alias("duration_minutes"),
        "predicted_minutes",
    )
