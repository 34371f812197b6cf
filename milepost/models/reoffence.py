"""Predict the probability that a vehicle speeds again within a week."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    exp,
    greatest,
    lit,
    log,
    log1p,
    try_divide,
    when,
)

from milepost.functions.times import utc_day
from milepost.records.passes import has_plausible_speed
from milepost.records.readings import SPEED_LIMIT, filter_with_event_time
from milepost.schemas import PLATE
from milepost.scratch import materialize


def predict_weekly_risk(violations_df: DataFrame, start: date, weeks: int) -> DataFrame:
    """Predict each plate's violation ``risk`` for the week after ``weeks`` weeks from ``start``.

    A logistic regression is trained on features from the earlier weeks and labels from the last,
    then scores the full history. The returned ``reoffended`` is the observed holdout outcome and
    is never used in training.
    """
    day = datediff(utc_day("clocked_at"), lit(start))
    excess = when(has_plausible_speed(), greatest(col("speed") - SPEED_LIMIT, lit(0)))
    df = (
        filter_with_event_time(violations_df)
        .withColumn("day", day)
        .where(col("day").between(0, 7 * weeks + 6))
    )
    daily_totals = df.groupBy(PLATE, "day").agg(
        count("*").alias("violations"), F.sum(coalesce(excess, lit(0))).alias("excess")
    )
    daily_totals = materialize(daily_totals)

    train_df = materialize(_build_plate_features(daily_totals, weeks - 1))
    features_df = _build_plate_features(daily_totals, weeks)
    if train_df.select("reoffended").distinct().count() < 2:
        # Training needs both classes; fall back to a Poisson model of past violation days.
        scored = features_df.withColumn("risk", 1 - exp(-col("days_per_week")))
    else:
        labelled = train_df.withColumn("label", col("reoffended").cast("double"))
        model = LogisticRegression(regParam=0.001, maxIter=30, tol=1e-4).fit(labelled)
        scored = model.transform(features_df).withColumn(
            "risk", vector_to_array("probability")[1]
        )
    return scored.select(PLATE, "past_violations", "reoffended", "risk")


def _build_plate_features(daily_totals: DataFrame, weeks: int) -> DataFrame:
    """Build features and a next-week label for each plate seen in the first ``weeks`` weeks.

    Features are rates, so they are comparable across histories of different lengths.
    """
    is_history = col("day") < 7 * weeks
    plate_stats = daily_totals.groupBy(PLATE).agg(
        F.sum(when(is_history, col("violations"))).alias("past_violations"),
        try_divide(count_if(is_history), lit(weeks)).alias("days_per_week"),
        F.sum(when(is_history, col("excess"))).alias("excess"),
        bool_or(~is_history & (col("day") < 7 * weeks + 7)).alias("reoffended"),
    )
    violations = col("past_violations")
    features = array(
        log("days_per_week"),
        col("days_per_week"),
        log(try_divide(violations, lit(weeks))),
        log1p(col("excess") / violations),
        # A plate seen only once is often a misread that never recurs.
        (violations == 1).cast("double"),
    )
    return plate_stats.dropna(subset="past_violations").withColumn(
        "features", array_to_vector(features)
    )
