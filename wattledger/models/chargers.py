"""Detect meters with a car charger, using customer-reported labels as training data.

A charger switches on at full power and draws a constant load, whereas cooking and storage heaters
ramp up and fluctuate. The features count these step changes and feed a logistic regression.
"""

from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    exp,
    get,
    lag,
    lit,
    log1p,
    pmod,
)

from wattledger.functions.numbers import dot_product
from wattledger.functions.times import SLOTS_PER_DAY, epoch_slot
from wattledger.operators.readings import is_regular
from wattledger.operators.sequences import with_trailing_window
from wattledger.session import run_concurrently
from wattledger.sources.folders import materialize

# Thresholds just below a half hour of charging at 2.3 kW (socket) and 7 kW (wall box).
SOCKET_KWH = 1.0
WALL_BOX_KWH = 3.0
# A step is sustained if the next half hour differs by at most this fraction of the step size.
STEADY_SHARE = 0.15


def build_charging_features(readings: DataFrame) -> DataFrame:
    """Build a `features` array for each meter with readings, detecting steps in regular ones only.

    The features are the fraction of steps that are sustained and the log-scaled weekly counts of
    all steps, sustained steps and sustained steps of wall box size.
    """

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "is_unbroken": col("slot") - lag("slot", 2).over(window) == 2,
            "before": lag("consumption", 2).over(window),
            "after": lag("consumption").over(window),
        }

    step_kwh = col("after") - col("before")
    is_step = col("is_regular") & col("is_unbroken") & (step_kwh >= SOCKET_KWH)
    is_sustained = is_step & (
        F.abs(col("consumption") - col("after")) <= STEADY_SHARE * step_kwh
    )
    is_wall_box = is_sustained & (step_kwh >= WALL_BOX_KWH)
    weeks = count("*") / (7 * SLOTS_PER_DAY)
    features = array(
        count_if(is_sustained) / (count_if(is_step) + 1),
        *[
            log1p(count_if(flag) / weeks)
            for flag in (is_step, is_sustained, is_wall_box)
        ],
    )
    slots = readings.withColumns(
        {"is_regular": is_regular(), "slot": epoch_slot(col("start_utc"))}
    )
    return (
        with_trailing_window(
            slots, ["meter_id", "is_regular"], col("slot"), 2, build_lag_columns
        )
        .groupBy("meter_id")
        .agg(features.alias("features"))
    )


def score_charger_likelihood(
    readings: DataFrame, meters: DataFrame, num_folds: int = 5
) -> DataFrame:
    """Return the charger probability and `has_charger` label of each listed meter with readings.

    Scores are out-of-fold predictions, with folds assigned by hashing the meter ID. A meter's own
    label never leaks into its score, so the score can reveal an incorrect label.
    """
    examples = materialize(
        build_charging_features(readings)
        .join(meters.select("meter_id", "has_charger"), "meter_id")
        .withColumn("fold", pmod(F.hash("meter_id"), lit(num_folds)))
    )
    fit_tasks = [
        partial(_fit_score_expression, examples.filter(col("fold") != fold))
        for fold in range(num_folds)
    ]
    scores = array(*run_concurrently(examples.sparkSession, fit_tasks))
    return examples.select(
        "meter_id", "has_charger", get(scores, "fold").alias("charger_score")
    )


def _fit_score_expression(examples: DataFrame) -> Column:
    """Fit a logistic regression and return its predicted probability as a column expression.

    The expression reads `features`. It is a constant 0.5 unless `examples` contains both classes.
    """
    labelled = examples.filter(col("has_charger").isNotNull()).select(
        array_to_vector(col("features")).alias("features"),
        col("has_charger").cast("double").alias("label"),
    )
    min_label, max_label = labelled.select(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return lit(0.5)
    model = LogisticRegression(regParam=0.01, tol=1e-4).fit(labelled)
    weights = lit(model.coefficients.toArray().tolist())
    return 1 / (1 + exp(-dot_product(col("features"), weights) - model.intercept))
