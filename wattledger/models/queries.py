"""Query entry points that run the models on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from wattledger.analytics.fleet import load_curve
from wattledger.models import chargers, end_uses, forecasts, habits, shapes
from wattledger.operators.days import select_daily_totals
from wattledger.sources.dataset import Dataset


def similar_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each meter's five approximate nearest neighbours by daily load shape."""
    return shapes.find_similar_meters(
        shapes.compute_load_shapes(Dataset(spark, data_dir).readings())
    )


def load_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group meters into six clusters by daily load shape."""
    return shapes.cluster_load_shapes(
        shapes.compute_load_shapes(Dataset(spark, data_dir).readings())
    )


def forecast_daily_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the daily forecast against each meter's latest week of totals."""
    return forecasts.backtest_days(select_daily_totals(Dataset(spark, data_dir).days()))


def forecast_next_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each meter's consumption for the seven days after its latest stored day."""
    return forecasts.forecast_next_days(
        select_daily_totals(Dataset(spark, data_dir).days())
    )


def forecast_fleet_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the half-hourly forecast against the latest week of mean fleet load."""
    return forecasts.backtest_slots(load_curve(Dataset(spark, data_dir).readings()))


def detect_car_chargers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each meter's probability of charging a car, training on other customers' labels."""
    dataset = Dataset(spark, data_dir)
    return chargers.score_charger_likelihood(dataset.readings(), dataset["meters"])


def estimate_long_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute gaps of up to a week, plus the 15th of each month as a holdout for evaluation."""
    return habits.fill_long_gaps(Dataset(spark, data_dir).readings())


def split_load_by_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each meter's daily consumption into standby, heating, car charging and other use."""
    dataset = Dataset(spark, data_dir)
    return end_uses.disaggregate_end_uses(dataset.readings(), dataset["meters"])
