"""Query entry points that run the models on a folder of input tables. Each call retrains."""

from pyspark.sql import DataFrame, SparkSession

from casedesk.models import breach, complement, handling, intake, themes
from casedesk.settings import DEFAULTS, Settings
from casedesk.sources.desk import Desk


def predict_deadline_breach(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict each recent case's risk of missing its deadline, as of when it was opened."""
    return breach.predict_deadline_breach(Desk.from_folder(spark, folder, settings))


def suggest_complement(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Suggest a complement for each recent or unlabelled case based on its text."""
    return complement.suggest_complement(Desk.from_folder(spark, folder, settings))


def predict_handling_time(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict each recent step's handling time in hours, as of when it started."""
    return handling.predict_handling_time(Desk.from_folder(spark, folder, settings))


def forecast_intake(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return two weeks of forecast and actual new case counts per process and day."""
    return intake.forecast_intake(Desk.from_folder(spark, folder, settings))


def complaint_themes(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find recurring themes in complaints and identify which are growing."""
    return themes.complaint_themes(Desk.from_folder(spark, folder, settings))


def message_themes(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find recurring themes in customers' follow-up messages and identify which are growing."""
    return themes.message_themes(Desk.from_folder(spark, folder, settings))
