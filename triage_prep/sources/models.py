"""Helpers for the served models table."""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from triage_prep.sources.tables import collect_config_rows

MAX_SERVED_MODELS = 10_000


def collect_models(served_models: DataFrame) -> list[Row]:
    """Collect the model list to the driver, raising if it exceeds ``MAX_SERVED_MODELS`` rows."""
    return collect_config_rows(served_models, MAX_SERVED_MODELS, "the model list")


def explode_by_model(df: DataFrame, served_models: DataFrame) -> DataFrame:
    """Repeat each row once per served model, adding a ``model`` column, without a shuffle."""
    model_names = [
        row["model"] for row in collect_models(served_models.select("model"))
    ]
    return df.select(
        F.explode(F.lit(model_names).cast("array<string>")).alias("model"), "*"
    )
