"""Model registry. Each model directory also stores its training metadata and any later promoted versions."""

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import SparkSession

from tillwatch.schema import FEATURE_NAMES
from tillwatch.sources import files

_PROMOTED = "_PROMOTED"


class FeatureMismatch(ValueError):
    """Raised when a saved model's input features, or their order, differ from those expected."""


class TrainingRecord(NamedTuple):
    """Training metadata: the split time, training set counts and validation loss after each tree."""

    ts_split: float
    train_rows: int
    train_fraud: int
    validation_losses: list[float]


def save_model(
    spark: SparkSession, model: PipelineModel, record: TrainingRecord, path: str
) -> None:
    """Save the model with its feature order and training record, overwriting any existing model."""
    model.write().overwrite().save(path)
    files.write_metadata(spark, f"{path}/training.json", record._asdict())


def _latest_version(spark: SparkSession, path: str) -> int:
    markers = files.glob_paths(spark, f"{path}/successor=*/{_PROMOTED}")
    return max(
        (int(re.findall(r"successor=(\d+)", marker)[-1]) for marker in markers),
        default=0,
    )


def _serving_path(spark: SparkSession, path: str) -> str:
    version = _latest_version(spark, path)
    return f"{path}/successor={version}" if version else path


def promote_model(
    spark: SparkSession, model: PipelineModel, record: TrainingRecord, path: str
) -> None:
    """Make `model` the serving version at `path`, keeping earlier versions. It takes effect only once fully saved."""
    version_path = f"{path}/successor={_latest_version(spark, path) + 1}"
    save_model(spark, model, record, version_path)
    files.write_metadata(spark, f"{version_path}/{_PROMOTED}", {})


def load_record(spark: SparkSession, path: str) -> TrainingRecord:
    """Load the training record of the model that `load_model` returns."""
    return TrainingRecord(
        **files.read_metadata(spark, f"{_serving_path(spark, path)}/training.json")
    )


def load_model(
    spark: SparkSession, path: str, features: Sequence[str] = FEATURE_NAMES
) -> PipelineModel:
    """Load the model at `path`, or its latest promoted version, and check that its inputs match `features` in order."""
    model = PipelineModel.load(_serving_path(spark, path))
    first_stage = model.stages[0]
    input_cols = (
        first_stage.getInputCols() if isinstance(first_stage, VectorAssembler) else None
    )
    if input_cols != list(features):
        raise FeatureMismatch(
            f"the model in {path} takes the features {input_cols}, not {list(features)}"
        )
    return model
