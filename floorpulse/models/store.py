"""Save and load fitted models as JSON files in shared storage."""

import json
from dataclasses import asdict
from typing import Any

from pyspark.sql import SparkSession

from floorpulse.sources.storage import Folder

_MODEL_FILE = "model.json"


def save_model(spark: SparkSession, model: Any, path: str) -> None:
    """Save a dataclass, list or dict as JSON. The folder must not already contain a model."""
    Folder(spark, path).publish_text(
        _MODEL_FILE, json.dumps(model, default=asdict, indent=2)
    )


def load_model(spark: SparkSession, path: str) -> Any:
    """Load a model written by :func:`save_model`. Dataclasses are returned as dicts."""
    return json.loads(Folder(spark, path).read_text(_MODEL_FILE))
