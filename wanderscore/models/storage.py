"""Persist model parameters in a single-row table, so each save fully replaces the previous model."""

from __future__ import annotations

import json
from dataclasses import asdict
from typing import Self

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from wanderscore.sources.folders import FolderTable


class ModelParameters:
    """Base class for model dataclasses with JSON-serializable fields."""

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the fields as JSON at ``path``, overwriting any existing parameters."""
        params_json = F.lit(json.dumps(asdict(self))).alias("parameters")
        FolderTable(spark, path).replace(
            spark.range(0, 1, numPartitions=1).select(params_json)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the latest model saved at ``path``."""
        return cls(**json.loads(FolderTable(spark, path).read().first().parameters))
