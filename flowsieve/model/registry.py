"""Persistence for models and their label mappings."""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import SparkSession

from flowsieve.model.forest import ThreatModel
from flowsieve.schemas import FEATURES
from flowsieve.session import run_in_parallel
from flowsieve.sources.files import Folder, read_file, write_file


def save_labels(spark: SparkSession, path: str, labels: Sequence[str]) -> None:
    """Write the index-to-label mapping as a JSON object and verify that it round-trips."""
    write_file(
        spark, path, json.dumps(dict(enumerate(labels)), ensure_ascii=False, indent=2)
    )
    if load_labels(spark, path) != tuple(labels):
        raise OSError(f"The label dictionary at {path} does not read back as written.")


def load_labels(spark: SparkSession, path: str) -> tuple[str, ...]:
    labels_by_index = json.loads(read_file(spark, path))
    return tuple(labels_by_index[str(index)] for index in range(len(labels_by_index)))


def load_pipeline(spark: SparkSession, path: str, labels_path: str) -> ThreatModel:
    """Load an externally trained MLlib pipeline and its label mapping.

    The pipeline must assemble ``schemas.FEATURES``, in order, into ``features`` and end in a random forest.
    """
    *encoders, forest = PipelineModel.load(path).stages
    if not isinstance(
        forest, RandomForestClassificationModel
    ) or forest.numFeatures != len(FEATURES):
        raise ValueError(
            f"The pipeline at {path} does not end in a forest over {len(FEATURES)} features."
        )
    return ThreatModel(PipelineModel(encoders), forest, load_labels(spark, labels_path))


class ModelRegistry:
    """Stores the current model version in a directory.

    Class indices depend on label frequency and so change with every training set. A model and its
    label mapping are therefore saved together, and replace the previous pair atomically.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)

    def save(self, model: ThreatModel) -> int:
        """Save and publish the model as the current version, and return its version number."""
        name = f"model-{uuid.uuid4().hex}"
        stages = {"encoder": model.encoder, "forest": model.forest}
        run_in_parallel(
            self.spark,
            lambda stage: stages[stage].save(self.folder / f"{name}/{stage}"),
            list(stages),
        )
        save_labels(self.spark, self.folder / f"{name}/labels.json", model.labels)
        return self.folder.publish_next_version(name)

    def load(self) -> ThreatModel:
        version, name = self.folder.latest_version()
        if name is None:
            raise FileNotFoundError(
                f"There is no model at {self.folder.path}. Train one first."
            )
        stage_types = {
            "encoder": PipelineModel,
            "forest": RandomForestClassificationModel,
        }
        stages = run_in_parallel(
            self.spark,
            lambda stage: stage_types[stage].load(self.folder / f"{name}/{stage}"),
            list(stage_types),
        )
        labels = load_labels(self.spark, self.folder / f"{name}/labels.json")
        return ThreatModel(*stages, labels, version)
