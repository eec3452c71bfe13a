"""Text classification with complement naive Bayes (Rennie, Shih, Teevan and Karger, 2003) on hashed terms.

Training is a single counting pass, so it is exact, deterministic and robust to a little label noise.
Model size depends only on the number of labels, and inference requires no shuffle.
"""

import json
from dataclasses import dataclass
from typing import Self

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    array_position,
    array_repeat,
    col,
    get,
    lit,
    map_from_arrays,
)

from feedbrief.functions.columns import collection_literal
from feedbrief.storage import SharedPath

MAX_LABELS = 256

_NUM_FEATURES = 1 << 16
_SMOOTHING = 0.3


@dataclass(frozen=True)
class TextClassifier:
    """A classifier over the sorted ``labels``. ``model`` is None when there are fewer than two labels."""

    labels: list[str]
    model: NaiveBayesModel | None

    @classmethod
    def train(cls, examples: DataFrame, terms: Column, label: Column) -> Self:
        """Train on the rows with a non-null ``label``."""
        examples = examples.select(
            terms.alias("_terms"), label.cast("string").alias("name")
        ).dropna(subset="name")
        labels = sorted(
            row.name for row in examples.select("name").distinct().take(MAX_LABELS + 1)
        )
        if len(labels) > MAX_LABELS:
            raise ValueError(
                f"A classifier can tell at most {MAX_LABELS} labels apart."
            )
        if len(labels) < 2:
            return cls(labels, None)
        indexed_df = examples.withColumn(
            "label",
            array_position(collection_literal(labels, "array<string>"), col("name"))
            - 1,
        )
        estimator = NaiveBayes(
            modelType="complement",
            smoothing=_SMOOTHING,
            featuresCol="_features",
            probabilityCol="_chances",
            predictionCol="",
            rawPredictionCol="",
        )
        return cls(labels, estimator.fit(_with_features(indexed_df)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the latest fully written classifier version under ``path``."""
        versions = [
            SharedPath(spark, path) / name
            for name in SharedPath(spark, path).child_names()
        ]
        complete_versions = [
            version for version in versions if (version / "labels.json").exists()
        ]
        if not complete_versions:
            raise FileNotFoundError(f"There is no saved classifier in {path}.")
        labels = json.loads((complete_versions[-1] / "labels.json").read_text())
        return cls(
            labels,
            (
                NaiveBayesModel.load(f"{complete_versions[-1]}/model")
                if len(labels) > 1
                else None
            ),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save a new version under ``path`` without affecting jobs that use an earlier version."""
        base_dir = SharedPath(spark, path)
        next_version = 1 + max(
            (int(name) for name in base_dir.child_names() if name.isdigit()), default=0
        )
        version_dir = base_dir / f"{next_version:06}"
        if self.model is not None:
            self.model.save(f"{version_dir}/model")
        (version_dir / "labels.json").create(json.dumps(self.labels))

    def predict(self, df: DataFrame, terms: Column) -> DataFrame:
        """Add ``predicted`` (null only if there are no labels) and ``chances``, a map of label to probability."""
        labels = collection_literal(self.labels, "array<string>")
        if self.model is None:
            scored = df.withColumn("_chances", array_repeat(lit(1.0), len(self.labels)))
        else:
            scored = self.model.transform(
                _with_features(df.withColumn("_terms", terms))
            )
            scored = scored.withColumn("_chances", vector_to_array("_chances"))
        best_index = array_position("_chances", array_max("_chances")).cast("int") - 1
        probabilities = map_from_arrays(labels, "_chances")
        return scored.select(
            *df.columns,
            get(labels, best_index).alias("predicted"),
            probabilities.alias("chances"),
        )


def _with_features(df: DataFrame) -> DataFrame:
    return HashingTF(
        inputCol="_terms", outputCol="_features", numFeatures=_NUM_FEATURES, binary=True
    ).transform(df)
