"""A bag-of-words text classifier built on Spark ML.

Feature hashing fixes the number of features, so model size is independent of the training set size.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import (
    LogisticRegression,
    LogisticRegressionModel,
    NaiveBayes,
    NaiveBayesModel,
)
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from figuremill.sources.filesystem import FileSystem

N_FEATURES = 2**14

_MODEL_TYPES = {
    model_cls.__name__: model_cls
    for model_cls in (NaiveBayesModel, LogisticRegressionModel)
}


def naive_bayes() -> NaiveBayes:
    """Create a single-pass estimator suited to short texts where most terms are informative."""
    return NaiveBayes(smoothing=0.05, weightCol="weight")


def logistic_regression() -> LogisticRegression:
    """Create an iterative estimator suited to long texts where only a few terms are informative."""
    return LogisticRegression(maxIter=10, regParam=1e-3, weightCol="weight")


def _with_features(df: DataFrame, terms: Column) -> DataFrame:
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=N_FEATURES, binary=True
    )
    return hashing_tf.transform(df.withColumn("terms", terms))


@dataclass(frozen=True)
class TextClassifier:
    """Class labels seen in training (``answers``) and the fitted model, or ``None`` for fewer than two classes."""

    answers: Sequence[str]
    model: NaiveBayesModel | LogisticRegressionModel | None

    @classmethod
    def train(
        cls,
        train_df: DataFrame,
        terms: Column,
        estimator: NaiveBayes | LogisticRegression,
    ) -> "TextClassifier":
        """Fit on ``train_df``, which needs a ``weight`` column and a low-cardinality ``answer`` label column."""
        classes = sorted(
            class_name
            for (class_name,) in train_df.select("answer").distinct().collect()
        )
        if len(classes) < 2:
            return cls(classes, None)
        label_index = F.array_position(F.lit(classes), F.col("answer")) - 1
        return cls(
            classes,
            estimator.fit(
                _with_features(train_df, terms).withColumn("label", label_index)
            ),
        )

    def predict(self, df: DataFrame, terms: Column) -> DataFrame:
        """Add the ``predicted`` class label and ``chances``, a map from class label to probability."""
        classes = F.lit(list(self.answers)).cast("array<string>")
        if self.model is None:
            scored_df = df.withColumn(
                "chances", F.array_repeat(F.lit(1.0), len(self.answers))
            )
        else:
            scored_df = self.model.transform(_with_features(df, terms)).withColumn(
                "chances", vector_to_array("probability")
            )
        argmax_position = F.array_position("chances", F.array_max("chances")).cast(
            "int"
        )
        return scored_df.select(
            *df.columns,
            F.get(classes, argmax_position - 1).alias("predicted"),
            F.map_from_arrays(classes, "chances").alias("chances"),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the classifier to a new directory."""
        if self.model is not None:
            self.model.save(f"{path}/model")
        metadata = {
            "answers": list(self.answers),
            "model": self.model and type(self.model).__name__,
        }
        FileSystem(spark, path).publish_text(
            f"{path}/classifier.json", json.dumps(metadata)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TextClassifier":
        """Load a classifier written by :meth:`save`."""
        metadata = json.loads(
            FileSystem(spark, path).read_text(f"{path}/classifier.json")
        )
        model_type = metadata["model"]
        return cls(
            metadata["answers"],
            model_type and _MODEL_TYPES[model_type].load(f"{path}/model"),
        )
