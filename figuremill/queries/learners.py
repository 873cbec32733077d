"""Train models on historical warehouse data and apply them to new data."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from figuremill.operators import learning
from figuremill.queries.inputs import Inputs
from figuremill.sources.scratch import materialise, scratch_path


def learn_label_metric(
    spark: SparkSession, data_dir: str, model_folder: str | None = None
) -> DataFrame:
    """Predict the most likely metric for each incoming label, including unseen labels.

    The trained classifier is saved to the new directory ``model_folder`` (in scratch space by default) and can
    be reloaded for later deliveries with :meth:`~figuremill.operators.text_classifier.TextClassifier.load`.
    """
    inputs = Inputs(spark, data_dir)
    examples = materialise(learning.build_label_examples(inputs["raw_extractions"]))
    classifier = learning.train_label_classifier(examples)
    classifier.save(spark, model_folder or scratch_path(spark, "label-classifier"))
    return learning.classify_labels(
        classifier, inputs["incoming_extractions"], examples
    )


def learn_report_currency(
    spark: SparkSession, data_dir: str, train_cutoff: datetime = datetime(2026, 3, 20)
) -> DataFrame:
    """Predict each report's currency from its text, including where the classifier could not determine it."""
    inputs = Inputs(spark, data_dir)
    return learning.predict_currencies(
        inputs.documents("received_at"), inputs.checked_records(), train_cutoff
    )


def learn_rename_notes(
    spark: SparkSession, data_dir: str, train_cutoff: datetime = datetime(2024, 7, 1)
) -> DataFrame:
    """Score each entity note to prioritise likely additions to the entity map for review."""
    inputs = Inputs(spark, data_dir)
    return learning.score_rename_notes(
        inputs["document_notes"], inputs["rename_labels"], train_cutoff
    )
