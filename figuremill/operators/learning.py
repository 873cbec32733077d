"""Trains text classifiers on past extractions to predict label metrics, report currencies and company renames."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from figuremill.functions.periods import timestamp_ntz_literal
from figuremill.functions.text import char_ngrams, normalise_label, word_ngrams
from figuremill.operators.text_classifier import (
    TextClassifier,
    logistic_regression,
    naive_bayes,
)
from figuremill.sources.scratch import materialise
from figuremill.vocabulary import ENTITY_NOTES, METRICS


def _count_labels(df: DataFrame, *group_cols: str) -> DataFrame:
    """Count rows per non-empty normalised label, pre-aggregating so each spelling is normalised only once."""
    return (
        df.groupBy("reported_label", *group_cols)
        .agg(F.count("*").alias("n"))
        .groupBy(normalise_label("reported_label").alias("label_norm"), *group_cols)
        .agg(F.sum("n").alias("n"))
        .filter("label_norm != ''")
    )


def build_label_examples(raw: DataFrame) -> DataFrame:
    """Build weighted training examples from historical labels and their assigned metrics.

    Each weight is the square root of the example's frequency, so occasional mislabelling is outweighed
    without a few common labels dominating the rare ones.
    """
    label_counts = _count_labels(
        raw.filter(F.col("canonical_metric").isin(*METRICS)), "canonical_metric"
    )
    return label_counts.select(
        "label_norm",
        F.col("canonical_metric").alias("answer"),
        F.sqrt("n").alias("weight"),
    )


def train_label_classifier(examples: DataFrame) -> TextClassifier:
    """Train a classifier on the output of :func:`build_label_examples` to predict a label's metric."""
    return TextClassifier.train(examples, char_ngrams("label_norm"), naive_bayes())


def classify_labels(
    classifier: TextClassifier, deliveries: DataFrame, examples: DataFrame
) -> DataFrame:
    """Predict the most likely metric for each label in ``deliveries``.

    If the classifier is untrained, fall back to the first metric with uniform confidence.
    """
    training_labels = (
        examples.select("label_norm").distinct().withColumn("seen", F.lit(True))
    )
    labels = _count_labels(deliveries).join(training_labels, "label_norm", "left")
    return classifier.predict(labels, char_ngrams("label_norm")).select(
        "label_norm",
        F.isnotnull("seen").alias("seen_in_training"),
        F.coalesce("predicted", F.lit(METRICS[0])).alias("predicted_metric"),
        F.coalesce(
            F.try_element_at("chances", "predicted"), F.lit(1 / len(METRICS))
        ).alias("confidence"),
    )


def predict_currencies(
    documents: DataFrame, checked_records: DataFrame, training_cutoff: datetime
) -> DataFrame:
    """Predict each report's currency from its text, training on reports received before ``training_cutoff``.

    Training uses only the single-company reports whose classifier record states a currency code.
    """
    currency = F.get("record.companies", 0)["currency"]
    stated_currencies = checked_records.filter(
        (F.array_size("record.companies") == 1) & currency.rlike(r"\A[A-Z]{3}\z")
    ).select("source_file", currency.alias("stated_currency"))
    is_training = F.isnotnull("stated_currency") & (
        F.col("received_at") < timestamp_ntz_literal(training_cutoff)
    )
    reports = materialise(
        documents.select(
            "source_file", "received_at", word_ngrams("report_text").alias("words")
        )
        .join(stated_currencies, "source_file", "left")
        .withColumn("is_training", is_training)
    )
    examples = reports.filter("is_training").withColumns(
        {"answer": F.col("stated_currency"), "weight": F.lit(1.0)}
    )
    classifier = TextClassifier.train(examples, F.col("words"), logistic_regression())
    return classifier.predict(reports, F.col("words")).select(
        "source_file",
        "stated_currency",
        "is_training",
        F.col("predicted").alias("predicted_currency"),
    )


def score_rename_notes(
    notes: DataFrame, annotations: DataFrame, training_cutoff: datetime
) -> DataFrame:
    """Estimate the probability that each file's first entity note declares a company rename.

    Training uses the manually annotated files whose note was loaded before ``training_cutoff``.
    """
    first_notes = (
        notes.filter(F.col("note_type") == ENTITY_NOTES)
        .groupBy("source_file")
        .agg(F.min(F.struct("loaded_at", "note")).alias("first"))
    )
    is_training = F.isnotnull("declares_rename") & (
        F.col("first.loaded_at") < timestamp_ntz_literal(training_cutoff)
    )
    file_notes = materialise(
        first_notes.join(annotations, "source_file", "left").select(
            "source_file",
            "declares_rename",
            is_training.alias("is_training"),
            "first.note",
        )
    )
    examples = file_notes.filter("is_training").withColumns(
        {"answer": F.col("declares_rename").cast("string"), "weight": F.lit(1.0)}
    )
    classifier = TextClassifier.train(examples, word_ngrams("note"), naive_bayes())
    return classifier.predict(file_notes, word_ngrams("note")).select(
        "source_file",
        "declares_rename",
        "is_training",
        F.zeroifnull(F.try_element_at("chances", F.lit("true"))).alias("rename_score"),
    )
