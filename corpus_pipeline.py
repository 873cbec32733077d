"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. All stages except the last preserve the input
columns, whatever their names, and empty input produces empty output. See the individual operators for
null and duplicate handling.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from figuremill.llm.decontamination import drop_contaminated
from figuremill.llm.frames import temp_column_name
from figuremill.llm.language import filter_identified_languages, train_profiles
from figuremill.llm.near_duplicates import drop_near_duplicates
from figuremill.llm.queries import (
    OWNER,
    REPOSITORY,
    packing_manifest,
    read_benchmark,
    read_documents,
)
from figuremill.llm.secret_scan import redact_secrets
from figuremill.sources.scratch import materialise


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match no language profile trained on the labelled documents."""
    return filter_identified_languages(docs, train_profiles(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each group."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% overlap with the ``benchmark`` table in ``sf_dir``."""
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact all reported credentials and adjust ``n_chars`` by the change in length. No rows are dropped."""
    original_length_col = temp_column_name()
    redacted_df = redact_secrets(
        docs.withColumn(original_length_col, F.length("text")), REPOSITORY, OWNER
    )
    return redacted_df.withColumn(
        "n_chars",
        F.col("n_chars") + F.zeroifnull(F.length("text") - F.col(original_length_col)),
    ).drop(original_length_col)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk a position in a training sequence."""
    return packing_manifest(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materialising each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs
