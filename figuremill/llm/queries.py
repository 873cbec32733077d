"""Queries that run each corpus operator on a directory's full ``documents`` table and report per document."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from figuremill.llm.decontamination import find_contamination
from figuremill.llm.frames import row_key
from figuremill.llm.language import identify_languages, train_profiles
from figuremill.llm.licences import scan_licences
from figuremill.llm.near_duplicates import find_near_duplicate_groups
from figuremill.llm.packing import pack_documents
from figuremill.llm.ppm import score_documents
from figuremill.llm.quality import evaluate_quality
from figuremill.llm.secret_scan import find_secrets
from figuremill.llm.sharding import assign_shards, build_group_edges
from figuremill.llm.tokens import count_tokens
from figuremill.sources.scratch import materialise
from figuremill.sources.tables import table_path

VOCABULARY_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
# Treat each document as a repository and its source as the owner.
REPOSITORY, OWNER = "doc_id", "source"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "benchmark"))


def vocabulary_path(tokenizer_dir: str | None = None) -> str:
    """Return the vocabulary path in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def _in_fold(n_folds: int, fold: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` assigns a row to ``fold``. Rows with a null id are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight size-balanced shards, co-locating duplicates that fit. Null text counts as empty."""
    text = F.coalesce("text", F.lit(""))
    items = materialise(
        read_documents(spark, data_dir).select(
            "doc_id",
            (F.octet_length(text).cast("long") + 1).alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.unhex(F.md5(text)).alias("text_digest"),
        )
    )
    assigned = assign_shards(
        items.drop("text_digest"), build_group_edges(items, "text_digest"), n_shards=8
    )
    return assigned.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def partial_match_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each text with a byte-level PPM model trained on six sevenths of the documents."""
    held_out = _in_fold(7, 2)
    scores = score_documents(read_documents(spark, data_dir), is_training=~held_out)
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def licence_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences detected in each document. The base columns cover only matches on a licence name."""
    scanned = scan_licences(read_documents(spark, data_dir).select("doc_id", "text"))
    return scanned.withColumn(
        "names", F.expr("filter(licences, place -> place.kind = 'name')")
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(names)) AS n_base",
        "array_min(names.first_word) AS first_word",
        "array_max(names.first_word) AS last_word",
        "array_join(array_sort(array_distinct(names.label)), ',') AS base_labels",
        "array_join(array_sort(array_distinct(licences.label)), ',') AS labels",
        "coalesce(array_max(licences.score), 0D) AS score",
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each text's byte and token counts, and whether it exceeds the training sequence length."""
    counts = count_tokens(
        read_documents(spark, data_dir), vocabulary_path(tokenizer_dir)
    )
    return counts.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each text's language using profiles trained on four fifths of the documents."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(5, 0)
    predictions = identify_languages(docs, train_profiles(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted"
    )


def packing_manifest(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the training sequence and offset of each document piece, with a checksum of its token ids."""
    return pack_documents(
        docs,
        vocabulary_path(tokenizer_dir),
        EOS_TOKEN_ID,
        content=F.crc32("ids").alias("ids_crc32"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the packing manifest for all documents, with one row per piece."""
    return packing_manifest(read_documents(spark, data_dir), tokenizer_dir)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is retained after deduplication."""
    return find_near_duplicate_groups(read_documents(spark, data_dir))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the reported credentials per document. The base columns cover the kinds that are always reported.

    Each row gets the spans of its own text, even if its id is null or duplicated.
    """
    docs = read_documents(spark, data_dir)
    base_kinds = ["assign", "access", "hex"]
    span = F.struct(
        "start",
        "rule_no",
        "kind",
        "verdict",
        F.concat_ws(":", "kind", "start", "end").alias("label"),
    )
    findings = find_secrets(docs, REPOSITORY, OWNER)
    reported = (
        findings.filter("reported")
        .groupBy("row_key")
        .agg(F.collect_list(span).alias("found"))
    )
    sorted_spans = F.array_sort(F.coalesce("found", F.array()))

    def filter_spans(field: str, *values: str) -> Column:
        return F.filter(sorted_spans, lambda span: span[field].isin(*values))

    return (
        docs.select("doc_id", row_key().alias("row_key"))
        .join(reported, "row_key", "left")
        .select(
            "doc_id",
            *(
                F.size(filter_spans("kind", kind)).cast("long").alias(f"n_{kind}")
                for kind in base_kinds
            ),
            F.sha2(
                F.array_join(filter_spans("kind", *base_kinds)["label"], ","), 256
            ).alias("base_sha256"),
            F.array_join(sorted_spans["label"], ",").alias("spans"),
            *(
                F.size(filter_spans("verdict", verdict))
                .cast("long")
                .alias(f"n_{verdict}")
                for verdict in ("live", "example")
            ),
        )
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with the ``benchmark`` table and a digest of the matched item ids."""
    return find_contamination(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's word metrics and compression ratio, and whether it passes the quality filters."""
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    evaluated = evaluate_quality(read_documents(spark, data_dir))
    return evaluated.select(
        "doc_id", *count_columns, "base_failed", "kept", "reason", "ratio"
    )
