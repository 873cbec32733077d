"""Entity map maintenance: audit entries, resolve rename chains and suggest new mappings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from figuremill.functions.filenames import is_snapshot
from figuremill.functions.periods import quarter_label, quarter_number
from figuremill.operators.graph import resolve_chains
from figuremill.operators.harvest import extract_pairs
from figuremill.operators.headings import (
    find_company_headings,
    get_known_company_names,
    forward_fill_company,
)
from figuremill.operators.observations import resolve_companies
from figuremill.operators.review import value_for_metric
from figuremill.operators.skew import join_skewed_aggregate
from figuremill.schemas import REVIEW_KEY
from figuremill.sources.scratch import materialise
from figuremill.vocabulary import ENTITY_NOTES, OWN_REPORT, PRIOR_COLUMN

# Metrics that appear in nearly every report and together identify a company.
FINGERPRINT_METRICS = (
    "recognized_revenue",
    "gross_margin",
    "cash_balance",
    "headcount",
)

# Above this many former names, scanning each of a company's notes for every name costs more than
# looking up the notes' substrings with an equi-join.
MAX_NAMES_TO_SCAN = 256

# Approximate number of output pairs per salt bucket for a single fingerprint.
PAIRS_PER_SALT_BUCKET = 1_000_000


def resolve_rename_chains(entity_map: DataFrame) -> DataFrame:
    """Resolve each mapped name to its final name after all approved renames, flagging chains that hit a cycle."""
    resolved = resolve_chains(
        entity_map.select("reported_name", "canonical_company").toDF("node", "target")
    )
    return resolved.select(
        F.col("node").alias("reported_name"),
        F.col("end").alias("final_name"),
        F.col("n_hops").cast("int"),
        F.isnull("end").alias("hits_cycle"),
    )


def skew_join_companies(
    old_df: DataFrame, new_df: DataFrame, join_keys: list[str], pairs_per_share: int
) -> DataFrame:
    """Join each ``old_company`` to each ``new_company`` on ``join_keys``, salting hot keys.

    A hot key has small input but huge output, which adaptive query execution can't detect. Its old
    companies are therefore hashed into salt buckets, and its new companies are replicated to every bucket.
    """
    key_counts = (
        old_df.groupBy(*join_keys)
        .agg(F.count("*").alias("n_old"))
        .join(new_df.groupBy(*join_keys).count(), join_keys)
    )
    n_buckets = F.least(
        "n_old", F.ceil(F.col("n_old") * F.col("count") / pairs_per_share)
    )
    bucket_counts = materialise(
        key_counts.select(*join_keys, n_buckets.alias("n_shares"))
    )
    salted = old_df.join(bucket_counts, join_keys).withColumn(
        "share", F.pmod(F.xxhash64("old_company"), "n_shares")
    )
    replicated = new_df.join(bucket_counts, join_keys).withColumn(
        "share", F.explode(F.sequence(F.lit(0), F.col("n_shares") - 1))
    )
    n_partitions = int(old_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_keys = [*join_keys, "share"]
    return salted.repartition(n_partitions, *salted_keys).join(
        replicated.repartition(n_partitions, *salted_keys), salted_keys
    )


def find_rename_candidates(
    fact: DataFrame, pairs_per_share: int = PAIRS_PER_SALT_BUCKET
) -> DataFrame:
    """Find company pairs where one's prior-period column matches the other's own reported figures.

    The figures are part of the join key, so only matching companies are ever paired.
    """
    fingerprints = materialise(
        fact.filter(F.col("canonical_metric").isin(*FINGERPRINT_METRICS))
        .groupBy(*REVIEW_KEY, "provenance")
        .agg(
            *[
                F.max(value_for_metric(metric)).alias(metric)
                for metric in FINGERPRINT_METRICS
            ]
        )
        .dropna()
    )

    def select_fingerprints(provenance: str, company_col: str) -> DataFrame:
        return fingerprints.filter(F.col("provenance") == provenance).withColumnRenamed(
            "canonical_company", company_col
        )

    old_df = select_fingerprints(OWN_REPORT, "old_company")
    new_df = select_fingerprints(PRIOR_COLUMN, "new_company")
    return (
        skew_join_companies(
            old_df, new_df, ["period", *FINGERPRINT_METRICS], pairs_per_share
        )
        .filter("old_company != new_company")
        .groupBy("old_company", "new_company")
        .agg(
            F.count("*").alias("n_periods"),
            quarter_label(F.max(quarter_number("period"))).alias("last_period"),
        )
    )


def _find_former_names_in_notes(
    notes: DataFrame, entity_map: DataFrame, max_names_to_scan: int
) -> DataFrame:
    """Find the names in each note that map to the note's ``canonical_company``.

    For a company with few names, each note is scanned for every name. For a company with many, each note
    is expanded into all substrings with the same length as one of the names, and these are joined to the
    entity map, at a cost that doesn't grow with the number of names.
    """
    note = F.col("note")
    companies = entity_map.groupBy("canonical_company").agg(
        (F.count("*") > max_names_to_scan).alias("has_many_names"),
        F.collect_set(F.length("reported_name")).alias("name_lengths"),
    )
    names_to_scan = join_skewed_aggregate(
        entity_map,
        companies.filter("NOT has_many_names"),
        "canonical_company",
        "left_semi",
    )
    scan_matches = notes.join(names_to_scan, "canonical_company").filter(
        note.contains(F.col("reported_name"))
    )

    substring_pattern = F.format_string("(?s)(?=(.{%d}))", "length")
    substrings = F.array_distinct(F.regexp_extract_all(note, substring_pattern, 1))
    lookup_matches = (
        join_skewed_aggregate(
            notes, companies.filter("has_many_names"), "canonical_company"
        )
        .withColumn("length", F.explode("name_lengths"))
        .select(
            "source_file",
            "canonical_company",
            F.explode(substrings).alias("reported_name"),
        )
        .join(entity_map, ["canonical_company", "reported_name"], "left_semi")
    )
    return scan_matches.select("reported_name", "source_file").union(
        lookup_matches.select("reported_name", "source_file")
    )


def entity_map_evidence(
    entity_map: DataFrame,
    raw: DataFrame,
    notes: DataFrame,
    max_names_to_scan: int = MAX_NAMES_TO_SCAN,
) -> DataFrame:
    """Report how many rows each entity map entry remaps, and the documents that support it.

    A document supports an entry if it reports under either name and its entity note contains both.
    """
    name, note = F.col("company_name"), F.col("note")
    entity_notes = (
        notes.filter(F.col("note_type") == ENTITY_NOTES)
        .select("source_file", note)
        .distinct()
    )
    mapped_names = entity_map.select(
        F.explode(F.array("reported_name", "canonical_company")).alias("company_name")
    )
    names_by_file = raw.groupBy("source_file", name).agg(F.count("*").alias("n_rows"))
    filings = materialise(
        join_skewed_aggregate(
            names_by_file, mapped_names.distinct(), "company_name", "left_semi"
        )
    )
    filer_notes = materialise(
        filings.join(entity_notes, "source_file")
        .filter(note.contains(name))
        .drop("n_rows")
    )

    old_name_evidence = (
        filer_notes.withColumnRenamed("company_name", "reported_name")
        .join(entity_map, "reported_name")
        .filter(note.contains(F.col("canonical_company")))
        .select("reported_name", "source_file")
    )
    new_name_evidence = _find_former_names_in_notes(
        filer_notes.withColumnRenamed("company_name", "canonical_company"),
        entity_map,
        max_names_to_scan,
    )
    evidence = (
        old_name_evidence.union(new_name_evidence)
        .groupBy("reported_name")
        .agg(
            F.count_distinct("source_file").alias("n_evidence_files"),
            F.min("source_file").alias("evidence_file"),
        )
    )
    usage = filings.groupBy(name.alias("reported_name")).agg(
        F.sum("n_rows").alias("n_rows_mapped")
    )
    return (
        entity_map.join(usage, "reported_name", "left")
        .join(evidence, "reported_name", "left")
        .fillna(0, ["n_rows_mapped", "n_evidence_files"])
    )


def snapshot_pairs_by_company(
    documents: DataFrame, raw: DataFrame, entity_map: DataFrame
) -> DataFrame:
    """Assign each label-value pair in a multi-company snapshot to the nearest preceding known company heading."""
    snapshots = documents.filter(is_snapshot("source_file"))
    company_pairs = forward_fill_company(
        extract_pairs(snapshots),
        find_company_headings(snapshots, get_known_company_names(raw, entity_map)),
    )
    return resolve_companies(company_pairs, entity_map).select(
        "source_file",
        "line_no",
        "reported_company",
        "canonical_company",
        "period",
        "label_raw",
        "value_raw",
    )
