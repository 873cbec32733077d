"""Queries that extract figures from report text and classifier records and assign verification tiers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from figuremill.operators import (
    classifier,
    entities,
    footnotes,
    grading,
    harvest,
    headings,
    labels,
    mentions,
    prose,
    records,
    renamed_labels,
)
from figuremill.plans.decode import audit_archive, decode_reports
from figuremill.plans.extract import extract
from figuremill.queries.inputs import Inputs
from figuremill.sources.scratch import materialise


def decode_pdf_pages(
    spark: SparkSession, data_dir: str, warehouse_folder: str | None = None
) -> DataFrame:
    """Extract the text of each PDF page. An unreadable file is quarantined and yields one row with its status."""
    inputs = Inputs(spark, data_dir, warehouse_folder)
    decoded = decode_reports(inputs.warehouse(), inputs.report_pdfs())
    pages = decoded.select("*", F.posexplode_outer("pages").alias("index", "page_text"))
    return pages.select(
        "source_file", "status", (F.col("index") + 1).alias("page_no"), "page_text"
    )


def audit_archived_reports(
    spark: SparkSession, data_dir: str, warehouse_folder: str | None = None
) -> DataFrame:
    """Re-verify loaded figures against their archived PDF files and return each with the resulting tier."""
    inputs = Inputs(spark, data_dir, warehouse_folder)
    return audit_archive(
        inputs.warehouse(), inputs.report_pdfs(), inputs["raw_extractions"]
    )


def scan_report_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text of each PDF report, with the company and quarter parsed from its file name."""
    return harvest.scan_documents(Inputs(spark, data_dir)["report_files"])


def classify_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each report's cleaned lines as quarter headings, values or text."""
    return harvest.classify_lines(Inputs(spark, data_dir).documents())


def line_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's runs of consecutive lines of the same type."""
    return harvest.explode_line_runs(Inputs(spark, data_dir).documents())


def harvest_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all label-value pairs and their quarters from each report's tables."""
    return Inputs(spark, data_dir).pairs()


def validate_records(
    spark: SparkSession, data_dir: str, warehouse_folder: str | None = None
) -> DataFrame:
    """Return each classifier record's validation status and quarantine invalid records with their raw text."""
    inputs = Inputs(spark, data_dir, warehouse_folder)
    statuses = materialise(records.get_record_statuses(inputs.checked_records()))
    inputs.warehouse().replace("invalid_records", records.get_invalid_records(statuses))
    return statuses.drop("record_json")


def flatten_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten valid records to one row per claimed figure."""
    return records.flatten_claims(Inputs(spark, data_dir).checked_records())


def extract_document_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract notes on company identity and metric definitions from valid records."""
    return records.document_notes(Inputs(spark, data_dir).checked_records())


def extract_reports(
    spark: SparkSession, data_dir: str, warehouse_folder: str | None = None
) -> DataFrame:
    """Run the extraction into an empty warehouse and return every claim with its verification tier."""
    inputs = Inputs(spark, data_dir, warehouse_folder)
    return extract(inputs.warehouse(), inputs.documents(), inputs.answers())


def extraction_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each report's line and pair counts, record status and claim counts by tier."""
    inputs = Inputs(spark, data_dir)
    return grading.build_run_summary(
        inputs.documents(), materialise(inputs.checked_records().drop("record_json"))
    )


def locate_unverified_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate any mentions in a report's text of figures that could not be verified against its tables."""
    inputs = Inputs(spark, data_dir)
    documents = inputs.documents()
    return mentions.locate_unverified(
        grading.grade_reports(documents, inputs.checked_records()), documents
    )


def map_labels_by_alias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the figures found in each report using only the label aliases."""
    inputs = Inputs(spark, data_dir)
    return labels.map_labels(inputs.pairs(), inputs["label_aliases"])


def extract_prose_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract figures that appear only in a report's commentary or footnotes, with their source sentences."""
    inputs = Inputs(spark, data_dir)
    return prose.find_prose_figures(inputs.documents(), inputs["label_aliases"])


def extract_commentary_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract attached commentary figures missing from a report's tables, with sentence and, for snapshots, company."""
    inputs = Inputs(spark, data_dir)
    commentary = inputs["report_commentary"].withColumnRenamed(
        "commentary", "report_text"
    )
    company_names = headings.get_known_company_names(
        inputs["raw_extractions"], inputs["entity_map"]
    )
    return prose.find_commentary_figures(
        commentary, inputs.documents(), inputs["label_aliases"], company_names
    )


def link_footnotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each report's numbered footnotes to the table labels that cite them or are mentioned in them."""
    return footnotes.link_footnotes(Inputs(spark, data_dir).documents())


def classify_reports_by_alias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a classifier record for each single-company report using label aliases instead of a model."""
    inputs = Inputs(spark, data_dir)
    return classifier.extract_records_with_aliases(
        inputs.documents(), inputs["label_aliases"]
    )


def classifier_vs_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the classifier's claims with the alias matches from the same reports."""
    inputs = Inputs(spark, data_dir)
    documents = labels.filter_single_company_rows(inputs.documents())
    valid_records = inputs.checked_records().filter(F.col("status") == records.OK)
    matched_records = materialise(
        valid_records.join(documents, "source_file", "left_semi").select(
            "source_file", "record"
        )
    )
    pairs = harvest.extract_pairs(
        documents.join(matched_records, "source_file", "left_semi")
    )
    return labels.compare_with_claims(
        labels.map_labels(pairs, inputs["label_aliases"]),
        records.flatten_claims(matched_records),
    )


def unmapped_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find table labels missing from the alias list, each with its closest known alias."""
    inputs = Inputs(spark, data_dir)
    return labels.find_unmapped_labels(inputs.pairs(), inputs["label_aliases"])


def approx_frequent_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find labels that account for at least 0.5% of all extracted pairs."""
    inputs = Inputs(spark, data_dir)
    return labels.find_frequent_labels(inputs.pairs(), inputs["label_aliases"])


def link_renamed_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the successive labels that each company has used for the same table row."""
    return renamed_labels.link_renamed_labels(Inputs(spark, data_dir).pairs())


def snapshot_pairs_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each pair in a multi-company snapshot to the company named in its section heading."""
    inputs = Inputs(spark, data_dir)
    return entities.snapshot_pairs_by_company(
        inputs.documents(), inputs["raw_extractions"], inputs["entity_map"]
    )
