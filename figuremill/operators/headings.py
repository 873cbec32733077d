"""Assigns each line of a multi-company snapshot to the company in the nearest preceding heading."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from figuremill.functions.filenames import is_snapshot
from figuremill.operators.harvest import explode_document_lines
from figuremill.operators.skew import join_skewed_aggregate


def get_known_company_names(raw: DataFrame, entity_map: DataFrame) -> DataFrame:
    """Return each distinct ``company_name`` from the raw data and both name columns of the entity map."""
    mapped_names = entity_map.select(
        F.explode(F.array("reported_name", "canonical_company"))
    )
    return raw.select("company_name").union(mapped_names).distinct()


def find_company_headings(documents: DataFrame, company_names: DataFrame) -> DataFrame:
    """Find the snapshot lines that exactly match a name from :func:`get_known_company_names`.

    Returns ``source_file``, ``line_no`` and ``heading``.
    """
    lines = explode_document_lines(
        documents.filter(is_snapshot("source_file"))
    ).withColumnRenamed("line_text", "heading")
    return join_skewed_aggregate(
        lines, company_names.toDF("heading"), "heading", "left_semi"
    )


def forward_fill_company(df: DataFrame, headings: DataFrame) -> DataFrame:
    """Add ``reported_company`` from the last heading before each row's ``line_no`` in its file, or null.

    Headings are unioned with the rows and forward-filled per document, which avoids comparing each row
    with every heading. Each window partition is bounded by one document, which already fits in one task.
    """
    preceding_window = (
        Window.partitionBy("source_file")
        .orderBy("line_no")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        df.unionByName(headings, allowMissingColumns=True)
        .withColumn(
            "reported_company",
            F.last("heading", ignorenulls=True).over(preceding_window),
        )
        .filter(F.isnull("heading"))
        .drop("heading")
    )
