"""Searches report text for unverified figures, to tell values mentioned in prose from fabricated ones.

A blocking key (``anchor``) avoids comparing every value with every line. A match can't be adjacent to a
digit, so a value's leading digits must equal one of the line's digit groups. Only the candidates from an
equi-join on this key are searched. The rare value without digits uses its first character (``mark``).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from figuremill.functions.text import find_all, normalise_value
from figuremill.operators.grading import CLAIM_KEY
from figuremill.operators.harvest import explode_document_lines
from figuremill.sources.scratch import materialise
from figuremill.vocabulary import UNVERIFIED

# A run of digits, and the non-digit character and digits that may follow it: "8" and ".4" in "$8.4M".
_DIGITS, _SEQUEL = "[0-9]++", "[^0-9][0-9]*+"


def _search_values_with_anchors(claims: DataFrame) -> DataFrame:
    """Return the distinct non-empty search values per document, each with its ``anchor``."""
    digits = F.regexp_extract("needle", f"{_DIGITS}(?:{_SEQUEL})?", 0)
    fallback_anchor = F.when(digits == "", F.substring("needle", 1, 1))
    search_values = (
        claims.filter("needle != ''").select("source_file", "needle").distinct()
    )
    return search_values.withColumns(
        {"mark": fallback_anchor, "anchor": F.coalesce(fallback_anchor, digits)}
    )


def _lines_with_anchors(documents: DataFrame, search_values: DataFrame) -> DataFrame:
    """Return one row per line and distinct ``anchor`` for the documents that have search values."""
    line = F.col("line_text")
    anchors = F.concat(
        find_all(line, _DIGITS),
        find_all(line, f"(?<![0-9])(?=({_DIGITS}{_SEQUEL}))", 1),
        F.filter("marks", lambda anchor: line.contains(anchor)),
    )
    fallback_anchors = search_values.groupBy("source_file").agg(
        F.collect_set("mark").alias("marks")
    )
    lines = explode_document_lines(
        documents.join(fallback_anchors, "source_file"), "marks"
    )
    return lines.select(
        "source_file",
        "line_no",
        line,
        F.explode(F.array_distinct(anchors)).alias("anchor"),
    )


def _line_contains_value() -> Column:
    escaped_value = F.regexp_replace("needle", r"\p{Punct}", r"\\$0")
    digit_boundary_pattern = F.format_string("(?<![0-9])%s(?![0-9])", escaped_value)
    return F.contains("line_text", "needle") & F.rlike(
        "line_text", digit_boundary_pattern
    )


def locate_unverified(graded_claims: DataFrame, documents: DataFrame) -> DataFrame:
    """For each claim graded ``none``, count its document's lines that mention the value and return the first."""
    output_cols = (*CLAIM_KEY, "canonical_metric", "value_raw")
    unverified = graded_claims.filter(F.col("verification") == UNVERIFIED)
    normalised_claims = materialise(
        unverified.select(*output_cols, normalise_value("value_raw").alias("needle"))
    )
    search_values = _search_values_with_anchors(normalised_claims)
    mentions = (
        _lines_with_anchors(documents, search_values)
        .join(search_values, ["source_file", "anchor"])
        .filter(_line_contains_value())
        .groupBy("source_file", "needle")
        .agg(
            F.count("*").alias("n_mentions"),
            F.min(F.struct("line_no", "line_text")).alias("first"),
        )
    )
    return normalised_claims.join(mentions, ["source_file", "needle"], "left").select(
        *output_cols, F.zeroifnull("n_mentions").alias("n_mentions"), "first.*"
    )
