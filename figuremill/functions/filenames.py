"""Parse the company, quarter and source type from report file names."""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from figuremill.vocabulary import UNKNOWN

# File name patterns for single-company reports, a quarter anywhere in the name, and
# multi-company portfolio snapshots.
_COMPANY_REPORT_PATTERN = r"(?s)\A(.+)_(Q[1-4]_\p{Nd}{4})\.pdf\z"
_QUARTER_PATTERN = "Q[1-4]_20[0-9][0-9]"
_SNAPSHOT_PREFIX_PATTERN = r"(?is)\Aportfolio.snapshot"
_SNAPSHOT_TITLE = "Portfolio Snapshot"


def _extract_with_spaces(name: str, pattern: str, group: int) -> Column:
    return F.replace(F.regexp_extract(name, pattern, group), F.lit("_"), F.lit(" "))


def is_report(name: str) -> Column:
    """Check whether a file has the ``.pdf`` extension and should be read as a report."""
    return F.col(name).endswith(".pdf")


def is_snapshot(name: str) -> Column:
    """Check whether the file is a multi-company portfolio snapshot, ignoring case and separator."""
    return F.col(name).rlike(_SNAPSHOT_PREFIX_PATTERN)


@cache
def file_company(name: str) -> Column:
    """Extract the company from ``Company_Qn_YYYY.pdf``; null for other formats and for ``Portfolio Snapshot``."""
    company = _extract_with_spaces(name, _COMPANY_REPORT_PATTERN, 1)
    return F.when(~company.isin("", _SNAPSHOT_TITLE), company)


@cache
def file_period(name: str) -> Column:
    """Extract the quarter from ``Company_Qn_YYYY.pdf``; null unless the entire name matches that format."""
    return F.nullif(_extract_with_spaces(name, _COMPANY_REPORT_PATTERN, 2), F.lit(""))


@cache
def document_period(name: str) -> Column:
    """Extract the first quarter found anywhere in the name as ``Qn YYYY``, or an empty string if there is none."""
    return _extract_with_spaces(name, _QUARTER_PATTERN, 0)


def report_period(name: str) -> Column:
    """Return the reporting quarter from :func:`document_period`, defaulting to ``unknown``."""
    return F.coalesce(F.nullif(document_period(name), F.lit("")), F.lit(UNKNOWN))


@cache
def source_type(name: str) -> Column:
    """Return ``snapshot`` for a portfolio snapshot and ``standalone`` for any other file."""
    return F.when(is_snapshot(name), "snapshot").otherwise("standalone")
