"""Data quality checks: definitions, batched execution and the warehouse check suite."""

import functools
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from figuremill.operators.fact import has_source_conflict
from figuremill.schemas import FACT_KEY
from figuremill.vocabulary import METRICS, PROVENANCES, TIERS, UNITS

ERROR, WARN, PASS = "error", "warn", "pass"
STAGING_RELATION = "observations"

# How failures are counted among a check's flagged rows: per row, distinct value or duplicated value.
EACH_ROW = "n_rows"
EACH_VALUE = "n_values"
EACH_REPEATED_VALUE = "n_repeated_values"

# Uniqueness checks collect hashes into this many buckets to avoid shuffling one row per hash.
_NUM_HASH_BUCKETS = 2**14


@dataclass(frozen=True, eq=False)
class Check:
    """A rule on one column of a relation: which rows it flags and how failures are counted."""

    relation: "Relation"
    column: str
    name: str
    suspect: Column
    counts: str = EACH_ROW
    severity: str = ERROR


@dataclass(frozen=True, eq=False)
class Relation:
    """A named DataFrame to declare checks on. All checks on a relation share a single scan."""

    name: str
    rows: DataFrame

    def not_null(self, column: str) -> Check:
        return Check(self, column, "not_null", F.isnull(column))

    def unique(self, column: str) -> Check:
        return Check(self, column, "unique", F.isnotnull(column), EACH_REPEATED_VALUE)

    def accepted_values(self, column: str, accepted: Sequence[str]) -> Check:
        return Check(
            self, column, "accepted_values", ~F.col(column).isin(*accepted), EACH_VALUE
        )

    def key(self, column: str) -> list[Check]:
        return [self.not_null(column), self.unique(column)]


class QualityError(RuntimeError):
    """Raised when at least one check with severity ``error`` fails."""


class Result(NamedTuple):
    """The result of one check. ``status`` is ``pass`` if there are no failures, otherwise the severity."""

    relation_name: str
    column_name: str
    check_name: str
    severity: str
    failures: int
    status: str


@dataclass(frozen=True)
class Verdict:
    """The combined results of a set of checks. Warnings do not affect ``passed``."""

    results: tuple[Result, ...] = ()

    @property
    def passed(self) -> bool:
        return all(result.status != ERROR for result in self.results)

    def count(self, status: str) -> int:
        return sum(result.status == status for result in self.results)

    def __add__(self, other: "Verdict") -> "Verdict":
        return Verdict(self.results + other.results)

    @property
    def findings(self) -> list[str]:
        return [
            f"{result.status}: {result.check_name} on {result.relation_name}.{result.column_name} ({result.failures})"
            for result in self.results
            if result.failures
        ]

    def __str__(self) -> str:
        return "; ".join(["passed" if self.passed else "failed", *self.findings])

    def require(self) -> None:
        """Raise :class:`QualityError` unless the checks passed."""
        if not self.passed:
            raise QualityError(str(self))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the results as a DataFrame with one row per check."""
        return spark.createDataFrame(
            pa.Table.from_pylist([result._asdict() for result in self.results])
        )


def _find_candidate_failures(relation: Relation, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check and flagged row of ``relation``, with the value for checks that count values."""
    findings = []
    for check_no, check in enumerate(checks):
        if check.relation is relation:
            value = F.lit(None) if check.counts == EACH_ROW else F.col(check.column)
            finding = F.struct(
                F.lit(check_no).alias("check_no"), value.cast("string").alias("value")
            )
            findings.append(F.when(check.suspect, finding))
    return (
        relation.rows.select(F.explode(F.array(*findings)).alias("finding"))
        .dropna()
        .select("finding.*")
    )


def _count_failures(
    checks: Sequence[Check], hashed: Sequence[Check] = ()
) -> dict[Check, int]:
    """Count failures for all ``checks`` in one query. For checks in ``hashed``, only a count of 0 is exact."""
    relations = dict.fromkeys(check.relation for check in checks)
    candidates = functools.reduce(
        DataFrame.union,
        [_find_candidate_failures(relation, checks) for relation in relations],
    )
    is_hashed = F.col("check_no").isin(
        [check_no for check_no, check in enumerate(checks) if check in hashed]
    )
    check_counts = (
        candidates.withColumn("hash", F.when(is_hashed, F.xxhash64("value")))
        .groupBy(
            F.pmod("hash", F.lit(_NUM_HASH_BUCKETS)),
            "check_no",
            F.when(~is_hashed, F.col("value")),
        )
        .agg(F.count("*").alias("n"), F.size(F.collect_set("hash")).alias("n_hashes"))
        .groupBy("check_no")
        .agg(
            F.sum("n").alias(EACH_ROW),
            F.count("*").alias(EACH_VALUE),
            F.count_if(F.col("n") > F.greatest("n_hashes", F.lit(1))).alias(
                EACH_REPEATED_VALUE
            ),
        )
    )
    failures = {
        row.check_no: row[checks[row.check_no].counts] for row in check_counts.collect()
    }
    return {check: failures.get(check_no, 0) for check_no, check in enumerate(checks)}


def run_checks(checks: Sequence[Check]) -> Verdict:
    """Run all ``checks`` in one query without failing fast. Only one row of counts per check is collected.

    Uniqueness is checked on hashes first. A second query compares the values only for checks with duplicate hashes.
    """
    uniqueness_checks = [
        check for check in checks if check.counts == EACH_REPEATED_VALUE
    ]
    failures = _count_failures(checks, hashed=uniqueness_checks)
    if checks_to_rerun := [check for check in uniqueness_checks if failures[check]]:
        failures |= _count_failures(checks_to_rerun)

    def build_result(check: Check, n_failures: int) -> Result:
        status = check.severity if n_failures else PASS
        return Result(
            check.relation.name,
            check.column,
            check.name,
            check.severity,
            n_failures,
            status,
        )

    return Verdict(tuple(build_result(check, failures[check]) for check in checks))


def find_cross_source_conflicts(fact: DataFrame) -> DataFrame:
    """Find facts whose sources report different values."""
    return fact.filter(has_source_conflict()).select(
        *FACT_KEY, "value_raw", "n_sources"
    )


def with_expected_unit(fact: DataFrame, metric_dictionary: DataFrame) -> DataFrame:
    """Add ``expected_unit`` from the metric dictionary, or null for unlisted metrics."""
    # Facts only contain tracked metrics, so the broadcast lookup is limited to one row per tracked metric.
    expected_units = (
        metric_dictionary.filter(F.col("canonical_metric").isin(*METRICS))
        .groupBy("canonical_metric")
        .agg(F.min("expected_unit").alias("expected_unit"))
    )
    return fact.join(F.broadcast(expected_units), "canonical_metric", "left")


def has_unexpected_unit() -> Column:
    """Return whether a row from :func:`with_expected_unit` has the wrong unit, or null if either unit is null."""
    return F.col("unit") != F.col("expected_unit")


def find_unit_mismatches(fact: DataFrame, metric_dictionary: DataFrame) -> DataFrame:
    """Find facts whose unit differs from the expected unit, such as a percentage for a monetary metric."""
    mismatches = with_expected_unit(fact, metric_dictionary).filter(
        has_unexpected_unit()
    )
    return mismatches.select(*FACT_KEY, "value_raw", "unit", "expected_unit")


def entity_map_checks(entity_map: DataFrame) -> list[Check]:
    """Return checks for the entity map, where a duplicate name would fan out that company's figures."""
    relation = Relation("entity_map", entity_map)
    return [*relation.key("reported_name"), relation.not_null("canonical_company")]


def dictionary_checks(metric_dictionary: DataFrame) -> list[Check]:
    """Return checks that the dictionary's metric names are unique and non-null."""
    return Relation("metric_dictionary", metric_dictionary).key("canonical_metric")


def observation_checks(observations: DataFrame) -> list[Check]:
    """Return not-null and accepted-values checks for parsed observations."""
    relation = Relation(STAGING_RELATION, observations)
    return [
        relation.not_null("canonical_metric"),
        relation.not_null("value_num"),
        relation.accepted_values("canonical_metric", METRICS),
        relation.accepted_values("unit", UNITS),
        relation.accepted_values("verification", TIERS),
        relation.accepted_values("provenance", PROVENANCES),
    ]


def _fact_error_checks(relation: Relation) -> list[Check]:
    return [*relation.key("metric_key"), relation.not_null("value_num")]


def fact_checks(fact: DataFrame) -> list[Check]:
    """Return checks that every fact has a unique, non-null key and a numeric value."""
    return _fact_error_checks(Relation("snapshot_fact", fact))


def fact_checks_and_warnings(
    fact: DataFrame, metric_dictionary: DataFrame
) -> list[Check]:
    """Return :func:`fact_checks` plus, in the same scan, warnings for issues that may originate with the company."""
    relation = Relation("snapshot_fact", with_expected_unit(fact, metric_dictionary))
    return [
        *_fact_error_checks(relation),
        Check(
            relation,
            "value_num",
            "cross_source_agreement",
            has_source_conflict(),
            severity=WARN,
        ),
        Check(
            relation,
            "unit",
            "units_match_dictionary",
            has_unexpected_unit(),
            severity=WARN,
        ),
    ]


def dimension_checks(companies: DataFrame, metrics: DataFrame) -> list[Check]:
    """Return primary key checks for the company and metric dimensions."""
    return [
        *Relation("dim_company", companies).key("canonical_company"),
        *Relation("dim_metric", metrics).key("canonical_metric"),
    ]
