"""Build validated fact, dimension and review tables from the raw and lookup tables."""

import functools
import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from figuremill.operators import quality
from figuremill.operators.deliveries import differing_rows
from figuremill.operators.dimensions import (
    dim_company,
    build_dim_metric,
    join_star_schema,
)
from figuremill.operators.observations import (
    get_rejected_rows,
    stage_observations,
    tag_provenance,
    parse_observations,
)
from figuremill.plans import upkeep
from figuremill.plans.load import current_load_timestamp, replace_raw_table
from figuremill.plans.parallel import run_in_parallel
from figuremill.plans.upkeep import ENTITY_MAP, FACT, REVIEW
from figuremill.schemas import INPUT_TABLES, RAW_EXTRACTIONS
from figuremill.sources.warehouse import Warehouse

DIM_COMPANY = "dim_company"
DIM_METRIC = "dim_metric"
QUARANTINE = "quarantined_rows"
CHECK_RESULTS = "check_results"
TYPED_VIEW = "typed_observations"
STAGED_VIEW = "staged_observations"

_ROW_COUNTS = "rows_at_last_build"
_BUILT_TABLES = "tables_at_last_build"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BuildResult:
    """Data quality check results and the raw and quarantined row counts for a build."""

    checks: quality.Verdict
    n_raw_rows: int = 0
    n_quarantined: int = 0

    @property
    def binding_checks(self) -> quality.Verdict:
        """The checks that can block a build. Rows that fail the staging checks are quarantined instead."""
        return quality.Verdict(
            tuple(
                r
                for r in self.checks.results
                if r.relation_name != quality.STAGING_RELATION
            )
        )

    @property
    def verdict(self) -> str:
        """``failed`` on a blocking error or if all rows are quarantined, ``partial`` if some are, else ``passed``."""
        if not self.binding_checks.passed or 0 < self.n_raw_rows == self.n_quarantined:
            return "failed"
        return "partial" if self.n_quarantined else "passed"

    @property
    def passed(self) -> bool:
        return self.verdict != "failed"

    def __str__(self) -> str:
        summary = (
            [f"{self.n_quarantined} of {self.n_raw_rows} rows quarantined"]
            if self.n_quarantined
            else []
        )
        return "; ".join([self.verdict, *summary, *self.checks.findings])


def register_views(warehouse: Warehouse) -> None:
    """Register the typed and staged observations of a built warehouse as temporary views."""
    typed_df = parse_observations(
        warehouse.read(RAW_EXTRACTIONS), warehouse.read(ENTITY_MAP)
    )
    typed_df.createOrReplaceTempView(TYPED_VIEW)
    stage_observations(typed_df).createOrReplaceTempView(STAGED_VIEW)


def register_tables(warehouse: Warehouse) -> None:
    """Register each warehouse table as a temporary view with the same name."""
    for name in warehouse.table_names:
        warehouse.read(name).createOrReplaceTempView(name)


def quarantine_invalid_rows(warehouse: Warehouse, raw_df: DataFrame) -> None:
    """Append newly loaded rows that fail the staging checks to the quarantine table."""
    rejected_df = get_rejected_rows(raw_df)
    warehouse.create(QUARANTINE, rejected_df.schema)
    warehouse.append(QUARANTINE, rejected_df)


def _write_core_tables(
    warehouse: Warehouse, entity_map: DataFrame, metric_dictionary: DataFrame
) -> None:
    """Write the tables that depend only on the raw and lookup tables."""
    warehouse.create(RAW_EXTRACTIONS, INPUT_TABLES[RAW_EXTRACTIONS])
    raw_df = warehouse.read(RAW_EXTRACTIONS)
    write_fact = (
        upkeep.apply_entity_map if upkeep.has_fact(warehouse) else upkeep.rebuild_fact
    )
    run_in_parallel(
        warehouse.spark,
        lambda: write_fact(warehouse, entity_map),
        lambda: warehouse.replace(DIM_COMPANY, dim_company(raw_df, entity_map)),
        lambda: warehouse.replace(DIM_METRIC, build_dim_metric(metric_dictionary)),
        lambda: warehouse.replace(QUARANTINE, get_rejected_rows(raw_df)),
    )


def _check_core_tables(
    warehouse: Warehouse, lookup_results: quality.Verdict
) -> BuildResult:
    """Validate each built table in one scan. Staging checks read only quarantined rows, as no others can fail."""
    tables = (FACT, DIM_COMPANY, DIM_METRIC, QUARANTINE, ENTITY_MAP, RAW_EXTRACTIONS)
    fact_df, companies_df, metrics_df, rejected_df, entity_map, raw_df = map(
        warehouse.read, tables
    )
    checks = (
        quality.observation_checks(
            tag_provenance(parse_observations(rejected_df, entity_map))
        )
        + quality.fact_checks_and_warnings(fact_df, metrics_df)
        + quality.dimension_checks(companies_df, metrics_df)
    )
    results, *counts = run_in_parallel(
        warehouse.spark,
        lambda: quality.run_checks(checks),
        raw_df.count,
        rejected_df.count,
    )
    return BuildResult(lookup_results + results, *counts)


def _save_build_result(warehouse: Warehouse, result: BuildResult) -> None:
    with warehouse.transaction():
        warehouse.replace(
            CHECK_RESULTS, result.checks.to_frame(warehouse.spark).coalesce(1)
        )
        warehouse.progress[_ROW_COUNTS] = [result.n_raw_rows, result.n_quarantined]


def get_last_build_result(warehouse: Warehouse) -> BuildResult:
    """Return the result of the latest build, whether or not it was published."""
    results = tuple(
        quality.Result(*row) for row in warehouse.read(CHECK_RESULTS).collect()
    )
    return BuildResult(quality.Verdict(results), *warehouse.progress[_ROW_COUNTS])


def _validate_lookups(
    warehouse: Warehouse, entity_map: DataFrame, metric_dictionary: DataFrame
) -> quality.Verdict:
    results = quality.run_checks(
        quality.entity_map_checks(entity_map)
        + quality.dictionary_checks(metric_dictionary)
    )
    if not results.passed:
        _save_build_result(warehouse, BuildResult(results))
    results.require()
    return results


def _built_tables_signature(warehouse: Warehouse) -> str:
    return warehouse.signature(
        RAW_EXTRACTIONS,
        ENTITY_MAP,
        FACT,
        REVIEW,
        DIM_COMPANY,
        DIM_METRIC,
        QUARANTINE,
        CHECK_RESULTS,
    )


def _is_up_to_date(
    warehouse: Warehouse, entity_map: DataFrame, metric_dictionary: DataFrame
) -> bool:
    """Return whether all tables and lookups are unchanged since the last build."""
    lookups = {ENTITY_MAP: entity_map, DIM_METRIC: build_dim_metric(metric_dictionary)}
    return (
        upkeep.has_fact(warehouse)
        and warehouse.progress.get(_BUILT_TABLES) == _built_tables_signature(warehouse)
        and all(
            differing_rows(warehouse.read(name), df).isEmpty()
            for name, df in lookups.items()
        )
    )


def _build_tables(
    warehouse: Warehouse,
    entity_map: DataFrame,
    metric_dictionary: DataFrame,
    lookup_results: quality.Verdict,
) -> BuildResult:
    result = BuildResult(lookup_results)
    try:
        with warehouse.transaction():
            _write_core_tables(warehouse, entity_map, metric_dictionary)
            result = _check_core_tables(warehouse, lookup_results)
            result.binding_checks.require()
            run_in_parallel(
                warehouse.spark,
                lambda: upkeep.rebuild_review(warehouse),
                lambda: _save_build_result(warehouse, result),
            )
            warehouse.progress[_BUILT_TABLES] = _built_tables_signature(warehouse)
    except quality.QualityError:
        _save_build_result(warehouse, result)
        raise
    register_views(warehouse)
    log.info("checks %s", result)
    return result


def build(
    warehouse: Warehouse, entity_map: DataFrame, metric_dictionary: DataFrame
) -> BuildResult:
    """Build all tables in dependency order and commit them atomically if the blocking checks pass.

    An existing fact table is updated incrementally, and nothing is written if the inputs are unchanged. If a
    blocking check of severity ``error`` fails, downstream tables are skipped, readers still see the previous
    tables, and :class:`~figuremill.operators.quality.QualityError` is raised. The check results and the
    quarantined row count are saved on both success and failure.
    """
    if _is_up_to_date(warehouse, entity_map, metric_dictionary):
        register_views(warehouse)
        return get_last_build_result(warehouse)
    lookup_results = _validate_lookups(warehouse, entity_map, metric_dictionary)
    return _build_tables(warehouse, entity_map, metric_dictionary, lookup_results)


def full_refresh(
    warehouse: Warehouse,
    raw_dfs: Mapping[str, DataFrame],
    entity_map: DataFrame,
    metric_dictionary: DataFrame,
) -> BuildResult:
    """Overwrite the raw tables with ``raw_dfs`` using one new load timestamp, then rebuild all tables.

    Use this to pick up re-extracted files, which the incremental load skips. Invalid lookups abort the
    refresh before anything is overwritten.
    """
    lookup_results = _validate_lookups(warehouse, entity_map, metric_dictionary)
    loaded_at = current_load_timestamp()
    with warehouse.transaction():
        upkeep.discard_fact(warehouse)
        run_in_parallel(
            warehouse.spark,
            *[
                functools.partial(replace_raw_table, warehouse, table, df, loaded_at)
                for table, df in raw_dfs.items()
            ],
        )
    return _build_tables(warehouse, entity_map, metric_dictionary, lookup_results)


def read_star_schema(warehouse: Warehouse) -> DataFrame:
    """Return the fact table joined to both dimensions and the review table."""
    return join_star_schema(
        *[warehouse.read(name) for name in (FACT, DIM_COMPANY, DIM_METRIC, REVIEW)]
    )
