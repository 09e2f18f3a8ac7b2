"""Monthly pipeline: ingest trip files and the zone lookup, build and test the models, and publish a run summary."""

import logging
import uuid
from collections.abc import Callable, Sequence
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame

from farehouse.city import AIRPORTS
from farehouse.models import relations
from farehouse.models.marts import DAILY_MART, HOURLY_MART
from farehouse.plans import build, load
from farehouse.plans.refresh import refresh_mart
from farehouse.plans.release import SanityChecks, check_models, release_summary
from farehouse.quality.data_tests import DataTest
from farehouse.quality.suite import DATA_TESTS
from farehouse.session import run_concurrently
from farehouse.sources.landing import require_months, stage_deliveries
from farehouse.storage import files
from farehouse.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


def _replace_zones(
    warehouse: Warehouse, zones: str | DataFrame, airports: Sequence[str]
) -> None:
    load.load_zones(warehouse, zones)
    build.define_zones_view(warehouse)
    build.build_zones(warehouse, airports)


def run_monthly_job(
    warehouse: Warehouse,
    landing: str,
    zones: str | DataFrame,
    run_id: str | None = None,
    airports: Sequence[str] = AIRPORTS,
    tests: Sequence[DataTest] = DATA_TESTS,
    strict: bool = False,
    max_invalid_percent: float | None = None,
    deliveries: DataFrame | None = None,
    months: Sequence[str] | None = None,
    checks: SanityChecks | None = None,
    after_stage: Callable[[str], None] | None = None,
) -> DataFrame:
    """Load, build and test the warehouse, and return the run summary.

    Completed stages are checkpointed in the warehouse under ``run_id``. Rerunning with the same id
    resumes at the first incomplete stage; without an id, all stages run. Every stage is atomic and
    idempotent, so the job can be interrupted at any point. Independent stages run concurrently unless
    ``after_stage`` is set. That callback receives each completed stage's name before the next starts.

    ``deliveries`` are first staged in the landing folder, filtered to ``months`` if given. Previously
    staged files are kept and reloaded. A month without a delivery raises ``MissingMonthsError``
    before any changes are made. If ``max_invalid_percent`` is set, files are validated as in
    :func:`load.reload_raw`. Failed tests or ``checks`` raise ``DataTestsFailed`` without rolling back the models.
    """
    if months is not None:
        if deliveries is None:
            raise ValueError("months choose among deliveries, and none were given")
        require_months(deliveries, months)
    checkpoint_dir = (
        f"{warehouse.root}/_runs/run-{quote(run_id or uuid.uuid4().hex, safe='')}"
    )
    completed_stages = files.list_names(warehouse.spark, checkpoint_dir)

    def run_stage(name: str, func: Callable, *args) -> None:
        if name in completed_stages:
            log.info("stage %s was finished before", name)
            return
        func(warehouse, *args)
        files.create_text(warehouse.spark, f"{checkpoint_dir}/{name}", "")
        log.info("stage %s is finished", name)
        if after_stage:
            after_stage(name)

    def run_independent_stages(*stages: tuple) -> None:
        for group in [[stage] for stage in stages] if after_stage else [stages]:
            run_concurrently(
                warehouse.spark, [partial(run_stage, *args) for args in group]
            )

    warehouse.register(relations.DOCUMENTED_RELATIONS)
    load.set_up(warehouse)
    if deliveries is not None:
        run_stage(
            "stage_files", lambda _: stage_deliveries(deliveries, landing, months)
        )
    run_independent_stages(
        ("load_raw", load.reload_raw, landing, max_invalid_percent),
        ("load_zones", _replace_zones, zones, airports),
    )
    build.define_views(warehouse, strict)
    run_stage("merge_fact", build.build_fact)
    run_independent_stages(
        ("daily_mart", refresh_mart, DAILY_MART),
        ("hourly_mart", refresh_mart, HOURLY_MART),
    )
    run_stage("data_tests", check_models, tests)
    return release_summary(warehouse, checks)
