"""Monthly full refresh: ingest downloads into the lake, load the warehouse and publish statistics."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from touchline.plans.ingest import ingest_downloads, ingest_folder
from touchline.plans.load import (
    LAKE_TABLE,
    MATCH_TABLE,
    rebuild_match_table,
    register_lake,
)
from touchline.plans.transform import (
    STATS_TABLE,
    TRANSFORMED_FOLDER,
    load_season_stats,
    write_season_stats,
)
from touchline.sources.landing import UTF_8
from touchline.sources.storage import require_disjoint_folders
from touchline.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Maximum retries per step before the run fails.
INGEST_RETRIES = 2
STEP_RETRIES = 1


@dataclass(frozen=True)
class RefreshTargets:
    """Output folders and tables overwritten by a full refresh."""

    lake_folder: str
    transformed_folder: str
    lake_table: str = LAKE_TABLE
    match_table: str = MATCH_TABLE
    stats_table: str = STATS_TABLE

    @classmethod
    def inside(cls, warehouse: Warehouse) -> "RefreshTargets":
        """Create targets with default names and both folders under the warehouse root."""
        return cls(
            warehouse.folder("lake"),
            warehouse.folder(f"{TRANSFORMED_FOLDER}/{STATS_TABLE}"),
        )


def full_refresh(
    downloads: DataFrame | str,
    warehouse: Warehouse,
    targets: RefreshTargets,
    retry_delay_seconds: float = 5.0,
    encoding: str = UTF_8,
) -> DataFrame:
    """Run ingest, load and transform in order, and return the published statistics.

    `downloads` is either a DataFrame of downloads or the path to a landing folder, read using `encoding`.

    A step that exhausts its retries aborts the run. Steps are idempotent: each fully overwrites its output
    and leaves its input unchanged, so rerunning after a failure at any point produces the same tables.
    """
    output_folders = [targets.lake_folder, targets.transformed_folder]
    output_folders += [
        warehouse.folder(table) for table in (targets.match_table, targets.stats_table)
    ]
    if isinstance(downloads, str):
        require_disjoint_folders(warehouse.spark, downloads, *output_folders)
        ingest = partial(ingest_folder, warehouse.spark, encoding=encoding)
    else:
        require_disjoint_folders(warehouse.spark, *output_folders)
        ingest = ingest_downloads

    def run_step(
        step_name: str, action: Callable[[], object], max_retries: int = STEP_RETRIES
    ) -> None:
        _run_with_retries(step_name, action, max_retries, retry_delay_seconds)

    run_step("ingest", lambda: ingest(downloads, targets.lake_folder), INGEST_RETRIES)
    run_step(
        "register lake",
        lambda: register_lake(warehouse, targets.lake_folder, targets.lake_table),
    )
    run_step(
        "load matches",
        lambda: rebuild_match_table(warehouse, targets.lake_table, targets.match_table),
    )
    run_step(
        "transform",
        lambda: write_season_stats(
            warehouse.read(targets.match_table), targets.transformed_folder
        ),
    )
    run_step(
        "publish",
        lambda: load_season_stats(
            warehouse, targets.transformed_folder, targets.stats_table
        ),
    )
    return warehouse.read(targets.stats_table)


def _run_with_retries(
    step_name: str, action: Callable[[], object], max_retries: int, delay_seconds: float
) -> None:
    for retries_left in range(max_retries, -1, -1):
        try:
            action()
        except Exception:
            log.exception(
                "Step '%s' failed with %d retries left", step_name, retries_left
            )
            if not retries_left:
                raise
            time.sleep(delay_seconds)
        else:
            log.info("Step '%s' is done", step_name)
            return
