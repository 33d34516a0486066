"""Transform: aggregate the match table by season and team, and publish the dashboard table."""

from pyspark.sql import DataFrame

from touchline.operators.cleaning import clean_matches
from touchline.operators.totals import Outcomes, season_stats
from touchline.sources.storage import write_parquet
from touchline.sources.versioned import resolve_current_path, replacing
from touchline.sources.warehouse import Warehouse

STATS_TABLE = "team_wise_season_stats"
TRANSFORMED_FOLDER = "transformed"


def write_season_stats(
    matches: DataFrame, folder: str, outcome_mode: Outcomes = Outcomes.RESULT_CODE
) -> None:
    """Clean and aggregate the matches, then overwrite `folder` with the result."""
    with replacing(matches.sparkSession, folder) as staging_folder:
        write_parquet(
            season_stats(clean_matches(matches), outcome_mode), staging_folder
        )


def load_season_stats(
    warehouse: Warehouse, folder: str, table: str = STATS_TABLE
) -> DataFrame:
    """Overwrite the published table with the data in `folder` and return it.

    The overwrite is atomic: on failure, the dashboard continues to read the previous version.
    """
    return warehouse.replace(
        table,
        warehouse.spark.read.parquet(resolve_current_path(warehouse.spark, folder)),
    )


def publish_season_stats(
    warehouse: Warehouse,
    matches: DataFrame,
    table: str = STATS_TABLE,
    outcome_mode: Outcomes = Outcomes.RESULT_CODE,
) -> DataFrame:
    """Write season statistics to the warehouse's `transformed` folder, then load them into `table`."""
    folder = warehouse.folder(f"{TRANSFORMED_FOLDER}/{table}")
    write_season_stats(matches, folder, outcome_mode)
    return load_season_stats(warehouse, folder, table)
