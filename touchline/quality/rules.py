"""Validation rules that match rows must pass before aggregation."""

import math
import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    when,
)

from touchline.functions.scores import result_by_goals
from touchline.functions.seasons import start_year
from touchline.schema import (
    GOAL_COLUMNS,
    HALF_TIME_COLUMNS,
    ODDS_COLUMNS,
    SIDES,
    STATISTIC_COLUMNS,
    UNKNOWN,
)
from touchline.sources.storage import (
    list_partition_folders,
    unsorted_writes,
    write_parquet,
)
from touchline.sources.warehouse import Warehouse

VALID_TABLE = "valid_matches"
QUARANTINE_TABLE = "quarantined_matches"


def _any(*conditions: str) -> Column:
    return expr(" OR ".join(f"({condition})" for condition in conditions))


def _violation_conditions() -> dict[str, Column]:
    """Map each rule name to its violation condition. A condition that evaluates to null is not a violation."""
    implied_result = result_by_goals()
    shot_cols = [
        (side.statistic("Shots"), side.statistic("ShotsOnTarget")) for side in SIDES
    ]
    empty_key_conditions = [
        f"coalesce({name}, '') = ''" for name in ("Season", "HomeTeam", "AwayTeam")
    ]
    return {
        "missing_key": _any("Date IS NULL", *empty_key_conditions),
        "same_team": col("HomeTeam") == col("AwayTeam"),
        "bad_season": col("Season").isNotNull() & start_year().isNull(),
        "missing_score": implied_result.isNull(),
        "result_mismatch": implied_result != coalesce("FullTimeResult", lit("")),
        "half_time_over_full_time": _any(
            *[f"{side.half_time_goals} > {side.goals}" for side in SIDES]
        ),
        "on_target_over_shots": _any(
            *[
                f"{total} >= 0 AND {total} < {on_target}"
                for total, on_target in shot_cols
            ]
        ),
        "negative_count": (least(*GOAL_COLUMNS, *HALF_TIME_COLUMNS) < 0)
        | (least(*STATISTIC_COLUMNS) < UNKNOWN),
        # Spark orders NaN above infinity.
        "bad_price": (least(*ODDS_COLUMNS) <= 1)
        | (greatest(*ODDS_COLUMNS) >= math.inf),
    }


def quarantine_matches(warehouse: Warehouse, matches: DataFrame) -> DataFrame:
    """Split matches into valid and quarantine tables, and return the quarantined rows.

    `RuleNames` lists the rules that each quarantined row violates. The two tables are partitions of one
    directory, so both are overwritten in a single pass, without any task buffering rows to sort them.
    """
    rules = _violation_conditions()
    violated_rules = array_compact(
        array(*[when(condition, name) for name, condition in rules.items()])
    )
    validated = matches.withColumn(
        "RuleNames", when(reduce(operator.or_, rules.values()), violated_rules)
    )
    destination = when(col("RuleNames").isNull(), VALID_TABLE).otherwise(
        QUARANTINE_TABLE
    )
    output_dir = warehouse.versions(VALID_TABLE).new_subfolder()
    with unsorted_writes(matches.sparkSession, partitions=2):
        write_parquet(
            validated.withColumn("Destination", destination),
            output_dir,
            partition_by="Destination",
        )
    partition_dirs = list_partition_folders(warehouse.spark, output_dir)
    for table, schema in (
        (VALID_TABLE, matches.schema),
        (QUARANTINE_TABLE, validated.schema),
    ):
        table_dirs = [partition_dirs[table]] if table in partition_dirs else []
        warehouse.commit(
            table, schema, table_dirs, f"SELECT {', '.join(schema.names)} FROM {{rows}}"
        )
    return warehouse.read(QUARANTINE_TABLE)


def rule_violations(quarantined: DataFrame) -> DataFrame:
    """Return one row per match and violated rule."""
    return quarantined.select(
        "MatchID", explode("RuleNames").alias("RuleName")
    ).distinct()
