"""Match version history and point-in-time totals, which a full reload does not preserve."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    explode,
    lead,
    lit,
    struct,
    zeroifnull,
)

from touchline.operators.ordered import OrderedRows
from touchline.operators.totals import rollup_aggregates
from touchline.operators.versions import VERSION_ORDER, get_latest_updates
from touchline.schema import AWAY, HOME, MATCH_COLUMNS


def build_version_history(matches: DataFrame, updates: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each match, with versions numbered from 1 and a ValidFrom/ValidTo interval.

    The snapshot row comes first and has a null ValidFrom; the current version has a null ValidTo. Withdrawals
    also count as versions.
    """
    baseline = matches.withColumn("Withdrawn", lit(False))
    versions = updates.drop("ReceivedAt").unionByName(
        baseline, allowMissingColumns=True
    )
    numbered = (
        OrderedRows.of(versions, ["MatchID"], VERSION_ORDER)
        .with_running_totals(VersionNumber=lit(1))
        .with_nearby(1, lambda window: {"ValidTo": lead("PublishedAt").over(window)})
    )
    version_exprs = (
        "VersionNumber",
        "UpdateID",
        "PublishedAt AS ValidFrom",
        "ValidTo",
        "Withdrawn",
    )
    return numbered.rows.selectExpr("MatchID", *version_exprs, *MATCH_COLUMNS[1:])


def compute_monthly_season_totals(matches: DataFrame, updates: DataFrame) -> DataFrame:
    """Compute match and goal totals per season as of each monthly run, using only the updates received by then.

    A run occurs on the first day after each month in which updates arrived. To avoid rebuilding the table
    for every run, each version is assigned the interval of runs it is valid for, and the intervals are aggregated.
    """
    fact_exprs = ("MatchID", "Season", f"{HOME.goals} + {AWAY.goals} AS Goals")
    received_updates = updates.selectExpr(
        *fact_exprs,
        *VERSION_ORDER,
        "Withdrawn",
        "last_day(date(ReceivedAt)) + 1 AS FirstRun",
    )
    baseline = matches.selectExpr(*fact_exprs, "false AS Withdrawn")
    # Deduplicate to one version per match and run, which bounds the window partitions below by the number of runs.
    versions = get_latest_updates(
        received_updates.unionByName(baseline, allowMissingColumns=True), "FirstRun"
    )

    arrival_window = Window.partitionBy("MatchID").orderBy("FirstRun")
    version_key = struct(*VERSION_ORDER)
    interval_totals = (
        versions.withColumn(
            "TakesOver", version_key == F.max(version_key).over(arrival_window)
        )
        .filter("TakesOver")
        .withColumn("ReplacedInRun", lead("FirstRun").over(arrival_window))
        .filter("NOT Withdrawn")
        .groupBy("Season", "FirstRun", "ReplacedInRun")
        .agg(
            count("*").alias("MatchCount"),
            count("Goals").alias("ScoredMatches"),
            zeroifnull(F.sum("Goals")).alias("Goals"),
        )
    )
    run_dates = (
        received_updates.select("FirstRun")
        .distinct()
        .agg(collect_list("FirstRun"))
        .scalar()
    )
    return (
        interval_totals.withColumn("RunDates", run_dates)
        .withColumn("RunDate", explode("RunDates"))
        .filter(
            "(FirstRun IS NULL OR FirstRun <= RunDate) AND (ReplacedInRun IS NULL OR RunDate < ReplacedInRun)"
        )
        .groupBy("RunDate", "Season")
        .agg(*rollup_aggregates(["MatchCount", "ScoredMatches", "Goals"]))
    )
