"""Ratings solved from equations over played matches, and the connected components within which they are comparable."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, greatest, least, when

from touchline.functions.scores import goal_margin
from touchline.operators.components import connected_components
from touchline.operators.equations import Equation, solve_by_group, solve_distributed
from touchline.operators.groups import ROWS_PER_TASK
from touchline.operators.matches import filter_not_null, is_played, played_appearances
from touchline.operators.skew import join_lookup
from touchline.operators.totals import rollup_aggregates
from touchline.schema import AWAY, GOAL_COLUMNS, HOME
from touchline.sources.storage import checkpoint

# Pseudocount added to both terms of the attack and defence ratios, shrinking them towards 1 for teams with few matches.
PRIOR_GOALS = 5
# PageRank damping factor: the fraction of a team's score distributed to the teams that beat it.
DAMPING = 0.85


def _aggregate_head_to_head(matches: DataFrame, *keys: str) -> DataFrame:
    """Return the head-to-head record per Team and Opponent. Each pair is aggregated once and then mirrored."""
    margin = goal_margin()
    appearances = played_appearances(
        matches, *keys, "Team", "Opponent", "GoalsFor", "GoalsAgainst"
    ).filter("Team < Opponent")
    pair_totals = appearances.groupBy(*keys, "Team", "Opponent").agg(
        count("*").alias("Played"),
        count_if(margin > 0).alias("Wins"),
        count_if(margin < 0).alias("Losses"),
        *rollup_aggregates(["GoalsFor", "GoalsAgainst"]),
    )
    team_cols = "Team, Opponent, Wins, Losses, GoalsFor, GoalsAgainst"
    mirrored_cols = "Opponent, Team, Losses, Wins, GoalsAgainst, GoalsFor"
    return checkpoint(pair_totals).selectExpr(
        *keys, "Played", f"stack(2, {team_cols}, {mirrored_cols}) AS ({team_cols})"
    )


def colley_ratings(matches: DataFrame, task_rows: int = ROWS_PER_TASK) -> DataFrame:
    """Compute Colley ratings per team and season across all competitions. Each season's ratings average 0.5.

    (2 + Played) * Rating = 1 + (Wins - Losses) / 2 + the sum of the opponent's Rating over the team's matches.
    ScheduleStrength is the mean Rating of those opponents.
    """
    head_to_head = _aggregate_head_to_head(filter_not_null(matches, "Season"), "Season")
    nodes = head_to_head.groupBy("Season", col("Team").alias("Node")).agg(
        *rollup_aggregates(["Played", "Wins", "Losses"])
    )
    edges = head_to_head.selectExpr(
        "Season", "Team AS Node", "Opponent AS Source", "Played AS Weight"
    )

    def compute_rating(node, opponent_rating_sum):
        return (1 + (node["Wins"] - node["Losses"]) / 2 + opponent_rating_sum) / (
            2 + node["Played"]
        )

    return solve_by_group(
        nodes, edges, ["Season"], Equation(compute_rating), task_rows
    ).selectExpr(
        "Season",
        "Node AS Team",
        "Played",
        "Wins",
        "Losses",
        "Value AS Rating",
        "Pulled / Played AS ScheduleStrength",
    )


def attack_and_defence(matches: DataFrame, task_rows: int = ROWS_PER_TASK) -> DataFrame:
    """Compute Attack and Defence factors around 1 per team, league and season. Lower Defence is better.

    Attack is the ratio of goals scored to an average team's expected goals against the same defences.
    Defence is the equivalent ratio for goals conceded. Matches with negative goal counts are excluded.
    """
    keys = ["League", "Season"]
    head_to_head = _aggregate_head_to_head(
        filter_not_null(matches, *keys).filter(least(*GOAL_COLUMNS) >= 0), *keys
    )
    mean_goals = checkpoint(
        head_to_head.groupBy(*keys).agg(
            (F.sum("GoalsFor") / F.sum("Played")).alias("MeanGoals")
        )
    )
    # Model each team as two nodes, prefixed with A for attack and D for defence.
    edges = head_to_head.selectExpr(
        *keys,
        "Played AS Weight",
        "stack(2, 'A' || Team, 'D' || Opponent, GoalsFor, 'D' || Team, 'A' || Opponent, GoalsAgainst)"
        " AS (Node, Source, Goals)",
    )
    nodes = join_lookup(
        edges.groupBy(*keys, "Node").agg(F.sum("Goals").alias("Goals")),
        mean_goals,
        keys,
    )

    def compute_factor(node, opponent_factor_sum):
        return (node["Goals"] + PRIOR_GOALS) / (
            node["MeanGoals"] * opponent_factor_sum + PRIOR_GOALS
        )

    solution = solve_by_group(
        nodes,
        edges.drop("Goals"),
        keys,
        Equation(compute_factor, positive=True),
        task_rows,
    )
    is_attack = col("Node").startswith("A")
    return solution.groupBy(*keys, expr("substr(Node, 2) AS Team")).agg(
        F.max(when(is_attack, col("Goals"))).alias("GoalsFor"),
        F.max(when(~is_attack, col("Goals"))).alias("GoalsAgainst"),
        F.max(when(is_attack, col("Value"))).alias("Attack"),
        F.max(when(~is_attack, col("Value"))).alias("Defence"),
    )


def win_graph_rank(matches: DataFrame, task_rows: int = ROWS_PER_TASK) -> DataFrame:
    """Compute an all-time PageRank with an edge from loser to winner for each defeat. Scores sum to 1.

    Unbeaten teams are dangling nodes whose scores are redistributed uniformly. This only scales all scores
    by a constant, so the equations omit that term and the result is normalized at the end.
    """
    head_to_head = _aggregate_head_to_head(matches)
    nodes = checkpoint(
        head_to_head.groupBy(col("Team").alias("Node")).agg(
            *rollup_aggregates(["Wins", "Losses"])
        )
    )
    opponent_losses = nodes.selectExpr("Node AS Opponent", "Losses AS OpponentLosses")
    wins = join_lookup(head_to_head.filter("Wins > 0"), opponent_losses, ["Opponent"])
    edges = wins.selectExpr(
        "Team AS Node", "Opponent AS Source", "Wins / OpponentLosses AS Weight"
    )
    pagerank_equation = Equation(
        lambda _, incoming_score: 1 - DAMPING + DAMPING * incoming_score, positive=True
    )
    solution = solve_distributed(nodes, edges, [], pagerank_equation, task_rows)
    total = solution.agg(F.sum("Value")).scalar()
    return solution.select(
        col("Node").alias("Team"),
        "Wins",
        "Losses",
        (col("Value") / total).alias("Score"),
    )


def find_connected_teams(
    matches: DataFrame, task_rows: int = ROWS_PER_TASK
) -> DataFrame:
    """Find the connected components of each season's match graph, each labelled by its first team in sort order."""
    edges = filter_not_null(matches.filter(is_played()), "Season").select(
        "Season",
        least(HOME.team, AWAY.team).alias("Low"),
        greatest(HOME.team, AWAY.team).alias("High"),
    )
    components = checkpoint(
        connected_components(edges, ["Season"], task_rows).toDF(
            "Season", "Team", "GroupName"
        )
    )
    sizes = components.groupBy("Season", "GroupName").agg(count("*").alias("GroupSize"))
    return join_lookup(components, sizes, ["Season", "GroupName"]).select(
        "Season", "Team", "GroupName", "GroupSize"
    )
