"""Independent DuckDB reference query that computes connected components of teams from the input tables."""

from touchline.operators.expected_sql import PLAYED_SIDES

CONNECTED_TEAMS = f"""
    WITH RECURSIVE links AS MATERIALIZED (
        SELECT DISTINCT Season, Team, Opponent FROM {PLAYED_SIDES} WHERE Season IS NOT NULL
    ), reached AS (
        SELECT Season, Team, Team AS Origin FROM links GROUP BY Season, Team HAVING Team < min(Opponent)
        UNION
        SELECT Season, Opponent, Origin FROM reached JOIN links USING (Season, Team) WHERE Origin < Opponent
    )
    SELECT Season, Team, min(Origin) AS GroupName, count(*) OVER (PARTITION BY Season, min(Origin)) AS GroupSize
    FROM reached GROUP BY Season, Team
"""
