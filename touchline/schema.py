"""Column names and schemas for match data. All readers use explicit schemas rather than schema inference."""

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


@dataclass(frozen=True)
class Side:
    """Column names for the home or away side of a match. Both sides follow the same naming pattern."""

    name: str
    team: str

    @property
    def goals(self) -> str:
        return f"FullTime{self.team}Goals"

    @property
    def half_time_goals(self) -> str:
        return f"HalfTime{self.team}Goals"

    def statistic(self, name: str) -> str:
        return f"{self.team}{name}"


HOME = Side("home", "HomeTeam")
AWAY = Side("away", "AwayTeam")
SIDES = (HOME, AWAY)

# Per-side match statistics, and the sentinel value for a statistic that was not recorded.
STATISTICS = ("Shots", "ShotsOnTarget", "Corners", "Fouls", "YellowCards", "RedCards")
UNKNOWN = -1

GOAL_COLUMNS = tuple(side.goals for side in SIDES)
HALF_TIME_COLUMNS = tuple(side.half_time_goals for side in SIDES)
STATISTIC_COLUMNS = tuple(side.statistic(name) for name in STATISTICS for side in SIDES)

# Map CSV headers containing dots, which warehouses reject, to their data lake column names.
SOURCE_RENAMES = {
    "B365Over2.5Goals": "B365_Over_2_5_Goals",
    "B365Under2.5Goals": "B365_Under_2_5_Goals",
    "MarketMaxOver2.5Goals": "MarketMaxOver2_5Goals",
    "MarketMaxUnder2.5Goals": "MarketMaxUnder2_5Goals",
    "MarketAvgOver2.5Goals": "MarketAvgOver2_5Goals",
    "MarketAvgUnder2.5Goals": "MarketAvgUnder2_5Goals",
}

# Odds sources (one bookmaker, the market maximum and the market average), and the selections in each betting market.
BOOKMAKERS = ("B365", "MarketMax", "MarketAvg")
MARKETS = {"result": ("home", "draw", "away"), "goals": ("over", "under")}
SELECTIONS = (*MARKETS["result"], *MARKETS["goals"])

_SELECTION_HEADERS = {
    "home": "HomeTeam",
    "draw": "Draw",
    "away": "AwayTeam",
    "over": "Over2.5Goals",
    "under": "Under2.5Goals",
}


def odds_column(bookmaker: str, selection: str) -> str:
    """Return the name of the column holding a bookmaker's decimal odds for a selection."""
    header = bookmaker + _SELECTION_HEADERS[selection]
    return SOURCE_RENAMES.get(header, header)


def market_odds_columns(bookmaker: str, market: str) -> list[str]:
    """Return a bookmaker's decimal odds column names for all selections in a market."""
    return [odds_column(bookmaker, selection) for selection in MARKETS[market]]


ODDS_COLUMNS = tuple(
    name
    for market in MARKETS
    for bookmaker in BOOKMAKERS
    for name in market_odds_columns(bookmaker, market)
)


def _make_fields(data_type: DataType, *names: str) -> list[StructField]:
    return [StructField(name, data_type) for name in names]


MATCH_SCHEMA = StructType(
    _make_fields(LongType(), "MatchID")
    + _make_fields(StringType(), "League")
    + _make_fields(DateType(), "Date")
    + _make_fields(StringType(), "Time", "Season", HOME.team, AWAY.team)
    + _make_fields(LongType(), *GOAL_COLUMNS)
    + _make_fields(StringType(), "FullTimeResult")
    + _make_fields(LongType(), *HALF_TIME_COLUMNS, *STATISTIC_COLUMNS)
    + _make_fields(DoubleType(), *ODDS_COLUMNS)
)
MATCH_COLUMNS = tuple(MATCH_SCHEMA.fieldNames())

# Map each match column to its header in the source CSV files.
SOURCE_HEADERS = {name: name for name in MATCH_COLUMNS} | {
    name: header for header, name in SOURCE_RENAMES.items()
}

UPDATE_SCHEMA = StructType(
    _make_fields(LongType(), "UpdateID")
    + _make_fields(TimestampNTZType(), "PublishedAt", "ReceivedAt")
    + _make_fields(BooleanType(), "Withdrawn")
    + MATCH_SCHEMA.fields
)
FIXTURE_SCHEMA = StructType(
    _make_fields(LongType(), "FixtureID")
    + [
        MATCH_SCHEMA[name]
        for name in ("League", "Date", "Season", HOME.team, AWAY.team)
    ]
)
DOWNLOAD_SCHEMA = StructType(
    _make_fields(LongType(), "FileID")
    + _make_fields(StringType(), "FileName", "Content")
)
FILTER_SCHEMA = StructType(
    _make_fields(LongType(), "FilterID")
    + _make_fields(ArrayType(StringType()), "Seasons", "Teams")
)
