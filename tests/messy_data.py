"""Generators for a small dataset with a high rate of edge cases. All names and corrupted text are synthetic."""

import csv
import io
import math
import random
from datetime import date, timedelta
from pathlib import Path

from tests.support import (
    make_download,
    append_input_rows,
    match,
    update,
    make_delete_update,
)
from touchline.schema import (
    HALF_TIME_COLUMNS,
    ODDS_COLUMNS,
    SOURCE_HEADERS,
    STATISTIC_COLUMNS,
)
from touchline.sources import tables

SKEWED_TEAM = "Scratch XI"
TEAMS = [
    "Ashby",
    "Brook",
    "Corby",
    "Derwent",
    "Elm Park",
    "Fenn, Old Boys",
    'The "Gulls"',
    "Håby",
    "Isle\\Rovers",
]
MISSPELT_TEAMS = [
    "ashby",
    "ASHBY",
    " Ashby",
    "Ashbby",
    "Asby",
    "Elm  Park ",
    "Haby",
    "HÅBY",
    "Håby🏆",
]
EDGE_CASE_TEAMS = [None, "", " ", "A", *MISSPELT_TEAMS, "ｚ"]
LEAGUES = ["First", "Second", "Friendlies"]
IRREGULAR_SEASON_LABELS = [
    "1999",
    "2020-21",
    "2020/2021",
    "unknown",
    "2020-2022",
    "x-2021",
    "2020-2021-2022",
    " 2020-2021",
]
EDGE_CASE_SEASONS = [None, "", *IRREGULAR_SEASON_LABELS]
EDGE_CASE_TIMES = [
    None,
    "",
    "nan",
    "TBC",
    "9:30",
    "25:00",
    "15:00:00",
    "15:60",
    "07:05:61",
    " 15:00",
]
EDGE_CASE_PRICES = [None, None, 0.0, 1.0, -1.0, 1.005, 1.125, 95.0, math.nan, math.inf]
MALFORMED_FIELDS = [
    "?",
    "abd",
    "4.5",
    "5/2",
    "14/08/1993",
    "2021-02-30",
    "2021-2-3",
    " 3",
    "9" * 20,
]


def _maybe_edge_case(
    rng: random.Random, default, edge_cases: list, edge_case_rate: float = 0.12
):
    return rng.choice(edge_cases) if rng.random() < edge_case_rate else default


def make_messy_match(rng: random.Random, match_id: int) -> dict:
    """Generate a match row whose values may be missing, malformed or inconsistent."""
    year = rng.choice([2010, 2013, 2014, 2020, 2021, 2023])
    home = SKEWED_TEAM if rng.random() < 1 / 3 else rng.choice(TEAMS)
    row = match(
        match_id,
        _maybe_edge_case(rng, home, EDGE_CASE_TEAMS),
        _maybe_edge_case(rng, rng.choice(TEAMS), EDGE_CASE_TEAMS),
        _maybe_edge_case(rng, rng.randrange(5), [None, None, -1], 0.06),
        _maybe_edge_case(rng, rng.randrange(4), [None, None, -2], 0.06),
        League=_maybe_edge_case(rng, rng.choice(LEAGUES), [None, "", "first"], 0.06),
        Season=_maybe_edge_case(rng, f"{year}-{year + 1}", EDGE_CASE_SEASONS),
        Date=_maybe_edge_case(
            rng,
            date(year, 7, 31) + timedelta(days=rng.choice([0, 123, 213, 306])),
            [None],
            0.05,
        ),
        Time=_maybe_edge_case(rng, "15:00", EDGE_CASE_TIMES, 0.4),
        **{
            name: _maybe_edge_case(rng, rng.randrange(3), [None, -1])
            for name in HALF_TIME_COLUMNS
        },
        **{
            name: _maybe_edge_case(rng, rng.randrange(12), [None, -1, -1, -2, 99], 0.04)
            for name in STATISTIC_COLUMNS
        },
        **{
            name: _maybe_edge_case(
                rng, rng.randrange(22, 130) / 20, EDGE_CASE_PRICES, 0.06
            )
            for name in ODDS_COLUMNS
        },
    )
    return row | {
        "FullTimeResult": _maybe_edge_case(
            rng, row["FullTimeResult"], [None, "", "h", "D ", "H", "A"]
        )
    }


def make_messy_matches(rng: random.Random, count: int = 900) -> list[dict]:
    """Generate match rows with sparse random IDs and duplicates, including one heavily duplicated row."""
    rows = [
        make_messy_match(rng, match_id)
        for match_id in rng.sample(range(-(10**15), 10**15), count)
    ]
    rows += rng.choices(rows, k=count // 10) + [rows[0]] * 40
    rng.shuffle(rows)
    return rows


def make_messy_updates(
    rng: random.Random, matches: list[dict], count: int = 400
) -> list[dict]:
    """Generate updates, inserts and deletes with tied timestamps, late or early arrivals, and duplicates."""
    deleted_season_rows = [row for row in matches if row["Season"] == "2010-2011"]
    targets = rng.sample(matches, 80) + [
        make_messy_match(rng, match_id) for match_id in range(40)
    ]
    targets += targets[:1] * 50
    updates = [
        make_delete_update(-i, 9_000, row["MatchID"])
        for i, row in enumerate(deleted_season_rows, start=1)
    ]
    for update_id in rng.sample(range(10_000), count):
        target = rng.choice(targets)
        offset_hours = rng.randrange(60) * 43.325
        delay_hours = rng.choice(
            [0.0, 0.0001, -0.0001, 23.5, 24.0, 24.000001, 500.0, 1_500.0]
        )
        match_row = rng.choice(
            [
                target,
                target | {"FullTimeHomeTeamGoals": 7},
                make_messy_match(rng, target["MatchID"]),
            ]
        )
        is_delete = rng.random() < 0.15 or match_row["Season"] == "2010-2011"
        if is_delete:
            updates.append(
                make_delete_update(
                    update_id, offset_hours, target["MatchID"], delay_hours
                )
            )
        else:
            updates.append(update(update_id, offset_hours, match_row, delay_hours))
    updates += rng.choices(updates, k=count // 8)
    rng.shuffle(updates)
    return updates


def format_csv_line(fields: list) -> str:
    """Format the fields as a CSV line without a line terminator."""
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(fields)
    return buffer.getvalue()


def _make_messy_csv(
    rng: random.Random, rows: list[dict], headers: dict[str, str]
) -> str:
    lines = [format_csv_line(list(headers.values()))]
    for row in rows:
        fields = [
            row.get(name, rng.choice(["", 'said "no", twice'])) for name in headers
        ]
        named_fields = zip(headers, fields)
        fields = [
            f"{field}.0" if name in STATISTIC_COLUMNS and field else field
            for name, field in named_fields
        ]
        for _ in range(rng.choice([0] * 8 + [1, 3])):
            fields[rng.randrange(len(fields))] = rng.choice(MALFORMED_FIELDS)
        edge_case_lines = [
            "",
            " ",
            lines[0],
            lines[-1],
            format_csv_line(fields[:-1]),
            format_csv_line([*fields, ""]),
        ]
        lines.append(_maybe_edge_case(rng, format_csv_line(fields), edge_case_lines))
    line_terminator = rng.choice(["\n", "\r\n"])
    return line_terminator.join(lines) + rng.choice(["", line_terminator])


def make_messy_downloads(rng: random.Random) -> list[dict]:
    """Generate download rows with schema drift, malformed lines and repeated downloads of the same file."""
    matches = [make_messy_match(rng, match_id) for match_id in range(30)]
    drifted_headers = dict(rng.sample(list(SOURCE_HEADERS.items()), 25)) | {
        "Remarks": "Remarks",
        "Note": 'A "note", really',
    }
    header_variants = [SOURCE_HEADERS] * 4 + [
        drifted_headers,
        {name: name for name in SOURCE_HEADERS},
        {"Season": "Season"},
    ]
    file_names = [f"results_{i}.csv" for i in range(9)] + [
        "results_0.CSV",
        "notes.txt",
        "results_1.csv.bak",
    ]
    contents = [
        _make_messy_csv(rng, rng.sample(matches, 20), rng.choice(header_variants))
        for _ in range(36)
    ]
    contents += [
        None,
        None,
        "",
        "",
        format_csv_line(list(SOURCE_HEADERS.values())),
        "\n\nstray\n",
    ]
    files = [(rng.choice(file_names), content) for content in contents]
    files.append(
        (
            "large.csv",
            _make_messy_csv(rng, rng.choices(matches, k=1_200), SOURCE_HEADERS),
        )
    )
    downloads = [
        make_download(file_id, *file)
        for file_id, file in zip(rng.sample(range(500), len(files)), files)
    ]
    return downloads + [
        make_download(500, "results_0.csv", None),
        make_download(501, "results_1.csv", ""),
    ]


def make_messy_filters(rng: random.Random) -> list[dict]:
    """Generate filter rows whose lists may be null, empty, or contain duplicate, null or unknown values."""

    def sample_values(values: list) -> list | None:
        return _maybe_edge_case(
            rng, rng.choices(values, k=rng.randrange(1, 7)), [None, [], [None]], 0.4
        )

    seasons = ["2013-2014", "2020-2021", "2021-2022", *EDGE_CASE_SEASONS[:4]]
    teams = [SKEWED_TEAM, *TEAMS, *EDGE_CASE_TEAMS[:6], "?"]
    return [
        {
            "FilterID": filter_id,
            "Seasons": sample_values(seasons),
            "Teams": sample_values(teams),
        }
        for filter_id in range(120)
    ]


def write_messy_tables(data_dir: Path, seed: int = 7) -> None:
    """Generate all four input tables and write them to the data directory."""
    rng = random.Random(seed)
    matches = make_messy_matches(rng)
    append_input_rows(data_dir, tables.MATCHES, matches[::2])
    append_input_rows(data_dir, tables.MATCHES, matches[1::2])
    append_input_rows(data_dir, tables.UPDATES, make_messy_updates(rng, matches))
    append_input_rows(data_dir, tables.DOWNLOADS, make_messy_downloads(rng))
    append_input_rows(data_dir, tables.FILTERS, make_messy_filters(rng))
