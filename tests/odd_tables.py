"""Generate small edge-case tables. All names and malformed strings are synthetic test data.

Only keys and required columns are guaranteed valid. Other columns are sampled from small value
sets so that nulls, ties, duplicates, orphaned rows and extreme values occur in combination.
"""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta

EDGE_CASE_TEXTS = [
    "",
    " ",
    "\\N",
    "Null",
    "NULL ",
    '""',
    '"',
    'say "go", then stop',
    "back\\slash\\",
    "two\nlines",
    "dos\r\nline",
    "lone\rreturn",
    "#hash",
    "\ttabbed\t",
    "nbsp\u00a0",
    "🏁" * 50,
    "🏁" * 51,
    "x" * 50 + " ",
    "long " * 900,
]
PLACES = [
    "Arno",
    "arno ",
    "ARNO",
    " Arno",
    "Árno",
    "Arno #2",
    "Brel",
    "Brel #2",
    "Cavo",
    "Дуно",
]
FORENAMES = [
    "Kra",
    "kra",
    "Ana",
    "A\u00f1a",
    "An\u0303a",
    "Svo",
    "Ли",
    "한",
    "A.",
    " Ana",
]
SURNAMES = [
    "Holm",
    "Holme",
    "holm ",
    "Halm",
    "Braith",
    "Ana",
    "Kra",
    "Вен",
    "🏁a",
    "de  Ro",
]
NATIONS = ["Vel", "vel", "Oro"]
LAP_TIMES = [
    "1:27.402",
    " 1:27.402 ",
    "00:01:27.402",
    "99:59:59.999",
    "1:60.000",
    "1:27.402\n",
]
LAP_TIMES += ["1:27.40", "١:27.402", "123:27.402", "1:2:27.402"]
CLOCK_TIMES = ["14:10:00", "00:00:00", "23:59:59", "24:00:00", "9:10:00", "14:10:00\n"]
SPEEDS = [
    150.5,
    150.5,
    171.25,
    190.0,
    201.75,
    1900.0,
    0.0,
    -3.0,
    math.nan,
    math.inf,
    -math.inf,
]
SMALL_NUMBERS = [0, 1, 1, 1, 2, 2, 57, 57, 57, 57, 57, 57, 200, 255, 255, 256, -1]
RANKS = [1, 1, 2, 2, 3, 4, 5, 9, 10, 11, 0, -4, 2**31 - 1, -(2**31)]
YEARS = [1979, 1989, 1990, 2019, 2021, 2022, 2023, 2024]
DAYS = [date(2018, 12, 31), date(2019, 1, 1), date(2022, 12, 31), date(2023, 1, 1)]
DAYS += [
    date(202, 5, 1),
    date(1990, 6, 3),
    date(2021, 7, 4),
    date(2022, 3, 6),
    date(2024, 9, 1),
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)

    def sample_nullable(values):
        return None if rng.random() < 0.1 else rng.choice(values)

    def sample_text(typical_values):
        return sample_nullable(
            EDGE_CASE_TEXTS if rng.random() < 0.15 else typical_values
        )

    def sample_skewed_key(max_id):
        """Return a foreign key that is 1 about a third of the time and occasionally orphaned."""
        return 1 if rng.random() < 1 / 3 else rng.randint(1, max_id + 2)

    def sample_nullable_key(max_id):
        return sample_nullable(range(1, max_id + 3))

    def sample_full_name():
        return f"{rng.choice(FORENAMES)} {rng.choice(SURNAMES)}"

    def sample_place_name():
        return rng.choice(PLACES) + rng.choice(["", "", " Park", " Ring"])

    def make_table(num_rows, make_row):
        return [make_row(row_id) for row_id in range(1, num_rows + 1)]

    def add_duplicates(rows):
        all_rows = (
            rows + rng.choices(rows, k=len(rows) // 4) + [rows[0]] * (len(rows) // 4)
        )
        return rng.sample(all_rows, len(all_rows))

    def make_result_fields():
        return {
            "car_number": sample_nullable(SMALL_NUMBERS),
            "finish_position": sample_nullable(RANKS),
            "race_ms": sample_nullable([5_400_000, 5_400_001]),
            "fastest_lap_time": sample_text(LAP_TIMES),
            "fastest_lap_speed": sample_nullable(SPEEDS),
        }

    def make_result_versions(result_id):
        base_row = make_result_fields() | {
            "result_id": result_id,
            "src_race_id": sample_nullable_key(25),
            "src_driver_id": sample_nullable_key(25),
            "constructor_id": sample_nullable_key(8),
            "grid": sample_nullable(RANKS),
            "position_order": sample_nullable(SMALL_NUMBERS),
            "laps": sample_nullable(SMALL_NUMBERS),
            "time_text": sample_nullable(EDGE_CASE_TEXTS),
            "fastest_lap": sample_nullable(SMALL_NUMBERS),
        }
        changes = [
            {},
            {},
            {"finish_position": sample_nullable(RANKS)},
            {"constructor_id": sample_nullable_key(8)},
        ]
        for year in rng.sample([1975, 1980, 1990, 2005, 2020, 2023], rng.randint(1, 4)):
            published_at = datetime(year, 1, 1) + timedelta(
                microseconds=rng.choice([-1, 0, 3 * 10**11])
            )
            yield base_row | rng.choice(changes) | {"published_at": published_at}

    def make_result(row_id):
        driver_id = sample_skewed_key(40)
        driver_fields = (
            {"team_id": driver_id % 5 + 1, "car_number": driver_id}
            if rng.random() < 0.8
            else {}
        )
        return make_result_fields() | {
            "race_results_id": row_id * 3,
            "driver_id": driver_id,
            "team_id": sample_skewed_key(12),
            "race_id": sample_skewed_key(30),
            "quali_position": rng.choice([None, rng.choice(RANKS)]),
            "start_position": rng.choice(RANKS),
            "classified_finish_position": sample_nullable(SMALL_NUMBERS),
            "completed_laps": sample_nullable(SMALL_NUMBERS),
            "fastest_lap_number": sample_nullable(SMALL_NUMBERS),
            **driver_fields,
        }

    def make_track(row_id):
        return {
            "track_id": row_id,
            "track_name": sample_place_name(),
            "temp_circuit_id": sample_nullable_key(8),
            "full_track_name": sample_text(PLACES),
            "city_location": sample_text(PLACES),
            "country_location": sample_text(NATIONS),
            "altitude": sample_nullable(RANKS),
        }

    def make_team(row_id):
        return {
            "team_id": row_id,
            "team_name": sample_text([sample_place_name()]) or "",
            "nationality": sample_text(NATIONS),
            "constructor_id": sample_nullable_key(8),
        }

    def make_driver(row_id):
        return {
            "driver_id": row_id,
            "driver_full_name": sample_text([sample_full_name()]) or "",
            "temp_driver_id": rng.choice(
                [
                    None,
                    sample_nullable_key(25),
                    sample_nullable_key(25),
                    sample_nullable_key(25),
                ]
            ),
            "driver_number": sample_text(["3", "10", "7", "3 "]),
            "nationality": sample_text(NATIONS),
            "duplicate_of": rng.choice(
                [
                    None,
                    None,
                    None,
                    row_id,
                    sample_nullable_key(40),
                    sample_nullable_key(40),
                ]
            ),
        }

    def make_race(row_id):
        return {
            "race_id": row_id,
            "season_id": sample_skewed_key(len(YEARS)),
            "track_id": sample_skewed_key(12),
            "race_day": sample_nullable(DAYS),
            "race_start_time": sample_text(CLOCK_TIMES),
            "temp_race_id": sample_nullable_key(25),
        }

    def make_circuit(row_id):
        return {
            "circuit_id": row_id,
            "circuit_ref": sample_text([sample_place_name()]),
            "circuit_name": sample_text(PLACES),
            "city": sample_text(PLACES),
            "country": sample_text(NATIONS),
            "alt": sample_nullable(RANKS),
        }

    def make_source_driver(row_id):
        return {
            "src_driver_id": row_id,
            "driver_number": sample_text(["3", "7"]),
            "forename": sample_text(FORENAMES),
            "surname": sample_text(SURNAMES),
            "nationality": sample_text(NATIONS),
        }

    def make_constructor(row_id):
        name = sample_text([sample_place_name()])
        return {
            "constructor_id": row_id,
            "constructor_name": name,
            "nationality": sample_text(NATIONS),
        }

    def make_source_race(row_id):
        return {
            "src_race_id": row_id,
            "race_year": sample_nullable([*YEARS[:3], 2025]),
            "circuit_id": sample_nullable_key(8),
            "race_date": sample_nullable([*DAYS, *[date(2025, 5, 4)] * 20]),
            "race_time": sample_text(CLOCK_TIMES),
        }

    def make_race_sheet_row(_):
        return {
            "sheet_id": sample_skewed_key(4),
            "track_name": sample_text([sample_place_name()]),
            "driver_full_name": sample_text([sample_full_name()]),
            "team_assoc": sample_text([sample_place_name(), "null"]),
            "points_awarded": sample_nullable([0, 0, 1, 15, 18, 19, 19, 25, 26, -2]),
        }

    def make_engine_supply(row_id):
        return {
            "supply_id": row_id,
            "calendar_year": sample_nullable([*YEARS[:3], 23]),
            "team_name": sample_text([sample_place_name()]),
            "manufac_name": sample_text(["Avrel", "AVREL ", " Avrel", "zeta", "Zeta "]),
        }

    return {
        "seasons": make_table(
            len(YEARS), lambda n: {"season_id": n, "calendar_year": YEARS[n - 1]}
        ),
        "tracks": make_table(12, make_track),
        "teams": make_table(12, make_team),
        "drivers": make_table(40, make_driver),
        "races": make_table(30, make_race),
        "race_results": make_table(500, make_result),
        "src_circuits": add_duplicates(make_table(14, make_circuit)),
        "src_drivers": add_duplicates(make_table(45, make_source_driver)),
        "src_constructors": add_duplicates(make_table(12, make_constructor)),
        "src_races": add_duplicates(make_table(45, make_source_race)),
        "src_results": add_duplicates(
            [
                row
                for result_id in range(1, 301)
                for row in make_result_versions(result_id)
            ]
        ),
        "race_sheets": add_duplicates(make_table(60, make_race_sheet_row)),
        "engine_supplies": make_table(200, make_engine_supply),
    }
