from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lapledger.functions import measures, text, times
from tests import brute_force

# Synthetic names covering accents, combining marks, special casing and non-BMP characters.
NAMES = [
    " Ana   RUÍZ ",
    "Rui\u0301z",
    "Łódź Øre",
    "İpek",
    "ΟΔΟΣ",
    "Йорк",
    "한글",
    "🏁a",
    "a\tb",
    "",
]


@pytest.fixture(scope="module")
def apply(frame):
    def evaluate(column, values, data_type="string"):
        return [
            row[0]
            for row in frame(f"v {data_type}", zip(values)).select(column).collect()
        ]

    return evaluate


def test_name_key_ignores_only_case_and_trailing_spaces(apply):
    actual = apply(text.name_key("v"), ["Ana  ", " ÁNA", "Ana\t", None])
    assert actual == ["ana", " ána", "ana\t", None]


def test_full_name_keeps_separator_when_parts_are_null(frame):
    names_df = frame(
        "a string, b string", [("Ana", None), (None, "Ruiz"), (None, None)]
    )
    assert [row[0] for row in names_df.select(text.full_name("a", "b")).collect()] == [
        "Ana ",
        " Ruiz",
        " ",
    ]


def test_like_any(apply):
    names = ["KRAN", "Braith  ", "Okra", "Kŕan"]
    assert apply(text.like_any("v", ["Kr%", "%aith"]), names) == [
        True,
        True,
        False,
        False,
    ]
    assert apply(text.like_any("v", []), names) == [False] * 4


def test_replace_text_is_case_insensitive_and_literal(apply):
    actual = apply(text.replace_text("v", "é.", "$1"), ["É. é. e. éx", None])
    assert actual == ["$1 $1 e. éx", None]
    assert apply(text.replace_text("v", "x", "y") == "A", ["a", "A"]) == [False, True]


def test_normalise_name_and_trigrams_match_python_reference(apply):
    assert apply(text.normalise_name("v"), NAMES) == [
        brute_force.normalize_name(name) for name in NAMES
    ]
    actual = apply(text.trigrams(F.lower(F.trim("v"))), NAMES)
    assert list(map(sorted, actual)) == [
        sorted(brute_force.trigram_set(name)) for name in NAMES
    ]


def test_parse_lap_time_ms(apply):
    valid = {"1:27.402": 87_402, " 00:01:27.402 ": 87_402, "99:59:59.999": 359_999_999}
    invalid = [
        None,
        "",
        "\\N",
        "1:60.000",
        "1:27.40",
        "1:27.402\n",
        "١:27.402",
        "100:27.402",
    ]
    assert apply(times.parse_lap_time_ms("v"), valid) == list(valid.values())
    assert apply(times.parse_lap_time_ms("v"), invalid) == [None] * len(invalid)


def test_decade_floors_to_multiple_of_ten(apply):
    assert apply(times.decade("v"), [1979, 1980, -1], "int") == [1970, 1980, -10]


@pytest.mark.parametrize(
    ("places", "mean"), [([1, 2, None], 1), ([-1, -2], -1), ([None], None)]
)
def test_truncated_mean_rounds_toward_zero(apply, places, mean):
    assert apply(
        F.expr(measures.truncated_mean("sum(v)", "count(v)")), places, "int"
    ) == [mean]


def test_only_top_ten_positions_score_points(frame):
    positions_df = frame("finish_position int", zip([None, -1, 0, 1, 2, 10, 11]))
    points = [row[0] for row in positions_df.selectExpr(measures.POINTS).collect()]
    assert points == [0, 0, 0, 25, 18, 1, 0]
