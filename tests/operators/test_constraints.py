from __future__ import annotations

import pytest

from lapledger.errors import IntegrityError
from lapledger.operators import constraints
from lapledger.operators.constraints import (
    ForeignKey,
    FormatRule,
    Length,
    NotNull,
    PrimaryKey,
    Range,
    Unique,
)
from lapledger.operators.duplicates import collapse_duplicates
from tests.support import to_multiset

CARS = [
    (1, 0, "ab"),
    (1, 255, "a'c"),
    (None, 256, "a"),
    (2, None, None),
    (3, None, None),
]


@pytest.fixture(scope="module")
def tables(frame):
    return {
        "cars": frame("id int, number int, code string", CARS),
        "numbers": frame("n int", [(0,), (0,), (255,), (None,)]),
    }


def test_counts_violations_for_each_constraint_type(tables):
    expected = {
        PrimaryKey("id"): 3,
        Unique(("number", "code")): 2,
        Unique(("id", "number")): 0,
        ForeignKey("number", "numbers"): 1,
        NotNull("code"): 2,
        Range("number", 0, 255): 1,
        Length("code", 2): 1,
        FormatRule("code", r"\Aa'?\w\z"): 1,
    }
    actual = constraints.count_violations(tables, {"cars": list(expected)})
    assert actual == {("cars", rule): count for rule, count in expected.items()}


def test_enforce_reports_only_violated_constraints(tables):
    constraints.enforce(tables, {"cars": [Length("code", 3)]})
    with pytest.raises(
        IntegrityError, match=r"^2 rows of cars break NotNull\(column='code'\)$"
    ):
        constraints.enforce(tables, {"cars": [Length("code", 3), NotNull("code")]})


def test_reason_is_first_violated_constraint(tables):
    reason = constraints.first_violation([NotNull("id"), Range("number", 0, 200)])
    assert to_multiset(tables["cars"].select(reason)) == to_multiset(
        zip([None, "range:number", "not_null:id", None, None])
    )


def test_require_unique_raises_only_for_duplicates_involving_new_rows(tables, caplog):
    constraints.require_unique(tables["cars"], ["id"], is_new="id = 3")
    assert "repeated before this load" in caplog.text
    with pytest.raises(IntegrityError):
        constraints.require_unique(tables["cars"], ["id"], is_new="number = 255")


def test_surviving_row_keeps_its_values_and_fills_nulls_from_duplicates(frame):
    rows = [(5, None, 14, 60, None), (6, None, 3, 60, None), (90, None, None, 57, None)]
    df = frame("id int, car int, quali int, laps int, ms int", [*rows, (7, 2, 1, 1, 1)])
    assert to_multiset(collapse_duplicates(df, ["car"], "id")) == to_multiset(
        [(90, None, 14, 57, None, 3), (7, 2, 1, 1, 1, 1)]
    )
