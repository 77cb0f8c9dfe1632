from __future__ import annotations

import math
from datetime import date, datetime

import pytest

from lapledger.sources.csv_files import read_csv, write_csv
from tests.odd_tables import EDGE_CASE_TEXTS
from tests.support import to_multiset

# Synthetic malformed strings that exercise CSV edge cases.
EDGE_CASE_STRINGS = [
    *EDGE_CASE_TEXTS,
    None,
    "\r",
    "\n",
    "end\r",
    ",",
    "\ufeffmark",
    "nul\x00l",
    "\x00",
    '"a" b',
]


@pytest.mark.parametrize("null_marker", ["", "\\N"])
def test_strings_round_trip(spark, frame, tmp_path, null_marker):
    df = frame(
        "first string, id int, last string",
        [(t, i, t) for i, t in enumerate(EDGE_CASE_STRINGS)],
    )
    write_csv(df, str(tmp_path / "out"), null_marker=null_marker)
    actual_df = read_csv(
        spark, str(tmp_path / "out"), df.schema, null_marker=null_marker
    )
    expected = [
        None if text == null_marker != "" else text for text in EDGE_CASE_STRINGS
    ]
    assert to_multiset(actual_df) == to_multiset(
        (text, i, text) for i, text in enumerate(expected)
    )


def test_doubles_dates_and_timestamps_round_trip(spark, frame, tmp_path):
    values = [
        (0.1 + 0.2, date(202, 5, 1), datetime(2024, 3, 31, 2, 30, 0, 999_999)),
        (math.inf, date(2024, 2, 29), datetime(1975, 1, 1)),
        (-math.inf, None, None),
        (math.nan, None, None),
    ]
    df = frame("speed double, day date, issued timestamp_ntz", values)
    write_csv(df, str(tmp_path / "out"))
    assert read_csv(spark, str(tmp_path / "out"), df.schema).intersect(df).count() == 4


@pytest.mark.parametrize("content", ["b,a\n1,2\n", "a,b\n1,two\n"])
def test_read_csv_rejects_mismatched_header_or_malformed_value(
    spark, frame, tmp_path, content
):
    (tmp_path / "in.csv").write_text(content)
    with pytest.raises(Exception, match="in.csv"):
        read_csv(
            spark, str(tmp_path / "in.csv"), frame("a int, b int", []).schema
        ).collect()
