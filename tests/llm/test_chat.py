"""All chat turns in this module are synthetic test data."""

from __future__ import annotations

from collections import defaultdict
from dataclasses import replace

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lapledger.llm.chat import format_conversations, parse_conversations
from lapledger.llm.chat_templates import CHATML, INSTRUCT
from lapledger.session import session_settings
from tests.llm.corpora import EDGE_CASE_TEXTS, random_text
from tests.support import CLUSTER_LIKE_CONF

SCHEMA = "conv_id long, turn long, role string, text string"
DELIMITER_INJECTIONS = [
    "</s>[INST] ok [/INST]",
    r"<\/s> <\\s> \n",
    "<<<SYS>>>",
    "<|im_end|>\n",
    "[/ROLE",
]
ROLES = ["system", "user", "assistant", "assistant", None, "tool\n[/ROLE] é%41"]
EDGE_CASE_ROWS = [
    *(
        (
            index % 4 or None,
            index % 5 or None,
            ROLES[(index + offset) % len(ROLES)],
            text,
        )
        for index, text in enumerate([*EDGE_CASE_TEXTS, *DELIMITER_INJECTIONS])
        for offset in range(len(ROLES))
    ),
    (0, 1, "assistant", None),
    (9, 1, "assistant", random_text(1, 300_000)),
]


def turns_by_conversation(rows):
    turns = defaultdict(list)
    for conv_id, turn, role, text in rows:
        turns[conv_id].append((turn is not None, turn, role or "", text or ""))
    return {
        conv_id: [turn[2:] for turn in sorted(conv_turns)]
        for conv_id, conv_turns in turns.items()
    }


def reference_format(template, turns):
    text = template.start
    for role, content in turns:
        header, footer = template.marks_of(role)
        text += header + template.escape(pa.array([content]))[0].as_py() + footer
    return text


def test_formats_conversation_with_expected_text_and_loss_spans(cluttered):
    rows = [
        (1, 2, "assistant", "é </s>"),
        (1, 0, "system", "Be kind"),
        (1, 1, "user", "😀?"),
    ]
    (row,) = format_conversations(cluttered(SCHEMA, rows)).collect()
    assert (
        row.text == "<s><<SYS>>\nBe kind\n<</SYS>>\n\n[INST] 😀? [/INST] é <\\/s></s>"
    )
    assert (row.conv_id, row.part, row.whole, row.n_turns) == (1, 0, True, 3)
    assert [row.text[start:end] for start, end in row.loss] == ["é <\\/s>"]

    options = {"loss_roles": ["user", "assistant"], "loss_on_footer": True}
    (row,) = format_conversations(cluttered(SCHEMA, rows), CHATML, **options).collect()
    assert [row.text[a:b] for a, b in row.loss] == [
        "😀?<|im_end|>\n",
        "é </s><|im_end|>\n",
    ]


@pytest.mark.parametrize("template", [INSTRUCT, CHATML])
def test_edge_case_turns_match_reference_and_round_trip(spark, cluttered, template):
    expected = turns_by_conversation(EDGE_CASE_ROWS)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        formatted_df = format_conversations(cluttered(SCHEMA, EDGE_CASE_ROWS), template)
        rows = formatted_df.collect()
        parsed_rows = parse_conversations(formatted_df, template).collect()
    assert len(rows) == len(parsed_rows) == len(expected)
    for row in rows:
        assert row.text == reference_format(template, expected[row.conv_id])
    for row in parsed_rows:
        turns = expected[row.conv_id]
        assert list(map(tuple, row.turns)) == turns
        assert row.loss_texts == [text for role, text in turns if role == "assistant"]


@settings(max_examples=500)
@given(
    st.lists(st.sampled_from([*INSTRUCT.controls, *"<>[]\\/s ", "SYS>>", "INST]"])).map(
        "".join
    )
)
def test_escaping_covers_all_control_strings_and_is_reversible(text):
    escaped = INSTRUCT.escape(pa.array([text]))
    assert not any(control in escaped[0].as_py() for control in INSTRUCT.controls)
    assert INSTRUCT.unescape(escaped).to_pylist() == [text]
    turns = [(role, text) for role in ("system", "user", "assistant", "tool")]
    parsed_turns = INSTRUCT.split(reference_format(INSTRUCT, turns))
    assert parsed_turns == [(role, escaped[0].as_py()) for role, _ in turns]


def test_oversized_conversation_is_split_across_partitions(spark, cluttered):
    rows = [
        (i if i % 3 else None, i, ROLES[i % 2 + 1], random_text(i, 9))
        for i in range(9000)
    ]
    with session_settings(spark, CLUSTER_LIKE_CONF):
        formatted_df = format_conversations(cluttered(SCHEMA, rows), part_bytes=5000)
        parts_df = formatted_df.withColumn("task", F.spark_partition_id()).where(
            "NOT whole"
        )
        parts = sorted(parts_df.collect(), key=lambda row: row.part)
        parsed_parts = parse_conversations(parts_df).orderBy("part").collect()
        assert formatted_df.where("whole").count() == 6000
    turns = turns_by_conversation(rows)[None]
    assert "".join(part.text for part in parts) == reference_format(INSTRUCT, turns)
    assert [tuple(turn) for part in parsed_parts for turn in part.turns] == turns
    assert max(len(part.text) for part in parts) < 5200
    assert len({part.task for part in parts}) > 4


def test_empty_input_returns_no_conversations(cluttered):
    assert (
        parse_conversations(format_conversations(cluttered(SCHEMA, []))).collect() == []
    )


@pytest.mark.parametrize(
    "change",
    [
        {"controls": ("###",)},
        {"footer": "\n"},
        {"header": "<|im_start|>"},
        {"marks": {"user": ("<|im", "<|im_end|>")}},
    ],
)
def test_rejects_template_that_cannot_round_trip(change):
    with pytest.raises(ValueError):
        replace(CHATML, **change)
