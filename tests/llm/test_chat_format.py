"""Round-trip tests for chat formatting. All conversations are synthetic."""

import hashlib
import random

import pytest
from pyspark.sql.functions import lit

from quotelab.llm.chat_format import ChatTemplate, compute_chat_digests, format_chats
from tests.llm.corpus import get_executed_plan, table

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
TEMPLATE = ChatTemplate()


def test_formats_conversation_and_computes_loss_spans(spark):
    turns_df = table(
        spark, [(1, 1, "assistant", "é</s>"), (1, 0, "user", "😀\\")], TURNS_SCHEMA
    ).withColumn("part", lit(0))
    chats_df = format_chats(turns_df)
    assert get_executed_plan(chats_df).count("Exchange") == 1
    (chat,) = chats_df.collect()
    assert (
        chat.formatted
        == r"<|start|>user<|message|>😀\\<|end|><|start|>assistant<|message|>é<\/s><|end|>"
    )
    assert [chat.formatted[start:stop] for start, stop in chat.loss_spans] == [
        r"é<\/s>"
    ]


@pytest.mark.parametrize("limits", [{}, {"turns_per_section": 16, "part_bytes": 200}])
def test_adversarial_and_edge_case_turns_round_trip(spark, limits):
    rng = random.Random(7)
    fragments = [
        "<|end|>",
        "<|start|>",
        "<|message|>",
        "<|",
        "end|>",
        "</s>",
        "[INST]",
        "\\",
        "\n",
        "$0",
        "é",
        "😀",
        "a",
    ]
    roles = ["user", "assistant", "system", None, "assistant<|message|>"]
    texts = {
        turn: "".join(rng.choices(fragments, k=turn % 7)) for turn in range(-20, 400)
    }
    rows = [
        (
            rng.choice([0, 0, rng.randint(1, 40), None]),
            turn,
            rng.choice(roles),
            texts[turn],
        )
        for turn in texts
    ]
    rows += [
        (50, None, "assistant", "last"),
        (50, 3, "user", None),
        *[(50, 3, "assistant", "tie")] * 2,
    ]
    rows += [(51, 0, "assistant", "long " * 400_000)]
    expected = {}
    for conv_id, _, role, text in sorted(
        rows, key=lambda row: (row[1] is None, row[1] or 0, row[2] or "")
    ):
        expected.setdefault(conv_id, []).append((role or "", text or ""))

    chats_df = format_chats(table(spark, rows, TURNS_SCHEMA), **limits)
    parts = chats_df.orderBy("part").collect()
    digests = {row.conv_id: row for row in compute_chat_digests(chats_df).collect()}
    assert digests.keys() == expected.keys()
    for conv_id, turns in expected.items():
        formatted = "".join(part.formatted for part in parts if part.conv_id == conv_id)
        assert TEMPLATE.parse(formatted) == turns
        assert formatted.count(TEMPLATE.end) == len(turns)
        assert not any(
            control_token in formatted for control_token in TEMPLATE.reserved
        )
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        hashes = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, assistant_text)
        ]
        assert digests[conv_id][1:] == (
            len(turns),
            hashes[0],
            len(assistant_text),
            hashes[1],
            len(formatted),
        )
    assert sum(part.conv_id == 0 for part in parts) > 25 * bool(limits)


def test_empty_input_returns_no_rows(spark):
    assert (
        compute_chat_digests(format_chats(table(spark, [], TURNS_SCHEMA))).collect()
        == []
    )


@pytest.mark.parametrize(
    "markers", [{"end": "###"}, {"message": "\n"}, {"start": "<\\s>"}]
)
def test_rejects_markers_that_cannot_be_escaped(markers):
    with pytest.raises(ValueError):
        ChatTemplate(**markers)
