"""Tests for chat formatting. All conversation turns are synthetic."""

import hashlib
import json

from hypothesis import given as for_all
from hypothesis import strategies as st

from rosterflow.llm.chat import Turn, format_conversations, render
from rosterflow.llm.chat_template import (
    DelimitedChatTemplate,
    compute_conversation_digests,
    parse_turns,
    unescape,
)
from tests.llm.corpus import given
from tests.support import plain
from tests.support.data import assert_rows_equal, make_df, rows

SCHEMA = "conv_id bigint, turn bigint, role string, text string, stretch string, spans string"
CHAT = [
    Turn("user", "user?"),
    Turn("assistant", "<think>hm</think>0"),
    Turn("user", ""),
    Turn("assistant", "1 user"),
]
FRAGMENTS = [*"\\#: \n01he🙂", "###", "</turn>", "</turn", "### user: "]

adversarial_texts = st.lists(st.sampled_from(FRAGMENTS), max_size=8).map("".join)


def extract_span_texts(rendering) -> list[str]:
    return [
        rendering.formatted[span.text_start : span.text_end] for span in rendering.spans
    ]


def expected_digests(turns: list[dict]) -> list[dict]:
    expected = []
    for conv_id, conv_rows in plain.group_by(turns, "conv_id").items():
        ordered = sorted(
            (row["turn"] is None, row["turn"], row["role"] or "", row["text"] or "")
            for row in conv_rows
        )
        chat = [Turn(*row[2:]) for row in ordered]
        serialized_turns = "".join(f"{role}\n{text}\n" for role, text in chat)
        loss_text = "".join(text for role, text in chat if role == "assistant")
        expected.append(
            {
                "conv_id": conv_id,
                "n_turns": len(chat),
                "turns_sha256": hashlib.sha256(serialized_turns.encode()).hexdigest(),
                "loss_chars": len(loss_text),
                "loss_sha256": hashlib.sha256(loss_text.encode()).hexdigest(),
                "formatted_chars": len(DelimitedChatTemplate()(chat)),
                "rewrites_history": False,
            }
        )
    return expected


@for_all(st.lists(st.builds(Turn, adversarial_texts, adversarial_texts), max_size=5))
def test_escaping_prevents_delimiter_injection(turns):
    rendering = render(DelimitedChatTemplate(), turns)
    assert parse_turns(rendering.formatted) == turns
    assert list(map(unescape, extract_span_texts(rendering))) == [
        turn.text for turn in turns
    ]
    assert (
        rendering.formatted.count("###")
        == rendering.formatted.count("</turn>")
        == len(turns)
    )
    assert (
        "".join(rendering.formatted[span.start : span.end] for span in rendering.spans)
        == rendering.formatted
    )


def test_finds_spans_when_template_numbers_turns_and_transforms_text():
    def numbered_template(turns):
        return "<s>" + "".join(
            f"[{index} {role}] {text.upper()};"
            for index, (role, text) in enumerate(turns)
        )

    rendering = render(numbered_template, CHAT)
    assert not rendering.rewrites_history
    assert extract_span_texts(rendering) == [turn.text.upper() for turn in CHAT]


def test_template_that_strips_earlier_reasoning_rewrites_history():
    def strip_earlier_reasoning(turns):
        stripped = [
            Turn(role, text.rpartition("</think>")[2]) for role, text in turns[:-1]
        ] + list(turns[-1:])
        return "".join(f"{role}: {text}\n" for role, text in stripped)

    rendering = render(strip_earlier_reasoning, CHAT)
    assert (
        rendering.rewrites_history
        and rendering.formatted == strip_earlier_reasoning(CHAT)
    )
    assert extract_span_texts(rendering) == ["user?", "0", "", "1 user"]
    assert not render(strip_earlier_reasoning, CHAT[:2]).rewrites_history


def test_finds_spans_when_template_appends_suffix_or_omits_turns():
    as_json = render(json.dumps, CHAT)
    assert as_json.rewrites_history and extract_span_texts(as_json) == [
        turn.text for turn in CHAT
    ]
    assert extract_span_texts(
        render(lambda turns: f"last: {turns[-1].text}.", CHAT)
    ) == ["", "", "", "1 user"]


def test_edge_case_and_corpus_conversations_round_trip(spark):
    edge_cases = [
        (-1, 1, "assistant", None),
        (-1, 0, None, "no role"),
        (-1, None, "user", "no number"),
        (-2, 0, "assistant", "b"),
        (-2, 0, "assistant", "a"),
        (-2, 0, "assistant", "a"),
        (-3, -600, "assistant", r"\### Assistant: </turn> ok"),
        (-3, 10**12, "assistant", "long 🙂 " * 200_000),
        (None, 0, "user", ""),
    ]
    turns = [
        dict(zip(("conv_id", "turn", "role", "text"), row)) for row in edge_cases
    ] + given("conversations")
    samples = format_conversations(
        make_df(spark, turns, SCHEMA), DelimitedChatTemplate()
    )
    assert_rows_equal(compute_conversation_digests(samples), expected_digests(turns))


def test_long_conversation_is_split_by_max_turns(spark):
    turns = [
        {"conv_id": 1, "turn": min(n, 700), "role": "assistant", "text": str(n)}
        for n in range(900)
    ]
    samples = format_conversations(
        make_df(spark, turns, SCHEMA), DelimitedChatTemplate(), max_turns=32
    )
    assert max(len(sample["spans"]) for sample in rows(samples)) == 32
    assert samples.selectExpr("spark_partition_id()").distinct().count() > 4
    assert_rows_equal(compute_conversation_digests(samples), expected_digests(turns))


def test_is_whole_flags_only_unsplit_conversations(spark):
    whole = {1: [0, 1], 2: [0, 1, 2, 3], 3: [8, 9], 4: [None, None], None: [0]}
    split = {5: [3, 4], 6: [0, None], 7: [1] * 5, 8: [-9, 0]}
    turns = [
        {"conv_id": conv_id, "turn": turn, "role": "assistant", "text": str(turn)}
        for conv_id, turn_numbers in (whole | split).items()
        for turn in turn_numbers
    ]
    samples = format_conversations(
        make_df(spark, turns, SCHEMA), DelimitedChatTemplate(), max_turns=4
    )
    expected = [
        {"conv_id": conv_id, "is_whole": conv_id in whole}
        for conv_id in (*whole, *split, *split)
    ]
    assert_rows_equal(samples.select("conv_id", "is_whole"), expected)
    assert_rows_equal(compute_conversation_digests(samples), expected_digests(turns))


def test_empty_input_returns_no_rows(spark):
    assert not rows(
        compute_conversation_digests(
            format_conversations(make_df(spark, [], SCHEMA), DelimitedChatTemplate())
        )
    )
