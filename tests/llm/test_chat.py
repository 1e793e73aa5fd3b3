"""Tests for chat layouts and template round trips. All chats are synthetic, some adversarial."""

import json
import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, repeat, size, struct, to_json

from tests.compare import assert_same_rows
from tests.llm.corpus import collect_by_id, table, with_conflicting_columns
from txnwatch.llm import chat_layouts
from txnwatch.llm.chat_format import (
    ChatTemplate,
    format_chats,
    group_turn_segments,
    group_turns,
    summarize_formatted_chats,
    summarize_formatted_segments,
    split_by_length,
)
from txnwatch.llm.chat_layouts import Messages, normalize_turns, build_layout_catalog
from txnwatch.llm.tables import CONVERSATIONS

SAMPLE_TURNS = [("user", "Q"), ("assistant", "A")]


def records(spark, values):
    texts = (
        json.dumps(value) if isinstance(value, dict) else value for value in values
    )
    return spark.createDataFrame(list(enumerate(texts)), "conv_id long, record string")


def messages(turns) -> dict:
    return {"messages": [{"role": role, "content": text} for role, text in turns]}


def test_every_layout_normalizes_to_canonical_turns(spark):
    parts = ["one ", {"type": "text", "text": "two"}, {"type": "image", "url": "x"}]
    dialog = [
        {"from": "human", "value": "Q"},
        {"value": "A", "from": "gpt", "rating": {"up": 1}},
    ]
    cases = [
        ({**messages(SAMPLE_TURNS), "prompt": "ignored"}, "messages", SAMPLE_TURNS),
        (
            messages([("user", parts), (None, None)]),
            "messages",
            [("user", "one two"), ("", "")],
        ),
        (
            {"system": "S", "conversations": dialog},
            "conversations",
            [("system", "S"), *SAMPLE_TURNS],
        ),
        (
            {"instruction": "Q", "input": "", "output": "A"},
            "instruction_output",
            SAMPLE_TURNS,
        ),
        (
            {"instruction": "Q", "context": "C", "response": None},
            "instruction_response",
            [("user", "Q\n\nC"), ("assistant", "")],
        ),
        ({"completion": "A", "prompt": "Q"}, "prompt_completion", SAMPLE_TURNS),
        ({"question": "Q", "answer": "A"}, "question_answer", SAMPLE_TURNS),
        *(
            (invalid, None, None)
            for invalid in (None, "", "{cut", "[1]", {"prompt": "Q"}, messages([]))
        ),
    ]
    normalized = normalize_turns(
        with_conflicting_columns(records(spark, (case[0] for case in cases)))
    )
    expected = [(n, *case[1:], "extra") for n, case in enumerate(cases)]
    assert (
        sorted(normalized.select("conv_id", "layout", "turns", "value").collect())
        == expected
    )


def test_fingerprint_depends_on_json_paths_not_order_or_values(spark):
    nested = {"data": {"log": [{"who": {"name": "bot"}, "said": "A"}]}}
    df = records(
        spark, [{"a": 1, "b": [{"c": 2}]}, {"b": [{"c": None}, {}], "a": "x"}, nested]
    )
    layouts = {"log": [Messages("data.log", "who.name", "said", {"bot": "assistant"})]}
    catalog = {
        row.layout: row for row in build_layout_catalog(df, layouts=layouts).collect()
    }
    assert catalog[None][1:3] == (["$", "$.a", "$.b", "$.b[]", "$.b[].c"], 2)
    assert collect_by_id(normalize_turns(df, layouts=layouts))[2].turns == [
        ("assistant", "A")
    ]


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|start|>", "<|end|>")]
)
def test_adversarial_turns_and_loss_mask_round_trip(spark, template):
    rng = random.Random(8)
    fragments = [
        template.opening,
        template.closing,
        *"\\\\0123\n<>",
        "turn",
        "\U0001f600",
        "\r",
    ]

    def random_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    lengths = [*(rng.randint(1, 5) for _ in range(300)), 20_000]
    chats = [
        [(rng.choice(["assistant", random_text()]), random_text()) for _ in range(n)]
        for n in lengths
    ]
    formatted = format_chats(records(spark, map(messages, chats)), template).cache()
    summaries = collect_by_id(summarize_formatted_chats(formatted, template))

    for row in formatted.withColumn(
        "parsed", template.parse(formatted.formatted)
    ).collect():
        chat = chats[row.conv_id]
        assert row.parsed == chat
        assert row.formatted.count(template.opening) == row.formatted.count(
            template.closing
        )
        assert row.formatted.count(template.opening) == len(chat)
        loss_text = "".join(text for role, text in chat if role == "assistant")
        plain_text = "".join(f"{role}\n{text}\n" for role, text in chat)
        hashes = [sha256(text.encode()).hexdigest() for text in (plain_text, loss_text)]
        expected = (len(chat), hashes[0], len(loss_text), hashes[1], len(row.formatted))
        assert summaries[row.conv_id][1:6] == expected
    formatted.unpersist()


def test_text_and_loss_mask_for_short_null_and_empty_input(spark):
    formatted = format_chats(records(spark, [messages(SAMPLE_TURNS), None]))
    result = collect_by_id(formatted)
    assert result[0].formatted == "<turn>user\nQ</turn>\n<turn>assistant\nA</turn>\n"
    assert result[0].loss_spans == [(36, 37)]
    assert (
        result[1][1:] == (None,) * 5
        and collect_by_id(summarize_formatted_chats(formatted))[1][1:] == (None,) * 6
    )
    assert summarize_formatted_chats(format_chats(records(spark, []))).collect() == []


def test_group_turns_orders_turns_deterministically(spark):
    rows = [(1, None, "user", "last"), (1, 2, "b", None), (1, 2, None, "tie")]
    rows += [(None, 0, "a", "x")] * 2
    grouped = group_turns(with_conflicting_columns(table(spark, CONVERSATIONS, rows)))
    assert_same_rows(
        grouped.select("conv_id", "turns.role", "turns.text"),
        [(1, ["", "b", "user"], ["tie", "", "last"]), (None, ["a", "a"], ["x", "x"])],
    )


@pytest.mark.parametrize(
    "opening, closing", [("<a>", "<a>"), ("###", "<b>"), ("<a\\>", "<b>")]
)
def test_rejects_unparseable_markers(opening, closing):
    with pytest.raises(ValueError):
        ChatTemplate(opening, closing)


def test_very_long_turn_is_not_truncated(spark):
    text = repeat(lit("abc "), (col("id") + 5_300_000).cast("int"))
    record = to_json(struct(lit("go").alias("prompt"), text.alias("completion")))
    records_df = spark.range(1).select(
        col("id").alias("conv_id"), record.alias("record")
    )
    chat = summarize_formatted_chats(format_chats(records_df)).first()
    assert (chat.n_turns, chat.loss_chars) == (2, 21_200_000)


def test_record_over_variant_size_limit_is_not_truncated(spark):
    text = repeat(lit("abc "), (col("id") + 34_000_000).cast("int"))
    record = to_json(struct(lit("go").alias("prompt"), text.alias("completion")))
    records_df = spark.range(1).select(
        col("id").alias("conv_id"), record.alias("record")
    )
    chat = summarize_formatted_chats(format_chats(records_df)).first()
    assert (chat.layout, chat.n_turns, chat.loss_chars) == (
        "prompt_completion",
        2,
        136_000_000,
    )
    assert chat.loss_sha256 == sha256(b"abc " * 34_000_000).hexdigest()


def test_fallback_parser_matches_variant_parser(spark, monkeypatch):
    edge_cases = [
        None,
        7,
        1.5,
        True,
        {"b": [1], "a": "é"},
        ["x", {"text": "y"}, {}, 3, None],
        "\ud83d",
    ]
    values = [
        {"system": "S", **messages((text, text) for text in edge_cases)},
        {"conversations": [{"from": "human", "value": "Q"}, {"from": "gpt"}, None]},
        *({"instruction": "Q", "input": text, "output": text} for text in edge_cases),
        *(
            None,
            "",
            "{cut",
            "[1]",
            messages([]),
            '{"prompt": 1, "prompt": 2, "completion": 3}',
        ),
    ]
    expected = collect_by_id(normalize_turns(records(spark, values)))
    monkeypatch.setattr(chat_layouts, "_parsed", lambda text: lit(None).cast("variant"))
    monkeypatch.setattr(chat_layouts, "_LARGE_RECORD_BYTES", 0)
    assert collect_by_id(normalize_turns(records(spark, values))) == expected


def test_segments_are_bounded_and_match_full_conversation_summary(spark):
    rng = random.Random(3)
    choices = (
        [1, None],
        [None, *range(9)],
        ["user", "assistant", None],
        ["é</turn>", "\\", None],
    )
    rows = [*(tuple(map(rng.choice, choices)) for _ in range(300)), (2, 0, "user", "Q")]
    short_df, long_df = split_by_length(
        with_conflicting_columns(table(spark, CONVERSATIONS, rows)), 500
    )
    assert (short_df.count(), long_df.count()) == (1, 300)

    segments = group_turn_segments(long_df, 500)
    record = to_json(struct("turns"))
    assert segments.agg(F.max(size("turns"))).first()[0] <= 10
    assert_same_rows(
        summarize_formatted_segments(
            format_chats(segments.withColumn("record", record))
        ),
        summarize_formatted_chats(
            format_chats(group_turns(long_df).withColumn("record", record))
        ),
    )
