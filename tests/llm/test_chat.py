"""Test that formatted conversations round-trip exactly. All turns and attachments are synthetic."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from revscope.llm import chat
from revscope.llm.tables import SCHEMAS
from tests.compare import assert_same_rows, final_plan, collect_rows
from tests.llm.corpus import with_conflicting_columns
from tests.made_up import make_df

TYPED_TURNS_SCHEMA = (
    f"conv_id bigint, turn bigint, role string, parts array<{chat.PART_TYPE}>"
)


def format_rows(spark, rows, **options):
    turns = with_conflicting_columns(make_df(spark, SCHEMAS["conversations"], rows))
    return chat.format_conversations(chat.as_text_parts(turns), **options)


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_typed_parts_become_ordered_placeholders(spark):
    question = [
        {"type": "image", "uri": "a.png", "width": 56, "height": 57},
        {"type": "text", "text": "<image:1>?"},
        {"type": "audio", "uri": "b.wav", "seconds": 2.01},
    ]
    answer = [
        {"type": "text", "text": "é\U0001f600"},
        {"type": "document", "uri": "c.pdf", "pages": 2},
    ]
    turns = with_conflicting_columns(
        make_df(
            spark,
            TYPED_TURNS_SCHEMA,
            [(1, 1, "assistant", answer), (1, 0, "user", question)],
        )
    )
    row = chat.format_conversations(turns).first()
    assert row.text == (
        "<turn>user<content><image:1>\n<\\image:1>?\n<audio:2></turn>\n"
        "<turn>assistant<content>é\U0001f600\n<document:3></turn>\n"
    )
    assert [(a.number, a.kind, a.uri, a.turn, a.n_tokens) for a in row.attachments] == [
        (1, "image", "a.png", 0, 6),
        (2, "audio", "b.wav", 0, 51),
        (3, "document", "c.pdf", 1, 512),
    ]
    assert all(
        row.text.startswith(f"<{a.kind}:{a.number}>", a.start) for a in row.attachments
    )
    assert [row.text[start : start + length] for start, length in row.loss_spans] == [
        "é\U0001f600"
    ]
    assert row.n_tokens == 6 + 3 + 51 + 2 + 512


def test_handles_null_and_invalid_parts(spark):
    parts = [None, {"type": "video"}, {"type": "image", "width": -99, "height": -99}]
    parts += [
        {"type": "audio", "seconds": seconds}
        for seconds in (float("nan"), float("inf"))
    ]
    turns = make_df(
        spark,
        TYPED_TURNS_SCHEMA,
        [(1, 0, None, None), (1, 1, "a", []), (1, 2, "b", parts)],
    )
    row = chat.format_conversations(turns).first()
    assert row.text.startswith(
        "<turn><content></turn>\n<turn>a<content></turn>\n<turn>b<content>\n<attachment:1>\n"
    )
    assert [attachment.n_tokens for attachment in row.attachments] == [1, 1, 1, 1]


def test_random_turns_round_trip_with_ties_nulls_and_segments(spark):
    rng = random.Random(1)
    fragments = [
        "<",
        "\\",
        "/",
        "turn>",
        "<turn>",
        "</turn>\n",
        "<content>",
        "image:",
        "\n",
        "\U0001f600",
        " ",
        "$1",
    ]

    def random_nullable_text():
        return rng.choice(
            [None, *["".join(rng.choices(fragments, k=rng.randrange(9)))] * 5]
        )

    rows = [
        (
            rng.choice([None, *range(30)]),
            rng.choice([None, *range(-5, 9)]),
            rng.choice(["assistant", random_nullable_text()]),
            random_nullable_text(),
        )
        for _ in range(600)
    ]
    rows += [*rows[:50], (77, 0, "assistant", "<" + "\\" * 200_000 + "turn>")]
    expected = []
    for conv_id in {row[0] for row in rows}:
        conv_rows = [row[1:] for row in rows if row[0] == conv_id]
        turns = sorted(
            (turn is None, turn or 0, role or "", text or "")
            for turn, role, text in conv_rows
        )
        assistant_text = "".join(
            text for *_, role, text in turns if role == "assistant"
        )
        full_text = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        expected.append(
            (
                conv_id,
                len(turns),
                digest(full_text),
                len(assistant_text),
                digest(assistant_text),
            )
        )
    actual = collect_rows(
        chat.conversation_digests(format_rows(spark, rows, segment_turns=3))
    )
    assert_same_rows([row[:5] for row in actual], expected)


def test_segments_large_conversation_with_one_shuffle_and_no_python_udfs(spark):
    turns = spark.range(5000).selectExpr(
        "1 AS conv_id", "id AS turn", "'user' AS role", "'hi' AS text"
    )
    segments = chat.format_conversations(chat.as_text_parts(turns))
    assert segments.agg(F.max(F.size(chat.read_turns(F.col("text"))))).first()[0] == 256
    plan = final_plan(segments)
    assert plan.count("- Exchange") == 1 and not re.search("Python|Arrow|Pandas", plan)


def test_empty_input(spark):
    assert chat.conversation_digests(format_rows(spark, [])).collect() == []
