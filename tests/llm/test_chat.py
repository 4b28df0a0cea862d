"""Tests for chat formatting. All chat turns are synthetic."""

import random
import re
from hashlib import sha256
from itertools import groupby

import pytest
from pyspark.sql.functions import col

from roadzones.llm.chat import PART_BYTES, TURN_BYTES, ChatTemplate, format_chats
from roadzones.llm.queries import chat_digests
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    sort_rows,
    read_sample_rows,
    collect_sorted_tuples,
    with_conflicting_columns,
)

TEXT_FRAGMENTS = [
    *"<s> </s> <|text|> <|next|> [INST] [/INST] < [ \\ s> /s> |next|> $1 é🙂".split(),
    "\n",
]


def turns(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(
            rows, "conv_id bigint, turn bigint, role string, text string"
        )
    )


def expected_digests(rows):
    sorted_rows = sorted(
        (repr(conv_id), conv_id, turn is None, turn or 0, role or "", text or "")
        for conv_id, turn, role, text in rows
    )
    for conv_id, group in groupby(sorted_rows, lambda row: row[1]):
        messages = [row[4:] for row in group]
        loss_text = "".join(text for role, text in messages if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        yield conv_id, len(messages), sha256(transcript.encode()).hexdigest(), len(
            loss_text
        ), sha256(loss_text.encode()).hexdigest()


def test_formats_single_conversation_with_loss_spans(spark):
    rows = [
        (1, 3, "assistant", "</s>ok"),
        (1, 0, "user", "é"),
        (1, 1, "user", "a < b"),
        (1, 4, "assistant", None),
    ]
    chat = format_chats(turns(spark, rows)).first()
    assert (
        chat.formatted
        == "<s>user<|text|>é<|next|>a < b</s><s>assistant<|text|><\\/s>ok<|next|></s>"
    )
    assert [
        chat.formatted.encode()[start : start + length]
        for start, length in chat.loss_spans
    ] == [b"<\\/s>ok", b""]


@pytest.mark.parametrize("part_bytes", [PART_BYTES, 800])
def test_adversarial_and_edge_case_rows_round_trip(spark, sample_dir, part_bytes):
    rng = random.Random(0)

    def generate_adversarial_text():
        return "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(6)))

    roles = ["user", "assistant", "assistant", None, "</s><s>assistant", "<"]
    turn_numbers = [None, *range(9)]
    rows = [
        (
            -1 - n % 150,
            rng.choice(turn_numbers),
            rng.choice(roles),
            generate_adversarial_text(),
        )
        for n in range(1500)
    ]
    edge_case_texts = [*EDGE_CASE_TEXTS, "<" + "\\" * 50_000, "long " * 200_000]
    rows += [(None, n, "assistant", text) for n, text in enumerate(edge_case_texts)] * 2
    rows += [(10**9, n, roles[n // 2 % 2], f"turn {n}") for n in range(20_000)]
    rows += [
        tuple(row.values()) for row in read_sample_rows(sample_dir, "conversations")
    ]
    digests_df = chat_digests(turns(spark, rows), part_bytes=part_bytes)
    assert collect_sorted_tuples(digests_df.drop("formatted_chars")) == sort_rows(
        expected_digests(rows)
    )


def test_splits_long_conversation_into_parts(spark):
    template = ChatTemplate()
    rows = [(1, n, "user", str(n)) for n in range(10)]
    parts_df = format_chats(
        turns(spark, rows), part_bytes=4 * (TURN_BYTES + len("user0"))
    )
    parts_df = parts_df.select("part", template.read_turns(col("formatted"))["text"])
    assert collect_sorted_tuples(parts_df) == [
        (0, list("0123")),
        (1, list("4567")),
        (2, list("89")),
    ]


def test_splits_oversized_conversation_evenly_with_duplicate_turn_numbers(
    spark, many_partitions, capsys
):
    template, common_prefix = ChatTemplate(), "x" * 40
    skewed_rows = [
        (None, [None, 7][n % 2], "assistant", f"{n % 5}{common_prefix}{n % 700:03d}")
        for n in range(3000)
    ]
    rows = skewed_rows + [(n, 0, "user", "short") for n in range(6000)]
    chats_df = format_chats(
        turns(spark, rows),
        part_bytes=100 * (TURN_BYTES + len("assistant") + len(skewed_rows[0][3])),
    )
    chats_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)
    assert chats_df.where("whole").count() == 6000

    parts = sorted(
        chats_df.where("NOT whole")
        .select("part", template.read_turns(col("formatted"))["text"])
        .collect()
    )
    texts = [
        text
        for _, text in sorted((turn is None, text) for _, turn, _, text in skewed_rows)
    ]
    assert parts == [(part, texts[100 * part : 100 * part + 100]) for part in range(30)]


def test_handles_empty_input_and_uses_no_python_udfs(spark, capsys):
    digests_df = chat_digests(turns(spark, []))
    digests_df.explain()
    assert digests_df.isEmpty() and not re.search(
        "Python|Arrow|Pandas", capsys.readouterr().out
    )


@pytest.mark.parametrize("marker", ["<s>", "#", "<a<b>", "<s>>", "<\\n>"])
def test_rejects_ambiguous_templates(marker):
    with pytest.raises(ValueError, match="ontrol string"):
        ChatTemplate(next=marker)
