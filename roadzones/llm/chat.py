"""Format conversations for training using only native Spark expressions.

The turns of a conversation are collected and sorted. Consecutive turns with the same role are merged into a
*message*, and the messages are concatenated:

    <s>user<|text|>first turn<|next|>second turn</s><s>assistant<|text|>answer</s>

A control string inside a text is escaped by inserting a backslash after its first character, even if it
already has backslashes there. This prevents turn injection, makes unescaping lossless, and leaves
text without control strings unchanged.

No task collects more than a few megabytes: a longer conversation is sorted across the cluster and split
at turn boundaries into *parts* that are formatted independently.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    flatten,
    floor,
    get,
    inline,
    isnull,
    lit,
    octet_length,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
    zip_with,
)

from roadzones.llm.jobs import materialise_step
from roadzones.operators.ordering import sort_into_slices

PART_BYTES = 4 << 20

# Per-turn overhead added to the role and text size, so that a part of empty turns is also bounded.
TURN_BYTES = 64

_TURN_SORT_COLUMNS = ["unnumbered", "turn", "role", "text"]
_HEAD_CHARS = 32
_PREFIX_SUM_BLOCK_SIZE = 256


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Inlined in a lambda, it would be re-evaluated per element."""
    return transform(array(value), body)[0]


def _replace_if_contains_any(
    trigger_chars: list[str], text: Column, pattern: str, replacement: str
) -> Column:
    """Run the regex only if a much cheaper check finds one of ``trigger_chars``. Every match must contain one."""
    may_match = reduce(or_, (text.contains(character) for character in trigger_chars))
    return when(may_match, regexp_replace(text, pattern, replacement)).otherwise(text)


def _indices(values: Column) -> Column:
    return transform(values, lambda _, index: index)


def _exclusive_prefix_sums(values: Column) -> Column:
    """Return the sum of the values before each element. Appending copies the array, so long ones are summed in blocks."""

    def prefix_sums(numbers: Column, initial: Column) -> Column:
        sums = aggregate(
            numbers,
            array(initial),
            lambda acc, x: array_append(acc, element_at(acc, -1) + x),
        )
        return F.slice(sums, 1, size(numbers))

    def scan_blocks(blocks: Column) -> Column:
        block_totals = transform(
            blocks, lambda block: aggregate(block, lit(0), lambda acc, x: acc + x)
        )
        return flatten(zip_with(blocks, prefix_sums(block_totals, lit(0)), prefix_sums))

    block_starts = F.filter(
        _indices(values), lambda index: index % _PREFIX_SUM_BLOCK_SIZE == 0
    )
    return _let(
        transform(
            block_starts,
            lambda start: F.slice(values, start + 1, _PREFIX_SUM_BLOCK_SIZE),
        ),
        scan_blocks,
    )


@dataclass(frozen=True)
class ChatTemplate:
    """Chat markers, additional ``reserved`` strings to escape, and the role whose text contributes to the loss."""

    open: str = "<s>"
    body: str = "<|text|>"
    next: str = "<|next|>"
    close: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<|endoftext|>")
    loss_role: str = "assistant"

    def __post_init__(self) -> None:
        controls = self._controls()
        if len(set(controls)) < len(controls) or min(map(len, controls)) < 2:
            raise ValueError(
                "Control strings must differ and have two characters at least"
            )
        first_chars = {control[0] for control in controls}
        if any(
            "\\" in control or first_chars & set(control[1:]) for control in controls
        ):
            raise ValueError(
                "No control string may hold a backslash, or hold inside it a character that starts one"
            )
        if any(a != b and a.startswith(b) for a in controls for b in controls):
            raise ValueError("No control string may start with another")

    def _controls(self) -> tuple[str, ...]:
        return self.open, self.body, self.next, self.close, *self.reserved

    def _opener(self, backslash_pattern: str) -> str:
        """Matches the first character of a control string that has these ``backslashes`` after it."""
        alternatives = (
            f"{re.escape(c[0])}(?={backslash_pattern}{re.escape(c[1:])})"
            for c in self._controls()
        )
        return f"({'|'.join(alternatives)})"

    def escape(self, text: Column) -> Column:
        first_chars = sorted({control[0] for control in self._controls()})
        return _replace_if_contains_any(
            first_chars, coalesce(text, lit("")), self._opener(r"\\*+"), r"$1\\"
        )

    def unescape(self, text: Column) -> Column:
        return _replace_if_contains_any(
            ["\\"], text, self._opener(r"\\++") + r"\\", "$1"
        )

    def _messages(self, turns: Column) -> Column:
        """Merge consecutive turns with the same role into a struct of ``role`` and ``texts``."""
        same_role_flags = transform(
            turns,
            lambda turn, index: turn["role"].eqNullSafe(get(turns, index - 1)["role"]),
        )
        run_starts = array_compact(
            transform(
                same_role_flags, lambda is_same_role, index: when(~is_same_role, index)
            )
        )

        def build_message(start: Column, end: Column) -> Column:
            texts = F.slice(turns, start + 1, coalesce(end, size(turns)) - start)[
                "text"
            ]
            return struct(turns[start]["role"].alias("role"), texts.alias("texts"))

        return _let(
            run_starts,
            lambda starts: zip_with(
                starts, F.slice(starts, 2, size(starts)), build_message
            ),
        )

    def _pieces(self, message: Column) -> Column:
        """Convert a message to marker and text segments, each flagged with whether it contributes to the ``loss``."""

        def build_segment(text: Column, loss: Column | bool = False) -> Column:
            return struct(text.alias("text"), lit(loss).alias("loss"))

        def render_turn(text: Column, index: Column) -> Column:
            header = concat(lit(self.open), message["role"], lit(self.body))
            marker = when(index == 0, header).otherwise(self.next)
            return array(
                build_segment(marker),
                build_segment(
                    text, message["role"] == self.escape(lit(self.loss_role))
                ),
            )

        return array_append(
            flatten(transform(message["texts"], render_turn)),
            build_segment(lit(self.close)),
        )

    def render(self, turns: Column) -> Column:
        """Build ``formatted`` and ``loss_spans`` from a sorted array of turns with ``role`` and ``text`` already escaped."""

        def build_loss_span(segment: Column, start: Column) -> Column:
            return when(
                segment["loss"],
                struct(
                    start.alias("start"), octet_length(segment["text"]).alias("length")
                ),
            )

        def concat_segments(segments: Column) -> Column:
            offsets = _let(
                transform(segments, lambda segment: octet_length(segment["text"])),
                _exclusive_prefix_sums,
            )
            spans = array_compact(zip_with(segments, offsets, build_loss_span))
            return struct(
                array_join(segments["text"], "").alias("formatted"),
                spans.alias("loss_spans"),
            )

        return _let(
            flatten(transform(_let(turns, self._messages), self._pieces)),
            concat_segments,
        )

    def read_turns(self, formatted: Column) -> Column:
        """Parse a formatted chat back into the original ``role`` and ``text`` of each turn."""

        def parse_message(fields: Column) -> Column:
            texts = split(fields[1], re.escape(self.next))
            role = substr(fields[0], lit(len(self.open) + 1))
            return transform(
                texts,
                lambda text: struct(
                    self.unescape(role).alias("role"), self.unescape(text).alias("text")
                ),
            )

        messages = array_remove(split(formatted, re.escape(self.close)), "")
        return flatten(
            transform(
                messages,
                lambda message: _let(
                    split(message, re.escape(self.body)), parse_message
                ),
            )
        )

    def read_loss_texts(self, formatted: Column, spans: Column) -> Column:
        """Return the unescaped text of each loss span."""

        def extract_spans(data: Column) -> Column:
            chunks = transform(
                spans, lambda span: substring(data, span["start"] + 1, span["length"])
            )
            return transform(chunks, lambda chunk: self.unescape(chunk.cast("string")))

        return _let(formatted.cast("binary"), extract_spans)


def _size() -> Column:
    return octet_length("text").cast("bigint") + octet_length("role") + TURN_BYTES


def _assign_parts(turns_df: DataFrame, part_bytes: int) -> DataFrame:
    """Assign each turn a ``part`` from the cumulative size of the preceding turns, regardless of slice boundaries."""
    # Range partition bounds are sampled and sent to every task, so they include only a prefix of the text.
    keyed_df = turns_df.withColumns(
        {
            "key": struct("conv_id"),
            "head": substring("text", 1, _HEAD_CHARS),
            "size": _size(),
        }
    )
    sliced_df = sort_into_slices(keyed_df, ["key"], [*_TURN_SORT_COLUMNS[:-1], "head"])

    def preceding_bytes(window: WindowSpec) -> Column:
        return F.sum("size").over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ) - col("size")

    slice_sizes_df = sliced_df.groupBy("key", "slice").agg(F.sum("size").alias("size"))
    offsets_df = slice_sizes_df.select(
        "key",
        "slice",
        preceding_bytes(Window.partitionBy("key").orderBy("slice")).alias("offset"),
    )
    turn_offset = col("offset") + preceding_bytes(
        Window.partitionBy("key", "slice").orderBy(*_TURN_SORT_COLUMNS)
    )
    return sliced_df.join(offsets_df, ["key", "slice"]).withColumn(
        "part", floor(turn_offset / part_bytes)
    )


def _format_parts(
    turns_df: DataFrame, template: ChatTemplate, whole: bool
) -> DataFrame:
    sorted_turns = sort_array(collect_list(struct(*_TURN_SORT_COLUMNS)))
    escaped = transform(
        sorted_turns,
        lambda t: struct(*(template.escape(t[n]).alias(n) for n in ("role", "text"))),
    )
    chats_df = turns_df.groupBy("conv_id", "part").agg(
        template.render(escaped).alias("chat")
    )
    return chats_df.select(
        "conv_id", "part", lit(whole).alias("whole"), inline(array("chat"))
    )


def format_chats(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Format rows of ``conv_id, turn, role, text`` into rows of ``conv_id, part, whole, formatted, loss_spans``.

    A loss span gives the ``start`` and ``length`` of one training target, in UTF-8 bytes of ``formatted``.
    A conversation of up to ``part_bytes`` yields one row, with ``whole`` true and ``part`` 0. A longer one yields
    a row for each ``part_bytes`` range in which a turn starts, with increasing ``part``. Each part is a valid
    chat, and no turn is split or dropped.

    A NULL role or text is treated as empty, and text is never truncated. NULL turn numbers sort last, and ties
    are broken by role, then text. Duplicate rows are kept as separate turns. Rows with a NULL ``conv_id`` form one
    conversation. Other columns are ignored, and empty input yields empty output.
    """
    if part_bytes < 1:
        raise ValueError(f"A part must have a byte at least, not {part_bytes}")
    role, text = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    first_part = lit(0).cast("bigint").alias("part")
    prepared_df = turns_df.select(
        "conv_id", first_part, isnull("turn").alias("unnumbered"), "turn", role, text
    )
    sizes_df = prepared_df.groupBy(col("conv_id").alias("long_id")).agg(
        F.sum(_size()).alias("size")
    )
    # Materialise so that Spark knows the size and only broadcasts the result when it is small.
    long_ids_df = materialise_step(
        sizes_df.filter(col("size") > part_bytes).select("long_id")
    )
    if long_ids_df.isEmpty():
        return _format_parts(prepared_df, template, whole=True)
    is_long = col("conv_id").eqNullSafe(col("long_id"))
    split_df = _format_parts(
        _assign_parts(prepared_df.join(long_ids_df, is_long, "left_semi"), part_bytes),
        template,
        whole=False,
    )
    return _format_parts(
        prepared_df.join(long_ids_df, is_long, "left_anti"), template, whole=True
    ).union(split_df)
