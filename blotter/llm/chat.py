"""Format conversations for training, treating the chat template as a black box."""

import hashlib
from collections.abc import Collection, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from blotter.cluster import broadcast_if_small
from blotter.errors import ConfigurationError
from blotter.llm.frames import salted_join, settle
from blotter.llm.kernels.batches import rows_to_batches, iter_rows
from blotter.llm.kernels.turns import (
    Template,
    bracket_template,
    parse_brackets,
    trace_turn_spans,
    unescape,
)
from blotter.operators.ordering import with_running_totals

_EXAMPLES_SCHEMA = (
    "conv_id long, part long, example int, text string, rewrites_history boolean, turns"
    " array<struct<role:string, start:int, end:int, text_start:int, text_end:int>>,"
    " loss_mask array<struct<start:int, end:int>>"
)
_AUDIT_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,"
    " formatted_chars long"
)


def format_chats(
    df: DataFrame,
    template: Template = bracket_template,
    trained_roles: Collection[str] = ("assistant",),
    max_turns: int = 64,
) -> DataFrame:
    """Convert rows of `conv_id`, `turn`, `role` and `text` into training examples.

    `template` is any function from a list of (role, text) to a string. Each example contains the
    rendered `text`, the spans of its `turns`, and a `loss_mask`: the spans of message content from
    `trained_roles`, excluding template markers. Spans are zero-based, end-exclusive code point
    offsets.

    A conversation usually produces one example with a null `part`. Conversations longer than
    `max_turns` are split into numbered parts rendered by separate tasks, which keeps the cost of
    rendering prefixes linear. If the template changes its output for earlier turns, a new `example`
    starts with `rewrites_history` set. In both cases each turn has a span in exactly one example.

    Null roles and texts are treated as empty, and texts are never truncated. Null turn numbers sort
    last, ties are broken by role and text, and duplicate rows become repeated turns. Rows with a
    null `conv_id` form one conversation. Other columns are ignored. Empty input gives empty output.
    """
    if max_turns < 1:
        raise ConfigurationError("max_turns must be positive")
    turns = df.selectExpr("bigint(conv_id) AS conv_id", "turn", "role", "text").fillna(
        ""
    )
    schema = to_arrow_schema(StructType.fromDDL(_EXAMPLES_SCHEMA))

    def render_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for part_key, rows in groupby(iter_rows(batches, "text"), itemgetter(0, 1)):
            messages = (row[2:] for row in rows)
            # Rows with the same turn number share a part, so a part can still exceed max_turns.
            windows = iter(
                lambda messages=messages: list(islice(messages, max_turns)), []
            )
            examples = (
                example
                for window in windows
                for example in trace_turn_spans(window, template)
            )
            for index, (text, spans, rewrites_history) in enumerate(examples):
                mask = [
                    (s.text_start, s.text_end) for s in spans if s.role in trained_roles
                ]
                yield *part_key, index, text, rewrites_history, spans, mask

    return (
        _with_parts(turns, max_turns)
        .repartition("conv_id", "part")
        .sortWithinPartitions(
            "conv_id", "part", F.asc_nulls_last("turn"), "role", "text"
        )
        .select("conv_id", "part", "role", "text")
        .mapInArrow(
            lambda batches: rows_to_batches(render_examples(batches), schema),
            _EXAMPLES_SCHEMA,
        )
    )


def audit_chats(examples: DataFrame) -> DataFrame:
    """Parse bracket-template examples and compute per-conversation checksums for comparison.

    `turns_sha256` hashes role, newline, text, newline for each of the `n_turns` turns parsed from
    the output. `loss_sha256` and `loss_chars` cover the unescaped text under the loss mask.
    SHA-256 is sequential, so the parts of a long conversation stream through one task, in order.
    All other examples are hashed without a shuffle.
    """
    schema = to_arrow_schema(StructType.fromDDL(_AUDIT_SCHEMA))

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, rows in groupby(iter_rows(batches, "text"), itemgetter(0)):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            n_turns = loss_chars = formatted_chars = 0
            for _, rendered, mask in rows:
                for role, text in parse_brackets(rendered):
                    turns_hash.update(f"{role}\n{text}\n".encode())
                    n_turns += 1
                loss_text = "".join(
                    unescape(rendered[span["start"] : span["end"]]) for span in mask
                )
                loss_hash.update(loss_text.encode())
                loss_chars += len(loss_text)
                formatted_chars += len(rendered)
            loss_fields = loss_chars, loss_hash.hexdigest()
            yield conv_id, n_turns, turns_hash.hexdigest(), *loss_fields, formatted_chars

    def audit(ordered_examples: DataFrame) -> DataFrame:
        texts = ordered_examples.select("conv_id", "text", "loss_mask")
        return texts.mapInArrow(
            lambda batches: rows_to_batches(compute_digests(batches), schema),
            _AUDIT_SCHEMA,
        )

    parts = examples.where("part IS NOT NULL").repartition("conv_id")
    multipart_audit = audit(parts.sortWithinPartitions("conv_id", "part", "example"))
    return audit(examples.where("part IS NULL")).union(multipart_audit)


def _with_parts(turns: DataFrame, max_turns: int) -> DataFrame:
    """Add `part`, which is null unless the conversation exceeds `max_turns`. Does not use `text`."""
    long_convs = settle(
        turns.groupBy("conv_id").count().where(F.col("count") > max_turns)
    )
    if not long_convs.count():
        return turns.withColumn("part", F.lit(None).cast("long"))
    turn_counts = turns.groupBy("conv_id", "turn").agg(F.count("*").alias("rows"))
    running_totals = with_running_totals(
        salted_join(turn_counts, long_convs, ["conv_id"], "count", "turn"),
        ["conv_id"],
        [F.asc_nulls_last("turn")],
        {"reached": F.col("rows")},
    )
    join_key = F.struct("conv_id", "turn").alias("place")
    parts = running_totals.select(
        join_key, F.expr(f"(reached - rows) div {max_turns} AS part")
    )
    return turns.select("*", join_key).join(broadcast_if_small(parts), "place", "left")
