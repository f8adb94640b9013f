"""Chat formatting for dialogues with any number of speakers, using only built-in DataFrame functions.

A dialogue yields one training example per participant. That speaker becomes the assistant, all
others become named users, and the loss mask covers only that speaker's turns::

    <|im_start|>user name=ana
    Lunch?<|im_end|>
    <|im_start|>assistant
    Yes.<|im_end|>

Turns are shuffled once, and only then exploded by participant.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode_outer,
    expr,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from pricemend.llm.frames import with_global_index, stage
from pricemend.llm.words import WHITE_SPACE

SYSTEM = "system"
UNKNOWN_SPEAKER = "unknown"
PART_TURNS = 2048


@dataclass(frozen=True)
class ChatTemplate:
    """Markers and role names. A turn is rendered as ``start``, a role, a newline, the text, ``end`` and a newline."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    assistant: str = "assistant"
    named_user: str = "user name="
    system: str = "system"


def render_perspectives(
    turns: DataFrame,
    speaker: str = "speaker",
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = PART_TURNS,
) -> DataFrame:
    """Render ``turns`` (``conv_id``, ``turn``, ``text`` and the ``speaker`` column) for each participant.

    Returns ``conv_id``, ``part``, ``n_parts``, ``participant``, ``n_turns``, the rendered ``text``,
    ``loss_spans`` and ``n_loss_chars``. A span has a ``start`` and an exclusive ``end``, as zero-based code
    point offsets, and covers one of the participant's messages including its end marker.

    A dialogue produces one row per participant, regardless of how its turns are numbered. Only dialogues with
    more than ``part_turns`` turns are split into parts of that size, numbered from 0. Every participant gets
    every part, the parts' texts concatenate to the full rendering, and spans are relative to their part.

    ``system`` is not a participant, so a dialogue with no other speaker has a null participant and no
    spans. A null speaker becomes ``unknown`` and a null text becomes empty. Unnumbered turns sort last in their
    dialogue, and ties are broken by speaker and text. Rows are deduplicated unless they are unnumbered.
    Rows with a null ``conv_id`` form one dialogue. A template marker inside a text or name is escaped with a
    space after its first character, so that it cannot inject a turn. Other columns are ignored, and
    empty input returns no rows.
    """
    turn = struct(
        isnull("turn").alias("is_unnumbered"),
        col("turn").cast("long").alias("number"),
        coalesce(col(speaker).cast("string"), lit(UNKNOWN_SPEAKER)).alias("speaker"),
        coalesce(col("text").cast("string"), lit("")).alias("text"),
    )
    # Wrap the id in a struct to make the join key null-safe.
    keyed_turns = turns.select(struct("conv_id").alias("dialogue"), turn.alias("turn"))
    long_dialogues = stage(
        keyed_turns.groupBy("dialogue").count().filter(col("count") > part_turns)
    )
    if long_dialogues.isEmpty():
        views = _build_full_views(keyed_turns)
    else:
        chunked_views = _build_chunked_views(
            keyed_turns.join(long_dialogues, "dialogue", "left_semi"), part_turns
        )
        views = _build_full_views(
            keyed_turns.join(long_dialogues, "dialogue", "left_anti")
        ).unionByName(chunked_views)

    rendered = views.withColumn(
        "turns", transform("turns", lambda turn: _render_turn(turn, template))
    )
    examples = rendered.select(
        "dialogue.conv_id",
        "part",
        "n_parts",
        "participant",
        size("turns").alias("n_turns"),
        array_join(
            transform("turns", lambda turn: concat(turn.head, turn.body, lit("\n"))), ""
        ).alias("text"),
        _loss_spans(col("turns")).alias("loss_spans"),
    )
    n_loss_chars = aggregate(
        "loss_spans", lit(0), lambda total, span: total + span.end - span.start
    )
    return examples.withColumn("n_loss_chars", n_loss_chars)


def _build_full_views(keyed_turns: DataFrame) -> DataFrame:
    turn = col("turn")
    is_unnumbered = col("turn.is_unnumbered")
    turns = concat(
        collect_set(when(~is_unnumbered, turn)), collect_list(when(is_unnumbered, turn))
    )
    dialogues = keyed_turns.groupBy("dialogue").agg(sort_array(turns).alias("turns"))
    participant = explode_outer(array_remove(array_distinct("turns.speaker"), SYSTEM))
    return dialogues.selectExpr("*", "0L AS part", "1L AS n_parts").withColumn(
        "participant", participant
    )


def _build_chunked_views(keyed_turns: DataFrame, part_turns: int) -> DataFrame:
    """Split dialogues into parts, ranking turns with a range-partitioned sort so no task holds a whole dialogue."""
    is_unnumbered = col("turn.is_unnumbered")
    turns = (
        keyed_turns.filter(~is_unnumbered)
        .distinct()
        .unionByName(keyed_turns.filter(is_unnumbered))
    )
    salted = stage(turns.withColumn("salt", monotonically_increasing_id()))
    ranked = with_global_index(salted, "rank", "dialogue", "turn", "salt")
    dialogue_ranges = ranked.groupBy("dialogue").agg(
        F.min("rank").alias("first"), ceil(count("*") / part_turns).alias("n_parts")
    )
    parts = (
        ranked.join(stage(dialogue_ranges), "dialogue")
        .groupBy(
            "dialogue",
            "n_parts",
            expr(f"(rank - first) div {part_turns}").alias("part"),
        )
        .agg(sort_array(collect_list("turn")).alias("turns"))
    )
    speakers = salted.select(
        "dialogue", col("turn.speaker").alias("participant")
    ).distinct()
    return parts.join(
        stage(speakers.filter(col("participant") != SYSTEM)), "dialogue", "left"
    )


def _escape_template_markers(text: Column, template: ChatTemplate) -> Column:
    for marker in (template.start, template.end):
        text = replace(text, lit(marker), lit(f"{marker[:1]} {marker[1:]}"))
    return text


def _render_turn(turn: Column, template: ChatTemplate) -> Column:
    """Render one turn from the perspective of the row's ``participant``."""
    is_assistant = turn.speaker.eqNullSafe(col("participant"))
    name = _escape_template_markers(
        regexp_replace(turn.speaker, WHITE_SPACE, "_"), template
    )
    role = (
        when(is_assistant, template.assistant)
        .when(turn.speaker == SYSTEM, template.system)
        .otherwise(concat(lit(template.named_user), name))
    )
    return struct(
        concat(lit(template.start), role, lit("\n")).alias("head"),
        concat(_escape_template_markers(turn.text, template), lit(template.end)).alias(
            "body"
        ),
        is_assistant.alias("is_own"),
    )


def _loss_spans(turns: Column) -> Column:
    def add_turn(state: Column, turn: Column) -> Column:
        start = state.length + length(turn.head)
        end = start + length(turn.body)
        with_span = array_append(
            state.spans, struct(start.alias("start"), end.alias("end"))
        )
        spans = when(turn.is_own, with_span).otherwise(state.spans)
        return struct((end + 1).alias("length"), spans.alias("spans"))

    empty_spans = array().cast("array<struct<start: int, end: int>>")
    initial_state = struct(lit(0).alias("length"), empty_spans.alias("spans"))
    return aggregate(turns, initial_state, add_turn, lambda state: state.spans)
