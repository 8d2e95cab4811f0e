"""From logged conversations to training text, in built-in functions only.

A chat service that logs every request stores each conversation again and again, one turn longer each time.
Here every turn gets a rolling hash of the conversation up to it. A conversation whose whole hash is also
the hash before some other turn is such a snapshot, and an anti-join drops it. That work is done on
digests; the texts move once, to be rendered.

Turns are numbered in ranges and rendered in parts of bounded size, so no task holds a whole conversation,
however long it is.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_position,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    expr,
    isnull,
    length,
    lit,
    max_by,
    md5,
    octet_length,
    pmod,
    replace,
    sort_array,
    struct,
    transform,
    unhex,
    when,
)

from salesloom.operators.joins import null_safe_join
from salesloom.operators.ordering import OrderedGroups
from salesloom.workspace import broadcast_if_small, stage, stage_with_count

# The order in which roles speak within one turn number.
_ROLES = ["system", "user", "assistant"]

_TURN_ORDER = ("unnumbered", "turn", "speaker", "digest")

# What a turn counts towards the size of its part beyond its text, so that a part also has a bounded number of turns.
_TURN_BYTES = 1024


class ChatTemplate(NamedTuple):
    """A turn is rendered as `opening`, role, `after_role`, text, `closing`, `after_turn`. The default is ChatML."""

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>"
    after_turn: str = "\n"


def _normalize_turns(conversations: DataFrame) -> DataFrame:
    turns = conversations.where("conv_id IS NOT NULL").selectExpr(
        "conv_id",
        "turn",
        "coalesce(string(role), 'unknown') AS role",
        "coalesce(string(text), '') AS text",
    )
    return turns.withColumns(
        {
            "unnumbered": isnull("turn"),
            "speaker": pmod(
                array_position(lit(_ROLES), col("role")) - 1, len(_ROLES) + 1
            ),
            "digest": unhex(md5(concat_ws(":", length("role"), "role", "text"))),
        }
    )


def _compute_prefix_hashes(turns: DataFrame, part_bytes: int) -> DataFrame:
    """Each distinct turn with its `position`, its `part`, and the 90-bit hashes `before` and `through` it.

    A hash is the sum of one term per turn, which depends on the turn's position, role and text.
    """
    size = octet_length("role").cast("long") + octet_length("text") + _TURN_BYTES
    digests = stage(
        turns.select("conv_id", *_TURN_ORDER, size.alias("size")).distinct()
    )
    numbered = (
        OrderedGroups.of(digests, ["conv_id"], _TURN_ORDER)
        .rank("position")
        .running_sum("end", col("size"))
    )
    term = expr(
        "cast(xxhash64(position, digest) AS decimal(19)) * (1 << 26) + pmod(hash(digest, position), 1 << 26)"
    )
    hashed = numbered.where(lit(True)).running_sum("through", term).rows
    part = expr(f"(end - size) DIV {part_bytes}")
    return stage(hashed.withColumns({"before": col("through") - term, "part": part}))


def _drop_prefix_conversations(hashed: DataFrame) -> DataFrame:
    whole = hashed.groupBy("conv_id").agg(max_by("through", "position").alias("hash"))
    distinct = whole.groupBy("hash").agg(
        F.min("conv_id").alias("conv_id"), count("*").alias("n_copies")
    )
    continued = (
        hashed.where("position > 1").select(col("before").alias("hash")).distinct()
    )
    return distinct.join(continued, "hash", "left_anti").drop("hash")


def _escape_markers(text: Column, template: ChatTemplate) -> Column:
    """`text` with a space after the first character of any marker in it, so that it cannot forge a turn."""
    for marker in (template.opening, template.closing):
        if len(marker.strip()) > 1:
            text = replace(text, lit(marker), lit(f"{marker[0]} {marker[1:]}"))
    return text


def _render(parts: DataFrame, template: ChatTemplate, trained_role: str) -> DataFrame:
    def pieces(turn: Column) -> Column:
        head = concat(
            lit(template.opening),
            _escape_markers(turn["role"], template),
            lit(template.after_role),
        )
        body = concat(_escape_markers(turn["text"], template), lit(template.closing))
        return struct(
            head.alias("head"),
            body.alias("body"),
            (turn["role"] == trained_role).alias("trained"),
        )

    def advance(state: Column, piece: Column) -> Column:
        start = state["at"] + length(piece["head"])
        end = start + length(piece["body"])
        longer = concat(
            state["spans"], array(struct(start.alias("start"), end.alias("end")))
        )
        spans = when(piece["trained"], longer).otherwise(state["spans"])
        return struct(
            (end + len(template.after_turn)).alias("at"), spans.alias("spans")
        )

    beginning = expr(
        "named_struct('at', 0, 'spans', cast(array() AS array<struct<start: int, end: int>>))"
    )
    lines = transform(
        "pieces",
        lambda piece: concat(piece["head"], piece["body"], lit(template.after_turn)),
    )
    return parts.withColumn("pieces", transform("turns", pieces)).select(
        "conv_id",
        "part",
        "n_copies",
        F.size("pieces").alias("n_turns"),
        array_join(lines, "").alias("text"),
        aggregate("pieces", beginning, advance)["spans"].alias("loss_spans"),
    )


def format_conversations(
    conversations: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_role: str = "assistant",
    part_bytes: int = 4 << 20,
) -> DataFrame:
    """Render the conversations that no longer one begins with. Of equal ones, that with the smallest id stays.

    `conversations` has `conv_id`, `turn`, `role` and `text`. Returns `conv_id`, `part`, `n_copies` (how often
    just this conversation was logged), `n_turns`, `text`, and `loss_spans`: where `trained_role` speaks, with
    the closing marker, in characters from 0 and without the end. A conversation is the single part 0, unless
    it outgrows `part_bytes`; then it is cut between turns, and its parts in order give the whole text.

    Turns are ordered by `turn` with null last, then system, user, assistant and others, then by a hash of
    their content. Only that order matters, not the numbers. Repeated rows count once, a null role is
    `unknown` and a null text is empty. Rows without `conv_id` are left out, and other columns are ignored.
    """
    turns = _normalize_turns(conversations)
    hashed = _compute_prefix_hashes(turns, part_bytes)
    later = broadcast_if_small(
        *stage_with_count(
            hashed.where("part > 0").select("conv_id", "turn", "digest", "part")
        )
    )
    placed = null_safe_join(turns, later, ["conv_id", "turn", "digest"], "left").fillna(
        {"part": 0}
    )
    in_order = sort_array(
        collect_set(struct(*_TURN_ORDER[:-1], F.hex("digest"), "role", "text"))
    )
    parts = placed.groupBy("conv_id", "part").agg(in_order.alias("turns"))
    kept = (
        hashed.select("conv_id", "part")
        .distinct()
        .join(_drop_prefix_conversations(hashed), "conv_id")
    )
    return _render(parts.join(stage(kept), ["conv_id", "part"]), template, trained_role)
