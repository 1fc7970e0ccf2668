"""Format logged conversations for training, using only built-in DataFrame functions.

Logs often store a full snapshot of a conversation after every exchange, so most entries are prefixes of
longer ones. Rolling hashes over the turns detect these snapshots without comparing any text, and only the
maximal conversations are rendered.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flockplan.operators.ordering import ROW_NUMBER, with_running_totals
from flockplan.operators.skew import BROADCAST_BYTES, estimate_size_bytes
from flockplan.session import materialize

_TURN_KEY = ["conv_id", "unnumbered", "turn", "digest"]


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``opening``, role, newline, text, ``closing``, newline.

    Attributes:
        trained_roles: The roles whose text and closing marker count towards the training loss.
        unknown_role: The placeholder for a null role.
    """

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    trained_roles: tuple[str, ...] = ("assistant",)
    unknown_role: str = "unknown"

    def __post_init__(self) -> None:
        if min(len(self.opening), len(self.closing)) < 2:
            raise ValueError(
                "the opening and the closing marker need two characters at least"
            )

    def defuse(self, text: Column) -> Column:
        """Escape markers by inserting a space after their first character, so logged text can't inject a turn."""
        markers = (self.opening, self.closing)
        pattern = "|".join(
            f"(?<={re.escape(marker[0])})(?={re.escape(marker[1:])})"
            for marker in markers
        )
        has_marker = text.contains(self.opening) | text.contains(self.closing)
        return F.when(has_marker, F.regexp_replace(text, pattern, " ")).otherwise(text)


def format_chats(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), turns_per_row: int = 1024
) -> DataFrame:
    """Deduplicate conversations and render those that are not a prefix of a longer one.

    Conversations are compared by the roles and texts of their turns, in order; the turn numbers themselves
    don't matter. Among duplicate conversations, the one with the smallest id is kept.

    Duplicate turns count once. Distinct turns with the same number are all kept, ordered by SHA-256 digest,
    and turns with a null number sort last. A null text is treated as empty, a null role becomes the
    template's ``unknown_role``, and turns with a null ``conv_id`` are dropped.
    Text is never truncated, other columns are ignored, and empty input produces no rows.

    Args:
        turns: Rows of ``conv_id, turn, role, text``.
        template: The template used to render each turn.
        turns_per_row: Maximum turns per output row. Longer conversations are split so they need not fit in one task.

    Returns:
        ``conv_id``; ``part``, zero-based; ``n_turns`` of the whole conversation; ``n_copies``, the number of
        identical logged conversations; ``text``; and ``loss_spans``, the ``start`` and exclusive ``end``
        offsets (in code points of ``text``) of the trained roles' messages.
    """
    if turns_per_row < 1:
        raise ValueError("turns_per_row must be positive")
    role = F.coalesce("role", F.lit(template.unknown_role))
    text = F.coalesce("text", F.lit(""))
    turns = turns.filter("conv_id IS NOT NULL").select(
        "conv_id",
        F.isnull("turn").alias("unnumbered"),
        F.coalesce("turn", F.lit(0)).alias("turn"),
        F.unhex(F.sha2(F.concat_ws(":", F.length(role), role, text), 256)).alias(
            "digest"
        ),
        role.alias("role"),
        text.alias("text"),
    )
    prefixes = materialize(
        _add_prefix_hashes(materialize(turns.select(*_TURN_KEY).distinct()))
    )
    last_part = f"int((n_turns - 1) DIV {turns_per_row:d})"
    parts = _find_maximal_conversations(prefixes).selectExpr(
        "*", f"explode(sequence(0, {last_part})) AS part"
    )

    # Nearly all turns are in part 0. A lookup of only the rest can usually be broadcast, so the text is shuffled once.
    part_lookup = prefixes.selectExpr(
        *_TURN_KEY, f"int(position DIV {turns_per_row:d}) AS part"
    ).filter("part > 0")
    part_lookup = (
        F.broadcast(part_lookup)
        if estimate_size_bytes(part_lookup) <= BROADCAST_BYTES
        else part_lookup
    )
    return (
        turns.join(part_lookup, _TURN_KEY, "left")
        .fillna(0, ["part"])
        .groupBy("conv_id", "part")
        .agg(
            F.sort_array(F.collect_set(F.struct(*_TURN_KEY[1:], "role", "text"))).alias(
                "turns"
            )
        )
        .join(parts, ["conv_id", "part"])
        .transform(_render_conversations, template)
        .select("conv_id", "part", "n_turns", "n_copies", "text", "loss_spans")
    )


def _add_prefix_hashes(turns: DataFrame) -> DataFrame:
    """Add each turn's ``position``, its conversation's ``n_turns``, and the prefix hashes ``before`` and ``after`` it.

    A prefix hash is the running sum of per-turn hashes of position and content, in two independent
    64-bit lanes. Because it is a sum, it can be carried across partitions for very long conversations.
    """
    order_cols, lanes = _TURN_KEY[1:], ("high", "low")
    numbered = with_running_totals(
        turns, ["conv_id"], order_cols, {"position": ROW_NUMBER}, count_as="n_turns"
    )
    hash_exprs = {
        lane: f"CAST(xxhash64(position, substring(digest, {1 + 16 * lane_idx}, 16)) AS decimal(20, 0))"
        for lane_idx, lane in enumerate(lanes)
    }
    aggregations = {lane: ("sum", expr) for lane, expr in hash_exprs.items()}
    running_hashes = with_running_totals(
        numbered, ["conv_id"], order_cols, aggregations, sizes_from=turns
    )

    def build_prefix_key(length: str, *values: str) -> str:
        return f"array({', '.join(f'CAST({value} AS decimal(38, 0))' for value in (length, *values))})"

    return running_hashes.selectExpr(
        *_TURN_KEY,
        "position",
        "n_turns",
        f"{build_prefix_key('position', *lanes)} AS before",
        f"{build_prefix_key('position + 1', *(f'{lane} + {expr}' for lane, expr in hash_exprs.items()))} AS after",
    )


def _find_maximal_conversations(prefixes: DataFrame) -> DataFrame:
    """Return ``conv_id, n_turns, n_copies`` for the distinct conversations that are not a prefix of a longer one."""
    # Deduplicate both sides by hash first, so a very common prefix or conversation doesn't skew the join.
    distinct_conversations = (
        prefixes.filter("position = n_turns - 1")
        .groupBy(F.col("after").alias("prefix"))
        .agg(
            F.min("conv_id").alias("conv_id"),
            F.min("n_turns").alias("n_turns"),
            F.count("*").alias("n_copies"),
        )
    )
    proper_prefixes = (
        prefixes.filter("position > 0").selectExpr("before AS prefix").distinct()
    )
    return distinct_conversations.join(proper_prefixes, "prefix", "left_anti").drop(
        "prefix"
    )


def _render_conversations(
    conversations: DataFrame, template: ChatTemplate
) -> DataFrame:
    def render_turn(turn: Column) -> Column:
        return F.struct(
            F.concat(
                F.lit(template.opening), template.defuse(turn["role"]), F.lit("\n")
            ).alias("head"),
            F.concat(template.defuse(turn["text"]), F.lit(template.closing)).alias(
                "body"
            ),
            turn["role"].isin(*template.trained_roles).alias("trained"),
        )

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["length"] + F.length(turn["head"])
        end = start + F.length(turn["body"])
        extended_spans = F.concat(
            acc["spans"], F.array(F.struct(start.alias("start"), end.alias("end")))
        )
        spans = F.when(turn["trained"], extended_spans).otherwise(acc["spans"])
        return F.struct((end + 1).alias("length"), spans.alias("spans"))

    initial = F.struct(
        F.lit(0).alias("length"),
        F.array().cast("array<struct<start: int, end: int>>").alias("spans"),
    )
    turn_texts = F.transform(
        "pieces", lambda turn: F.concat(turn["head"], turn["body"], F.lit("\n"))
    )
    return conversations.withColumn(
        "pieces", F.transform("turns", render_turn)
    ).withColumns(
        {
            "text": F.array_join(turn_texts, ""),
            "loss_spans": F.aggregate("pieces", initial, accumulate_spans)["spans"],
        }
    )
