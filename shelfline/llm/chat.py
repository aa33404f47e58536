"""Render logged conversations as training text, dropping snapshots that are a prefix of a longer conversation.

Chat logs often store a full snapshot of the conversation after every reply. To deduplicate these, a rolling hash is
computed for every prefix of each conversation's turns. An anti-join removes conversations whose full hash matches a
proper prefix hash of another, and only the rest are rendered. All steps use native Spark expressions.
"""

from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    isnull,
    length,
    lit,
    max_by,
    replace,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from shelfline.llm.spans import running
from shelfline.operators.joins import lookup
from shelfline.operators.sequenced import Sequenced, running_xor, row_number
from shelfline.sources.scratch import materialize

TURNS_PER_PART = 4_096

# "high" and "low" are the two 64-bit halves of a hash of the turn's role and text.
_TURN_ORDER_COLUMNS = ["is_unnumbered", "turn", "high", "low"]


@dataclass(frozen=True)
class ChatTemplate:
    """Template for rendering a turn. Defaults to the ChatML format.

    ``markers`` are the tokenizer's special tokens. Inside a role or text they are escaped with a zero-width space,
    so that a message cannot inject a fake turn.
    """

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    end_of_turn: str = "<|im_end|>"
    separator: str = "\n"
    markers: tuple[str, ...] = ("<|im_start|>", "<|im_end|>")
    trained_roles: tuple[str, ...] = ("assistant",)
    unknown_role: str = "unknown"

    def escape(self, text: Column) -> Column:
        for marker in self.markers:
            text = replace(
                text, lit(marker), lit(f"{marker[0]}\N{ZERO WIDTH SPACE}{marker[1:]}")
            )
        return text


CHAT_ML = ChatTemplate()


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = CHAT_ML,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render the maximal conversations in ``turns_df`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id``, a zero-based ``part``, the part's ``n_turns`` and ``text``, ``trained_spans`` (code point
    ranges of assistant replies, including end markers) and ``copies`` (how many times the conversation was logged).
    Conversations longer than ``turns_per_part`` turns are split into parts that concatenate to the full text.

    Conversations are deduplicated on their ordered roles and texts, ignoring turn numbers and keeping the smallest id.
    Duplicate rows count once. Distinct turns that share a number are all kept and ordered deterministically by content,
    and turns with a null number sort last. Null roles become ``unknown``, null texts become empty, and long texts are
    not truncated. Rows with a null ``conv_id`` are dropped. Empty input returns no rows. Other columns are
    ignored.
    """
    normalized_df = _normalize_turns(turns_df, template)
    prefixes_df = materialize(
        _with_prefix_hashes(
            normalized_df.select("conv_id", *_TURN_ORDER_COLUMNS).distinct()
        )
    )
    last_part_sql = f"(prefix.turns - 1) DIV {turns_per_part}"
    maximal_parts_df = _find_maximal_conversations(prefixes_df).selectExpr(
        "conv_id", f"explode(sequence(0, {last_part_sql})) AS part", "copies"
    )

    # Only turns after the first part need a part number lookup, so the text is normally shuffled just once.
    overflow_turns_df = prefixes_df.selectExpr(
        "conv_id", *_TURN_ORDER_COLUMNS, f"(position - 1) DIV {turns_per_part} AS part"
    ).where("part > 0")
    assigned_turns_df = lookup(
        normalized_df,
        materialize(overflow_turns_df),
        ["conv_id", *_TURN_ORDER_COLUMNS],
        "left",
    ).fillna(0, "part")
    parts_df = assigned_turns_df.groupBy("conv_id", "part").agg(
        collect_set(struct(*_TURN_ORDER_COLUMNS, "role", "text")).alias("turns")
    )
    return _render(parts_df.join(maximal_parts_df, ["conv_id", "part"]), template)


def _normalize_turns(turns_df: DataFrame, template: ChatTemplate) -> DataFrame:
    normalized_df = turns_df.where(col("conv_id").isNotNull()).select(
        "conv_id",
        isnull("turn").alias("is_unnumbered"),
        zeroifnull("turn").alias("turn"),
        coalesce("role", lit(template.unknown_role)).alias("role"),
        coalesce("text", lit("")).alias("text"),
    )
    digest = unhex(sha2(concat_ws(":", length("role"), "role", "text"), 256))
    return normalized_df.withColumns(
        {"high": xxhash64(digest.substr(1, 16)), "low": xxhash64(digest.substr(17, 16))}
    )


def _with_prefix_hashes(turns_df: DataFrame) -> DataFrame:
    """Add 128-bit hashes of the conversation prefix including each turn (``prefix``) and excluding it (``parent``).

    A prefix hash is the XOR of its turn hashes, each salted with its position. Unlike a hash chain, this can be
    computed in parallel slices, so a very large conversation is not processed by a single task.
    """
    return (
        Sequenced.of(materialize(turns_df), ["conv_id"], _TURN_ORDER_COLUMNS)
        .running(position=row_number())
        .with_columns(
            own_high="xxhash64(position, high)", own_low="xxhash64(position, low)"
        )
        .settled()
        .running(all_high=running_xor("own_high"), all_low=running_xor("own_low"))
        .result()
        .selectExpr(
            "conv_id",
            *_TURN_ORDER_COLUMNS,
            "position",
            "(position AS turns, all_high AS high, all_low AS low) AS prefix",
            "(position - 1 AS turns, all_high ^ own_high AS high, all_low ^ own_low AS low) AS parent",
        )
    )


def _find_maximal_conversations(prefixes_df: DataFrame) -> DataFrame:
    """Return the distinct conversations that are not a proper prefix of another.

    Both sides of the anti-join are deduplicated by hash, so common greetings or conversations cannot skew it.
    """
    full_hashes_df = prefixes_df.groupBy("conv_id").agg(
        max_by("prefix", "position").alias("prefix")
    )
    deduplicated_df = full_hashes_df.groupBy("prefix").agg(
        F.min("conv_id").alias("conv_id"), count("*").alias("copies")
    )
    proper_prefixes_df = (
        prefixes_df.where("position > 1").selectExpr("parent AS prefix").distinct()
    )
    return deduplicated_df.join(proper_prefixes_df, "prefix", "left_anti")


def _render(parts_df: DataFrame, template: ChatTemplate) -> DataFrame:
    def render_turn(turn: Column) -> Column:
        header = concat(
            lit(template.before_role),
            template.escape(turn["role"]),
            lit(template.after_role),
        )
        body = concat(
            template.escape(turn["text"]),
            lit(template.end_of_turn + template.separator),
        )
        trained_length = when(turn["role"].isin(*template.trained_roles), length(body))
        return struct(
            concat(header, body).alias("text"), trained_length.alias("trained")
        )

    def build_trained_span(trained_length: Column, end_offset: Column) -> Column:
        span = struct(
            (end_offset - trained_length).alias("start"),
            (end_offset - len(template.separator)).alias("end"),
        )
        return when(trained_length.isNotNull(), span)

    end_offsets = running(transform("turns.text", lambda text: length(text)), add)
    return parts_df.withColumn(
        "turns", transform(sort_array("turns"), render_turn)
    ).select(
        "conv_id",
        "part",
        size("turns").cast("long").alias("n_turns"),
        array_join("turns.text", "").alias("text"),
        array_compact(zip_with("turns.trained", end_offsets, build_trained_span)).alias(
            "trained_spans"
        ),
        "copies",
    )
