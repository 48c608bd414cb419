"""Format chosen and rejected conversations as a shared prompt and two completions with loss masks.

Uses only native Spark expressions and shuffles the texts once.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelhouse.llm.texts import coalesce_empty
from funnelhouse.operators.joins import make_id_filter, make_lookup_join, union_by_name
from funnelhouse.sources.scratch import stage

_SIDES = ("chosen", "rejected")
_MAX_TURN = 2**63 - 1
_SPANS_TYPE = "array<struct<start: long, stop: long>>"


@dataclass(frozen=True)
class ChatTemplate:
    """Turn delimiters and the role whose turns contribute to the training loss."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_role: str = "assistant"

    def render(self, turns: Column) -> Column:
        """Render an array of turns as a single string."""
        texts = F.transform(
            turns, lambda turn: F.concat(self._head(turn), self._body(turn))
        )
        return F.array_join(texts, "")

    def mask(self, turns: Column) -> Column:
        """Return loss spans in :meth:`render` output: the trained role's texts and end markers."""

        def make_state(length: Column, spans: Column) -> Column:
            return F.struct(
                length.cast("long").alias("length"),
                spans.cast(_SPANS_TYPE).alias("spans"),
            )

        def merge_turn(acc: Column, turn: Column) -> Column:
            start = acc["length"] + F.length(self._head(turn))
            stop = start + F.length(self._body(turn))
            spans = acc.spans
            updated = F.array_append(
                spans, F.struct(start.alias("start"), stop.alias("stop"))
            )
            return make_state(
                stop, F.when(turn.role == self.trained_role, updated).otherwise(spans)
            )

        return F.aggregate(turns, make_state(F.lit(0), F.array()), merge_turn).spans

    def _head(self, turn: Column) -> Column:
        return F.concat(F.lit(self.before_role), turn.role, F.lit(self.after_role))

    def _body(self, turn: Column) -> Column:
        return F.concat(turn.text, F.lit(self.after_text))


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1_024,
) -> DataFrame:
    """Build preference pairs from two tables of turns (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id``, ``part``, ``prompt_turns``, ``prompt``, ``chosen``, ``rejected``,
    ``chosen_mask`` and ``rejected_mask``. The prompt is the longest common prefix of turns, matched
    on number, role and text. Masks are half-open code point spans within their completion.

    Each pair produces one row, unless its turn numbers cross a multiple of ``turns_per_part``. It
    is then split across rows so that no task holds an unbounded conversation. Concatenate the rows
    in ``part`` order to reconstruct it.

    Null roles and texts are treated as empty, and null turn numbers sort last. Rows are
    deduplicated, and turns with the same number are ordered by role and text. Rows with a null
    ``conv_id`` are dropped. Identical conversations have empty completions, and a missing side is
    treated as having no turns.
    """
    if turns_per_part < 1:
        raise ValueError("a part needs room for at least one turn")
    turn_num = F.coalesce(F.col("turn").cast("long"), F.lit(_MAX_TURN))
    message = F.struct(
        turn_num.alias("turn"), *(coalesce_empty(c).alias(c) for c in ("role", "text"))
    )
    part = F.call_function("div", turn_num, F.lit(turns_per_part)).alias("part")
    turns = union_by_name(
        df.where(F.col("conv_id").isNotNull()).select(
            "conv_id", part, message.alias(side)
        )
        for side, df in zip(_SIDES, (chosen, rejected), strict=True)
    )

    conversations = turns.groupBy("conv_id").agg(
        (F.min("part") < F.max("part")).alias("is_long")
    )
    multipart = make_id_filter(
        stage(conversations.where("is_long"), "long-chats"), "conv_id"
    )(turns)
    differs = F.col("chosen") != F.col("rejected")
    divergences = (
        _group_turns_by_part(multipart)
        .where(differs)
        .groupBy("conv_id")
        .agg(F.min("part").alias("fork"))
    )
    parts = make_lookup_join(stage(divergences, "forks"), ["conv_id"])(
        _group_turns_by_part(turns)
    )

    matches = F.zip_with("chosen", "rejected", lambda a, b: a.eqNullSafe(b))
    prefix_len = F.array_position(F.array_append(matches, False), False) - 1
    prompt_turns = F.col("prompt_turns")
    completions = {
        side: F.slice(side, prompt_turns + 1, F.size(side)) for side in _SIDES
    }
    return parts.withColumn(
        "prompt_turns",
        F.when(F.col("part") > F.col("fork"), 0).otherwise(prefix_len).cast("int"),
    ).select(
        "conv_id",
        "part",
        prompt_turns,
        template.render(F.slice("chosen", 1, prompt_turns)).alias("prompt"),
        *(template.render(suffix).alias(side) for side, suffix in completions.items()),
        *(
            template.mask(suffix).alias(f"{side}_mask")
            for side, suffix in completions.items()
        ),
    )


def _group_turns_by_part(turns: DataFrame) -> DataFrame:
    sorted_turns = (F.sort_array(F.collect_set(side)).alias(side) for side in _SIDES)
    return turns.groupBy("conv_id", "part").agg(*sorted_turns)
