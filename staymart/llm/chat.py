"""Convert chat transcripts to training examples: one per assistant turn, with all earlier turns as context.

The loss mask covers only that reply, so each reply is trained on exactly once. Uses only column expressions.
"""

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ASSISTANT = "assistant"


@dataclass(frozen=True)
class ChatTemplate:
    """Control strings for a transcript: a `start` marker, plus opening and closing markers for each role.

    Unlisted roles render as `other[0]`, the role, `other[1]`, the text and `other[2]`. To prevent turn injection,
    text is escaped by doubling backslashes and inserting a backslash after the first character of any control string.
    """

    start: str = "<s>"
    turns: Mapping[str, tuple[str, str]] = field(
        default_factory=lambda: {
            "system": ("[SYS]", "[/SYS]"),
            "user": ("[INST]", "[/INST]"),
            ASSISTANT: ("[REPLY]", "</s>"),
        }
    )
    other: tuple[str, str, str] = ("[ROLE]", "[SAYS]", "[/ROLE]")

    def __post_init__(self):
        openings = [self.other[0], *(opening for opening, _ in self.turns.values())]
        if ASSISTANT not in self.turns or len(set(openings)) < len(openings):
            raise ValueError(
                "the assistant needs markers, and every role an opening of its own"
            )
        # Control strings in this format cannot overlap, so none can form across a text/marker boundary.
        if not all(
            re.fullmatch(r"[<\[][^<>\[\]\\]+[>\]]", control)
            for control in self.controls
        ):
            raise ValueError(
                "a control string is a name in <> or [], without further brackets or backslashes"
            )

    @property
    def controls(self) -> list[str]:
        return [self.start, *self.other, *chain(*self.turns.values())]

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(
            text, rf"(?=\\|{_build_alternation_pattern(self.controls)})(.)", r"$1\\"
        )

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def render(self, role: Column, escaped_text: Column) -> Column:
        """Render a single turn with its role markers."""
        prefix, separator, suffix = map(F.lit, self.other)
        rendered = F.concat(prefix, self.escape(role), separator, escaped_text, suffix)
        for name, (opening, closing) in self.turns.items():
            rendered = F.when(
                role == name, F.concat(F.lit(opening), escaped_text, F.lit(closing))
            ).otherwise(rendered)
        return rendered

    def parse(self, transcript: Column) -> Column:
        """Parse a transcript into an array of (`role`, `text`) structs, one per turn."""
        roles = {opening: role for role, (opening, _) in self.turns.items()}
        closings = [self.other[2], *(closing for _, closing in self.turns.values())]
        custom_role = f"{re.escape(self.other[0])}(.*?){re.escape(self.other[1])}"
        pattern = f"(?s)(?:({_build_alternation_pattern(roles)})|{custom_role})(.*?)(?:{_build_alternation_pattern(closings)})"

        def parse_turn(turn: Column) -> Column:
            opening, name, text = (
                F.regexp_extract(turn, pattern, group) for group in (1, 2, 3)
            )
            known_role = F.try_element_at(
                F.create_map(*map(F.lit, chain(*roles.items()))), opening
            )
            role = F.coalesce(known_role, self.unescape(name))
            return F.struct(role.alias("role"), self.unescape(text).alias("text"))

        return F.transform(
            F.regexp_extract_all(transcript, F.lit(pattern), 0), parse_turn
        )


def build_prefix_examples(
    conversations: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    examples_per_task: int = 32,
) -> DataFrame:
    """Build training examples from a table of turns (`conv_id`, `turn`, `role`, `text`; other columns are ignored).

    Each example has `conv_id`, `n_turns`, `text`, a loss mask (zero-based `loss_start` and `loss_length`, in code
    points) and `is_whole`, which is true if it contains the full conversation. A conversation that does not end in a
    reply gets a final example with a null mask so that no turn is lost; filter these out before training.

    Null roles and texts are treated as empty, and all rows with a null ID form one conversation. Rows are ordered by
    turn (nulls last), role and text; duplicate rows are separate turns. A conversation must fit in one row because its
    last example contains all of it, but long ones are split across tasks in batches of `examples_per_task` examples.
    """
    transcripts = _render_transcripts(conversations, template)
    is_long = F.size("targets") > examples_per_task
    target_batches = (
        transcripts.filter(is_long)
        .withColumn(
            "first",
            F.explode(
                F.sequence(F.lit(1), F.size("targets"), F.lit(examples_per_task))
            ),
        )
        .withColumn("targets", F.slice("targets", "first", examples_per_task))
        .repartition("conv_id", "first")
        .drop("first")
    )
    return (
        transcripts.filter(~is_long)
        .unionByName(target_batches)
        .select("conv_id", "transcript", F.inline("targets"))
        .selectExpr(
            "conv_id",
            "n_turns",
            "left(transcript, end) AS text",
            "loss_start",
            "loss_length",
            "is_whole",
        )
    )


def parse_examples(
    examples: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Reconstruct each conversation from only the text and loss masks of its examples.

    Returns `turns`, `trained_text` (all text covered by a loss mask, unescaped and in order) and `formatted_chars`.
    """
    reply = template.unescape(
        F.substring("text", F.col("loss_start") + 1, "loss_length")
    )
    parsed = examples.select(
        "conv_id",
        F.when(F.col("is_whole"), template.parse(F.col("text"))).alias("turns"),
        F.struct("n_turns", reply.alias("text")).alias("reply"),
        F.length("text").alias("length"),
    )
    return parsed.groupBy("conv_id").agg(
        F.first("turns", ignorenulls=True).alias("turns"),
        F.array_join(F.sort_array(F.collect_list("reply")).text, "").alias(
            "trained_text"
        ),
        F.sum("length").alias("formatted_chars"),
    )


def _render_transcripts(conversations: DataFrame, template: ChatTemplate) -> DataFrame:
    """Render each conversation's full `transcript`, with each example's end offset and loss mask in `targets`."""
    turns = conversations.selectExpr(
        "conv_id", "turn", "coalesce(role, '') AS role", "coalesce(text, '') AS text"
    )
    turn_window = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    cumulative_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    turns_with_offsets = (
        turns.withColumn("n_turns", F.row_number().over(turn_window))
        .withColumn("is_whole", F.lead("role").over(turn_window).isNull())
        .withColumn("escaped", template.escape(F.col("text")))
        .withColumn("rendered", template.render(F.col("role"), F.col("escaped")))
        .withColumn(
            "end",
            (
                len(template.start)
                + F.sum(F.length("rendered")).over(cumulative_window)
            ).cast("int"),
        )
        .withColumn(
            "loss_length", F.when(F.col("role") == ASSISTANT, F.length("escaped"))
        )
        .withColumn(
            "loss_start",
            F.col("end") - len(template.turns[ASSISTANT][1]) - F.col("loss_length"),
        )
    )
    target = F.struct("n_turns", "end", "loss_start", "loss_length", "is_whole")
    rendered = F.sort_array(F.collect_list(F.struct("n_turns", "rendered"))).rendered
    return turns_with_offsets.groupBy("conv_id").agg(
        F.concat(F.lit(template.start), F.array_join(rendered, "")).alias("transcript"),
        F.sort_array(
            F.collect_list(
                F.when(F.expr("is_whole OR loss_length IS NOT NULL"), target)
            )
        ).alias("targets"),
    )


def _build_alternation_pattern(literals: Iterable[str]) -> str:
    return "|".join(map(re.escape, literals))
