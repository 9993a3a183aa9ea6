"""Chat formatting by prefix-target expansion: one training example for each assistant turn."""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortscope.functions.expressions import any_of, alias_columns

ASSISTANT = "assistant"
EXAMPLES_PER_BUNDLE = 32


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders a turn as `turn_start`, role, `role_end`, text and `turn_end`.

    Inside roles and texts, these delimiters and the `reserved` strings are escaped with a backslash
    after their first character. An occurrence that already has backslashes there gets another, so
    escaping is lossless. All other text is unchanged.
    """

    turn_start: str = "<s>"
    role_end: str = "<sep>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<|endoftext|>")

    def __post_init__(self):
        first_chars = {control[:1] for control in self.controls}
        for control in self.controls:
            if len(control) < 2 or "\\" in control or first_chars & set(control[1:]):
                raise ValueError(
                    f"{control!r} can't be told apart from the text around it"
                )
            if sum(other.startswith(control) for other in self.controls) > 1:
                raise ValueError(f"{control!r} is the start of another control string")

    @property
    def controls(self) -> tuple[str, ...]:
        """The control strings, which never appear in escaped text."""
        return (self.turn_start, self.role_end, self.turn_end, *self.reserved)

    def escape(self, text: Column) -> Column:
        """Escape every control string in `text`."""
        return self._after_openers(text, "", r"\\")

    def unescape(self, text: Column) -> Column:
        """Reverse `escape`, restoring the original text."""
        return self._after_openers(text, r"\\", "")

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array with one `role, text` struct per turn."""

        def parse_turn(rendered: Column) -> Column:
            body = F.substr(rendered, F.lit(len(self.turn_start) + 1))
            role, text = (
                F.substring_index(body, self.role_end, side) for side in (1, -1)
            )
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return F.transform(
            F.array_remove(F.split(formatted, re.escape(self.turn_end)), ""), parse_turn
        )

    def _after_openers(self, text: Column, old: str, new: str) -> Column:
        """Replace `old` with `new` after each control string's first character, escaped or not."""
        patterns = (
            rf"{re.escape(c[0])}(?=\\*+{re.escape(c[1:])})" for c in self.controls
        )
        replaced = F.regexp_replace(text, f"({'|'.join(patterns)}){old}", f"$1{new}")
        # Most texts contain none of these characters, and `contains` is much faster than the regex.
        may_match = any_of(map(text.contains, sorted({c[0] for c in self.controls})))
        return F.when(may_match, replaced).otherwise(text)


def expand_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    keep_unanswered: bool = True,
) -> DataFrame:
    """Expand rows of `conv_id, turn, role, text` into one example for each assistant turn.

    An example's `text` holds the first `n_turns` turns of its conversation. The loss span
    `[loss_start, loss_end)`, in zero-based code points, covers only the last turn's reply.
    `is_whole` marks the example with all turns. If a conversation doesn't end with a reply, that
    example has `has_target` false and an empty loss span; `keep_unanswered=False` drops it.

    A null role or text is treated as empty, and null ids form one conversation. Turns are ordered
    by `turn`, nulls last, then by role and text; duplicate rows are kept as separate turns. Texts
    are never truncated. Other columns are ignored, and empty input produces no rows.

    The last example contains the entire conversation, which must therefore fit in one row. Output
    size is quadratic in conversation length, so long conversations are expanded across many tasks.
    """
    position = F.col("n_turns")
    is_whole = F.col("is_whole")
    has_target = F.col("has_target")
    cut_point = F.struct(
        position, "end", "loss_start", "loss_end", has_target, is_whole
    )
    should_emit = has_target | is_whole if keep_unanswered else has_target
    sorted_turns = F.sort_array(F.collect_list(F.struct(position, "written")))
    transcripts = (
        _render_turns(turns, template)
        .groupBy("conv_id")
        .agg(
            F.array_join(sorted_turns["written"], "").alias("text"),
            F.sort_array(F.collect_list(F.when(should_emit, cut_point))).alias("cuts"),
        )
    )
    is_long = F.size("cuts") > EXAMPLES_PER_BUNDLE
    bundles = transcripts.filter(~is_long).unionByName(
        _distribute_transcripts(transcripts.filter(is_long))
    )
    examples = bundles.select("conv_id", "text", F.inline("cuts"))
    return examples.withColumn("text", F.left("text", F.col("end").cast("int"))).drop(
        "end"
    )


def audit_examples(
    examples: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute per-conversation counts and checksums for reconciling examples with their source.

    `turns_sha256` covers each turn's role and text, both followed by a line feed. `loss_chars` and
    `loss_sha256` cover the unescaped text in all loss spans; `formatted_chars` covers all examples.
    """
    text, start = F.col("text"), F.col("loss_start")
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    target_text = template.unescape(
        F.substr(text, start + 1, F.col("loss_end") - start)
    )
    parsed = examples.select(
        "conv_id",
        F.when(F.col("is_whole"), template.parse(text)).alias("turns"),
        F.struct("n_turns", target_text.alias("text")).alias("reply"),
        F.length(text).alias("n_chars"),
    )
    replies = F.array_join(F.sort_array(F.collect_list("reply"))["text"], "")
    aggregations = {
        "n_turns": F.max(F.array_size("turns")).cast("bigint"),
        "turns_sha256": F.max(F.sha2(F.array_join(lines, ""), 256)),
        "loss_chars": F.length(replies).cast("bigint"),
        "loss_sha256": F.sha2(replies, 256),
        "formatted_chars": F.sum("n_chars"),
    }
    return parsed.groupBy("conv_id").agg(*alias_columns(aggregations))


def _render_turns(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Render each turn and compute its position, end offset and loss span in the transcript."""
    filled = {
        name: F.ifnull(F.col(name).cast("string"), F.lit(""))
        for name in ("role", "text")
    }
    role = template.escape(F.col("role"))
    delimiters = map(F.lit, (template.turn_start, template.role_end, template.turn_end))
    turn_start, role_end, turn_end = delimiters
    escaped = turns.select("conv_id", "turn", *alias_columns(filled)).repartition(
        "conv_id"
    )
    escaped = escaped.withColumn("body", template.escape(F.col("text")))
    rendered = escaped.withColumn(
        "written", F.concat(turn_start, role, role_end, "body", turn_end)
    )

    turn_window = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    end = F.sum(F.length("written")).over(
        turn_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    has_target = F.col("role") == ASSISTANT
    loss_end = end - len(template.turn_end)
    turn_metadata = {
        "n_turns": F.row_number().over(turn_window).cast("bigint"),
        "end": end,
        "loss_start": loss_end - F.when(has_target, F.length("body")).otherwise(0),
        "loss_end": loss_end,
        "has_target": has_target,
        "is_whole": F.lead("role").over(turn_window).isNull(),
    }
    return rendered.select("conv_id", "written", *alias_columns(turn_metadata))


def _distribute_transcripts(transcripts: DataFrame) -> DataFrame:
    """Repartition transcripts as bundles of cut points, each with the text prefix it needs."""
    bundle_starts = F.sequence(F.lit(1), F.size("cuts"), F.lit(EXAMPLES_PER_BUNDLE))
    cut_points = F.slice("cuts", F.col("first"), EXAMPLES_PER_BUNDLE)
    prefix = F.left("text", F.element_at(cut_points, -1)["end"].cast("int"))
    bundles = transcripts.withColumn("first", F.explode(bundle_starts))
    bundles = bundles.withColumns({"text": prefix, "cuts": cut_points})
    return bundles.repartition("conv_id", "first").drop("first")
