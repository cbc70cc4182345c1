"""Format conversations for training with a loss mask, and parse them back, using only native Spark expressions.

Consecutive turns with the same role are merged into one message, separated by a marker:

    <|turn|>user<|text|>Hello<|more|>Anyone there?<|end|><|turn|>assistant<|text|>Yes.<|end|>
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodreel.functions.values import let, prefix_sums
from moodreel.llm.batches import sanitize_text
from moodreel.llm.expressions import extract_span_texts

TURN = "<|turn|>"
TEXT = "<|text|>"
MORE = "<|more|>"
END = "<|end|>"

# Lookahead after the opening bracket of a control token: ours, or <s>, [INST] and <<SYS>> from other chat templates.
_CONTROL_TAIL = r"(?=\\*+(?:\||/?s>|/?INST\]|/?SYS>>))"


def escape(text: Column) -> Column:
    """Escape control tokens with a backslash. Already escaped tokens get another, which keeps this reversible."""
    return F.regexp_replace(text, rf"([<\[]){_CONTROL_TAIL}", r"$1\\")


def unescape(text: Column) -> Column:
    """Undo `escape`."""
    return F.regexp_replace(text, rf"([<\[])\\{_CONTROL_TAIL}", "$1")


def format_conversations(
    turns: DataFrame,
    trained_role: str = "assistant",
    train_on_end: bool = False,
    turns_per_part: int | None = None,
) -> DataFrame:
    """Format the rows (`conv_id`, `turn`, `role`, `text`) of each conversation as a single string.

    Returns `conv_id`, `part`, `formatted`, `n_messages` after merging, and `loss_spans`: the code point ranges of the
    `trained_role` texts, plus the end marker of their message if `train_on_end` is set.

    Each conversation becomes one row and must fit in a single task. Set `turns_per_part` to split very long
    conversations into parts by turn number ranges of that size. Otherwise `part` is 0.

    Null texts and roles become empty strings, null turns sort last, and rows with a null `conv_id` form one
    conversation. Ties on turn are broken by role and text, and duplicate rows are kept. Texts are never truncated.
    Other columns are ignored, and empty input returns no rows.
    """
    part = (
        F.floor(F.col("turn") / turns_per_part)
        if turns_per_part
        else F.lit(0).cast("bigint")
    )
    sanitized_cols = [sanitize_text(name).alias(name) for name in ("role", "text")]
    turn = F.struct(F.isnull("turn").alias("is_late"), "turn", *sanitized_cols)
    grouped_df = turns.groupBy("conv_id", part.alias("part")).agg(
        F.sort_array(F.collect_list(turn)).alias("turns")
    )
    merged_df = grouped_df.select(
        "conv_id",
        "part",
        F.explode(F.array(_merge_turns(F.col("turns")))).alias("messages"),
    )

    def render(segments: Column) -> Column:
        ends = prefix_sums(F.transform(segments["text"], lambda text: F.length(text)))
        spans = F.zip_with(segments, ends, _loss_span)
        return F.struct(
            F.array_join(segments["text"], "").alias("formatted"),
            F.size("messages").cast("bigint").alias("n_messages"),
            F.filter(spans, F.isnotnull).alias("loss_spans"),
        )

    segments = F.flatten(
        F.transform(
            "messages",
            lambda message: _build_segments(message, trained_role, train_on_end),
        )
    )
    return merged_df.select("conv_id", "part", F.inline(F.array(let(segments, render))))


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into its turns (`role`, `text`), reversing the merging and escaping."""

    def parse_message(parts: Column) -> Column:
        role = unescape(parts[0]).alias("role")
        texts = F.split(parts[1], re.escape(MORE))
        return F.transform(
            texts, lambda text: F.struct(role, unescape(text).alias("text"))
        )

    messages = F.regexp_extract_all(
        formatted, F.lit(f"(?s){re.escape(TURN)}(.*?){re.escape(END)}"), 1
    )
    return F.flatten(
        F.transform(
            messages,
            lambda message: let(F.split(message, re.escape(TEXT)), parse_message),
        )
    )


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of all loss spans, concatenated in order with no separator."""
    return F.array_join(
        F.transform(extract_span_texts(formatted, loss_spans), unescape), ""
    )


def _merge_turns(turns: Column) -> Column:
    """Merge each run of sorted turns with the same role into one (`role`, `texts`) struct, escaping both fields."""
    role_changes = F.transform(
        turns,
        lambda turn, i: F.when(
            ~F.get(turns, i - 1)["role"].eqNullSafe(turn["role"]), i
        ),
    )

    def build_message(start: Column, next_start: Column) -> Column:
        run = F.slice(turns, start + 1, F.coalesce(next_start, F.size(turns)) - start)
        return F.struct(
            escape(turns[start]["role"]).alias("role"),
            F.transform(run["text"], escape).alias("texts"),
        )

    def build_messages(starts: Column) -> Column:
        return F.transform(
            starts, lambda start, i: build_message(start, F.get(starts, i + 1))
        )

    return let(F.filter(role_changes, F.isnotnull), build_messages)


def _build_segments(message: Column, trained_role: str, train_on_end: bool) -> Column:
    """Build the ordered marker and text segments of a message, flagging those that contribute to the loss."""
    is_trained = message["role"] == trained_role

    def make_segment(text: Column, in_loss: Column) -> Column:
        return F.struct(text.alias("text"), in_loss.alias("in_loss"))

    def prepend_marker(text: Column, i: Column) -> Column:
        marker = F.when(
            i == 0, F.concat(F.lit(TURN), message["role"], F.lit(TEXT))
        ).otherwise(MORE)
        return F.array(
            make_segment(marker, F.lit(False)), make_segment(text, is_trained)
        )

    end_segment = make_segment(F.lit(END), is_trained & F.lit(train_on_end))
    return F.concat(
        F.flatten(F.transform(message["texts"], prepend_marker)), F.array(end_segment)
    )


def _loss_span(segment: Column, end: Column) -> Column:
    span = F.struct((end - F.length(segment["text"])).alias("start"), end.alias("end"))
    return F.when(segment["in_loss"] & (segment["text"] != ""), span)
