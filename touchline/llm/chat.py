"""Build training examples from conversations: one per assistant reply, with all preceding turns."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    asc_nulls_last,
    col,
    concat,
    count_if,
    expr,
    lead,
    length,
    lit,
    regexp_replace,
    split,
    struct,
    substr,
    transform,
)

from touchline.functions.expressions import named_exprs
from touchline.llm.rows import column, sanitize_text

ASSISTANT = "assistant"

_EXAMPLES_PER_BATCH = 32


@dataclass(frozen=True)
class ChatTemplate:
    """Formats a turn as ``opening``, role, ``separator``, text and ``closing``.

    Each of the three markers must contain one of the ``control_strings``. Roles and texts are
    escaped by inserting a backslash after the first character of any control string and after any
    backslash. This prevents text from injecting a turn, and ``unescape`` restores it exactly.
    """

    opening: str = "<|"
    separator: str = "|>\n"
    closing: str = "</s>\n"
    control_strings: tuple[str, ...] = ("<|", "|>", "<s>", "</s>", "[INST]", "[/INST]")

    def __post_init__(self):
        if any(len(control) < 2 or "\\" in control for control in self.control_strings):
            raise ValueError("a control string needs two characters and no backslash")
        for marker in (self.opening, self.separator, self.closing):
            if not any(control in marker for control in self.control_strings):
                raise ValueError(
                    f"{marker!r} holds no control string, so a text could imitate it"
                )

    def escape(self, text: Column) -> Column:
        control_pattern = "|".join(map(_escape_regex, self.control_strings))
        return regexp_replace(text, rf"(?s)\\|(?={control_pattern}).", r"$0\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def heading(self, role: Column) -> Column:
        return concat(lit(self.opening), self.escape(role), lit(self.separator))

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation into an array of unescaped (role, text) structs."""

        def parse_turn(turn: Column) -> Column:
            parts = split(
                substr(turn, lit(len(self.opening) + 1)), separator_pattern, 2
            )
            return struct(
                self.unescape(parts[0]).alias("role"),
                self.unescape(parts[1]).alias("text"),
            )

        separator_pattern = _escape_regex(self.separator)
        return transform(
            array_remove(split(formatted, _escape_regex(self.closing)), ""), parse_turn
        )


def build_prefix_examples(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    train_on_closing: bool = False,
    keep_unanswered: bool = False,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per assistant turn: (conv_id, example_no, is_last, text, loss_start, loss_end).

    ``text`` is the formatted conversation up to and including the reply. The loss covers only the
    code points in [``loss_start``, ``loss_end``): the reply, plus its closing marker if
    ``train_on_closing`` is set. With ``keep_unanswered``, a conversation that does not end in a reply
    gets an extra example with all its turns and an empty loss span, so no turns are dropped.

    Turns are ordered by number (nulls last), then by role and text, and are not deduplicated. A null
    role or text is treated as empty, rows with a null id form one conversation, and other columns
    are ignored. Each conversation must fit in a single row. Output size is quadratic in conversation
    length, so the examples of long conversations are built across multiple tasks.
    """
    normalized = turns.select(
        column(id_column).alias("conv_id"),
        column(turn_column).alias("turn"),
        sanitize_text(role_column).alias("role"),
        sanitize_text(text_column).alias("text"),
    )
    header = template.heading(col("role"))
    turn_text = concat(header, template.escape(col("text")), lit(template.closing))
    rendered = normalized.withColumns(
        {"piece": turn_text, "skipped": length(header)}
    ).drop("text")

    turn_window = Window.partitionBy("conv_id").orderBy(
        asc_nulls_last("turn"), "role", "piece"
    )
    running_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_reply = col("role") == ASSISTANT
    with_offsets = rendered.select(
        "*",
        F.sum(length("piece")).over(running_window).cast("int").alias("end"),
        lead("role").over(turn_window).isNull().alias("is_final"),
        is_reply.alias("is_reply"),
        (count_if(is_reply).over(full_window) > _EXAMPLES_PER_BATCH).alias("is_long"),
    )
    masked_suffix_length = 0 if train_on_closing else len(template.closing)
    cut_sql = f"""if(is_reply OR is_final AND {keep_unanswered}, struct(
        end,
        if(is_reply, end - length(piece) + skipped, end) AS loss_start,
        if(is_reply, end - {masked_suffix_length}, end) AS loss_end), NULL)"""
    with_cuts = with_offsets.withColumn("cut", expr(cut_sql))
    long_batches = _batch_cut_points(with_cuts.where("is_long")).repartition(
        "conv_id", "before"
    )
    batches = _batch_cut_points(with_cuts.where("NOT is_long")).union(long_batches)
    return batches.selectExpr("*", "posexplode(lot) AS (at, cut)").select(
        "conv_id",
        *named_exprs(example_no="before + at", is_last="before + at = examples - 1"),
        *named_exprs(
            text="left(prefix, cut.end)",
            loss_start="cut.loss_start",
            loss_end="cut.loss_end",
        ),
    )


def loss_text(template: ChatTemplate = ChatTemplate()) -> Column:
    """Return the unescaped text in the loss span of a ``build_prefix_examples`` row."""
    return template.unescape(
        expr("substr(text, loss_start + 1, loss_end - loss_start)")
    )


def _batch_cut_points(turns: DataFrame) -> DataFrame:
    """Batch each conversation's cut points, attaching the transcript prefix each batch needs."""
    transcripts = turns.groupBy("conv_id").agg(
        *named_exprs(
            transcript="array_join(sort_array(collect_list(struct(end, piece))).piece, '')",
            cuts="sort_array(collect_list(cut))",
        )
    )
    return (
        transcripts.where("size(cuts) > 0")
        .select(
            "*",
            *named_exprs(
                before=f"explode(sequence(0, size(cuts) - 1, {_EXAMPLES_PER_BATCH}))"
            ),
        )
        .withColumn("lot", F.slice("cuts", col("before") + 1, _EXAMPLES_PER_BATCH))
        .select(
            *("conv_id", "before", "lot"),
            *named_exprs(
                examples="size(cuts)",
                prefix="left(transcript, element_at(lot, -1).end)",
            ),
        )
    )


def _escape_regex(text: str) -> str:
    return "".join(rf"\x{{{ord(character):x}}}" for character in text)
