"""Writing turns as training text with a loss mask, and reading them back, in built-in expressions."""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.llm.chat_layouts import turn
from tallymill.llm.expressions import let, exclusive_prefix_sums
from tallymill.llm.rows import merge_columns
from tallymill.operators.columns import evaluate_once, unique_column_name


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is ``turn_start``, the role, ``role_end``, the text and ``turn_end``.

    Inside a role or a text, a backslash is doubled, and one is put after the first character of every marker
    and ``reserved`` string. So no text can pose as a turn, and dropping the backslashes restores it.
    """

    turn_start: str = "<s>"
    role_end: str = "<|text|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = (
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
        "<|endoftext|>",
    )
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self.control_strings):
            raise ValueError(
                "A control string needs at least two characters, and no backslash."
            )
        markers = self.control_strings[:3]
        tails = [marker[cut:] for marker in markers for cut in range(1, len(marker))]
        nested = sum(inner in outer for inner in markers for outer in markers) > len(
            markers
        )
        if nested or any(
            marker.startswith(tail) for marker in markers for tail in tails
        ):
            raise ValueError(
                "No marker may hold another, or end with what a marker begins with."
            )

    @property
    def control_strings(self) -> tuple[str, ...]:
        return (self.turn_start, self.role_end, self.turn_end, *self.reserved)

    def escape(self, text: Column) -> Column:
        any_control = "|".join(map(re.escape, ("\\", *self.control_strings)))
        return F.regexp_replace(text, f"(?s)(?={any_control}).", r"$0\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_chats(
    chats: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Add the ``formatted`` text of each row's ``turns``, and its ``loss_mask``.

    The mask has one span per turn of a trained role: the start and length of its text, in UTF-8 bytes of the
    formatted text. Null turns give nulls, no turns an empty text, and a null role or text counts as empty.
    Columns of the same names are replaced, an empty table gives no rows, and nothing is shuffled.
    """

    def piece(said: Column) -> Column:
        role, text = (
            template.escape(F.coalesce(said[name], F.lit("")))
            for name in ("role", "text")
        )
        head = F.concat(F.lit(template.turn_start), role, F.lit(template.role_end))
        trained = said.role.isin(*template.trained_roles)
        return F.struct(
            head.alias("head"), text.alias("text"), trained.alias("trained")
        )

    def span(part: Column, offset: Column) -> Column:
        start = offset + F.octet_length(part.head)
        length = F.octet_length(part.text)
        return F.when(
            part.trained,
            F.struct(start.cast("int").alias("start"), length.alias("length")),
        )

    pieces = unique_column_name("pieces", chats)
    rows = evaluate_once(chats.withColumn(pieces, F.transform("turns", piece)), pieces)
    written = F.transform(
        pieces, lambda part: F.concat(part.head, part.text, F.lit(template.turn_end))
    )
    offsets = exclusive_prefix_sums(
        F.transform(written, lambda text: F.octet_length(text))
    )
    mask = F.array_compact(F.zip_with(pieces, offsets, span))
    return rows.select(
        merge_columns(chats, formatted=F.array_join(written, ""), loss_mask=mask)
    )


def parse_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The turns that a formatted text was made from."""

    def read(fields: Column) -> Column:
        return turn(template.unescape(fields[1]), template.unescape(fields[2]))

    pieces = F.array_remove(F.split(formatted, re.escape(template.turn_end)), "")
    opening = f"{re.escape(template.turn_start)}|{re.escape(template.role_end)}"
    return F.transform(
        F.transform(pieces, lambda piece: F.split(piece, opening, 3)), read
    )


def extract_trainable_text(
    formatted: Column, mask: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """All the text that a model is trained on, unescaped, with nothing between the spans."""

    def cut(content: Column) -> Column:
        return F.transform(
            mask,
            lambda span: F.substring(content, span.start + 1, span.length).cast(
                "string"
            ),
        )

    return template.unescape(F.array_join(let(formatted.cast("binary"), cut), ""))


def compute_round_trip_digests(
    formatted_chats: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    key: str = "conv_id",
) -> DataFrame:
    """Digests of what a trainer will find in the result of ``format_chats``, to hold against the source.

    ``turns_sha256`` covers each turn's role and text, each followed by a line break. ``loss_chars`` and
    ``loss_sha256`` cover the ``text_under_mask``. Only ``formatted`` and ``loss_mask`` are read.
    """
    formatted = F.col("formatted")
    mask = F.col("loss_mask")
    found = formatted_chats.select(
        F.col(key).alias("key"),
        parse_turns(formatted, template).alias("turns"),
        extract_trainable_text(formatted, mask, template).alias("trained"),
        F.length(formatted).cast("bigint").alias("formatted_chars"),
    )
    lines = F.transform(
        "turns", lambda said: F.concat(said.role, F.lit("\n"), said.text, F.lit("\n"))
    )
    return evaluate_once(found, "turns").select(
        F.col("key").alias(key),
        F.array_size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("bigint").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )
