r"""Format multimodal conversations as training text with a loss mask, using only Spark SQL.

Each turn is serialized as ``<turn>role<content>parts</turn>`` followed by a newline, with its parts
separated by newlines. Attachments become numbered placeholders such as ``<image:1>``. Control strings
inside a role or text are escaped by inserting a backslash after the ``<``, so ``</turn>`` becomes
``<\/turn>`` and ``<\/turn>`` becomes ``<\\/turn>``. All other text is unchanged.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

PART_TYPE = "struct<type: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int>"

_TURN_START = "<turn>"
_CONTENT_START = "<content>"
_TURN_END = "</turn>\n"
_CONTROL_PATTERN = r"(?=\\*+/?(?:turn|content|image|audio|document|attachment)[>:])"


def escape(text: Column) -> Column:
    """Escape control strings in ``text``."""
    return F.regexp_replace(text, "<" + _CONTROL_PATTERN, r"<\\")


def unescape(text: Column) -> Column:
    """Restore escaped control strings. This is the exact inverse of ``escape``."""
    return F.regexp_replace(text, r"<\\" + _CONTROL_PATTERN, "<")


@dataclass(frozen=True)
class PartVisitor:
    """Convert each part to text or a placeholder, along with its token count.

    Set the rates to match the target model, or override a method to customize a part type. Text token
    counts are estimates. An attachment with a missing or invalid size counts as one token.
    """

    bytes_per_token: int = 4
    patch_pixels: int = 28
    tokens_per_second: int = 25
    tokens_per_page: int = 256

    def visit(self, part: Column) -> Column:
        """Return ``struct(kind, text, n_tokens)`` for a ``PART_TYPE`` value. A null part or type is treated as text."""
        kind = F.coalesce(part["type"], F.lit("text"))
        return (
            F.when(kind == "text", self.visit_text(part))
            .when(kind == "image", self.visit_image(part))
            .when(kind == "audio", self.visit_audio(part))
            .when(kind == "document", self.visit_document(part))
            .otherwise(self.visit_unknown(part))
        )

    def visit_text(self, part: Column) -> Column:
        """Return the text and its estimated token count, treating null as empty."""
        text = F.coalesce(part["text"], F.lit(""))
        return _make_part_struct(
            "text", text, F.ceil(F.octet_length(text) / self.bytes_per_token)
        )

    def visit_image(self, part: Column) -> Column:
        """Return an image placeholder with one token per patch."""
        patches_x, patches_y = (
            F.greatest(F.ceil(part[dim] / self.patch_pixels), F.lit(0))
            for dim in ("width", "height")
        )
        return self.placeholder("image", patches_x * patches_y)

    def visit_audio(self, part: Column) -> Column:
        """Return an audio placeholder with a fixed number of tokens per second."""
        return self.placeholder(
            "audio", F.ceil(part["seconds"] * self.tokens_per_second)
        )

    def visit_document(self, part: Column) -> Column:
        """Return a document placeholder with a fixed number of tokens per page."""
        return self.placeholder(
            "document", part["pages"].cast("bigint") * self.tokens_per_page
        )

    def visit_unknown(self, part: Column) -> Column:
        """Return a generic placeholder so that a part of unknown type keeps its position and URI."""
        return self.placeholder("attachment", F.lit(1))

    @staticmethod
    def placeholder(kind: str, n_tokens: Column) -> Column:
        """Build the struct that a ``visit_`` method returns for an attachment."""
        return _make_part_struct(
            kind, F.lit(""), F.greatest(n_tokens.try_cast("int"), F.lit(1))
        )


def _make_part_struct(kind: str, text: Column, n_tokens: Column) -> Column:
    return F.struct(
        F.lit(kind).alias("kind"),
        text.alias("text"),
        n_tokens.cast("bigint").alias("n_tokens"),
    )


def as_text_parts(turns: DataFrame) -> DataFrame:
    """Convert turns with a plain ``text`` column to ``(conv_id, turn, role, parts)``."""
    field_values = {"type": F.lit("text"), "text": F.col("text")}
    part = F.struct(
        *[
            field_values.get(name, F.lit(None)).alias(name)
            for name in StructType.fromDDL(PART_TYPE).names
        ]
    )
    return turns.select(
        "conv_id", "turn", "role", F.array(part.cast(PART_TYPE)).alias("parts")
    )


def format_conversations(
    turns: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    trained_role: str = "assistant",
    segment_turns: int = 256,
) -> DataFrame:
    """Flatten ``(conv_id, turn, role, parts)`` into one row per conversation segment.

    A segment spans ``segment_turns`` turn numbers, which spreads very long conversations across tasks
    and rows. Concatenating the segments in order gives the full text. Returns ``conv_id``, ``segment``,
    ``text``, ``loss_spans`` (the text parts of ``trained_role``), ``attachments`` (in placeholder
    order) and ``n_tokens`` (summed over all parts, with attachments expanded). Offsets are zero-based
    and measured in code points.

    Null turn numbers sort last, ties are broken by role and then by parts, and duplicate rows produce
    duplicate turns. A null role, text or parts array is treated as empty. Rows with a null ``conv_id``
    form a single conversation. Empty input produces empty output, and extra columns are ignored.
    """
    segment_keys = ["conv_id", "segment"]
    numbered_turns = turns.select(
        "conv_id",
        F.expr(f"turn div {int(segment_turns)}").alias("segment"),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        "parts",
    ).withColumn(
        "place",
        F.row_number().over(
            Window.partitionBy(segment_keys).orderBy(
                F.asc_nulls_last("turn"), "role", "parts"
            )
        ),
    )
    parts = numbered_turns.select(
        *segment_keys,
        "turn",
        "role",
        "place",
        F.size("parts").alias("n_parts"),
        F.posexplode_outer("parts"),
    ).select("*", F.col("col.uri"), F.inline(F.array(visitor.visit(F.col("col")))))

    running_window = (
        Window.partitionBy(segment_keys)
        .orderBy("place", "pos")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    is_text = F.col("kind") == "text"
    turn_header = F.concat(
        F.lit(_TURN_START), escape(F.col("role")), F.lit(_CONTENT_START)
    )
    rendered_parts = parts.withColumn(
        "number", F.count_if(~is_text).over(running_window)
    ).withColumns(
        {
            "before": F.when(F.col("pos") > 0, "\n").otherwise(turn_header),
            "body": F.when(is_text, escape(F.col("text"))).otherwise(
                F.format_string("<%s:%d>", "kind", "number")
            ),
            "after": F.when(F.col("pos") < F.col("n_parts") - 1, "").otherwise(
                _TURN_END
            ),
        }
    )
    tail_length = F.length("body") + F.length("after")
    parts_with_offsets = rendered_parts.withColumn(
        "start",
        F.sum(F.length("before") + tail_length).over(running_window) - tail_length,
    )

    def collect_sorted(condition: Column, *fields: Column | str) -> Column:
        return F.sort_array(F.collect_list(F.when(condition, F.struct(*fields))))

    texts = collect_sorted(
        F.lit(True), "place", "pos", F.concat("before", "body", "after").alias("text")
    )["text"]
    in_loss_mask = is_text & (F.col("role") == trained_role)
    return parts_with_offsets.groupBy(segment_keys).agg(
        F.array_join(texts, "").alias("text"),
        collect_sorted(in_loss_mask, "start", F.length("body").alias("length")).alias(
            "loss_spans"
        ),
        collect_sorted(
            ~is_text, "number", "kind", "uri", "turn", "start", "n_tokens"
        ).alias("attachments"),
        F.sum("n_tokens").alias("n_tokens"),
    )


def read_turns(text: Column) -> Column:
    """Parse formatted text into unescaped ``(role, content)`` turns. Placeholders stay in the content."""

    def parse_turn(turn: Column) -> Column:
        role = F.substr(
            F.substring_index(turn, _CONTENT_START, 1), F.lit(len(_TURN_START) + 1)
        )
        content = F.substring_index(turn, _CONTENT_START, -1)
        return F.struct(
            unescape(role).alias("role"), unescape(content).alias("content")
        )

    return F.transform(F.array_remove(F.split(text, _TURN_END), ""), parse_turn)


def extract_loss_masked_text(text: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of all loss spans, concatenated without a separator."""
    texts = F.transform(
        loss_spans,
        lambda span: unescape(F.substr(text, span["start"] + 1, span["length"])),
    )
    return F.array_join(texts, "")


def conversation_digests(segments: DataFrame) -> DataFrame:
    """Compute per-conversation counts and SHA-256 digests from formatted segments, for auditing.

    A digest needs its entire input in one row, so unlike formatting, this step holds each full conversation in memory.
    """
    sorted_segments = F.sort_array(
        F.collect_list(
            F.struct(F.col("segment").isNull(), "segment", "text", "loss_spans")
        )
    )
    conversations = segments.groupBy("conv_id").agg(
        sorted_segments.alias("segments"),
        F.sum(F.length("text")).alias("formatted_chars"),
        F.sum(F.size("attachments")).alias("n_attachments"),
        F.sum("n_tokens").alias("n_tokens"),
    )
    loss_texts = F.transform(
        "segments",
        lambda segment: extract_loss_masked_text(segment.text, segment.loss_spans),
    )
    parsed_conversations = conversations.withColumns(
        {
            "turns": F.flatten(F.transform("segments.text", read_turns)),
            "trained": F.array_join(loss_texts, ""),
        }
    )
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.content, F.lit(""))
    )
    return parsed_conversations.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("bigint").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_attachments",
        "n_tokens",
    )
