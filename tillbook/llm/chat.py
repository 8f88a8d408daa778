"""Format conversations of typed content parts as training text, and parse that text back.

A turn is `<|im_start|>role\\ncontent<|im_end|>\\n`. Every special token begins with `<|`, which
cannot appear in escaped text or roles. Implemented entirely with DataFrame operations.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.columns import let, evaluate_once, null_to_empty, total, word_count

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
# Placeholder for a newline inside a role, where a literal one would end the turn's header.
ROLE_BREAK = "<|newline|>"
# Per-turn overhead: the two turn markers, the role and two newlines.
TOKENS_PER_TURN = 5
PAGE_CHARS = 256
PART_TYPES = ("text", "image", "audio", "document")
PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "long",
    "height": "long",
    "seconds": "double",
    "pages": "long",
}


def escape(text: Column) -> Column:
    """Backslash-escape every backslash, and every pipe that could complete a `<|`."""
    return F.regexp_replace(text, r"\\|(?<![^<])\|", r"\\$0")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\([\\|])", "$1")


def content_part(part_type: str, **fields: Column) -> Column:
    """Build a content part struct. Any `PART_FIELDS` not provided are null."""
    values = {"type": F.lit(part_type), **fields}
    return F.struct(
        *(
            values.get(name, F.lit(None)).cast(dtype).alias(name)
            for name, dtype in PART_FIELDS.items()
        )
    )


def with_text_parts(turns_df: DataFrame) -> DataFrame:
    """Add a `parts` column that wraps each turn's `text` in a single text part."""
    return turns_df.withColumn(
        "parts", F.array(content_part("text", text=F.col("text")))
    )


@dataclass(frozen=True)
class PartVisitor:
    """Defines the rendered text and the expanded token count of each content part type.

    Subclass it to support another model. Text tokens are counted as words, and an attachment of
    unknown size counts as one tile, second or page.
    """

    tile_pixels: int = 512
    tokens_per_tile: int = 256
    tokens_per_second: int = 25
    tokens_per_page: int = 1024

    def visit_text(self, part: Column) -> tuple[Column, Column]:
        return escape(null_to_empty(part["text"])), word_count(part["text"])

    def visit_image(self, part: Column) -> tuple[Column, Column]:
        tiles_x, tiles_y = (
            _ceil_at_least_one(part[dim] / self.tile_pixels)
            for dim in ("width", "height")
        )
        return F.lit("<|image|>"), tiles_x * tiles_y * self.tokens_per_tile

    def visit_audio(self, part: Column) -> tuple[Column, Column]:
        return (
            F.lit("<|audio|>"),
            _ceil_at_least_one(part["seconds"]) * self.tokens_per_second,
        )

    def visit_document(self, part: Column) -> tuple[Column, Column]:
        return (
            F.lit("<|document|>"),
            _ceil_at_least_one(part["pages"]) * self.tokens_per_page,
        )

    def visit(self, part: Column) -> Column:
        """Render one part. A null type means text; an unknown type gets a one-token placeholder."""
        part_type = F.coalesce(part["type"], F.lit("text"))

        def build_struct(rendered_text: Column, n_tokens: Column) -> Column:
            return F.struct(
                part_type.alias("type"),
                part["uri"].alias("uri"),
                rendered_text.alias("written"),
                n_tokens.cast("long").alias("n_tokens"),
            )

        rendered_part = build_struct(F.lit("<|attachment|>"), F.lit(1))
        for name in reversed(PART_TYPES):
            branch = build_struct(*getattr(self, f"visit_{name}")(part))
            rendered_part = F.when(part_type == name, branch).otherwise(rendered_part)
        return rendered_part


def _ceil_at_least_one(value: Column) -> Column:
    return F.greatest(F.ceil(value), F.lit(1))


def _with_offsets(rendered_parts: Column, start_offset: Column) -> Column:
    """Replace each part's rendered text with its offsets, counting from `start_offset`."""
    cumulative_offsets = F.aggregate(
        rendered_parts,
        F.array(start_offset),
        lambda acc, part: F.array_append(
            acc, F.element_at(acc, -1) + F.length(part["written"])
        ),
    )
    return let(
        cumulative_offsets,
        lambda offsets: F.transform(
            rendered_parts,
            lambda part, i: part.dropFields("written")
            .withField("start", offsets[i])
            .withField("end", offsets[i + 1]),
        ),
    )


def format_conversations(
    turns_df: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    trained_role: str = "assistant",
    turns_per_segment: int | None = None,
) -> DataFrame:
    """Aggregate `(conv_id, turn, role, parts)` rows into one row per conversation, in one shuffle.

    Each row has the `formatted` text, `n_tokens` with attachments expanded, the `attachments` in
    placeholder order, and `loss_spans` over the text parts of `trained_role`. Offsets are in code
    points and end-exclusive. For conversations too long for one row, `turns_per_segment` produces
    one row per `segment` of that many turn numbers.

    Null roles, texts and parts are treated as empty, and null ids form one conversation. Null turn
    numbers sort last, ties are broken by role and content, and duplicate rows are preserved. Other
    columns are ignored. Text is never truncated, and empty input returns no rows.
    """
    role = null_to_empty("role")
    header = F.concat(
        F.lit(TURN_START),
        F.replace(escape(role), F.lit("\n"), F.lit(ROLE_BREAK)),
        F.lit("\n"),
    )
    segment = (
        F.floor(F.col("turn") / turns_per_segment) if turns_per_segment else F.lit(0)
    )
    rendered_parts = F.transform(
        F.coalesce("parts", F.array()), lambda part: visitor.visit(part)
    )
    rendered_df = turns_df.select(
        "conv_id",
        segment.cast("long").alias("segment"),
        "turn",
        role.alias("role"),
        evaluate_once(rendered_parts).alias("pieces"),
    )

    turn_text = F.concat(
        header, F.array_join(F.col("pieces.written"), ""), F.lit(TURN_END)
    )
    cumulative_window = (
        Window.partitionBy("conv_id", "segment")
        .orderBy(F.asc_nulls_last("turn"), "role", "pieces")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    with_offsets_df = (
        rendered_df.withColumn("written", turn_text)
        .withColumn(
            "start",
            F.sum(F.length("written")).over(cumulative_window) - F.length("written"),
        )
        .withColumn(
            "pieces", _with_offsets(F.col("pieces"), F.col("start") + F.length(header))
        )
    )

    trained_parts = F.filter(
        "pieces", lambda part: (part["type"] == "text") & (role == trained_role)
    )
    turn_struct = F.struct(
        "start",
        "written",
        (total(F.col("pieces.n_tokens")) + TOKENS_PER_TURN).alias("n_tokens"),
        F.filter("pieces", lambda part: part["type"] != "text").alias("attachments"),
        F.transform(trained_parts, lambda part: part.dropFields("type", "uri")).alias(
            "loss_spans"
        ),
    )
    return (
        with_offsets_df.groupBy("conv_id", "segment")
        .agg(F.sort_array(F.collect_list(turn_struct)).alias("turns"))
        .select(
            "conv_id",
            "segment",
            F.array_join("turns.written", "").alias("formatted"),
            total(F.col("turns.n_tokens")).alias("n_tokens"),
            F.flatten("turns.attachments").alias("attachments"),
            F.flatten("turns.loss_spans").alias("loss_spans"),
        )
    )


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text into unescaped `(role, text)` turns, keeping attachment placeholders."""

    def parse_turn(turn: Column) -> Column:
        header_and_text = F.split(turn, "\n", 2)
        role = F.replace(header_and_text[0], F.lit(ROLE_BREAK), F.lit("\n"))
        return F.struct(
            unescape(role).alias("role"), unescape(header_and_text[1]).alias("text")
        )

    pattern = rf"(?s)\Q{TURN_START}\E(.*?)\Q{TURN_END}\E"
    return F.transform(F.regexp_extract_all(formatted, F.lit(pattern), 1), parse_turn)


def extract_trained_text(formatted: Column, loss_spans: Column) -> Column:
    """Concatenate the unescaped text of all loss spans, with no separator.

    Seeking to a code point requires a scan from the start of the string, so the text is split into
    short pages and each span is sliced from those.
    """

    def extract_span(span: Column, pages: Column) -> Column:
        first_page, last_page = (
            F.floor(span[bound] / PAGE_CHARS).cast("int") for bound in ("start", "end")
        )
        page_text = F.array_join(
            F.transform(F.sequence(first_page, last_page), lambda i: F.get(pages, i)),
            "",
        )
        return unescape(
            page_text.substr(
                span["start"] % PAGE_CHARS + 1, span["end"] - span["start"]
            )
        )

    return let(
        F.regexp_extract_all(formatted, F.lit(f"(?s).{{1,{PAGE_CHARS}}}"), 0),
        lambda pages: F.array_join(
            F.transform(loss_spans, lambda span: extract_span(span, pages)), ""
        ),
    )


def audit_formatting(conversations_df: DataFrame) -> DataFrame:
    """Compute counts and checksums of turns and trained text in `format_conversations` output."""
    formatted = F.col("formatted")
    serialized_turns = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return conversations_df.withColumns(
        {
            "turns": parse_turns(formatted),
            "trained": extract_trained_text(formatted, F.col("loss_spans")),
        }
    ).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(serialized_turns, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length(formatted).cast("long").alias("formatted_chars"),
        "n_tokens",
        F.size("attachments").cast("long").alias("n_attachments"),
    )
