"""Chat formatting that provably reads back as the conversation it came from.

A conversation is a row of turns, each ``<|im_start|>role``, a line break, the text,
``<|im_end|>`` and a line break. Each turn is rendered as it is, parsed again, and compared
with its source. Where the two differ, because the text holds a control string or something
that looks like an escaped one, the turn is rendered with that content escaped. The whole
conversation is then parsed and compared once more, and a difference fails the job.

In a text, a control string is escaped by one more backslash after its ``<|``. In a role,
percent codes stand for line breaks, ``<`` and ``%``. Every step is a built-in expression.

A null text or role is empty. Turns of one number keep a fixed order (role, then text), and
repeated rows are turns of their own. A conversation becomes one value, so it must fit one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
LEARNED_ROLE = "assistant"
_TURNS = "array<struct<role:string,text:string>>"


def escape_text(text: Column) -> Column:
    return F.regexp_replace(text, r"<\|(\\*)im_(start|end)\|>", r"<|$1\\im_$2|>")


def unescape_text(text: Column) -> Column:
    return F.regexp_replace(text, r"<\|(\\*)\\im_(start|end)\|>", r"<|$1im_$2|>")


def _escape_role(role: Column) -> Column:
    return F.replace(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")), F.lit("<"), F.lit("%3C"))


def _unescape_role(role: Column) -> Column:
    return F.replace(F.replace(F.replace(role, F.lit("%0A"), F.lit("\n")), F.lit("%3C"), F.lit("<")), F.lit("%25"), F.lit("%"))


def _render(role: Column, text: Column) -> Column:
    return F.concat(F.lit(START), role, F.lit("\n"), text, F.lit(f"{END}\n"))


def parsed_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, unescaped; null if the grammar doesn't fit it."""
    pieces = F.split(formatted, r"<\|im_end\|>\n", -1)

    def turn(piece: Column) -> Column:
        role = F.substring_index(F.substr(piece, F.lit(len(START) + 1)), "\n", 1)
        text = F.substr(piece, F.char_length(role) + F.lit(len(START) + 2))
        fits = (
            F.startswith(piece, F.lit(START))
            & F.contains(piece, F.lit("\n"))
            & ~F.contains(F.substr(piece, F.lit(2)), F.lit(START))
            & ~F.contains(piece, F.lit(END))
        )
        return F.when(fits, F.struct(_unescape_role(role).alias("role"), unescape_text(text).alias("text")))

    turns = F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), turn)
    return F.when((F.element_at(pieces, -1) == "") & ~F.exists(turns, lambda t: t.isNull()), turns)


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text): conv_id, formatted, and
    loss_spans, the (start, length) in UTF-8 bytes of each text that a model should learn to write."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    plain = _render(F.col("role"), F.col("text"))
    same = parsed_turns(plain).eqNullSafe(F.array(F.struct("role", "text")).cast(_TURNS))
    rows = rows.withColumn("same", same)
    shown_role = F.when(F.col("same"), F.col("role")).otherwise(_escape_role(F.col("role")))
    shown_text = F.when(F.col("same"), F.col("text")).otherwise(escape_text(F.col("text")))
    rows = rows.withColumn("shown_role", shown_role).withColumn("shown_text", shown_text)

    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    head = F.octet_length(F.concat(F.lit(START), "shown_role", F.lit("\n")))
    size = head + F.octet_length("shown_text") + F.lit(len(END) + 1)
    rows = rows.select(
        "conv_id",
        F.row_number().over(order).alias("k"),
        "role",
        "text",
        _render(F.col("shown_role"), F.col("shown_text")).alias("piece"),
        (F.sum(size).over(order.rowsBetween(Window.unboundedPreceding, 0)) - size + head).alias("start"),
        F.octet_length("shown_text").alias("length"),
    )
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("k", "role", "text", "piece", "start", "length"))).alias("t"))
    learned = F.filter("t", lambda t: t["role"] == LEARNED_ROLE)
    whole = whole.select(
        "conv_id",
        F.array_join(F.col("t.piece"), "").alias("formatted"),
        F.transform(learned, lambda t: F.struct(t["start"].alias("start"), t["length"].alias("length"))).alias("loss_spans"),
        F.transform("t", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("source"),
    )
    checked = F.when(parsed_turns(F.col("formatted")).eqNullSafe(F.col("source").cast(_TURNS)), F.col("formatted")).otherwise(
        F.raise_error(F.lit("a formatted conversation doesn't read back as its source")).cast("string")
    )
    return whole.select("conv_id", checked.alias("formatted"), "loss_spans")


def read_conversations(formatted: DataFrame) -> DataFrame:
    """What formatted rows say: ``turns`` (role, text) and ``loss_texts``, the texts under the loss mask."""
    # The one-element array lets the inner step share the bytes instead of copying them for each span.
    texts = F.transform(
        F.array(F.col("formatted").cast("binary")),
        lambda b: F.transform("loss_spans", lambda s: unescape_text(F.substr(b, s["start"].cast("int") + 1, s["length"]).cast("string"))),
    )
    return formatted.select("*", parsed_turns(F.col("formatted")).alias("turns"), F.get(texts, 0).alias("loss_texts"))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Counts and SHA-256 digests of what formatted conversations read back as, for comparing corpora."""
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = F.array_join("loss_texts", "")
    return read_conversations(formatted).select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("turns_sha256"),
        F.char_length(learned).cast("bigint").alias("loss_chars"),
        F.sha2(learned.cast("binary"), 256).alias("loss_sha256"),
        F.char_length("formatted").cast("bigint").alias("formatted_chars"),
    )
