"""Chat formatting with one training example per assistant turn.

Every assistant turn becomes an example of its own: all turns before it are
context, and only its own text is trained on. Turns are marked with
``<|im_start|>role`` and ``<|im_end|>``. The same strings inside a text are
escaped by one backslash after each ``<`` that could open a marker, which can
be undone exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"


def escape(text: Column) -> Column:
    """``text`` without any ``<|``: the backslashes between ``<`` and ``|`` grow by one."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Undoes :func:`escape`."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _escape_role(role: Column) -> Column:
    return escape(F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")))


def _unescape_role(role: Column) -> Column:
    # Doubled backslashes are set aside as a newline, which an escaped role never holds.
    kept = F.replace(unescape(role), F.lit("\\\\"), F.lit("\n"))
    halves = F.transform(F.split(kept, "\n", -1), lambda part: F.replace(part, F.lit("\\n"), F.lit("\n")))
    return F.array_join(halves, "\\")


def prefix_examples(
    turns: DataFrame,
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """One example per assistant turn, with every earlier turn as its context.

    Returns ``conv_col``, ``example`` (from 0), ``n_turns`` (turns in the
    text), ``text``, and the trainable part as ``loss_start`` and
    ``loss_chars`` in characters. Turns after the last assistant turn, and
    conversations without one, end in an example that trains nothing, so the
    output holds every turn.

    Turns are ordered by number, NULL first, and ties by role and text, so
    repeated rows are repeated turns. NULL roles and texts count as empty, and
    rows with a NULL conversation id form one conversation. Other columns are
    left out. An empty table gives no rows.

    Contexts repeat earlier turns, so a conversation's examples grow with the
    square of its length. They are made row by row and never gathered.
    """
    role = F.coalesce(F.col(role_col), F.lit(""))
    text = F.coalesce(F.col(text_col), F.lit(""))
    turn = F.struct(F.col(turn_col).alias("turn"), role.alias("role"), text.alias("text"))
    heads = F.transform("turns", lambda t: F.concat(F.lit(START), _escape_role(t["role"]), F.lit("\n")))
    bodies = F.transform("turns", lambda t: escape(t["text"]))
    last = F.size("turns") - 1
    ends = F.filter(
        F.sequence(F.lit(0), last), lambda i: (F.get("turns", i)["role"] == "assistant") | (i == last)
    )
    marked = turns.groupBy(F.col(conv_col)).agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    marked = marked.select(
        conv_col,
        F.transform("turns", lambda t: t["role"] == "assistant").alias("trained"),
        heads.alias("heads"),
        bodies.alias("bodies"),
        ends.alias("ends"),
    )
    example = marked.select(
        conv_col, "trained", "heads", "bodies", F.posexplode("ends").alias("example", "end")
    ).select(
        conv_col,
        "example",
        (F.col("end") + 1).alias("n_turns"),
        F.get("trained", F.col("end")).alias("trained"),
        F.concat(
            F.array_join(
                F.zip_with(
                    F.slice("heads", F.lit(1), F.col("end")),
                    F.slice("bodies", F.lit(1), F.col("end")),
                    lambda head, body: F.concat(head, body, F.lit(END)),
                ),
                "",
            ),
            F.get("heads", F.col("end")),
        ).alias("context"),
        F.get("bodies", F.col("end")).alias("body"),
    )
    return example.select(
        conv_col,
        "example",
        "n_turns",
        F.concat("context", "body", F.lit(END)).alias("text"),
        F.char_length("context").alias("loss_start"),
        F.when(F.col("trained"), F.char_length("body")).otherwise(0).alias("loss_chars"),
    )


def read_turns(text: Column) -> Column:
    """The turns of a formatted text as an array of ``role`` and ``text``, unescaped."""
    parts = F.split(text, r"<\|im_end\|>\n", -1)
    parts = F.slice(parts, F.lit(1), F.size(parts) - 1)

    def turn(part: Column) -> Column:
        head = F.substring_index(part, "\n", 1)
        return F.struct(
            _unescape_role(F.substr(head, F.lit(len(START) + 1))).alias("role"),
            unescape(F.substr(part, F.char_length(head) + 2)).alias("text"),
        )

    return F.transform(parts, turn)


def trained_text(text: Column, start: Column, chars: Column) -> Column:
    """The text under an example's loss mask, unescaped."""
    return unescape(F.substr(text, start + 1, chars))


def conversation_digests(examples: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """Per conversation, digests of its turns and trained text as read back from ``examples``.

    Returns ``conv_col``, ``n_turns``, ``turns_sha256`` (role, newline, text,
    newline per turn), ``loss_chars``, ``loss_sha256`` (trained texts in order)
    and ``formatted_chars`` (characters of all its examples).
    """
    whole = F.transform(
        read_turns(F.col("text")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))
    )
    reply = F.struct("example", trained_text(F.col("text"), F.col("loss_start"), F.col("loss_chars")).alias("text"))
    grouped = examples.groupBy(conv_col).agg(
        F.max_by("text", "example").alias("text"),
        F.array_join(F.transform(F.array_sort(F.collect_list(reply)), lambda r: r["text"]), "").alias("loss"),
        F.sum(F.char_length("text").cast("long")).alias("formatted_chars"),
    )
    return grouped.select(
        conv_col,
        F.size(read_turns(F.col("text"))).cast("long").alias("n_turns"),
        F.sha2(F.array_join(whole, "").cast("binary"), 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars",
    )
