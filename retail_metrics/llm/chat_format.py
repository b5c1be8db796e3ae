r"""Formatting conversations as training text, with Spark expressions only.

A conversation becomes blocks such as::

    <turn>user
    Hello<more>Are you there?</turn>
    <turn>assistant
    Yes.</turn>

Adjacent turns of one role share a block, separated by ``<more>``. Inside roles
and texts ``\`` is written ``\s`` and ``<`` is written ``\l`` (in roles also a
line break as ``\n``), so a text can't forge a marker and every turn can be
read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, MORE, CLOSE = "<turn>", "<more>", "</turn>\n"


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\s")), F.lit("<"), F.lit("\\l"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\l"), F.lit("<")), F.lit("\\s"), F.lit("\\"))


def format_conversations(
    turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text", learned_role: str = "assistant"
) -> DataFrame:
    """One row per conversation: ``formatted`` and its loss mask ``pieces``.

    ``pieces`` cuts ``formatted`` into (text, loss) runs; loss is true for the
    texts of ``learned_role``. Turns are sorted by number, ties by role and text,
    and repeated rows stay. Null roles and texts count as empty, a null turn
    number sorts first, and rows with a null key form one conversation. A
    conversation's turns meet in one row, as its formatted text must.
    """
    said = F.struct(
        F.col(turn).alias("turn"),
        F.replace(escape(F.coalesce(F.col(role), F.lit(""))), F.lit("\n"), F.lit("\\n")).alias("role"),
        F.coalesce(F.col(role) == learned_role, F.lit(False)).alias("loss"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
    )
    sorted_turns = turns.groupBy(F.col(key).alias(key)).agg(F.array_sort(F.collect_list(said)).alias("turns"))

    # The places where the role changes open a block; each block is the slice of turns up to the next one.
    opens = F.filter(
        F.sequence(F.lit(0), F.size("turns") - 1),
        lambda i: (i == 0) | (F.get("turns", i)["role"] != F.get("turns", F.greatest(i - 1, F.lit(0)))["role"]),
    )

    def block_pieces(start: Column, place: Column) -> Column:
        end = F.coalesce(F.get("opens", place + 1), F.size("turns"))
        block = F.slice("turns", start + 1, end - start)
        head = F.concat(F.lit(OPEN), F.get("turns", start)["role"], F.lit("\n"))
        lines = F.transform(
            block,
            lambda t, i: F.array(
                F.struct(F.when(i == 0, head).otherwise(F.lit(MORE)).alias("text"), F.lit(False).alias("loss")),
                F.struct(escape(t["text"]).alias("text"), t["loss"].alias("loss")),
            ),
        )
        return F.concat(F.flatten(lines), F.array(F.struct(F.lit(CLOSE).alias("text"), F.lit(False).alias("loss"))))

    blocks = sorted_turns.withColumn("opens", opens)
    pieces = blocks.select(key, F.flatten(F.transform("opens", block_pieces)).alias("pieces"))
    return pieces.select(key, F.array_join(F.col("pieces.text"), "").alias("formatted"), "pieces")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of (role, text)."""
    blocks = F.split(formatted, CLOSE, -1)

    def turns_of(block: Column) -> Column:
        head = F.substring_index(block, "\n", 1)
        role = unescape(F.replace(F.substring(head, len(OPEN) + 1, F.length(head)), F.lit("\\n"), F.lit("\n")))
        texts = F.split(F.substring(block, F.length(head) + 2, F.length(block)), MORE, -1)
        return F.transform(texts, lambda t: F.struct(role.alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(F.slice(blocks, 1, F.size(blocks) - 1), turns_of))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations and fingerprint what can be read back from the result."""
    sha = lambda parts: F.sha2(F.encode(F.array_join(parts, ""), "UTF-8"), 256)
    read = format_conversations(turns).select(
        "conv_id",
        read_turns(F.col("formatted")).alias("turns"),
        F.transform(F.filter("pieces", lambda p: p["loss"]), lambda p: unescape(p["text"])).alias("learned"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        sha(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))).alias("turns_sha256"),
        F.length(F.array_join("learned", "")).cast("long").alias("loss_chars"),
        sha(F.col("learned")).alias("loss_sha256"),
        "formatted_chars",
    )
