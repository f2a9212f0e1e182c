"""Formats conversations as training texts with a loss mask.

Turns of an assistant stand between ``<s>`` and ``</s>``, those of any other role
between ``[INST]role[TEXT]`` and ``[/INST]``. Neighbouring turns of one role share
a block, with ``[NEXT]`` between them. Only the texts of the assistant are learned.

Where a text itself holds one of these marks, a backslash goes in after its
bracket; a mark that has backslashes there already gets one more. Taking one away
gives back the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSISTANT = "assistant"
_MARK = r"(/?s>|/?INST\]|TEXT\]|NEXT\])"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _MARK, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _MARK, r"$1$2$3")


def format_chats(conversations: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``segments``.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns are in
    order of ``turn``, then role and text; NULL comes first. A NULL role or text is
    empty. ``formatted`` is the text of all ``segments`` in order, and ``learned``
    tells the segments that count for the loss. Rows with a NULL ``conv_id`` are one
    conversation.
    """
    turns = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text")))).alias("turns"))

    def segments(turn: Column, i: Column) -> Column:
        role = turn["role"]
        answer = role == ASSISTANT
        first = (i == 0) | (F.get("turns", i - 1)["role"] != role)
        last = (i == F.size("turns") - 1) | (F.get("turns", i + 1)["role"] != role)
        opening = F.when(answer, "<s>").otherwise(
            F.concat(F.lit("[INST]"), escape(role), F.lit("[TEXT]")))
        closing = F.when(answer, "</s>").otherwise("[/INST]")
        part = lambda text, learned: F.struct(text.alias("text"), learned.alias("learned"))
        return F.array(part(F.when(first, opening).otherwise("[NEXT]"), F.lit(False)),
                       part(escape(turn["text"]), answer),
                       part(F.when(last, closing).otherwise(""), F.lit(False)))

    return (turns.select("conv_id", F.flatten(F.transform("turns", segments)).alias("segments"))
            .select("conv_id", F.array_join(F.transform("segments", lambda s: s["text"]), "")
                    .alias("formatted"), "segments"))


def read_chat(formatted: str = "formatted") -> Column:
    """The turns, with role and text, that a formatted conversation was made of."""
    def turns(block: Column) -> Column:
        answer = F.startswith(block, F.lit("<s>"))
        role = F.when(answer, ASSISTANT).otherwise(
            unescape(F.regexp_extract(block, r"(?s)^\[INST\](.*?)\[TEXT\]", 1)))
        body = F.when(answer, F.substring(block, F.lit(4), F.length(block))).otherwise(
            F.regexp_replace(block, r"(?s)^\[INST\].*?\[TEXT\]", ""))
        return F.transform(F.split(body, r"\[NEXT\]"), lambda text: F.struct(
            role.alias("role"), unescape(text).alias("text")))

    blocks = F.split(formatted, r"</s>|\[/INST\]")
    return F.flatten(F.transform(F.slice(blocks, F.lit(1), F.size(blocks) - 1), turns))


def chat_report(conversations: DataFrame) -> DataFrame:
    """Sizes and digests of every formatted conversation, read back from the output.

    ``turns_sha256`` covers role and text of each turn, each followed by a newline;
    ``loss_chars`` and ``loss_sha256`` cover the texts that count for the loss.
    """
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["learned"]),
                                       lambda s: unescape(s["text"])), "")
    listed = F.array_join(F.transform("turns", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (format_chats(conversations)
            .select("conv_id", "formatted", read_chat().alias("turns"), learned.alias("learned"))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(listed, 256).alias("turns_sha256"),
                    F.length("learned").cast("long").alias("loss_chars"),
                    F.sha2("learned", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))
