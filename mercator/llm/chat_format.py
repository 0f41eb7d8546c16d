"""Chat transcripts for training, rebuilt from an event log.

A conversation is logged as events in order of ``seq``. Each event names a turn:

* ``delta`` adds text to the turn, as streamed answers do;
* ``edit`` replaces the turn's text so far;
* ``regenerate`` starts the turn anew and discards all turns after it.

What remains is rendered with turn markers. The characters ``&`` and ``<``
inside texts and roles are escaped, so no text can imitate a marker.
Everything runs as DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
#: Role whose texts the model is trained on.
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("&lt;"), F.lit("<")), F.lit("&amp;"), F.lit("&"))


def fold_events(events: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text): the final message of every turn.

    ``events`` has ``conv_id``, ``seq``, ``turn``, ``role``, ``kind`` and
    ``text``; other columns are ignored. Null texts add nothing and a null role
    counts as empty. Of events with the same ``seq`` the lower turn comes
    first; exact repeats count as often as they occur. The role is that of the
    turn's first remaining event. Null ids form one conversation.
    """
    columns = ["conv_id", "seq", "turn", "role", "kind", "text"]
    later = Window.partitionBy("conv_id").orderBy(F.desc("seq"), F.desc("turn")).rowsBetween(Window.unboundedPreceding, -1)
    later_here = (
        Window.partitionBy("conv_id", "turn").orderBy(F.desc("seq")).rowsBetween(Window.unboundedPreceding, -1)
    )
    restarted = F.min(F.when(F.col("kind") == "regenerate", F.col("turn"))).over(later)
    replaced = F.max(F.col("kind") == "edit").over(later_here)
    live = events.select(*columns).withColumn("restarted", restarted).withColumn("replaced", replaced)
    live = live.where("(restarted is null or turn < restarted) and not coalesce(replaced, false)")
    parts = F.array_sort(F.collect_list(F.struct("seq", F.coalesce("text", F.lit("")).alias("text"), "role")))
    turns = live.groupBy("conv_id", "turn").agg(parts.alias("parts"))
    return turns.select(
        "conv_id",
        "turn",
        F.coalesce(F.get("parts.role", F.lit(0)), F.lit("")).alias("role"),
        F.array_join("parts.text", "").alias("text"),
    )


def render(turns: DataFrame) -> DataFrame:
    """(conv_id, formatted, segments) for each conversation of :func:`fold_events`.

    ``segments`` cuts ``formatted`` into pieces, each with ``loss``: true for
    the text of a learned role, false for everything else.
    """
    head = F.concat(F.lit(TURN_START), F.replace(escape(F.col("role")), F.lit("\n"), F.lit("&#10;")), F.lit("\n"))
    pieces = F.array(
        F.struct(head.alias("text"), F.lit(False).alias("loss")),
        F.struct(escape(F.col("text")).alias("text"), (F.col("role") == LEARNED_ROLE).alias("loss")),
        F.struct(F.lit(TURN_END).alias("text"), F.lit(False).alias("loss")),
    )
    rendered = turns.select("conv_id", F.struct("turn", pieces.alias("pieces")).alias("turn"))
    in_order = F.array_sort(F.collect_list("turn"))
    segments = rendered.groupBy("conv_id").agg(in_order.alias("turns")).select(
        "conv_id", F.flatten("turns.pieces").alias("segments")
    )
    return segments.select("conv_id", F.array_join("segments.text", "").alias("formatted"), "segments")


def format_conversations(events: DataFrame) -> DataFrame:
    """Fold an event log and render every conversation; an empty log gives no rows."""
    return render(fold_events(events))


def parse(formatted: Column) -> Column:
    """The turns of a rendered conversation as an array of (role, text)."""
    blocks = F.split(formatted, TURN_END.replace("|", r"\|"), -1)
    blocks = F.slice(blocks, F.lit(1), F.size(blocks) - 1)

    def turn(block: Column) -> Column:
        head = F.substring_index(block, "\n", 1)
        role = F.replace(F.substr(head, F.lit(len(TURN_START) + 1)), F.lit("&#10;"), F.lit("\n"))
        return F.struct(unescape(role).alias("role"), unescape(F.substr(block, F.length(head) + 2)).alias("text"))

    return F.transform(blocks, turn)


def learned_text(segments: Column) -> Column:
    """All text that counts for the loss, unescaped."""
    return unescape(F.array_join(F.transform(F.filter(segments, lambda s: s.loss), lambda s: s.text), ""))
