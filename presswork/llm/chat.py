"""Format conversations from reply trees, with a mask for the training loss.

Messages form trees: each may name the message that it answers. For every
conversation the best path from a first message to a last one is chosen by
score and written out as one text. Paths are followed by joining the table of
messages to itself: each round doubles the distance that a link spans, so a
thread of a thousand turns takes ten rounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from presswork.session import work_dir

TURN, SAYS, END = "<turn>", "<turn:says>", "</turn>"

#: Anything in a text that could be taken for a mark gets one more ``~`` behind its ``<``.
MARK_LIKE, MARKED = r"<(~*)(/?turn)", "<~$1$2"
ESCAPED, UNMARKED = r"<~(~*)(/?turn)", "<$1$2"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, MARK_LIKE, MARKED)


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, UNMARKED)


def _settled(df: DataFrame) -> DataFrame:
    """Cut the plan after a round; the rows go to the shared checkpoint folder."""
    return df.checkpoint()


def choose_paths(messages: DataFrame) -> DataFrame:
    """Keep the messages on each tree's best path and number them from 0 in ``place``.

    ``messages`` has ``conv_id``, ``node``, ``parent`` (NULL for a first
    message), ``score`` and any payload. ``node`` is unique. A path's score is
    the mean score of its messages (NULL counts as 0); among equal ones the
    longer path wins, then the larger last node. A message whose parent does
    not exist starts a path. Messages that answer each other in a circle, or
    themselves, and all that answer those, have no beginning: each counts as a path
    of its own. An empty table has no paths.
    """
    work_dir(messages.sparkSession)
    nodes = messages.select("node", F.col("parent"))
    known = nodes.select(F.col("node").alias("parent"))
    linked = messages.select("node", "parent", F.coalesce("score", F.lit(0.0)).cast("double").alias("sum")).join(
        known.withColumn("there", F.lit(True)), "parent", "left"
    )
    state = _settled(
        linked.select(
            "node",
            F.when(F.col("there"), F.col("parent")).alias("up"),
            "sum",
            F.lit(1).cast("long").alias("length"),
        )
    )
    jumps, rounds = [state.select("node", "up")], state.count().bit_length()
    while not (unfinished := state.filter("up IS NOT NULL")).isEmpty():
        if len(jumps) > rounds:  # no path is longer than the table
            alone = messages.join(unfinished.select("node", F.lit(True).alias("_circular")), "node", "left")
            return choose_paths(alone.withColumn("parent", F.when(F.col("_circular").isNull(), F.col("parent"))).drop("_circular"))
        above = state.select(
            F.col("node").alias("up"), F.col("up").alias("next"), F.col("sum").alias("more"), F.col("length").alias("further")
        )
        farther = unfinished.join(above, "up").select(
            "node", F.col("next").alias("up"), (F.col("sum") + F.col("more")).alias("sum"), (F.col("length") + F.col("further")).alias("length")
        )
        state = _settled(state.filter("up IS NULL").union(farther))
        jumps.append(state.select("node", "up"))
    answered = linked.filter("there").select(F.col("parent").alias("node")).distinct()
    rank = F.struct(F.col("sum") / F.col("length"), F.col("length"), F.col("node"))
    chosen = (
        state.join(answered, "node", "left_anti")
        .join(messages.select("node", "conv_id"), "node")
        .groupBy("conv_id")
        .agg(F.max_by("node", rank).alias("node"))
        .select("node")
    )
    for jump in reversed(jumps):  # from the farthest jump down, each adds the messages that far above
        reached = jump.join(chosen, "node", "left_semi").filter("up IS NOT NULL").select(F.col("up").alias("node"))
        chosen = _settled(chosen.union(reached).distinct())
    return messages.join(state.select("node", (F.col("length") - 1).alias("place")), "node").join(chosen, "node", "left_semi")


def as_threads(turns: DataFrame) -> DataFrame:
    """Give plain turn lists (``conv_id``, ``turn``, ``role``, ``text``) the form of reply trees.

    Each turn answers the one before it. Rows with equal turn numbers follow one
    another by role and text, so repeated rows stay; NULL turns come first.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    at = F.row_number().over(order).cast("long")
    return (
        turns.withColumn("_at", at)
        .withColumn("node", F.struct("conv_id", "_at"))
        .withColumn("parent", F.when(F.col("_at") > 1, F.struct("conv_id", (F.col("_at") - 1).alias("_at"))))
        .withColumn("score", F.lit(0.0))
        .drop("_at")
    )


def format_conversations(messages: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One text per conversation, from the chosen path of its reply tree.

    Returns ``conv_id``, ``formatted`` and ``loss_spans``: start (from 0) and
    length, in characters, of every stretch that is trained on, which is each
    text of ``trained_role``. Roles and texts are escaped reversibly; NULL ones
    are written as empty. Conversations without messages do not appear.
    """
    empty = lambda name: F.coalesce(F.col(name), F.lit(""))
    head = F.concat(F.lit(TURN), escape(empty("role")), F.lit(SAYS))
    turns = choose_paths(messages).select(
        "conv_id",
        F.struct(
            "place", head.alias("head"), escape(empty("text")).alias("body"), (empty("role") == trained_role).alias("trained")
        ).alias("turn"),
    )
    before = lambda acc, t: acc.getField("at") + F.char_length(t.getField("head"))
    length = lambda t: F.char_length(t.getField("body"))
    spans = F.aggregate(
        "turns",
        F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans")),
        lambda acc, t: F.struct(
            (before(acc, t) + length(t) + len(END) + 1).alias("at"),
            F.when(
                t.getField("trained"),
                F.concat(acc.getField("spans"), F.array(F.struct(before(acc, t).alias("start"), length(t).alias("length")))),
            )
            .otherwise(acc.getField("spans"))
            .alias("spans"),
        ),
        lambda acc: acc.getField("spans"),
    )
    written = F.transform("turns", lambda t: F.concat(t.getField("head"), t.getField("body"), F.lit(END + "\n")))
    return (
        turns.groupBy("conv_id")
        .agg(F.sort_array(F.collect_list("turn")).alias("turns"))
        .select("conv_id", F.array_join(written, "").alias("formatted"), spans.alias("loss_spans"))
    )


def read_back(formatted: DataFrame) -> DataFrame:
    """Recover ``turns`` (role and text) and ``trained`` (the texts under the loss mask) from formatted conversations."""
    parts = F.filter(F.split("formatted", f"{END}\n"), lambda p: p != "")
    turn = lambda p: F.struct(
        unescape(F.substring_index(F.substring(p, len(TURN) + 1, F.char_length(p)), SAYS, 1)).alias("role"),
        unescape(F.substring(p, F.instr(p, SAYS) + len(SAYS), F.char_length(p))).alias("text"),
    )
    under_mask = F.transform(
        "loss_spans", lambda s: unescape(F.substring(F.col("formatted"), s.getField("start") + 1, s.getField("length")))
    )
    return formatted.select("*", F.transform(parts, turn).alias("turns"), under_mask.alias("trained"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format turn lists, read the result back, and return sizes and digests of what was recovered."""
    spoken = F.transform("turns", lambda t: F.concat(t.getField("role"), F.lit("\n"), t.getField("text"), F.lit("\n")))
    trained = F.array_join("trained", "")
    return read_back(format_conversations(as_threads(turns))).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(spoken, ""), 256).alias("turns_sha256"),
        F.char_length(trained).cast("long").alias("loss_chars"),
        F.sha2(trained, 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
