"""Conversations for chat training from reply trees, in DataFrame operations only.

Messages name the message they answer.  Self-joins that double their reach each round find,
for every message, the sum of scores on its way from the root and the root itself; the
branches of a tree are then ranked, and the chosen paths are gathered by the same jumps.

Each path becomes one string.  ``<|turn|>role<|text|>text<|end|>`` marks a turn.  A backslash
is put into whatever in a role or text could be read as a control string, and backslashes
are doubled, so the original can always be restored.  ``loss_spans`` lists the stretches
(start and length in characters) that the assistant wrote, end marks excluded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.llm.tables import saved

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: Starts of control strings: of this template and of other common ones, which tokenizers may also know.
_CONTROL = r"(<(?=\||/?s>)|\[(?=/?INST\]))"


def escaped(text: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(text, r"\\", r"\\\\"), _CONTROL, r"$1\\")


def restored(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(\\?)", "$1")


def _climb(messages: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Tables that lead from ``id`` to its ancestor 1, 2, 4, ... steps up, and each message's ``total`` score and ``depth``."""
    up = saved(messages.select("id", "parent", F.col("score").alias("total"), F.lit(1).alias("depth")), "replies")
    jumps, rounds = [], up.count().bit_length()
    while not up.where("parent is not null").isEmpty():
        if len(jumps) > rounds:
            raise ValueError("some messages answer each other in a circle")
        jumps.append(up.where("parent is not null").select("id", "parent"))
        above = up.select(F.col("id").alias("parent"), F.col("parent").alias("next"),
                          F.col("total").alias("more"), F.col("depth").alias("further"))
        up = saved(up.join(above, "parent", "left").select(
            "id", F.col("next").alias("parent"), (F.col("total") + F.coalesce("more", F.lit(0.0))).alias("total"),
            (F.col("depth") + F.coalesce("further", F.lit(0))).alias("depth")), "replies")
    return jumps, up


def best_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The best root-to-leaf paths of each tree: ``tree``, ``branch`` (from 1), ``leaf``, message ``id`` and ``depth``.

    Expects ``tree``, ``id`` (unique, not null), ``parent`` (null for a root) and ``score``; a
    null score counts as 0.  A path's score is the mean of its messages'; ties go to the
    smaller leaf id.  A message whose parent does not exist starts a path.  Replies that form a
    circle are an error.
    """
    known = messages.select(F.col("id").alias("parent"), F.lit(True).alias("known"))
    own = saved(messages.select("tree", "id", "parent", F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score"))
                .join(known, "parent", "left")
                .select("tree", "id", F.when(F.col("known"), F.col("parent")).alias("parent"), "score"), "messages")
    jumps, tops = _climb(own)
    leaves = own.select("tree", "id").join(own.select(F.col("parent").alias("id")), "id", "left_anti").join(tops, "id")
    rank = F.row_number().over(Window.partitionBy("tree").orderBy(F.desc(F.col("total") / F.col("depth")), "id"))
    ways = (leaves.withColumn("branch", rank).where(F.col("branch") <= branches)
            .select("tree", "branch", F.col("id").alias("leaf"), "id"))
    for jump in jumps:  # the ways so far cover 1, 2, 4, ... messages from the leaf up
        ways = saved(ways, "paths")
        ways = ways.unionByName(ways.join(jump, "id").select("tree", "branch", "leaf", F.col("parent").alias("id")))
    return ways.join(tops.select("id", "depth"), "id")


def format_conversations(messages: DataFrame, branches: int = 1) -> DataFrame:
    """One training text for each chosen path: ``tree``, ``branch``, ``n_turns``, ``formatted`` and ``loss_spans``.

    ``messages`` has ``role`` and ``text`` beside what :func:`best_paths` expects; nulls read as empty.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = (messages.select("id", role.alias("role"), escaped(role).alias("head"), escaped(text).alias("body"))
             .join(best_paths(messages, branches), "id")
             .withColumn("turn", F.concat(F.lit(TURN), "head", F.lit(TEXT), "body", F.lit(END))))
    so_far = Window.partitionBy("leaf").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    start = F.sum(F.length("turn")).over(so_far) - F.length("body") - len(END)
    turns = turns.withColumn("span", F.when(F.col("role") == "assistant", F.struct(
        start.alias("start"), F.length("body").cast("long").alias("length"))))
    ordered = F.array_sort(F.collect_list(F.struct("depth", "turn", "span")))
    return (turns.groupBy("tree", "branch", "leaf").agg(ordered.alias("turns"))
            .select("tree", "branch", F.size("turns").cast("long").alias("n_turns"),
                    F.array_join("turns.turn", "").alias("formatted"), F.array_compact("turns.span").alias("loss_spans")))


def turns_of(formatted: Column) -> Column:
    """The turns of a formatted conversation as they were: structs of ``role`` and ``text``."""
    parts = F.split(formatted, r"<\|turn\|>")
    return F.transform(F.slice(parts, F.lit(2), F.size(parts)), lambda turn: F.struct(
        restored(F.substring_index(turn, TEXT, 1)).alias("role"),
        restored(F.substring_index(F.substring_index(turn, TEXT, -1), END, 1)).alias("text")))


def learned_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask as it was, in order."""
    return F.array_join(F.transform(loss_spans, lambda s: restored(
        F.substring(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")


def linear_messages(conversations: DataFrame) -> DataFrame:
    """Plain conversations (``conv_id``, ``turn``, ``role``, ``text``) as trees in which each turn answers the one before.

    Turns that repeat stay, next to each other; null turns come first.
    """
    name = F.coalesce(F.col("conv_id").cast("string"), F.lit("none"))
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    key = lambda n: F.concat(name, F.lit("/"), n)
    return (conversations.select("conv_id", "role", "text", place.alias("place"))
            .select(F.col("conv_id").alias("tree"), key(F.col("place")).alias("id"),
                    F.when(F.col("place") > 1, key(F.col("place") - 1)).alias("parent"), F.lit(0.0).alias("score"), "role", "text"))


def formatted_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations and report what can be read back from the result."""
    said = F.array_join(F.transform(turns_of(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = learned_text(F.col("formatted"), F.col("loss_spans"))
    return format_conversations(saved(linear_messages(conversations), "turns")).select(
        F.col("tree").alias("conv_id"), F.size(turns_of(F.col("formatted"))).cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"), F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"))
