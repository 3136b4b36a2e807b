"""Conversations from reply trees.

Messages reply to messages. Self-joins of the reply links double the distance they
span each time, so a tree of depth d needs about log2(d) of them; the same links then
list every root-to-leaf path. Paths are ranked by the mean score of their messages,
and each chosen one becomes one training text with a loss mask over what the
assistant says.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from strata.llm.components import _saved

START, BODY, END = "<|start|>", "<|text|>", "<|end|>"
#: What may follow < or [ in a control string of this and other common chat templates.
_CONTROL = r"(?=\||/?s>|/?SYS>>|/?INST\])"


def escaped(text: Column) -> Column:
    """Put one more backslash into every control string, so that none is left."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2")


def unescaped(text: Column) -> Column:
    """The text that ``escaped`` was given."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, "$1$2")


def turns_as_replies(turns: DataFrame) -> DataFrame:
    """Messages of linear conversations: each row answers the one before it.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Equal turns are ordered by role, then text; NULL first.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return turns.withColumn("message_id", F.row_number().over(order).cast("long")).select(
        F.col("conv_id").alias("tree_id"), "message_id", F.expr("nullif(message_id - 1, 0)").alias("parent_id"), "role", "text", F.lit(0.0).alias("score"))


def root_to_leaf_paths(messages: DataFrame) -> DataFrame:
    """Every path of every tree: ``tree_id``, ``leaf_id``, ``message_id``, ``up`` (steps above the leaf)."""
    links = _saved(messages.where("parent_id is not null").select("tree_id", F.col("message_id").alias("below"), F.col("parent_id").alias("above")), "replies")
    leaves = messages.select("tree_id", "message_id").join(
        links.select("tree_id", F.col("above").alias("message_id")).distinct(), ["tree_id", "message_id"], "left_anti")
    jumps = []
    while not links.isEmpty():  # jumps[i] spans 2**i replies
        jumps.append(links)
        upper = links.select("tree_id", F.col("below").alias("above"), F.col("above").alias("top"))
        links = _saved(links.join(upper, ["tree_id", "above"]).select("tree_id", "below", F.col("top").alias("above")), "replies")
        if len(jumps) > 40:
            raise ValueError("replies form a cycle")
    paths = leaves.select("tree_id", F.col("message_id").alias("leaf_id"), "message_id", F.lit(0).cast("long").alias("up"))
    for i in reversed(range(len(jumps))):
        jump = jumps[i].select("tree_id", F.col("below").alias("message_id"), "above")
        higher = paths.join(jump, ["tree_id", "message_id"]).select("tree_id", "leaf_id", F.col("above").alias("message_id"), (F.col("up") + (1 << i)).alias("up"))
        paths = _saved(paths.union(higher), "paths")
    return paths


def format_conversations(messages: DataFrame, branches: int = 1, trained_role: str = "assistant") -> DataFrame:
    """Format the ``branches`` best paths of each tree.

    ``messages`` has ``tree_id``, ``message_id`` (unique in its tree), ``parent_id`` (NULL for a root),
    ``role``, ``text`` and ``score``. Returns ``tree_id``, ``leaf_id``, ``formatted`` and ``loss_spans``
    (start and end in code points of the trained role's texts). NULL roles and texts are
    empty, NULL scores 0. Equal scores prefer the longer path, then the smaller leaf. Replies to missing
    messages start a path, and rows with a NULL tree_id or message_id are left out.
    """
    messages = messages.select("tree_id", "message_id", "parent_id", F.coalesce("role", F.lit("")).alias("role"),
                               F.coalesce("text", F.lit("")).alias("text"), F.coalesce("score", F.lit(0.0)).alias("score")).where("tree_id is not null and message_id is not null")
    known = messages.select("tree_id", F.col("message_id").alias("parent_id"), F.lit(True).alias("known")).distinct()
    messages = _saved(messages.join(known, ["tree_id", "parent_id"], "left").withColumn("parent_id", F.expr("if(known, parent_id, null)")).drop("known"), "messages")
    paths = root_to_leaf_paths(messages)
    scored = paths.join(messages.select("tree_id", "message_id", "score"), ["tree_id", "message_id"]).groupBy("tree_id", "leaf_id").agg(
        F.avg("score").alias("mean"), F.count("*").alias("depth"))
    best = Window.partitionBy("tree_id").orderBy(F.desc("mean"), F.desc("depth"), "leaf_id")
    chosen = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= branches).select("tree_id", "leaf_id")
    # One output row is one conversation, so its turns meet in one place.
    so_far = Window.partitionBy("tree_id", "leaf_id").orderBy(F.desc("up"))
    turns = (
        paths.join(chosen, ["tree_id", "leaf_id"]).join(messages, ["tree_id", "message_id"])
        .select("tree_id", "leaf_id", "up", (F.col("role") == trained_role).alias("trained"),
                F.concat(F.lit(START), escaped(F.col("role")), F.lit(BODY)).alias("head"), escaped(F.col("text")).alias("body"))
        .withColumn("end", F.sum(F.length("head") + F.length("body") + len(END)).over(so_far) - len(END))
        .select("tree_id", "leaf_id", (-F.col("up")).alias("place"), F.concat("head", "body", F.lit(END)).alias("part"), "trained",
                (F.col("end") - F.length("body")).alias("start"), "end")
        .groupBy("tree_id", "leaf_id").agg(F.sort_array(F.collect_list(F.struct("place", "part", "trained", "start", "end"))).alias("turns"))
    )
    return turns.select(
        "tree_id", "leaf_id", F.array_join("turns.part", "").alias("formatted"),
        F.expr("transform(filter(turns, t -> t.trained), t -> named_struct('start', t.start, 'end', t.end))").alias("loss_spans"),
    )


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Add what the texts hold: ``turns`` (role and text) and ``loss_texts`` (what the mask covers), both unescaped."""
    parts = F.expr(f"slice(split(formatted, '{END.replace('|', '[|]')}', -1), 1, size(split(formatted, '{END.replace('|', '[|]')}', -1)) - 1)")
    return formatted.withColumn("turns", F.transform(parts, lambda p: F.struct(
        unescaped(F.substring_index(F.substring(p, len(START) + 1, 2**31 - 1), BODY, 1)).alias("role"),
        unescaped(F.substring_index(p, BODY, -1)).alias("text"),
    ))).withColumn("loss_texts", F.expr("transform(loss_spans, s -> substring(formatted, cast(s.start + 1 as int), cast(s.end - s.start as int)))")).withColumn(
        "loss_texts", F.transform("loss_texts", unescaped))
