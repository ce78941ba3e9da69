"""Training conversations from reply trees.

Every message names the message it replies to. Pointer jumping, a self-join that doubles
the distance each time, sums the scores from the root to each message; the branches of a
tree are its leaves, ranked by the mean score of their messages. The messages of the chosen
branches are formatted as one text each, with the ranges a model shall learn from.

Turns are marked with control strings. The same strings inside a message are escaped with a
backslash, so a formatted conversation can be read back exactly.

Defined results: a null role or text counts as empty; messages that reply to an unknown or
missing message are roots; a tree without a root (a cycle of replies) has no branch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from memberflow.llm.storage import stored

START, END = "<|im_start|>", "<|im_end|>\n"


def escape(text: Column) -> Column:
    """``text`` without control strings: ``<|`` gets a backslash inside, and so does ``<\\|``."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _escape_role(role: Column) -> Column:
    return F.replace(F.replace(escape(role), F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))


def _unescape_role(role: Column) -> Column:
    return unescape(F.replace(F.replace(role, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%")))


def best_branches(messages: DataFrame, top: int = 1) -> DataFrame:
    """(tree, leaf, rank, node, depth): the messages of the ``top`` best branches of each tree.

    ``messages`` has tree, node, parent and score; a node is unique in its tree. Branches
    rank by mean score, then by the smaller leaf.
    """
    nodes = messages.select("tree", "node", "parent", F.coalesce("score", F.lit(0.0)).alias("total"))
    known = nodes.select("tree", F.col("node").alias("parent"), F.lit(True).alias("known"))
    state = stored(nodes.join(known, ["tree", "parent"], "left").select(
        "tree", "node", F.when(F.col("known"), F.col("parent")).alias("up"), "total", F.lit(1).alias("depth")), "replies")
    parents = state.select("tree", F.col("up").alias("node")).filter("node is not null").distinct()
    leaves = state.select("tree", "node").join(parents, ["tree", "node"], "left_anti")
    # Messages that know all above them are set aside, so a long tree repeats the join for itself only.
    known, below = state.filter("up is null"), state.filter("up is not null")
    jumps, reach, total = [], 1, state.count()
    while not below.isEmpty() and reach <= 2 * total:
        jumps.append(below.select("tree", "node", "up"))
        above = known.union(below).select("tree", F.col("node").alias("up"), F.col("up").alias("next"),
                                          F.col("total").alias("more"), F.col("depth").alias("further"))
        moved = stored(below.join(above, ["tree", "up"]).select(
            "tree", "node", F.col("next").alias("up"), (F.col("total") + F.col("more")).alias("total"),
            (F.col("depth") + F.col("further")).alias("depth")), "replies")
        known, below = known.union(moved.filter("up is null")), moved.filter("up is not null")
        reach *= 2
    state = known
    ranked = state.filter("up is null").join(leaves, ["tree", "node"]).withColumn("rank", F.row_number().over(
        Window.partitionBy("tree").orderBy(F.desc(F.col("total") / F.col("depth")), "node")))
    path = ranked.filter(F.col("rank") <= top).select("tree", F.col("node").alias("leaf"), "rank", "node")
    for jump in reversed(jumps):  # every distance is a sum of different jumps
        # Stored, since the plan would double with each round.
        path = stored(path.union(path.join(jump, ["tree", "node"]).select(
            "tree", "leaf", "rank", F.col("up").alias("node"))), "branches")
    return path.join(state.select("tree", "node", "depth"), ["tree", "node"]).select("tree", "leaf", "rank", "node", "depth")


def format_branches(branches: DataFrame, messages: DataFrame) -> DataFrame:
    """(tree, leaf, rank, formatted, loss) of each branch.

    ``loss`` lists start and length, in characters of ``formatted``, of the assistant's texts.
    """
    texts = messages.select("tree", "node", F.coalesce("role", F.lit("")).alias("role"),
                            F.coalesce("text", F.lit("")).alias("text"))
    turns = branches.join(texts, ["tree", "node"]).withColumns({
        "head": F.concat(F.lit(START), _escape_role(F.col("role")), F.lit("\n")), "body": escape(F.col("text"))})
    rows = turns.groupBy("tree", "leaf", "rank").agg(
        F.array_sort(F.collect_list(F.struct("depth", "head", "body", (F.col("role") == "assistant").alias("learned")))).alias("turns"))
    formatted = F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(END))), "")
    spans = F.expr(f"""aggregate(turns, struct(0 AS at, CAST(array() AS array<struct<start: int, size: int>>) AS out),
        (acc, t) -> struct(acc.at + length(t.head) + length(t.body) + {len(END)} AS at, CASE WHEN t.learned
            THEN concat(acc.out, array(struct(acc.at + length(t.head) AS start, length(t.body) AS size)))
            ELSE acc.out END AS out), acc -> acc.out)""")
    return rows.select("tree", "leaf", "rank", formatted.alias("formatted"), spans.alias("loss"))


def read_back(formatted: Column) -> Column:
    """The (role, text) turns of a formatted conversation."""
    parts = F.filter(F.split(formatted, r"<\|im_end\|>\n", -1), lambda x: x != "")
    return F.transform(parts, lambda x: F.struct(
        _unescape_role(F.substring_index(F.substring(x, len(START) + 1, 1 << 30), "\n", 1)).alias("role"),
        unescape(F.regexp_replace(x, r"^[^\n]*\n", "")).alias("text")))


def format_conversations(conversations: DataFrame) -> DataFrame:
    """conv_id, formatted and loss of linear conversations, where each turn replies to the last.

    Turns go by ``turn``; ties, and turns without a number (first), by role and text.
    """
    order = Window.partitionBy("tree").orderBy("turn", "role", "text")
    messages = stored(conversations.select(F.struct("conv_id").alias("tree"), "turn", "role", "text")
                      .withColumn("node", F.row_number().over(order)), "messages").select(
        "tree", "node", (F.col("node") - 1).alias("parent"), F.length("text").cast("double").alias("score"), "role", "text")
    return format_branches(best_branches(messages), messages).select("tree.conv_id", "formatted", "loss")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Per conversation, read back from its formatted text: turn count and digests.

    ``turns_sha256`` covers all roles and texts, ``loss_sha256`` what is learned from.
    """
    learned = F.array_join(F.transform("loss", lambda x: unescape(
        F.substring(F.col("formatted"), x["start"] + 1, x["size"]))), "")
    rows = format_conversations(conversations).select(
        "conv_id", "formatted", read_back(F.col("formatted")).alias("turns"), learned.alias("learned"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return rows.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                       F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
