r"""Turn reply trees into training conversations with a loss mask.

Messages name the message that they answer. Self-joins that double their reach each time give every
message its score summed from the root and list the messages of the chosen branches, so a
conversation of n turns takes about log2(n) joins. The best branches of each tree are formatted, each
as one conversation:

    <|im_start|>role
    text<|im_end|>

Texts cannot forge these marks: each run of backslashes between < and | gets one more, so `<|` in a text
becomes `<\|`; reading takes it away again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.storage import settle

START, END, LINE = "<|im_start|>", "<|im_end|>\n", "<|nl|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def thread_turns(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Messages of plain threads, where every row answers the row before it.

    Rows go by turn, null first; ties, such as repeated rows, go by role and text and all stay.
    """
    order = Window.partitionBy("conv").orderBy("turn", "role", "text")
    rows = turns.select(F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"), F.col(role_col).alias("role"), F.col(text_col).alias("text"))
    rows = rows.withColumn("id", F.row_number().over(order).cast("long"))
    return rows.select("conv", "id", F.when(F.col("id") > 1, F.col("id") - 1).alias("parent"), "role", "text", F.lit(0.0).alias("score"))


def format_branches(messages: DataFrame, branches: int = 1, learned_role: str = "assistant") -> DataFrame:
    """(conv, leaf, score, segments) for the `branches` best root-to-leaf paths of each conversation.

    messages has conv, id (unique in its conversation), parent, role, text and score. Paths rank by summed
    score (null: 0), then length, then least leaf id. A message whose parent is null or missing is a root;
    messages that answer each other in a circle have no root and are left out. Null roles and texts count as
    empty; messages with a null conv are one conversation. segments is an array of (text, loss) that make up the conversation; loss marks what to learn.
    """
    messages = settle(messages.select(F.struct("conv").alias("conv"), "id", "parent", "role", "text", "score"))
    nodes = messages.where("id is not null")  # a struct around conv is never null, so joins match it
    known = nodes.select("conv", F.col("id").alias("parent"), F.lit(True).alias("found"))
    reach = nodes.join(known, ["conv", "parent"], "left").select(
        "conv", "id", F.when(F.col("found"), F.col("parent")).alias("up"), F.coalesce("score", F.lit(0.0)).alias("score"), F.lit(1).cast("long").alias("length")
    )
    steps, most = [settle(reach)], nodes.count()
    while not (open_ends := steps[-1].where("up is not null")).isEmpty() and 1 << (len(steps) - 1) <= most:
        above = steps[-1].select("conv", F.col("id").alias("up"), F.col("up").alias("next"), F.col("score").alias("more"), F.col("length").alias("further"))
        steps.append(settle(steps[-1].join(above, ["conv", "up"], "left").select(
            "conv", "id", F.col("next").alias("up"), (F.col("score") + F.coalesce("more", F.lit(0.0))).alias("score"), (F.col("length") + F.coalesce("further", F.lit(0))).alias("length")
        )))
    answered = steps[0].where("up is not null").select("conv", F.col("up").alias("id")).distinct()
    rank = Window.partitionBy("conv").orderBy(F.desc("score"), F.desc("length"), "id")
    leaves = steps[-1].where("up is null").join(answered, ["conv", "id"], "left_anti").withColumn("rank", F.row_number().over(rank)).where(F.col("rank") <= branches)
    path = leaves.select("conv", F.col("id").alias("leaf"), F.col("score").alias("total"), "id", F.lit(0).cast("long").alias("above_leaf"))
    for doubled, step in enumerate(steps[:-1]):
        further = path.join(step.where("up is not null").select("conv", "id", "up"), ["conv", "id"]).select("conv", "leaf", "total", F.col("up").alias("id"), (F.col("above_leaf") + (1 << doubled)).alias("above_leaf"))
        path = path.unionByName(further)
        if doubled % 4 == 3:  # each step names the path twice
            path = settle(path)
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct((-F.col("above_leaf")).alias("place"), role.alias("role"), text.alias("text"))
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    header = lambda t: F.concat(F.lit(START), F.replace(escape(t["role"]), F.lit("\n"), F.lit(LINE)), F.lit("\n"))
    pieces = lambda t: F.array(segment(header(t), F.lit(False)), segment(escape(t["text"]), t["role"] == learned_role), segment(F.lit(END), F.lit(False)))
    turns = path.join(nodes.drop("score", "parent"), ["conv", "id"]).groupBy("conv", "leaf", "total").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return turns.select("conv.conv", "leaf", F.col("total").alias("score"), F.flatten(F.transform("turns", pieces)).alias("segments"))


def joined(segments: Column) -> Column:
    """The conversation as one text."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_turns(formatted: Column) -> Column:
    """The array of (role, text) that a formatted conversation holds."""
    parts = F.filter(F.split(formatted, r"<\|im_start\|>", -1), lambda p, at: at > 0)
    return F.transform(parts, lambda p: F.struct(
        unescape(F.replace(F.substring_index(p, "\n", 1), F.lit(LINE), F.lit("\n"))).alias("role"),
        unescape(F.substr(p, F.length(F.substring_index(p, "\n", 1)) + 2, F.length(p) - F.length(F.substring_index(p, "\n", 1)) - 1 - len(END))).alias("text"),
    ))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Per conversation, lengths and digests read back from its formatted text and its loss mask."""
    formatted = format_branches(thread_turns(turns)).select("conv", joined(F.col("segments")).alias("formatted"), F.filter("segments", lambda s: s["loss"]).alias("learned"))
    read = formatted.select("conv", F.length("formatted").cast("long").alias("formatted_chars"), read_turns(F.col("formatted")).alias("turns"), F.array_join(F.transform("learned", lambda s: unescape(s["text"])), "").alias("learned"))
    return read.select(
        F.col("conv").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars",
    )
