"""Reply trees formatted as conversations for chat training.

Messages name the message they reply to. Self-joins that double their reach
each time (parent, grandparent, fourth ancestor, ...) find the root, length and
score of every branch; the best branches of each tree are then expanded to
their messages and written as one text each:

    <turn user>How are you?</turn>
    <turn assistant>Fine.</turn>

A text that itself holds ``<turn`` or ``</turn`` gets a backslash after the
``<`` (one more, if backslashes stand there already), so markers are never
ambiguous and ``unescaped`` restores the text exactly. Roles are URL-encoded.

Defined results for odd rows: a null text or role counts as empty; a message
whose parent is null, unknown or itself starts a tree; of several rows with one
message id the smallest (parent, score, role, text) counts; messages without id
are left out, and so are messages in or below a reply cycle, which have no
root. A null score counts as 0, ties go to the smaller leaf id. An empty table
gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moradia.llm.tables import stored

TRAINED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    """The text with its own control strings made harmless."""
    return F.regexp_replace(text, r"<(\\*)(/?turn)", r"<\\$1$2")


def unescaped(text: Column) -> Column:
    """The inverse of ``escaped``."""
    return F.regexp_replace(text, r"<\\(\\*)(/?turn)", "<$1$2")


def format_reply_trees(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The best ``branches`` root-to-leaf paths of every reply tree, formatted.

    ``messages`` has message_id and parent_id (of one type), role, text and
    score; other columns are ignored. A branch ranks by its mean score. Returns
    root_id, leaf_id, branch_rank, branch_score, n_turns, formatted and
    loss_spans: start and length, in characters of ``formatted``, of each text
    that training should predict.
    """
    rows = (
        messages.where("message_id is not null")
        .select("message_id", F.struct("parent_id", "score", "role", "text").alias("row"))
        .groupBy("message_id")
        .agg(F.min("row").alias("row"))
        .select("message_id", "row.*")
    )
    rows = stored(rows, "messages")
    parents = rows.select(F.col("message_id").alias("known"))
    steps = stored(
        rows.where("parent_id != message_id")
        .join(parents, F.col("parent_id") == F.col("known"), "left_semi")
        .select("message_id", F.col("parent_id").alias("up")),
        "reply-steps",
    )
    reach = rows.join(steps, "message_id", "left").select(
        "message_id",
        "up",
        F.coalesce("up", "message_id").alias("root_id"),
        F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("total"),
        F.lit(1).cast("long").alias("n_turns"),
    )
    levels, open_before = [], None
    while True:
        reach = stored(reach, "reply-reach")
        still_open = reach.where("up is not null").count()
        if not still_open or still_open == open_before:
            break
        levels.append(reach.where("up is not null").select(F.col("message_id").alias("at"), "up"))
        open_before = still_open
        above = reach.select(
            F.col("message_id").alias("up"),
            F.col("up").alias("next_up"),
            F.col("root_id").alias("next_root"),
            F.col("total").alias("more"),
            F.col("n_turns").alias("more_turns"),
        )
        reach = reach.join(above, "up", "left").select(
            "message_id",
            F.col("next_up").alias("up"),
            F.coalesce("next_root", "root_id").alias("root_id"),
            (F.col("total") + F.coalesce("more", F.lit(0.0))).alias("total"),
            (F.col("n_turns") + F.coalesce("more_turns", F.lit(0))).alias("n_turns"),
        )

    best = Window.partitionBy("root_id").orderBy(F.desc("branch_score"), "leaf_id")
    chosen = (
        reach.where("up is null")
        .join(steps.select(F.col("up").alias("message_id")), "message_id", "left_anti")
        .select(
            "root_id",
            F.col("message_id").alias("leaf_id"),
            (F.col("total") / F.col("n_turns")).alias("branch_score"),
            "n_turns",
        )
        .withColumn("branch_rank", F.row_number().over(best))
        .where(F.col("branch_rank") <= branches)
    )

    # Every distance from a leaf is a sum of distinct powers of two, so one join
    # per level, the longest reach first, meets each ancestor exactly once.
    members = chosen.select("leaf_id", F.col("leaf_id").alias("at"), F.lit(0).cast("long").alias("height"))
    for k in reversed(range(len(levels))):
        pair = F.array(
            F.struct("at", "height"),
            F.struct(F.col("up").alias("at"), (F.col("height") + F.lit(2**k)).alias("height")),
        )
        members = (
            members.join(levels[k], "at", "left")
            .select("leaf_id", F.explode(pair).alias("m"))
            .select("leaf_id", "m.at", "m.height")
            .where("at is not null")
        )
    opening = F.concat(F.lit("<turn "), F.url_encode(F.coalesce("role", F.lit(""))), F.lit(">"))
    body = escaped(F.coalesce("text", F.lit("")))
    turns = members.join(rows.withColumnRenamed("message_id", "at"), "at").select(
        "leaf_id",
        "height",
        opening.alias("opening"),
        body.alias("body"),
        (F.coalesce("role", F.lit("")) == TRAINED_ROLE).alias("trained"),
    )
    piece = F.concat("opening", "body", F.lit("</turn>\n"))
    so_far = Window.partitionBy("leaf_id").orderBy(F.desc("height"))
    texts = (
        turns.select(
            "leaf_id",
            (-F.col("height")).alias("place"),
            piece.alias("piece"),
            F.when(
                F.col("trained"),
                F.struct(
                    (F.sum(F.length(piece)).over(so_far) - F.length(piece) + F.length("opening")).alias("start"),
                    F.length("body").cast("long").alias("length"),
                ),
            ).alias("span"),
        )
        .groupBy("leaf_id")
        .agg(F.array_sort(F.collect_list(F.struct("place", "piece", "span"))).alias("turns"))
        .select(
            "leaf_id",
            F.array_join(F.transform("turns", lambda t: t["piece"]), "").alias("formatted"),
            F.filter(F.transform("turns", lambda t: t["span"]), lambda s: s.isNotNull()).alias("loss_spans"),
        )
    )
    return chosen.join(texts, "leaf_id").select(
        "root_id", "leaf_id", "branch_rank", "branch_score", "n_turns", "formatted", "loss_spans"
    )


def turns_as_messages(conversations: DataFrame) -> DataFrame:
    """Rows of (conv_id, turn, role, text) as messages that reply to the turn before.

    Rows with equal conversation and turn keep an order by role and text; a
    null turn comes first. Rows without conv_id form one conversation.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return conversations.select(
        "conv_id", "role", "text", F.row_number().over(order).alias("place")
    ).select(
        F.struct("conv_id", "place").alias("message_id"),
        F.when(F.col("place") > 1, F.struct("conv_id", (F.col("place") - 1).alias("place"))).alias("parent_id"),
        "role",
        "text",
        F.lit(0.0).alias("score"),
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format every conversation, read it back and digest what was read.

    Returns conv_id, n_turns, turns_sha256 (role, newline, text, newline for
    each turn), loss_chars and loss_sha256 (all text under the loss spans) and
    formatted_chars.
    """
    chats = format_reply_trees(turns_as_messages(conversations))
    turns = F.filter(F.split("formatted", "</turn>\n"), lambda t: t != "")
    read = chats.select(
        F.col("leaf_id.conv_id").alias("conv_id"),
        "formatted",
        turns.alias("turns"),
        F.array_join(
            F.transform("loss_spans", lambda s: unescaped(F.substring("formatted", s["start"] + 1, s["length"]))), ""
        ).alias("loss"),
    )
    told = lambda t: F.concat(
        F.url_decode(F.regexp_extract(t, "^<turn ([^>]*)>", 1)),
        F.lit("\n"),
        unescaped(F.regexp_replace(t, "^<turn [^>]*>", "")),
        F.lit("\n"),
    )
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", told), ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
