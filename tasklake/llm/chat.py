"""Format conversations as training texts that fit a budget of tokens.

A conversation becomes one or more windows of whole turns. Running totals of its turns'
tokens choose the windows. Each one starts with the system turn, if the conversation has
one, and repeats the last turns before it, up to a limit, so that answers keep their
questions. The loss mask holds the texts of assistant turns, but not where a turn is only
repeated, so every answer is learned once.

A turn reads ``<|start|>role<|message|>text<|end|>``. In roles and texts, a backslash is put
into every ``<|``, also into those that have backslashes already. So no text can forge a
mark, and ``read_back`` returns everything as it was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, MESSAGE, END = "<|start|>", "<|message|>", "<|end|>"
# Tokens of the three marks and the role.
MARK_TOKENS = 4
SYSTEM, LEARNED = "system", "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def count_tokens(text: Column) -> Column:
    """An estimate: a token for each four letters of a word or less, and for each other sign."""
    return F.regexp_count(text, F.lit(r"[\p{L}\p{N}]{1,4}|[^\p{L}\p{N}\s]"))


def _turn(window: Column, again: bool, at: Column, role: Column, text: Column) -> Column:
    return F.struct(window.alias("window"), F.lit(again).alias("again"), at.alias("at"), role.alias("role"), text.alias("text"))


def format_windows(conversations: DataFrame, budget: int = 2048, history: int = 512, tokens=count_tokens) -> DataFrame:
    """``conv_id``, ``window``, ``text``, ``loss`` and ``repeated`` for each window of each conversation.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. Turns are ordered by ``turn``, then role and text, nulls first. Repeated rows are
    turns like any other, and null roles and texts count as empty. ``tokens`` counts the tokens
    of a column of texts. ``loss`` lists the parts of ``text`` to learn, as code points from
    ``start`` up to ``end``. ``repeated`` is how many turns at the start are only context.

    A window exceeds ``budget`` only if a single turn does so together with the system turn and
    up to ``history`` tokens of context. Such a turn has a window of its own.
    """
    if not 0 < history < budget:
        raise ValueError("history has to be above zero and below the budget")
    c = F.col
    conversation = Window.partitionBy("conv_id")
    in_order = conversation.orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, 0)
    turns = conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                                 F.coalesce("text", F.lit("")).alias("text"))
    # "at" is the total before a turn. It grows with every turn and so orders them from here on.
    counted = (turns.withColumn("size", tokens(c("text")).cast("long") + MARK_TOKENS)
               .withColumn("at", F.sum("size").over(in_order) - c("size")))
    by_total = conversation.orderBy("at")
    so_far = by_total.rowsBetween(Window.unboundedPreceding, 0)
    counted = (counted.withColumn("total", F.sum("size").over(conversation))
               .withColumn("lead", F.first(F.struct("role", "text", "size")).over(so_far)))
    led = c("lead.role") == SYSTEM
    # Turns whose totals end in the same stretch share a window. The first of them may begin in
    # the stretch before, so a stretch is half of what a window has room for.
    stretch = F.greatest(F.floor((budget - history - F.when(led, c("lead.size")).otherwise(0)) / 2), F.lit(1))
    part = F.when(c("total") > budget, F.struct(F.floor((c("at") + c("size")) / stretch),
                                                F.when(c("size") > stretch, c("at"))))
    placed = (counted.withColumn("part", part)
              .withColumn("opens", (c("at") == 0) | ~F.lag("part").over(by_total).eqNullSafe(c("part")))
              .withColumn("window", F.sum(c("opens").cast("int")).over(so_far) - 1)
              .withColumn("later", F.collect_list(F.when(c("opens"), c("window"))).over(by_total.rangeBetween(1, history))))
    own = F.array(_turn(c("window"), False, c("at"), c("role"), c("text")))
    context = F.transform(F.filter("later", lambda w: (c("at") > 0) | ~led),
                          lambda w: _turn(w, True, c("at"), c("role"), c("text")))
    system = F.filter(F.array(_turn(c("window"), True, F.lit(-1).cast("long"), c("lead.role"), c("lead.text"))),
                      lambda t: c("opens") & (c("at") > 0) & led)
    sent = placed.select("conv_id", F.explode(F.concat(own, context, system)).alias("t")).select("conv_id", "t.*")
    return _written(sent)


def _written(turns: DataFrame) -> DataFrame:
    """Windows as texts, from turns that know their window."""
    c = F.col
    head = F.concat(F.lit(START), escape(c("role")), F.lit(MESSAGE))
    marked = (turns.withColumn("head", head).withColumn("body", escape(c("text")))
              .select("conv_id", "window", "at", "again", F.char_length("head").alias("before"), F.char_length("body").alias("chars"),
                      ((c("role") == LEARNED) & ~c("again")).alias("learned"), F.concat("head", "body", F.lit(END)).alias("text")))
    windows = marked.groupBy("conv_id", "window").agg(F.sort_array(F.collect_list(
        F.struct("at", "again", "before", "chars", "learned", "text"))).alias("turns"))

    def span(turn, i):
        start = F.aggregate(F.slice("turns", 1, i), turn["before"], lambda n, t: n + t["before"] + t["chars"] + len(END))
        return F.struct(start.alias("start"), (start + turn["chars"]).alias("end"), turn["learned"].alias("learned"))

    learned = F.filter(F.transform("turns", span), lambda s: s["learned"])
    return windows.select("conv_id", "window", F.array_join("turns.text", "").alias("text"),
                          F.transform(learned, lambda s: F.struct(s["start"], s["end"])).alias("loss"),
                          F.size(F.filter("turns", lambda t: t["again"])).alias("repeated"))


def read_back(windows: DataFrame) -> DataFrame:
    """``turns`` and ``learned`` of each window: its new turns, and the texts under its loss mask."""
    def turn(marked):
        role_text = F.split(F.substring(marked, F.lit(len(START) + 1), F.char_length(marked)), r"<\|message\|>")
        return F.struct(unescape(role_text[0]).alias("role"), unescape(role_text[1]).alias("text"))

    marked = F.split("text", r"<\|end\|>")
    new = F.slice(marked, F.col("repeated") + 1, F.size(marked) - 1 - F.col("repeated"))
    return windows.select("conv_id", "window", F.char_length("text").alias("chars"), F.transform(new, turn).alias("turns"),
                          F.transform("loss", lambda s: unescape(F.substring(F.col("text"), s["start"] + 1, s["end"] - s["start"])))
                          .alias("learned"))


def digests(windows: DataFrame) -> DataFrame:
    """What each conversation says and teaches, read back from its windows, to compare with its source.

    ``turns_sha256`` is of the role and the text of every turn, each followed by a line feed;
    ``loss_sha256`` is of the learned texts with nothing between them.
    """
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    parts = read_back(windows).select("conv_id", "window", "chars", F.size("turns").alias("n"), said.alias("said"),
                                      F.array_join("learned", "").alias("learned"))
    whole = parts.groupBy("conv_id").agg(F.sum("n").alias("n_turns"), F.sum("chars").alias("formatted_chars"),
                                         F.sort_array(F.collect_list(F.struct("window", "said", "learned"))).alias("parts"))
    said, learned = F.array_join("parts.said", ""), F.array_join("parts.learned", "")
    return whole.select("conv_id", "n_turns", F.sha2(said, 256).alias("turns_sha256"),
                        F.char_length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
                        "formatted_chars")
