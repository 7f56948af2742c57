"""Format conversations as training texts of limited length.

A conversation is cut into spans of whole turns by prefix sums of the turns'
tokens.  Each span becomes one text: the conversation's system turn, some
turns of history before the span, then the span itself.  Only assistant turns of the span
itself are learned from; repeated ones are masked.  Everything is built from
DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wardbook.session import work_root

# A turn is written as <s>[INST] role [/INST]text</s>.
OPEN, BETWEEN, CLOSE = "<s>[INST] ", " [/INST]", "</s>"
MARKS = r"(/?s>|/?INST\])"
TURN_TOKENS = 4  # for the marks around a turn
BLOCK = 64  # turns whose prefix sums are taken together


def escape(text: Column) -> Column:
    """Put a backslash inside every control string, behind its bracket; one more if some are there."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + MARKS, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + MARKS, "$1$2$3")


def count_tokens(text: Column) -> Column:
    """Words and single marks: the measure of a turn unless another is given."""
    return F.regexp_count(text, F.lit(r"\w+|[^\w\s]"))


def place_turns(turns: DataFrame) -> DataFrame:
    """Add ``start`` and ``end``: the tokens of the conversation before each turn, and up to its end.

    Sums are taken within blocks of turns, then over blocks, so a very long
    conversation is not summed up turn by turn in one task.
    """
    block = F.coalesce(F.floor(F.col("turn") / BLOCK), F.lit(-1).cast("long"))
    turns = turns.withColumn("block", block)
    order = Window.partitionBy("conv_id", "block").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    sums = turns.groupBy("conv_id", "block").agg(F.sum("tokens").alias("_sum")).withColumn("_base", F.coalesce(F.sum("_sum").over(before), F.lit(0)))
    sums = sums.select(F.col("conv_id").alias("_conv"), F.col("block").alias("_block"), "_base")
    within = turns.withColumn("_within", F.sum("tokens").over(order))
    same = F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("block") == F.col("_block"))
    end = F.col("_base") + F.col("_within")
    return within.join(sums, same).select("conv_id", "role", "text", "tokens", (end - F.col("tokens")).alias("start"), end.alias("end"))


def format_windows(turns: DataFrame, budget: int = 1024, history: int = 128, tokens: Column | None = None) -> DataFrame:
    """Texts of at most ``budget`` tokens from rows of (conv_id, turn, role, text).

    Returns conv_id, ``span`` (its order in the conversation), ``formatted``,
    ``loss`` (start from 1 and length, in code points, of each part to learn from)
    and ``repeated`` (how many turns at the beginning were repeated).

    Every turn is in exactly one span; none is cut, so a turn that alone is
    longer than the budget makes a longer text.  Turns are ordered by ``turn``,
    then role and text; null texts and roles count as empty.  The first
    turn with the role 'system' is repeated in every text, and up to ``history`` tokens of whole turns.
    """
    work_root(turns.sparkSession)
    given = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    given = given.withColumn("tokens", (count_tokens(F.col("text")) if tokens is None else tokens).cast("long") + TURN_TOKENS)
    placed = place_turns(given).checkpoint()
    system = placed.where("role = 'system'").groupBy(F.col("conv_id").alias("_conv")).agg(F.min_by(F.struct("start", "tokens", "text"), "start").alias("system"))
    own = placed.join(system, F.col("conv_id").eqNullSafe(F.col("_conv")), "left").drop("_conv")
    # Half of what is left: a span ends in one such cell, and its first turn may begin in the one before.
    cell = F.greatest(F.lit(1), F.floor((F.lit(budget - history) - F.coalesce("system.tokens", F.lit(0))) / 2))
    span = F.floor((F.col("end") - 1) / cell) * 2 + (F.col("tokens") <= cell).cast("int")
    own = own.withColumn("span", span)
    begins = own.groupBy("conv_id", "span").agg(F.min("start").alias("first"), F.first("system").alias("system"))
    part = lambda kind: F.struct(F.lit(kind).alias("kind"), "start", "role", "text").alias("part")
    kept = begins.where("system.start < first").select("conv_id", "span", "system.start", F.lit("system").alias("role"), "system.text")
    # A turn is history of the spans that begin within so many tokens of its start: look in two cells of that length.
    near = max(1, history)
    later = begins.select(F.col("conv_id").alias("_conv"), "span", "first", F.col("system.start").alias("_system"), F.floor(F.col("first") / near).alias("_near"))
    reach = placed.where(F.col("tokens") <= history).withColumn("_cell", F.explode(F.array(F.floor(F.col("end") / near), F.floor(F.col("end") / near) + 1)))
    meets = F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("_cell") == F.col("_near"))
    told = reach.join(later, meets).where((F.col("end") <= F.col("first")) & (F.col("start") >= F.col("first") - history) & ~F.col("start").eqNullSafe(F.col("_system")))
    parts = own.select("conv_id", "span", part(2)).unionByName(kept.select("conv_id", "span", part(0))).unionByName(told.select("conv_id", "span", part(1)))
    texts = parts.groupBy("conv_id", "span").agg(F.sort_array(F.collect_list("part")).alias("parts"))
    return _write(texts)


def _write(texts: DataFrame) -> DataFrame:
    """Join the parts of each text and say where its targets are."""
    head = lambda x: F.concat(F.lit(OPEN), escape(x["role"]), F.lit(BETWEEN))
    ready = texts.withColumn("parts", F.transform("parts", lambda x: F.struct(
        head(x).alias("head"), escape(x["text"]).alias("body"), ((x["kind"] == 2) & (x["role"] == "assistant")).alias("learn"), (x["kind"] < 2).alias("again"))))
    ready = ready.withColumn("formatted", F.concat_ws("", F.transform("parts", lambda x: F.concat(x["head"], x["body"], F.lit(CLOSE)))))
    none = F.array().cast("array<struct<start:int,length:int>>")
    begin = F.struct(F.lit(1).alias("at"), none.alias("loss"))

    def step(state: Column, x: Column) -> Column:
        body = state["at"] + F.length(x["head"])
        target = F.array(F.struct(body.alias("start"), F.length(x["body"]).alias("length")))
        return F.struct((body + F.length(x["body"]) + len(CLOSE)).alias("at"), F.when(x["learn"], F.concat(state["loss"], target)).otherwise(state["loss"]).alias("loss"))

    return ready.select(
        "conv_id", "span", "formatted",
        F.aggregate("parts", begin, step, lambda state: state["loss"]).alias("loss"),
        F.size(F.filter("parts", lambda x: x["again"])).alias("repeated"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text again, as an array of (role, text)."""
    whole = F.split(formatted, CLOSE)
    return F.transform(F.slice(whole, 1, F.size(whole) - 1), lambda x: F.struct(
        unescape(F.substring_index(F.substr(x, F.lit(len(OPEN) + 1)), BETWEEN, 1)).alias("role"),
        unescape(F.substr(x, F.instr(x, F.lit(BETWEEN)) + len(BETWEEN))).alias("text")))


def digest_conversations(windows: DataFrame) -> DataFrame:
    """What the formatted texts of each conversation hold, read back from them.

    Returns conv_id, n_turns, turns_sha256 (role, line feed, text, line feed of each turn),
    loss_chars, loss_sha256 (all text to learn from) and formatted_chars.
    """
    new = F.expr("slice(turns, repeated + 1, size(turns))")
    said = windows.withColumn("turns", read_turns(F.col("formatted"))).withColumn("turns", new).select(
        "conv_id", F.length("formatted").cast("long").alias("n"), F.size("turns").cast("long").alias("turns_n"),
        F.struct("span",
            F.concat_ws("", F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))).alias("turns"),
            F.concat_ws("", F.transform("loss", lambda m: unescape(F.substr(F.col("formatted"), m["start"], m["length"])))).alias("loss")).alias("said"))
    whole = said.groupBy("conv_id").agg(F.sum("turns_n").alias("n_turns"), F.sum("n").alias("formatted_chars"), F.sort_array(F.collect_list("said")).alias("said"))
    joined = lambda name: F.concat_ws("", F.col(f"said.{name}"))
    return whole.select("conv_id", "n_turns", F.sha2(joined("turns").cast("binary"), 256).alias("turns_sha256"),
        F.length(joined("loss")).cast("long").alias("loss_chars"), F.sha2(joined("loss").cast("binary"), 256).alias("loss_sha256"), "formatted_chars")
