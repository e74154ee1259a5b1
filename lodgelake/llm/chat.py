"""Format conversations into training windows of a limited number of tokens.

Prefix sums of the turns' tokens cut a conversation between turns. Every window
starts with the conversation's system turn and the last turns of the window
before; these repeat, so only new assistant turns are under the loss mask.
All steps are DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lodgelake.operators.relational import null_safe_inner_join

TURN_START, TURN_SEPARATOR, TURN_END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
TURN = r"(?s)<\|im_start\|>(.*?)<\|im_sep\|>(.*?)<\|im_end\|>"
# What follows the first character of a control string: those of this template and of other common ones.
CONTROL_REST = r"(?:\|\w*\|>|/?s>|/?INST\]|</?SYS>>)"
TOKEN = r"(?U)\w+|[^\w\s]"
CHUNK_TURNS = 256


def escape(text: Column) -> Column:
    """Break every control string in `text` with a backslash after its first character."""
    return F.regexp_replace(text, rf"([<\[])(?=\\*{CONTROL_REST})", r"$1\\")


def unescape(text: Column) -> Column:
    """Undo `escape`, also where a text had such backslashes itself."""
    return F.regexp_replace(text, rf"([<\[])\\(?=\\*{CONTROL_REST})", "$1")


def count_tokens(text: Column) -> Column:
    """Words and single marks: close to, and cheaper than, a tokenizer's count."""
    return F.regexp_count(text, F.lit(TOKEN))


def _turns(conversations: DataFrame, budget: int, history: int) -> DataFrame:
    """Every turn as formatted, with the window that its prefix sum of tokens puts it in.

    Sums run within chunks of turn numbers first and then over the chunks, so
    one long conversation is no single task's work.
    """
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    head = F.concat(F.lit(TURN_START), escape("role"), F.lit(TURN_SEPARATOR))
    turns = (conversations.select("conv_id", "turn", text("role").alias("role"), text("text").alias("text"))
             .withColumn("body", escape(F.col("text"))).withColumn("head", head)
             .withColumn("piece", F.concat("head", "body", F.lit(TURN_END)))
             .withColumn("tokens", count_tokens(F.col("piece")))
             .withColumn("chunk", F.coalesce(F.floor(F.col("turn") / CHUNK_TURNS), F.lit(-1))))
    order = F.struct("turn", "role", "text")
    opening = F.min(F.struct("turn", "role", F.when(F.col("role") == "system", F.col("tokens")).alias("tokens")))
    chunks = turns.groupBy("conv_id", "chunk").agg(F.sum("tokens").alias("all"), opening.alias("opening"))
    earlier = Window.partitionBy("conv_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("conv_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, 0)
    chunks = chunks.select("conv_id", "chunk", F.coalesce(F.sum("all").over(earlier), F.lit(0)).alias("before_chunk"),
                           F.coalesce(F.first("opening").over(whole)["tokens"], F.lit(0)).alias("system_tokens"))
    in_chunk = Window.partitionBy("conv_id", "chunk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    turns = null_safe_inner_join(turns.withColumn("before", F.coalesce(F.sum("tokens").over(in_chunk), F.lit(0))),
                                 chunks, ["conv_id", "chunk"])
    # Turns that start within half the room take at most all of it; a longer turn stands alone.
    half = F.greatest(F.floor((F.lit(budget - history) - F.col("system_tokens")) / 2), F.lit(1))
    window = 2 * F.floor((F.col("before_chunk") + F.col("before")) / half) + (F.col("tokens") > half).cast("int")
    return turns.select("conv_id", window.alias("window"), F.struct(
        "turn", "role", "text", "piece", "tokens", F.length("head").alias("text_start"),
        F.length("body").alias("text_length")).alias("turn"))


def format_windows(conversations: DataFrame, budget: int = 2048, history: int = 256, history_turns: int = 2) -> DataFrame:
    """One row per window: conv_id, window, text, n_repeated, loss_spans.

    `conversations` has conv_id, turn, role and text; other columns are not
    read. A window has at most `budget` tokens unless one turn alone has more.
    Its first `n_repeated` turns were in earlier windows: a system turn that
    opened the conversation, then up to `history_turns` turns of at most
    `history` tokens together. `loss_spans` has start and length, in
    characters of `text`, of each new assistant text.

    NULL roles and texts are empty; NULL turn numbers come first; turns with
    the same number stay apart, ordered by role and text; repeated rows are
    turns of their own; rows without a conv_id form one conversation.
    """
    turns = F.sort_array(F.collect_list("turn"))
    windows = _turns(conversations, budget, history).groupBy("conv_id", "window").agg(turns.alias("turns"))
    ordered = Window.partitionBy("conv_id").orderBy("window")
    last = F.slice("turns", F.greatest(F.size("turns") - history_turns + 1, F.lit(1)), history_turns)
    tokens = lambda turns: F.aggregate(turns, F.lit(0).cast("long"), lambda n, t: n + t["tokens"])
    # A turn is repeated if it and all after it have room, so no answer follows a gap.
    tail = F.filter(last, lambda t, i: tokens(F.slice(last, i + 1, history_turns)) <= history)
    opening = F.first(F.filter(F.slice("turns", 1, 1), lambda t: t["role"] == "system")).over(ordered)
    windows = windows.select("conv_id", "window", "turns", F.row_number().over(ordered).alias("number"),
                             opening.alias("system"), F.lag(tail).over(ordered).alias("tail"))
    none = F.slice("turns", 1, 0)
    # Where the window before was the system turn and little else, its tail holds that turn too.
    tail = F.filter("tail", lambda t: (F.size("system") == 0) | (t != F.get("system", F.lit(0))))
    repeated = F.when(F.col("number") > 1, F.concat("system", F.coalesce(tail, none))).otherwise(none)
    windows = windows.withColumn("repeated", repeated)
    lengths = lambda ts: F.aggregate(ts, F.lit(0), lambda n, t: n + F.length(t["piece"]))
    start = F.struct(lengths(F.col("repeated")).alias("at"),
                     F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def add(done: Column, turn: Column) -> Column:
        span = F.struct((done["at"] + turn["text_start"]).alias("start"), turn["text_length"].alias("length"))
        return F.struct((done["at"] + F.length(turn["piece"])).alias("at"),
                        F.when(turn["role"] == "assistant", F.concat(done["spans"], F.array(span)))
                        .otherwise(done["spans"]).alias("spans"))

    return windows.select("conv_id", "window",
                          F.array_join(F.transform(F.concat("repeated", "turns"), lambda t: t["piece"]), "").alias("text"),
                          F.size("repeated").alias("n_repeated"),
                          F.aggregate("turns", start, add)["spans"].alias("loss_spans"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Every conversation as its formatted windows give it back, in digests."""
    read = F.arrays_zip(F.regexp_extract_all("text", F.lit(TURN), F.lit(1)).alias("role"),
                        F.regexp_extract_all("text", F.lit(TURN), F.lit(2)).alias("text"))
    new = F.slice(read, F.col("n_repeated") + 1, F.greatest(F.size(read) - F.col("n_repeated"), F.lit(0)))
    windows = format_windows(conversations).select("conv_id", F.struct(
        "window", F.transform(new, lambda t: F.concat(unescape(t["role"]), F.lit("\n"), unescape(t["text"]), F.lit("\n"))).alias("turns"),
        F.transform("loss_spans", lambda s: unescape(F.substring("text", s["start"] + 1, s["length"]))).alias("targets"),
        F.length("text").alias("chars")).alias("w"))
    whole = windows.groupBy("conv_id").agg(F.sort_array(F.collect_list("w")).alias("w"))
    loss = F.array_join(F.flatten("w.targets"), "")
    return whole.select("conv_id", F.size(F.flatten("w.turns")).cast("long").alias("n_turns"),
                        F.sha2(F.array_join(F.flatten("w.turns"), ""), 256).alias("turns_sha256"),
                        F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"),
                        F.aggregate("w.chars", F.lit(0).cast("long"), lambda n, c: n + c).alias("formatted_chars"))
