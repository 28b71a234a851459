"""Format conversations as training examples: one per reply, with all earlier turns as context.

A turn is serialized as ``<turn>role<text>text</turn>``. Roles and texts are escaped by doubling
backslashes and inserting one after the ``<`` of any marker, which prevents turn injection and
keeps the format reversible. Only built-in Spark functions are used.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm.columns import sanitize_text
from footfall.sources.scratch import materialize

OPEN, SEPARATOR, CLOSE = MARKERS = "<turn>", "<text>", "</turn>"


def expand_replies(
    turns: DataFrame,
    target_role: str = "assistant",
    keep_unanswered: bool = False,
    turns_per_task: int = 512,
) -> DataFrame:
    """Build one example per reply from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Each example has ``conv_id``, ``n_turns``, the formatted ``text`` and a loss mask covering the
    text of its last turn: ``loss_length`` code points from the zero-based offset ``loss_start``.
    ``is_whole`` flags an example that contains all turns. With ``keep_unanswered``, a conversation
    that does not end in a reply also gets such an example, with an empty mask.

    Null roles and texts are treated as empty. Rows are ordered by turn (nulls last), then by role
    and text, and duplicate rows count as separate turns. Rows with a null ``conv_id`` form one
    conversation. Other columns are ignored, empty input gives no examples and nothing is truncated.

    Texts are shuffled once. Each conversation is formatted in full and its examples are sliced
    from it lazily, so a task holds no more than the longest example, which must fit Spark's 2 GB
    string limit. Output size is quadratic in the number of turns, so conversations with more than
    ``turns_per_task`` turns have their examples distributed across tasks, identified by ``part``.
    """
    partition_keys = "conv_id", "part"
    turn_window = Window.partitionBy(*partition_keys).orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    cumulative_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    template = (
        F.lit(OPEN),
        escape(F.col("role")),
        F.lit(SEPARATOR),
        "body",
        F.lit(CLOSE),
    )
    turns_with_offsets = (
        _split_long_conversations(turns, turns_per_task)
        .withColumn("n_turns", F.row_number().over(turn_window))
        .withColumn("body", escape(F.col("text")))
        .withColumn("formatted", F.concat(*template))
        .withColumn("end", F.sum(F.length("formatted")).over(cumulative_window))
    )
    reply_span = F.struct("n_turns", "end", F.length("body").alias("loss_length"))
    formatted_turns = F.sort_array(F.collect_list(F.struct("n_turns", "formatted")))[
        "formatted"
    ]
    is_reply = (F.col("role") == target_role) & F.expr("n_turns % parts <=> part")
    conversations = turns_with_offsets.groupBy(*partition_keys, "parts").agg(
        F.array_join(formatted_turns, "").alias("transcript"),
        F.collect_list(F.when(is_reply, reply_span)).alias("cuts"),
        F.max(reply_span.withField("loss_length", F.lit(0))).alias("whole"),
    )
    spans, full_span = F.col("cuts"), F.col("whole")
    if keep_unanswered:
        is_answered = F.array_contains(spans["n_turns"], full_span["n_turns"])
        needs_full_span = F.expr("whole.n_turns % parts <=> part") & ~is_answered
        spans = F.when(needs_full_span, F.array_append(spans, full_span)).otherwise(
            spans
        )
    return conversations.select(
        *partition_keys, "transcript", full_span, F.inline(spans)
    ).select(
        *partition_keys,
        "n_turns",
        F.substring("transcript", 1, F.col("end")).alias("text"),
        (F.col("end") - len(CLOSE) - F.col("loss_length")).alias("loss_start"),
        F.col("loss_length").cast("long"),
        (F.col("n_turns") == full_span["n_turns"]).alias("is_whole"),
    )


def escape(text: Column) -> Column:
    """Escape backslashes and turn markers so the text contains no literal marker."""
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for marker in MARKERS:
        text = F.replace(text, F.lit(marker), F.lit(f"<\\{marker[1:]}"))
    return text


def unescape(text: Column) -> Column:
    """Reverse ``escape``."""
    return F.regexp_replace(text, r"\\(.)", "$1")


def parse_turns(text: Column) -> Column:
    """Parse a formatted conversation into an array of ``role`` and ``text`` structs."""

    def parse_turn(turn: Column) -> Column:
        role = F.substr(F.substring_index(turn, SEPARATOR, 1), F.lit(len(OPEN) + 1))
        body = F.substring_index(turn, SEPARATOR, -1)
        return F.struct(unescape(role).alias("role"), unescape(body).alias("text"))

    return F.transform(F.array_remove(F.split(text, CLOSE), ""), parse_turn)


def audit_examples(examples: DataFrame) -> DataFrame:
    """Compute per-conversation checksums from the examples, for reconciliation with the source.

    ``n_turns`` and ``turns_sha256`` (each turn's role and text, both newline-terminated) come from
    the example containing all turns, and are null if there is none. ``loss_chars`` and
    ``loss_sha256`` cover the unescaped loss spans in turn order. ``formatted_chars`` is the total
    length of all examples.
    """
    loss_text = F.substring("text", F.col("loss_start") + 1, F.col("loss_length"))
    lines = F.transform(
        "turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))
    )
    parsed_examples = examples.select(
        "conv_id",
        "part",
        F.when(F.col("is_whole"), parse_turns(F.col("text"))).alias("turns"),
        F.struct("n_turns", unescape(loss_text).alias("text")).alias("trained"),
        F.length("text").alias("chars"),
    )

    def concat_replies(replies: Column) -> Column:
        return F.array_join(F.sort_array(replies)["text"], "")

    # Replies are shuffled again only for conversations split into multiple parts.
    replies = F.collect_list("trained")
    is_split = F.col("part").isNotNull()
    part_summaries = parsed_examples.groupBy("conv_id", "part").agg(
        F.max(F.array_size("turns")).alias("n_turns"),
        F.max(F.sha2(F.array_join(lines, ""), 256)).alias("turns_sha256"),
        F.sum(F.length("trained.text")).alias("loss_chars"),
        F.when(~is_split, F.sha2(concat_replies(replies), 256)).alias("digest"),
        F.when(is_split, replies).alias("replies"),
        F.sum("chars").alias("chars"),
    )
    combined_digest = F.sha2(concat_replies(F.flatten(F.collect_list("replies"))), 256)
    return part_summaries.groupBy("conv_id").agg(
        F.max("n_turns").cast("long").alias("n_turns"),
        F.max("turns_sha256").alias("turns_sha256"),
        F.sum("loss_chars").alias("loss_chars"),
        F.coalesce(F.max("digest"), combined_digest).alias("loss_sha256"),
        F.sum("chars").alias("formatted_chars"),
    )


def _split_long_conversations(turns: DataFrame, turns_per_task: int) -> DataFrame:
    """Replicate a long conversation's turns once per ``part``; short ones get a null ``part``."""
    shuffle_partitions = int(
        turns.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_parts = F.least(
        F.ceil(F.count("*") / turns_per_task), F.lit(shuffle_partitions)
    ).alias("parts")
    long_convs = materialize(
        turns.groupBy("conv_id")
        .agg(num_parts)
        .filter("parts > 1")
        .toDF("long", "parts")
    )
    return (
        turns.select(
            "conv_id", "turn", *[sanitize_text(c).alias(c) for c in ("role", "text")]
        )
        .join(long_convs, F.col("conv_id").eqNullSafe(F.col("long")), "left")
        .withColumn("part", F.explode_outer(F.sequence(F.lit(0), F.col("parts") - 1)))
    )
