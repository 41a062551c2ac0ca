"""Turn threads whose messages quote each other into conversations in reply order, without quotes.

Messages have the columns ``conv_id`` (the thread, topic or mailbox within which quotes are
resolved), ``turn`` (the posting order), ``role`` and ``text``; other columns are ignored.

Messages are parsed map-side, so quoted text is never shuffled. Ordering and linking use only keys
and hashes, and each message's unquoted text is joined back at the end.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortwise.llm.numbering import add_global_row_number
from cohortwise.llm.quote_parsing import split_message
from cohortwise.llm.reply_order import (
    compute_reply_order,
    touches_block_boundary,
    with_latest_candidate,
)
from cohortwise.llm.tasks import Batches, Columns, map_batches, iter_text_chunks
from cohortwise.operators.skew import keep_first, lookup_join, nulls_last
from cohortwise.sources.scratch import materialize, workspace

BLOCK_MESSAGES = 1024
CHAT_TEMPLATE = "<|im_start|>%s\n%s<|im_end|>\n"

_PARSED_SCHEMA = (
    "key struct<conv_id: bigint, turn: bigint, role: string, digest: binary>, text string, "
    "passages array<struct<level: int, passage: bigint, length: int>>"
)


def _parse_messages(batches: Batches) -> Iterator[Columns]:
    for chunk in iter_text_chunks(batches):
        texts = chunk["text"].cast(pa.binary()).fill_null(b"").to_pylist()
        unquoted, passages = zip(
            *(split_message(text.decode(errors="replace")) for text in texts)
        )
        yield {"key": chunk["key"], "text": unquoted, "passages": passages}


def _with_message_key(messages: DataFrame) -> DataFrame:
    """Return each ``text`` with a composite ``key`` shared only by duplicate rows."""
    id_columns = (F.col(name).cast("long").alias(name) for name in ("conv_id", "turn"))
    key = F.struct(*id_columns, "role", F.unhex(F.md5("text")).alias("digest"))
    return messages.select(key.alias("key"), "text")


def _deduplicate_by_key(parsed: DataFrame, column: str) -> DataFrame:
    return parsed.select("key", column).dropDuplicates(["key"])


def _find_quoted_parents(
    message_ids: DataFrame, parsed: DataFrame, block_size: int
) -> DataFrame:
    """Return the ``quoted`` parent and ``link`` type of each message that is linked by a quote."""
    passages = (
        message_ids.withColumn("thread", F.struct("key.conv_id"))
        .withColumn("may_span", touches_block_boundary(F.col("thread"), block_size))
        .join(_deduplicate_by_key(parsed, "passages"), "key")
        .select("message", "thread", "may_span", F.inline("passages"))
        .withColumn("offers", F.col("level") == 0)
    )
    overlaps = (
        with_latest_candidate(
            passages, ["thread", "passage"], block_size, F.col("may_span")
        )
        .filter(~F.col("offers") & F.col("latest").isNotNull())
        .repartition("message")
        .groupBy("message", "level", F.col("latest").alias("quoted"))
        .agg(F.sum("length").alias("length"))
    )
    sources = keep_first(
        overlaps, ["message", "level"], [F.desc("length"), F.desc("quoted")]
    )

    level_window = Window.partitionBy("message").orderBy("level")
    outer_source, outer_level = (
        F.lag(name).over(level_window) for name in ("quoted", "level")
    )
    candidate_links = sources.select(
        F.coalesce(outer_source, "message").alias("reply"),
        "quoted",
        F.when(outer_source.isNull(), "quote")
        .when(outer_level == F.col("level") - 1, "nested_quote")
        .alias("link"),
    ).filter(F.col("link").isNotNull() & (F.col("quoted") < F.col("reply")))
    best_links = keep_first(
        candidate_links, ["reply"], [F.col("link") != "quote", F.desc("quoted")]
    )
    return best_links.withColumnRenamed("reply", "message")


def _build_reply_tree(
    message_ids: DataFrame, parsed: DataFrame, block_size: int
) -> DataFrame:
    """Return each ``message`` with its ``parent`` and ``link``, both null for a thread's root."""
    roots = message_ids.groupBy("key.conv_id").agg(F.min("message").alias("message"))
    is_reply = F.col("opens").isNull()
    return (
        message_ids.select("message")
        .join(roots.select("message", F.lit(True).alias("opens")), "message", "left")
        .join(_find_quoted_parents(message_ids, parsed, block_size), "message", "left")
        .select(
            "message",
            F.when(is_reply, F.coalesce("quoted", F.col("message") - 1)).alias(
                "parent"
            ),
            F.when(is_reply, F.coalesce("link", F.lit("sequence"))).alias("link"),
        )
    )


def link_replies(messages: DataFrame, block_size: int = BLOCK_MESSAGES) -> DataFrame:
    """Strip quotes from each message, link it to its parent and assign its position in reply order.

    Returns ``conv_id``, ``position`` in reply order, ``turn``, ``role``, ``text``, ``depth``,
    ``reply_to`` (the parent's position) and ``link``, which records how the parent was inferred:

    ``quote``         the message quotes the parent, at the outermost level whose source is found;
    ``nested_quote``  a later message quotes this one, with the parent one level deeper;
    ``sequence``      no quote identifies a parent, so it defaults to the previous message.

    A passage's source is the latest earlier message in the conversation that contains it unquoted.
    Each quote level is attributed to the source with the largest overlap, or the later on a tie.

    Duplicate rows count once. Distinct messages with the same turn are all kept, in an arbitrary
    but deterministic order, and null turns sort last. A null text becomes empty, and null ids form
    one conversation. Empty input returns no rows. ``block_size`` bounds the work per task and does
    not affect the result.
    """
    posting_order = nulls_last("key.conv_id", "key.turn", "key.role", "key.digest")
    with workspace(messages.sparkSession, "replies") as scratch:
        parsed = scratch.table(
            map_batches(_with_message_key(messages), _parse_messages, _PARSED_SCHEMA)
        )
        message_ids = add_global_row_number(
            parsed.select("key").distinct(), posting_order, "message", scratch
        )
        tree = scratch.table(_build_reply_tree(message_ids, parsed, block_size))
        order = scratch.table(
            compute_reply_order(tree.select("message", "parent"), block_size, scratch)
        )
        parents = order.select(
            F.col("message").alias("answered"), F.col("position").alias("at")
        )
        replies = (
            tree.withColumn("answered", F.coalesce("parent", "message"))
            .transform(lookup_join, parents, "answered")
            .withColumn("reply_to", F.when(F.col("parent").isNotNull(), F.col("at")))
            .join(order, "message")
            .join(message_ids, "message")
            .join(_deduplicate_by_key(parsed, "text"), "key")
            .select("*", "key.*")
            .select(
                "conv_id",
                "position",
                "turn",
                "role",
                "text",
                "depth",
                "reply_to",
                "link",
            )
        )
        return materialize(replies, "replies")


def format_chats(
    replies: DataFrame, template: str = CHAT_TEMPLATE, part_messages: int = 256
) -> DataFrame:
    """Render the output of ``link_replies`` as chats, applying ``template`` to each role and text.

    Returns ``conv_id``, ``part``, ``n_messages``, ``n_quote_links``, the ``turns`` in reply order
    and the ``text``. Conversations are split into parts of at most ``part_messages`` messages.
    Messages with no unquoted text are counted but not rendered; a null role renders as "unknown".
    """
    rendered = F.format_string(template, F.coalesce("role", F.lit("unknown")), "text")
    message = F.struct(
        "position", "turn", F.when(F.col("text") != "", rendered).alias("spoken")
    )
    return (
        replies.groupBy(
            "conv_id", F.floor(F.col("position") / part_messages).alias("part")
        )
        .agg(
            F.count("*").alias("n_messages"),
            F.count_if(F.col("link") != "sequence").alias("n_quote_links"),
            F.sort_array(F.collect_list(message)).alias("messages"),
        )
        .withColumns(
            {
                "turns": F.col("messages.turn"),
                "text": F.array_join("messages.spoken", ""),
            }
        )
        .drop("messages")
    )
