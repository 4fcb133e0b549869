"""Reconstruct conversations from messages that quote each other, such as email and forum threads.

Each message is parsed into blocks by quote level (``>``, ``> >`` and so on), and each block into
hashed passages (see ``quote_parsing``). Joining quoted passages to their source messages identifies
the parent of each reply, even if the quote was truncated or rewrapped. Quotes whose source is in
the conversation are then stripped, and each reply is ordered after its parent.

Ordering and linking use only keys and hashes. The text is joined back once, at the end.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starweave.llm.batches import map_text_batches
from starweave.llm.bloom import BloomFilter
from starweave.llm.quote_parsing import QUOTE_LINE_PATTERN, parse_message, strip_quotes
from starweave.llm.reply_order import NO_PARENT, depth_first_positions
from starweave.llm.tables import store, text_or_empty
from starweave.plans.ranking import number_rows
from starweave.plans.skew import ROWS_PER_SALT, salted_join, lookup

CHAT_TEMPLATE = "<|im_start|>%s\n%s<|im_end|>\n"
UNKNOWN_ROLE = "unknown"
MESSAGES_PER_PART = 256

_TEMPLATE_MARKER = re.compile(r"<[^<>%\s]+>|\[[^][%\s]+]")
_MESSAGE = ["thread", "number"]
_PASSAGE = ["thread", "hash"]
_KIND = ["thread", "kind"]
_PART_KEYS = ["thread", "part"]
# A passage with more sources than this in its thread is boilerplate (the ``stock`` column).
# The threshold only affects performance, not results.
_BOILERPLATE_SOURCE_THRESHOLD = 16


def link_replies(messages: DataFrame, follow_previous: bool = True) -> DataFrame:
    """Return one row per message, with quote-stripped ``text`` and its ``position`` in reply order.

    ``messages`` must have ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    Messages get a zero-based ``number`` within their conversation, ordered by turn. ``parent`` is
    the number of the earlier message quoted at the shallowest level; ties go to the longest quoted
    length, then to the latest message. ``quotes_parent`` is true if such a message was found.
    Otherwise the parent is the previous message, or the message starts a new tree if
    ``follow_previous`` is false. ``quote_depth`` is the message's maximum quote level. A quote is
    stripped only if earlier messages contain all its words, so no text is lost.

    Duplicate rows are dropped. Null turns sort last, and ties on turn are broken by role and text
    hash. Null text is treated as empty, null roles are preserved, and messages with a null
    ``conv_id`` form one conversation. Texts and conversations can be of any length. Empty input
    produces empty output.
    """
    keyed_df = _add_message_key(messages)
    positions_df, has_duplicates = _resolve_reply_positions(keyed_df, follow_previous)
    joined_df = lookup(keyed_df, positions_df.filter("copies = 1"), "key")
    if has_duplicates:
        joined_df = joined_df.union(
            lookup(keyed_df, positions_df.filter("copies > 1"), "key").distinct()
        )
    return joined_df.select(
        F.col("thread.id").alias("conv_id"), *_message_columns(positions_df)
    )


def format_conversations(
    linked_df: DataFrame,
    messages_per_part: int = MESSAGES_PER_PART,
    template: str = CHAT_TEMPLATE,
) -> DataFrame:
    """Render the output of :func:`link_replies` as training ``text``, split into bounded parts.

    ``template`` is formatted with role and text. To stop a message from injecting a turn, any
    template markers it contains (in angle or square brackets) are escaped with a backslash after
    their first character, and line breaks in roles are replaced with spaces. A null role is
    rendered as ``unknown``. ``turns`` and ``parents`` have one entry per message in the part, in
    order and including nulls. Empty input produces empty output.
    """
    thread = F.struct(F.col("conv_id").alias("id"))
    parts_df = linked_df.withColumns(
        {"thread": thread, "part": _part_index(messages_per_part)}
    )
    return _render_parts(parts_df, template)


def rebuild_conversations(
    messages: DataFrame,
    follow_previous: bool = True,
    messages_per_part: int = MESSAGES_PER_PART,
    template: str = CHAT_TEMPLATE,
) -> DataFrame:
    """Run :func:`link_replies` and :func:`format_conversations` in one step, with the same result.

    Each text is shuffled once, directly to the task that renders its part, and is joined to its
    position there. Only the keys of messages beyond the first part are joined to the texts
    beforehand, which costs a second shuffle if there are too many for Spark to broadcast. Duplicate
    rows are dropped before they are collected into arrays.
    """
    part_index = _part_index(messages_per_part)
    keyed_df = _add_message_key(messages)
    positions_df = _resolve_reply_positions(keyed_df, follow_previous)[0].withColumn(
        "part", part_index
    )
    later_parts_df = store(positions_df.filter("part > 0").select("key", "part"))
    assigned_df = (
        lookup(keyed_df, later_parts_df, "key", "left")
        .fillna({"part": 0})
        .select("*", "key.thread")
    )

    def collect_by_part(
        df: DataFrame, columns: list[str], output_col: str
    ) -> DataFrame:
        entries = F.sort_array(F.collect_set(F.struct("key", *columns)))
        return df.groupBy(*_PART_KEYS).agg(entries.alias(output_col))

    metadata_cols = [
        name for name in positions_df.columns if name not in ("key", *_PART_KEYS)
    ]
    # Both sides are already partitioned by part; use a sort-merge join so the texts don't move.
    part_positions_df = collect_by_part(positions_df, metadata_cols, "places").hint(
        "merge"
    )
    parts_df = collect_by_part(assigned_df, ["text"], "texts").join(
        part_positions_df, _PART_KEYS
    )
    # Both arrays contain the same keys in the same order.
    zipped_df = parts_df.select(*_PART_KEYS, F.inline(F.arrays_zip("texts", "places")))
    texts_df = zipped_df.select(
        *_PART_KEYS, "texts.*", *(f"places.{name}" for name in metadata_cols)
    )
    return _render_parts(
        texts_df.select(*_PART_KEYS, *_message_columns(positions_df)), template
    )


def _add_message_key(messages: DataFrame) -> DataFrame:
    """Return each ``text`` with a ``key`` that identifies the message and sorts by turn."""
    text = F.make_valid_utf8(text_or_empty("text"))
    key = F.struct(
        F.struct(F.col("conv_id").cast("long").alias("id")).alias("thread"),
        F.col("turn").isNull().alias("undated"),
        F.col("turn").cast("long").alias("turn"),
        F.col("role").cast("string").alias("role"),
        F.xxhash64(text).alias("text_hash"),
    )
    return messages.select(key.alias("key"), text.alias("text"))


def _resolve_reply_positions(
    keyed_df: DataFrame, follow_previous: bool
) -> tuple[DataFrame, bool]:
    """Return each distinct key's ``parent`` and ``position``, and whether any key is duplicated."""
    may_quote = F.bool_or(
        F.col("text").contains(">") & F.col("text").rlike(QUOTE_LINE_PATTERN)
    )
    keys_df = store(
        keyed_df.groupBy("key").agg(
            F.count("*").alias("copies"), may_quote.alias("quoting")
        )
    )
    numbered_df = store(
        number_rows(keys_df.select("*", "key.thread"), ["key"], ["thread"], "number")
    )
    has_quotes, has_duplicates = keys_df.agg(
        F.bool_or("quoting"), F.max("copies") > 1
    ).first()

    default_parent = (
        F.col("number") - 1 if follow_previous else F.lit(NO_PARENT).cast("long")
    )
    if has_quotes:
        return (
            _assign_parents(
                numbered_df, _passages(keyed_df, numbered_df), default_parent
            ),
            has_duplicates,
        )
    default_cols = {
        "parent": default_parent,
        "quotes_parent": F.lit(False),
        "quote_depth": F.lit(0),
    }
    return numbered_df.withColumns({"position": F.col("number"), **default_cols}), bool(
        has_duplicates
    )


def _message_columns(positions_df: DataFrame) -> list[Column | str]:
    """Return the output columns for texts that have been joined to ``positions_df``."""
    text = (
        _strip_known_quotes("text", "known")
        if "known" in positions_df.columns
        else F.col("text")
    )
    return [
        *("position", "number", "key.turn", "key.role", text.alias("text")),
        F.nullif("parent", F.lit(NO_PARENT)).alias("parent"),
        *("quotes_parent", "quote_depth"),
    ]


def _part_index(messages_per_part: int) -> Column:
    if messages_per_part < 1:
        raise ValueError("messages_per_part must be positive")
    return F.floor(F.col("position") / messages_per_part)


def _render_parts(linked_df: DataFrame, template: str) -> DataFrame:
    fields = F.translate(F.coalesce("role", F.lit(UNKNOWN_ROLE)), "\r\n", "  "), F.col(
        "text"
    )
    for marker in dict.fromkeys(_TEMPLATE_MARKER.findall(template)):
        escaped = f"{marker[0]}\\{marker[1:]}"
        fields = [F.replace(field, F.lit(marker), F.lit(escaped)) for field in fields]
    rendered = F.format_string(template, *fields)
    message = F.struct("position", "turn", "parent", rendered.alias("rendered"))
    grouped_by_part = linked_df.groupBy(*_PART_KEYS)
    return grouped_by_part.agg(
        F.count("*").alias("n_messages"),
        F.count_if("quotes_parent").alias("n_linked"),
        F.sort_array(F.collect_list(message)).alias("messages"),
    ).select(
        F.col("thread.id").alias("conv_id"),
        *("part", "n_messages", "n_linked"),
        F.col("messages.turn").alias("turns"),
        F.col("messages.parent").alias("parents"),
        F.array_join("messages.rendered", "").alias("text"),
    )


def _passages(keyed_df: DataFrame, numbered_df: DataFrame) -> DataFrame:
    """Return ``thread, number, level, hash, size`` for quoted passages and their candidate sources.

    Bloom filters on the threads that contain quotes and on the quoted hashes avoid parsing most
    unquoted text and shuffling nearly all of it.
    """
    quotes_df = store(
        _parse_passages(keyed_df.filter(F.col("text").rlike(QUOTE_LINE_PATTERN)))
    )
    thread_hash = F.xxhash64("key.thread")
    filters = (
        BloomFilter.of(store(quotes_df.select(column).distinct()))
        for column in (thread_hash, "hash")
    )
    passages_df = quotes_df.union(
        _parse_passages(keyed_df.withColumn("lot", thread_hash), *filters)
    ).distinct()
    return store(
        lookup(passages_df, numbered_df, "key").select(
            *_MESSAGE, "level", "hash", "size"
        )
    )


def _parse_passages(
    keyed_df: DataFrame,
    thread_filter: BloomFilter | None = None,
    quote_filter: BloomFilter | None = None,
) -> DataFrame:
    """Extract quoted passages or, if both filters are given, unquoted passages that pass them."""

    def parse_batch(batch: pa.RecordBatch) -> tuple:
        if thread_filter:
            batch = batch.take(thread_filter.find(batch["lot"].to_numpy()))
        records = [
            (row_idx, passage_idx, level, *passage)
            for row_idx, text in enumerate(batch["text"].to_pylist())
            for passage_idx, (level, *passage) in enumerate(parse_message(text))
            if (level == 0) == bool(quote_filter)
        ]
        table = np.array(records, np.int64).reshape(-1, 5)
        row_idx, *columns = (
            table[quote_filter.find(table[:, 3])] if quote_filter else table
        ).T
        return batch["key"].take(row_idx), *columns

    key_type = keyed_df.schema["key"].dataType.simpleString()
    return map_text_batches(
        keyed_df,
        parse_batch,
        f"key {key_type}, place INT, level INT, hash BIGINT, size INT",
    )


def _assign_parents(
    numbered_df: DataFrame, passages_df: DataFrame, default_parent: Column
) -> DataFrame:
    """Add each message's ``parent``, ``position`` and matched quote hashes (``known``)."""
    sources_df, matched_quotes_df = _match_quotes_to_sources(passages_df)
    depths_df = passages_df.groupBy(*_MESSAGE).agg(F.max("level").alias("quote_depth"))
    known_hashes_df = matched_quotes_df.groupBy(*_MESSAGE).agg(
        F.collect_set("hash").alias("known")
    )
    for right_df in (
        _find_quoted_messages(sources_df, matched_quotes_df),
        depths_df,
        known_hashes_df,
    ):
        numbered_df = numbered_df.join(right_df, _MESSAGE, "left")
    parent_cols = {
        "parent": F.coalesce("quoted", default_parent),
        "quotes_parent": F.isnotnull("quoted"),
    }
    replies_df = store(numbered_df.withColumns(parent_cols).fillna({"quote_depth": 0}))
    return store(replies_df.join(depth_first_positions(replies_df), _MESSAGE))


def _strip_known_quotes(text_col: str, known_hashes_col: str) -> Column:
    @F.arrow_udf("STRING")
    def strip_quotes_udf(texts: pa.Array, hashes: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), hashes.to_pylist())
        return pa.array(
            [
                text and strip_quotes(text, set(known_hashes))
                for text, known_hashes in pairs
            ],
            pa.string(),
        )

    return F.coalesce(
        strip_quotes_udf(
            F.when(F.isnotnull(known_hashes_col), F.col(text_col)), known_hashes_col
        ),
        text_col,
    )


def _find_quoted_messages(
    sources_df: DataFrame, matched_quotes_df: DataFrame
) -> DataFrame:
    """Find the parent of each message that quotes earlier messages.

    A candidate's score is the total size of the quoted passages it contains, whether or not it was
    the first to use them. Boilerplate passages have many sources, so they are not joined to all of
    them. Instead, they are added to the scores of candidates that match a rare passage of the
    quote. Their remaining sources are scored only if boilerplate alone could tie or beat the best
    of those scores.
    """
    min_level = F.min("level").over(Window.partitionBy(*_MESSAGE))
    quotes_df = matched_quotes_df.withColumn("shallowest", min_level).filter(
        "level = shallowest"
    )
    quotes_df = store(quotes_df.select(*_MESSAGE, "hash", "size", "stock"))
    boilerplate_sources_df = sources_df.filter("stock").drop("stock")
    boilerplate_quotes_df = quotes_df.filter("stock")
    rare_sources_df = sources_df.filter("NOT stock").drop("stock")
    rare_scores_df = _score_sources(
        lookup(quotes_df.filter("NOT stock"), rare_sources_df, _PASSAGE).filter(
            "source < number"
        )
    )
    candidates_df = rare_scores_df.drop("size").join(boilerplate_quotes_df, _MESSAGE)
    extra_scores_df = lookup(
        candidates_df, boilerplate_sources_df, [*_PASSAGE, "source"]
    ).select(*rare_scores_df.columns)
    best_df = store(
        _select_best_source(_score_sources(rare_scores_df.union(extra_scores_df)))
    )

    upper_bounds_df = boilerplate_quotes_df.groupBy(*_MESSAGE).agg(
        F.sum("size").alias("reach")
    )
    ambiguous_df = upper_bounds_df.join(best_df, _MESSAGE, "left").filter(
        "size IS NULL OR size <= reach"
    )
    unresolved_df = store(boilerplate_quotes_df.join(ambiguous_df, _MESSAGE, "semi"))
    if not unresolved_df.isEmpty():
        best_df = _select_best_source(
            best_df.unionByName(
                _score_boilerplate_passages(unresolved_df, boilerplate_sources_df)
            )
        )
    return best_df.select(*_MESSAGE, F.col("source").alias("quoted"))


def _match_quotes_to_sources(passages_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return all (passage, ``source``) pairs, and the quotes that have an earlier source."""
    sources_df = passages_df.filter("level = 0").select(
        *_PASSAGE, F.col("number").alias("source")
    )
    sources_df = store(sources_df.distinct())
    stats_df = sources_df.groupBy(*_PASSAGE).agg(
        F.min("source").alias("first"),
        (F.count("*") > _BOILERPLATE_SOURCE_THRESHOLD).alias("stock"),
    )
    matched_quotes_df = lookup(
        passages_df.filter("level > 0"), stats_df, _PASSAGE
    ).filter("first < number")
    boilerplate_df = store(stats_df.filter("stock").drop("first"))
    return lookup(sources_df, boilerplate_df, _PASSAGE, "left").fillna(
        {"stock": False}
    ), store(matched_quotes_df)


def _score_boilerplate_passages(
    quotes_df: DataFrame, sources_df: DataFrame
) -> DataFrame:
    """Score candidate sources on boilerplate passages only.

    Sources with the same set of boilerplate passages share a signature (``kind``) and have equal
    scores, so only the latest one before the quote can be selected.
    """
    hash_sets_df = sources_df.groupBy("thread", "source").agg(
        F.collect_list("hash").alias("hashes")
    )
    hash_sets_df = store(
        hash_sets_df.withColumn("kind", F.xxhash64(F.sort_array("hashes")))
    )
    signatures_df = hash_sets_df.dropDuplicates(_KIND).select(
        *_KIND, F.explode("hashes").alias("hash")
    )
    counts_df = signatures_df.groupBy(*_PASSAGE).agg(F.count("*").alias("kinds"))
    left_df, right_df = (
        lookup(df, counts_df, _PASSAGE) for df in (quotes_df, signatures_df)
    )
    pairs_df = salted_join(left_df, right_df, _PASSAGE, "kinds", "kind")
    scores_df = store(
        pairs_df.groupBy(*_KIND, "number").agg(F.sum("size").alias("size"))
    )

    source_events_df = hash_sets_df.select(
        *_KIND, F.col("source").alias("number"), "source"
    )
    events_df = scores_df.unionByName(source_events_df, allowMissingColumns=True)
    # Bucket by message number (``page``) so a skewed signature is not processed in a single task.
    # Each bucket carries forward the latest source from the preceding buckets.
    events_df = events_df.withColumn("page", F.floor(F.col("number") / ROWS_PER_SALT))
    bucket_keys = [*_KIND, "page"]
    buckets_df = events_df.groupBy(*bucket_keys).agg(F.max("source").alias("source"))
    carryover_df = buckets_df.select(
        *bucket_keys, _latest_source(_KIND, "page").alias("inherited")
    )
    return (
        events_df.join(carryover_df, bucket_keys)
        .withColumn(
            "source", F.coalesce(_latest_source(bucket_keys, "number"), "inherited")
        )
        .filter("size IS NOT NULL AND source IS NOT NULL")
        .select(*_MESSAGE, "source", "size")
    )


def _latest_source(partition_cols: list[str], order_col: str) -> Column:
    window_spec = Window.partitionBy(*partition_cols).orderBy(order_col)
    return F.max("source").over(window_spec.rangeBetween(Window.unboundedPreceding, -1))


def _score_sources(passages_df: DataFrame) -> DataFrame:
    return passages_df.groupBy(*_MESSAGE, "source").agg(F.sum("size").alias("size"))


def _select_best_source(scores_df: DataFrame) -> DataFrame:
    best_df = scores_df.groupBy(*_MESSAGE).agg(
        F.max(F.struct("size", "source")).alias("best")
    )
    return best_df.select(*_MESSAGE, "best.source", "best.size")
