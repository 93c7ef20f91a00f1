"""Dictionary reports: word matches, active periods, and the impact of proposed edits."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatsieve.functions.arrays import prefix_scan
from chatsieve.functions.clock import day_of, time_bucket, week_start
from chatsieve.functions.text import (
    count_substring,
    mask_sequentially,
    utf16_length,
    word_pattern,
)
from chatsieve.operators.blocking import drop_blocked_as_of
from chatsieve.operators.changelog import get_latest_by_key
from chatsieve.operators.dictionary import (
    Dictionary,
    get_active_words,
    is_active,
    build_word_history,
)
from chatsieve.operators.joins import skewed_join
from chatsieve.operators.ordered import SlicedOrder, top_n_per_key, with_preceding
from chatsieve.operators.verdicts import with_labels
from chatsieve.sources.workspace import materialize


def word_hit_counts(messages: DataFrame, word_log: DataFrame) -> DataFrame:
    """Count matches and replacements for each active word.

    A word with no ``containing`` messages is unused. One that is ``matched`` in fewer messages than
    contain it is shadowed by words earlier in the masking order.
    """
    words = get_active_words(word_log)
    zero_counts = words.withColumns({"occurs": F.lit(False), "value": F.lit(0)})
    return (
        Dictionary(words)
        .turns(messages.select("text"), count_substring, "bigint")
        .unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("word")
        .agg(
            F.count_if("occurs").alias("containing"),
            F.count_if(F.col("value") > 0).alias("matched"),
            F.sum("value").alias("replacements"),
        )
    )


def mask_spans(messages: DataFrame, word_log: DataFrame) -> DataFrame:
    """Return each masked span's word, with its zero-based offset and length in UTF-16 code units."""

    def find_end_offsets(text: Column, word: Column) -> Column:
        match_count = count_substring(text, word).cast("int")
        gaps = F.slice(F.split(text, word_pattern(word)), 1, match_count)
        offset_deltas = F.transform(
            gaps, lambda gap: utf16_length(gap) + utf16_length(word)
        )
        return prefix_scan(offset_deltas, lambda acc, delta: acc + delta)

    masking_steps = Dictionary.current(word_log).turns(
        messages, find_end_offsets, "array<int>"
    )
    matches = masking_steps.select("seq", "word", F.explode("value").alias("end"))
    span_length = utf16_length(F.col("word"))
    start = F.col("end") - span_length
    return matches.select(
        "seq", "word", start.alias("start_unit"), span_length.alias("units")
    )


def word_periods(messages: DataFrame, word_log: DataFrame) -> DataFrame:
    """Count the messages containing a word during each period in which it was forbidden."""
    periods = (
        build_word_history(word_log.filter(F.col("word") != ""))
        .periods(is_active())
        .drop("flag")
    )
    periods = materialize(periods, "word-spans")
    return (
        Dictionary(periods, at="ts")
        .occurrences(messages)
        .unionByName(periods, allowMissingColumns=True)
        .groupBy(
            "word",
            F.col("valid_from").alias("active_from"),
            F.col("valid_until").alias("active_until"),
        )
        .agg(F.count("text").alias("messages"))
    )


def word_proposal_impact(
    proposals: DataFrame, word_log: DataFrame, messages: DataFrame
) -> DataFrame:
    """Count the messages and senders that each pending edit would affect if applied alone.

    All edits are evaluated in one pass: a text is re-masked only for edits in its ``shortlist``.
    """
    latest_proposals = get_latest_by_key(proposals, "word", "flag").select(
        "word", is_active().alias("wanted")
    )
    entries = (
        get_active_words(word_log)
        .withColumn("active", F.lit(True))
        .join(latest_proposals, "word", "full")
        .fillna(False, "active")
        .select(
            "word",
            "active",
            F.col("wanted").eqNullSafe(~F.col("active")).alias("edited"),
        )
        .filter(F.col("active") | F.col("edited"))
    )
    entries = materialize(entries, "proposed-words")

    def changes_masked_text(edit: Column) -> Column:
        entries_after_edit = F.filter(
            "shortlist", lambda entry: entry["active"] != (entry == edit)
        )
        return edit["edited"] & (
            mask_sequentially(F.col("text"), entries_after_edit) != F.col("masked_now")
        )

    current_masked_text = mask_sequentially(
        F.col("text"), F.filter("shortlist", lambda entry: entry["active"])
    )
    has_edited_entry = F.exists("shortlist", lambda entry: entry["edited"])
    affected_messages = (
        Dictionary(entries)
        .shortlist(messages)
        .withColumn("masked_now", F.when(has_edited_entry, current_masked_text))
        .select("seq", "sender", F.inline(F.filter("shortlist", changes_masked_text)))
    )
    change_type = F.when(F.col("active"), "deactivate").otherwise("activate")
    return (
        affected_messages.unionByName(
            entries.filter("edited"), allowMissingColumns=True
        )
        .groupBy("word", change_type.alias("change"))
        .agg(
            F.count("seq").alias("messages"),
            F.count_distinct("sender").alias("senders"),
        )
    )


def word_ban_effect(
    messages: DataFrame, word_log: DataFrame, window: timedelta = timedelta(weeks=1)
) -> DataFrame:
    """Compare each word's usage in the ``window`` before and after it was first forbidden."""
    banned_at = F.col("banned_at")
    bans = materialize(
        build_word_history(word_log)
        .versions()
        .filter(is_active() & (F.col("word") != ""))
        .groupBy("word")
        .agg(F.min("valid_from").alias("banned_at"))
        .withColumns(
            {"valid_from": banned_at - window, "valid_until": banned_at + window}
        ),
        "bans",
    )
    usage_counts = (
        Dictionary(bans, at="ts")
        .occurrences(messages)
        .groupBy("word")
        .agg(
            F.count_if(F.col("ts") < banned_at).alias("uses_before"),
            F.count_if(F.col("ts") >= banned_at).alias("uses_after"),
        )
    )

    boundaries = F.explode(F.array("valid_from", "banned_at", "valid_until")).alias(
        "ts"
    )
    count_at_ban = F.max(F.when(F.col("ts") == banned_at, F.col("earlier")))
    totals = (
        _count_earlier_messages(bans.select("word", "banned_at", boundaries), messages)
        .groupBy("word", "banned_at")
        .agg(
            (count_at_ban - F.min("earlier")).alias("total_before"),
            (F.max("earlier") - count_at_ban).alias("total_after"),
        )
        .filter((F.col("total_before") > 0) & (F.col("total_after") > 0))
    )
    rate_ratio = F.try_divide(
        F.col("uses_after") / F.col("total_after"),
        F.col("uses_before") / F.col("total_before"),
    )
    return (
        totals.join(usage_counts, "word", "left")
        .fillna(0)
        .withColumn("rate_ratio", rate_ratio)
    )


def daily_top_words(
    messages: DataFrame, block_log: DataFrame, word_log: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each day's top masked words by delivered message count, with the prior day's count."""
    # Filter to matches first so the block lookup only processes a small set of narrow rows.
    matches = (
        Dictionary.as_of(word_log)
        .turns(messages, F.contains, "boolean")
        .filter("value")
    )
    daily_counts = (
        drop_blocked_as_of(
            matches.select("ts", "sender", "receiver", "word"), block_log
        )
        .groupBy(day_of(F.col("ts")).alias("sent_on"), "word")
        .agg(F.count("*").alias("messages"))
    )
    previous_day_window = (
        Window.partitionBy("word").orderBy(F.unix_date("sent_on")).rangeBetween(-1, -1)
    )
    previous_count = F.coalesce(F.sum("messages").over(previous_day_window), F.lit(0))
    with_previous = daily_counts.withColumn("previous_messages", previous_count)
    return top_n_per_key(
        with_previous, ["sent_on"], [F.desc("messages"), F.asc("word")], top_n
    ).select("sent_on", "place", "word", "messages", "previous_messages")


def dictionary_vs_reviews(
    messages: DataFrame, word_log: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Compute weekly precision and recall of point-in-time masking against moderator verdicts."""
    flagged = F.col("is_masked")
    abusive = F.col("abusive")
    true_positives = F.col("caught")
    return (
        with_labels(Dictionary.as_of(word_log).flag(messages), reviews)
        .groupBy(week_start(F.col("ts")).alias("week_start"))
        .agg(
            F.count_if(flagged & abusive).alias("caught"),
            F.count_if(flagged & ~abusive).alias("false_alarms"),
            F.count_if(~flagged & abusive).alias("missed"),
            F.count_if(~flagged & ~abusive).alias("clean"),
        )
        .withColumn(
            "flag_precision",
            F.try_divide(true_positives, true_positives + F.col("false_alarms")),
        )
        .withColumn(
            "flag_recall",
            F.try_divide(true_positives, true_positives + F.col("missed")),
        )
    )


def _count_earlier_messages(cutoffs: DataFrame, messages: DataFrame) -> DataFrame:
    """Add an ``earlier`` column with the number of messages sent before each cutoff's ``ts``.

    Messages are pre-aggregated by minute, and by exact timestamp only in minutes that contain a
    cutoff. A running total over those counts and the cutoffs then resolves all cutoffs at once.
    """
    minute = time_bucket(F.col("ts"), timedelta(minutes=1)).alias("minute")
    cutoff_minutes = cutoffs.select(minute, F.lit(True).alias("is_marked")).distinct()
    exact_ts = F.when(F.col("is_marked"), F.col("ts"))
    counts = (
        skewed_join(messages.select("ts", minute), cutoff_minutes, "minute", how="left")
        .groupBy("minute", exact_ts)
        .agg(F.min("ts").alias("ts"), F.count("*").alias("sent"))
        .select("ts", "sent")
    )
    timeline = cutoffs.withColumn("sent", F.lit(0)).unionByName(
        counts, allowMissingColumns=True
    )
    cutoffs_first = SlicedOrder.by_time("ts", "sent")
    return (
        with_preceding(timeline, "earlier", F.sum, F.col("sent"), [], cutoffs_first)
        .filter(F.col("sent") == 0)
        .select(*cutoffs.columns, F.coalesce("earlier", F.lit(0)).alias("earlier"))
    )
