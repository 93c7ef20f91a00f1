"""Reports on masking errors: overmasked tokens and spellings that evade the dictionary."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatsieve.functions.text import ascii_lower, count_substring, letter_tokens
from chatsieve.operators.dictionary import Dictionary, get_active_words
from chatsieve.operators.joins import skewed_join
from chatsieve.operators.verdicts import with_labels
from chatsieve.sources.workspace import materialize

# Leetspeak digits and the letters they map to.
LOOK_ALIKE_DIGITS = "01345"
LOOK_ALIKE_LETTERS = "oieas"

# Shorter words produce false positives under fuzzy matching.
MIN_TARGET_LETTERS = 5


def overmasked_tokens(messages: DataFrame, word_log: DataFrame) -> DataFrame:
    """Find tokens partially masked by a substring match, which may be false positives."""
    # The array is sorted, so a token is a first occurrence if it differs from the previous one.
    tokens = F.col("tokens")
    tokens_with_first_flag = F.transform(
        tokens,
        lambda token, index: F.struct(
            token.alias("token"),
            (~token.eqNullSafe(F.get(tokens, index - 1))).alias("is_first"),
        ),
    )
    dictionary = Dictionary.current(word_log)
    vocabulary = (
        dictionary.flag(messages)
        .filter("is_masked")
        .select(F.sort_array(letter_tokens("text")).alias("tokens"))
        .select(F.inline(tokens_with_first_flag))
        .groupBy("token")
        .agg(
            F.count("*").alias("occurrences"), F.count_if("is_first").alias("messages")
        )
    )
    masked_token = F.col("masked_token")
    return (
        dictionary.mask(vocabulary, "token", into="masked_token")
        .filter((masked_token != F.col("token")) & masked_token.rlike(r"\p{L}"))
        .select("token", "masked_token", "occurrences", "messages")
    )


def mask_evasions(messages: DataFrame, word_log: DataFrame) -> DataFrame:
    """Find forbidden words that evade masking via case, digits, separators or invisible characters."""
    words = materialize(get_active_words(word_log), "words")
    targets = _targets(words).select(
        F.col("word").alias("spelled"), F.lower("word").alias("word")
    )
    normalized_text = F.translate(
        F.lower("text"), LOOK_ALIKE_DIGITS, LOOK_ALIKE_LETTERS
    )
    normalized_messages = (
        Dictionary(words)
        .mask(messages)
        .select(
            "seq", F.regexp_replace(normalized_text, r"[^\p{L}*]+", "").alias("text")
        )
    )
    return (
        Dictionary(targets)
        .occurrences(normalized_messages)
        .select(
            "seq",
            F.col("spelled").alias("word"),
            count_substring(F.col("text"), F.col("word")).alias("occurrences"),
        )
    )


def near_miss_spellings(messages: DataFrame, word_log: DataFrame) -> DataFrame:
    """Find unmasked tokens at Levenshtein distance 1 from a forbidden word.

    Two such strings are equal after deleting at most one letter from each, so joining on deletion
    variants finds every pair without a cross join of the vocabulary and the dictionary.
    """
    words = materialize(get_active_words(word_log), "words")
    targets = _targets(words).withColumn("target", ascii_lower("word"))
    message_tokens = messages.select(
        "sender", F.explode(_distinct_tokens()).alias("token")
    )

    max_word_length = targets.agg(F.max(F.length("word"))).scalar()
    vocabulary = (
        message_tokens.select("token")
        .filter(F.length("token").between(MIN_TARGET_LETTERS - 1, max_word_length + 1))
        .distinct()
    )
    fuzzy_matches = (
        vocabulary.withColumn("variant", F.explode(_deletion_variants(F.col("token"))))
        .join(
            targets.withColumn(
                "variant", F.explode(_deletion_variants(F.col("target")))
            ),
            "variant",
        )
        .filter(F.levenshtein("token", "target", 1) == 1)
        .select("token", "word")
        .distinct()
    )
    near_misses = materialize(
        _filter_unmasked_tokens(fuzzy_matches, Dictionary(words)), "near-misses"
    )
    return (
        skewed_join(message_tokens, near_misses, "token")
        .groupBy("token", "word")
        .agg(
            F.count("*").alias("messages"), F.count_distinct("sender").alias("senders")
        )
    )


def suggest_forbidden_words(
    messages: DataFrame,
    reviews: DataFrame,
    word_log: DataFrame,
    top_n: int = 50,
    min_messages: int = 5,
) -> DataFrame:
    """Return the unmasked tokens most predictive of an abusive verdict.

    ``lift`` is the ratio of the token's smoothed frequency in abusive to non-abusive messages.
    """
    count_exprs = [
        F.count_if("abusive").alias("abusive_messages"),
        F.count_if(~F.col("abusive")).alias("other_messages"),
    ]
    labelled = with_labels(messages, reviews)
    total_abusive, total_other = labelled.agg(*count_exprs).first()
    abusive_count = F.col("abusive_messages")
    other_count = F.col("other_messages")
    frequent_tokens = (
        labelled.select("abusive", F.explode(_distinct_tokens()).alias("token"))
        .groupBy("token")
        .agg(*count_exprs)
        .filter(abusive_count + other_count >= min_messages)
    )
    # 25 decimal places distinguish any two unequal ratios of 12-digit counts; doubles cannot.
    ratio = (abusive_count + 1).cast("decimal(24, 11)") / (other_count + 1).cast(
        "decimal(13, 0)"
    )
    sort_order = [ratio.desc(), F.asc("token")]
    top_tokens = (
        _filter_unmasked_tokens(frequent_tokens, Dictionary.current(word_log))
        .orderBy(*sort_order)
        .limit(top_n)
    )
    return top_tokens.select(
        "token",
        F.row_number().over(Window.orderBy(*sort_order)).alias("place"),
        abusive_count,
        other_count,
        (
            ((abusive_count + 1) / (total_abusive + 2))
            / ((other_count + 1) / (total_other + 2))
        ).alias("lift"),
    )


def _targets(words: DataFrame) -> DataFrame:
    return words.filter(F.col("word").rlike(rf"\A\p{{L}}{{{MIN_TARGET_LETTERS},}}\z"))


def _distinct_tokens() -> Column:
    return F.array_distinct(letter_tokens("text"))


def _filter_unmasked_tokens(tokens: DataFrame, dictionary: Dictionary) -> DataFrame:
    return (
        dictionary.flag(tokens, "token").filter(~F.col("is_masked")).drop("is_masked")
    )


def _deletion_variants(word: Column) -> Column:
    """Return an array of the word and all its single-character deletions."""
    positions = F.sequence(F.lit(1), F.length(word) + 1)
    return F.array_distinct(
        F.transform(positions, lambda pos: F.overlay(word, F.lit(""), pos, 1))
    )
