"""Log health reports: daily outcomes, partition load, and rule update validation."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatsieve.functions.clock import day_of, millis_between
from chatsieve.functions.keys import is_valid_block_key
from chatsieve.operators.codec import classify_records, value_size_bytes
from chatsieve.operators.dictionary import ACTIVE_FLAG
from chatsieve.operators.moderation import Rules, outcome_counts
from chatsieve.operators.ordered import SlicedOrder, with_preceding

KNOWN_FLAGS = (ACTIVE_FLAG, "no")


def daily_outcomes(
    records: DataFrame, block_log: DataFrame, word_log: DataFrame
) -> DataFrame:
    """Count raw records per day and outcome, using the rules as of each record's event time."""
    return (
        Rules.as_of(block_log, word_log)
        .judge(classify_records(records))
        .groupBy(day_of(F.col("ts")).alias("sent_on"))
        .agg(F.count("*").alias("records"), *outcome_counts())
    )


def partition_health(
    records: DataFrame, late_threshold: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Compute load, key skew and lateness per log partition, for sizing the service and backfills.

    Lateness is how far a record's ``ts`` lags the maximum preceding ``ts`` in its partition.
    """
    ts = F.col("ts")
    load_stats = (
        records.groupBy("partition_id", "record_key")
        .agg(
            F.count("*").alias("records"),
            F.sum(value_size_bytes()).alias("value_bytes"),
        )
        .withColumn(
            "keyed", F.when(F.col("record_key").isNull(), 0).otherwise(F.col("records"))
        )
        .groupBy("partition_id")
        .agg(
            F.sum("records").alias("records"),
            F.sum("value_bytes").alias("value_bytes"),
            F.max("keyed").alias("top_key_records"),
        )
    )
    event_times = records.select("partition_id", "seq", "ts")
    running_max_ts = F.greatest("newest", "ts")
    lateness_stats = (
        with_preceding(
            event_times,
            "newest",
            F.max,
            ts,
            ["partition_id"],
            SlicedOrder.by_seq(event_times),
        )
        .groupBy("partition_id")
        .agg(
            F.count_if(running_max_ts - ts > late_threshold).alias("late_records"),
            F.max(millis_between(ts, running_max_ts)).alias("max_lateness_ms"),
        )
    )
    return load_stats.join(lateness_stats, "partition_id")


def validate_rule_logs(block_log: DataFrame, word_log: DataFrame) -> DataFrame:
    """Find rule updates that are skipped, malformed, no-ops or out of timestamp order."""
    block_checks = {"bad_key": ~is_valid_block_key(F.col("block_key"))}
    word_checks = {
        "bad_key": F.col("word") == "",
        "odd_flag": ~F.col("flag").isin(*KNOWN_FLAGS),
    }
    return _find_log_problems(
        "block_log", block_log, "block_key", "reason", block_checks
    ).unionByName(_find_log_problems("word_log", word_log, "word", "flag", word_checks))


def _find_log_problems(
    log_name: str,
    log: DataFrame,
    key_col: str,
    value_col: str,
    extra_checks: dict[str, Column],
) -> DataFrame:
    update = F.struct("seq", "ts", value_col)
    with_previous = with_preceding(
        log.distinct(), "previous", F.max, update, [key_col], SlicedOrder.by_seq(log)
    )
    checks = {
        **extra_checks,
        "no_change": F.col(value_col).eqNullSafe(F.col("previous")[value_col]),
        "time_reversed": F.col("ts") < F.col("previous.ts"),
    }
    failed_checks = F.array_compact(
        F.array(*(F.when(condition, label) for label, condition in checks.items()))
    )
    problems = F.when(F.col(key_col).isNull(), F.lit(["null_key"])).otherwise(
        failed_checks
    )
    return with_previous.select(
        F.lit(log_name).alias("log_name"), "seq", F.explode(problems).alias("problem")
    )
