"""A Bloom filter of the block table, for gateways that cannot hold the table itself.

The filter is an array of 64-bit words. Each key maps to one word by ``xxhash64(key)`` and to seven
bits in it by ``xxhash64(key, 1)``, so building takes one aggregation and probing one equi-join. It
is stored in shards and never has to fit into a single task. At three bytes per key, the false
positive rate is about 1 in 700, and there are no false negatives.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatsieve.functions.keys import block_key

BITS_PER_KEY = 24
NUM_HASH_FUNCTIONS = 7
WORDS_PER_SHARD = 4096
SHARDS_PER_FILE = 256


def build_bloom_filter(blocks: DataFrame) -> DataFrame:
    """Build a Bloom filter from a block table, as one row of ``words`` per ``shard``."""
    num_words = max(1, math.ceil(blocks.count() * BITS_PER_KEY / 64))
    key = F.col("block_key")
    key_masks = blocks.select(
        _word_index(key, num_words).alias("index"), _bit_mask(key).alias("bits")
    )
    zero_words = (
        blocks.sparkSession.range(num_words).toDF("index").withColumn("bits", F.lit(0))
    )
    sorted_words = F.sort_array(F.collect_list(F.struct("index", "bits")))
    return (
        key_masks.unionByName(zero_words)
        .groupBy("index")
        .agg(F.bit_or("bits").alias("bits"))
        .withColumn("shard", F.floor(F.col("index") / WORDS_PER_SHARD))
        .repartition(math.ceil(num_words / WORDS_PER_SHARD / SHARDS_PER_FILE), "shard")
        .groupBy("shard")
        .agg(sorted_words["bits"].alias("words"))
    )


def probe_bloom_filter(messages: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Return the message count and ``maybe_blocked`` flag for each block key in ``messages``."""
    num_words = bloom_filter.agg(F.sum(F.size("words"))).first()[0]
    words = bloom_filter.select(
        "shard", F.posexplode("words").alias("place", "bits")
    ).select((F.col("shard") * WORDS_PER_SHARD + F.col("place")).alias("index"), "bits")
    key = F.col("block_key")
    all_bits_set = F.col("bits").bitwiseAND(_bit_mask(key)) == _bit_mask(key)
    return (
        messages.groupBy(block_key().alias("block_key"))
        .agg(F.count("*").alias("messages"))
        .join(words, _word_index(key, num_words) == F.col("index"))
        .select(key, "messages", all_bits_set.alias("maybe_blocked"))
    )


def _word_index(key: Column, num_words: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(num_words))


def _bit_mask(key: Column) -> Column:
    """Build the key's bit mask, using six bits of the hash for each bit position."""
    key_hash = F.xxhash64(key, F.lit(1))
    one = F.lit(1).cast("bigint")
    positions = (
        F.shiftright(key_hash, 6 * i).bitwiseAND(63) for i in range(NUM_HASH_FUNCTIONS)
    )
    bits = (
        F.call_function("shiftleft", one, position.cast("int"))
        for position in positions
    )
    return reduce(lambda left, right: left.bitwiseOR(right), bits)
