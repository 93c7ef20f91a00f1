"""Tests for SimHash fingerprints and the anchor-point join, checked against brute force."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest
import xxhash

from chatsieve.llm import queries
from chatsieve.llm.covering import BlockCode, block_codes, hamming_edges
from chatsieve.llm.simhash import SimHashDedup
from tests.helpers import frame, sort_rows, rows, settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    reference_components,
    documents,
    replace_random_words,
    generate_text,
    with_colliding_columns,
)


def plain_simhash(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in zip(*hashes)), 2
    )


def reference_groups(fingerprints, max_distance=4):
    edges = (
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    )
    return reference_components(fingerprints, edges)


@pytest.mark.parametrize("width", [7, 10])
def test_value_maps_to_exactly_the_anchors_within_hamming_radius(width):
    code = BlockCode(0, width, allowance=1)

    def compute_syndrome(value):
        syndrome = 0
        for bit, column in enumerate(code.columns):
            syndrome ^= column * (value >> bit & 1)
        return syndrome

    anchors = [x for x in range(2**width) if compute_syndrome(x) == 0]
    table = code.corrections()
    for value in range(2**width):
        masks = table[compute_syndrome(value)]
        assert masks[0].bit_count() <= 1
        nearby_anchors = [
            anchor for anchor in anchors if (anchor ^ value).bit_count() <= 2
        ]
        assert sorted(value ^ mask for mask in masks) == nearby_anchors


def test_block_allowances_satisfy_pigeonhole_bound():
    for distance in range(8):
        for blocks in (2, 3, 4):
            assert (
                sum(code.allowance + 1 for code in block_codes(distance, blocks))
                == distance + 1
            )


@pytest.mark.parametrize(("blocks", "shard_size"), [(2, 4096), (3, 4096), (3, 8)])
def test_hamming_edge_components_match_brute_force(spark, blocks, shard_size):
    rng, values = random.Random(blocks), {0, -1, -(2**63)}
    for i in range(600):
        value = rng.getrandbits(64) - 2**63
        flipped = value ^ sum(1 << bit for bit in rng.sample(range(64), 4 + i % 2))
        values |= {value, (flipped + 2**63) % 2**64 - 2**63}
    values |= {sum(1 << bit for bit in rng.sample(range(63), 3)) for _ in range(300)}

    nodes = frame(spark, ((value,) for value in values), "node BIGINT")
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "997"}):
        edges = rows(hamming_edges(nodes, 4, blocks, shard_size))
    assert reference_components(values, edges) == reference_groups(
        {value: value for value in values}
    )


def test_deduplicates_edge_case_rows_and_large_groups(spark):
    original = generate_text(0, 1500)
    long_text = generate_text(1, 100_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "One TWO",
        "one\ttwo ",
        "É",
        "é",
        long_text,
        *[original] * 100,
    ]
    texts += [replace_random_words(original, seed, seed % 9) for seed in range(100)]
    fingerprints = dict(enumerate(map(plain_simhash, texts)))
    groups = reference_groups(fingerprints)
    extra_rows = [(None, "x"), (4, "x"), (None, "only a null id")]
    docs = with_colliding_columns(documents(spark, [*enumerate(texts), *extra_rows]))

    actual = rows(SimHashDedup().groups(docs), "doc_id", "fingerprint", "component_id")
    expected = [(n, fingerprints[n], groups[n]) for n in fingerprints]
    expected += [
        (None, fingerprints[4], 4),
        (4, fingerprints[4], 4),
        (None, plain_simhash(extra_rows[2][1]), None),
    ]
    assert sort_rows(
        (n, value % 2**64, group) for n, value, group in actual
    ) == sort_rows(expected)

    deduplicated = SimHashDedup().keep_one_per_group(docs)
    assert deduplicated.columns == docs.columns
    assert_columns_preserved(deduplicated)
    representatives = [(n, texts[n]) for n in set(groups.values())]
    assert rows(deduplicated, "doc_id", "text") == sort_rows(
        [*representatives, extra_rows[2]]
    )


def test_empty_input_returns_no_groups(spark):
    assert SimHashDedup().groups(documents(spark, [])).count() == 0


def test_stored_document_groups_match_reference(spark, small_tables):
    texts = rows(queries.read_table(spark, small_tables, "documents"), "doc_id", "text")
    fingerprints = {doc_id: plain_simhash(text) for doc_id, text in texts}
    groups = reference_groups(fingerprints)
    actual = rows(queries.simhash_groups(spark, small_tables))
    assert actual == [(n, f"{fingerprints[n]:016x}", groups[n]) for n in fingerprints]
