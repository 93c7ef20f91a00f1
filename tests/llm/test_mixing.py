"""Tests for per-source targets and the weighted sampling used to meet them."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from chatsieve.llm import queries
from chatsieve.llm.mixing import Mixture
from chatsieve.llm.presets import training_mixture
from tests.helpers import rows, settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    generate_text,
    with_colliding_columns,
)


def reference_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (3, 1, 2)[rank % 3] for rank, name in enumerate(names)}
    capped = {}
    while True:
        remaining = 1.5 * sum(sizes.values()) - sum(capped.values())
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        shares = {
            name: remaining * weight / sum(uncapped.values())
            for name, weight in uncapped.items()
        }
        newly_capped = {
            name: 2 * sizes[name] for name in shares if shares[name] > 2 * sizes[name]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def assert_meets_targets(plan):
    by_source = defaultdict(list)
    for row in plan.collect():
        by_source[row.source].append(row)
    sizes = {
        name: sum(row.size for row in source_rows)
        for name, source_rows in by_source.items()
    }
    for name, target in reference_targets(sizes).items():
        source_rows, epochs = by_source[name], target // max(sizes[name], 1)
        assert all(row.source_size == sizes[name] for row in source_rows)
        assert all(row.target == pytest.approx(target) for row in source_rows)
        tolerance = max(row.size for row in source_rows) / 2
        assert abs(sum(row.taken for row in source_rows) - target) <= tolerance + 1e-6
        assert all(epochs <= row.copies <= min(epochs + 1, 2) for row in source_rows)


def test_meets_targets_with_edge_case_rows_and_skewed_source(spark):
    sources = ["hot", "hot", "hot", "hot", "B", "a", "é", "😀", "￿", "", None]
    data = [
        (n, generate_text(n, 5 + n % 40), None, sources[n % 11]) for n in range(600)
    ]
    data += [(1000 + n, text, None, "odd") for n, text in enumerate(EDGE_CASE_TEXTS)]
    data += [data[0]] * 30 + [(None, "x", None, "a"), (2000, None, None, "wordless")]
    data += [(2001, generate_text(0, 100_000), None, "long")]
    docs = with_colliding_columns(documents(spark, data))
    mixture = training_mixture()
    plan = mixture.plan(docs)
    assert_meets_targets(plan)
    plan_rows = rows(plan, "doc_id", "size", "copies")
    assert [size for n, size, _ in plan_rows if n in range(1000, 1007)] == [
        0,
        0,
        0,
        1,
        1,
        3,
        4,
    ]

    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        mixed = mixture.apply(docs.repartition(5))
    assert mixed.columns == docs.columns
    assert_columns_preserved(mixed)
    assert Counter(rows(mixed, "doc_id")) == Counter(
        (n,) for n, _, k in plan_rows for _ in range(k)
    )


def test_sampling_is_weighted_by_quality_and_varies_with_seed(spark):
    docs = documents(spark, ((n, "word", None, "only") for n in range(6000)))
    quality = F.when(F.col("doc_id") % 3 == 0, 4.0).when(F.col("doc_id") % 3 == 1, 1.0)

    def sample_ids(seed):
        plan = Mixture(F.lit(1), scale=0.1, quality=quality, seed=seed).plan(docs)
        return {n for (n,) in rows(plan.filter(F.col("copies") == 1), "doc_id")}

    first_sample = sample_ids(0)
    counts = Counter(n % 3 for n in first_sample)
    assert len(first_sample) == 600 and counts[2] == 0
    # With exponential keys, 4x the quality turns an exclusion probability of p into p ** 4.
    assert 1 - counts[0] / 2000 == pytest.approx((1 - counts[1] / 2000) ** 4, abs=0.05)
    assert len(first_sample & sample_ids(1)) < 300


def test_excludes_source_without_weight_even_when_others_are_exhausted(spark):
    docs = documents(
        spark, [(1, "a b", None, "wanted"), (2, "c d e f g", None, "other")]
    )
    plan = Mixture(F.when(F.col("source") == "wanted", 1), max_epochs=3).plan(docs)
    assert rows(plan, "doc_id", "target", "taken") == [(1, 6, 6), (2, 0, 0)]


def test_empty_input(spark):
    assert training_mixture().plan(documents(spark, [])).count() == 0


def test_stored_documents_meet_source_targets(spark, medium_tables):
    assert_meets_targets(queries.source_mix(spark, medium_tables))
