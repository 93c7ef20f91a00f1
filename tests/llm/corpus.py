"""Synthetic test documents and reference implementations shared by several operators' tests."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)

SYLLABLES = {
    "north": ["th", "er", "ing", "st", "wh", "ea", "ble", "nd", "ly", "sh", "ou", "re"],
    "south": ["ción", "ñ", "os", "ado", "que", "ja", "ll", "í", "mi", "bo", "ez", "ga"],
    "east": ["ко", "ва", "ни", "ст", "ый", "же", "ло", "пр", "щи", "да", "ер", "ум"],
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "?!",
    "x",
    "😀 É́ İ ß\x00",
    "a\r\nb\x0bc\x0cd\x1ce",
]

# Names that the operators use for their own temporary columns.
COLLIDING_COLUMNS = (
    """row rank key term weight digest scan cuts found group copies size at node tile
id_hash content_hash revealing fingerprint_entries scan_entries tokens family toxic draw place
_hash _range _slice _value""".split()
)


def generate_text(seed: object, num_words: int, language: str = "north") -> str:
    """Generate words of one to four syllables, so short words recur often and long ones rarely."""
    rng = random.Random(f"{seed}")
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_random_words(text: str, seed: object, num_changes: int = 1) -> str:
    """Return the text with ``num_changes`` randomly chosen words replaced."""
    rng = random.Random(f"{seed}")
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_changes):
        words[index] = generate_text((seed, index), 1)
    return " ".join(words)


def documents(
    spark: SparkSession, data: Iterable[Sequence], num_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    padded = ((*row, None, None)[:4] for row in data)
    records = [(*row, None if row[1] is None else len(row[1])) for row in padded]
    return spark.createDataFrame(records, DOCUMENT_SCHEMA).coalesce(num_partitions)


def with_colliding_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names could collide with an operator's temporary columns."""
    return df.withColumns(
        {name: F.lit("mine") for name in [*COLLIDING_COLUMNS, "dotted.name"]}
    )


def assert_columns_preserved(result: DataFrame) -> None:
    """Assert that the columns added by ``with_colliding_columns`` are unchanged."""
    distinct_rows = (
        result.select(*COLLIDING_COLUMNS, "`dotted.name`").distinct().collect()
    )
    assert [set(row) for row in distinct_rows] == [{"mine"}]


def reference_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for left, right in edges:
        low, high = sorted((find_root(left), find_root(right)))
        parent[high] = low
    return {node: find_root(node) for node in parent}
