"""Deduplicate blocks of lines across documents using pairwise alignment.

Each text is reduced to an index of line hashes. Documents that share a rare hash are aligned with
patience diff, and the common blocks are removed from the later one. Only that last step shuffles
the document text. Long indexes are split into overlapping parts, which bounds the cost of aligning
a pair regardless of text length.
"""

from __future__ import annotations

from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatsieve.functions.arrays import let
from chatsieve.llm.batches import (
    lengths_to_offsets,
    list_element_indices,
    make_text_udf,
)
from chatsieve.llm.hashing import RangeHashes
from chatsieve.llm.line_chance import filter_significant_repeats
from chatsieve.llm.patience import common_blocks, moved_blocks
from chatsieve.llm.rows import left_join_as_struct, unique_column_name
from chatsieve.operators.joins import skewed_join
from chatsieve.sources.workspace import drop_materialized, materialize

LINES_PER_PART = 256

_WHITESPACE = " \t\x0b\x0c\r"
_DOCUMENT_KEY = ("doc_id", "digest")
_PART_KEY = (*_DOCUMENT_KEY, "part")
_LINE_INDEX_TYPE = """ARRAY<STRUCT<
    lines: ARRAY<STRUCT<hash: BIGINT, size: INT, number: INT>>,
    keys: ARRAY<STRUCT<key: BIGINT, first: INT, last: INT>>,
    short: ARRAY<STRUCT<line: STRING, number: INT>>
>>"""


def remove_repeated_blocks(
    docs: DataFrame,
    min_block_chars: int = 20,
    max_frequency: int = 1000,
    count_as: str = "lines_removed",
) -> DataFrame:
    """Remove ``text`` blocks that also occur under a smaller ``doc_id``, and count removed lines.

    A block is a run of lines totalling at least ``min_block_chars`` characters. Lines are compared
    after trimming ASCII whitespace; blank lines are ignored, and removed only inside a removed
    block. All rows are kept, with an empty text if all of their content is removed.

    A line too short to form a block may repeat by chance. It is removed as part of a block, or on
    its own if it occurs in far more documents than its word frequencies predict (see
    ``filter_significant_repeats``).

    A hash found in at most ``max_frequency`` documents is rare, and each of those documents is
    paired with the first. A more frequent hash would pair one document with much of the corpus;
    since it already identifies a block in that document, its lines are removed without alignment.

    Rows with a null id or text are unchanged, as are duplicates within a single text. Rows with
    the same id are not compared with each other.
    """
    line_index_udf = make_text_udf(
        lambda texts: _build_line_index(texts, min_block_chars), _LINE_INDEX_TYPE
    )
    join_keys = {"doc_id": F.col("doc_id"), "digest": F.xxhash64("text")}
    docs_with_id = docs.filter(F.col("doc_id").isNotNull())
    line_index = materialize(
        docs_with_id.select(
            "doc_id",
            join_keys["digest"].alias("digest"),
            line_index_udf("text").alias("outline"),
        )
        .select(*_DOCUMENT_KEY, F.posexplode_outer("outline").alias("part", "content"))
        .select(*_PART_KEY, "content.*")
        .dropDuplicates(_PART_KEY),
        "outlines",
    )
    repeats = materialize(_repeated_keys(line_index), "repeats")
    is_rare = F.col("frequency") <= max_frequency
    frequent_blocks = repeats.filter(~is_rare).select(*_DOCUMENT_KEY, "first", "last")
    short_lines = line_index.select(*_DOCUMENT_KEY, F.inline("short"))
    boilerplate = filter_significant_repeats(_repeated_lines(short_lines), docs_with_id)
    single_line_blocks = (
        skewed_join(short_lines, boilerplate, "line")
        .filter(F.col("origin") < F.col("doc_id"))
        .select(
            *_DOCUMENT_KEY,
            F.col("number").alias("first"),
            F.col("number").alias("last"),
        )
    )
    blocks_to_remove = materialize(
        _aligned_blocks(repeats.filter(is_rare), line_index, min_block_chars)
        .unionByName(frequent_blocks)
        .unionByName(single_line_blocks)
        .groupBy(*_DOCUMENT_KEY)
        .agg(F.collect_set(F.struct("first", "last")).alias("blocks")),
        "cuts",
    )
    drop_materialized(line_index)
    drop_materialized(repeats)
    drop_materialized(boilerplate)

    removals_col = unique_column_name(docs, "cuts")
    deduplicated_text, removed_count = _remove_blocks(
        F.col("text"), F.col(removals_col)["blocks"]
    )
    joined = left_join_as_struct(docs, blocks_to_remove, join_keys, removals_col)
    return joined.withColumns(
        {"text": deduplicated_text, count_as: removed_count}
    ).drop(removals_col)


def _build_line_index(texts: list[str], min_chars: int) -> pa.Array:
    """Index the non-blank lines, shortest blocks and short lines in each part of each text."""
    stripped = (
        [line.strip(_WHITESPACE) for line in text.split("\n")] for text in texts
    )
    numbered = [
        [(number, line) for number, line in enumerate(lines) if line]
        for lines in stripped
    ]
    # A shortest block has at most ``min_chars`` lines, so each fits entirely within some part.
    part_starts = [range(0, len(lines), LINES_PER_PART) for lines in numbered]
    parts = [
        lines[start : start + LINES_PER_PART + min_chars]
        for lines, doc_part_starts in zip(numbered, part_starts)
        for start in doc_part_starts
    ]
    line_counts = np.array([len(lines) for lines in parts], np.int64)
    flat_lines = [entry for lines in parts for entry in lines]
    hashes = np.array(
        [xxhash.xxh3_64_intdigest(line.encode()) for _, line in flat_lines], np.uint64
    )
    sizes = np.array([len(line) for _, line in flat_lines], np.int32)
    line_numbers = np.array([number for number, _ in flat_lines], np.int32)

    starts, stops = _shortest_blocks(sizes, line_counts, min_chars)
    lines = {"hash": hashes.view(np.int64), "size": sizes, "number": line_numbers}
    keys = {
        "key": RangeHashes(hashes).of(starts, stops),
        "first": line_numbers[starts],
        "last": line_numbers[stops - 1],
    }
    short_indices = np.flatnonzero(sizes < min_chars)
    short_lines = {
        "line": pa.array(
            [flat_lines[index][1] for index in short_indices], pa.string()
        ),
        "number": line_numbers[short_indices],
    }
    offsets = lengths_to_offsets(line_counts)
    field_arrays = [
        _to_struct_lists(lines, offsets),
        _to_struct_lists(keys, np.searchsorted(starts, offsets)),
        _to_struct_lists(short_lines, np.searchsorted(short_indices, offsets)),
    ]
    part_structs = pa.StructArray.from_arrays(field_arrays, ["lines", "keys", "short"])
    return pa.ListArray.from_arrays(
        lengths_to_offsets([len(x) for x in part_starts]), part_structs
    )


def _shortest_blocks(
    sizes: np.ndarray, line_counts: np.ndarray, min_chars: int
) -> np.ndarray:
    """Return start and stop indices of the shortest blocks starting and ending at each line.

    Every line of a longer block is covered by one of these that is contained in that block.
    """
    line_idx = np.arange(len(sizes))
    char_offsets = lengths_to_offsets(sizes)
    part_idx, pos_in_part = list_element_indices(line_counts)
    stops = np.searchsorted(char_offsets, char_offsets[:-1] + max(min_chars, 1))
    starts = (
        np.searchsorted(
            char_offsets, char_offsets[1:] - max(min_chars, 1), side="right"
        )
        - 1
    )
    forward_blocks = np.column_stack([line_idx, stops])[
        stops <= line_idx - pos_in_part + line_counts[part_idx]
    ]
    backward_blocks = np.column_stack([starts, line_idx + 1])[
        starts >= line_idx - pos_in_part
    ]
    return np.unique(np.concatenate([forward_blocks, backward_blocks]), axis=0).T


def _to_struct_lists(fields: dict[str, np.ndarray], offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets, pa.record_batch(fields).to_struct_array())


def _repeated_keys(line_index: DataFrame) -> DataFrame:
    """Return every occurrence of a key after its ``origin``, the first document containing it."""
    occurrences = line_index.select(*_PART_KEY, F.inline("keys"))
    shared_keys = (
        line_index.select(
            _origin(), F.explode(F.array_distinct("keys.key")).alias("key")
        )
        .groupBy("key")
        .agg(F.min("origin").alias("origin"), F.count("*").alias("frequency"))
        .filter(F.col("frequency") > 1)
    )
    return skewed_join(occurrences, shared_keys, "key").filter(
        F.col("origin.doc_id") < F.col("doc_id")
    )


def _repeated_lines(occurrences: DataFrame) -> DataFrame:
    """Return each shared ``line``, its first document and a count of the others (``repeats``)."""
    repeats = (F.count_distinct("doc_id") - 1).alias("repeats")
    return (
        occurrences.groupBy("line")
        .agg(F.min("doc_id").alias("origin"), repeats)
        .filter("repeats > 0")
    )


def _origin() -> Column:
    return F.struct("doc_id", "part").alias("origin")


def _aligned_blocks(
    repeats: DataFrame, line_index: DataFrame, min_chars: int
) -> DataFrame:
    """Return the ``first`` and ``last`` line of each block a document shares with its origins."""

    @F.arrow_udf("ARRAY<STRUCT<first: INT, last: INT>>")
    def find_shared_blocks(earlier: pa.Array, later: pa.Array) -> pa.Array:
        old_hashes = earlier.flatten().to_numpy()
        new_hashes, sizes, line_numbers = (
            field.to_numpy() for field in later.flatten().flatten()
        )
        old_spans, new_spans = (
            pairwise(lengths_to_offsets(x.value_lengths())) for x in (earlier, later)
        )
        line_ranges = []
        for (a, b), (c, d) in zip(old_spans, new_spans):
            blocks = _find_duplicate_blocks(
                old_hashes[a:b], new_hashes[c:d], sizes[c:d], min_chars
            )
            line_ranges.append(
                [
                    (line_numbers[c + block[0]], line_numbers[c + block[-1]])
                    for block in blocks
                ]
            )
        return pa.array(
            line_ranges, pa.list_(pa.struct({"first": pa.int32(), "last": pa.int32()}))
        )

    pairs = repeats.select(*_PART_KEY, "origin").distinct()
    origins = line_index.select(_origin(), F.col("lines.hash").alias("earlier"))
    pairs = skewed_join(pairs, line_index.select(*_PART_KEY, "lines"), *_PART_KEY)
    pairs = skewed_join(pairs, origins, "origin")
    return pairs.select(
        *_DOCUMENT_KEY, F.inline(find_shared_blocks("earlier", "lines"))
    )


def _find_duplicate_blocks(
    old: np.ndarray, new: np.ndarray, sizes: np.ndarray, min_chars: int
) -> list[range]:
    """Return the common blocks in ``new`` of at least ``min_chars``: aligned first, then moved."""
    sequences = (old.tolist(), new.tolist())
    char_offsets = lengths_to_offsets(sizes).tolist()
    duplicates, is_unmatched = [], [True] * len(new)
    for block in chain(
        common_blocks(*sequences), moved_blocks(*sequences, is_unmatched)
    ):
        if char_offsets[block.stop] - char_offsets[block.start] >= min_chars:
            duplicates.append(block)
            is_unmatched[block.start : block.stop] = [False] * len(block)
    return duplicates


def _remove_blocks(text: Column, blocks: Column) -> tuple[Column, Column]:
    """Return the edited text and removed line count; null ``blocks`` leaves the text unchanged."""
    removed_indices = F.flatten(
        F.transform(blocks, lambda block: F.sequence(block["first"], block["last"]))
    )
    remaining_lines = let(
        F.split(text, "\n"),
        lambda lines: F.transform(
            F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), removed_indices),
            lambda index: lines[index],
        ),
    )
    edited_text = F.regexp_replace(F.array_join(remaining_lines, "\n"), r"\A\s++\z", "")
    removed_count = F.coalesce(
        F.array_size(F.array_distinct(removed_indices)), F.lit(0)
    )
    return F.when(blocks.isNull(), text).otherwise(edited_text), removed_count
