"""Multi-pattern string search, the only text operation here with no Spark built-in.

An Aho-Corasick automaton scans each Arrow batch in a single pass, regardless of dictionary size.
It only selects candidate words; masking is done with Spark's built-in string functions. All code
that runs in a task is a closure, so executors do not need this package installed.
"""

from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from chatsieve.functions.text import MASK_CHAR

# Shorter fragments match too many texts to be useful as a prefilter.
MIN_FRAGMENT_LENGTH = 3


def candidate_array_type(entry_type: StructType) -> ArrayType:
    """Return an array type of ``entry_type`` extended with two per-text match flags.

    ``occurs``: the unmasked text contains the word. ``is_verbatim``: every match is known to equal
    the entry's ``needle`` exactly, so a literal replace is sufficient.
    """
    fields = (
        StructType(list(entry_type))
        .add("occurs", "boolean")
        .add("is_verbatim", "boolean")
    )
    return ArrayType(fields)


def build_word_search(
    entries: pa.StructArray, entry_type: StructType, is_versioned: bool
) -> Callable[..., Column]:
    """Build a UDF that returns the candidate ``entries`` for each text, ordered by word.

    An entry's ``needle`` is its non-empty ``word`` with ASCII letters lowercased. If the entries
    are versioned, the UDF also takes a timestamp and returns only those valid at that time.
    """
    sort_columns = ["word", "valid_from"] if is_versioned else ["word"]
    entries = entries.take(
        pc.sort_indices(entries, [(name, "ascending") for name in sort_columns])
    )
    needles, lookup_entries = entries.field("needle"), None
    if is_versioned:
        # Deduplicate needles so that each word is searched once across all its versions.
        word_ids = (
            entries.field("word")
            .dictionary_encode()
            .indices.to_numpy()
            .astype(np.int64)
        )
        needles = needles.take(np.unique(word_ids, return_index=True)[1])
        lookup_entries = _build_entry_lookup(entries, word_ids)
    match = _build_matcher(needles.to_pylist())
    result_type = candidate_array_type(entry_type)

    @F.arrow_udf(result_type)
    def find_words(texts: pa.Array, *timestamps: pa.Array) -> pa.Array:
        rows, needle_ids, *flags = match(texts.fill_null(""))
        entry_indices = (
            lookup_entries(needle_ids, timestamps[0].take(rows))
            if lookup_entries
            else needle_ids
        )
        is_valid = entry_indices >= 0
        candidates = pa.StructArray.from_arrays(
            [
                *entries.take(entry_indices[is_valid]).flatten(),
                *(flag[is_valid] for flag in flags),
            ],
            result_type.elementType.names,
        )
        offsets = np.searchsorted(rows[is_valid], np.arange(len(texts) + 1)).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(offsets, candidates)

    return find_words


def _build_matcher(needles: list[str]) -> Callable[[pa.Array], tuple[np.ndarray, ...]]:
    """Build a function that matches a batch of texts against ``needles``.

    It returns parallel arrays of row index, needle ID, ``occurs`` and ``is_verbatim``, sorted by
    row and then by needle.
    """
    fragments, match_wildcards = _build_wildcard_matcher(needles)
    keys = [key.encode() for key in (*needles, *fragments)]
    num_needles = len(needles)
    key_lengths = np.array([len(key) for key in keys])
    automaton = ahocorasick.Automaton()
    for key_id, key in enumerate(keys):
        # Bytes are searched as Latin-1 characters, so that positions are byte offsets.
        latin1_key = key.decode("latin-1")
        automaton.add_word(latin1_key, (*automaton.get(latin1_key, ()), key_id))
    automaton.make_automaton()

    def match(texts: pa.Array) -> tuple[np.ndarray, ...]:
        row_offsets = np.append(0, np.cumsum(pc.binary_length(texts).to_numpy()))
        batch = pa.LargeListArray.from_arrays([0, len(texts)], texts)
        joined = (
            pc.binary_join(batch, pa.scalar("", texts.type))[0].as_buffer().to_pybytes()
        )
        lowercased = joined.lower()

        matches = automaton.iter(lowercased.decode("latin-1"))
        hits = (
            (end_index + 1, key_id)
            for end_index, key_ids in matches
            for key_id in key_ids
        )
        ends, hit_ids = np.fromiter(hits, dtype=(np.int64, 2)).T
        starts = ends - key_lengths[hit_ids]
        rows = np.searchsorted(row_offsets, ends) - 1
        uppercase_offsets = np.flatnonzero(
            np.frombuffer(joined, "u1") != np.frombuffer(lowercased, "u1")
        )
        has_uppercase = np.searchsorted(uppercase_offsets, starts) < np.searchsorted(
            uppercase_offsets, ends
        )
        is_needle = (hit_ids < num_needles) & (starts >= row_offsets[rows])
        hit_rows = np.unique(rows[is_needle])
        is_fragment = (hit_ids >= num_needles) & np.isin(rows, hit_rows)

        # Pack each (row, needle) pair into one integer that sorts by row and then by needle.
        literal_pairs = (rows * num_needles + hit_ids)[is_needle]
        inexact_pairs = [literal_pairs[has_uppercase[is_needle]]]
        for needle_id, matched_rows in match_wildcards(
            texts, hit_rows, hit_ids[is_fragment] - num_needles, rows[is_fragment]
        ):
            inexact_pairs.append(matched_rows * num_needles + needle_id)

        pairs = np.unique(np.concatenate([literal_pairs, *inexact_pairs]))
        is_verbatim = ~np.isin(pairs, np.concatenate(inexact_pairs))
        return (
            *np.divmod(pairs, num_needles),
            np.isin(pairs, literal_pairs),
            is_verbatim,
        )

    return match


def _build_wildcard_matcher(
    needles: list[str],
) -> tuple[list[str], Callable[..., Iterator]]:
    """Return prefilter fragments and a function mapping their hits to wildcard needle matches.

    An asterisk in a needle can also match text masked by another word, so it acts as a wildcard
    in any row with a hit. It may match zero characters, because one character can be masked by two
    asterisks. A wildcard needle is tested only on texts containing its longest asterisk-free
    fragment, unless that fragment is shorter than ``MIN_FRAGMENT_LENGTH``.
    """
    patterns_by_fragment: dict[str, dict[int, str]] = {}
    for needle_id, needle in enumerate(needles):
        if MASK_CHAR in needle:
            longest_literal = max(needle.split(MASK_CHAR), key=len)
            regex_parts = (
                "(?s:.?)" if char == MASK_CHAR else rf"\x{{{ord(char):x}}}"
                for char in needle
            )
            fragment = (
                longest_literal if len(longest_literal) >= MIN_FRAGMENT_LENGTH else ""
            )
            patterns_by_fragment.setdefault(fragment, {})[needle_id] = "".join(
                regex_parts
            )
    unindexed_patterns = patterns_by_fragment.pop("", {})
    indexed_patterns = list(patterns_by_fragment.values())

    def match_patterns(
        texts: pa.Array, rows: np.ndarray, patterns: dict[int, str]
    ) -> Iterator:
        lowercased = pc.ascii_lower(texts.take(rows))
        for needle_id, pattern in patterns.items():
            yield needle_id, rows[
                np.asarray(pc.match_substring_regex(lowercased, pattern))
            ]

    def match(
        texts: pa.Array,
        hit_rows: np.ndarray,
        fragment_ids: np.ndarray,
        fragment_rows: np.ndarray,
    ) -> Iterator[tuple[int, np.ndarray]]:
        yield from match_patterns(texts, hit_rows, unindexed_patterns)
        order = np.argsort(fragment_ids)
        unique_ids, group_starts = np.unique(fragment_ids[order], return_index=True)
        for fragment_id, rows in zip(
            unique_ids, np.split(fragment_rows[order], group_starts[1:])
        ):
            yield from match_patterns(
                texts, np.unique(rows), indexed_patterns[fragment_id]
            )

    return list(patterns_by_fragment), match


def _build_entry_lookup(
    entries: pa.StructArray, entry_word_ids: np.ndarray
) -> Callable[[np.ndarray, pa.Array], np.ndarray]:
    """Build an as-of lookup from word IDs and timestamps to the index of the valid entry, or -1.

    Uses binary search, so lookups stay fast for words that are frequently enabled and disabled.
    """
    int64_info = np.iinfo(np.int64)
    valid_from = entries.field("valid_from").cast(pa.int64()).to_numpy()
    valid_until = (
        entries.field("valid_until")
        .cast(pa.int64())
        .fill_null(int64_info.max)
        .to_numpy()
    )
    unique_starts = np.unique(valid_from)

    def sort_key(word_ids: np.ndarray, micros: np.ndarray) -> np.ndarray:
        return word_ids * (len(unique_starts) + 1) + np.searchsorted(
            unique_starts, micros, side="right"
        )

    keys = sort_key(entry_word_ids, valid_from)

    def lookup_entries(word_ids: np.ndarray, timestamps: pa.Array) -> np.ndarray:
        micros = timestamps.cast(pa.int64()).fill_null(int64_info.min).to_numpy()
        latest = np.searchsorted(keys, sort_key(word_ids, micros), side="right") - 1
        return np.where(
            (entry_word_ids[latest] == word_ids) & (micros < valid_until[latest]),
            latest,
            -1,
        )

    return lookup_entries
