"""Tests for Hilbert curve keys, per-word tokenization and sequence packing round trips."""

from __future__ import annotations

import struct
import zlib
from collections import defaultdict
from dataclasses import replace
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from tokenizers import Tokenizer

from chatsieve.llm import queries
from chatsieve.llm.hilbert import hilbert_keys
from chatsieve.llm.presets import training_packer
from chatsieve.llm.tokens import build_encoder
from tests.helpers import sort_rows, rows, settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    generate_text,
    with_colliding_columns,
)

EDGE_CASE_FRAGMENTS = [
    *" \t\n\x0b\x1c\x85 ́'ΣİA.,1",
    "'s",
    "'ll",
    "<|endoftext|>",
    "<|",
    "word",
]


@pytest.fixture(scope="module")
def packer():
    return replace(training_packer(), sequence_length=96)


@pytest.fixture(scope="module")
def tokenizer(packer):
    return Tokenizer.from_str(packer.vocabulary.definition)


@pytest.fixture(scope="module")
def encode_by_word(packer):
    return build_encoder(packer.vocabulary.definition, by_word=True)


def reference_token_ids(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


@examples(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map(
            "".join
        ),
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, encode_by_word, texts):
    actual = encode_by_word(pa.array(texts, pa.string()))
    assert [[*ids, 2] for ids in actual] == [
        reference_token_ids(tokenizer, text) for text in texts
    ]


@pytest.mark.parametrize("by_word", [True, False])
def test_sequences_are_full_and_round_trip_every_document(
    spark, packer, tokenizer, by_word
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 70_000),
        *(generate_text(n, n) for n in range(80)),
    ]
    data = [*enumerate(texts), (None, "no id"), (4, "same id"), *[(9, texts[9])] * 30]
    packer = replace(packer, vocabulary=replace(packer.vocabulary, by_word=by_word))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        pieces = packer.pieces(with_colliding_columns(documents(spark, data)))
    sequences = dict(rows(packer.sequences(pieces, pad_id=-1), "sequence_id", "ids"))
    assert list(sequences) == list(range(len(sequences)))
    assert all(
        len(ids) == 96 and -1 not in ids for ids in list(sequences.values())[:-1]
    )

    restored = defaultdict(list)
    for piece in pieces.orderBy("start").collect():
        ids = restored[piece.doc_id, piece["copy"], piece.doc_tokens]
        assert piece.start == len(ids)
        ids += sequences[piece.sequence_id][piece.offset : piece.offset + piece.length]
    expected = sort_rows(
        (doc_id, reference_token_ids(tokenizer, text)) for doc_id, text in data
    )
    assert sort_rows((key[0], ids) for key, ids in restored.items()) == expected
    token_count = sum(len(ids) - ids.count(-1) for ids in sequences.values())
    assert token_count == sum(len(ids) for _, ids in expected)


def test_similar_documents_are_adjacent_and_duplicates_are_separated(spark, packer):
    languages = list(SYLLABLES)
    docs = documents(
        spark, [(n, generate_text(n, 150, languages[n % 3])) for n in range(300)] * 2
    )

    def get_packing_order(df):
        first_pieces = packer.pieces(df).filter("start = 0")
        return [
            doc_id
            for _, _, doc_id in rows(first_pieces, "sequence_id", "offset", "doc_id")
        ]

    doc_ids = get_packing_order(docs)
    assert sum(a % 3 == b % 3 for a, b in pairwise(doc_ids)) > 0.85 * len(doc_ids)
    assert doc_ids[:300] == doc_ids[300:]
    assert doc_ids == get_packing_order(docs.repartition(5))


def test_last_sequence_is_padded_unless_length_is_power_of_two(spark, packer):
    for num_words, expected_length in ((3, 4), (4, 96)):
        pieces = packer.pieces(documents(spark, [(1, "a " * num_words)]))
        assert len(packer.sequences(pieces).first().ids) == expected_length


def test_empty_input(spark, packer):
    assert packer.pieces(documents(spark, [])).count() == 0


def test_stored_document_checksums_match_token_ids(spark, small_tables, tokenizer):
    texts = rows(queries.read_table(spark, small_tables, "documents"), "doc_id", "text")
    ids_by_doc = {
        doc_id: reference_token_ids(tokenizer, text) for doc_id, text in texts
    }
    pieces = queries.packed_pieces(spark, small_tables)
    position = 0
    for piece in pieces.orderBy("sequence_id", "offset").collect():
        token_ids = ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length]
        assert piece.ids_crc32 == zlib.crc32(
            struct.pack(f"<{piece.length}I", *token_ids)
        )
        assert piece.doc_tokens == len(ids_by_doc[piece.doc_id])
        assert (piece.sequence_id, piece.offset) == divmod(position, 4096)
        position += piece.length
    assert position == sum(map(len, ids_by_doc.values()))
