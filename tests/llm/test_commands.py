"""End-to-end tests for the corpus CLI commands. All texts and addresses are synthetic."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from tokenizers import Tokenizer

from chatsieve.llm import cli
from tests.helpers import frame, rows
from tests.llm.corpus import documents, generate_text


@pytest.fixture
def run(spark, tmp_path):
    def run_command(name, input_df, *options):
        source = str(tmp_path / "input")
        target = str(tmp_path / "output")
        input_df.write.parquet(source)
        cli.run(
            spark,
            cli.build_parser().parse_args([name, source, target, *map(str, options)]),
        )
        return spark.read.parquet(target)

    return run_command


def test_refuses_to_overwrite_existing_output(spark, run, tmp_path):
    (tmp_path / "output").write_text("precious")
    with pytest.raises(FileExistsError):
        run("dedup-lines", documents(spark, [(1, "text")]))
    assert (tmp_path / "output").read_text() == "precious"


def test_identify_languages_trains_on_examples_table(spark, run, tmp_path):
    examples = frame(
        spark,
        [(1, generate_text(1, 50), "xx")],
        "doc_id BIGINT, text STRING, lang STRING",
    )
    examples.write.parquet(str(tmp_path / "examples"))
    docs = documents(spark, [(1, "words"), (2, "123")])
    result = run("identify-languages", docs, "--examples", tmp_path / "examples")
    assert rows(result, "doc_id", "lang_pred") == [(1, "xx"), (2, "und")]


def test_score_toxicity_includes_unlabelled_documents(spark, run, tmp_path):
    frame(spark, [(1, 0)], "doc_id BIGINT, toxic INT").write.parquet(
        str(tmp_path / "labels")
    )
    docs = documents(spark, [(1, "kind words"), (2, "more words")])
    result = run("score-toxicity", docs, "--labels", tmp_path / "labels")
    assert rows(result.filter("score < 0.3"), "doc_id") == [(1,), (2,)]


def test_sanitise_output_excludes_original_text(spark, run):
    (row,) = run("sanitise", documents(spark, [(1, "ask kim@example.org")])).collect()
    assert row.text == "ask [email]" and "kim" not in str(row)


def test_duplicates_get_equal_fingerprints(spark, run):
    result = run("fingerprint", documents(spark, [(1, "a b"), (2, "B, a"), (3, "c")]))
    first, duplicate, other = (
        value for _, value in rows(result, "doc_id", "fingerprint")
    )
    assert first == duplicate != other


def test_dedup_lines_removes_repeated_line(spark, run):
    line = "a line that both documents have"
    result = run("dedup-lines", documents(spark, [(1, line), (2, f"own\n{line}")]))
    assert rows(result, "doc_id", "text") == [(1, line), (2, "own")]


def test_dedup_texts_drops_duplicate_document(spark, run):
    docs = documents(
        spark,
        enumerate([generate_text(1, 50), generate_text(2, 50), generate_text(1, 50)]),
    )
    assert rows(run("dedup-texts", docs), "doc_id") == [(0,), (1,)]


def test_group_vectors_respects_min_cosine(spark, run):
    data = [(1, [1.0, 0.0], 0), (2, [1.0, 0.5], 0), (3, [-1.0, 0.0], 0)]
    vectors = frame(spark, data, "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT")
    result = run("group-vectors", vectors, "--min-cosine", 0.85)
    assert rows(result, "vec_id", "component_id") == [(1, 1), (2, 1), (3, 3)]


def test_mix_applies_source_weights(spark, run):
    data = [(doc_id, "two words", "ab"[doc_id % 2]) for doc_id in range(40)]
    docs = frame(spark, data, "doc_id BIGINT, text STRING, source STRING")
    assert Counter(rows(run("mix", docs, "--weight", "a=3"), "source")) == {
        ("a",): 30,
        ("b",): 10,
    }


def test_pack_uses_given_tokenizer(spark, run):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    options = (
        "--tokenizer",
        path,
        "--end-id",
        50256,
        "--sequence-length",
        5,
        "--pad-id",
        7,
    )
    result = run("pack", documents(spark, [(1, "two words")]), *options)
    assert result.first().ids == [
        *Tokenizer.from_file(path).encode("two words").ids,
        50256,
        7,
        7,
    ]


def test_archive_writes_bundles_to_given_directory(spark, run, tmp_path):
    data = [(1, "https://example.org/", "<p>")]
    pages = frame(spark, data, "page_id BIGINT, url STRING, html STRING")
    result = run("archive", pages, "--bundles", tmp_path / "bundles")
    assert rows(result, "page_id", "payload_bytes") == [(1, 3)]
    assert list((tmp_path / "bundles").rglob("*.zst"))
