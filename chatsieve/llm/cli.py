"""The corpus operators as commands that read one Parquet table and write another."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatsieve.llm.embedding_dedup import EmbeddingDedup
from chatsieve.llm.fingerprints import IMatch
from chatsieve.llm.language import LanguageIdentifier
from chatsieve.llm.line_dedup import remove_repeated_blocks
from chatsieve.llm.mixing import Mixture
from chatsieve.llm.packing import SequencePacker
from chatsieve.llm.sanitising import Sanitiser
from chatsieve.llm.simhash import SimHashDedup
from chatsieve.llm.tokens import Vocabulary
from chatsieve.llm.toxicity import ToxicityModel
from chatsieve.llm.warc import WarcArchive
from chatsieve.session import build_session
from chatsieve.sources.files import Location

Job = Callable[[DataFrame, argparse.Namespace], DataFrame]


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    run(build_session(f"chatsieve {options.command}"), options)


def run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a parsed command, failing fast if the output path already exists."""
    if Location(spark, options.output).exists():
        raise FileExistsError(f"{options.output} exists already")
    options.job(spark.read.parquet(options.input), options).write.parquet(
        options.output
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m chatsieve.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(name: str, job: Job) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument("input", help="the Parquet table to read")
        subparser.add_argument("output", help="the Parquet table to create")
        subparser.set_defaults(job=job)
        return subparser

    add_command("identify-languages", _identify_languages).add_argument(
        "--examples",
        help="a table of doc_id, text and lang to learn from, if not the input",
    )
    add_command("score-toxicity", _score_toxicity).add_argument(
        "--labels",
        required=True,
        help="a table of doc_id and toxic for some of the documents",
    )
    add_command("sanitise", _sanitise)
    add_command("fingerprint", _fingerprint)
    add_command("dedup-lines", _dedup_lines)
    add_command("dedup-texts", _dedup_texts).add_argument(
        "--max-distance", type=int, default=SimHashDedup.max_distance, metavar="BITS"
    )
    add_command("group-vectors", _group_vectors).add_argument(
        "--min-cosine", type=float, default=EmbeddingDedup.min_cosine
    )

    mix = add_command("mix", _mix)
    mix.add_argument(
        "--weight",
        type=_parse_source_weight,
        action="append",
        default=[],
        metavar="SOURCE=WEIGHT",
    )
    mix.add_argument(
        "--scale", type=float, default=Mixture.scale, help="mix size / input size"
    )
    mix.add_argument("--max-epochs", type=int, default=Mixture.max_epochs)

    pack = add_command("pack", _pack)
    pack.add_argument(
        "--tokenizer", required=True, help="a local tokenizers file in JSON"
    )
    pack.add_argument(
        "--end-id", type=int, required=True, help="the id that ends a document"
    )
    pack.add_argument("--pad-id", type=int, default=0)
    pack.add_argument(
        "--sequence-length", type=int, default=SequencePacker.sequence_length
    )

    add_command("archive", _archive).add_argument(
        "--bundles", required=True, help="the folder for the bundles and their index"
    )
    return parser


def _identify_languages(docs: DataFrame, options: argparse.Namespace) -> DataFrame:
    """Add each document's language and its probability."""
    examples = (
        docs.sparkSession.read.parquet(options.examples) if options.examples else docs
    )
    return LanguageIdentifier.fit(examples).predict(docs)


def _score_toxicity(docs: DataFrame, options: argparse.Namespace) -> DataFrame:
    """Add each document's toxicity and its toxic passages."""
    return ToxicityModel.fit(
        docs, docs.sparkSession.read.parquet(options.labels)
    ).score(docs)


def _sanitise(docs: DataFrame, options: argparse.Namespace) -> DataFrame:
    """Rewrite the texts without personal data and the words that reveal it."""
    return (
        Sanitiser()
        .sanitise(docs)
        .withColumn("text", F.col("sanitised"))
        .drop("sanitised")
    )


def _fingerprint(docs: DataFrame, options: argparse.Namespace) -> DataFrame:
    """Add each document's I-Match signatures."""
    return IMatch.fit(docs).fingerprint(docs)


def _dedup_lines(docs: DataFrame, options: argparse.Namespace) -> DataFrame:
    """Delete the blocks of lines that an earlier document has."""
    return remove_repeated_blocks(docs)


def _dedup_texts(docs: DataFrame, options: argparse.Namespace) -> DataFrame:
    """Keep the first document of each group of near copies."""
    return SimHashDedup(max_distance=options.max_distance).keep_one_per_group(docs)


def _group_vectors(embeddings: DataFrame, options: argparse.Namespace) -> DataFrame:
    """List each vector with its group of near copies."""
    return EmbeddingDedup(options.min_cosine).groups(embeddings)


def _mix(docs: DataFrame, options: argparse.Namespace) -> DataFrame:
    """Leave out or repeat documents until each source has its weight, by default 1."""
    weight_exprs = (
        F.when(F.col("source") == source, weight) for source, weight in options.weight
    )
    return Mixture(
        F.coalesce(*weight_exprs, F.lit(1.0)), options.scale, options.max_epochs
    ).apply(docs)


def _pack(docs: DataFrame, options: argparse.Namespace) -> DataFrame:
    """Tokenize the documents and join them into training sequences."""
    vocabulary = Vocabulary.from_file(options.tokenizer, options.end_id)
    packer = SequencePacker(vocabulary, options.sequence_length)
    return packer.sequences(packer.pieces(docs), options.pad_id)


def _archive(pages: DataFrame, options: argparse.Namespace) -> DataFrame:
    """Store pages as WARC records in seekable bundles, and list what reading them back yields."""
    return (
        WarcArchive(Location(pages.sparkSession, options.bundles))
        .write(pages)
        .inventory()
    )


def _parse_source_weight(argument: str) -> tuple[str, float]:
    source, weight = argument.rsplit("=", 1)
    return source, float(weight)
