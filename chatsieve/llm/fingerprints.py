"""I-Match document fingerprints with randomised lexicons (Chowdhury 2002; Kolcz 2004).

Very common words are uninformative and very rare ones are often typos, so the lexicon is limited
to a range of inverse document frequency (IDF). A signature is the hash of a text's sorted,
deduplicated lexicon terms. Since a single changed word still changes it, additional signatures are
computed over random subsets of the lexicon, some of which exclude that word.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatsieve.llm.hashing import splitmix64_finalize
from chatsieve.llm.terms import (
    MAX_BROADCAST_TERMS,
    TermTable,
    WeightLookup,
    TokenizedTexts,
    term_counts,
)

SEPARATOR = ":"
# Stop adding subsets once all remaining ones combined are expected to hold this few of a text's
# terms.
NEGLIGIBLE_TERMS = 0.05


@dataclass(frozen=True)
class LexiconSubsets:
    """Random subsets of a lexicon, where the k-th samples a fraction ``shrink ** k`` of the terms.

    Large subsets suit short texts and small subsets suit long texts. Every text uses the first
    ``count`` subsets, then more until they are too small to contain its terms, so fingerprint size
    is logarithmic in the number of terms. A text with fewer than ``min_terms`` lexicon terms uses
    all of its terms, to avoid collisions between unrelated short texts.
    """

    count: int = 48
    shrink: float = 0.875
    min_terms: int = 5
    seed: int = 0

    def sign(self, tokens: TokenizedTexts, lexicon_lookup: WeightLookup) -> pa.Array:
        """Compute each text's signatures: one over the full lexicon and one per subset."""
        terms, offsets = tokens.distinct(tokens.terms())
        in_lexicon = lexicon_lookup(terms) > 0
        is_short = (
            np.diff(np.searchsorted(np.flatnonzero(in_lexicon), offsets))
            < self.min_terms
        )
        terms, offsets = _filter_terms(
            terms, offsets, in_lexicon | np.repeat(is_short, np.diff(offsets))
        )

        signatures = [_signatures(terms, offsets)]
        subset_counts = self._needed(np.diff(offsets))
        subset_ids = np.arange(1, max(subset_counts, default=0) + 1, dtype=np.uint64)
        salts = splitmix64_finalize(subset_ids + np.uint64(self.seed << 32))
        for subset_id, salt in enumerate(salts | np.uint64(1), 1):
            in_subset = terms.view(np.uint64) * salt < np.uint64(
                self.shrink**subset_id * 2**64
            )
            signatures.append(_signatures(*_filter_terms(terms, offsets, in_subset)))
        truncated = (
            row[: 1 + count] for row, count in zip(zip(*signatures), subset_counts)
        )
        return pa.array(map(SEPARATOR.join, truncated), pa.string())

    def _needed(self, num_terms: np.ndarray) -> list[int]:
        """Return the number of subsets each text needs, given its number of terms."""
        min_fraction = NEGLIGIBLE_TERMS * (1 - self.shrink) / np.maximum(num_terms, 1)
        return (
            np.maximum(np.log(min_fraction) // math.log(self.shrink), self.count)
            .astype(int)
            .tolist()
        )


@dataclass(frozen=True)
class IMatch:
    """Fingerprints arbitrary texts using a lexicon fitted on a corpus."""

    lexicon: TermTable
    subsets: LexiconSubsets

    @classmethod
    def fit(
        cls,
        docs_df: DataFrame,
        idf_band: tuple[float, float] = (math.log(20), math.log(20_000)),
        subsets: LexiconSubsets = LexiconSubsets(),
        max_broadcast: int = MAX_BROADCAST_TERMS,
    ) -> IMatch:
        """Build a lexicon of the terms whose IDF is within ``idf_band``, bounds included.

        IDF is ln(total documents / documents containing the term). Duplicate rows are counted
        separately. An empty corpus produces an empty lexicon.
        """
        frequencies_df = (
            term_counts(docs_df).groupBy("term").agg(F.sum("uses").alias("count"))
        )
        idf = F.log(F.lit(docs_df.count()) / F.col("count"))
        # The tolerance keeps rounding errors from excluding terms exactly on a bound.
        is_in_band = idf.between(idf_band[0] - 1e-12, idf_band[1] + 1e-12)
        lexicon_df = frequencies_df.filter(is_in_band).withColumn("weight", F.lit(1.0))
        return cls(TermTable(lexicon_df, max_broadcast), subsets)

    def fingerprint(
        self, df: DataFrame, text_col: str = "text", output_col: str = "fingerprint"
    ) -> DataFrame:
        """Add ``output_col`` with the text's colon-separated hexadecimal signatures.

        A signature with no terms is empty, so a null or wordless text has only empty signatures.
        Word order, case, punctuation and repeated words are ignored.
        """
        return self.lexicon.annotate(
            df, text_col, output_col, self.subsets.sign, "STRING"
        )

    def likeness(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity of two texts' lexicon terms from their fingerprints.

        With geometrically shrinking subsets, texts with similarity J are expected to match on
        ``log(1 - J) / log(shrink)`` non-empty signatures; this solves that for J. Identical
        fingerprints score exactly 1. Extra signatures in the longer fingerprint are not matches.
        """
        matches = F.zip_with(
            F.split(left, SEPARATOR),
            F.split(right, SEPARATOR),
            lambda a, b: (a == b) & (a != ""),
        )
        num_matches = F.size(F.filter(matches, lambda is_match: is_match))
        estimate = 1 - F.pow(F.lit(self.subsets.shrink), num_matches)
        return F.when(left == right, 1.0).otherwise(estimate)


def _filter_terms(
    terms: np.ndarray, offsets: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.flatnonzero(mask)
    return terms[indices], np.searchsorted(indices, offsets)


def _signatures(terms: np.ndarray, offsets: np.ndarray) -> list[str]:
    packed = terms.astype("<i8").tobytes()
    return [
        xxhash.xxh3_64_hexdigest(packed[start:stop]) if start < stop else ""
        for start, stop in pairwise((offsets * terms.itemsize).tolist())
    ]
