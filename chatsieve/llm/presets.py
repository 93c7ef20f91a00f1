"""Production settings shared by the queries and the corpus pipeline."""

from __future__ import annotations

import os
from pathlib import Path

from chatsieve.llm.mixing import Mixture, round_robin_weights
from chatsieve.llm.packing import SequencePacker
from chatsieve.llm.tokens import Vocabulary


def training_mixture() -> Mixture:
    """Return a mixture of 1.5 times the corpus size, with round-robin source weights 3, 1 and 2."""
    return Mixture(weight=round_robin_weights([3, 1, 2]), scale=1.5, max_epochs=2)


def training_packer(tokenizer_dir: str | None = None) -> SequencePacker:
    """Return a 4096-token word-level BPE packer; the directory defaults to ``$TOKENIZER_DIR``."""
    path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return SequencePacker(
        Vocabulary.from_file(path, end_id=2, by_word=True), sequence_length=4096
    )
