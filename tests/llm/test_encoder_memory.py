"""Test the memory usage of the encoder's word cache. Allocation counts are process-wide, so this runs in isolation."""

import string
import sys
from itertools import product
from pathlib import Path

from fleetlake.llm.token_store import Encoder
from tests.llm.test_token_store import reference_token_ids, tokenizer_file


def test_large_vocabulary_is_not_cached_as_python_objects():
    words = list(map("".join, product(string.ascii_lowercase[:18], repeat=4)))
    encoder = Encoder(Path(tokenizer_file()).read_text(encoding="utf-8"), end_id=70_000)
    encoder.encode("A first text, so that all modules are loaded.")
    blocks_before = sys.getallocatedblocks()
    encoder.encode(" ".join(words))
    assert sys.getallocatedblocks() - blocks_before < len(words) / 4
    sample_text = " ".join(f"{word} {word.title()}," for word in words[::50])
    assert [encoder.encode(sample_text)] == reference_token_ids(
        [sample_text], end_id=70_000
    )
