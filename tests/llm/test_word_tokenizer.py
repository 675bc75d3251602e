"""The tokenizer's memory of words: small, and without effect on the ids."""

import os
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from cinelake.llm import packing

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def made_up_words(n: int) -> list[str]:
    """Words of random letters, made up for the test; some end in signs."""
    letters = np.random.default_rng(5).integers(97, 123, (n, 9)).astype(np.uint8)
    return [row.tobytes().decode() + ("", ".", "?!")[i % 3] for i, row in enumerate(letters)]


def test_known_words_take_little_memory():
    tokenizer = packing.WordTokenizer(FILE)
    texts = pa.array([" ".join(made_up_words(60_000))])
    tokenizer.encode(pa.array(["word " * 200_000]))  # tables that don't depend on the words
    tracemalloc.start()
    try:
        tokenizer.encode(texts)
        held = tracemalloc.get_traced_memory()[0]
    finally:
        tracemalloc.stop()
    assert held / 60_000 < 100


@pytest.mark.parametrize("limit", [0, 50, 1_000_000])
def test_ids_do_not_depend_on_what_is_known(monkeypatch, limit):
    monkeypatch.setattr(packing, "CACHED_WORDS", limit)
    tokenizer = packing.WordTokenizer(FILE)
    some = made_up_words(90)
    texts = ["", " \n", "One word. Another word?! (word) Ünï straße; 12,5", " ".join(some), " ".join(reversed(some)), "word word."]
    for _ in range(2):
        for text in texts:
            expected = tokenizer.tokenizer.encode(text, add_special_tokens=False).ids
            assert np.frombuffer(tokenizer.encode(pa.array([text]))[0], "<u4").tolist() == expected
