"""Personal data patterns against plain pattern matching on random texts, and on runs that plain matching is slow for."""

from __future__ import annotations

import random
import re
import time

import pyarrow as pa
import pytest

from cinelake.llm import personal_data

EDGE = re.compile(r"^[^0-9A-Za-z+(]+|[^0-9A-Za-z]+$")


def plain_spans(text):
    def sound(kind, found):
        digits = re.sub("[^0-9]", "", found)
        if kind == 1:
            return all(int(p) <= 255 for p in found.split("."))
        return kind == 0 or (12 <= len(digits) <= 19 and personal_data.luhn(digits) if kind == 2 else 9 <= len(digits) <= 15)

    patterns = (personal_data.EMAIL, personal_data.IP, personal_data.CARD, personal_data.PHONE)
    return sorted((m.start(), m.end(), k) for k, p in enumerate(patterns) for m in p.finditer(text) if sound(k, m[0]))


@pytest.mark.parametrize("letters", ["ab@@._%-, é", "012.. 5", "0123456789 -+().", "a1@.+-( !9 \t"])
def test_patterns_on_random_texts(letters):
    rng = random.Random(letters)
    found = 0
    for _ in range(20_000):
        text = "".join(rng.choice(letters) for _ in range(rng.randint(0, 45)))
        at_words = [m.span() for m in re.finditer(r"[^\x20\x09-\x0D]+", text) if "@" in m[0]]
        spans = personal_data.pattern_spans(text, at_words)
        assert spans == plain_spans(text)
        found += len(spans)
        for token in text.split():
            core = EDGE.sub("", token)
            assert personal_data.core_of(token) == (token.find(core) if core else 0, core)
    assert found > 100


def test_long_runs_take_time_in_proportion():
    field = personal_data.SkipChainField({}, *[personal_data.np.ones((9, 9))] * 2)
    size = 300_000
    texts = ["0" * size + ".1.1.1", "1" * size, "1." * size, "a" * size + " @" + "b" * size, "@" * size, "a@b" * size, "x@" + "y." * size,
             "1" + "!" * size + "1", "+1" + " " * size + "x", "+" * size, "- " * size, "1 " * size, "0" * size + ".0.0.0"]
    started = time.process_time()
    spans = field.spans(pa.array(texts))
    assert time.process_time() - started < 120
    assert spans[0][0][:3] == (0, size + 6, 1) and spans[6][0][:3] == (0, 2 * size + 1, 0)
