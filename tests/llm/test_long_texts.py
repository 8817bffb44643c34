"""Time grows with a text's length, not with its square, on the worst texts we know of; all are made up."""

import time

import pytest

from vitrine.llm.identifiers import find_disguised, find_identifiers, mask
from vitrine.llm.main_text import main_blocks

PAGES = ["<script ", "<p ", '<p ">x" ', "<p '", "<nav>x", "<nav></p>", "<nav><article>x", "<div class=ad><div>x</div>", "<!"]


def assert_in_proportion(work, unit, size=500_000):
    """Four times the text may take eight times as long; a square would take sixteen times."""
    seconds = []
    for length in (size, 4 * size):
        text = unit * (length // len(unit))
        start = time.process_time()
        work(text)
        seconds.append(time.process_time() - start)
    assert seconds[1] < 8 * seconds[0] + 1, seconds


@pytest.mark.parametrize("unit", PAGES)
def test_pages(unit):
    assert_in_proportion(main_blocks, unit)


@pytest.mark.parametrize("unit", [" ", "\n one", "a@b.org ", "а@b.org ", "x at y dot z ", "( at ", "one - ", "+1 ", "1.1.", "1 ", "dot ",
                                  "at x  "])
def test_masking(unit):
    def work(text):
        plain = find_identifiers(text)
        mask(text, plain + find_disguised("one two " + text + " [at] one dot org", plain))

    assert_in_proportion(work, unit)
