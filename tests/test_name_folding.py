"""Laws of the name-search normal form, over generated names."""

from __future__ import annotations

import unicodedata

from hypothesis import given, settings
from hypothesis import strategies as st

from pitlane.functions.text import fold_text

LETTERS = "abcdefghijklmnopqrstuvwxyz'-"
# combining acute, grave, diaeresis, circumflex, caron and cedilla
ACCENTS = ["\u0301", "\u0300", "\u0308", "\u0302", "\u030c", "\u0327"]

words = st.lists(st.text(alphabet=LETTERS, min_size=1, max_size=8), min_size=1, max_size=4)


@settings(max_examples=200, deadline=None)
@given(words)
def test_case_does_not_matter(parts):
    name = " ".join(parts)
    assert fold_text(name.upper()) == fold_text(name) == fold_text(name.title())


@settings(max_examples=200, deadline=None)
@given(words, st.lists(st.sampled_from([" ", "  ", "\t", "  "]), min_size=4, max_size=4))
def test_extra_blanks_do_not_matter(parts, gaps):
    spaced = gaps[0] + "".join(p + g for p, g in zip(parts, gaps[1:] + [" "] * len(parts)))
    assert fold_text(spaced) == fold_text(" ".join(parts))


@settings(max_examples=200, deadline=None)
@given(words, st.data())
def test_accents_do_not_matter(parts, data):
    name = " ".join(parts)
    accented = "".join(
        ch + (data.draw(st.sampled_from(ACCENTS)) if ch.isalpha() and data.draw(st.booleans()) else "")
        for ch in name)
    composed = unicodedata.normalize("NFC", accented)
    assert fold_text(composed) == fold_text(name)
