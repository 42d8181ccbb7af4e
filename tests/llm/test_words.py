"""Words hashed a text at a time are told apart like words taken one by one."""

import numpy as np

from orderlake.llm.toxicity import OrdinalModel, word_features
from orderlake.llm.words import hashes_and_stems, split_words, word_hashes

# made up for the test: words around the lengths where hashing changes its way
LONG = [b"x" * n + end for n in (3, 4, 7, 8, 15, 16, 63, 64, 65, 200) for end in (b"", b"a", b"b")]
TEXTS = [b"One, two  ONE!", None, b"", b" ... ", "Größe größe".encode(), b" ".join(LONG), b"two"]


def test_equal_words_and_only_they_have_equal_hashes():
    words = [(i, word) for i, text in enumerate(TEXTS) for word in split_words(text)]
    texts, hashes, stems = hashes_and_stems(TEXTS, 4)
    assert texts.tolist() == [i for i, _ in words]
    assert len(set(hashes.tolist())) == len({w for _, w in words}) == len(set(zip(hashes.tolist(), (w for _, w in words))))
    assert len(set(stems.tolist())) == len({w[:4] for _, w in words}) == len(set(zip(stems.tolist(), (w[:4] for _, w in words))))
    assert np.array_equal(np.concatenate([word_hashes(text) for text in TEXTS]), hashes)


def test_texts_weighed_together_have_the_weights_of_their_distinct_words():
    weights = {f: float(n) for n, word in enumerate([b"one", b"two", LONG[-1]], 1) for f in word_features(word)}
    expected = [sum(weights.get(f, 0.0) for word in set(split_words(text)) for f in word_features(word)) for text in TEXTS]
    assert OrdinalModel(weights).weigher()(TEXTS).tolist() == expected
    assert not OrdinalModel().weigher()(TEXTS).any()
