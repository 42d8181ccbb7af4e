"""The ordinal regression agrees with plain calculations on small data made for the test."""

import math

import numpy as np

from orderlake.llm.toxicity import OrdinalModel, fit_ordinal, word_features


def loss(weights, cuts, x, grades, penalty=1e-3):
    """Mean negative log-likelihood of the grades plus the penalty, text by text."""
    total = 0.0
    for row, grade in zip(x, grades, strict=True):
        score = sum(w * v for w, v in zip(weights, row, strict=True))
        below = [0.0, *(1 / (1 + math.exp(-(c - score))) for c in cuts), 1.0]
        total -= math.log(below[grade + 1] - below[grade])
    return total / len(grades) + penalty / 2 * sum(w * w for w in weights)


def test_no_nearby_model_fits_better():
    rng = np.random.default_rng(1)
    x = rng.integers(0, 2, size=(400, 4)).astype(float)
    score = x @ [2.0, -1.5, 0.0, 1.0] + rng.logistic(size=400)
    grades = (score > 0.5).astype(int) + (score > 2.0)
    rows, columns = np.nonzero(x)
    weights, cuts = fit_ordinal(rows, columns, x[rows, columns], grades, 4, rounds=3_000)
    assert cuts[0] < cuts[1]
    best = loss(weights, cuts, x, grades)
    for k in range(6):
        for step in (-0.1, 0.1):
            p = np.concatenate([weights, cuts])
            p[k] += step
            assert loss(p[:4], p[4:], x, grades) > best
    assert np.allclose(weights, [2.0, -1.5, 0.0, 1.0], atol=0.6)  # the weights that made the grades


def test_scores_follow_from_weights_and_thresholds():
    weights = {word_features(b"awful")[0]: 1.5, word_features(b"dreadful")[1]: 2.5}
    score = OrdinalModel(weights, (1.0, 3.0)).scorer()
    logistic = lambda v: 1 / (1 + math.exp(-v))
    for text, total in ((b"Awful, awful day", 1.5), (b"dreadful awful", 4.0), (b"fine " * 50_000, 0.0), (b"", 0.0), (None, 0.0)):
        above = [logistic(total - 1.0), logistic(total - 3.0)]
        chances = [1 - above[0], above[0] - above[1], above[1]]
        severity, level, toxic = score(text)
        assert math.isclose(severity, sum(above)) and math.isclose(toxic, above[0])
        assert level == chances.index(max(chances))
