"""Expected steps between labels against all labellings of short texts."""

from __future__ import annotations

from itertools import product

import numpy as np

from hedonic.llm.language_id import expected_steps, marginals


def test_expected_steps_equal_enumerating_all_labellings():
    chance = np.random.default_rng(4)
    length, labels = 4, 3
    evidence, steps = chance.normal(size=(5 * length, labels)) * 2, chance.normal(size=(labels, labels)) * 2
    expected = np.zeros((labels, labels))
    for text in evidence.reshape(-1, length, labels):
        ways = list(product(range(labels), repeat=length))
        weight = np.exp([sum(text[t, y] for t, y in enumerate(way)) + sum(steps[a, b] for a, b in zip(way, way[1:]))
                         for way in ways])
        for way, share in zip(ways, weight / weight.sum()):
            for a, b in zip(way, way[1:]):
                expected[a, b] += share
    found = marginals(evidence, np.arange(6) * length, steps)
    np.testing.assert_allclose(expected_steps(evidence, found, length, steps), expected, rtol=1e-9)
