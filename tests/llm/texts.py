"""Texts for the tests of the corpus operators."""

import random


def prose(seed, words):
    """Made-up words, drawn like those of ordinary prose."""
    pick = random.Random(seed)
    known = [a + b for a in ("ba", "re", "ti", "lo", "ku", "se") for b in ("", "n", "r", "st", "la", "mo")]
    return " ".join(pick.choice(known) + pick.choice(known) for _ in range(words))
