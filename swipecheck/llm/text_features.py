"""Shape features of a text or line: what its characters and words look like, whatever the language."""

from __future__ import annotations

from math import log1p
from operator import eq

import numpy as np

NAMES = (
    "upper", "digit", "symbol", "exclamation", "bar", "stop", "comma", "bytes_per_word",
    "repeated_next", "repeated_words", "capitalised", "short_words", "log_words", "empty",
)

_CLASSES = np.zeros((256, 7))
for _i, _chars in enumerate(("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", "#*$%&<>=_~^{}[]\\/@+", "!", "|", ".?;:", ",")):
    _CLASSES[list(_chars.encode()), _i] = 1


def text_features(text: str) -> np.ndarray:
    """The features named in ``NAMES``, all between 0 and about 1; a text without words has only ``empty`` set."""
    words = text.split()
    if not words:
        return np.eye(len(NAMES))[-1]
    size = len(words)
    data = np.frombuffer(text.encode(), np.uint8)
    shares = np.bincount(data, minlength=256) @ _CLASSES / len(data)
    per_word = min(1.0, len(data) / size / 20)
    return np.array([
        *shares[:2], *np.minimum(1.0, shares[2:] * 5), per_word,
        sum(map(eq, words, words[1:])) / size,
        1 - len(set(words)) / size,
        sum(map(str.istitle, words)) / size,
        sum(len(word) < 4 for word in words) / size,
        log1p(size) / 12, 0.0,
    ])
