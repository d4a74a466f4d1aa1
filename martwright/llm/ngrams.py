"""Counting character n-grams of many texts at once."""

from __future__ import annotations

import numpy as np

ORDER = 3
# Characters fall into 256 classes: ASCII as it is, others by their low seven bits.
CLASSES = 256
# Longer texts are cut into chunks.
CHUNK = 1 << 20
# Texts are counted together up to so many characters; each takes some hundred bytes of memory meanwhile.
TOGETHER = 1 << 18


def character_classes(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
    return np.where(codes < 128, codes, 128 + (codes & 127))


def count_ngrams(texts: list[str], order: int = ORDER):
    """Yield text numbers, n-grams and their counts, chunk by chunk of the joined texts.

    An n-gram is the number that its classes form in base 256.  Each text is read
    as if spaces stood before it, so it has as many n-grams as characters.  A very
    long text may be counted in several chunks.
    """
    lead = " " * (order - 1)
    part: list[tuple[int, str]] = []
    size = 0

    def counted():
        sizes = np.array([len(piece) for _, piece in part])
        row = np.repeat(np.arange(len(part)), sizes)
        inside = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        classes = character_classes("".join(piece for _, piece in part))
        grams = classes.copy()
        for back in range(1, order):
            grams[back:] += classes[:-back] << (8 * back)
        keys = ((row << (8 * order)) + grams)[inside >= order - 1]
        keys, counts = np.unique(keys, return_counts=True)
        numbers = np.array([number for number, _ in part])
        return numbers[keys >> (8 * order)], keys & ((1 << (8 * order)) - 1), counts

    for number, text in enumerate(texts):
        text = lead + text
        for at in range(0, len(text) - len(lead), CHUNK):
            piece = text[at : at + CHUNK + len(lead)]
            part.append((number, piece))
            size += len(piece)
            if size >= TOGETHER:
                yield counted()
                part, size = [], 0
    if part:
        yield counted()
