"""Normalize texts to lowercase words and encode them as one NumPy array of 16-bit symbols."""

import unicodedata

import numpy as np
import pyarrow as pa

from milepost.llm.frames import lengths_to_offsets

SPACE = ord(" ")
N_SYMBOLS = 1 << 16
# Surrogates never occur in the text, so letters above U+FFFF are hashed into their range.
_SURROGATES = range(0xD800, 0xE000)


def encode_letters(texts: pa.Array, padding: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercased letters of all texts as a flat array, with the offset of each text.

    Each encoded text starts with ``padding`` spaces (must be at least one), followed by its words.
    A word is a run of Unicode letters and marks, and is terminated by a single space.
    """
    padded = [f"{' ' * padding}{text} " for text in texts.to_pylist()]
    starts = lengths_to_offsets([len(text) for text in padded])[:-1]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4").astype(
        np.intp
    )

    counts = np.bincount(code_points)
    observed = np.flatnonzero(counts)
    lookup_table = np.zeros(len(counts), "<u2")
    lookup_table[observed] = [
        _encode_character(chr(code_point)) for code_point in observed
    ]
    symbols = lookup_table[code_points]

    keep_mask = symbols != SPACE
    keep_mask[1:] |= symbols[:-1] != SPACE
    keep_mask[starts[:, None] + np.arange(padding)] = True
    return symbols[keep_mask], lengths_to_offsets(np.add.reduceat(keep_mask, starts))


def _encode_character(character: str) -> int:
    if unicodedata.category(character)[0] not in "LM":
        return SPACE
    code_point = ord(character.lower()[0])
    return (
        code_point
        if code_point < N_SYMBOLS
        else _SURROGATES[code_point % len(_SURROGATES)]
    )
