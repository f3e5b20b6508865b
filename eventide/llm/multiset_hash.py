"""Fingerprints of texts as sums of vectors hashed from their paragraphs.

A fingerprint is the sum of one wide vector for each paragraph, modulo a power
of two in each place. So it does not depend on the order of the paragraphs, and
a paragraph is put in or taken out by adding or subtracting its own vector,
without the rest of the text. The vector has two parts:

* four places modulo 2**64 from the paragraph's BLAKE2b digest. They tell apart
  texts whose paragraphs differ;
* ``SIGNED`` places modulo 2**16. Each character adds +1 or -1 to one of them,
  which its next ``WINDOW`` characters choose. Products of these places
  estimate how many such windows two texts share.
"""

from __future__ import annotations

import base64
import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

SIGNED = 128
WINDOW = 8
#: Characters that are hashed at a time, which bounds the memory for very long texts.
SLICE = 1 << 20


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers over all bits (the finaliser of SplitMix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def signed_places(paragraphs: list[str]) -> np.ndarray:
    """The signed part of the summed vectors of some paragraphs."""
    gap = "\n" * WINDOW  # no window reaches into the next paragraph
    codes = np.frombuffer((gap.join(paragraphs) + gap).encode("utf-32-le"), np.uint32)
    places = np.zeros(2 * SIGNED, np.int64)
    for start in range(0, len(codes) - WINDOW, SLICE):
        part = codes[start:start + SLICE + WINDOW - 1].astype(np.uint64)
        windows, width = mixed(part + np.uint64(1)), 1
        while width < WINDOW:
            windows = mixed(windows[:-width] * np.uint64(3) + windows[width:])
            width *= 2
        windows = windows[part[:len(windows)] != 10]
        places += np.bincount((windows >> np.uint64(56)).astype(np.int64), minlength=2 * SIGNED)
    return (places[0::2] - places[1::2]).astype(np.int16)


def summed(paragraphs: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The sum of the paragraphs' vectors, as its two parts."""
    digests = b"".join([hashlib.blake2b(p.encode(), digest_size=32).digest() for p in paragraphs])
    return np.frombuffer(digests, np.uint64).reshape(-1, 4).sum(axis=0, dtype=np.uint64), signed_places(paragraphs)


def packed(parts: tuple[np.ndarray, np.ndarray]) -> str:
    return base64.b64encode(parts[0].tobytes() + parts[1].tobytes()).decode()


def unpacked(fingerprint: str) -> tuple[np.ndarray, np.ndarray]:
    data = base64.b64decode(fingerprint)
    return np.frombuffer(data[:32], np.uint64), np.frombuffer(data[32:], np.int16)


def changed(fingerprint: str, inserted: list[str] = (), deleted: list[str] = ()) -> str:
    """The fingerprint after some paragraphs came in and others went, from these alone."""
    parts = unpacked(fingerprint)
    for paragraphs, step in ((inserted, np.add), (deleted, np.subtract)):
        if paragraphs:
            parts = tuple(step(a, b) for a, b in zip(parts, summed(paragraphs)))
    return packed(parts)


@F.pandas_udf(T.StringType())
def fingerprint(texts: pd.Series) -> pd.Series:
    """Fingerprint of a whole text, whose lines are its paragraphs. A null text counts as empty."""
    return pd.Series([packed(summed((text or "").split("\n"))) for text in texts])


@F.pandas_udf(T.DoubleType())
def likeness(left: pd.Series, right: pd.Series) -> pd.Series:
    """Share of windows that two texts have in common, from 0 to 1, estimated from their fingerprints.

    Equal fingerprints give 1. The error is about 1 / sqrt(``SIGNED``).
    """
    def alike(a: str, b: str) -> float:
        if a == b:
            return 1.0
        x, y = (unpacked(f)[1].astype(np.int64) for f in (a, b))
        size = int(x @ x + y @ y)
        return min(1.0, max(0.0, 2 * int(x @ y) / size)) if size else 0.0

    return pd.Series([alike(a, b) for a, b in zip(left, right)], dtype="float64")
