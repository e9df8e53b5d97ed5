"""Document fingerprints: a digest of byte-triplet bucket quartiles.

Byte triplets of a sliding window are hashed into 128 buckets. The digest
keeps, per bucket, in which quartile of all bucket counts it lies (two bits),
and the length of the text on a logarithmic scale. Small edits move few
counts across a quartile, so the digests of similar texts differ little.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKETS = 128
#: Offsets of the second and third byte of the triplets taken from a window of five.
TRIPLETS = ((1, 2), (1, 3), (2, 3), (1, 4), (2, 4), (3, 4))
#: Difference at which two digests count as unlike; a larger one is cut to it.
MOST_DIFFERENCE = 256
_SLICE = 1 << 20


def _table(name: str) -> np.ndarray:
    """256 hash bytes, one for each byte value, from a rule."""
    return np.array([hashlib.blake2b(bytes([i]), digest_size=1, key=name.encode()).digest()[0] for i in range(256)], np.uint8)


_FIRST, _SECOND, _THIRD = _table("first"), _table("second"), _table("third")


def bucket_counts(data: bytes) -> np.ndarray:
    """How many byte triplets of ``data`` fall into each bucket."""
    counts = np.zeros(BUCKETS, np.int64)
    for start in range(0, len(data), _SLICE):
        part = np.frombuffer(data, np.uint8, min(len(data) - start, _SLICE + 4), start)
        one, two, three = _FIRST[part], _SECOND[part], _THIRD[part]
        for number, (i, j) in enumerate(TRIPLETS):
            n = min(_SLICE, len(part) - j)
            if n > 0:
                hashed = (one[:n] ^ two[i:i + n] ^ three[j:j + n] ^ np.uint8(21 * number)) & np.uint8(BUCKETS - 1)
                counts += np.bincount(hashed, minlength=BUCKETS)
    return counts


def digest(text: str | None) -> str:
    """66 hexadecimal digits: length code, then 128 quartile codes. Null counts as empty."""
    data = (text or "").encode()
    counts = bucket_counts(data)
    quartiles = np.sort(counts)[[BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]]
    codes = (counts[:, None] > quartiles).sum(1).astype(np.uint8).reshape(-1, 4)
    packed = codes[:, 0] << 6 | codes[:, 1] << 4 | codes[:, 2] << 2 | codes[:, 3]
    length = min(255, round(math.log1p(len(data)) / math.log(1.15)))
    return bytes([length, *packed.tolist()]).hex()


def difference(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Bounded difference scores of digests given as rows of bytes.

    One point for each quartile step a bucket differs by, three more for
    opposite quartiles, one for each step of the length code.
    """
    score = np.abs(left[:, 0].astype(int) - right[:, 0])
    for shift in (0, 2, 4, 6):
        steps = np.abs((left[:, 1:] >> shift & 3).astype(np.int8) - (right[:, 1:] >> shift & 3).astype(np.int8))
        score += steps.sum(1, dtype=int) + 3 * (steps == 3).sum(1)
    return np.minimum(score, MOST_DIFFERENCE)


@F.pandas_udf(T.StringType())
def _digests(texts: pd.Series) -> pd.Series:
    return texts.map(digest)


@F.pandas_udf(T.DoubleType())
def _likeness(left: pd.Series, right: pd.Series) -> pd.Series:
    rows = [np.frombuffer(bytes.fromhex("".join(side)), np.uint8).reshape(len(side), -1) for side in (left, right)]
    return pd.Series(1 - difference(*rows) / MOST_DIFFERENCE)


def fingerprint(text: Column) -> Column:
    """The digest of a text column. Equal texts have equal digests; null counts as empty."""
    return _digests(F.coalesce(text, F.lit("")))


def likeness(left: Column, right: Column) -> Column:
    """1 for equal digests, 0 for a difference of :data:`MOST_DIFFERENCE` or more."""
    return _likeness(left, right)
