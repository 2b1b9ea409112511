"""Hashed character n-grams of texts as rows of numbers for linear models."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from newslens.llm.words import text_buffer

_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def ngram_rows(texts: pa.Array, sizes: tuple[int, ...], bits: int, rows: int = 512) -> Iterator[np.ndarray]:
    """For each ``rows`` texts, how often their n-grams fall into each of ``2 ** bits`` buckets, as rows of length 1.

    N-grams are runs of bytes in lower case (A-Z); texts too short for one give a row of zeros.
    """
    data, ends = text_buffer(pc.ascii_lower(texts.cast(pa.large_string())))
    for low in range(0, len(texts), rows):
        first = ends[low : low + rows + 1]
        part = data[first[0] : first[-1]].astype(np.uint64)
        row = np.repeat(np.arange(len(first) - 1), np.diff(first))
        counts = np.zeros((len(first) - 1) << bits)
        for size in sizes:
            n = len(part) - size + 1
            if n > 0:
                gram = np.full(n, size, np.uint64)
                for step in range(size):
                    gram = (gram << np.uint64(8)) | part[step : step + n]
                same = row[:n] == row[size - 1 :]
                bucket = ((gram * _SPREAD) >> np.uint64(64 - bits)).astype(np.int64)
                counts += np.bincount(((row[:n] << bits) | bucket)[same], minlength=len(counts))
        x = np.sqrt(counts.reshape(-1, 1 << bits)).astype(np.float32)  # damped, so that one frequent n-gram doesn't decide
        yield x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)
