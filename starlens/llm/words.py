"""Words of whole Arrow batches of texts, as numbers instead of Python strings."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text handled at a time, so that memory follows this and not the batch size.
SLICE_BYTES = 8 << 20

#: Byte tables for ``bytes.translate``. Bytes from 0x80 on belong to characters
#: beyond ASCII and stay as they are.
LOWER = bytes(range(256)).lower()
LOWER_ALPHANUMERIC = bytes(
    c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in LOWER
)


class Words(NamedTuple):
    """``vocabulary[index[k]]`` is word k; text i has words ``bounds[i]:bounds[i + 1]``."""

    vocabulary: pa.Array
    index: np.ndarray
    bounds: np.ndarray


def slices(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """Runs of texts of about ``SLICE_BYTES`` (at least one text), with their first row.

    Null texts become empty ones.
    """
    texts = pc.fill_null(texts, "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
    first = 0
    while first < len(texts):
        done = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, done + SLICE_BYTES, "right")))
        yield first, texts.slice(first, last - first)
        first = last


def recoded(texts: pa.Array, table: bytes) -> pa.Array:
    """``texts`` (no nulls) with each UTF-8 byte replaced by its entry in ``table``."""
    _, offsets, data = texts.buffers()
    changed = (data.to_pybytes() if data else b"").translate(table)
    return pa.Array.from_buffers(
        texts.type, len(texts), [None, offsets, pa.py_buffer(changed)], 0, texts.offset
    )


def split_words(texts: pa.Array) -> Words:
    """Words of ``texts`` (no nulls): runs without space, tab, \\n, \\v, \\f and \\r."""
    pieces = pc.ascii_split_whitespace(texts)
    flat = pieces.flatten()
    there = pc.not_equal(flat, "").to_numpy(zero_copy_only=False)
    ends = np.concatenate([[0], np.cumsum(pc.list_value_length(pieces).to_numpy(zero_copy_only=False))])
    before = np.concatenate([[0], np.cumsum(there)])
    coded = flat.filter(pa.array(there)).dictionary_encode()
    return Words(coded.dictionary, coded.indices.to_numpy(), before[ends])
