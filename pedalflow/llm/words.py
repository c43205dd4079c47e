"""Words of many texts at once, as codes into a table of the distinct ones."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def byte_set(characters: bytes) -> np.ndarray:
    """For each byte, whether it is one of ``characters``."""
    found = np.zeros(256, bool)
    found[list(characters)] = True
    return found


def joined(texts: list[bytes]) -> np.ndarray:
    """The bytes of all texts, a line feed after each."""
    return np.frombuffer(b"\n".join([*texts, b""]), np.uint8)


def split_words(data: np.ndarray, inside: np.ndarray, cuts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Runs of bytes where ``inside`` holds, also ended where ``cuts`` does: where each starts, its code, the distinct ones by code."""
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] if cuts is None else ~inside[:-1] | cuts[1:]
    ends = np.append(np.flatnonzero(begins[inside]), np.count_nonzero(inside)).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(data[inside])])
    words = words.dictionary_encode()
    return np.flatnonzero(begins), words.indices.to_numpy(), words.dictionary
