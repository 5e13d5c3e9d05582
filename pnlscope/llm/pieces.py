"""Texts as sequences of repeated pieces, so that slow work is done once for each distinct piece."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa


def ranges(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The numbers ``first[i] .. first[i] + count[i] - 1`` of all ``i``, end to end."""
    last = np.cumsum(count)
    return np.arange(int(last[-1]) if len(last) else 0) + np.repeat(first - (last - count), count)


def coded_pieces(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Cut ``data``, UTF-8 bytes, at ``starts``: the number of each piece, and the distinct pieces by number.

    ``starts`` are character boundaries in ascending order, the first is 0.
    """
    offsets = np.append(starts, len(data)).astype(np.int64)
    pieces = pa.Array.from_buffers(pa.large_string(), len(starts),
                                   [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])
    coded = pieces.dictionary_encode()
    return coded.indices.to_numpy(), coded.dictionary


def distinct_pieces(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, list[str]]:
    """``coded_pieces`` with the distinct pieces as a list."""
    which, pieces = coded_pieces(data, starts)
    return which, pieces.to_pylist()


def one_core() -> None:
    """Keep the tokenizers library of this worker on the one core that its task has."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
