"""Token ids of many texts, by a tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from .common import IS_SPACE, SpanHashes, runs, slices, utf8

#: First bytes of the characters among which Unicode has further white space.
_MAY_BE_SPACE = np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """``name`` in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class PieceEncoder:
    """Encodes each distinct piece of text once, as the library does: the string of a special token gives its id.

    A piece begins at a single space or line end between two words, where these tokenizers
    never join a token across. At most about ``most`` pieces are remembered between calls;
    then it starts anew, so memory is bounded.
    """

    def __init__(self, path: str, most: int = 2_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.most = most
        self._forget()

    def _forget(self) -> None:
        self.known, self.at, self.lengths = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int32)
        self.ids = np.zeros(0, np.uint32)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another (uint32), and how many each has."""
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets) - 1, np.int64)
        space = IS_SPACE[data]
        begins = np.zeros(len(data) + 1, bool)
        begins[1:-2] = space[1:-1] & ~space[:-2] & ~space[2:] & ~_MAY_BE_SPACE[data[2:]]
        begins[offsets] = True
        starts = np.flatnonzero(begins[:-1])
        ends = np.append(starts[1:], len(data))
        hashes, first, codes = np.unique(SpanHashes(data).of(starts, ends), return_index=True, return_inverse=True)
        if len(self.known) > self.most:
            self._forget()
        place = np.searchsorted(self.known, hashes)
        new = np.flatnonzero(np.append(self.known, np.uint64(0))[place] != hashes) if len(self.known) else np.arange(len(hashes))
        if len(new):
            whole = data.tobytes()
            pieces = [whole[a:b].decode() for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist())]
            found = [e.ids for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
            lengths = np.fromiter(map(len, found), np.int32, len(found))
            self.at = np.insert(self.at, place[new], len(self.ids) + np.cumsum(lengths) - lengths)
            self.lengths = np.insert(self.lengths, place[new], lengths)
            self.known = np.insert(self.known, place[new], hashes[new])
            self.ids = np.append(self.ids, np.fromiter((i for x in found for i in x), np.uint32))
            place = np.searchsorted(self.known, hashes)
        lengths = self.lengths[place][codes].astype(np.int64)
        ids = self.ids[np.repeat(self.at[place][codes], lengths) + runs(lengths)]
        ends = np.append(0, np.cumsum(lengths))[np.searchsorted(starts, offsets)]
        return ids, np.diff(ends)


_ENCODERS: dict[str, PieceEncoder] = {}


def encoder(path: str) -> PieceEncoder:
    """The encoder of this Python process for ``path``: workers that Spark uses again keep what they learned."""
    if path not in _ENCODERS:
        _ENCODERS[path] = PieceEncoder(path)
    return _ENCODERS[path]


def encoded_slices(texts: pa.Array, path: str, end_id: int, most: int = 2_000_000) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first, ids, lengths) for runs of texts of about ``most`` bytes, each text's ids followed by ``end_id``; null is empty."""
    data, offsets = utf8(texts)
    for first, last in slices(offsets, most):
        ids, lengths = encoder(path).encode(data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        yield first, np.insert(ids, np.cumsum(lengths), np.uint32(end_id)), lengths + 1
