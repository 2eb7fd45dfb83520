"""Token ids of pieces of text that come again and again."""

from __future__ import annotations

from collections.abc import Callable
from itertools import repeat

import numpy as np
import pyarrow as pa

from sitepulse.llm.arrays import ranges

#: For each tokenizer, the ids of all pieces in a row and each piece's number of ids.
Encoded = list[tuple[np.ndarray, np.ndarray]]


class PieceIds:
    """Asks the tokenizers once for a piece, as long as it is among those used most."""

    def __init__(self, encode: Callable[[list[str]], Encoded], kept: int = 300_000):
        self.encode, self.kept = encode, kept
        self.known: dict[str, int] = {}
        self.uses, self.tables = np.empty(0, np.int64), []

    def _forget(self) -> None:
        """Keep the half of the pieces that was used most."""
        stay = np.sort(np.argsort(-self.uses, kind="stable")[:self.kept // 2])
        names = list(self.known)
        self.known = {names[i]: n for n, i in enumerate(stay.tolist())}
        self.uses = self.uses[stay]
        self.tables = [_taken(ids, sizes, stay) for ids, sizes in self.tables]

    def of(self, pieces: pa.Array) -> Encoded:
        """The ids of all pieces of a string array."""
        if len(self.known) > self.kept:
            self._forget()
        coded = pieces.dictionary_encode()
        spelled, codes = coded.dictionary.to_numpy(zero_copy_only=False).tolist(), coded.indices.to_numpy()
        at = np.fromiter(map(self.known.get, spelled, repeat(-1)), np.int64, len(spelled))
        new = np.flatnonzero(at < 0)
        if len(new):
            names = [spelled[i] for i in new.tolist()]
            found = self.encode(names)
            at[new] = np.arange(len(self.known), len(self.known) + len(new))
            self.known.update(zip(names, at[new].tolist(), strict=True))
            self.uses = np.concatenate([self.uses, np.zeros(len(new), np.int64)])
            self.tables = [tuple(map(np.concatenate, zip(old, own, strict=True))) for old, own in zip(self.tables, found, strict=True)] if self.tables else found
        self.uses[at] += np.bincount(codes, minlength=len(at))
        return [_taken(ids, sizes, at[codes]) for ids, sizes in self.tables]


def _taken(ids: np.ndarray, sizes: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    first = np.cumsum(sizes) - sizes
    return ids[ranges(first[at], sizes[at])], sizes[at]
