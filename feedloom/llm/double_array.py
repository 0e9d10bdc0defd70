"""A double-array trie (Aoe, 1989) with prefix search vectorized over many text positions."""

from __future__ import annotations

from collections import deque
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import groupby

import numpy as np

_ALPHABET_SIZE = 256
_SEARCH_LOOKBACK = 2048


@dataclass(frozen=True)
class DoubleArrayTrie:
    """Node ``n`` transitions on byte ``b`` to ``base[n] + b`` if ``check[base[n] + b] == n``. The root is node 0."""

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    @classmethod
    def build(cls, entries: Mapping[bytes, int]) -> DoubleArrayTrie:
        """Build a trie from non-empty keys and non-negative values."""
        base, check, value = {}, {}, {}
        occupied = bytearray(b"\1")
        queue = deque([(0, 0, sorted(entries))])
        while queue:
            node, depth, keys = queue.popleft()
            if keys and len(keys[0]) == depth:
                value[node] = entries[keys.pop(0)]
            children = {
                byte: list(group)
                for byte, group in groupby(keys, lambda key: key[depth])
            }
            if children:
                base[node] = _claim(occupied, list(children))
            for byte, group in children.items():
                check[base[node] + byte] = node
                queue.append((base[node] + byte, depth + 1, group))

        def to_dense_array(cells: dict[int, int], fill_value: int) -> np.ndarray:
            dense = np.full(len(occupied) + _ALPHABET_SIZE, fill_value, np.int32)
            dense[list(cells)] = list(cells.values())
            return dense

        return cls(
            to_dense_array(base, 0),
            to_dense_array(check, -1),
            to_dense_array(value, -1),
        )

    def prefixes(
        self, text: np.ndarray, starts: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Find every key that begins at one of ``starts`` and ends by its limit. Return three rows: start, end, value."""
        matches = [np.empty((3, 0), np.int32)]
        nodes, positions = np.zeros_like(starts), starts
        while len(starts):
            children = self.base[nodes] + text[positions]
            has_transition = self.check[children] == nodes
            values = self.value[children]
            positions = positions + 1
            matches.append(
                np.stack([starts, positions, values])[:, has_transition & (values >= 0)]
            )
            is_active = has_transition & (positions < limits)
            starts = starts[is_active]
            limits = limits[is_active]
            nodes = children[is_active]
            positions = positions[is_active]
        return np.concatenate(matches, axis=1)


def _claim(occupied: bytearray, labels: list[int]) -> int:
    """Allocate cells for ascending ``labels`` at the first base near the end where all are free, and return that base."""
    first_cell = max(labels[0], len(occupied) - _SEARCH_LOOKBACK)
    while True:
        occupied.extend(bytes(max(0, first_cell + _ALPHABET_SIZE - len(occupied))))
        cells = [first_cell + label - labels[0] for label in labels]
        if not any(occupied[cell] for cell in cells):
            for cell in cells:
                occupied[cell] = 1
            return first_cell - labels[0]
        next_free = occupied.find(0, first_cell + 1)
        first_cell = next_free if next_free >= 0 else len(occupied)
