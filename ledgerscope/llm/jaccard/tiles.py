"""Compare the sets within a tile using a size filter, a bitmap filter and exact verification.

The bitmap overlap bound is from Sandes, Teodoro and Melo (2020).
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa

from ledgerscope.llm.jaccard.shingles import signature_words


class Tile:
    """Rows of `set_id`, `size` and `signature` assigned to one size `band`, by ascending size."""

    def __init__(self, rows: pa.RecordBatch, threshold: Fraction):
        self._rows = rows
        self._part, self._whole = threshold.as_integer_ratio()
        self._sizes = rows["size"].to_numpy()
        self._reach = np.searchsorted(
            self._sizes * self._part, self._sizes * self._whole, "right"
        )
        width = signature_words(rows["band"][0].as_py())
        self._bitmaps = np.array(
            [
                np.bitwise_xor.reduce(
                    np.frombuffer(signature, np.uint64).reshape(-1, width)
                )
                for signature in rows["signature"].to_pylist()
            ]
        )

    def may_link(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Return the `candidates` that pass the bitmap filter against `row`, closest first."""
        distances = np.bitwise_count(
            self._bitmaps[candidates] ^ self._bitmaps[row]
        ).sum(1, np.int64)
        total_sizes = self._sizes[candidates] + self._sizes[row]
        passes_filter = self._is_enough((total_sizes - distances) // 2, total_sizes)
        return candidates[passes_filter][
            np.argsort(distances[passes_filter], kind="stable")
        ]

    def hopeful_rows(self) -> np.ndarray:
        """Return a mask of the rows that still have a candidate match after bitmap filtering."""
        has_candidate = np.zeros(len(self._sizes), bool)
        for row, window_end in enumerate(self._reach.tolist()):
            if window_end > row + 1 and len(
                candidates := self.may_link(row, np.arange(row + 1, window_end))
            ):
                has_candidate[row] = has_candidate[candidates] = True
        return has_candidate

    def spanning_links(
        self, components: np.ndarray, is_probe: np.ndarray
    ) -> list[tuple[int, int]]:
        """Return verified set id pairs forming a spanning forest of probe rows and their matches.

        Requires the `shingles` column. Rows already in the same component, whether given or merged
        here, are not compared, so near-duplicates cost one intersection per row, not one per pair.
        """
        set_ids = self._rows["set_id"].to_pylist()
        components = components.copy()
        edges = []
        sets = [
            np.frombuffer(shingles, np.uint64)
            for shingles in self._rows["shingles"].to_pylist()
        ]
        unvisited = np.ones(len(set_ids), bool)
        for row in np.flatnonzero(is_probe).tolist():
            unvisited[row] = False
            window = slice(np.searchsorted(self._reach, row, "right"), self._reach[row])
            candidates = window.start + np.flatnonzero(
                unvisited[window] & (components[window] != components[row])
            )
            for other in (
                self.may_link(row, candidates).tolist() if len(candidates) else ()
            ):
                if components[other] != components[row] and self._links(
                    sets[row], sets[other]
                ):
                    components[components == components[other]] = components[row]
                    edges.append((set_ids[row], set_ids[other]))
        return edges

    def _links(self, a: np.ndarray, b: np.ndarray) -> bool:
        overlap = np.count_nonzero(b.take(np.searchsorted(b, a), mode="clip") == a)
        return self._is_enough(overlap, len(a) + len(b))

    def _is_enough(self, overlap, total_size):
        return self._whole * overlap >= self._part * (total_size - overlap)
