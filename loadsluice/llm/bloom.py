"""A Bloom filter of bounded size, built by Spark and probed in NumPy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

MAX_CELLS = 1 << 21
# Each hash sets four bits in one 64-bit cell. The bit indices are read at these hash offsets.
BIT_FIELDS = (32, 38, 44, 50)


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter capped at 16 MB. Overfilling adds false positives, never false negatives."""

    cells: np.ndarray

    @staticmethod
    def of(df: DataFrame, hash_col: str) -> BloomFilter:
        """Build a filter from a column of uniformly distributed 64-bit hashes."""
        n_cells = min(MAX_CELLS, 4 << df.count().bit_length())
        bitmask = " | ".join(
            f"shiftleft(1L, int({hash_col} >> {shift} & 63))" for shift in BIT_FIELDS
        )
        nonzero_cells = (
            df.groupBy(expr(f"{hash_col} & {n_cells - 1} AS cell"))
            .agg(expr(f"bit_or({bitmask}) AS bits"))
            .toArrow()
        )
        cells = np.zeros(n_cells, np.int64)
        cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
        return BloomFilter(cells)

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the signed `hashes` that may be in the filter."""
        indices = np.arange(len(hashes))
        cells = self.cells[hashes & (len(self.cells) - 1)]
        for shift in BIT_FIELDS:
            matched = np.flatnonzero(cells >> (hashes >> shift & 63) & 1)
            indices = indices[matched]
            cells = cells[matched]
            hashes = hashes[matched]
        return indices
