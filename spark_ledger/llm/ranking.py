"""The highest entries of score matrices, for searches that see their candidates block by block."""

from __future__ import annotations

import numpy as np

LOWEST = np.iinfo(np.int64).min


def highest(scores: np.ndarray, ids: np.ndarray, k: int, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places (row, column) of the ``k`` highest entries of each row, ties to the smaller id.

    ``scores`` has a row per query and a column per candidate. Entries below the query's ``least``
    are left out, and so are those of value ``LOWEST``. ``least`` then rises to the k-th highest
    entry: what a later block must reach to matter.
    """
    if scores.shape[1] >= k:
        np.maximum(least, np.partition(scores, -k, axis=1)[:, -k], out=least)
    rows, columns = np.nonzero((scores >= least[:, None]) & (scores > LOWEST))
    order = np.lexsort((ids[columns], -scores[rows, columns], rows))
    rows, columns = rows[order], columns[order]
    rank = np.arange(len(rows)) - np.searchsorted(rows, rows)
    return rows[rank < k], columns[rank < k]
