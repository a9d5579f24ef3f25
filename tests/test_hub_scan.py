import tracemalloc

import numpy as np
import pyarrow as pa

from edgeloom.operators.hub_first import _select_hubs


def test_select_hubs_peak_memory_is_bounded():
    ids = np.arange(40_000)
    # Disjoint pairs: each vertex has one row for its neighbor and a self-referencing marker row.
    neighbors = np.column_stack([ids ^ 1, ids]).ravel()
    rows = pa.table(
        {"id": ids.repeat(2), "neighbor": neighbors, "_rank": ids.repeat(2)}
    )
    tracemalloc.start()
    assignments = _select_hubs(rows, last_rank=ids[-1])
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert assignments["hub"].to_pylist() == (ids & ~1).tolist()
    assert peak < 4 * rows.nbytes
