import tracemalloc

import numpy as np
import pyarrow as pa

from edgeloom.plans.slices import index_vertices
from tests import graphs

# A memory pool must outlive every buffer allocated from it.
TRACKED_MEMORY_POOL = pa.proxy_memory_pool(pa.default_memory_pool())


def test_index_vertices_numbers_vertex_and_key_combinations_by_first_occurrence():
    rng = np.random.default_rng(1)
    src, dst = rng.choice(graphs.random_ids(30, 1), (2, 300)).tolist()
    names = ["a", None, "b"] * 100
    blocks = rng.integers(-2, 2, 300).tolist()
    rows = pa.table({"src": src, "dst": dst, "name": names, "block": blocks})
    seen = {}
    expected = [
        seen.setdefault(key, len(seen)) for key in zip(src + dst, names * 2, blocks * 2)
    ]
    src_indices, dst_indices, n_vertices = index_vertices(
        rows, ("src", "dst"), ["name", "block"]
    )
    assert ([*src_indices, *dst_indices], n_vertices) == (expected, len(seen))


def test_index_vertices_peak_memory_is_bounded():
    rows = pa.table({"src": np.arange(150_000), "dst": -np.arange(150_000)})
    original_pool = pa.default_memory_pool()
    pa.set_memory_pool(TRACKED_MEMORY_POOL)
    tracemalloc.start()
    try:
        index_vertices(rows, ("src", "dst"))
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
        pa.set_memory_pool(original_pool)
    assert peak + TRACKED_MEMORY_POOL.max_memory() < 5 * rows.nbytes
