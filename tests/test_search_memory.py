"""Tests that a task's peak memory does not scale with its number of queries."""

import tracemalloc

import numpy as np
import pyarrow as pa

from farpoint.functions.distances import MANHATTAN
from farpoint.limits import Limits
from farpoint.operators.search import matching
from farpoint.operators.search.kernel import BoxIndex, Search
from farpoint.operators.search.load import IS_REPLICA
from farpoint.operators.search.roles import IS_QUERY, IS_TARGET
from farpoint.operators.skew import GROUP_KEY


def test_box_index_traversal_does_not_copy_all_queries():
    queries = np.random.default_rng(0).random((96, 20_000))
    index = BoxIndex(np.vstack([queries[:, :2]] * 2), Search(1, MANHATTAN))
    tracemalloc.start()
    try:
        queries_by_box = {
            box: query_indices.tolist()
            for box, query_indices in index.walk(queries, np.ones(20_000))
        }
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert queries_by_box == {0: [0], 1: [1]}
    assert peak_bytes < queries.nbytes / 2


def test_group_with_few_targets_is_split_into_small_pages():
    is_target = np.arange(200_010) < 10
    flags = {
        IS_TARGET: is_target,
        IS_QUERY: ~is_target,
        IS_REPLICA: np.zeros_like(is_target),
    }
    table = pa.table({GROUP_KEY: pa.repeat("a", len(is_target)), **flags})
    pages = list(matching._iter_pages(table.to_batches(10_000), Limits.tile_rows))
    assert sum(page[IS_QUERY].true_count for page in pages) == 200_000
    assert all(
        page[IS_TARGET].true_count == 10 and len(page) < 20_000 for page in pages
    )


def test_group_spanning_many_batches_is_copied_once(monkeypatch):
    copied_row_counts = []
    original_concat = pa.concat_batches

    def spy_concat_batches(batches):
        copied_row_counts.extend(map(len, batches))
        return original_concat(batches)

    monkeypatch.setattr(pa, "concat_batches", spy_concat_batches)
    keys = np.repeat(["a", "b", "c"], [50_000, 49_500, 500])
    all_true = np.ones(100_000, bool)
    table = pa.table(
        {
            GROUP_KEY: keys,
            IS_TARGET: all_true,
            IS_QUERY: all_true,
            IS_REPLICA: ~all_true,
        }
    )
    pages = matching._iter_pages(table.to_batches(1_000), Limits.tile_rows)
    assert [len(page) for page in pages] == [50_000, 49_500, 500]
    assert sum(copied_row_counts) <= 100_000


def test_coalesce_batches_releases_input_batches_before_yielding():
    baseline_bytes = pa.total_allocated_bytes()
    pages = matching._coalesce_batches(
        ((pa.repeat(1.0, 10_000),) for _ in range(25)), 100_000
    )
    for expected_rows in (100_000, 100_000, 50_000):
        (page,) = next(pages)
        assert len(page) == expected_rows
        assert pa.total_allocated_bytes() - baseline_bytes < 1.5 * page.nbytes
    assert next(pages, None) is None
