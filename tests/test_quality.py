import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from clickatlas.operators import quality
from clickatlas.plans import quality_queries

from tests.conftest import data_dir


def brute_repeats(rows):
    batches = defaultdict(Counter)
    for batch, line in rows:
        batches[batch][line] += 1
    order = sorted(batches, key=lambda b: (int(b.rsplit("-", 1)[1]) if b.rsplit("-", 1)[-1].isdigit() else None, b))
    seen, out = {}, set()
    for b in order:
        key = frozenset(batches[b].items())
        if key in seen:
            out.add((b, seen[key], sum(batches[b].values())))
        else:
            seen[key] = b
    return out


def test_batch_repeats_on_made_up_batches(spark):
    # Made-up landing batches: b2 repeats b1 in another order, b3 differs by one line.
    rows = [("stream-100", "a"), ("stream-100", "b"), ("stream-200", "b"), ("stream-200", "a"),
            ("stream-300", "a"), ("stream-300", "c"), ("stream-400", "a"), ("stream-400", "b")]
    got = {tuple(r) for r in quality.batch_repeats(spark.createDataFrame(rows, "batch string, line string")).collect()}
    assert got == brute_repeats(rows) == {("stream-200", "stream-100", 2), ("stream-400", "stream-100", 2)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_batch_repeats_on_stored_lines(spark, folder):
    root = os.path.join(data_dir(), folder)
    if not os.path.exists(root):
        pytest.skip("no such table folder")
    table = pq.read_table(os.path.join(root, "landed_lines.parquet")).to_pydict()
    rows = list(zip(table["batch"], table["line"]))
    got = {tuple(r) for r in quality_queries.landed_batch_repeats(spark, root).collect()}
    assert got == brute_repeats(rows)
