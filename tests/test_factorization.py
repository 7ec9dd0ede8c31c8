"""ALS: codes, splits, predictions recomputed from factors, top-k lists and fit quality."""

import re
import time

import numpy as np
import pandas as pd
import pytest
from feedrank.operators.similarity import _best_in_block


@pytest.fixture(scope="module")
def planted(spark):
    """Made-up low-rank ratings: 40 users x 30 items, rank 2, about 60% observed."""
    rnd = np.random.default_rng(3)
    u = rnd.normal(size=(40, 2))
    v = rnd.normal(size=(30, 2))
    rows = [(int(i) * 1_000_003 - 7, 10**12 + int(j), float(3 + u[i] @ v[j]), None)
            for i in range(40) for j in range(30) if rnd.random() < 0.6]
    # one heavy reader rates everything
    rows += [(-5, 10**12 + j, 3.0, None) for j in range(30)]
    return spark.createDataFrame(rows, "user_id long, item_id long, score double, ts timestamp")


def test_best_partners_of_a_block(spark):
    """Each reader gets the best articles that they have not rated, and hardly more rows than that."""
    rng = np.random.default_rng(3)  # factors made up for the test, with articles of very different lengths
    items = rng.normal(size=(900, 4)) * rng.exponential(size=(900, 1))
    readers = rng.normal(size=(40, 4))
    rated = [rng.choice(900, size=n, replace=False) + 5_000 for n in rng.integers(0, 60, 40)]
    asking = pd.DataFrame({"id": np.arange(40), "depth": np.where(np.arange(40) % 3, 10, 30), "vector": list(readers), "without": rated})
    block = pd.DataFrame({"id": np.arange(900) + 5_000, "vector": list(items)}).sample(frac=1, random_state=1)
    got = _best_in_block(0.0, rows_at_once=7, first=50, step=64)((), asking, block)
    assert len(got) == asking["depth"].sum()
    for reader, depth, vector, without in asking.itertuples(index=False):
        scores = pd.Series(items @ vector, index=np.arange(900) + 5_000).drop(without).nlargest(depth)
        own = got[got["id"] == reader].sort_values("score", ascending=False)
        assert own["partner"].tolist() == scores.index.tolist() and np.allclose(own["score"], scores)
