"""Exact grouped quantiles against NumPy on groups of every small size,
ties and one large group."""

from __future__ import annotations

import numpy as np
import pytest

from tillsight.operators.quantiles import exact_quantiles

PROBS = [0.25, 0.5, 0.75, 0.99]


def test_matches_numpy(spark):
    rng = np.random.default_rng(7)
    data = []
    for g in range(1, 40):
        values = rng.integers(0, 5 if g % 3 == 0 else 1000, size=g)
        data += [(f"g{g}", float(x)) for x in values]
    data += [("big", float(x)) for x in rng.normal(1000, 300, 30000).round(2)]
    data += [("g1", None)]
    df = spark.createDataFrame(data, "k string, v double")
    got = {r.k: [r.q0, r.q1, r.q2, r.q3] for r in exact_quantiles(df, ["k"], "v", PROBS).collect()}
    groups = {}
    for k, v in data:
        if v is not None:
            groups.setdefault(k, []).append(v)
    assert set(got) == set(groups)
    for k, values in groups.items():
        want = np.quantile(np.array(values), PROBS)
        assert got[k] == pytest.approx(list(want), abs=1e-9), k
