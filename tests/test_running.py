"""Running sums agree with pandas when one group holds most rows and many tie."""

from __future__ import annotations

import numpy as np
import pandas as pd

from tillsight.operators.running import running_sum


def test_running_sum_equals_pandas(spark):
    rng = np.random.default_rng(3)
    rows = pd.DataFrame({"g": np.where(rng.random(5000) < 0.9, "hot", rng.integers(0, 30, 5000).astype(str)),
                         "v": rng.integers(0, 4, 5000), "id": np.arange(5000)})
    got = running_sum(spark.createDataFrame(rows), ["g"], ["v", "id"], "v").toPandas().set_index("id").sort_index()
    want = rows.sort_values(["v", "id"]).groupby("g")["v"]
    assert (got["upto"] == want.cumsum().sort_index()).all()
    assert (got["total"] == rows.groupby("g")["v"].transform("sum")).all()
    assert running_sum(spark.createDataFrame(rows).limit(0), ["g"], ["v", "id"], "v").count() == 0
