"""The fitted curve equals that of a general least-squares solver."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from bondmart.jobs.marts import whole_history
from bondmart.operators.reports import CURVE_DECAY, yield_curve_spreads

from .conftest import data_dir

COLUMNS = "tradedate string, faceunit string, secid string, yieldatwap double, duration double, volume long"


def check(found) -> int:
    groups = defaultdict(list)
    for row in found:
        groups[row.tradedate, row.faceunit].append(row)
    for bonds in groups.values():
        if len(bonds) < 4:
            assert all(b.fitted is None and b.spread is None for b in bonds)
            continue
        x = np.array([b.term for b in bonds]) / CURVE_DECAY
        slope = (1 - np.exp(-x)) / x
        shapes = np.stack([np.ones_like(x), slope, slope - np.exp(-x)], axis=1)
        yields = np.array([b["yield"] for b in bonds])
        fitted = shapes @ np.linalg.lstsq(shapes, yields, rcond=1e-12)[0]
        assert np.allclose([b.fitted for b in bonds], fitted, rtol=1e-6, atol=1e-6)
        assert np.allclose([b.spread for b in bonds], yields - fitted, atol=1e-6)
    return len(groups)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_whole_history(spark, scale):
    assert check(yield_curve_spreads(whole_history(spark, data_dir(scale))).collect()) > 10


def test_groups_with_few_different_terms(spark):
    terms = {"one": [700] * 5, "two": [300, 300, 900, 900], "three": [100, 200, 300], "four": [100, 101, 102, 5000]}
    rows = [(day, "RUB", f"b{i}", 5.0 + i * i, float(t), 10 + i) for day, ts in terms.items() for i, t in enumerate(ts)]
    rows += [("one", "RUB", "b0", 50.0, 700.0, 20), ("one", "RUB", "idle", 9.0, 700.0, 0), ("one", "RUB", "", 9.0, 700.0, 5)]
    found = yield_curve_spreads(spark.createDataFrame(rows, COLUMNS)).collect()
    assert len(found) == 16 and check(found) == 4
    assert next(r["yield"] for r in found if (r.tradedate, r.secid) == ("one", "b0")) == pytest.approx(35)
