import math

import numpy as np
import pytest

from lanecast.operators import loess
from tests.conftest import sf_dir


def brute_force_loess(x, y, span=0.6, passes=2):
    """Direct transcription of the definition, one point at a time."""
    n = len(x)
    if n == 1:
        return [float(y[0])]
    q = min(n, max(2, math.floor(span * n)))

    def fit(weights_of):
        out = []
        for i in range(n):
            ranked = sorted(range(n), key=lambda j: (abs(x[j] - x[i]), x[j]))[:q]
            d = max(abs(x[j] - x[i]) for j in ranked)
            w = [0.0] * n
            for j in ranked:
                w[j] = (1 - (abs(x[j] - x[i]) / d) ** 3) ** 3 * weights_of(j)
            s0 = sum(w)
            sx = sum(w[j] * x[j] for j in range(n))
            sy = sum(w[j] * y[j] for j in range(n))
            sxx = sum(w[j] * x[j] ** 2 for j in range(n))
            sxy = sum(w[j] * x[j] * y[j] for j in range(n))
            den = s0 * sxx - sx * sx
            if abs(den) <= 1e-12 * max(1.0, s0 * s0):
                out.append(sy / s0)
            else:
                b = (s0 * sxy - sx * sy) / den
                out.append((sy - b * sx) / s0 + b * x[i])
        return out

    fitted = fit(lambda j: 1.0)
    for _ in range(passes):
        r = [y[j] - fitted[j] for j in range(n)]
        s = float(np.median(np.abs(r)))
        if not s > 1e-12:
            break
        fitted = fit(lambda j: (1 - (r[j] / (6 * s)) ** 2) ** 2 if abs(r[j]) < 6 * s else 0.0)
    return fitted


@pytest.mark.parametrize("n", [1, 2, 3, 5, 12])
def test_loess_matches_definition(n):
    rng = np.random.default_rng(n)
    x = np.arange(1, n + 1, dtype=float)
    # An outlier makes the robustness passes matter.
    y = np.sin(x) + rng.normal(0, 0.1, n)
    if n > 4:
        y[2] += 5
    assert loess.loess_values(x, y) == pytest.approx(brute_force_loess(list(x), list(y)), rel=1e-9, abs=1e-12)


def test_loess_query_runs_per_origin(spark):
    from lanecast.plans import jobs
    out = jobs.run_loess_trend(spark, sf_dir("0.001")).collect()
    assert out and all(1 <= r["month"] <= 12 and math.isfinite(r["trend"]) for r in out)
    assert len({(r["origin_warehouse"], r["month"]) for r in out}) == len(out)
