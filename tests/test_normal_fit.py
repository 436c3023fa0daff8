import math
import random

import pytest
from pyspark.sql import functions as F

from buzzline.operators.profile import normal_cdf, normal_fit


def brute_force(values, bins, min_expected=5.0):
    n = len(values)
    mean = sum(values) / n
    sd = math.sqrt(sum((v - mean) ** 2 for v in values) / n)
    lo, hi = min(values), max(values)
    if sd == 0:
        return n, None, None
    width = (hi - lo) / bins
    counts = [0] * bins
    for v in values:
        counts[min(bins - 1, math.floor((v - lo) * bins / (hi - lo)))] += 1
    phi = lambda x: 0.5 * (1 + math.erf((x - mean) / sd / math.sqrt(2)))
    chi, cells, o_rest, e_rest = 0.0, 0, 0, 0.0
    for b in range(bins):
        p_lo = 0.0 if b == 0 else phi(lo + b * width)
        p_hi = 1.0 if b == bins - 1 else phi(lo + (b + 1) * width)
        e = n * (p_hi - p_lo)
        if e >= min_expected:
            chi += (counts[b] - e) ** 2 / e
            cells += 1
        else:
            o_rest += counts[b]
            e_rest += e
    if e_rest > 0:
        chi += (o_rest - e_rest) ** 2 / e_rest
        cells += 1
    if cells <= 3:
        return n, None, None
    return n, chi, cells - 3


def test_normal_cdf_close_to_erf(spark):
    zs = [-6.0, -2.5, -1.0, -0.1, 0.0, 0.3, 1.96, 4.0]
    df = spark.createDataFrame([(z,) for z in zs], "z double")
    got = [r[0] for r in df.select(normal_cdf(F.col("z"))).collect()]
    for z, g in zip(zs, got):
        assert g == pytest.approx(0.5 * (1 + math.erf(z / math.sqrt(2))), abs=2e-7)


def test_normal_fit_matches_brute_force(spark):
    rng = random.Random(7)
    groups = {
        "bell": [rng.gauss(10, 2) for _ in range(800)],
        "skewed": [rng.expovariate(0.5) for _ in range(600)],
        "constant": [3.0] * 40,
        "tiny": [1.0, 2.0, 2.0, 3.0],
    }
    rows = [(g, v) for g, vs in groups.items() for v in vs] + [("bell", None), ("skewed", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    got = {r.g: r for r in normal_fit(df, "g", "v", bins=20).collect()}
    assert set(got) == set(groups)
    for g, vs in groups.items():
        n, chi, dof = brute_force(vs, 20)
        assert got[g].records == n
        if chi is None:
            assert got[g].chi_square is None and got[g].degrees_of_freedom is None
        else:
            assert got[g].chi_square == pytest.approx(chi, rel=1e-5)
            assert got[g].degrees_of_freedom == dof
            assert got[g].chi_square_per_record == pytest.approx(chi / n, rel=1e-5)
    counted = df.groupBy("g", "v").count()
    for r in normal_fit(counted, "g", "v", 20, "count").collect():
        assert tuple(r)[1:] == tuple(pytest.approx(x) if x is not None else None for x in tuple(got[r.g])[1:])
    assert got["bell"].chi_square_per_record < got["skewed"].chi_square_per_record
