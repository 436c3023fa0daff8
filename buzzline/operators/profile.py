"""Distribution profiles: equal-width histograms, their shares, and fits to a normal curve."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from buzzline.operators.lookup import broadcast_if_small


def histogram(df: DataFrame, col: str, bins: int = 20, weight: str | None = None) -> DataFrame:
    """Equal-width histogram of ``col`` from its least to its greatest value.

    Bin i covers [lo + i·w, lo + (i+1)·w) with w = (hi − lo) / bins; the last bin
    also holds hi.  Nulls are skipped, empty bins are kept, a constant column gives
    one bin [lo, lo], and no values give no rows.  ``weight`` counts a row as that
    many values.  Returns (bin, lower, upper, count).

    The bounds come from one aggregate; a value's bin is computed as
    floor((v − lo) · bins / (hi − lo)), exact for integer columns.
    """
    spark = df.sparkSession
    values = df.where(F.col(col).isNotNull())
    w = F.col(weight) if weight else F.lit(1)
    bounds = values.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).first()
    lo, hi = bounds["lo"], bounds["hi"]
    if lo is None:
        return spark.createDataFrame([], "bin int, lower double, upper double, count bigint")
    if lo == hi:
        total = values.agg(F.sum(w).cast("long").alias("count"))
        return total.select(F.lit(0).alias("bin"), F.lit(float(lo)).alias("lower"),
                            F.lit(float(hi)).alias("upper"), "count")
    span = hi - lo
    v = F.col(col)
    if isinstance(lo, int) and isinstance(hi, int):
        raw = F.floor(((v - F.lit(lo)) * F.lit(bins)) / F.lit(span))
    else:
        raw = F.floor((v.cast("double") - F.lit(float(lo))) * F.lit(float(bins)) / F.lit(float(span)))
    b = F.least(F.lit(bins - 1), raw.cast("int"))
    counts = values.groupBy(b.alias("bin")).agg(F.sum(w).cast("long").alias("count"))
    all_bins = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    width = float(span) / bins
    upper = F.when(F.col("bin") == bins - 1, F.lit(float(hi))).otherwise(
        F.lit(float(lo)) + (F.col("bin") + 1) * F.lit(width))
    return (all_bins.join(counts, "bin", "left")
            .select(F.col("bin").cast("int"), (F.lit(float(lo)) + F.col("bin") * F.lit(width)).alias("lower"),
                    upper.alias("upper"), F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")))


def histogram_shares(hist: DataFrame) -> DataFrame:
    """Midpoint and whole-number percentage (halves to even) of each histogram bin.

    The histogram has at most a bin count of rows, so its total is a bounded window.
    """
    total = F.sum("count").over(Window.partitionBy())
    pct: Column = F.bround(F.lit(100.0) * F.col("count") / total, 0).cast("int")
    return hist.select("bin", ((F.col("lower") + F.col("upper")) / 2).alias("midpoint"), "count",
                       pct.alias("percent"))


# Abramowitz and Stegun, formula 7.1.26: erf(x) ≈ 1 − (a1·t + … + a5·t⁵)·exp(−x²) with
# t = 1 / (1 + p·x), for x ≥ 0, absolute error below 1.5e-7.
ERF_P = 0.3275911
ERF_A = (0.254829592, -0.284496736, 1.421413741, -1.453152027, 1.061405429)


def normal_cdf(z: Column) -> Column:
    """Standard normal distribution function Φ(z), from the erf approximation above."""
    x = F.abs(z) / F.lit(2.0 ** 0.5)
    t = F.lit(1.0) / (F.lit(1.0) + F.lit(ERF_P) * x)
    poly = F.lit(0.0)
    for a in reversed(ERF_A):
        poly = (poly + F.lit(a)) * t
    erf = F.lit(1.0) - poly * F.exp(-x * x)
    return F.when(z >= 0, F.lit(0.5) * (F.lit(1.0) + erf)).otherwise(F.lit(0.5) * (F.lit(1.0) - erf))


# Bins expected to hold fewer values than this are pooled into one cell, the usual
# rule that keeps the chi-square statistic close to its distribution.
MIN_EXPECTED = 5.0


def normal_fit(df: DataFrame, group: str, value: str, bins: int = 20, weight: str | None = None) -> DataFrame:
    """Chi-square goodness of fit of each group's values to a normal curve.

    Each group is compared with the normal curve of its own mean and (population)
    standard deviation over its own equal-width histogram: ``bins`` bins from its
    least to its greatest value, as :func:`histogram` cuts them.  The outer bins
    take the curve's tails, so expected counts add up to the group's size.  The
    statistic is Σ (observed − expected)² / expected over the bins expected to hold
    at least five values, plus one cell pooling all the other bins; it has the
    number of cells minus three degrees of freedom (two fitted parameters).
    Groups whose values are all equal, or that leave no degree of freedom, get
    null statistics.  With ``weight`` a row stands for that many equal values.

    Returns (group, records, mean, stddev, chi_square, degrees_of_freedom,
    chi_square_per_record).  Three passes over ``df``: partial aggregates for the
    means and bounds, the deviations, and the (group, bin) counts; only per-group and
    per-bin rows are shuffled.
    """
    v = F.col(value).cast("double")
    vals = df.where(v.isNotNull()).select(F.col(group), v.alias("_v"), (F.col(weight) if weight else F.lit(1)).alias("_w"))
    # Deviations are taken from the mean itself, which keeps their digits.
    stats = vals.groupBy(group).agg(F.sum("_w").cast("long").alias("records"), (F.sum(F.col("_v") * F.col("_w")) / F.sum("_w")).alias("mean"),
                                    F.min("_v").alias("_lo"), F.max("_v").alias("_hi"))
    away = F.col("_w") * (F.col("_v") - F.col("mean")) ** 2
    spread = (vals.join(broadcast_if_small(stats.select(group, "mean", "_lo", "_hi")), group).groupBy(group)
              .agg(F.when(F.min("_lo") < F.max("_hi"), F.sqrt(F.sum(away) / F.sum("_w"))).otherwise(0.0).alias("stddev")))
    stats = broadcast_if_small(stats.join(spread, group))
    span = F.col("_hi") - F.col("_lo")
    raw = F.floor(F.try_divide((F.col("_v") - F.col("_lo")) * F.lit(float(bins)), span))
    bin_of = F.when(span > 0, F.least(F.lit(bins - 1), raw.cast("int"))).otherwise(F.lit(0))
    counts = (vals.join(stats.select(group, "_lo", "_hi"), group)
              .groupBy(group, bin_of.alias("_bin")).agg(F.sum("_w").alias("_observed")))
    grid = stats.select("*", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("_bin"))
    width = span / F.lit(float(bins))
    z_low = F.try_divide(F.col("_lo") + F.col("_bin") * width - F.col("mean"), F.col("stddev"))
    z_high = F.try_divide(F.col("_lo") + (F.col("_bin") + 1) * width - F.col("mean"), F.col("stddev"))
    p_low = F.when(F.col("_bin") == 0, F.lit(0.0)).otherwise(normal_cdf(z_low))
    p_high = F.when(F.col("_bin") == bins - 1, F.lit(1.0)).otherwise(normal_cdf(z_high))
    expected = F.col("records") * (p_high - p_low)
    observed = F.coalesce(F.col("_observed"), F.lit(0))
    full = expected >= F.lit(MIN_EXPECTED)
    cells = (grid.join(counts, [group, "_bin"], "left")
             .select(group, "records", "mean", "stddev", observed.alias("_o"), expected.alias("_e"),
                     full.alias("_full")))
    per_group = cells.groupBy(group, "records", "mean", "stddev").agg(
        F.sum(F.when(F.col("_full"), (F.col("_o") - F.col("_e")) ** 2 / F.col("_e"))).alias("_chi_full"),
        F.count(F.when(F.col("_full"), 1)).alias("_n_full"),
        F.sum(F.when(~F.col("_full"), F.col("_o"))).alias("_o_rest"),
        F.sum(F.when(~F.col("_full"), F.col("_e"))).alias("_e_rest"))
    rest = F.when(F.col("_e_rest") > 0, (F.col("_o_rest") - F.col("_e_rest")) ** 2 / F.col("_e_rest"))
    n_cells = F.col("_n_full") + F.when(F.col("_e_rest") > 0, 1).otherwise(0)
    fitted = (F.col("stddev") > 0) & (n_cells > 3)
    chi = F.when(fitted, F.coalesce(F.col("_chi_full"), F.lit(0.0)) + F.coalesce(rest, F.lit(0.0)))
    return per_group.select(
        group, "records", "mean", "stddev", chi.alias("chi_square"),
        F.when(fitted, n_cells - 3).alias("degrees_of_freedom"),
        (chi / F.col("records")).alias("chi_square_per_record"))
