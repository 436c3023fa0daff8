"""Profiling, rebalancing, sampling and splitting jobs over the dump."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from buzzline.functions.columns import uniform
from buzzline.operators import profile, sampling
from buzzline.operators.lookup import scalar
from buzzline.operators.ranking import row_index as positions
from buzzline.operators.reshape import flatten
from buzzline.plans.posts import FLAT_ROWS_SQL, kept_records, only_posts
from buzzline.session import save_rows
from buzzline.sources import tables

# Popularity threshold and target ratio of the rebalancing jobs.
POPULAR_UPVOTES = 100
BALANCE_RATIO = 0.5


def flat_weight() -> F.Column:
    """Number of flat rows a record flattens into: the product of its array lengths,
    an empty or null array counting as one."""
    size = [F.greatest(F.lit(1), F.coalesce(F.size(c), F.lit(0))) for c in ("hashtags", "links", "urls")]
    return size[0] * size[1] * size[2]


def upvote_histogram(spark: SparkSession, folder: str, bins: int = 20) -> DataFrame:
    """Equal-width histogram of raw upvotes over all dump records."""
    return profile.histogram(tables.post_dump(spark, folder).select("upvotes"), "upvotes", bins)


def histogram_shares(spark: SparkSession, folder: str, bins: int = 20) -> DataFrame:
    """Midpoint and whole-number percentage of each upvote histogram bin."""
    return profile.histogram_shares(upvote_histogram(spark, folder, bins))


def flat_balance(dump: DataFrame, threshold: float = POPULAR_UPVOTES,
                 ratio: float = BALANCE_RATIO) -> DataFrame:
    """Class counts of flat rows with a known comment count, without building them:
    each record counts as many flat rows as it flattens into."""
    records = kept_records(dump.select("comments", "upvotes", "hashtags", "links", "urls"))
    return sampling.class_counts(records.withColumn("_w", flat_weight()), "upvotes",
                                 threshold, ratio, "_w")


def class_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Flat rows above and below 100 upvotes and the fraction that would rebalance them."""
    return flat_balance(tables.post_dump(spark, folder))


def undersample_posts(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Every popular flat row and a hashed share of the unpopular ones.

    The decision depends only on record-level values, so records are filtered
    first and only the kept ones are flattened.
    """
    dump = tables.post_dump(spark, folder)
    fraction = scalar(flat_balance(dump), "fraction")
    records = kept_records(dump.select("id", "lastseents", "comments", "upvotes", "hashtags", "links",
                                       F.transform("urls", lambda u: F.struct(u["id"].alias("id"))).alias("urls")))
    kept = sampling.undersample(records, "upvotes", "id", fraction, POPULAR_UPVOTES, seed)
    return flatten(kept).select("id", "lastseents", "upvotes", "hashtags", "links", "urls_id")


def sample_posts(spark: SparkSession, folder: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """A repeatable sample of dump records; all copies of a record share the decision."""
    dump = tables.post_dump(spark, folder).select("id", "lastseents")
    return sampling.sample_rows(dump, fraction, "id", seed)


def split_posts(spark: SparkSession, folder: str, weights=(0.8, 0.2), names=("train", "test"),
                seed: int = 42) -> DataFrame:
    """Dump records split into disjoint parts by a hashed id."""
    dump = tables.post_dump(spark, folder).select("id", "lastseents")
    return sampling.split_rows(dump, "id", weights, names, seed)


def row_index(spark: SparkSession, folder: str) -> DataFrame:
    """Dump lines numbered 1, 2, 3 … in arrival order (landed_at, then line_id)."""
    lines = tables.dump_lines(spark, folder).select("line_id", "landed_at")
    return positions(lines, ["landed_at", "line_id"], "row_index").select("line_id", "row_index")


def upvote_quantiles_approx(spark: SparkSession, folder: str,
                            probabilities=(0.5, 0.9, 0.99, 0.999), accuracy: int = 100_000) -> DataFrame:
    """Approximate upvote quantiles in one pass (rank error at most n / accuracy)."""
    dump = tables.post_dump(spark, folder)
    qs = F.percentile_approx("upvotes", list(probabilities), accuracy)
    ps = F.array(*[F.lit(float(p)) for p in probabilities])
    return (dump.agg(qs.alias("_q"))
            .select(F.explode(F.arrays_zip(ps.alias("p"), F.col("_q").alias("value"))).alias("_z"))
            .select(F.col("_z.p").alias("p"), F.col("_z.value").cast("long").alias("value"))
            .where(F.col("value").isNotNull()))


def remove_upvote_outliers(spark: SparkSession, folder: str, low: float = 0.01, high: float = 0.99,
                           accuracy: int = 100_000) -> DataFrame:
    """Post records whose upvotes lie within approximate low and high percentiles."""
    rows = only_posts(tables.post_dump(spark, folder)).where(F.col("upvotes").isNotNull())
    bounds = rows.agg(F.percentile_approx("upvotes", [low, high], accuracy).alias("b")).first()["b"]
    if bounds is None:
        return rows.select("id", "lastseents", "upvotes").limit(0)
    lo, hi = bounds
    return rows.where(F.col("upvotes").between(lo, hi)).select("id", "lastseents", "upvotes")


def histogram_sql(values_sql: str) -> str:
    """The 20-bin equal-width histogram of column ``x`` of ``values_sql``, nulls skipped."""
    return f"""
WITH v AS (SELECT x FROM ({values_sql}) WHERE x IS NOT NULL),
b AS (SELECT min(x) AS lo, max(x) AS hi, count(*) AS n FROM v),
bins AS (SELECT range AS bin FROM range(20)),
c AS (SELECT least(19, CAST(floor((x - lo) * 20 / (hi - lo)) AS INTEGER)) AS bin, count(*) AS count
      FROM v, b WHERE hi > lo GROUP BY 1)
SELECT CAST(bins.bin AS INTEGER) AS bin, lo + bins.bin * (hi - lo) / 20.0 AS lower,
       CASE WHEN bins.bin = 19 THEN CAST(hi AS DOUBLE) ELSE lo + (bins.bin + 1) * (hi - lo) / 20.0 END AS upper,
       coalesce(c.count, 0) AS count
FROM bins CROSS JOIN b LEFT JOIN c ON c.bin = bins.bin WHERE b.hi > b.lo
UNION ALL
SELECT 0, CAST(lo AS DOUBLE), CAST(hi AS DOUBLE), n FROM b WHERE lo = hi
"""


UPVOTE_HISTOGRAM_SQL = histogram_sql("SELECT upvotes AS x FROM post_dump")

HISTOGRAM_SHARES_SQL = f"""
WITH h AS ({UPVOTE_HISTOGRAM_SQL})
SELECT bin, (lower + upper) / 2 AS midpoint, count,
       CAST(round_even(100.0 * count / sum(count) OVER (), 0) AS INTEGER) AS percent
FROM h
"""

CLASS_BALANCE_SQL = """
WITH r AS (
  SELECT upvotes, greatest(1, coalesce(len(hashtags), 0)) * greatest(1, coalesce(len(links), 0))
                  * greatest(1, coalesce(len(urls), 0)) AS w
  FROM post_dump WHERE comments <> -1
), c AS (
  SELECT CAST(coalesce(sum(CASE WHEN upvotes >= 100 THEN w END), 0) AS BIGINT) AS n_pos,
         CAST(coalesce(sum(CASE WHEN upvotes < 100 THEN w END), 0) AS BIGINT) AS n_neg FROM r
)
SELECT n_pos, n_neg, CASE WHEN n_neg = 0 THEN NULL ELSE least(1.0, 0.5 * n_pos / n_neg) END AS fraction FROM c
"""

UNDERSAMPLE_POSTS_SQL = f"""
WITH b AS ({CLASS_BALANCE_SQL}), flat AS ({FLAT_ROWS_SQL})
SELECT flat.id, flat.lastseents, flat.upvotes, flat.hashtag AS hashtags, flat.link AS links, flat.u.id AS urls_id
FROM flat, b
WHERE flat.comments <> -1
  AND (flat.upvotes >= 100
       OR (flat.upvotes < 100
           AND CAST(('0x' || substr(md5('undersample:42:' || flat.id), 1, 8)) AS UBIGINT) / 4294967296.0 < b.fraction))
"""

SAMPLE_POSTS_SQL = """
SELECT id, lastseents FROM post_dump
WHERE CAST(('0x' || substr(md5('sample:42:' || id), 1, 8)) AS UBIGINT) / 4294967296.0 < 0.1
"""

SPLIT_POSTS_SQL = """
SELECT id, lastseents,
       CASE WHEN CAST(('0x' || substr(md5('split:42:' || id), 1, 8)) AS UBIGINT) / 4294967296.0 < 0.8
            THEN 'train' ELSE 'test' END AS part
FROM post_dump
"""

ROW_INDEX_SQL = """
SELECT line_id, row_number() OVER (ORDER BY landed_at, line_id) AS row_index FROM dump_lines
"""


# Shares of unpopular records kept by the candidate subsamples of bell_shaped_subsample.
BELL_CANDIDATE_SHARES = (1.0, 0.5, 0.2, 0.1, 0.05, 0.02, 0.01, 0.005, 0.002, 0.001)


def bell_candidates(dump: DataFrame, shares=BELL_CANDIDATE_SHARES, threshold: float = POPULAR_UPVOTES,
                    seed: int = 42, log_scale: bool = True) -> DataFrame:
    """(candidate, upvotes, value, n): how many records of each candidate subsample have
    which upvotes; ``value`` is ln(1 + upvotes), or the upvotes without ``log_scale``.

    Candidate i keeps every record with at least ``threshold`` upvotes and the
    records below it whose hashed key falls under ``shares[i]``; copies of a record
    share the decision.  Records are counted once, by their upvotes and by the
    candidates that keep them; only these counts are copied for each candidate.
    """
    records = dump.where(F.col("upvotes").isNotNull()).select("id", "upvotes")
    u = uniform(f"bell:{seed}", "id")
    popular = F.col("upvotes") >= F.lit(threshold)
    share_of = F.array(*[F.lit(float(s)) for s in shares])
    ids = F.array(*[F.lit(i) for i in range(len(shares))])
    kept = F.filter(ids, lambda c: popular | (u < F.element_at(share_of, c + 1)))
    value = F.log1p(F.greatest(F.col("upvotes"), F.lit(0))) if log_scale else F.col("upvotes").cast("double")
    counted = save_rows(records.select(kept.alias("kept"), "upvotes").groupBy("kept", "upvotes").agg(F.count(F.lit(1)).alias("n")))
    return counted.select(F.explode("kept").alias("candidate"), "upvotes", value.alias("value"), "n")


def bell_shaped_subsample(spark: SparkSession, folder: str, shares=BELL_CANDIDATE_SHARES,
                          threshold: float = POPULAR_UPVOTES, bins: int = 20, seed: int = 42,
                          log_scale: bool = True) -> DataFrame:
    """Score candidate subsamples of the dump by how close their upvote distribution
    is to a bell curve, and mark the closest.

    Each candidate keeps all popular records and a hashed share of the rest (see
    :func:`bell_candidates`).  Its 20-bin histogram is tested against the normal
    curve of its own mean and deviation by a chi-square goodness-of-fit test; since
    the statistic grows with the sample size, candidates are compared by the
    statistic per record, the least winning (ties to the larger share).

    Upvotes are fitted on the scale ln(1 + upvotes) by default: raw counts are so
    heavy-tailed that nearly every record falls into the first of 20 equal-width
    bins, which leaves the test without degrees of freedom.  ``mean_upvotes`` and
    ``stddev_upvotes`` are those of the fitted scale.
    """
    dump = tables.post_dump(spark, folder)
    candidates = bell_candidates(dump, shares, threshold, seed, log_scale)
    fit = profile.normal_fit(candidates, "candidate", "value", bins, "n")
    share = F.element_at(F.array(*[F.lit(float(s)) for s in shares]), F.col("candidate") + 1)
    order = Window.orderBy(F.col("chi_square_per_record").asc_nulls_last(), F.col("candidate"))
    return fit.select(
        "candidate", share.alias("unpopular_share"), "records", F.col("mean").alias("mean_upvotes"),
        F.col("stddev").alias("stddev_upvotes"), "chi_square", "degrees_of_freedom",
        "chi_square_per_record",
        ((F.row_number().over(order) == 1) & F.col("chi_square").isNotNull()).alias("is_best"))
