"""Spark ML model fitting, prediction and the small tables that describe fitted models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buzzline.functions.columns import uniform

VECTOR = "_vec"


def vectorized(df: DataFrame, features: str = "features") -> DataFrame:
    """Add the ML vector form of an array feature column."""
    return df.withColumn(VECTOR, array_to_vector(F.col(features)))


def train_test(df: DataFrame, key: str, share: float, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Rows with u('split:<seed>', key) < share train, the rest test; a key's rows stay together."""
    u = uniform(f"split:{seed}", key)
    return df.where(u < F.lit(share)), df.where(u >= F.lit(share))


def in_stable_order(df: DataFrame, key: str) -> DataFrame:
    """The rows dealt and sorted by a unique key.  A forest draws its samples partition by
    partition, so equal rows in this order always give the same forest."""
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(parts, key).sortWithinPartitions(key)


def fit_linear(train: DataFrame, label: str, reg: float = 0.0, elastic_net: float = 0.0,
               max_iter: int = 100, solver: str = "auto", standardize: bool = True):
    """Least squares (``reg = 0``) or elastic-net regression with an unpenalised intercept."""
    lr = LinearRegression(featuresCol=VECTOR, labelCol=label, regParam=reg,
                          elasticNetParam=elastic_net, maxIter=max_iter, solver=solver,
                          standardization=standardize, fitIntercept=True)
    return lr.fit(train)


# Memory for the split statistics of one pass over the data.  Deep trees have many
# open nodes per level; a larger budget splits more of them per pass, so fewer
# passes are needed.  The trees come out the same whatever the budget.
NODE_STATS_MB = 1024


# Training rows that one task reads and keeps in memory, with the samples that trees draw of them.
ROWS_PER_TASK = 200_000


def in_parts(train: DataFrame, label: str) -> DataFrame:
    """``train`` dealt out so that no task holds much more than ``ROWS_PER_TASK`` rows.

    Files are read in as many parts as there are cores if they are small, and training rows
    take far less room in a file than in memory.  Few rows stay where they are."""
    rows = train.count()
    if rows <= ROWS_PER_TASK * train.sparkSession.sparkContext.defaultParallelism:
        return train
    return train.repartition(-(-rows // ROWS_PER_TASK)).sortWithinPartitions(F.xxhash64(label, VECTOR))


def fit_forest(train: DataFrame, label: str, num_trees: int = 20, max_depth: int = 5,
               max_bins: int = 32, subset: str = "onethird", bootstrap: bool = True, seed: int = 42,
               stats_mb: int = NODE_STATS_MB):
    """Random-forest regressor; defaults are Spark's (20 trees, depth 5, 32 bins, variance).

    Each row's current node is cached with the bagged rows (``cacheNodeIds``), so a
    pass does not send the growing trees to every task to route the rows again;
    with the checkpoint folder set, that cache is checkpointed every ten passes.
    """
    rf = RandomForestRegressor(featuresCol=VECTOR, labelCol=label, numTrees=num_trees,
                               maxDepth=max_depth, maxBins=max_bins, impurity="variance",
                               featureSubsetStrategy=subset, bootstrap=bootstrap, seed=seed,
                               maxMemoryInMB=stats_mb, cacheNodeIds=True)
    return rf.fit(in_parts(train, label))


def fit_forest_classifier(train: DataFrame, label: str, num_trees: int = 20, max_depth: int = 5,
                          max_bins: int = 32, seed: int = 42):
    """Random-forest classifier with Gini impurity and bootstrap samples."""
    rf = RandomForestClassifier(featuresCol=VECTOR, labelCol=label, numTrees=num_trees,
                                maxDepth=max_depth, maxBins=max_bins, impurity="gini",
                                bootstrap=True, seed=seed, maxMemoryInMB=NODE_STATS_MB,
                                cacheNodeIds=True)
    return rf.fit(in_parts(train, label))


def predict(model, df: DataFrame, out: str = "prediction") -> DataFrame:
    """Add the model's prediction as ``out``."""
    return model.transform(df).withColumnRenamed("prediction", out) if out != "prediction" \
        else model.transform(df)


def coefficient_table(spark: SparkSession, model, names: Sequence[str]) -> DataFrame:
    """(term, coefficient): the intercept, then one row per feature in slot order."""
    rows = [("intercept", float(model.intercept))]
    rows += [(n, float(c)) for n, c in zip(names, model.coefficients.toArray())]
    return spark.createDataFrame(rows, "term string, coefficient double")


def importance_table(spark: SparkSession, model, names: Sequence[str]) -> DataFrame:
    """(feature, importance, rank): rank 1 is the most important, ties by name."""
    values = model.featureImportances.toArray()
    pairs = sorted(zip(names, (float(v) for v in values)), key=lambda p: (-p[1], p[0]))
    rows = [(n, v, i + 1) for i, (n, v) in enumerate(pairs)]
    return spark.createDataFrame(rows, "feature string, importance double, rank int")
