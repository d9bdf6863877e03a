"""The random forest: fixed settings, scoring, saving and loading.

Scoring is Spark ML's JVM-side model call, so it runs inside the stream's
projection with no Python in the hot path.  ``p_fraud`` is the mean over the
trees of the class-1 share in the leaf a vector reaches; a row is predicted
fraud exactly when ``p_fraud > 0.5``.

Fitting is in :mod:`cardsentry.operators.sparse_forest`, because Spark ML's own
fit holds a number for every slot of every vector.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.operators.sparse_forest import fit_sparse_forest

# The forest's fixed settings: 20 trees of depth at most 5, Gini impurity,
# at most 7000 bins per feature, a square-root feature subset per split,
# bootstrap samples as large as the set, at least one row per leaf, no minimum gain, and a fixed seed.
FOREST_SETTINGS = {
    "numTrees": 20,
    "maxDepth": 5,
    "maxBins": 7000,
    "subsamplingRate": 1.0,
    "bootstrap": True,
    "minInstancesPerNode": 1,
    "minInfoGain": 0.0,
}
FOREST_SEED = 207336481

def train_forest(balanced: DataFrame, features: str = "features", label: str = "label",
                 seed: int = FOREST_SEED, **overrides) -> RandomForestClassificationModel:
    """Fit the two-class forest on ``(features, label)`` rows."""
    return fit_sparse_forest(balanced, features, label, seed, **{**FOREST_SETTINGS, **overrides})


def save_forest(model: RandomForestClassificationModel, path: str, overwrite: bool = False) -> None:
    """Save to ``path``; an existing path is refused unless ``overwrite``."""
    writer = model.write()
    if overwrite:
        writer = writer.overwrite()
    writer.save(path)


def load_forest(path: str) -> RandomForestClassificationModel:
    return RandomForestClassificationModel.load(path)


def fraud_probability(probability: str = "probability") -> Column:
    return vector_to_array(F.col(probability))[1]


def predicted_class(p_fraud: Column) -> Column:
    """1.0 exactly when the fraud probability exceeds one half, else 0.0."""
    return F.when(p_fraud > 0.5, F.lit(1.0)).otherwise(F.lit(0.0))


def score(model: RandomForestClassificationModel, df: DataFrame) -> DataFrame:
    """Add ``p_fraud`` and ``prediction``; the model's working columns are dropped."""
    raw = model.copy()
    raw.setPredictionCol("__prediction").setProbabilityCol("__probability")
    raw.setRawPredictionCol("__raw")
    scored = raw.transform(df)
    p = fraud_probability("__probability")
    return (scored.withColumn("p_fraud", p)
            .withColumn("prediction", predicted_class(F.col("p_fraud")))
            .drop("__prediction", "__probability", "__raw"))


def tree_summary(spark: SparkSession, model: RandomForestClassificationModel) -> DataFrame:
    """One row per tree: ``tree_id, depth, nodes, features`` (model metadata)."""
    rows = [(i, t.depth, t.numNodes, t.numFeatures) for i, t in enumerate(model.trees)]
    return spark.createDataFrame(rows, "tree_id int, depth int, nodes int, features int")
