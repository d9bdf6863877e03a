"""The training job and the reports on its stages.

Training rows are the import's rows (labelled 0 or 1).  The job

1. fits the feature model (all six columns one-hot by default, or distance,
   amount and age kept as numbers);
2. encodes every training row;
3. replaces the legitimate rows by at most ``k`` k-means centres, ``k`` being
   the number of fraud rows;
4. fits the random forest on the fraud vectors plus the centres;
5. saves both models, and scores the balanced set it was fitted on.

Intermediate results that several stages reuse (training rows, encoded
rows, centres) are checkpointed to the shared folder, which cuts their
lineage and lets a lost executor's work be read back rather than recomputed.

The functions taking ``(spark, tables_dir)`` build the training rows from the
raw tables and share one fit per session, table folder and variant.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.operators.balance import (
    DEFAULT_SEED,
    balanced_set,
    dense_array,
    kmeans_centres,
)
from cardsentry.operators.features import FeatureModel, fit_feature_model, sparse_entries
from cardsentry.operators.forest import (
    load_forest,
    save_forest,
    score,
    train_forest,
    tree_summary,
)
from cardsentry.operators.labels import agreement_counts
from cardsentry.operators.split import DEFAULT_SEED as SPLIT_SEED
from cardsentry.operators.split import split_part, train_test_split as split_rows
from cardsentry.plans.importing import AS_OF, enriched_labelled_rows
from cardsentry.schemas import MODEL_COLUMNS, TRAINING_COLUMNS
from cardsentry.session import reliable_checkpoint, run_dir
from cardsentry.sources.tables import read_table
from cardsentry.streaming import stages

NUMERIC_FEATURES = ["distance", "amt", "age"]


@dataclass
class Trained:
    """Everything one training run produces."""

    model: FeatureModel
    encoded: DataFrame
    centres: DataFrame
    balanced: DataFrame
    forest: RandomForestClassificationModel
    n_train: int
    n_fraud: int

    @property
    def width(self) -> int:
        return self.model.width


def feature_lists(numeric_features: bool) -> tuple[list[str], list[str]]:
    if numeric_features:
        return [c for c in MODEL_COLUMNS if c not in NUMERIC_FEATURES], list(NUMERIC_FEATURES)
    return list(MODEL_COLUMNS), []


def fit_features(training: DataFrame, numeric_features: bool = False) -> FeatureModel:
    categorical, numeric = feature_lists(numeric_features)
    return fit_feature_model(training, categorical, numeric)


def train(training: DataFrame, numeric_features: bool = False, seed: int = DEFAULT_SEED,
          model: FeatureModel | None = None,
          materialized: bool = False) -> Trained:
    """Fit features, balance and forest on ``training``.

    The rows are checkpointed first unless ``materialized`` says they already
    are; a feature model fitted on the same rows may be passed in.
    """
    if not materialized:
        training = reliable_checkpoint(training)
    if model is None:
        model = fit_features(training, numeric_features)
    kept = [c for c in ("trans_num", "is_fraud") if c in training.columns]
    encoded = reliable_checkpoint(model.encode(training).select(*kept, "positions", "numbers"))
    n_train, n_fraud = encoded.agg(F.count(F.lit(1)), F.count_if(F.col("is_fraud") == 1)).first()
    centres = reliable_checkpoint(kmeans_centres(
        encoded, model.width, len(model.numeric), k=n_fraud, seed=seed))
    # The balanced set is small (2k rows) but wide; spread it evenly so every
    # core bins and aggregates its share of the split statistics.
    parallelism = training.sparkSession.sparkContext.defaultParallelism
    balanced = reliable_checkpoint(
        balanced_set(model.with_vectors(encoded), centres, model.width).repartition(parallelism))
    forest = train_forest(balanced)
    return Trained(model, encoded, centres, balanced, forest, int(n_train), int(n_fraud))


def training_report(trained: Trained) -> DataFrame:
    """``n_train, n_fraud, n_centres, width, n_scored, n_matching`` in one row."""
    agreement = agreement_counts(score(trained.forest, trained.balanced))
    n_centres = trained.centres.count()
    return agreement.select(
        F.lit(trained.n_train).cast("long").alias("n_train"),
        F.lit(trained.n_fraud).cast("long").alias("n_fraud"),
        F.lit(n_centres).cast("long").alias("n_centres"),
        F.lit(trained.width).cast("long").alias("width"),
        F.col("total").cast("long").alias("n_scored"),
        F.col("matching").cast("long").alias("n_matching"),
    )


def save_models(trained: Trained, model_dir: str, overwrite: bool = False) -> None:
    """Save the feature model and the forest under ``model_dir``."""
    trained.model.save(f"{model_dir}/feature_model", overwrite=overwrite)
    save_forest(trained.forest, f"{model_dir}/forest", overwrite=overwrite)


def load_models(spark: SparkSession, model_dir: str) -> tuple[FeatureModel, RandomForestClassificationModel]:
    return FeatureModel.load(spark, f"{model_dir}/feature_model"), load_forest(f"{model_dir}/forest")


def run_training(training: DataFrame, model_dir: str, numeric_features: bool = False,
                 overwrite: bool = False, seed: int = DEFAULT_SEED) -> DataFrame:
    """The training job: fit, save both models, report the training counts."""
    trained = train(training, numeric_features, seed)
    save_models(trained, model_dir, overwrite)
    return training_report(trained)


def holdout_report(training: DataFrame, split_seed: int = SPLIT_SEED,
                   numeric_features: bool = False, materialized: bool = False) -> DataFrame:
    """Fit on the train part only and count agreement on the held-out part.

    ``materialized`` is as for :func:`train`.
    """
    train_part, test_part = split_rows(training, split_seed)
    trained = train(train_part, numeric_features, materialized=materialized)
    scored = score(trained.forest, trained.model.transform(test_part))
    return scored.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.count_if(F.col("is_fraud") == 1).alias("n_test_fraud"),
        F.count_if(F.col("prediction") == 1).alias("n_alerts"),
        F.count_if((F.col("prediction") == 1) & (F.col("is_fraud") == 1)).alias("n_caught"),
        F.count_if(F.col("prediction") == F.col("is_fraud")).alias("n_matching"),
    )


# --- shared fits for the named queries -------------------------------------

_MEMO: dict = {}


def _memo(spark: SparkSession, tables_dir: str, name: str, build):
    key = (spark.sparkContext.applicationId, tables_dir, name)
    if key not in _MEMO:
        _MEMO[key] = build()
    return _MEMO[key]


def _training(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training rows, with the columns that models and splits use."""
    return _memo(spark, tables_dir, "training",
                 lambda: reliable_checkpoint(enriched_labelled_rows(spark, tables_dir).select("trans_num", *TRAINING_COLUMNS)))


def _features(spark: SparkSession, tables_dir: str, numeric_features: bool = False) -> FeatureModel:
    return _memo(spark, tables_dir, f"features-{numeric_features}",
                 lambda: fit_features(_training(spark, tables_dir), numeric_features))


def _trained(spark: SparkSession, tables_dir: str, numeric_features: bool = False) -> Trained:
    return _memo(spark, tables_dir, f"trained-{numeric_features}",
                 lambda: train(_training(spark, tables_dir), numeric_features,
                               model=_features(spark, tables_dir, numeric_features),
                               materialized=True))


def trained_model_dir(spark: SparkSession, tables_dir: str, numeric_features: bool = False) -> str:
    """Folder holding the job's saved models for ``tables_dir``; trained on first use."""
    def build():
        path = run_dir(spark, "models")
        save_models(_trained(spark, tables_dir, numeric_features), path)
        return path
    return _memo(spark, tables_dir, f"model-dir-{numeric_features}", build)


def trained_row_count(spark: SparkSession, tables_dir: str) -> int:
    """How many rows the models in :func:`trained_model_dir` were trained on."""
    return _trained(spark, tables_dir).n_train


# --- named queries -----------------------------------------------------------

def index_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency-ordered dictionary of each of the six model columns."""
    return _features(spark, tables_dir).dictionary.select("column", "value", "count", "index")


def message_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The enriched message rows, computed in batch by the stream's own stages."""
    records = read_table(spark, tables_dir, "transaction_messages")
    cardholders = read_table(spark, tables_dir, "cardholders")
    return stages.enriched(stages.decoded(records), cardholders, AS_OF)


def index_unseen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fitted dictionaries applied to new messages; unseen and null get the last index."""
    model = _features(spark, tables_dir)
    indexed = model.index(message_rows(spark, tables_dir))
    return indexed.select("partition", "offset", *[f"{c}_indexed" for c in model.categorical])


def feature_model_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the feature model, load it back, and encode the messages with the loaded copy."""
    model = _features(spark, tables_dir)
    path = run_dir(spark, "feature-model")
    model.save(path)
    loaded = FeatureModel.load(spark, path)
    encoded = loaded.with_positions(loaded.index(message_rows(spark, tables_dir)))
    return encoded.select("partition", "offset",
                          F.lit(loaded.width).cast("int").alias("width"), "positions")


def feature_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Six one-hot blocks per training row: ``trans_num, label, width, positions``."""
    trained = _trained(spark, tables_dir)
    return trained.encoded.select(
        "trans_num", F.col("is_fraud").alias("label"),
        F.lit(trained.width).cast("int").alias("width"), "positions")


def feature_vectors_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three one-hot blocks and three imputed numbers per training row."""
    model = _features(spark, tables_dir, True)
    encoded = model.transform(_training(spark, tables_dir))
    return encoded.select(
        "trans_num", F.col("is_fraud").alias("label"),
        F.lit(model.width).cast("int").alias("width"), "positions", "numbers")


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeatable 70/30 part of every training row, by transaction id."""
    return _training(spark, tables_dir).select(
        "trans_num", split_part("trans_num", SPLIT_SEED).alias("part"))


def kmeans_undersample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """At most k centres of the legitimate rows' vectors, k = the fraud count."""
    trained = _trained(spark, tables_dir)
    return trained.centres.select(
        "centre_id", "n_rows",
        dense_array(F.col("indices"), F.col("values"), trained.width).alias("features"))


def balanced_training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Real fraud vectors labelled 1.0 plus the centres labelled 0.0, as arrays."""
    trained = _trained(spark, tables_dir)
    width, n_num = trained.width, len(trained.model.numeric)
    idx, val = sparse_entries(F.col("positions"), F.col("numbers"), width - n_num, n_num)
    fraud = trained.encoded.where(F.col("is_fraud") == 1).select(
        dense_array(idx, val, width).alias("features"), F.lit(1.0).alias("label"))
    centres = trained.centres.select(
        dense_array(F.col("indices"), F.col("values"), width).alias("features"),
        F.lit(0.0).alias("label"))
    return fraud.unionByName(centres)


def forest_train(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit and save the forest; one row per tree."""
    trained = _trained(spark, tables_dir)
    save_forest(trained.forest, run_dir(spark, "forest"))
    return tree_summary(spark, trained.forest)


def forest_predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraud probability and predicted class of every training row."""
    trained = _trained(spark, tables_dir)
    return score(trained.forest, trained.model.with_vectors(trained.encoded)).select(
        "trans_num", F.col("is_fraud").alias("label"), "p_fraud", "prediction")


def forest_model_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the forest, load it back, and compare its scores with the original's."""
    trained = _trained(spark, tables_dir)
    path = run_dir(spark, "forest")
    save_forest(trained.forest, path)
    reloaded = load_forest(path)
    before = score(trained.forest, trained.model.with_vectors(trained.encoded)).select(
        "trans_num", "features", F.col("p_fraud").alias("p0"), F.col("prediction").alias("c0"))
    after = score(reloaded, before)
    return after.select(
        "trans_num", "p_fraud", "prediction",
        ((F.col("p_fraud") == F.col("p0")) & (F.col("prediction") == F.col("c0"))).alias("same"))


def holdout_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Agreement of a model fitted on the train part with the held-out test part."""
    return holdout_report(_training(spark, tables_dir), materialized=True)


def job_train(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training job with six one-hot features; saves both models."""
    trained = _trained(spark, tables_dir)
    save_models(trained, run_dir(spark, "models"))
    return training_report(trained)


def job_train_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training job with distance, amount and age kept as numbers."""
    trained = _trained(spark, tables_dir, numeric_features=True)
    save_models(trained, run_dir(spark, "models-numeric"))
    return training_report(trained)
