"""The feature model: frequency dictionaries, one-hot blocks and numeric slots.

Fitting learns, for every categorical column, a dictionary of its non-null
values ordered by descending frequency, ties broken by the value's text in
code-point order; numbers are indexed by their text (``250.0``, ``46.82``,
``37``).  Applying it gives each value its index, and a null or unseen value
the reserved index ``n`` (the dictionary's size).  One-hot encoding drops
that last slot, so an unseen value leaves its block all zero and the width
never grows after fitting.  Numeric columns, when asked for, are passed
through after a training-mean imputation so one bad message cannot stop a
stream.

Scale: the dictionaries are DataFrames, counted with map-side combining and
numbered with :func:`dense_index`, never gathered on the driver; applying
them is one join per column (broadcast when the dictionary fits, salted
shuffle otherwise).  Only the per-column sizes and the training means live on
the driver.  Vectors are built from their positions and describe no slots, so
handling a column of them costs the same at every width.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardsentry.functions.text import double_text, number_text
from cardsentry.functions.vectors import one_hot_vector, sparse_vector
from cardsentry.operators.joins import DEFAULT_PLAN, JoinPlan, join_dimension
from cardsentry.operators.ranking import dense_index
from cardsentry.schemas import MODEL_COLUMNS
from cardsentry.session import reliable_checkpoint

FEATURES = "features"
_DICT_ROW_BYTES = 96


def value_text(df: DataFrame, column: str):
    """The dictionary text of a column's values."""
    return number_text(F.col(column), df.schema[column].dataType)


def fit_dictionary(df: DataFrame, columns: list[str]) -> DataFrame:
    """``column, value, count, index`` for every distinct non-null value.

    Index 0 is the most frequent value; equal counts are ordered by text.
    """
    fractions = [c for c in columns if isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType))]
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"),
                 (F.col(c).cast("double").cast("string") if c in fractions else value_text(df, c)).alias("value"))
        for c in columns])).alias("p")).select("p.*").where(F.col("value").isNotNull())
    counts = pairs.groupBy("column", "value").agg(F.count(F.lit(1)).alias("count"))
    # Plain digits take longer to write than Spark's own form, so only distinct numbers get them.
    counts = counts.withColumn("value", F.when(F.col("column").isin(fractions), double_text("value")).otherwise(F.col("value")))
    ranked = dense_index(counts, ["column"], [F.desc("count"), F.asc("value")],
                         max_groups=len(columns))
    return ranked.select("column", "value", "count", F.col("index").cast("int").alias("index"))


def sparse_entries(positions: Column, numbers: Column, numeric_start: int,
                   n_numeric: int) -> tuple[Column, Column]:
    """``(indices, values)`` of a row's vector: 1.0 at ``positions``, then the numbers."""
    if n_numeric == 0:
        return positions, F.transform(positions, lambda _: F.lit(1.0))
    slots = F.sequence(F.lit(numeric_start), F.lit(numeric_start + n_numeric - 1))
    return (F.concat(positions, slots),
            F.concat(F.transform(positions, lambda _: F.lit(1.0)), numbers))


def indexed_name(column: str) -> str:
    return f"{column}_indexed"


def _encoded_name(column: str) -> str:
    return f"{column}_encoded"


def _imputed_name(column: str) -> str:
    return f"{column}_imputed"


@dataclass
class FeatureModel:
    """A fitted feature model; see the module docstring."""

    categorical: list[str]
    numeric: list[str]
    sizes: dict[str, int]
    dictionary: DataFrame
    encoder: PipelineModel
    plan: JoinPlan = field(default=DEFAULT_PLAN)

    @property
    def width(self) -> int:
        return sum(self.sizes[c] for c in self.categorical) + len(self.numeric)

    def offsets(self) -> dict[str, int]:
        out, start = {}, 0
        for c in self.categorical:
            out[c] = start
            start += self.sizes[c]
        return out

    def with_key_index(self, table: DataFrame, column: str) -> DataFrame:
        """Add the dictionary index of text ``column`` to a table keyed by it.

        A table that the facts join on ``column`` anyway (the cardholder
        profile for ``cc_num``) can carry the index, so that :meth:`index`
        needs no second join on the same key.
        """
        idx = f"__i_{column}"
        dim = (self.dictionary.where(F.col("column") == column)
               .select(F.col("value").alias(column), F.col("index").alias(idx)))
        small = self.sizes[column] * _DICT_ROW_BYTES <= self.plan.max_broadcast_bytes
        return join_dimension(table, dim, column, how="left", plan=self.plan, broadcast=small)

    def index(self, df: DataFrame) -> DataFrame:
        """Add ``<c>_indexed`` (double) for every categorical column.

        A column whose index is already present as ``__i_<c>`` (from
        :meth:`with_key_index`) is not joined again.
        """
        out = df
        for c in self.categorical:
            n = self.sizes[c]
            key, idx = f"__v_{c}", f"__i_{c}"
            if idx not in out.columns:
                dim = (self.dictionary.where(F.col("column") == c)
                       .select(F.col("value").alias(key), F.col("index").alias(idx)))
                out = out.withColumn(key, value_text(out, c))
                small = n * _DICT_ROW_BYTES <= self.plan.max_broadcast_bytes
                out = join_dimension(out, dim, key, how="left", plan=self.plan, broadcast=small)
            meta = {"ml_attr": {"type": "nominal", "num_vals": n + 1, "name": indexed_name(c)}}
            out = (out.withColumn(indexed_name(c),
                                  F.coalesce(F.col(idx), F.lit(n)).cast("double")
                                  .alias(indexed_name(c), metadata=meta))
                   .drop(key, idx))
        return out

    def _prepare_numeric(self, df: DataFrame) -> DataFrame:
        for c in self.numeric:
            df = df.withColumn(f"__num_{c}", F.col(c).cast("double"))
        return df

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``<c>_indexed`` columns, ``positions``, ``numbers`` and ``features``."""
        return self.with_vectors(self.encode(df))

    def encode(self, df: DataFrame) -> DataFrame:
        """Add ``<c>_indexed`` columns, ``positions`` and ``numbers``, from which vectors are built."""
        indexed = self._prepare_numeric(self.index(df))
        encoded = self.encoder.transform(indexed)
        drop = [_encoded_name(c) for c in self.categorical]
        drop += [f"__num_{c}" for c in self.numeric]
        out = self.with_positions(encoded)
        if self.numeric:
            out = out.withColumn("numbers", F.array(*[
                F.col(_imputed_name(c)) for c in self.numeric]))
            drop += [_imputed_name(c) for c in self.numeric]
        else:
            out = out.withColumn("numbers", F.array().cast("array<double>"))
        return out.drop(*drop)

    def with_vectors(self, encoded: DataFrame) -> DataFrame:
        """Add ``features``, the vectors of encoded rows."""
        if not self.numeric:
            return encoded.withColumn(FEATURES, one_hot_vector(self.width, F.col("positions")))
        indices, values = sparse_entries(
            F.col("positions"), F.col("numbers"), self.width - len(self.numeric), len(self.numeric))
        return encoded.withColumn(FEATURES, sparse_vector(self.width, indices, values))

    def with_positions(self, indexed: DataFrame) -> DataFrame:
        """Add ``positions``: the ascending vector positions holding 1.0."""
        offsets = self.offsets()
        slots = [F.when(F.col(indexed_name(c)) < self.sizes[c],
                        (F.col(indexed_name(c)) + offsets[c]).cast("int"))
                 for c in self.categorical]
        return indexed.withColumn("positions", F.filter(F.array(*slots), lambda x: x.isNotNull()))

    def save(self, path: str, overwrite: bool = False) -> None:
        """Write the model to ``path``; an existing path is refused unless ``overwrite``."""
        spark = self.dictionary.sparkSession
        mode = "overwrite" if overwrite else "errorifexists"
        meta = json.dumps({"categorical": self.categorical, "numeric": self.numeric,
                           "sizes": self.sizes})
        spark.createDataFrame([(meta,)], "meta string").write.mode(mode).text(f"{path}/meta")
        self.dictionary.write.mode(mode).partitionBy("column").parquet(f"{path}/dictionary")
        writer = self.encoder.write()
        if overwrite:
            writer = writer.overwrite()
        writer.save(f"{path}/encoder")

    @classmethod
    def load(cls, spark: SparkSession, path: str, plan: JoinPlan = DEFAULT_PLAN) -> "FeatureModel":
        meta = json.loads(spark.read.text(f"{path}/meta").first()[0])
        return cls(categorical=meta["categorical"], numeric=meta["numeric"],
                   sizes={k: int(v) for k, v in meta["sizes"].items()},
                   dictionary=spark.read.parquet(f"{path}/dictionary").select(
                       "column", "value", "count", "index"),
                   encoder=PipelineModel.load(f"{path}/encoder"), plan=plan)


def fit_feature_model(training: DataFrame, categorical: list[str] | None = None,
                      numeric: list[str] | None = None,
                      plan: JoinPlan = DEFAULT_PLAN) -> FeatureModel:
    """Fit dictionaries and imputer on ``training``.

    By default all six model columns are categorical, as the original model
    treats them; pass ``numeric=["distance", "amt", "age"]`` (and the other
    three as ``categorical``) to keep magnitudes and a small width.
    """
    numeric = list(numeric or [])
    categorical = list(categorical if categorical is not None
                       else [c for c in MODEL_COLUMNS if c not in numeric])
    dictionary = reliable_checkpoint(fit_dictionary(training, categorical))
    counted = {r["column"]: r["n"] for r in
               dictionary.groupBy("column").agg(F.count(F.lit(1)).alias("n")).collect()}
    sizes = {c: int(counted.get(c, 0)) for c in categorical}
    stub = FeatureModel(categorical, numeric, sizes, dictionary, PipelineModel(stages=[]), plan)
    if numeric:
        imputer = Imputer(strategy="mean", inputCols=[f"__num_{c}" for c in numeric],
                          outputCols=[_imputed_name(c) for c in numeric])
        stub.encoder = Pipeline(stages=[imputer]).fit(stub._prepare_numeric(training))
    return stub
