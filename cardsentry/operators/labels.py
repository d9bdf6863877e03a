"""Label predicates and label counts.

Two predicates for the legitimate class exist on purpose: the import keeps
``is_fraud = 0`` while training treats everything that is not fraud
(``is_fraud <> 1``) as the majority.  Both drop null labels; only the second
keeps a stray label such as 2.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_fraud(col: str = "is_fraud") -> Column:
    return F.col(col) == 1


def is_legitimate(col: str = "is_fraud") -> Column:
    return F.col(col) == 0


def is_not_fraud(col: str = "is_fraud") -> Column:
    return F.col(col) != 1


def labelled(df: DataFrame, col: str = "is_fraud") -> DataFrame:
    """Rows labelled 0 or 1: what the import stores and training learns from."""
    return df.where(F.col(col).isin(0.0, 1.0))


def agreement_counts(scored: DataFrame, prediction: str = "prediction",
                     label: str = "label") -> DataFrame:
    """One row: ``total`` rows and ``matching`` rows whose prediction equals the label.

    A single aggregate pass; no ratio is returned.
    """
    return scored.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col(prediction) == F.col(label)).alias("matching"),
    )
