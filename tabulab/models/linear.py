"""Fitted linear models. Scoring uses native column expressions, so it works in batch and streaming."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulab.functions.names import quoted, sql_double_literal
from tabulab.sources.files import create_literal_df

INTERCEPT = "intercept"


@dataclass(frozen=True)
class LinearModel:
    """A weighted sum of the input columns plus an intercept."""

    inputs: tuple[str, ...]
    weights: tuple[float, ...]
    intercept: float

    @classmethod
    def from_vector(cls, inputs: Sequence[str], vector: Sequence[float]) -> Self:
        """Build a model from a vector of weights followed by the intercept."""
        *weights, intercept = map(float, vector)
        return cls(tuple(inputs), tuple(weights), intercept)

    @classmethod
    def from_table(cls, table: DataFrame) -> Self:
        """Load a model from the stored output of ``coefficient_table``."""
        terms = dict(sorted(table.select("term", "coefficient").collect()))
        intercept = terms.pop(INTERCEPT)
        return cls(tuple(terms), tuple(terms.values()), intercept)

    def terms(self) -> list[tuple[str, float]]:
        """Return (term, coefficient) pairs, starting with the intercept."""
        return [(INTERCEPT, self.intercept), *zip(self.inputs, self.weights)]

    def score(self) -> Column:
        """Return the linear predictor as a column expression."""
        products = (
            f"{sql_double_literal(w)} * {quoted(x)}"
            for x, w in zip(self.inputs, self.weights)
        )
        return F.expr(" + ".join([sql_double_literal(self.intercept), *products]))

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the score as a ``prediction`` column."""
        return df.withColumn("prediction", self.score())


class LinearClassifier(LinearModel):
    """A binary classifier that predicts 1 where the score is positive."""

    def probability(self) -> Column:
        """Return the probability of label 1. Only meaningful for models fitted with the logistic loss."""
        return 1 / (1 + F.exp(-self.score()))

    def transform(self, df: DataFrame) -> DataFrame:
        """Add a 0/1 ``prediction`` column."""
        return df.withColumn("prediction", (self.score() > 0).cast("int"))


def coefficient_table(spark: SparkSession, model: LinearModel | None) -> DataFrame:
    """Return each ``term`` and its ``coefficient``; ``place`` ranks features by descending coefficient."""
    rows = []
    if model is not None:
        intercept, *feature_terms = model.terms()
        ranked = sorted(feature_terms, key=lambda term: (-term[1], term[0]))
        rows = [
            (*intercept, None),
            *((*term, rank) for rank, term in enumerate(ranked, 1)),
        ]
    return create_literal_df(spark, rows, "term string, coefficient double, place int")
