"""Linear and logistic models: fitted by Spark ML, applied as column expressions, and saved as small tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketgauge.functions.columns import row_sum
from marketgauge.runtime.files import Folder
from marketgauge.runtime.workspace import (
    collect_bounded,
    materialize,
    create_small_dataframe,
)
from marketgauge.sources.sinks import write_table

INTERCEPT = "(intercept)"
RIDGE_PENALTY = 1e-4
# Round coefficients so that predictions do not depend on task completion order.
DECIMALS = 5


@dataclass(frozen=True)
class LinearModel:
    """A linear model with one coefficient per feature column and one for ``INTERCEPT``."""

    coefficients: dict[str, float]

    @classmethod
    def fit(
        cls, examples: DataFrame, features: Sequence[str], logistic: bool = False
    ) -> LinearModel:
        """Fit a model to examples containing the feature columns, a ``label`` and a ``weight``.

        Two neutral examples with negligible weight keep the fit well defined for empty or single-label input.
        """
        columns = [*features, "label", "weight"]
        prior_rows = [
            [0.0] * len(features) + [label, 1e-3]
            for label in ((0.0, 1.0) if logistic else (-1.0, 1.0))
        ]
        prior = create_small_dataframe(
            examples.sparkSession,
            prior_rows,
            ", ".join(f"{name} double" for name in columns),
        )
        training_data = prior.union(examples.select(columns))
        training_data = VectorAssembler(
            inputCols=features, outputCol="features"
        ).transform(training_data)
        estimator = (LogisticRegression if logistic else LinearRegression)(
            weightCol="weight", regParam=RIDGE_PENALTY
        )
        fitted = estimator.fit(
            materialize(training_data.select("features", "label", "weight"))
        )
        values = [fitted.intercept, *fitted.coefficients]
        return cls(
            {
                name: round(float(value), DECIMALS)
                for name, value in zip([INTERCEPT, *features], values)
            }
        )

    @classmethod
    def load(cls, folder: Folder, name: str) -> LinearModel:
        return cls(
            dict(
                collect_bounded(
                    folder.spark.read.parquet(str(folder / name)), "a model"
                )
            )
        )

    def save(self, folder: Folder, name: str) -> None:
        terms = create_small_dataframe(
            folder.spark,
            list(self.coefficients.items()),
            "term string, coefficient double",
        )
        write_table(terms, folder, name)

    def value(self) -> Column:
        terms = sorted(self.coefficients.items())
        return row_sum(
            F.lit(weight) if name == INTERCEPT else F.col(name) * weight
            for name, weight in terms
        )

    def probability(self) -> Column:
        return 1 / (1 + F.exp(-self.value()))
