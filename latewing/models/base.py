"""Base classes for the library's estimators and models.

They are standard ``pyspark.ml`` stages: ``fit`` takes a DataFrame and ``transform`` adds a
``prediction`` column. Features are non-null numeric columns rather than an assembled vector.
"""

from abc import abstractmethod
from dataclasses import asdict, dataclass
from typing import Any, Self

from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame

from latewing.schema import FEATURES, LABEL

PREDICTION = "prediction"


@dataclass(eq=False, kw_only=True)
class Regressor(Estimator):
    """Base estimator whose parameters are declared as dataclass fields."""

    features: tuple[str, ...] = FEATURES
    label: str = LABEL

    def __post_init__(self) -> None:
        Estimator.__init__(self)


@dataclass(eq=False)
class RegressionModel(Model):
    """A fitted model that can be evaluated as a column expression and serialised to JSON."""

    features: tuple[str, ...]

    def __post_init__(self) -> None:
        Model.__init__(self)
        self.features = tuple(self.features)

    @abstractmethod
    def value(self) -> Column:
        """Return the unclipped prediction as an expression over the feature columns."""

    def to_record(self) -> dict[str, Any]:
        return asdict(self)

    @classmethod
    def from_record(cls, record: dict[str, Any]) -> Self:
        return cls(**record)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(PREDICTION, self.value())
