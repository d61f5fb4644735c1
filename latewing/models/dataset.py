"""Model input: feature rows split into train and test years, with carriers and airports encoded."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latewing.operators.encoding import UNSEEN_CODE, CategoryCodes, unpivot_categories
from latewing.operators.history import DEFAULT_TIE_BREAK
from latewing.operators.splitting import (
    TEST,
    TRAIN,
    YearSplit,
    choose_split,
    compute_year_coverage,
)
from latewing.schema import FEATURES, LABEL, PANEL_FEATURES

# Feature table columns required for modelling, in addition to the row identifiers.
MODEL_COLUMNS = ("month", "carrier", "airport", LABEL, *PANEL_FEATURES)


@dataclass(frozen=True)
class ModelInput:
    """Encoded train and test dataset.

    ``rows`` contains the identifiers, ``split``, month, carrier, airport, label and 21 features.
    """

    rows: DataFrame
    split: YearSplit
    codes: CategoryCodes

    @classmethod
    def build(
        cls, features: DataFrame, identifiers: Sequence[str] = DEFAULT_TIE_BREAK
    ) -> "ModelInput":
        """Split and encode a feature table. It is scanned several times, so materialise it first."""
        split = choose_split(compute_year_coverage(features))
        rows = features.filter(
            F.col("year").isin(*split.train_years, *split.test_years)
        ).select(*identifiers, split.label().alias("split"), *MODEL_COLUMNS)
        codes = CategoryCodes.learn(rows.filter(F.col("year").isin(*split.train_years)))
        return cls(codes.encode(rows), split, codes)

    @property
    def train(self) -> DataFrame:
        return self.rows.filter(F.col("split") == TRAIN)

    @property
    def test(self) -> DataFrame:
        return self.rows.filter(F.col("split") == TEST)

    def fingerprint(self) -> str:
        """Return the training set's row count and order-independent checksum as a string."""
        row_hash = F.xxhash64("carrier", "airport", LABEL, *FEATURES).cast(
            "decimal(38, 0)"
        )
        return f"{self.split.n_train} rows, checksum {self.train.agg(F.sum(row_hash)).first()[0]}"

    def category_usage(self) -> DataFrame:
        """Return every carrier and airport with its code and its train and test row counts."""
        usage = (
            unpivot_categories(self.rows, ["split"])
            .groupBy("column_name", "category")
            .agg(
                *(
                    F.count_if(F.col("split") == name).alias(f"n_{name}")
                    for name in (TRAIN, TEST)
                )
            )
        )
        return (
            self.codes.lookup.join(usage, ["column_name", "category"], "left")
            .fillna(UNSEEN_CODE, subset=["code"])
            .select("column_name", "category", "code", "n_train", "n_test")
        )

    def drift(self) -> DataFrame:
        """Measure label and feature drift between the training and test years.

        ``shift`` is the change in the mean, in training standard deviations. ``leaves_range`` flags
        columns with test values outside the training range, where trees cannot extrapolate.
        """
        columns = [LABEL, *FEATURES]
        train, test = (
            F.when(F.col("split") == name, F.col("value")) for name in (TRAIN, TEST)
        )
        double_cols = [F.col(name).cast("double").alias(name) for name in columns]
        train_stddev = F.when(F.min(train) < F.max(train), F.stddev_samp(train))
        return (
            self.rows.unpivot("split", double_cols, "column_name", "value")
            .groupBy("column_name")
            .agg(
                F.avg(train).alias("train_mean"),
                F.avg(test).alias("test_mean"),
                F.try_divide(F.avg(test) - F.avg(train), train_stddev).alias("shift"),
                ((F.min(test) < F.min(train)) | (F.max(test) > F.max(train))).alias(
                    "leaves_range"
                ),
            )
        )
