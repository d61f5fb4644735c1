"""Ordinal encoding of carriers and airports, fitted on the training data only.

MLlib's ``StringIndexer`` collects all values to the driver and makes trees treat its output as
unordered. These codes stay in a DataFrame and are plain integers.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latewing.operators.lookup import BYTES_PER_VALUE, Lookup
from latewing.operators.sequences import Sequences
from latewing.sources.storage import materialize

CATEGORY_COLUMNS = ("carrier", "airport")
UNSEEN_CODE = -1


def unpivot_categories(df: DataFrame, id_cols: Sequence[str] = ()) -> DataFrame:
    """Unpivot carrier and airport into ``column_name`` and ``category`` rows, dropping nulls."""
    long_df = df.unpivot(
        list(id_cols), list(CATEGORY_COLUMNS), "column_name", "category"
    )
    return long_df.filter(F.col("category").isNotNull())


@dataclass(frozen=True)
class CategoryCodes:
    """Lookup table of ``code``, keyed by ``column_name``, ``category`` and any ``scope`` columns."""

    lookup: Lookup
    scope: tuple[str, ...] = ()

    @classmethod
    def learn(cls, train_df: DataFrame, scope: Sequence[str] = ()) -> "CategoryCodes":
        """Assign zero-based codes to each column's distinct values, in code point order."""
        vocab, stats = Lookup.measure(
            unpivot_categories(train_df, scope).distinct(), n=F.count("*")
        )
        ordered = Sequences.plan(
            vocab.table, [*scope, "column_name"], ["category"], stats["n"]
        )
        codes_df = ordered.numbered("code").withColumn(
            "code", (F.col("code") - 1).cast("int")
        )
        max_bytes = vocab.max_bytes + BYTES_PER_VALUE * stats["n"]
        return cls(Lookup(materialize(codes_df), max_bytes), tuple(scope))

    @property
    def table(self) -> DataFrame:
        return self.lookup.table

    def encode(self, df: DataFrame) -> DataFrame:
        """Add ``carrier_enc`` and ``airport_enc``, using -1 for values unseen in training."""
        encoded_df = df
        for column in CATEGORY_COLUMNS:
            codes_df = self.table.filter(F.col("column_name") == column).select(
                *self.scope,
                F.col("category").alias(column),
                F.col("code").alias(f"{column}_enc"),
            )
            encoded_df = self.lookup.narrowed(codes_df).join(
                encoded_df, [*self.scope, column], "left", spread_by=df.columns
            )
        code_cols = [f"{column}_enc" for column in CATEGORY_COLUMNS]
        return encoded_df.fillna(UNSEEN_CODE, subset=code_cols).select(
            *df.columns, *code_cols
        )
