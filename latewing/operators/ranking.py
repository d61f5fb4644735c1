"""Rank rows by descending value, breaking ties by name."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from latewing.operators.sequences import Sequences
from latewing.sources.storage import materialize


def rank_top_n(df: DataFrame, value_col: str, name_col: str, n: int) -> DataFrame:
    """Return the top ``n`` rows with their rank in ``place``."""
    order = [F.desc(value_col), F.asc(name_col)]
    rank = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(n).withColumn("place", rank)


def rank_all(df: DataFrame, value_col: str, name_col: str) -> tuple[DataFrame, int]:
    """Return all rows with their rank in ``place``, and the row count. Scales to any input size."""
    materialized_df = materialize(df.withColumn("_descending", -F.col(value_col)))
    n_rows = materialized_df.count()
    ranked = Sequences.plan(
        materialized_df, [], ["_descending", name_col], n_rows
    ).numbered("place")
    return (
        ranked.withColumn("place", F.col("place").cast("int")).drop("_descending"),
        n_rows,
    )
