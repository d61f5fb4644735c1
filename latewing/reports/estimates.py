"""Single-pass, sketch-based approximations for data where exact statistics are too expensive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latewing.functions.measures import delay_rate
from latewing.operators.quantiles import QUARTILES, approx_quartiles, unpivot_values
from latewing.schema import NUMERIC_COLUMNS
from latewing.sources.tables import create_local_df

# These sizes keep the typical error at about a fifth of the documented error bounds.
_COLUMN_SKETCH_SIZE = 16_384
_AIRPORT_SKETCH_SIZE = 1_600
_DISTINCT_SKETCH_BITS = 14

_CARDINALITY_KEYS = {
    "carriers": ("carrier",),
    "airports": ("airport",),
    "routes": ("carrier", "airport"),
}


def approx_numeric_quartiles(reports: DataFrame) -> DataFrame:
    """Estimate each numeric column's quartiles within 0.1% rank error; count/min/max are exact."""
    values = unpivot_values(reports, NUMERIC_COLUMNS)
    quartiles = approx_quartiles(values, "position", _COLUMN_SKETCH_SIZE)
    indexed_names = enumerate(NUMERIC_COLUMNS)
    names_df = create_local_df(
        reports.sparkSession, indexed_names, "position int, column_name string"
    )
    return (
        names_df.join(F.broadcast(quartiles), "position", "left")
        .drop("position")
        .fillna(0, subset=["n"])
    )


def approx_airport_rate_quartiles(reports: DataFrame) -> DataFrame:
    """Estimate delay rate quartiles per airport, within 1% rank error."""
    rates = reports.select("airport", delay_rate().alias("value")).dropna()
    quartiles = approx_quartiles(rates, "airport", _AIRPORT_SKETCH_SIZE)
    return quartiles.select("airport", "n", *QUARTILES)


def build_yearly_key_sketches(reports: DataFrame) -> DataFrame:
    """Compute each year's row count and HyperLogLog sketches of carriers, airports and routes."""
    sketches = [
        F.hll_sketch_agg(_key_hash(columns), _DISTINCT_SKETCH_BITS).alias(name)
        for name, columns in _CARDINALITY_KEYS.items()
    ]
    return (
        reports.dropna(subset="year")
        .groupBy("year")
        .agg(F.count("*").alias("n_rows"), *sketches)
    )


def combined_key_cardinality(sketches: DataFrame) -> DataFrame:
    """Merge yearly sketches to estimate distinct carriers, airports and routes within 5%."""
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"approx_{name}")
        for name in _CARDINALITY_KEYS
    ]
    return sketches.agg(F.sum("n_rows").alias("n_rows"), *estimates).fillna(0)


def key_cardinality_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct carriers, airports and routes per year and for ``all`` years combined."""
    yearly = sketches.select(
        F.col("year").cast("string").alias("period"),
        "n_rows",
        *(
            F.hll_sketch_estimate(name).alias(f"approx_{name}")
            for name in _CARDINALITY_KEYS
        ),
    )
    return yearly.unionByName(
        combined_key_cardinality(sketches).withColumn("period", F.lit("all"))
    )


def _key_hash(columns: tuple[str, ...]) -> Column:
    """Hash the key so the sketch can count composite keys and the empty strings it would skip."""
    return F.when(F.concat(*columns).isNotNull(), F.xxhash64(*columns))
