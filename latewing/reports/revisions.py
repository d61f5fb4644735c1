"""Impact of late-arriving and corrected reports on the published metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latewing.functions.measures import total
from latewing.operators.revisions import (
    PRECEDENCE_TYPES,
    change,
    has_key,
    with_precedence,
)
from latewing.schema import REPORT_KEY


def revision_impact(history: DataFrame, feed: DataFrame) -> DataFrame:
    """Summarize the effect of upserting ``feed`` into ``history``, per month.

    Returns the counts of inserted, updated and kept keys, and the delay rate before and after.
    """
    measures = F.struct("arr_flights", "arr_del15")
    versions_by_key = (
        with_precedence(history)
        .unionByName(with_precedence(feed))
        .filter(has_key())
        .groupBy(*REPORT_KEY)
        .agg(
            F.max_by(measures, "row_id").alias("before"),
            F.max_by(measures, F.struct(*PRECEDENCE_TYPES)).alias("after"),
            F.max("row_id").alias("row_id"),
            F.max("report_id").alias("report_id"),
        )
    )

    def compute_delay_rate(version: str) -> Column:
        return F.try_divide(
            total(f"{version}.arr_del15"), total(f"{version}.arr_flights")
        )

    return versions_by_key.groupBy("year", "month").agg(
        *(
            F.count_if(change() == change_type).alias(f"n_{change_type}")
            for change_type in ("inserted", "updated", "kept")
        ),
        *(
            compute_delay_rate(version).alias(f"rate_{version}")
            for version in ("before", "after")
        ),
    )
