"""Daily coverage of meter, imagery and forecast data. Training examples require all three sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, least, lit

from skyframe.functions.numbers import is_finite
from skyframe.operators import catalogue, cubes, meters
from skyframe.operators.relational import null_safe_semi_join, union_all


def day_coverage(
    readings: DataFrame, products: DataFrame, lines: DataFrame, fields: DataFrame
) -> DataFrame:
    """Count the reporting systems, decoded scans and forecast runs with finite values for each day."""

    def count_distinct_by_day(
        df: DataFrame, time_col: str, key: tuple[str, ...], output_col: str
    ) -> DataFrame:
        return df.groupBy(col(time_col).cast("date").alias("day")).agg(
            count_distinct(*key).alias(output_col)
        )

    valid_readings = meters.filter_valid_dates(
        readings.filter(col("ss_id").isNotNull() & is_finite("energy_wh"))
    )
    decoded_products = catalogue.with_scan_time(
        null_safe_semi_join(products, lines, ["product_id"])
    )
    daily_counts = [
        count_distinct_by_day(valid_readings, "datetime_gmt", ("ss_id",), "n_systems"),
        count_distinct_by_day(decoded_products, "scan_time", catalogue.SCAN, "n_scans"),
        count_distinct_by_day(
            fields.filter(is_finite("value")), "init_time", cubes.RUN, "n_runs"
        ),
    ]
    count_cols = ["n_systems", "n_scans", "n_runs"]
    return (
        union_all(daily_counts)
        .groupBy("day")
        .agg(*(coalesce(F.sum(name), lit(0)).alias(name) for name in count_cols))
        .withColumn("all_sources", least(*count_cols) > 0)
    )
