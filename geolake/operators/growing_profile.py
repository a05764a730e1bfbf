"""A column profile that grows with its table: each delivery is read once, when it arrives.

The stored profile holds sketches of the distinct values (HyperLogLog) and of their order (KLL), which
can be merged. So a new delivery is summarized on its own and added to the last profile.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geolake.session import stored

#: Sizes of the sketches: errors of about 0.8 % of the distinct values and 0.3 % of the ranks.
DISTINCT_BITS, RANK_SIZE = 14, 1000

_STORED = "delivery int, number long, column string, rows long, nulls long, min double, max double, distinct binary, ranks binary"


def _summaries(rows: DataFrame, columns: dict[str, Column], delivery: Column) -> DataFrame:
    """One row per delivery and column; NaN counts as NULL."""
    each = F.explode(F.array(*(F.struct(F.lit(name).alias("column"), value.cast("double").alias("v")) for name, value in columns.items())))
    values = rows.select(delivery.alias("delivery"), each.alias("one")).filter("delivery IS NOT NULL").select("delivery", "one.column", F.nanvl("one.v", F.lit(None)).alias("v"))
    return values.groupBy("delivery", "column").agg(
        F.count("*").alias("rows"), F.count_if(F.col("v").isNull()).alias("nulls"), F.min("v").alias("min"), F.max("v").alias("max"),
        F.hll_sketch_agg(F.when(F.col("v").isNotNull(), F.xxhash64(F.col("v") + 0.0)), DISTINCT_BITS).alias("distinct"),
        F.kll_sketch_agg_double("v", RANK_SIZE).alias("ranks"),
    )


def _stored_profile(spark: SparkSession, root: str) -> DataFrame:
    try:
        return spark.read.schema(_STORED).parquet(f"{root}/profile")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _STORED)


def add_deliveries(rows: DataFrame, columns: dict[str, Column], delivery: Column, root: str) -> None:
    """Add new deliveries, in the order of their number ``delivery``, to the profile stored below ``root``.

    Only ``rows`` are read, and the last profile. Rows without a delivery are left out. A delivery that
    the profile already holds is an error, since its rows would count twice.
    """
    spark = rows.sparkSession
    before = _stored_profile(spark, root)
    fresh = stored(_summaries(rows, columns, delivery), "profile-deliveries")
    again = fresh.join(before, "delivery", "left_semi").first()
    if again:
        raise ValueError(f"the profile already holds delivery {again.delivery}")
    last = before.agg(F.coalesce(F.max("number"), F.lit(0))).first()[0]
    parts = fresh.withColumnRenamed("delivery", "part").unionByName(before.filter(F.col("number") == last).drop("delivery", "number").withColumn("part", F.lit(None).cast("int")))
    order = fresh.select("delivery").distinct().select("delivery", (F.row_number().over(Window.orderBy("delivery")) + last).cast("long").alias("number"))
    merged = order.join(parts, F.col("part").isNull() | (F.col("part") <= F.col("delivery"))).groupBy("delivery", "number", "column").agg(
        F.sum("rows").alias("rows"), F.sum("nulls").alias("nulls"), F.min("min").alias("min"), F.max("max").alias("max"),
        F.hll_union_agg("distinct").alias("distinct"), F.kll_merge_agg_double("ranks").alias("ranks"),
    )
    merged.coalesce(1).write.mode("append").parquet(f"{root}/profile")


def read_profile(spark: SparkSession, root: str) -> DataFrame:
    """The profile as it was after each delivery: rows, NULLs, range, distinct values and a median that the column holds."""
    some = F.col("nulls") < F.col("rows")
    return _stored_profile(spark, root).select(
        "delivery", "column", "rows", "nulls", "min", "max",
        F.when(some, F.hll_sketch_estimate("distinct")).otherwise(0).cast("long").alias("approx_distinct"),
        F.when(some, F.kll_sketch_get_quantile_double("ranks", F.lit(0.5))).alias("approx_median"),
    )
