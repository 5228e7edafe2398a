"""Approximate aggregations using sketches whose size is independent of the row count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    trunc,
)

from casedesk.functions.names import customer_key, known_customer_key
from casedesk.functions.times import date_text, day_of, is_set, seconds_between
from casedesk.plans.report import TOTAL
from casedesk.plans.steps import has_duration, is_work, with_type, deduplicate_steps
from casedesk.sources.desk import Desk

# 2**14 HyperLogLog registers give a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14

# Aggregation levels of the cube, indexed by grouping ID.
GRAINS = ["BOTH", "PROCESS", "MONTH", "ALL"]

# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}

# With this many counters, the count error is below 0.05% of all rows. A 0.15% threshold therefore
# includes every caller with at least 0.2% of the rows and none with less than 0.1%.
CALLER_COUNTERS = 10_000
FREQUENT_SHARE = 0.0015
SKETCH_MERGE_PARTITIONS = 64


def approx_distinct_customers(desk: Desk) -> DataFrame:
    """Estimate distinct customers opening cases per process and month, with all cube totals.

    Cases are scanned once; the totals are computed by merging the small per-group sketches.
    """
    cases = desk.cases.filter(is_set("opened_at")).select(
        "process_id",
        trunc(day_of("opened_at"), "month").alias("month"),
        known_customer_key("customer_code").alias("customer"),
    )
    sketches = (
        cases.dropna()
        .groupBy("process_id", "month")
        .agg(hll_sketch_agg("customer", DISTINCT_SKETCH_BITS).alias("sketch"))
    )
    totals = sketches.cube("process_id", "month").agg(
        get(lit(GRAINS), grouping_id().cast("int")).alias("grain"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("customers"),
    )
    return totals.select(
        "grain",
        coalesce("process_id", lit(TOTAL)).alias("process_id"),
        coalesce(date_text("month", "yyyy-MM"), lit(TOTAL)).alias("opened_month"),
        "customers",
    )


def approx_handling_quantiles(desk: Desk) -> DataFrame:
    """Estimate the p50, p90 and p99 handling times per work group and process."""
    steps = deduplicate_steps(desk.activities.filter(is_work() & has_duration()))
    group_keys = ["work_group", "process_id"]
    seconds = seconds_between("started_at", "finished_at")
    quantiles = percentile_approx(seconds, list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        with_type(desk, steps, *group_keys)
        .dropna(subset=group_keys)
        .groupBy(*group_keys)
        .agg(
            count("*").alias("steps_done"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def approx_frequent_callers(desk: Desk) -> DataFrame:
    """Return the most frequent accounts in the call-centre log, with estimated row counts.

    Avoids shuffling by customer key. Each task builds one frequent-items sketch, and the sketches
    are merged in two stages so that no single task receives them all.
    """
    requests = desk.crm_requests.select(
        customer_key("customer_code").alias("caller")
    ).dropna()
    sketches = requests.groupBy(spark_partition_id() % SKETCH_MERGE_PARTITIONS).agg(
        expr(f"approx_top_k_accumulate(caller, {CALLER_COUNTERS})").alias("sketch"),
        count("*").alias("all_rows"),
    )
    # Group by a constant so empty input yields no rows; a global merge of zero sketches would fail.
    merged = sketches.groupBy(lit(True)).agg(
        expr(f"approx_top_k_combine(sketch, {CALLER_COUNTERS})").alias("sketch"),
        F.sum("all_rows").alias("all_rows"),
    )
    top_callers = inline(expr(f"approx_top_k_estimate(sketch, {CALLER_COUNTERS})"))
    return (
        merged.select("all_rows", top_callers)
        .filter(col("count") >= FREQUENT_SHARE * col("all_rows"))
        .select(col("item").alias("customer_key"), col("count").alias("row_estimate"))
    )
