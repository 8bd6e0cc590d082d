"""Reports on site faults and the orders and results they may have affected."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    desc,
    explode_outer,
    lit,
    lower,
    row_number,
    sort_array,
    trim,
    xxhash64,
)

from sitesync.catalog import (
    LOG_EXCEPTIONS,
    MACHINES,
    ORDERS,
    RESULTS,
    UTILITY_EXCEPTIONS,
)
from sitesync.functions.text import clean_code
from sitesync.functions.times import seconds
from sitesync.operators.joins import lookup_join, union_by_name
from sitesync.operators.ordered import with_preceding_aggregates
from sitesync.sources.tables import read_site_table
from sitesync.sources.workspace import materialize

_TUBE_KEY = ["source_site", "barcode"]
_ORDER_KEY = ["source_site", "order_id"]
# A barcode on more orders than this is treated as a placeholder; its faults are counted in bulk.
_MAX_ORDERS_PER_TUBE = 32


def get_machine_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum ``machine_name`` for each ``source_site`` and ``machine_fid``."""
    return (
        read_site_table(spark, data_dir, MACHINES)
        .groupBy("source_site", col("id").alias("machine_fid"))
        .agg(F.min("machine_name").alias("machine_name"))
    )


def top_error_codes(
    spark: SparkSession, data_dir: str, *, places: int = 3
) -> DataFrame:
    """Return each site's top error codes across both exception tables, with their share."""
    faults = union_by_name(
        read_site_table(spark, data_dir, table).select(
            lit(table.name).alias("table_name"),
            "source_site",
            "id",
            clean_code("error_code").alias("error_code"),
        )
        for table in (LOG_EXCEPTIONS, UTILITY_EXCEPTIONS)
    )
    by_code = faults.dropna().distinct().groupBy("source_site", "error_code")
    counts = materialize(by_code.agg(count("*").alias("faults")))
    totals = counts.groupBy("source_site").agg(F.sum("faults").alias("site_faults"))
    # Spark keeps only the top rows of each task before the shuffle for this window.
    rank_window = Window.partitionBy("source_site").orderBy(
        desc("faults"), "error_code"
    )
    ranked = counts.withColumn("place", row_number().over(rank_window))
    top_codes = ranked.filter(col("place") <= places).join(totals, "source_site")
    share = col("faults") / col("site_faults")
    return top_codes.select(
        "source_site", "place", "error_code", "faults", share.alias("share")
    )


def results_after_machine_errors(
    spark: SparkSession, data_dir: str, *, within_seconds: float = 600
) -> DataFrame:
    """Return results that a machine delivered shortly after logging an error, for review.

    Each error increments its machine's active error count when logged and decrements it on
    expiry. Reading that running count at each result avoids a range join of results and errors.
    """
    machine_key = ["source_site", "machine_fid"]
    results = (
        read_site_table(spark, data_dir, RESULTS)
        .select(*machine_key, "result_id", col("result_received_date").alias("time"))
        .dropna()
    )
    errors = (
        read_site_table(spark, data_dir, LOG_EXCEPTIONS)
        .filter(lower(trim("log_type")) == "error")
        .dropna(subset=[*machine_key, "id", "logged_at"])
        .groupBy(*machine_key, "logged_at")
        .agg(count_distinct("id").alias("step"))
    )
    # On timestamp ties, starts sort first and ends last, so both interval bounds are inclusive.
    expires_at = col("logged_at") + seconds(within_seconds)
    error_starts = errors.select(
        "*", col("logged_at").alias("time"), lit(0).alias("turn")
    )
    error_ends = errors.select(
        *machine_key,
        (-col("step")).alias("step"),
        expires_at.alias("time"),
        lit(2).alias("turn"),
    )
    result_times = (
        results.select(*machine_key, "time").distinct().withColumn("turn", lit(1))
    )
    timeline = materialize(union_by_name([error_starts, result_times, error_ends]))
    running_aggs = {
        "errors": (F.sum, col("step")),
        "last_error_at": (F.max, col("logged_at")),
    }
    cumulative = with_preceding_aggregates(
        timeline, machine_key, ["time", "turn"], running_aggs
    )
    affected_times = cumulative.filter((col("turn") == 1) & (col("errors") > 0))
    return lookup_join(
        results.distinct(), affected_times, [*machine_key, "time"], "inner"
    ).select(
        "source_site",
        "result_id",
        "machine_fid",
        col("time").alias("result_received_date"),
        *running_aggs,
    )


def orders_hit_by_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match tube-handling faults to the orders with the same barcode.

    Faults are aggregated per tube before the join, so a placeholder barcode shared by many
    faults and many orders does not cause a many-to-many join.
    """

    def with_clean_barcode(df: DataFrame, id_column: str) -> DataFrame:
        cleaned = df.withColumn("barcode", clean_code("barcode_no"))
        return cleaned.dropna(subset=["barcode", id_column])

    faults = with_clean_barcode(
        read_site_table(spark, data_dir, UTILITY_EXCEPTIONS), "id"
    )
    tube_faults = faults.groupBy(*_TUBE_KEY).agg(
        F.min("logged_at").alias("first_fault_at"),
        F.max("logged_at").alias("last_fault_at"),
        collect_set("error_code").alias("error_codes"),
    )
    orders = (
        with_clean_barcode(read_site_table(spark, data_dir, ORDERS), "order_id")
        .groupBy(*_TUBE_KEY, "order_id")
        .agg(F.max("db_status").alias("db_status"))
    )
    affected_orders = materialize(lookup_join(orders, tube_faults, _TUBE_KEY, "inner"))
    details = (
        affected_orders.withColumn("error_code", explode_outer("error_codes"))
        .groupBy(*_ORDER_KEY)
        .agg(
            F.min("first_fault_at").alias("first_fault_at"),
            F.max("last_fault_at").alias("last_fault_at"),
            sort_array(collect_set("error_code")).alias("error_codes"),
            F.max("db_status").alias("order_status"),
        )
    )
    counts = _count_distinct_faults(
        affected_orders.select(*_TUBE_KEY, "order_id"), faults.select(*_TUBE_KEY, "id")
    )
    return counts.join(details, _ORDER_KEY)


def _count_distinct_faults(affected_orders: DataFrame, faults: DataFrame) -> DataFrame:
    """Count distinct faults per order, where both orders and faults may have several barcodes.

    To avoid join skew, orders and faults are grouped by their set of placeholder barcodes, and
    only those sets are joined. A real tube has few orders, so its faults are joined to them
    directly, excluding pairs already counted through their sets.
    """
    fault_key = ["source_site", "id"]
    orders_per_tube = affected_orders.groupBy(*_TUBE_KEY).count()
    placeholders = materialize(
        orders_per_tube.filter(col("count") > _MAX_ORDERS_PER_TUBE).select(*_TUBE_KEY)
    )
    orders = _with_placeholder_digest(
        affected_orders, _ORDER_KEY, placeholders, "order_set"
    )
    faults = _with_placeholder_digest(
        faults.distinct(), fault_key, placeholders, "fault_set"
    )

    def get_set_members(df: DataFrame, set_column: str) -> DataFrame:
        return df.filter("is_placeholder").select(*_TUBE_KEY, set_column).distinct()

    set_columns = ["order_set", "fault_set"]
    matched_sets = lookup_join(
        get_set_members(orders, "order_set"),
        get_set_members(faults, "fault_set"),
        _TUBE_KEY,
        "inner",
    )
    matched_sets = materialize(matched_sets.select(*set_columns).distinct())
    per_fault_set = (
        faults.select(*fault_key, "fault_set").distinct().groupBy("fault_set").count()
    )
    per_order_set = (
        matched_sets.join(per_fault_set, "fault_set").groupBy("order_set").sum("count")
    )
    distinct_orders = orders.select(*_ORDER_KEY, "order_set").distinct()
    bulk_counts = lookup_join(distinct_orders, per_order_set, ["order_set"], "inner")

    is_real_tube = ~col("is_placeholder")
    pairs = lookup_join(
        faults.filter(is_real_tube), orders.filter(is_real_tube), _TUBE_KEY, "inner"
    )
    uncounted = lookup_join(
        pairs.select(*_ORDER_KEY, "id", *set_columns),
        matched_sets,
        set_columns,
        "left_anti",
    )
    direct_counts = uncounted.groupBy(*_ORDER_KEY).agg(
        count_distinct("id").alias("faults")
    )
    counts = union_by_name(
        [bulk_counts.withColumnRenamed("sum(count)", "faults"), direct_counts]
    )
    return counts.groupBy(*_ORDER_KEY).agg(F.sum("faults").alias("exceptions"))


def _with_placeholder_digest(
    df: DataFrame, key: list[str], placeholders: DataFrame, digest_column: str
) -> DataFrame:
    """Add ``is_placeholder`` and a 128-bit digest of each key's placeholders (null if none)."""
    flagged = lookup_join(
        df, placeholders.withColumn("is_placeholder", lit(True)), _TUBE_KEY
    )
    flagged = flagged.fillna({"is_placeholder": False})
    hashes = (F.hex(bit_xor(xxhash64(lit(seed), *_TUBE_KEY))) for seed in (1, 2))
    digest = concat_ws("-", *hashes).alias(digest_column)
    digests = flagged.filter("is_placeholder").groupBy(*key).agg(digest)
    return materialize(lookup_join(flagged, digests, key))


JOBS = (top_error_codes, results_after_machine_errors, orders_hit_by_exceptions)
