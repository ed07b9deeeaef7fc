"""Gold reports over the Silver trip tables and the zone dimension.

Yellow ``total_amount`` is the full charge, for-hire ``total_amount`` only the base
fare, so the two services are reported side by side and never summed together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import duration_seconds, file_month, month_text
from tidemark.plans.joins import broadcast_if_small

# Raw columns that describe where a record landed rather than the record itself.
LANDING_COLUMNS = ("landed_file", "landed_at")


def distinct_records(raw: DataFrame) -> DataFrame:
    """Raw trip records made distinct over every column except the landing columns.

    The record reports take such distinct records; the trip jobs keep them as a table.
    """
    return raw.drop(*LANDING_COLUMNS).distinct()


def trip_metrics(trips: DataFrame, amount_name: str = "avg_fare") -> DataFrame:
    """Per pickup month: trips, mean duration in whole seconds, and sum of amount / trips."""
    return (
        trips.groupBy(month_text("pickup_time").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("trip_count"),
            F.avg(duration_seconds("pickup_time", "dropoff_time")).alias("avg_duration_s"),
            F.sum("total_amount").alias("_amount"),
        )
        .select("month", "trip_count", "avg_duration_s", (F.col("_amount") / F.col("trip_count")).alias(amount_name))
    )


def trip_metrics_by_service(yellow: DataFrame, for_hire: DataFrame) -> DataFrame:
    y = trip_metrics(yellow, "avg_amount").select(F.lit("yellow").alias("service"), "*")
    h = trip_metrics(for_hire, "avg_amount").select(F.lit("for_hire").alias("service"), "*")
    return y.unionByName(h)


def star_join(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Every trip with borough and zone of its pickup zone; unknown zones give NULLs.

    The zone dimension holds one row per location id, so no trip is repeated.
    """
    dim = zones.select(F.col("location_id").alias("_zone_id"), "borough", "zone")
    dim = broadcast_if_small(dim)
    return trips.join(dim, trips["pickup_location_id"] == dim["_zone_id"], "left").drop("_zone_id")


def zone_totals(star: DataFrame) -> DataFrame:
    return star.groupBy("borough", "zone").agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("total_amount_sum"))


def zone_month_metrics(star: DataFrame) -> DataFrame:
    """Per pickup month and zone: trips, mean duration in whole seconds and mean fare."""
    return star.groupBy(month_text("pickup_time").alias("month"), "pickup_location_id", "borough", "zone").agg(
        F.count(F.lit(1)).alias("trips"), F.avg(duration_seconds("pickup_time", "dropoff_time")).alias("avg_duration_s"), F.avg("total_amount").alias("avg_fare")
    )


def hourly_demand_by_borough(star: DataFrame) -> DataFrame:
    return (
        star.groupBy("borough", F.hour("pickup_time").alias("hour"))
        .agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("_amount"))
        .select("borough", "hour", "trips", (F.col("_amount") / F.col("trips")).alias("avg_amount"))
    )


def top_zones_by_revenue(star: DataFrame, top: int = 10) -> DataFrame:
    """Per month, the ``top`` pickup zones by summed amount (ties: lower id first, NULL last)."""
    # The zone name depends on the location id alone (one dimension row per id), so it is
    # carried as a grouping column.
    per_zone = star.groupBy(month_text("pickup_time").alias("month"), "pickup_location_id", "zone").agg(
        F.sum("total_amount").alias("revenue")
    )
    w = Window.partitionBy("month").orderBy(F.col("revenue").desc(), F.col("pickup_location_id").asc_nulls_last())
    return (
        per_zone.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("month", F.col("rank").cast("int").alias("rank"), "pickup_location_id", "zone", "revenue")
    )


def revenue_rollup(star: DataFrame) -> DataFrame:
    """Trips and revenue by (borough, month), by borough, and in total (a rollup)."""
    return (
        star.withColumn("month", month_text("pickup_time"))
        .rollup("borough", "month")
        .agg(
            (F.grouping("borough") + F.grouping("month")).cast("int").alias("level"),
            F.count(F.lit(1)).alias("trips"),
            F.sum("total_amount").alias("revenue"),
        )
        .select("level", "borough", "month", "trips", "revenue")
    )


def amount_percentiles(trips: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per month: trips and approximate p50, p90, p99 of total_amount (rank error about 1/accuracy)."""
    q = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], accuracy)
    return trips.groupBy(month_text("pickup_time").alias("month")).agg(F.count(F.lit(1)).alias("trips"), q.alias("_q")).select(
        "month", "trips", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def congestion_fee_by_zone(records: DataFrame) -> DataFrame:
    """Per pickup zone and month of distinct yellow records: records and congestion fee sums."""
    return records.groupBy(
        F.col("PULocationID").alias("pickup_location_id"), month_text("tpep_pickup_datetime").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("congestion_surcharge").alias("congestion_sum"),
        F.sum("cbd_congestion_fee").alias("cbd_sum"),
    )


def hire_license_monthly(for_hire: DataFrame) -> DataFrame:
    per = for_hire.groupBy("vendor_id", month_text("pickup_time").alias("month")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("trip_distance").alias("avg_miles"),
        F.avg("total_amount").alias("avg_base_fare"),
    )
    month_total = F.sum("trips").over(Window.partitionBy("month"))
    return per.withColumn("share", F.col("trips") / month_total)


def daily_trips_by_vendor(trips: DataFrame) -> DataFrame:
    return trips.groupBy("vendor_id", F.to_date("pickup_time").alias("day")).agg(
        F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("amount_sum")
    )


def payment_mix_monthly(records: DataFrame) -> DataFrame:
    """Share of distinct yellow records per payment type within each month."""
    per = records.groupBy(month_text("tpep_pickup_datetime").alias("month"), "payment_type").agg(
        F.count(F.lit(1)).alias("records")
    )
    return per.withColumn("share", F.col("records") / F.sum("records").over(Window.partitionBy("month")))


def tip_rate_by_zone(records: DataFrame) -> DataFrame:
    """Tip as a fraction of fare for card-paid distinct yellow records with a positive fare."""
    card = records.where((F.col("payment_type") == 1) & (F.col("fare_amount") > 0))
    return (
        card.groupBy(F.col("PULocationID").alias("pickup_location_id"))
        .agg(F.count(F.lit(1)).alias("records"), F.sum("tip_amount").alias("tip_sum"), F.sum("fare_amount").alias("fare_sum"))
        .withColumn("tip_rate", F.col("tip_sum") / F.col("fare_sum"))
    )


def hire_driver_pay_ratio(records: DataFrame) -> DataFrame:
    """Driver pay over base fare per licence and month of distinct for-hire records."""
    return (
        records.groupBy("hvfhs_license_num", month_text("pickup_datetime").alias("month"))
        .agg(F.count(F.lit(1)).alias("records"), F.sum("base_passenger_fare").alias("fare_sum"), F.sum("driver_pay").alias("pay_sum"))
        .withColumn("pay_ratio", F.when(F.col("fare_sum") != 0, F.col("pay_sum") / F.col("fare_sum")))
    )


def hire_wait_percentiles(records: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of request-to-pickup wait per pickup zone."""
    waits = records.where(F.col("request_datetime").isNotNull())
    waits = waits.select("PULocationID", duration_seconds("request_datetime", "pickup_datetime").alias("wait"))
    return waits.groupBy(F.col("PULocationID").alias("pickup_location_id")).agg(
        F.count(F.lit(1)).alias("records"), F.percentile_approx("wait", [0.5, 0.9], accuracy).alias("_q")
    ).select("pickup_location_id", "records", F.col("_q")[0].alias("p50_s"), F.col("_q")[1].alias("p90_s"))


def anomaly_profile(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Suspect trips per month; a trip can count in several columns and nothing is removed."""
    dim = broadcast_if_small(zones.select(F.col("location_id").alias("_zone_id"), F.lit(True).alias("_known")))
    star = trips.join(dim, trips["pickup_location_id"] == dim["_zone_id"], "left")
    dur = duration_seconds("pickup_time", "dropoff_time")
    return star.groupBy(month_text("pickup_time").alias("month")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(F.col("dropoff_time") < F.col("pickup_time")).alias("negative_duration"),
        F.count_if(dur > 86_400).alias("over_day"),
        F.count_if(F.col("trip_distance") == 0).alias("zero_distance"),
        F.count_if(F.col("total_amount") < 0).alias("negative_amount"),
        F.count_if(F.col("passenger_count").isNull()).alias("null_passengers"),
        F.count_if(F.col("_known").isNull()).alias("unknown_zone"),
    )


def unmatched_zone_ids(trips: DataFrame, zones: DataFrame, service: str) -> DataFrame:
    dim = broadcast_if_small(zones.select(F.col("location_id")))
    missing = trips.join(dim, trips["pickup_location_id"] == dim["location_id"], "left_anti")
    return missing.groupBy("pickup_location_id").agg(F.count(F.lit(1)).alias("trips")).select(
        F.lit(service).alias("service"), "pickup_location_id", "trips"
    )


def late_arrivals(raw: DataFrame, service: str, pickup: str) -> DataFrame:
    """Rows whose pickup month differs from the month of the file that delivered them."""
    rows = raw.select(file_month("landed_file").alias("file_month"), month_text(pickup).alias("pickup_month"))
    return (
        rows.where(~F.col("file_month").eqNullSafe(F.col("pickup_month")))
        .groupBy("file_month", "pickup_month")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(service).alias("service"), "file_month", "pickup_month", "rows")
    )


def partition_counts(trips: DataFrame) -> DataFrame:
    return trips.groupBy(month_text("pickup_time").alias("month")).agg(F.count(F.lit(1)).alias("rows"))
