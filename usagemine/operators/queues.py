"""Load and waiting times: exact core use over time, and exact percentiles of any group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from usagemine.config import materialize

HOUR = 3600


def hourly_core_usage(jobs: DataFrame, group: str = "queue", start: str = "start_ts", end: str = "end_ts",
                      cores: str = "nproc") -> DataFrame:
    """Jobs, core-seconds and peak cores for every group and clock hour in which a job ran.

    A job uses its cores in every second from ``start`` up to, but not including, ``end``.
    Jobs with a null in one of the three, without cores or with no time between the two are
    left out.  A null group is a group of its own.

    Each job gives two events, whatever it lasts: its cores come at the start and go at the
    end.  Events are summed by second, then swept hour by hour, so a busy group spans many
    tasks and one hour has at most 3,601 rows.  What was in use when an hour began follows
    from the sums of the hours before; hours without events repeat the hour before them.
    """
    valid = jobs.where((F.col(cores) >= 1) & (F.col(end) > F.col(start)))
    event = lambda ts, hour_of, sign: F.struct(F.col(ts).alias("ts"), F.floor(hour_of / HOUR).alias("hour"),
                                               (F.col(cores).cast("long") * sign).alias("cores"), F.lit(sign).alias("jobs"))
    # an end on the full hour belongs to the hour it closes
    events = (valid.select(F.col(group).alias("group"), F.explode(F.array(
        event(start, F.col(start), 1), event(end, F.col(end) - 1, -1))).alias("e"))
        .groupBy("group", "e.hour", "e.ts").agg(F.sum("e.cores").alias("cores"), F.sum("e.jobs").alias("jobs"),
                                                F.sum(F.when(F.col("e.jobs") > 0, 1).otherwise(0)).alias("started")))
    in_hour = Window.partitionBy("group", "hour").orderBy("ts")
    hours = (events.withColumn("level", F.sum("cores").over(in_hour)).groupBy("group", "hour")
             .agg(F.sum("cores").alias("cores"), F.sum("jobs").alias("jobs"), F.sum("started").alias("started"),
                  F.greatest(F.max("level"), F.lit(0)).alias("peak"),
                  F.sum(F.col("cores") * ((F.col("hour") + 1) * HOUR - F.col("ts"))).alias("seconds")))
    by_hour = Window.partitionBy("group").orderBy("hour")
    before = lambda c: F.sum(c).over(by_hour) - F.col(c)
    swept = hours.select("*", before("cores").alias("cores_before"), before("jobs").alias("jobs_before"), F.lead("hour").over(by_hour).alias("next"))
    own = swept.select("group", "hour", (F.col("jobs_before") + F.col("started")).alias("jobs"),
                       (F.col("cores_before") * HOUR + F.col("seconds")).alias("core_seconds"),
                       (F.col("cores_before") + F.col("peak")).alias("peak_cores"))
    still = F.col("cores_before") + F.col("cores")
    quiet = (swept.where((F.col("jobs_before") + F.col("jobs") > 0) & (F.col("next") > F.col("hour") + 1))
             .select("group", F.explode(F.sequence(F.col("hour") + 1, F.col("next") - 1)).alias("hour"),
                     (F.col("jobs_before") + F.col("jobs")).alias("jobs"), (still * HOUR).alias("core_seconds"), still.alias("peak_cores")))
    return own.unionByName(quiet).select(F.col("group").alias(group), (F.col("hour") * HOUR).alias("hour_ts"), "jobs", "core_seconds", "peak_cores")


def exact_percentiles(df: DataFrame, group: str, value: str, percents: Sequence[int], num_partitions: int | None = None) -> DataFrame:
    """``group, n, p<percent>...``: the smallest value that at least so many percent of a group's values do not exceed.

    Never interpolated.  Null values are left out; a null group is a group of its own.
    Values are counted first, then the distinct ones are range-partitioned, so a group spans
    many tasks.  Each adds its own counts to those of the group's earlier partitions.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(F.col(group).alias("group"), F.col(value).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    parts = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # range bounds come from a sample, so the partitions are saved for both uses
    ranged = materialize(counts.repartitionByRange(parts, F.col("group").asc_nulls_first(), "value").withColumn("part", F.spark_partition_id()))
    earlier = Window.partitionBy("group").orderBy("part")
    sums = ranged.groupBy("group", "part").agg(F.sum("n").alias("own")).select(
        F.col("group").alias("of"), F.col("part").alias("at"), (F.sum("own").over(earlier) - F.col("own")).alias("before"),
        F.sum("own").over(Window.partitionBy("group")).alias("total"))
    running = (ranged.join(sums, (F.col("part") == F.col("at")) & F.col("group").eqNullSafe(F.col("of")))
               .withColumn("reached", F.col("before") + F.sum("n").over(Window.partitionBy("part", "group").orderBy("value"))))
    return (running.groupBy("group").agg(F.max("total").alias("n"), *[
        F.min(F.when(F.col("reached") * 100 >= F.col("total") * p, F.col("value"))).alias(f"p{p}") for p in percents])
        .withColumnRenamed("group", group))
