"""Reports for people who run a cluster: idle cores, suspicious hosts and the spread of software.

All take the current job table, in which every job counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagemine.functions.jobtext import trim_ws
from usagemine.operators.queues import exact_percentiles


def idle_cores(jobs: DataFrame) -> DataFrame:
    """Core-seconds that each group's applications reserved and left idle, with exact busy shares.

    A job reserves ``nproc * walltime`` core-seconds and keeps ``cput`` of them busy.  One that
    used more than it reserved adds no idle time and offsets no other job.  Jobs that lack one of
    the three, reserve nothing or report negative CPU time are left out.  Null names count as values.
    """
    reserved = F.col("nproc").cast("long") * F.col("walltime")
    used = (jobs.where((F.col("nproc") >= 1) & (F.col("walltime") >= 1) & (F.col("cput") >= 0))
            .select(F.struct("groupname", "sw_app").alias("owner"), reserved.alias("reserved"), "cput"))
    sums = used.groupBy("owner").agg(F.sum("reserved").alias("reserved_core_seconds"),
                                     F.sum(F.greatest(F.col("reserved") - F.col("cput"), F.lit(0))).alias("idle_core_seconds"))
    shares = exact_percentiles(used.select("owner", (F.col("cput") / F.col("reserved")).alias("busy")), "owner", "busy", (50, 90))
    return sums.join(shares, "owner").select("owner.*", F.col("n").alias("jobs"), "reserved_core_seconds", "idle_core_seconds",
                                             F.col("p50").alias("median_busy"), F.col("p90").alias("p90_busy"))


def failing_hosts(jobs: DataFrame) -> DataFrame:
    """Jobs, failed jobs and the failures to expect from the applications, for every host.

    A job fails on all its hosts when its exit status, trimmed, isn't ``0``.  What to expect of a
    job is the share of failures among all uses of a host by its application; a null application
    is one of its own.  Jobs without hosts or exit status are left out.  Uses are summed by host
    and application before anything else, so a busy host or application is small by then.
    """
    status = trim_ws(F.col("exit_status"))
    uses = (jobs.where(F.length(status) > 0)
            .select(F.explode(F.array_distinct("hostlist_array")).alias("host"), F.struct("sw_app").alias("app"), (status != "0").cast("long").alias("failed"))
            .groupBy("host", "app").agg(F.count(F.lit(1)).alias("jobs"), F.sum("failed").alias("failed")))
    rates = uses.groupBy("app").agg((F.sum("failed") / F.sum("jobs")).alias("rate"))
    return uses.join(rates, "app").groupBy("host").agg(
        F.sum("jobs").alias("jobs"), F.sum("failed").alias("failed"), F.sum(F.col("jobs") * F.col("rate")).alias("expected"))


def module_adoption(jobs: DataFrame) -> DataFrame:
    """Groups that use, take up and drop each software module, month by month.

    A month has a row if a group used the module in it or in the month before, up to the latest
    month with a job.  Jobs without a group, or whose submit date is no calendar date written
    ``yyyy-MM-dd``, are left out.

    Every use also marks the month after it, so a month's marks tell who is new, who stays and
    who left, whatever the number of groups.
    """
    day = F.when(F.col("submit_date").rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.col("submit_date").try_cast("date"))
    dated = (jobs.where(F.col("groupname").isNotNull()).select("groupname", "module_array", (F.year(day) * 12 + F.month(day) - 1).alias("month"))
             .where(F.col("month").isNotNull()))
    latest = dated.agg(F.max("month")).first()[0]
    uses = dated.select("groupname", "month", F.explode(F.array_distinct("module_array")).alias("module")).distinct()
    mark = lambda after: F.struct((F.col("month") + after).alias("month"), F.lit(after == 0).alias("now"), F.lit(after == 1).alias("before"))
    marks = (uses.select("module", "groupname", F.inline(F.array(mark(0), mark(1)))).where(F.col("month") <= F.lit(latest))
             .groupBy("module", "month", "groupname").agg(F.max("now").alias("now"), F.max("before").alias("before")))
    return marks.groupBy("module", "month").agg(
        F.count_if("now").alias("groups"), F.count_if(F.col("now") & ~F.col("before")).alias("joined"), F.count_if(~F.col("now")).alias("dropped")
    ).withColumn("month", F.format_string("%04d-%02d", F.floor(F.col("month") / 12), F.col("month") % 12 + 1))
