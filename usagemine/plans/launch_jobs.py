"""Jobs over the typed execution log (the ``launches`` table, one row per launch).

Every function takes the session and the folder holding the tables and returns
a DataFrame; parameters default to the settings a cluster operator would start
with.  Most jobs begin with the known-executable filter, which leaves out
private builds (long home-directory paths) and launches without an executable.
"""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagemine.config import KNOWN_EXEC_MAX_LEN, staged, work_dir
from usagemine.functions.labels import category_labels as label_columns
from usagemine.functions.labels import row_items as item_pairs
from usagemine.operators import baskets as B
from usagemine.operators import filters, profile, rules, sequences, set_matching, suggestions, usage
from usagemine.plans.pattern_sql import patterns_by_earliest_end_sql, patterns_up_to_three_sql
from usagemine.plans.rule_sql import itemsets_sql, rules_sql
from usagemine.sinks import files as sinks
from usagemine.sources.schemas import LAUNCH_SCHEMA
from usagemine.sources.tables import read_table

log = logging.getLogger(__name__)

LAUNCHES = "launches"
# Columns the launch-sequence jobs order by: time text, then epoch seconds.
LAUNCH_ORDER = ("date", "start_time")


def launches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed launch table."""
    return read_table(spark, data_dir, LAUNCHES)


def known_launches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Launches of known executables."""
    return filters.filter_known_executables(launches(spark, data_dir))


# ---------------------------------------------------------------- profiles ---

def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and column names, positions and types of the launch table."""
    return profile.table_profile(launches(spark, data_dir))


def distinct_values(spark: SparkSession, data_dir: str, column: str = "field_of_science") -> DataFrame:
    """Distinct labels of one column among launches of known executables."""
    return profile.distinct_values(known_launches(spark, data_dir), column)


_COUNTED = ("job_id", "exec_path", "user", "field_of_science")
_COUNT_NAMES = ("n_jobs", "n_executables", "n_users", "n_fields")


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact numbers of distinct jobs, executables, users and fields of science."""
    return profile.distinct_counts(known_launches(spark, data_dir), _COUNTED, _COUNT_NAMES)


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based estimates of the same four distinct counts, for very large logs."""
    return profile.approx_distinct_counts(known_launches(spark, data_dir), _COUNTED, _COUNT_NAMES)


def filter_known_executables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Launches of known executables, all columns unchanged."""
    return known_launches(spark, data_dir)


def project_columns(spark: SparkSession, data_dir: str, columns=(4, 5, 3, 16)) -> DataFrame:
    """The event view for sequence work: exec_path, field_of_science, date and user by position."""
    return filters.project_columns(launches(spark, data_dir), list(columns))


# The classic question asked of the log view: known executables in time order.
KNOWN_EVENTS_SQL = """
SELECT exec_path, field_of_science, date, user
FROM Logs
WHERE exec_path IS NOT NULL AND char_length(exec_path) < :max_len
ORDER BY date, start_time, user, exec_path
"""


def sql_over_logs(spark: SparkSession, data_dir: str, query: str = KNOWN_EVENTS_SQL, args=None) -> DataFrame:
    """Caller-supplied SQL over the launch table registered as the ``Logs`` view."""
    return filters.sql_over_logs(spark, query, {"Logs": launches(spark, data_dir)}, args or {"max_len": 20})


def category_labels(spark: SparkSession, data_dir: str, columns=("exec_path", "num_cores", "linkA")) -> DataFrame:
    """Text labels of a string, an integer and an array-of-struct column."""
    return label_columns(launches(spark, data_dir), list(columns))


def row_items(spark: SparkSession, data_dir: str, key: str = "job_id", items=("exec_path", "linkA")) -> DataFrame:
    """``(key, item)`` pairs: executables and linked libraries per job."""
    return item_pairs(launches(spark, data_dir), key, list(items))


def sort_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole launch log in time order."""
    return profile.sort_by_time(launches(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str, position: int = 15) -> DataFrame:
    """The non-null cells of the launch at ``position`` in time order."""
    return profile.preview_rows(launches(spark, data_dir), position)


# ------------------------------------------------------------ usage/matrix ---

def distribution_counts(spark: SparkSession, data_dir: str, row: str = "field_of_science", col: str = "exec_path") -> DataFrame:
    """Launch counts for each (field of science, executable) pair that occurs."""
    return usage.distribution_counts(known_launches(spark, data_dir), row, col)


def distribution_matrix(spark: SparkSession, data_dir: str, row: str = "exec_path", col: str = "host") -> DataFrame:
    """Dense executable-by-system launch counts, 0 for pairs that never occur."""
    return usage.distribution_matrix(known_launches(spark, data_dir), row, col)


def field_executable_matrix(spark: SparkSession, data_dir: str, out: str | None = None,
                            mode: str = sinks.ERROR_IF_EXISTS) -> DataFrame:
    """Dense field-by-executable launch counts, also written as tab-separated text."""
    matrix = usage.distribution_matrix(known_launches(spark, data_dir), "field_of_science", "exec_path")
    path = out or work_dir(spark, "field_executable_matrix")
    sinks.export_matrix_tsv(matrix, path, mode)
    log.info("matrix written to %s", path)
    return matrix


def export_matrix_tsv(spark: SparkSession, data_dir: str, out: str | None = None,
                      mode: str = sinks.ERROR_IF_EXISTS) -> DataFrame:
    """Write the executable-by-system matrix as TSV and return the written lines."""
    matrix = usage.distribution_matrix(known_launches(spark, data_dir), "exec_path", "host")
    return sinks.export_matrix_tsv(matrix, out or work_dir(spark, "matrix_tsv"), mode)


def field_launch_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run time and core-seconds of known-executable launches per field of science.

    ``core_seconds`` is ``num_cores * run_time`` per launch; sums ignore nulls and
    a null field forms its own group, as in the accounting usage reports.
    """
    known = known_launches(spark, data_dir).withColumn("core_seconds", F.col("num_cores") * F.col("run_time"))
    return usage.usage_by_keys(known, ["field_of_science"], ["run_time", "core_seconds"])


# ----------------------------------------------------------------- baskets ---

def _job_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return job_baskets_with_catch_all(launches(spark, data_dir))


def build_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct executables of each job (the catch-all job id included)."""
    return _job_baskets(spark, data_dir)


def filter_baskets_by_size(spark: SparkSession, data_dir: str, more_than: int = 2) -> DataFrame:
    """Job baskets with more than ``more_than`` executables."""
    return B.filter_baskets_by_size(_job_baskets(spark, data_dir), more_than)


def basket_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jobs per number of distinct executables, outliers left out, plus the total."""
    return B.basket_size_histogram(_job_baskets(spark, data_dir))


def basket_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Oversized job baskets and the catch-all job's basket."""
    return B.basket_outliers(_job_baskets(spark, data_dir))


def sample_baskets(spark: SparkSession, data_dir: str, rate: float = B.SAMPLE_RATE, seed: int = 0) -> DataFrame:
    """A reproducible random sample of job baskets."""
    return B.sample_baskets(_job_baskets(spark, data_dir), rate, seed)


# ------------------------------------------------------------------- rules ---

CO_EXECUTION_SUPPORT = 0.001
CO_EXECUTION_CONFIDENCE = 0.5


def job_baskets_with_catch_all(df: DataFrame) -> DataFrame:
    """Per job id label, the distinct known executables; the catch-all job id included."""
    return B.build_baskets(filters.filter_known_executables(df), "job_id", ["exec_path"])


def co_execution_baskets(df: DataFrame, more_than: int = 1, job_baskets: DataFrame | None = None) -> DataFrame:
    """Per real job, its distinct known executables; jobs with more than ``more_than``.

    Launches outside a batch job share the ``unknown`` job id; they are not a
    job and form no basket.
    """
    baskets = job_baskets if job_baskets is not None else job_baskets_with_catch_all(df)
    real = baskets.where(F.lower("key") != F.lit(B.UNKNOWN_KEY))
    return B.filter_baskets_by_size(real, more_than)


def _co_execution(spark: SparkSession, data_dir: str, min_support=CO_EXECUTION_SUPPORT,
                  min_confidence=CO_EXECUTION_CONFIDENCE, job_baskets: DataFrame | None = None) -> rules.MiningResult:
    baskets = co_execution_baskets(launches(spark, data_dir), job_baskets=job_baskets)
    return rules.mine_rules(baskets, min_support, min_confidence)


def frequent_itemsets(spark: SparkSession, data_dir: str, min_support: float = CO_EXECUTION_SUPPORT) -> DataFrame:
    """Frequent sets of executables run within the same job."""
    baskets = co_execution_baskets(launches(spark, data_dir))
    return rules.frequent_itemsets(baskets, min_support)


def association_rules(spark: SparkSession, data_dir: str, min_confidence: float = CO_EXECUTION_CONFIDENCE) -> DataFrame:
    """Co-execution rules with their confidence."""
    return _co_execution(spark, data_dir, min_confidence=min_confidence).rules.select("antecedent", "consequent", "confidence")


def rule_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Co-execution rules with confidence, support and lift."""
    return _co_execution(spark, data_dir).rules


def rule_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Co-execution rules as numbered items, itemsets and rules."""
    return rules.rule_catalog(_co_execution(spark, data_dir).rules)


def job_co_execution(spark: SparkSession, data_dir: str, out: str | None = None,
                     mode: str = sinks.ERROR_IF_EXISTS) -> DataFrame:
    """Executables run within the same batch job, with size and outlier reports.

    Rules come from jobs with two or more distinct known executables.  Next to
    them the job writes, under ``out``, the basket-size histogram, the outlier
    baskets (including the catch-all job id) and a small random sample of
    baskets, for a person to inspect.  The job baskets are built once and kept
    persisted for the mining and the three reports.
    """
    job_baskets = job_baskets_with_catch_all(launches(spark, data_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        result = _co_execution(spark, data_dir, job_baskets=job_baskets)
        base = out or work_dir(spark, "job_co_execution")
        B.basket_size_histogram(job_baskets).write.mode(mode).parquet(f"{base}/size_histogram")
        B.basket_outliers(job_baskets).write.mode(mode).parquet(f"{base}/outliers")
        B.sample_baskets(job_baskets).write.mode(mode).parquet(f"{base}/sample")
        log.info("co-execution reports written under %s", base)
    finally:
        job_baskets.unpersist()
    return result.rules


def user_executable_rules(spark: SparkSession, data_dir: str, min_support: float = 0.01,
                          min_confidence: float = 0.2) -> DataFrame:
    """Executables and fields of science that go together, one basket per user."""
    baskets = B.build_baskets(known_launches(spark, data_dir), "user", ["exec_path", "field_of_science"])
    return rules.mine_rules(baskets, min_support, min_confidence).rules


def user_executable_suggestions(spark: SparkSession, data_dir: str, min_support: float = 0.01,
                                min_confidence: float = 0.2) -> DataFrame:
    """Executables that people with the same programs also run, for each user who does not run them yet.

    Executables count in lower case.  ``confidence`` is that of the best rule that fits the user.
    """
    baskets = staged(B.build_baskets(known_launches(spark, data_dir), "user", ["exec_path"], fold_case=True), "user_executables")
    mined = rules.mine_rules(baskets, min_support, min_confidence)
    found = suggestions.suggest_items(baskets, mined.itemsets, suggestions.undominated_rules(mined.rules))
    return found.select(F.col("key").alias("user"), F.col("item").alias("executable"), "confidence")


def library_dependents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each shared library's users, the executables by which they link it, and their last launch of one.

    Private builds count too.  Launches of one user that run the same executable with the same
    libraries become one before their libraries are listed, so repeated runs add nothing to the rest.
    """
    # The latest of times can be kept in a hash table, the latest of texts only after sorting every launch with its libraries.
    # So dates like 2025-01-31 08:00:00 are compared as times, in the same order; launches with any other text join only if it is equal.
    time = F.col("date").try_cast("timestamp_ntz")
    as_time = F.coalesce((time.cast("string") == F.col("date")) & (F.col("date") >= "0"), F.lit(False))
    repeated = (launches(spark, data_dir)
                .select("user", "exec_path", F.array_distinct("linkA.path").alias("libraries"),
                        F.when(as_time, time).alias("time"), F.when(~as_time, F.col("date")).alias("other_date"))
                .groupBy("user", "exec_path", "libraries", "other_date").agg(F.max("time").alias("time")))
    links = (repeated.select("user", "exec_path", F.coalesce("other_date", F.col("time").cast("string")).alias("last_used"),
                             F.explode("libraries").alias("library"))
             .where(F.col("library").isNotNull()))
    # sorted by user first: users differ early in their text, library paths late
    return (links.groupBy("user", "library").agg(F.array_sort(F.collect_set("exec_path")).alias("executables"), F.max("last_used").alias("last_used"))
            .select("library", "user", "executables", "last_used"))


def private_build_matches(spark: SparkSession, data_dir: str, min_similarity: float = 0.5) -> DataFrame:
    """The known executable behind each private build, recognised by the libraries that launches of both link.

    Builds without a known executable of at least ``min_similarity`` have nulls.
    """
    linked = F.coalesce(F.array_compact(F.array_distinct("linkA.path")), F.array().cast("array<string>"))
    started = launches(spark, data_dir).where(F.col("exec_path").isNotNull()).select("exec_path", linked.alias("items"))
    known = filters.filter_known_executables(started).select(F.lower("exec_path").alias("name"), "items")
    builds = started.where(F.length("exec_path") >= KNOWN_EXEC_MAX_LEN).select(F.col("exec_path").alias("key"), "items")
    matches = set_matching.best_set_matches(builds, known, min_similarity)
    return (builds.select("key").distinct().join(matches, "key", "left")
            .select(F.col("key").alias("exec_path"), F.col("name").alias("executable"), "similarity"))


def co_use_changes(spark: SparkSession, data_dir: str, split_date: str = "2025-07-01",
                   min_support: float = CO_EXECUTION_SUPPORT) -> DataFrame:
    """Executables run together in jobs before ``split_date`` and since, where a combination is frequent in either period.

    Each period is mined by itself.  Combinations frequent in one are then counted in the other,
    so both shares are exact.
    """
    later = F.col("date") >= split_date
    real = known_launches(spark, data_dir).where(F.lower("job_id") != B.UNKNOWN_KEY)
    pairs = real.select(F.struct(later.alias("later"), "job_id").alias("key"), F.col("exec_path").alias("item"))
    saved = staged(B.filter_baskets_by_size(B.baskets_from_items(pairs, fold_case=True), 1).select("key.later", "items"), "period_baskets")
    periods = {"support_before": saved.where(~F.col("later")), "support_after": saved.where("later")}
    mined = {name: rules.frequent_itemsets(baskets, min_support).where(F.size("items") > 1) for name, baskets in periods.items()}
    changes = mined["support_before"].select("items").union(mined["support_after"].select("items")).distinct()
    for name, baskets in periods.items():
        unmined = changes.select("items").join(mined[name], "items", "left_anti")
        counts = mined[name].unionByName(set_matching.count_itemsets(baskets, unmined))
        changes = changes.join(counts, "items").withColumn(name, F.col("freq") / F.lit(float(max(baskets.count(), 1)))).drop("freq")
    return changes


def library_usage_rules(spark: SparkSession, data_dir: str, more_than: int = 2, min_support: float = 0.05,
                        min_confidence: float = 0.2) -> DataFrame:
    """Shared libraries that travel together: rules over the libraries each known executable links.

    A link without a path names no library.
    """
    links = (known_launches(spark, data_dir).select("exec_path", F.explode("linkA.path").alias("library"))
             .where(F.col("library").isNotNull()))
    baskets = B.filter_baskets_by_size(B.build_baskets(links, "exec_path", ["library"]), more_than)
    return rules.mine_rules(baskets, min_support, min_confidence).rules


def field_executable_rules(spark: SparkSession, data_dir: str, min_support: float = 0.1,
                           min_confidence: float = 0.2) -> DataFrame:
    """Executables used together within a field of science, one basket per field."""
    baskets = B.build_baskets(known_launches(spark, data_dir), "field_of_science", ["exec_path", "field_of_science"])
    return rules.mine_rules(baskets, min_support, min_confidence, store_rules=False).rules


# --------------------------------------------------------------- sequences ---

def build_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's launches in time order, one step per launch, repeats kept."""
    events = sequences.ordered_events(known_launches(spark, data_dir), "user", LAUNCH_ORDER, "exec_path", collapse=False)
    return sequences.sequences_from_events(events)


def collapse_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Launches that differ (ignoring case) from the user's previous one."""
    kept = sequences.ordered_events(known_launches(spark, data_dir), "user", LAUNCH_ORDER, "exec_path", collapse=True)
    return kept.select(F.col("key").alias("user"), "date", "start_time", F.col("item").alias("exec_path"))


def sequential_patterns(spark: SparkSession, data_dir: str, min_support: float = 0.05, max_len: int = 3) -> DataFrame:
    """Frequent orders of executables over users, repeats collapsed."""
    return sequences.mine_sequences(known_launches(spark, data_dir), "user", LAUNCH_ORDER, "exec_path", min_support, max_len)


def user_workflow_patterns(spark: SparkSession, data_dir: str, key: str = "user", time: str = "date",
                           tiebreak: str = "start_time", item: str = "exec_path",
                           min_support: float = 0.01, max_len: int = 5) -> DataFrame:
    """Orders of executables common to many users (key, time and item are parameters)."""
    return sequences.mine_sequences(known_launches(spark, data_dir), key, (time, tiebreak), item, min_support, max_len)


# -------------------------------------------- expected-result SQL (DuckDB) ---
# Plain-SQL statements of what some jobs return, over the tables registered as
# views under their own names; tests compare the jobs with them.

_KNOWN = "exec_path IS NOT NULL AND length(exec_path) < 20"

KNOWN_LAUNCHES_SQL = f"SELECT * FROM launches WHERE {_KNOWN}"

LAUNCH_EVENT_VIEW_SQL = 'SELECT exec_path, field_of_science, date, "user" FROM launches'

LAUNCHES_IN_TIME_ORDER_SQL = (
    'SELECT * FROM launches ORDER BY date NULLS FIRST, start_time NULLS FIRST, "user" NULLS FIRST, '
    "job_id NULLS FIRST, exec_path NULLS FIRST"
)

KNOWN_FIELD_LABELS_SQL = f"SELECT DISTINCT coalesce(field_of_science, 'null') AS value FROM launches WHERE {_KNOWN}"

KNOWN_LAUNCH_DISTINCT_COUNTS_SQL = f"""
SELECT count(DISTINCT coalesce(job_id, 'null')) AS n_jobs,
       count(DISTINCT coalesce(exec_path, 'null')) AS n_executables,
       count(DISTINCT coalesce("user", 'null')) AS n_users,
       count(DISTINCT coalesce(field_of_science, 'null')) AS n_fields
FROM launches WHERE {_KNOWN}
"""

FIELD_LAUNCH_USAGE_SQL = f"""
SELECT field_of_science, sum(run_time) AS sum_run_time, sum(num_cores * run_time) AS sum_core_seconds,
       count(*) AS size
FROM launches WHERE {_KNOWN} GROUP BY field_of_science
"""

FIELD_EXECUTABLE_PAIR_COUNTS_SQL = f"""
SELECT coalesce(field_of_science, 'null') AS row_label, coalesce(exec_path, 'null') AS col_label, count(*) AS n
FROM launches WHERE {_KNOWN} GROUP BY 1, 2
"""


def _dense_matrix_sql(row: str, col: str) -> str:
    return f"""
WITH k AS (SELECT coalesce({row}, 'null') AS r, coalesce({col}, 'null') AS c FROM launches WHERE {_KNOWN}),
     cnt AS (SELECT r, c, count(*) AS n FROM k GROUP BY r, c)
SELECT rl.r AS row_label, cl.c AS col_label, coalesce(cnt.n, 0) AS n
FROM (SELECT DISTINCT r FROM k) rl CROSS JOIN (SELECT DISTINCT c FROM k) cl
LEFT JOIN cnt ON cnt.r = rl.r AND cnt.c = cl.c
"""


EXECUTABLE_BY_SYSTEM_MATRIX_SQL = _dense_matrix_sql("exec_path", "host")
FIELD_BY_EXECUTABLE_MATRIX_SQL = _dense_matrix_sql("field_of_science", "exec_path")

_JOB_BASKETS = f"""
WITH d AS (SELECT job_id AS key, min(exec_path) AS item FROM launches WHERE {_KNOWN} GROUP BY job_id, lower(exec_path)),
     b AS (SELECT key, list_sort(list(item)) AS items FROM d GROUP BY key)
"""

JOB_EXECUTABLE_BASKETS_SQL = _JOB_BASKETS + "SELECT key, items FROM b"

JOB_BASKETS_OVER_TWO_ITEMS_SQL = _JOB_BASKETS + "SELECT key, items FROM b WHERE len(items) > 2"

JOB_BASKET_SIZE_HISTOGRAM_SQL = _JOB_BASKETS + """
SELECT CAST(len(items) AS INTEGER) AS n_items, count(*) AS baskets FROM b
WHERE NOT (len(items) >= 9 OR lower(key) = 'unknown') GROUP BY len(items)
UNION ALL SELECT CAST(NULL AS INTEGER), count(*) FROM b
"""

JOB_BASKET_OUTLIERS_SQL = _JOB_BASKETS + """
SELECT key, items, CAST(len(items) AS INTEGER) AS n_items FROM b WHERE len(items) >= 9 OR lower(key) = 'unknown'
"""

LAUNCH_LABELS_SQL = """
SELECT coalesce(exec_path, 'null') AS exec_path_label,
       coalesce(CAST(num_cores AS VARCHAR), 'null') AS num_cores_label,
       CASE WHEN linkA IS NULL THEN 'null'
            ELSE '[' || array_to_string(list_transform(linkA, lambda x: CASE WHEN x IS NULL THEN 'null'
                 ELSE '[' || coalesce(x.module, 'null') || ',' || coalesce(x.path, 'null') || ']' END), ', ') || ']'
       END AS linkA_label
FROM launches
"""

JOB_EXECUTABLE_AND_LIBRARY_ITEMS_SQL = """
SELECT coalesce(job_id, 'null') AS key, coalesce(exec_path, 'null') AS item FROM launches
UNION ALL
SELECT coalesce(job_id, 'null') AS key,
       CASE WHEN l IS NULL THEN 'null' ELSE '[' || coalesce(l.module, 'null') || ',' || coalesce(l.path, 'null') || ']' END
FROM (SELECT job_id, unnest(linkA) AS l FROM launches WHERE linkA IS NOT NULL)
UNION ALL
SELECT coalesce(job_id, 'null'), 'null' FROM launches WHERE linkA IS NULL
"""

_COLLAPSED_LAUNCHES = f"""
WITH e AS (SELECT "user", date, start_time, exec_path FROM launches
           WHERE {_KNOWN} AND "user" IS NOT NULL AND date IS NOT NULL),
     w AS (SELECT *, lag(lower(exec_path)) OVER (PARTITION BY "user" ORDER BY date, start_time, exec_path) AS prev,
                  row_number() OVER (PARTITION BY "user" ORDER BY date, start_time, exec_path) AS pos FROM e),
     c AS (SELECT "user" AS k, pos, exec_path AS item FROM w WHERE prev IS NULL OR prev <> lower(exec_path))
"""

COLLAPSED_LAUNCHES_SQL = f"""
WITH e AS (SELECT "user", date, start_time, exec_path FROM launches
           WHERE {_KNOWN} AND "user" IS NOT NULL AND date IS NOT NULL),
     w AS (SELECT *, lag(lower(exec_path)) OVER (PARTITION BY "user" ORDER BY date, start_time, exec_path) AS prev FROM e)
SELECT "user", date, start_time, exec_path FROM w WHERE prev IS NULL OR prev <> lower(exec_path)
"""

USER_LAUNCH_SEQUENCES_SQL = f"""
SELECT "user" AS key, list([exec_path] ORDER BY date, start_time, exec_path) AS sequence
FROM launches WHERE {_KNOWN} AND "user" IS NOT NULL AND date IS NOT NULL GROUP BY "user"
"""


USER_EXECUTABLE_PATTERNS_SQL = patterns_up_to_three_sql(_COLLAPSED_LAUNCHES, 0.05)


def _profile_sql(table: str, columns) -> str:
    values = ", ".join(f"({i}, '{name}', '{dtype}')" for i, (name, dtype) in enumerate(columns))
    return (f"SELECT CAST(c.position AS INTEGER) AS position, c.column_name, c.data_type, n.row_count "
            f"FROM (VALUES {values}) c(position, column_name, data_type), "
            f"(SELECT count(*) AS row_count FROM {table}) n")


LAUNCH_TABLE_PROFILE_SQL = _profile_sql("launches", [(f.name, f.dataType.simpleString()) for f in LAUNCH_SCHEMA.fields])

EXECUTABLE_BY_SYSTEM_TSV_LINES_SQL = f"""
WITH m AS ({EXECUTABLE_BY_SYSTEM_MATRIX_SQL}),
     h AS (SELECT 'name' || chr(9) || string_agg(col_label, chr(9) ORDER BY col_label) AS line
           FROM (SELECT DISTINCT col_label FROM m)),
     b AS (SELECT row_label, row_label || chr(9) || string_agg(CAST(n AS VARCHAR), chr(9) ORDER BY col_label) AS line
           FROM m GROUP BY row_label)
SELECT CAST(1 AS BIGINT) AS line_no, line FROM h
UNION ALL
SELECT CAST(1 + row_number() OVER (ORDER BY row_label) AS BIGINT) AS line_no, line FROM b
"""

# Rule statements: baskets as (key, item) rows.
CO_EXECUTION_PAIRS_SQL = f"SELECT job_id AS b, exec_path AS item FROM launches WHERE {_KNOWN} AND lower(job_id) <> 'unknown'"
CO_EXECUTION_ITEMSETS_SQL = itemsets_sql(CO_EXECUTION_PAIRS_SQL, 1, CO_EXECUTION_SUPPORT)
CO_EXECUTION_RULES_SQL = rules_sql(CO_EXECUTION_PAIRS_SQL, 1, CO_EXECUTION_SUPPORT, CO_EXECUTION_CONFIDENCE)
CO_EXECUTION_CONFIDENCE_SQL = rules_sql(CO_EXECUTION_PAIRS_SQL, 1, CO_EXECUTION_SUPPORT, CO_EXECUTION_CONFIDENCE,
                                        "antecedent, consequent, confidence")
USER_EXECUTABLE_RULES_SQL = rules_sql(f"""
SELECT "user" AS b, exec_path AS item FROM launches WHERE {_KNOWN}
UNION ALL SELECT "user", coalesce(field_of_science, 'null') FROM launches WHERE {_KNOWN}""", 0, 0.01, 0.2)
_USER_EXECUTABLES = f"""SELECT "user" AS b, lower(exec_path) AS item FROM launches WHERE {_KNOWN}"""
USER_EXECUTABLE_SUGGESTIONS_SQL = f"""
WITH r AS (SELECT * FROM ({rules_sql(_USER_EXECUTABLES, 0, 0.01, 0.2)})),
     u AS (SELECT b, list(DISTINCT item) AS items FROM ({_USER_EXECUTABLES}) GROUP BY b)
SELECT u.b AS "user", r.consequent[1] AS executable, max(r.confidence) AS confidence
FROM u JOIN r ON list_has_all(u.items, r.antecedent) AND NOT list_contains(u.items, r.consequent[1]) GROUP BY 1, 2
"""
LIBRARY_DEPENDENTS_SQL = """
SELECT library, "user", coalesce(list_sort(list(DISTINCT exec_path) FILTER (exec_path IS NOT NULL)), []) AS executables, max(date) AS last_used
FROM (SELECT "user", exec_path, date, unnest(linkA).path AS library FROM launches) WHERE library IS NOT NULL GROUP BY library, "user"
"""
PRIVATE_BUILD_MATCHES_SQL = """
WITH s AS (SELECT DISTINCT exec_path, coalesce(list_sort(list_distinct([l.path FOR l IN linkA])), []) AS libraries FROM launches WHERE exec_path IS NOT NULL),
     k AS (SELECT lower(exec_path) AS executable, libraries FROM s WHERE length(exec_path) < 20),
     p AS (SELECT s.exec_path, k.executable, len(list_intersect(s.libraries, k.libraries)) AS shared, len(s.libraries) + len(k.libraries) AS total
           FROM s JOIN k ON length(s.exec_path) >= 20 AND list_has_any(s.libraries, k.libraries)),
     best AS (SELECT exec_path, executable, shared / (total - shared) AS similarity FROM p WHERE shared / (total - shared) >= 0.5
              QUALIFY row_number() OVER (PARTITION BY exec_path ORDER BY shared / (total - shared) DESC, executable) = 1)
SELECT exec_path, executable, similarity FROM (SELECT DISTINCT exec_path FROM s WHERE length(exec_path) >= 20) LEFT JOIN best USING (exec_path)
"""


def _period_sql(condition: str) -> tuple[str, str]:
    """Itemsets of one period's jobs with their counts, and the jobs' baskets."""
    pairs = f"SELECT job_id AS b, lower(exec_path) AS item FROM launches WHERE {_KNOWN} AND lower(job_id) <> 'unknown' AND {condition}"
    baskets = f"SELECT list(DISTINCT item) AS basket FROM ({pairs}) GROUP BY b HAVING count(DISTINCT item) > 1"
    return itemsets_sql(pairs, 1, CO_EXECUTION_SUPPORT), baskets


_BEFORE, _AFTER = _period_sql("date < '2025-07-01'"), _period_sql("date >= '2025-07-01'")
CO_USE_CHANGES_SQL = f"""
WITH f AS (SELECT items FROM ({_BEFORE[0]}) WHERE len(items) > 1 UNION SELECT items FROM ({_AFTER[0]}) WHERE len(items) > 1),
     b AS ({_BEFORE[1]}), a AS ({_AFTER[1]})
SELECT items, (SELECT coalesce(avg(CAST(list_has_all(basket, items) AS INT)), 0) FROM b) AS support_before,
       (SELECT coalesce(avg(CAST(list_has_all(basket, items) AS INT)), 0) FROM a) AS support_after
FROM f
"""
FIELD_EXECUTABLE_RULES_SQL = rules_sql(f"""
SELECT coalesce(field_of_science, 'null') AS b, exec_path AS item FROM launches WHERE {_KNOWN}
UNION ALL SELECT coalesce(field_of_science, 'null'), coalesce(field_of_science, 'null') FROM launches WHERE {_KNOWN}""",
                                       0, 0.1, 0.2)

CO_EXECUTION_RULE_CATALOG_SQL = f"""
WITH rr AS (SELECT * FROM ({CO_EXECUTION_RULES_SQL})),
     sides AS (SELECT antecedent AS items FROM rr UNION SELECT consequent FROM rr),
     iset AS (SELECT items, row_number() OVER (ORDER BY len(items), items) AS id FROM sides),
     itm AS (SELECT item, row_number() OVER (ORDER BY item) AS id FROM (SELECT DISTINCT unnest(items) AS item FROM sides)),
     rl AS (SELECT a.id AS antecedent_id, c.id AS consequent_id, support, confidence, lift,
                   row_number() OVER (ORDER BY a.id, c.id) AS id
            FROM rr JOIN iset a ON a.items = rr.antecedent JOIN iset c ON c.items = rr.consequent)
SELECT 'item' AS section, CAST(id AS BIGINT) AS id, item, CAST(NULL AS VARCHAR[]) AS items,
       CAST(NULL AS BIGINT) AS antecedent_id, CAST(NULL AS BIGINT) AS consequent_id,
       CAST(NULL AS DOUBLE) AS support, CAST(NULL AS DOUBLE) AS confidence, CAST(NULL AS DOUBLE) AS lift FROM itm
UNION ALL SELECT 'itemset', CAST(id AS BIGINT), NULL, items, NULL, NULL, NULL, NULL, NULL FROM iset
UNION ALL SELECT 'rule', CAST(id AS BIGINT), NULL, NULL, antecedent_id, consequent_id, support, confidence, lift FROM rl
"""

USER_WORKFLOW_PATTERNS_SQL = patterns_by_earliest_end_sql(_COLLAPSED_LAUNCHES, 0.01, 5)

KNOWN_EVENTS_IN_TIME_ORDER_SQL = f"""
SELECT exec_path, field_of_science, date, "user" FROM launches WHERE {_KNOWN}
ORDER BY date NULLS FIRST, start_time NULLS FIRST, "user" NULLS FIRST, exec_path NULLS FIRST
"""
