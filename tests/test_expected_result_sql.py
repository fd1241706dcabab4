"""Jobs compared with plain SQL statements of their results, run by DuckDB on the same tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from usagemine.plans import dump_jobs as D
from usagemine.plans import job_jobs as J
from usagemine.plans import log_file_jobs as G
from usagemine.plans import launch_jobs as L
from usagemine.plans import order_jobs as O
from usagemine.plans import queue_jobs as Q

TABLES = ("launches", "lineitem", "part", "orders", "events", "job_envelopes", "launch_lines", "dump_lines")

# Positions of the sort columns (date, start_time, user, job_id, exec_path) in a launch row.
TIME_ORDER_POSITIONS = (3, 15, 16, 7, 4)

# (job, expected-result SQL, positions of the columns whose order is part of the result)
CASES = {
    "table_profile": (L.table_profile, L.LAUNCH_TABLE_PROFILE_SQL, False),
    "job_log_profile_job": (J.job_log_profile_job, J.JOB_TABLE_PROFILE_SQL, False),
    "filter_known_executables": (L.filter_known_executables, L.KNOWN_LAUNCHES_SQL, False),
    "project_columns": (L.project_columns, L.LAUNCH_EVENT_VIEW_SQL, False),
    "sql_over_logs": (L.sql_over_logs, L.KNOWN_EVENTS_IN_TIME_ORDER_SQL, False),
    "sort_by_time": (L.sort_by_time, L.LAUNCHES_IN_TIME_ORDER_SQL, TIME_ORDER_POSITIONS),
    "distinct_values": (L.distinct_values, L.KNOWN_FIELD_LABELS_SQL, False),
    "distinct_counts": (L.distinct_counts, L.KNOWN_LAUNCH_DISTINCT_COUNTS_SQL, False),
    "distribution_counts": (L.distribution_counts, L.FIELD_EXECUTABLE_PAIR_COUNTS_SQL, False),
    "field_launch_usage": (L.field_launch_usage, L.FIELD_LAUNCH_USAGE_SQL, False),
    "distribution_matrix": (L.distribution_matrix, L.EXECUTABLE_BY_SYSTEM_MATRIX_SQL, False),
    "export_matrix_tsv": (L.export_matrix_tsv, L.EXECUTABLE_BY_SYSTEM_TSV_LINES_SQL, False),
    "field_executable_matrix": (L.field_executable_matrix, L.FIELD_BY_EXECUTABLE_MATRIX_SQL, False),
    "build_baskets": (L.build_baskets, L.JOB_EXECUTABLE_BASKETS_SQL, False),
    "filter_baskets_by_size": (L.filter_baskets_by_size, L.JOB_BASKETS_OVER_TWO_ITEMS_SQL, False),
    "basket_size_histogram": (L.basket_size_histogram, L.JOB_BASKET_SIZE_HISTOGRAM_SQL, False),
    "basket_outliers": (L.basket_outliers, L.JOB_BASKET_OUTLIERS_SQL, False),
    "category_labels": (L.category_labels, L.LAUNCH_LABELS_SQL, False),
    "row_items": (L.row_items, L.JOB_EXECUTABLE_AND_LIBRARY_ITEMS_SQL, False),
    "collapse_repeats": (L.collapse_repeats, L.COLLAPSED_LAUNCHES_SQL, False),
    "build_sequences": (L.build_sequences, L.USER_LAUNCH_SEQUENCES_SQL, False),
    "sequential_patterns": (L.sequential_patterns, L.USER_EXECUTABLE_PATTERNS_SQL, False),
    "user_workflow_patterns": (L.user_workflow_patterns, L.USER_WORKFLOW_PATTERNS_SQL, False),
    "brand_co_order_rules": (O.brand_co_order_rules, O.BRAND_RULES_SQL, False),
    "frequent_itemsets": (L.frequent_itemsets, L.CO_EXECUTION_ITEMSETS_SQL, False),
    "association_rules": (L.association_rules, L.CO_EXECUTION_CONFIDENCE_SQL, False),
    "rule_metrics": (L.rule_metrics, L.CO_EXECUTION_RULES_SQL, False),
    "rule_catalog": (L.rule_catalog, L.CO_EXECUTION_RULE_CATALOG_SQL, False),
    "job_co_execution": (L.job_co_execution, L.CO_EXECUTION_RULES_SQL, False),
    "job_module_rules": (J.job_module_rules, J.JOB_MODULE_RULES_SQL, False),
    "group_software_rules": (J.group_software_rules, J.GROUP_SOFTWARE_RULES_SQL, False),
    "association_analysis": (J.association_analysis, J.GROUP_SOFTWARE_RULES_SQL, False),
    "export_rules_pmml": (J.export_rules_pmml, J.GROUP_SOFTWARE_PMML_RULES_SQL, False),
    "exec_log_rules_job": (G.exec_log_rules_job, G.EXEC_LOG_RULES_SQL, False),
    "user_executable_rules": (L.user_executable_rules, L.USER_EXECUTABLE_RULES_SQL, False),
    "field_executable_rules": (L.field_executable_rules, L.FIELD_EXECUTABLE_RULES_SQL, False),
    "user_executable_suggestions": (L.user_executable_suggestions, L.USER_EXECUTABLE_SUGGESTIONS_SQL, False),
    "library_dependents": (L.library_dependents, L.LIBRARY_DEPENDENTS_SQL, False),
    "job_table_merge": (Q.job_table_merge, Q.CURRENT_JOBS_SQL, False),
    "hourly_core_usage": (Q.hourly_core_usage, Q.HOURLY_CORE_USAGE_SQL, False),
    "queue_wait_report": (Q.queue_wait_report, Q.QUEUE_WAITS_SQL, False),
    "idle_core_report": (Q.idle_core_report, Q.IDLE_CORES_SQL, False),
    "failing_hosts": (Q.failing_hosts, Q.FAILING_HOSTS_SQL, False),
    "module_adoption": (Q.module_adoption, Q.MODULE_ADOPTION_SQL, False),
    "private_build_matches": (L.private_build_matches, L.PRIVATE_BUILD_MATCHES_SQL, False),
    "co_use_changes": (L.co_use_changes, L.CO_USE_CHANGES_SQL, False),
    "usage_by_keys": (J.usage_by_keys, J.GROUP_QUEUE_USAGE_SQL, False),
    "job_hosts": (J.job_hosts, J.JOB_HOSTS_SQL, False),
    "job_usage_report": (J.job_usage_report, J.HOST_GROUP_QUEUE_USAGE_SQL, False),
    "job_record_rejects": (J.job_record_rejects, J.RECORD_REJECTS_SQL, False),
    "job_cores": (J.job_cores, J.JOB_CORES_SQL, False),
    "group_application_sequences": (J.group_application_sequences, J.GROUP_APPLICATION_PATTERNS_SQL, False),
    "job_log_matrix_job": (J.job_log_matrix_job, J.MODULE_LIST_BY_GROUP_MATRIX_SQL, False),
    "queue_group_matrix": (J.queue_group_matrix, J.QUEUE_BY_GROUP_MATRIX_SQL, False),
    "export_aggregate": (J.export_aggregate, J.GROUP_QUEUE_USAGE_SQL, False),
    "scan_job_envelopes": (J.scan_job_envelopes, J.UNNESTED_RECORDS_SQL, False),
    "scan_json_logs": (G.scan_json_logs, G.PARSED_LOG_LINES_SQL, False),
    "exec_log_matrix_job": (G.exec_log_matrix_job, G.EXEC_LOG_DIAGONAL_MATRIX_SQL, False),
    "exec_log_sequence_job": (G.exec_log_sequence_job, G.LOG_EXECUTABLE_PATTERNS_SQL, False),
    "decode_job_records": (J.decode_job_records, J.DECODED_JOB_TABLE_SQL, False),
    "job_table_reload": (J.job_table_reload, J.DECODED_JOB_TABLE_SQL, False),
    "filter_before": (J.filter_before, J.SUBMITTED_BEFORE_SQL, False),
    "filter_after": (J.filter_after, J.SUBMITTED_AFTER_SQL, False),
    "filter_between": (J.filter_between, J.SUBMITTED_BETWEEN_SQL, False),
    "job_modules": (J.job_modules, J.JOB_MODULES_SQL, False),
    "module_usage_report": (J.module_usage_report, J.MODULE_USAGE_SQL, False),
    "json_line_rejects": (G.json_line_rejects, G.NON_OBJECT_LOG_LINES_SQL, False),
    "scan_delimited_text": (D.scan_delimited_text, D.COMMA_SPLIT_DUMP_LINES_SQL, False),
    "scan_sql_dump": (D.scan_sql_dump, D.DUMP_ROWS_SQL, False),
    "drop_incomplete": (D.drop_incomplete, D.COMPLETE_DUMP_ROWS_SQL, False),
    "sql_dump_load": (D.sql_dump_load, D.COMPLETE_DUMP_ROWS_SQL, False),
    "count_incomplete": (D.count_incomplete, D.DUMP_INCOMPLETE_COUNTS_SQL, False),
    "dump_user_queue_usage": (D.dump_user_queue_usage, D.DUMP_USER_QUEUE_USAGE_SQL, False),
    "group_usage_report": (J.group_usage_report, J.GROUP_USAGE_SQL, False),
    "usage_by_array_element": (J.usage_by_array_element, J.HOST_USAGE_SQL, False),
    "order_priority_sequences": (O.order_priority_sequences, O.ORDER_PRIORITY_PATTERNS_SQL, False),
    "event_type_sequences": (O.event_type_sequences, O.EVENT_TYPE_PATTERNS_SQL, False),
}


def _canon(value):
    if isinstance(value, float):
        return float(f"{value:.10g}")
    if isinstance(value, (list, tuple)):
        return tuple(_canon(v) for v in value)
    if isinstance(value, dict):
        return tuple(_canon(v) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(_canon(v) for v in value)
    return value


def _spark_rows(df):
    return [tuple(_canon(v) for v in r) for r in df.collect()]


def _duck_rows(data_dir, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    return [tuple(_canon(v) for v in r) for r in con.execute(sql).fetchall()]


def _key(row):
    return tuple((v is None, str(v)) for v in row)


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("scale", ["sf0.001", "odd", "sf0.01"])
def test_job_matches_expected_result_sql(spark, data_root, name, scale):
    job, sql, ordered = CASES[name]
    data_dir = os.path.join(data_root, scale)
    got = _spark_rows(job(spark, data_dir))
    want = _duck_rows(data_dir, sql)
    if ordered:
        def sort_key(row):
            return _key(tuple(row[i] for i in ordered))

        assert got and [sort_key(r) for r in got] == [sort_key(r) for r in want]
    assert sorted(got, key=_key) == sorted(want, key=_key)


@pytest.mark.parametrize("scale", ["sf0.001", "odd", "sf0.01"])
def test_approx_distinct_counts_within_error(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    got = _spark_rows(L.approx_distinct_counts(spark, data_dir))[0]
    exact = _duck_rows(data_dir, L.KNOWN_LAUNCH_DISTINCT_COUNTS_SQL)[0]
    for estimate, count in zip(got, exact):
        if count < 100:
            assert estimate == count
        else:
            assert abs(estimate - count) <= 0.05 * count
