"""DataFrame operators: filters, profiles, usage sums, matrices, baskets, rules, sequences."""

from usagemine.operators.baskets import (
    basket_outliers,
    basket_size_histogram,
    baskets_from_items,
    build_baskets,
    filter_baskets_by_size,
    sample_baskets,
)
from usagemine.operators.filters import (
    filter_after,
    filter_before,
    filter_between,
    filter_known_executables,
    filter_range,
    project_columns,
    sql_over_logs,
)
from usagemine.operators.profile import (
    approx_distinct_counts,
    distinct_counts,
    distinct_values,
    preview_rows,
    sort_by_time,
    table_profile,
)
from usagemine.operators.rules import (
    MiningResult,
    association_rules,
    frequent_itemsets,
    mine_rules,
    rule_catalog,
)
from usagemine.operators.sequences import (
    build_sequences,
    collapse_repeats,
    event_sequences,
    frequent_event_patterns,
    mine_sequences,
    ordered_events,
    sequences_from_events,
    sequential_patterns,
)
from usagemine.operators.usage import (
    distribution_counts,
    distribution_matrix,
    matrix_lines,
    usage_by_array_element,
    usage_by_keys,
)

__all__ = [
    "MiningResult",
    "approx_distinct_counts",
    "association_rules",
    "basket_outliers",
    "basket_size_histogram",
    "baskets_from_items",
    "build_baskets",
    "build_sequences",
    "collapse_repeats",
    "distinct_counts",
    "distinct_values",
    "distribution_counts",
    "distribution_matrix",
    "event_sequences",
    "frequent_event_patterns",
    "filter_after",
    "filter_baskets_by_size",
    "filter_before",
    "filter_between",
    "filter_known_executables",
    "filter_range",
    "frequent_itemsets",
    "matrix_lines",
    "mine_rules",
    "mine_sequences",
    "ordered_events",
    "preview_rows",
    "project_columns",
    "rule_catalog",
    "sample_baskets",
    "sequences_from_events",
    "sequential_patterns",
    "sort_by_time",
    "sql_over_logs",
    "table_profile",
    "usage_by_array_element",
    "usage_by_keys",
]
