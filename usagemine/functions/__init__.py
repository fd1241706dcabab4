"""Column expressions: labels and items for mining, job-script and host-list parsing."""

from usagemine.functions.jobtext import host_core_pairs, host_core_rows, host_names, module_tokens, trim_ws
from usagemine.functions.labels import (
    NULL_LABEL,
    category_labels,
    column_label,
    item_array,
    label,
    row_items,
)

__all__ = [
    "NULL_LABEL",
    "category_labels",
    "column_label",
    "host_core_pairs",
    "host_core_rows",
    "host_names",
    "item_array",
    "label",
    "module_tokens",
    "row_items",
    "trim_ws",
]
