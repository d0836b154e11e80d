"""Helpers for run labels: free-form strings, conventionally ``size_cluster_variant``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

LABEL_PARTS = ("size", "cluster", "variant")


def split_label(label: Column | str = "experiment") -> dict[str, Column]:
    """Split on the first two underscores into size, cluster and variant; all null if fewer."""
    parts = F.split(label, "_", len(LABEL_PARTS))
    has_all_parts = F.size(parts) == len(LABEL_PARTS)
    return {
        name: F.when(has_all_parts, parts[index])
        for index, name in enumerate(LABEL_PARTS)
    }


def build_label() -> Column:
    """Build a label from the ``size``, ``cluster`` and ``variant`` columns."""
    return F.concat_ws("_", *LABEL_PARTS)
