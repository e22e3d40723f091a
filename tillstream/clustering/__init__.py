"""Online and offline k-means. Spark assigns and aggregates points; only centers are collected."""
