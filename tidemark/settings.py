"""Session settings sized to the data, for the caller to apply when creating a session.

The library never changes a caller's session. These values follow one rule: keep every
scan split and every shuffle partition near a target size, so a task's data fits in
executor memory at any scale, and let adaptive execution coalesce small partitions and
split skewed ones.
"""

from __future__ import annotations

import math

MB = 1 << 20

# Target bytes per scan split and per shuffle partition.
SPLIT_BYTES = 256 * MB
SHUFFLE_PARTITION_BYTES = 128 * MB


def scale_settings(input_bytes: int, cores: int) -> dict[str, str]:
    """Spark SQL settings for jobs reading about ``input_bytes`` on ``cores`` task slots.

    The shuffle starts with one partition per 128 MB of input (at least two per core);
    adaptive execution then merges partitions that turn out small and splits skewed
    ones. Broadcast joins stay limited to small sides; the jobs also check dimension
    sizes themselves before broadcasting.
    """
    partitions = max(2 * cores, math.ceil(input_bytes / SHUFFLE_PARTITION_BYTES))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(SHUFFLE_PARTITION_BYTES),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.files.maxPartitionBytes": str(SPLIT_BYTES),
        "spark.sql.autoBroadcastJoinThreshold": str(64 * MB),
        "spark.sql.parquet.filterPushdown": "true",
        "spark.sql.parquet.enableVectorizedReader": "true",
    }
