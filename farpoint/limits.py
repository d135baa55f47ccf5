"""Size limits that control partitioning and parallelism. They do not affect exact results."""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

# Vectors with more dimensions than this get proportionally smaller tiles.
_FULL_TILE_WIDTH = 16
_MAX_SHRINK_FACTOR = 16
_BALANCING_WAVES = 4
_MIN_WAVE_ROWS = 25_000
# More tasks would make shuffle blocks too small to fetch efficiently. Tasks process their input in
# pages, so they can safely grow instead.
_MAX_TASKS = 2**17


@dataclass(frozen=True)
class Limits:
    """Per-session size limits. See ``Limits.of`` for the Spark config keys that override them.

    Attributes:
        cores: number of tasks the cluster can run concurrently.
        tile_rows: maximum points a task searches at once; larger groups are split into tiles.
        fan_out: maximum tiles per split; oversized tiles are split recursively.
        task_rows: target maximum number of rows per task.
        broadcast_bytes: maximum size of a broadcast table.
    """

    cores: int
    tile_rows: int = 131_072
    fan_out: int = 16_384
    task_rows: int = 1_000_000
    broadcast_bytes: int = 32 * 2**20

    def __post_init__(self) -> None:
        if self.tile_rows < 4 or self.fan_out < 4 or self.task_rows < 1:
            raise ValueError(
                f"tile rows and fan-out must be at least 4, task rows 1: {self}"
            )

    @classmethod
    def of(cls, df: DataFrame) -> Limits:
        """Read the limits from the configuration of the DataFrame's Spark session."""
        spark = df.sparkSession

        def get_int_conf(name: str, default: int) -> int:
            return int(spark.conf.get(f"spark.farpoint.{name}", str(default)))

        return cls(
            cores=spark.sparkContext.defaultParallelism,
            tile_rows=get_int_conf("tileRows", cls.tile_rows),
            fan_out=get_int_conf("fanOut", cls.fan_out),
            task_rows=get_int_conf("taskRows", cls.task_rows),
            broadcast_bytes=get_int_conf("broadcastBytes", cls.broadcast_bytes),
        )

    @property
    def light_group_rows(self) -> int:
        """Maximum group size that needs no skew handling, regardless of vector dimension."""
        return self.tile_rows // (2 * _MAX_SHRINK_FACTOR)

    def for_width(self, dimension: int) -> Limits:
        """Scale the limits by vector dimension to keep memory per task roughly constant."""
        factor = min(
            _MAX_SHRINK_FACTOR, max(1, math.ceil(dimension / _FULL_TILE_WIDTH))
        )
        return replace(
            self,
            tile_rows=max(4, self.tile_rows // factor),
            fan_out=max(4, self.fan_out // factor),
        )

    def tasks_for(self, num_rows: int) -> int:
        """Size a compute-heavy stage in full task waves, using several if that balances load."""
        balancing_waves = min(
            _BALANCING_WAVES, num_rows // (_MIN_WAVE_ROWS * self.cores)
        )
        required_tasks = min(_MAX_TASKS, num_rows / self.task_rows)
        return self.cores * max(
            1, balancing_waves, math.ceil(required_tasks / self.cores)
        )
