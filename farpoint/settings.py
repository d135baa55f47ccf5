"""Detector settings, validated on construction."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from farpoint.functions.distances import EUCLIDEAN_RAW, MANHATTAN, Metric
from farpoint.functions.draws import DEFAULT_SEED
from farpoint.functions.scores import ANOMALY, NORMAL
from farpoint.operators.neighbors import Search


@dataclass(frozen=True)
class Settings:
    """Settings shared by all detectors.

    Attributes:
        k: number of nearest neighbours whose distances are summed into a point's score.
        sigmas: anomaly threshold, in sample standard deviations above the mean score.
        metric: distance metric.
        seed: random seed for all sampling.
        anomaly_label: class name for anomalies.
    """

    k: int = 5
    sigmas: float = 3.0
    metric: Metric = MANHATTAN
    seed: int = DEFAULT_SEED
    anomaly_label: str = ANOMALY

    def __post_init__(self) -> None:
        _require(self.k >= 1, f"k must be at least 1, got {self.k}")
        _require(
            math.isfinite(self.sigmas), f"sigmas must be finite, got {self.sigmas}"
        )
        _require(
            self.anomaly_label != NORMAL, f"anomalies cannot be labelled {NORMAL!r}"
        )

    @property
    def search(self) -> Search:
        """The nearest-neighbour search configuration used for scoring."""
        return Search(self.k, self.metric)


@dataclass(frozen=True)
class PivotSettings(Settings):
    """Settings for the pivot and incremental detectors.

    Attributes:
        pivot_fraction: fraction of points used as pivots (cell centres).
    """

    pivot_fraction: float = 0.001

    def __post_init__(self) -> None:
        super().__post_init__()
        _require(0 <= self.pivot_fraction <= 1, "pivot_fraction must be from 0 to 1")


@dataclass(frozen=True)
class TwoPhaseSettings(Settings):
    """Settings for the two-phase detector.

    Attributes:
        refine_fraction: fraction of points rescored in the second phase.
        block_rows: target number of rows per block in the first phase.
    """

    metric: Metric = EUCLIDEAN_RAW
    refine_fraction: float = 0.1
    block_rows: int = 1_000

    def __post_init__(self) -> None:
        super().__post_init__()
        _require(0 <= self.refine_fraction <= 1, "refine_fraction must be from 0 to 1")
        _require(self.block_rows >= 1, "block_rows must be at least 1")


class SettingsMismatchError(ValueError):
    """Raised when the requested settings differ from those that produced the stored scores."""


def require_matching_settings(
    location: str, stored: Mapping, requested: Mapping
) -> None:
    """Raise ``SettingsMismatchError`` if a requested setting conflicts with its stored value."""
    for name, value in requested.items():
        if stored.get(name, value) != value:
            raise SettingsMismatchError(
                f"{location} has {name}={stored[name]}, not {value}"
            )


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise ValueError(message)
