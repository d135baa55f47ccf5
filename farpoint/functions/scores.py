"""Anomaly scoring and threshold-based classification."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from farpoint.functions.distances import round_half_up

ANOMALY = "anomaly"
NORMAL = "normal"


def anomaly_index(distances: Column, decimals: int | None = None) -> Column:
    """Sum an ascending array of distances, returning 0 if it is empty."""
    finish = None if decimals is None else lambda total: round_half_up(total, decimals)
    return F.aggregate(
        distances, F.lit(0.0), lambda acc, distance: acc + distance, finish
    )


def smallest(distances: Column, k: int) -> Column:
    """Return the ``k`` smallest values of an array in ascending order, including duplicates."""
    return F.slice(F.sort_array(distances), 1, k)


def k_nearest_neighbors(candidates: Column, k: int) -> dict[str, Column]:
    """Return the ``distances`` and ``neighbor_ids`` arrays of the ``k`` nearest zipped candidates.

    Ties are broken by descending id.
    """

    def sort_key(entry: Column) -> Column:
        return F.struct(
            (-entry["distances"]).alias("closeness"), entry["neighbor_ids"].alias("id")
        )

    nearest = F.slice(F.sort_array(F.transform(candidates, sort_key), asc=False), 1, k)
    return {
        "distances": F.transform(
            nearest["closeness"], lambda neg_distance: -neg_distance
        ),
        "neighbor_ids": nearest["id"],
    }


def mean_score(score: Column) -> Column:
    """Aggregate to the mean, clamped to [min, max] so that identical scores never exceed it."""
    return F.least(F.greatest(F.avg(score), F.min(score)), F.max(score))


def sigma_threshold(score: Column, sigmas: float | Column) -> Column:
    """Aggregate to the mean plus ``sigmas`` sample stddevs; null for fewer than two scores."""
    return mean_score(score) + F.lit(sigmas) * F.stddev_samp(score)


def classify_score(
    score: Column, threshold: Column, anomaly_label: str = ANOMALY
) -> Column:
    """Return ``anomaly_label`` if the score exceeds a non-null threshold, otherwise ``normal``."""
    return F.when(score > threshold, anomaly_label).otherwise(NORMAL)


def is_flagged(column: str = "classification") -> Column:
    """Return true for any class other than ``normal``."""
    return F.col(column) != NORMAL
