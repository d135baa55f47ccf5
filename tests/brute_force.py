"""Brute-force reference implementations in pure Python, on dicts mapping id to vector."""

import hashlib
import math
import random
import statistics
from collections import Counter
from fractions import Fraction
from functools import reduce
from operator import add

SEED = 18029682


def total(numbers):
    return reduce(add, numbers, 0.0)


def manhattan(a, b):
    return total(abs(x - y) for x, y in zip(a, b, strict=True))


def chebyshev(a, b):
    return max(abs(x - y) for x, y in zip(a, b, strict=True))


def euclidean_raw(a, b):
    return math.sqrt(total((x - y) * (x - y) for x, y in zip(a, b, strict=True)))


def euclidean(a, b):
    return math.floor(euclidean_raw(a, b) * 1e9 + 0.5) / 1e9


def transaction(a, b):
    diff = abs(a[1] - b[1])
    return (abs(a[0] - b[0]) + (0 if diff <= 50 else 4 if diff >= 2000 else 2)) / 5


def id_hash(salt, key, seed=SEED):
    return int(hashlib.md5(f"{seed}:{salt}:{key}".encode()).hexdigest()[:8], 16)


def draw(salt, key, seed=SEED):
    return id_hash(salt, key, seed) / 2**32


def nearest(vector, candidates, k, distance=manhattan):
    return sorted(distance(vector, candidate) for candidate in candidates)[:k]


def neighbor_lists(
    points, k, distance=manhattan, group=lambda key: None, include_self=False
):
    return {
        key: nearest(
            vector,
            [
                v
                for other, v in points.items()
                if group(other) == group(key) and (include_self or other != key)
            ],
            k,
            distance,
        )
        for key, vector in points.items()
    }


def pivots(points, fraction, seed=SEED):
    sampled_ids = [key for key in points if draw("pivot", key, seed) < fraction]
    fallback_id = min(points, key=lambda key: (draw("pivot", key, seed), key))
    return {key: points[key] for key in sampled_ids or [fallback_id]}


def cell(vector, centres, distance=manhattan):
    return max(centres, key=lambda key: (-distance(vector, centres[key]), key))


def online_neighbor_lists(batches, k, fraction, seed=SEED):
    """Return the online detector's neighbor lists after each batch."""
    points, distances_by_id, snapshots = {}, {}, []
    for batch in batches:
        new_points = {key: vector for key, vector in batch.items() if key not in points}
        if new_points:
            is_first_batch, centres = not points, pivots(
                points or new_points, fraction, seed
            )
            points |= new_points
            cells = {key: cell(vector, centres) for key, vector in points.items()}
            for key, vector in points.items():
                candidates = [
                    points[other]
                    for other in points
                    if cells[other] == cells[key]
                    and (
                        other != key
                        if is_first_batch
                        else (other in new_points) != (key in new_points)
                    )
                ]
                distances_by_id[key] = sorted(
                    distances_by_id.get(key, []) + nearest(vector, candidates, k)
                )[:k]
        snapshots.append(dict(distances_by_id))
    return snapshots


def scores(distances_by_id):
    return {key: total(distances) for key, distances in distances_by_id.items()}


def threshold(scores_by_id, sigmas=3):
    return statistics.mean(scores_by_id.values()) + sigmas * statistics.stdev(
        scores_by_id.values()
    )


def find_anomalies(scores_by_id, sigmas=3):
    cutoff = threshold(scores_by_id, sigmas) if len(scores_by_id) > 1 else math.inf
    return {key for key, score in scores_by_id.items() if score > cutoff}


def confusion_counts(alarms, labels):
    outcomes = Counter(
        (label, key in alarms) for key, label in labels.items() if label is not None
    )
    tp = outcomes[1, True]
    tn = outcomes[0, False]
    fp = outcomes[0, True]
    return tp, tn, fp, outcomes.total() - tp - tn - fp


def classification_metrics(tp, tn, fp, fn):
    def percent(numerator, denominator):
        return Fraction(
            math.floor(10_000 * Fraction(numerator, denominator) + Fraction(1, 2)), 100
        )

    precision = percent(tp, tp + fp or 1)
    recall = percent(tp, tp + fn)
    f1 = percent(2 * precision * recall / 100, precision + recall or 1)
    accuracy = percent(tp + tn, tp + tn + fp + fn)
    specificity = percent(tn, tn + fp)
    return tuple(map(float, (accuracy, precision, recall, specificity, f1)))


def top_ids_by_score(scores_by_id, count):
    return sorted(scores_by_id, key=lambda key: (-scores_by_id[key], key))[:count]


def make_edge_case_points(count, width=3, seed=1, first_id=0):
    """Generate clustered points, with one third duplicates and a few distant outliers.

    Coordinates are rounded to a coarse grid to produce tied distances.
    """
    rng = random.Random(seed)

    def make_vector(index):
        if index % 3 == 0:
            return [7.0] * width
        stddev = 300 if index % 47 == 1 else 6
        centre = 40 * (index % 4)
        return [round(rng.gauss(centre, stddev) * 2) / 2 for _ in range(width)]

    return {first_id + index: make_vector(index) for index in range(count)}
