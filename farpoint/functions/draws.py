"""Deterministic sampling based on a seeded hash of the row id.

``DataFrame.sample`` and ``randomSplit`` depend on row order and partitioning, so a retried task can
select different rows. Hashing the id is reproducible across runs, clusters and SQL engines.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 18029682
MAX_BATCHES = 10


def id_hash(
    salt: str, seed: int | Column = DEFAULT_SEED, id_column: str = "id"
) -> Column:
    """Return the first 32 bits of the MD5 of ``<seed>:<salt>:<id>``; salts hash independently."""
    id_str = F.col(id_column).cast("string")
    digest = F.md5(F.concat(F.lit(seed).cast("string"), F.lit(f":{salt}:"), id_str))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def uniform_hash(
    salt: str, seed: int | Column = DEFAULT_SEED, id_column: str = "id"
) -> Column:
    """Scale ``id_hash`` to a uniform value in [0, 1)."""
    return id_hash(salt, seed, id_column) / float(2**32)


def batch_number(
    num_batches: int, seed: int = DEFAULT_SEED, id_column: str = "id"
) -> Column:
    """Assign a zero-based batch number: each later batch gets 10% of the ids, batch 0 the rest."""
    if not 1 <= num_batches <= MAX_BATCHES:
        raise ValueError(f"batches must be from 1 to {MAX_BATCHES}, got {num_batches}")
    decile = F.floor(uniform_hash("split", seed, id_column) * MAX_BATCHES).cast("int")
    return F.greatest(decile + num_batches - MAX_BATCHES, F.lit(0))
