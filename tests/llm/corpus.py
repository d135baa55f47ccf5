"""Synthetic test documents and reference implementations."""

import random
import re

from pyspark.sql import functions as F

from tests.frames import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string"
SYLLABLES = {
    "en": "the and ing ion ed ly th wh er st".split(),
    "de": "sch ung ein keit ge ver ich ü ä tz".split(),
    "ru": "ст но ов ен ра ко ли пр ть ый".split(),
}
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "id key row group root digest spans score guess found ids start length count kept rank word "
    "text_hash n_shingles component_id learns lang_pred findings copies _salt"
).split()


def words(count, seed, language="en"):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def generate_text(num_words, seed, language="en"):
    return " ".join(words(num_words, seed, language))


def add_conflicting_columns(df):
    """Add columns whose names collide with the operators' internal columns."""
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def make_documents_df(spark, rows):
    return add_conflicting_columns(make_df(spark, rows, DOCUMENTS_SCHEMA)).coalesce(3)


def collect_by_key(df, *columns):
    """Collect a dict keyed by the first column, which must be unique.

    Values come from ``columns``, or from all remaining columns by default.
    """
    rows = df.select(df.columns[0], *(columns or df.columns[1:])).collect()
    result = {row[0]: row[1] if len(row) == 2 else tuple(row[1:]) for row in rows}
    assert len(result) == len(rows)
    return result


def split_on_whitespace(text):
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def brute_force_components(keys, has_edge):
    """Map each key to the smallest key in its connected component, by checking all pairs."""
    roots = {}
    for root in sorted(keys):
        stack = [root] * (root not in roots)
        roots.setdefault(root, root)
        while stack:
            key = stack.pop()
            neighbors = [
                other for other in keys if other not in roots and has_edge(key, other)
            ]
            roots |= dict.fromkeys(neighbors, root)
            stack += neighbors
    return roots
