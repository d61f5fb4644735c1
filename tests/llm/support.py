"""Helpers for building small test corpora. All texts are synthetic."""

import re
from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latewing.sources.tables import create_local_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "  two  spaces \n\n and\ttabs \r\n",
    "Écoute, ÉCOUTE. Straße İstanbul ǅ",
    "no  break  　 space\u0085 end ",
    "漢字 かな 😀😀 \U0010ffff \x00 nul",
    "it's 12,345.6 #1... a,b.c's",
    "12 34 !?",
]

# Column names that collide with the operators' intermediate or output columns.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "size",
    "draw",
    "units",
    "removed",
    "position",
    "Epoch",
    "verdict",
    "a.b",
)


def make_corpus(
    spark: SparkSession, texts: Iterable[str | None], ids: Iterable | None = None
) -> DataFrame:
    """Build a documents DataFrame with conflicting extra columns. ``ids`` defaults to 0, 1, ..."""
    rows = enumerate(texts) if ids is None else zip(ids, texts, strict=True)
    return with_conflicting_columns(
        create_local_df(spark, rows, "doc_id long, text string").coalesce(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit("theirs").alias(name) for name in CONFLICTING_COLUMNS)
    )


def random_text(seed: int, n_words: int, letters: str = "abcdefghij") -> str:
    """Generate a text of random words, each three to six letters long."""
    rng = np.random.default_rng(seed)
    words = rng.choice(list(letters), (n_words, 6)).view("U6").ravel()
    return " ".join(word[:n] for word, n in zip(words, rng.integers(3, 7, n_words)))


def lowercase_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", (text or "").encode().lower().decode())


def reference_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, by merging sets."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components |= dict.fromkeys(components[b], components[a])
    return {node: min(members) for node, members in components.items()}
