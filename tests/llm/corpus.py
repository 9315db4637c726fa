"""Small synthetic corpora for tests."""

import random

from tests.helpers import create_dataframe

# Null, empty, blank, special-token, multi-byte and very long texts.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r ",
    "word",
    "Two words",
    "1234 !?",
    "it's  they'll\n\n end. ",
    "a<|endoftext|> b <|endoftext|><|endoftext|>",
    "Çà, é. ×, \u00a0 x\u2003 y\u3000\n z\u0085 \x1c \x00",
    "日本語の文章には空白がありません。😀😀",
    "x" * 70_000,
    "many short words again " * 12_000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "score ids row key size label first leader identity fingerprint component node _key tie "
    "anchors rejected attention decoded host verdict digest shard rank"
).split()


def documents(spark, rows):
    """Create a three-partition (doc_id, text) DataFrame with extra columns to test name collisions."""
    extra_cols_ddl = ", ".join(f"{name} string" for name in CONFLICTING_COLUMN_NAMES)
    records = [(*row, *CONFLICTING_COLUMN_NAMES) for row in rows]
    return create_dataframe(
        spark, f"doc_id long, text string, {extra_cols_ddl}", records
    ).repartition(3)


def build_edge_case_rows():
    """Return rows for the edge case texts, plus a duplicate row, a duplicate id and null ids."""
    rows = list(enumerate(EDGE_CASE_TEXTS))
    return [
        *rows,
        rows[5],
        (5, "another text under one id"),
        (None, "no id"),
        (None, None),
    ]


def prose(seed, words, syllables=("ka", "lo", "mi", "ne", "ru", "ta", "so", "pe")):
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    random_words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in random_words)


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component, using label propagation."""
    labels = {node: node for node in nodes}
    while unconverged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unconverged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
