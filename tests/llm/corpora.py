"""Small test corpora. All text is synthetic."""

import random

from pyspark.sql import functions as F

from nearstay.session import create_local_df

SYLLABLES = "ka lo mi ne su ta ri vo pe du gé ño".split()

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row count score class_id block shard digest size edges start rate copies features term spans".split()

EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\r\x0b\x0c"),
    (9004, "solo"),
    (9005, "naïve 😀 \x00 \u00a0 \u2028 日本語 \uffff"),
    (9006, "x" * 70_000),
    (9007, "twice the same row"),
    (9007, "twice the same row"),
    (9008, "one id"),
    (9008, "with two texts"),
    (None, "no id at all"),
    (-(2**63), "the least id"),
    (2**63 - 1, "the greatest id"),
]


def generate_text(seed, words, syllables=SYLLABLES):
    """Generate text from random syllables. Shorter words recur more often."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    )


def replace_words(text, seed, n_edits):
    """Replace `n_edits` randomly chosen words in the text."""
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_corpus(spark, rows, partitions=3):
    """Create a DataFrame from (doc_id, text) rows, with extra columns to expose name collisions and quoting bugs."""
    df = create_local_df(spark, rows, "doc_id long, text string").repartition(
        partitions, "text"
    )
    return df.withColumns(
        {
            name: F.lit(None).cast("string")
            for name in [*CONFLICTING_COLUMNS, "dotted.name"]
        }
    )


def deduplicate_by_id(rows):
    """Return the maximum text for each non-null ID, sorted by ID, as operators keyed on doc_id do."""
    sorted_rows = sorted(
        (doc_id, (text or "").encode()) for doc_id, text in rows if doc_id is not None
    )
    return {doc_id: text.decode() for doc_id, text in sorted_rows}
