"""Helpers for building small test corpora. All text is synthetic."""

import random

from reelmill.operators.sizes import create_local_dataframe

# Column names that the operators use internally.
CLASHING_NAMES = (
    "key row kept size score count spans lines start length words copies".split()
)


def make_documents_df(spark, texts, ids=None):
    """Create a DataFrame of ``doc_id`` and ``text``, with IDs counting from 0 by default."""
    rows = list(zip(range(len(texts)) if ids is None else ids, texts, strict=True))
    return create_local_dataframe(spark, rows, "doc_id long, text string")


def with_clashing_columns(df):
    """Add columns that may collide with an operator's internal columns, plus a dotted name."""
    names = [name for name in CLASHING_NAMES if name not in df.columns]
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in [*names, "dotted.name"])
    )


def prose(seed, num_words, vocabulary=10**6):
    """Generate a reproducible text of random words."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def apply_random_edits(text, seed, num_edits, vocabulary=10**6):
    """Apply random word substitutions, insertions and deletions to the text."""
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words) + 1)
        num_deleted, num_inserted = rng.choice([(1, 1), (0, 1), (1, 0)])
        words[position : position + num_deleted] = [
            f"w{rng.randrange(vocabulary)}"
        ] * num_inserted
    return " ".join(words)


def words_of(text):
    """Split the text into words on ASCII whitespace only."""
    return [word.decode() for word in (text or "").encode().split()]


def sort_rows_null_safe(rows):
    """Sort rows that may contain nulls into a deterministic order for comparison."""
    return sorted(map(tuple, rows), key=repr)
