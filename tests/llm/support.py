"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

SYLLABLES = "ba de ki lo mu na pe ri so tu va we zi an el or".split()
# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    id_key content_key row copy score kept spans ids bucket node shard words at hashes item_id features
    digest form cuts draw part slot fault place segment
""".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate random words of one to three syllables. Texts from different seeds have no passage in common."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_changes: int) -> str:
    """Replace ``n_changes`` randomly chosen words in ``text`` with new words."""
    words = text.split()
    for i in random.Random(seed).sample(range(len(words)), n_changes):
        words[i] = f"new{seed}x{i}"
    return " ".join(words)


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\v\f "),
    (4, "one"),
    (5, "ONE"),
    (6, "Ünï 😀 code \x1c\x00 é 中文 it's <|endoftext|>  \n\n x ́y"),
    (None, generate_text(1, 60)),
    (None, generate_text(2, 60)),
    (None, None),
    (7, generate_text(2, 60)),
    (8, generate_text(3, 70)),
    (8, generate_text(3, 70)),
    (9, generate_text(4, 50)),
    (9, generate_text(5, 50)),
    (-3, "ab " * 400),
    (2**62, generate_text(6, 30_000)),
    (10, "x" * 5_000),
    (11, "a b\n\na b\n \n \na b c d e a b c d e\r\n<#>"),
]


def make_corpus_df(spark: SparkSession, documents: Iterable[tuple]) -> DataFrame:
    """Build a three-partition ``(doc_id, text)`` DataFrame with extra columns that collide with internal names."""
    return with_conflicting_columns(
        make_df(spark, "doc_id bigint, text string", documents)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS}
    ).coalesce(3)
