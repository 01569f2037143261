"""Helpers for generating synthetic text and reading the sample corpus as tuples."""

import random
from pathlib import Path

import pyarrow.parquet as pq

FUNCTION_WORDS = "the of and to a in is that it for".split()
SYLLABLES = "ba co du fe gi ho ju ka le mi no pu ra se ti vo wu ña ré zü".split()


def words(num_words: int, seed: int) -> list[str]:
    """Generate synthetic words, with a real function word in every third position."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES, k=3)) if i % 3 else rng.choice(FUNCTION_WORDS)
        for i in range(num_words)
    ]


def prose(num_words: int, seed: int) -> str:
    return " ".join(words(num_words, seed))


def stored(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(
        Path(data_dir, f"{table_name}.parquet"), columns=list(columns)
    )
    return list(zip(*table.to_pydict().values(), strict=True))
