"""Column expressions shared by the operators: text cleaning, genre tests, hashing."""

from riffcat.functions.genres import DEFAULT_ALLOWLIST, genre_passes
from riffcat.functions.hashing import seeded_hash, seeded_uniform
from riffcat.functions.text import NULL_LIKE_VALUES, WHITESPACE_CLASS, strip_ws

__all__ = [
    "DEFAULT_ALLOWLIST",
    "NULL_LIKE_VALUES",
    "WHITESPACE_CLASS",
    "genre_passes",
    "seeded_hash",
    "seeded_uniform",
    "strip_ws",
]
