"""Genre tests on catalogue artists."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Genre tokens that mark an artist as metal, punk or hardcore (59 distinct entries,
# alphabetical).  'heavy psych', 'post-hardcore' and 'straight edge' contain a
# separator and so can never equal a single token; they are kept because the
# original matching rules list them.
DEFAULT_ALLOWLIST = (
    "beatdown", "black", "core", "crust", "death", "deathcore", "deathrash", "djent",
    "doom", "doomcore", "dreamo", "easycore", "electronicore", "emocore", "goregrind",
    "grind", "grunge", "gymcore", "h8000", "hardcore", "heavy psych", "italogaze",
    "jazzcore", "latincore", "mathcore", "melodeath", "metal", "metalcore",
    "nintendocore", "noisecore", "nwobhm", "nwothm", "nyhc", "oi", "orgcore", "ponk",
    "pornogrind", "post-hardcore", "powerviolence", "punk", "queercore", "ramonescore",
    "rock", "sasscore", "screamo", "screamocore", "shoegaze", "shred", "skramz",
    "slayer", "sludgecore", "straight edge", "swancore", "thall", "thrash",
    "trancecore", "uk82", "ukhc", "visual",
)

# Separators that split a genre into tokens.
GENRE_TOKEN_SPLIT = "[- ]"


def genre_passes(genres: Column | str, allowlist: Iterable[str] = DEFAULT_ALLOWLIST) -> Column:
    """True when some genre, split on ``-`` or space, has a token in ``allowlist``.

    Tokens are compared whole and case-sensitively.  Null or empty genre arrays
    give false, never null.
    """
    allowed = F.array(*[F.lit(t) for t in sorted(set(allowlist))])
    genres = F.col(genres) if isinstance(genres, str) else genres
    test = F.exists(genres, lambda g: F.arrays_overlap(F.split(g, GENRE_TOKEN_SPLIT), allowed))
    return F.coalesce(test, F.lit(False))
