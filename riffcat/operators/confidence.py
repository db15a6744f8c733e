"""How likely a search hit is the band that was searched for, learned from how its features agree."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riffcat.operators.matching import search_key
from riffcat.operators.suggestions import genre_words

AGREEMENTS = ("same_name", "shared_word", "shared_genre", "first_hit")


@dataclass
class LinkageModel:
    """The share of matches, and how often each agreement holds for matches and for others."""

    share: float
    matches: np.ndarray
    others: np.ndarray

    def probability(self, patterns: np.ndarray) -> np.ndarray:
        """Of a match, for rows of agreements that are 0 or 1."""
        match, other = (p * np.prod(np.where(patterns == 1, rates, 1 - rates), axis=1) for p, rates in ((self.share, self.matches), (1 - self.share, self.others)))
        return match / np.maximum(match + other, np.finfo(float).tiny)


def fit_linkage(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> LinkageModel:
    """Expectation maximisation over agreement patterns and how many pairs have each; agreements count as independent of each other."""
    model = LinkageModel(0.5, np.full(patterns.shape[1], 0.9), np.full(patterns.shape[1], 0.1))
    for _ in range(rounds if counts.sum() else 0):
        match = model.probability(patterns)
        rates = [weight @ patterns / weight.sum() if weight.sum() else old
                 for weight, old in ((counts * match, model.matches), (counts * (1 - match), model.others))]
        model = LinkageModel(float(counts @ match / counts.sum()), *rates)
    return model


def agreements(candidates: DataFrame, listed: DataFrame) -> DataFrame:
    """``mad_artist_name, sp_artist_id`` and the :data:`AGREEMENTS` as 0 or 1, once for each name and hit, at its best rank.

    ``listed`` has ``mad_artist_name, genre`` of the lists that hold the name. What isn't known doesn't agree.
    """
    hits = candidates.where("id is not null").groupBy("mad_artist_name", "id").agg(F.min_by(F.struct("rank", "name", "genres"), "rank").alias("hit"))
    lists = listed.groupBy("mad_artist_name").agg(F.collect_set("genre").alias("list_genres"))
    words = lambda text: F.filter(F.split(search_key(text), r"(?U)[\s\x1c-\x1f]+"), lambda w: w != "")
    tests = {"same_name": search_key(F.col("hit.name")) == search_key(F.col("mad_artist_name")), "shared_word": F.arrays_overlap(words(F.col("hit.name")), words(F.col("mad_artist_name"))),
             "shared_genre": F.arrays_overlap(genre_words(F.col("list_genres")), genre_words(F.filter("hit.genres", lambda g: g.isNotNull()))), "first_hit": F.col("hit.rank") == 1}
    return hits.join(lists, "mad_artist_name", "left").select(
        "mad_artist_name", F.col("id").alias("sp_artist_id"), *[F.coalesce(tests[a], F.lit(False)).cast("int").alias(a) for a in AGREEMENTS])


def match_confidence(pairs: DataFrame) -> DataFrame:
    """``mad_artist_name, sp_artist_id, match_probability`` for pairs with :data:`AGREEMENTS`. The model only sees how many pairs have each pattern."""
    counts = pairs.groupBy(*AGREEMENTS).count().orderBy(*AGREEMENTS).toPandas()  # sixteen rows at most
    patterns = counts[list(AGREEMENTS)].to_numpy(float)
    found = fit_linkage(patterns, counts["count"].to_numpy(float)).probability(patterns)
    place = sum((F.col(a) * 2 ** k for k, a in enumerate(AGREEMENTS)), F.lit(0))
    by_place = dict(zip((patterns @ 2 ** np.arange(len(AGREEMENTS))).astype(int).tolist(), found.tolist()))
    table = F.array(*[F.lit(round(by_place.get(k, 0.0), 4)) for k in range(2 ** len(AGREEMENTS))])
    return pairs.select("mad_artist_name", "sp_artist_id", F.get(table, place).alias("match_probability"))
