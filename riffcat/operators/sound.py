"""How artists sound: average audio features, artists that sound alike, and genres told from sound."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riffcat.functions.genres import genre_passes
from riffcat.operators.catalog import latest_track_features

FEATURES = ("danceability", "energy", "valence", "acousticness", "instrumentalness", "liveness", "speechiness")

#: Trees that space is partitioned by, profiles they are learned from at most, and profiles wanted in a cell.
TREES, SAMPLE, CELL = 5, 100_000, 1_000
#: A cell with more profiles than this is dealt out at random to several tasks.
LARGEST_CELL = 8_000


def sound_profiles(album_catalog: DataFrame, tracks: DataFrame, track_features: DataFrame) -> DataFrame:
    """``artist_id, profile``: the means of :data:`FEATURES` over an artist's tracks, each counted once, by their latest analysis.

    Artists that lack one of the means have no profile.
    """
    latest = latest_track_features(track_features.select("track_id", "analyzed_at", *FEATURES)).drop("analyzed_at")
    owners = tracks.select("track_id", "album_id").distinct().join(album_catalog.select("album_id", "artist_id").distinct(), "album_id").select("artist_id", "track_id").distinct()
    means = owners.join(latest, "track_id").groupBy("artist_id").agg(*[F.avg(f).alias(f) for f in FEATURES]).dropna(subset=list(FEATURES))
    return means.select("artist_id", F.array(*FEATURES).alias("profile"))


def split_space(points: np.ndarray, cell: int, rng: np.random.Generator) -> list[tuple[np.ndarray, float]]:
    """The inner nodes of a tree of cells, level by level: a direction each, and the median of the node's points along it."""
    depth = max(0, int(np.ceil(np.log2(max(1, len(points)) / cell))))
    nodes, groups = [], [points]
    for _ in range(depth):
        below = []
        for group in groups:
            direction = rng.normal(size=points.shape[1])
            along = group @ direction
            middle = float(np.median(along)) if len(group) else 0.0
            nodes.append((direction, middle))
            below += [group[along < middle], group[along >= middle]]
        groups = below
    return nodes


def cell_of(points: np.ndarray, nodes: list[tuple[np.ndarray, float]]) -> np.ndarray:
    """The number of each point's cell."""
    at = np.zeros(len(points), np.int64)
    if nodes:
        directions, middles = np.stack([d for d, _ in nodes]), np.array([m for _, m in nodes])
        while (inside := at < len(nodes)).any():
            node = at[inside]
            at[inside] = 2 * node + 1 + ((points[inside] * directions[node]).sum(1) >= middles[node])
    return at


def nearest_in_cell(ids: np.ndarray, points: np.ndarray, k: int) -> pd.DataFrame:
    found = []
    for some in np.array_split(np.arange(len(ids)), len(ids) // 500 + 1):
        distance = ((points[some, None, :] - points[None, :, :]) ** 2).sum(2)
        distance[np.arange(len(some)), some] = np.inf
        near = np.argsort(distance, axis=1, kind="stable")[:, :min(k, len(ids) - 1)]
        found.append(pd.DataFrame({"artist_id": np.repeat(ids[some], near.shape[1]), "similar_artist_id": ids[near.ravel()], "distance": np.sqrt(np.take_along_axis(distance, near, 1).ravel())}))
    return pd.concat(found)


def similar_sounding_artists(profiles: DataFrame, k: int = 10, trees: int = TREES, cell: int = CELL) -> DataFrame:
    """``artist_id, rank, similar_artist_id, distance``: for each artist ``k`` others with the nearest profiles. Store ``profiles`` first, as they are read several times.

    Space is cut into cells of about ``cell`` profiles along random directions, several times over, and artists are only compared within their cells. Near neighbours that one
    partition parts are together in another, so few are missed; more ``trees`` miss fewer. Distances are exact.
    """
    count = profiles.count()
    sample = np.array(profiles.sample(min(1.0, SAMPLE / max(1, count)), seed=3).select("profile").toPandas()["profile"].tolist() if count else [], float).reshape(-1, len(FEATURES))
    share = max(1.0, count / max(1, len(sample)))
    rng = np.random.default_rng(5)
    partitions = [split_space(sample, max(16, int(cell / share)), rng) for _ in range(trees if count > cell else 1)]

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            points = np.array(batch["profile"].tolist(), float)
            for tree, nodes in enumerate(partitions):
                yield batch.assign(tree=tree, cell=cell_of(points, nodes))
    placed = profiles.mapInPandas(place, "artist_id string, profile array<double>, tree int, cell long")
    sizes = placed.groupBy("tree", "cell").agg(F.ceil(F.count("*") / LARGEST_CELL).alias("parts"))  # a row for each cell, and their number is bounded by the sample
    dealt = placed.join(F.broadcast(sizes), ["tree", "cell"]).withColumn("part", F.pmod(F.xxhash64("artist_id"), F.col("parts")))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        return nearest_in_cell(group["artist_id"].to_numpy(), np.array(group["profile"].tolist(), float), k)
    near = dealt.groupBy("tree", "cell", "part").applyInPandas(compare, "artist_id string, similar_artist_id string, distance double")
    pairs = near.groupBy("artist_id", "similar_artist_id").agg(F.min("distance").alias("distance"))
    best = F.slice(F.array_sort(F.collect_list(F.struct("distance", "similar_artist_id"))), 1, k)  # at most k from each tree
    return pairs.groupBy("artist_id").agg(best.alias("best")).select("artist_id", F.posexplode("best").alias("rank", "b")).select(
        "artist_id", (F.col("rank") + 1).alias("rank"), "b.similar_artist_id", "b.distance")


def fit_logistic(rows: DataFrame, label: Column, values: list[Column], penalty: float = 1e-4, steps: int = 50) -> np.ndarray:
    """Weights, and the shift last, that minimise the mean logarithmic loss plus ``penalty`` times the squared weights.

    Newton's method: each step is one aggregation of ``rows``, and the driver only sees the sums.
    """
    n = len(values)
    inputs, w = [*values, F.lit(1.0)], np.zeros(n + 1)
    places = [(i, j) for i in range(n + 1) for j in range(i, n + 1)]

    def sums(w: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        score = sum((x * F.lit(float(c)) for x, c in zip(inputs, w)), F.lit(0.0))
        scored = rows.select(label.cast("double").alias("y"), score.alias("s"), *[x.cast("double").alias(f"x{k}") for k, x in enumerate(inputs)])
        p = 1 / (1 + F.exp(-F.col("s")))
        loss = F.greatest(F.col("s"), F.lit(0.0)) - F.col("s") * F.col("y") + F.log1p(F.exp(-F.abs("s")))
        got = scored.agg(F.avg(loss), *[F.avg((p - F.col("y")) * F.col(f"x{k}")) for k in range(n + 1)], *[F.avg(p * (1 - p) * F.col(f"x{i}") * F.col(f"x{j}")) for i, j in places]).first()
        slope, bend = np.array(got[1:n + 2]), np.zeros((n + 1, n + 1))
        for (i, j), value in zip(places, got[n + 2:]):
            bend[i, j] = bend[j, i] = value
        ridge = np.append(np.full(n, 2 * penalty), 0.0)
        return got[0] + penalty * float(w[:n] @ w[:n]), slope + ridge * w, bend + np.diag(ridge + 1e-12)
    loss, slope, bend = sums(w)
    for _ in range(steps):
        step, size = np.linalg.solve(bend, slope), 1.0
        while (new := sums(w - size * step))[0] > loss + 1e-15 and size > 1e-6:
            size /= 2
        w = w - size * step
        done = np.abs(size * step).max() < 1e-10
        loss, slope, bend = new
        if done:
            break
    return w


def genre_fit_from_sound(artist_catalog: DataFrame, profiles: DataFrame) -> DataFrame:
    """``artist_id, probability``: for artists without genres, how likely their sound is that of an allowed genre.

    Learned from all artists that have genres and a stored profile. If those are all alike, the probability is theirs; without any it is null.
    """
    rows = artist_catalog.groupBy("artist_id").agg(F.max(F.exists(F.coalesce("genres", F.array().cast("array<string>")), lambda g: g.isNotNull())).alias("has_genres"),
                                                   F.max(genre_passes(F.col("genres")).cast("int")).alias("fits")).join(profiles, "artist_id")
    known = rows.where("has_genres")
    low, high = known.agg(F.min("fits"), F.max("fits")).first()
    values: list[Column] = [F.col("profile")[k] for k in range(len(FEATURES))]
    if low == high:
        probability = F.lit(low).cast("double")
    else:
        w = fit_logistic(known, F.col("fits"), values)
        probability = 1 / (1 + F.exp(-sum((x * F.lit(float(c)) for x, c in zip(values, w)), F.lit(float(w[-1])))))
    return rows.where("not has_genres").select("artist_id", probability.alias("probability"))
