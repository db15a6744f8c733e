"""Suggestions for open names and the roll-up of a folder of lists."""

import os
import random

import pytest
from pyspark.sql import functions as F

from riffcat.functions.name_keys import plain_key
from riffcat.operators.matching import filter_genres
from riffcat.operators.suggestions import PARTS, _with_gaps, suggest_near_matches
from riffcat.plans.common import artists, looked_up_names
from tests.conftest import data_root


def distance(a, b):
    """0 for equal keys, 1 for keys one edit apart, else None."""
    if a == b:
        return 0
    if abs(len(a) - len(b)) > 1 or min(len(a), len(b)) < 6:
        return None
    same = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    rests = (a[same + 1:], b[same + 1:]), (a[same + 1:], b[same:]), (a[same:], b[same + 1:])
    return 1 if any(x == y for x, y in rests) else None


def test_suggestions_equal_comparing_all_names(spark):
    tables = os.path.join(data_root(), "odd")
    names, current = looked_up_names(spark, tables), filter_genres(artists(spark, tables))
    keyed = [(plain_key(a.name), a) for a in current.collect()]
    expected = {}
    for name, in names.collect():
        key = plain_key(name)
        fits = [(d, a.popularity is None, -(a.popularity or 0), a.artist_id) for k, a in keyed if key and (d := distance(key, k)) is not None]
        if fits:
            expected[name] = (min(fits)[3], min(fits)[0])
    found = {r.mad_artist_name: (r.sp_artist_id, r.distance) for r in suggest_near_matches(names, current).collect()}
    assert found == expected and {d for _, d in found.values()} >= {0}


def test_suggestions_allow_one_error_in_long_names(spark):
    catalog = spark.createDataFrame([("1", "Mötorwolf", 5), ("2", "The Motorwolf", 9), ("3", "Goat", None)], "artist_id string, name string, popularity int")
    # Names made up for the test: right, one letter wrong, missing and added, two wrong, and a short one with an error.
    names = spark.createDataFrame([("motorwolf",), ("Motorwulf",), ("Motrwolf",), ("Mottorwolf",), ("Matorwulf",), ("Boat",), ("THE GOAT",), (" ",)], "mad_artist_name string")
    found = {r.mad_artist_name: (r.sp_artist_id, r.distance) for r in suggest_near_matches(names, catalog).collect()}
    assert found == {"motorwolf": ("2", 0), "Motorwulf": ("2", 1), "Motrwolf": ("2", 1), "Mottorwolf": ("2", 1), "THE GOAT": ("3", 0)}


def test_every_typing_error_is_found(spark):
    # Made-up names of few different letters, so that many are alike; one letter takes four bytes.
    draw = random.Random(4)
    texts = ["".join(draw.choice("AB\U0001f918") for _ in range(draw.randint(4, 9))) for _ in range(240)]
    names, artists = sorted(set(texts[:120])), texts[120:]
    catalog = [(f"{k:03}", name, draw.choice([None, 1, 2])) for k, name in enumerate(artists)]
    expected = {}
    for name in names:
        fits = [(d, p is None, -(p or 0), k) for k, other, p in catalog if (d := distance(name, other)) is not None]
        if fits:
            expected[name] = (min(fits)[3], min(fits)[0])
    found = suggest_near_matches(spark.createDataFrame([(n,) for n in [*names, None, ""]], "mad_artist_name string"),
                                 spark.createDataFrame([*catalog, catalog[0], ("x", None, 9), ("y", "", 9)], "artist_id string, name string, popularity int")).collect()
    assert {r.mad_artist_name: (r.sp_artist_id, r.distance) for r in found} == expected and len(found) == len(expected)


def test_long_names_are_compared_by_as_few_hashes_as_short_ones(spark):
    keys = spark.createDataFrame([("A" * 5,), ("A" * 6,), ("A" * 60,)], "key string")
    sizes = keys.select(F.size(_with_gaps(F.col("key"))).alias("n")).where("n > 0").collect()
    assert [r.n for r in sizes] == [PARTS, PARTS]
