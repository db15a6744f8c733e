"""Word indexes over band names and repeatable random phrases built from them."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riffcat.functions.hashing import seeded_hash
from riffcat.operators.indexing import dense_index

# Separators between the words of a band name.
WORD_SPLIT = "[. ,/-]"

ACRONYM_LETTERS = ("T", "R", "V", "E")


def word_index(band_genre: DataFrame, letters: Iterable[str] | None = None,
               name_col: str = "mad_band_name") -> DataFrame:
    """Distinct upper-cased words of the names, with their first character.

    Names are upper-cased (Unicode: 'ß' becomes 'SS') and split on period, space,
    comma, slash or hyphen; other whitespace stays inside words.  The distinct is
    a partial aggregation, so a very common word is reduced in each task.
    """
    words = (band_genre.select(F.explode(F.split(F.upper(F.col(name_col)), WORD_SPLIT)).alias("word"))
             .where(F.col("word") != ""))
    out = words.distinct().select(F.substring("word", 1, 1).alias("letter"), "word")
    if letters is not None:
        out = out.where(F.col("letter").isin(*list(letters)))
    return out


def random_pick(df: DataFrame, by: str, value: str, seed: int) -> DataFrame:
    """One value per group, chosen by the smallest seeded hash of the value.

    Every value of a group is equally likely over seeds, and the pick depends only
    on the seed and the group's set of values: no partitioning, row order or
    repeated row changes it.  It is an aggregate, so a group holding a large share
    of the rows is reduced in each task before the shuffle.
    """
    score = F.struct(seeded_hash(seed, F.col(value)).alias("h"), F.col(value).alias("v"))
    return df.groupBy(by).agg(F.min_by(F.col(value), score).alias(value))


def random_acronym(words: DataFrame, seed: int, letters: Iterable[str] = ACRONYM_LETTERS) -> DataFrame:
    """One row: a random word for each letter, in order, joined by spaces.

    The phrase is null when any letter has no word.
    """
    letters = list(letters)
    order = F.create_map(*[x for i, letter in enumerate(letters) for x in (F.lit(letter), F.lit(i))])
    picks = random_pick(words.where(F.col("letter").isin(*letters)), "letter", "word", seed)
    ordered = picks.select(order[F.col("letter")].alias("pos"), "word")
    one = ordered.agg(F.sort_array(F.collect_list(F.struct("pos", "word"))).alias("w"))
    return one.select(F.when(F.size("w") == len(letters), F.array_join(F.col("w.word"), " "))
                      .alias("phrase"))


def numbered_words(words: DataFrame) -> DataFrame:
    """Words numbered densely in (letter, word) order, with each letter's range."""
    numbered = dense_index(words.select("letter", "word"), ["letter", "word"], "word_seq")
    ranges = numbered.groupBy("letter").agg(F.min("word_seq").alias("first_seq"),
                                            F.count("*").alias("n_words"))
    return numbered, ranges


def acronym_for(requests: DataFrame, words: DataFrame) -> DataFrame:
    """For each request, one random word per requested letter, joined in order.

    The letters are the request's characters, upper-cased, spaces removed.  Each
    position draws separately: its word is number ``hash(seed, position) mod n``
    of the letter's ``n`` words in sorted order, found by an equi-join on the
    word number, so no request is compared with a whole word list.  The phrase
    is null when the letters are null or empty, the seed is null, or a letter has
    no words.
    """
    chars = F.split(F.regexp_replace(F.upper(F.col("letters")), " ", ""), "")
    wanted = (requests.select("request_id", "seed", F.posexplode_outer(
        F.when(F.length(F.regexp_replace(F.upper(F.col("letters")), " ", "")) > 0, chars)).alias("pos", "letter")))
    numbered, ranges = numbered_words(words)
    draws = (wanted.where(F.col("letter").isNotNull() & F.col("seed").isNotNull())
             .join(ranges, "letter", "left")
             .withColumn("word_seq", F.col("first_seq")
                         + F.pmod(seeded_hash(F.col("seed"), F.col("pos")), F.col("n_words"))))
    picked = draws.join(numbered.select("word_seq", "word"), "word_seq", "left")
    per_request = picked.groupBy("request_id").agg(
        F.count("*").alias("n"), F.count("word").alias("n_found"),
        F.sort_array(F.collect_list(F.struct("pos", "word"))).alias("w"))
    phrases = per_request.select("request_id", F.when(F.col("n") == F.col("n_found"),
                                                      F.array_join(F.col("w.word"), " ")).alias("phrase"))
    return requests.select("request_id").join(phrases, "request_id", "left")
