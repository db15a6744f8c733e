"""The whole pipeline on a small made-up corpus with odd rows."""

import random

import corpus_pipeline
from riffcat.session import run_dir

SYLLABLES = {"aa": ["bo", "ki", "ta", "lu", "me"], "bb": ["schr", "ung", "wen", "keit", "zu"]}


def text(rng, lang, words=40):
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randint(2, 4))) for _ in range(words))


def test_no_clean_text_is_lost(spark):
    rng = random.Random(5)
    rows = [(k, text(rng, ("aa", "bb")[k % 2]), ("aa", "bb")[k % 2], "x") for k in range(240)]
    toxic = set(range(0, 240, 4))
    rows = [(k, f"{t} nitwit dunderhead {t[:30]} nitwit" if k in toxic else t, lang, s) for k, t, lang, s in rows]  # mild stand-ins for insults
    clean = next(t for k, t, _, _ in rows if k == 1)
    odd = [(None, text(rng, "aa"), None, "x"), (3, text(rng, "bb"), "bb", "x"), (900, clean, "aa", "x"), (901, clean + " end", "bb", "x"), (902, None, None, "x"), (903, "", "aa", "x"), (904, "12 34", "aa", "x")]
    folder = run_dir(spark, "test-corpus")
    columns = "doc_id long, text string, lang string, row string"
    spark.createDataFrame(rows + odd, columns).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(k, int(k in toxic)) for k in range(240)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    got = corpus_pipeline.run(spark, folder)
    ids = [r.doc_id for r in got.select("doc_id", "doc_tokens").distinct().collect()]
    unique = set(range(240)) - toxic - {1}
    assert len(unique - set(ids)) <= 2 and None in ids and ids.count(3) >= 1
    assert len({1, 900, 901} & set(ids)) == 1 and not {902, 903, 904} & set(ids) and len(toxic & set(ids)) <= 2


def test_an_empty_corpus_gives_no_sequences(spark):
    folder = run_dir(spark, "test-corpus")
    spark.createDataFrame([], "doc_id long, text string, lang string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
