"""Classifiers on made-up labelled texts, judged on texts that they haven't seen."""

import random
import tracemalloc
from itertools import combinations

import numpy as np
import pyarrow as pa

from riffcat.llm.language_id import BUCKETS, LanguageModel, draw_texts, identify_languages, judge_texts, keep_recognised, train_language_model
from riffcat.llm.toxicity import GAP_WEIGHT, LONGEST_SPAN, LandmarkTable, _encode, _features, choose_landmarks, keep_harmless, score_toxicity, train_toxicity_model

SYLLABLES = {"aa": "bo ki ta lu me", "bb": "schr ung äch keit zu"}
INSULTS = ["nitwit", "dunderhead", "blockhead"]  # mild stand-ins


def sentence(rng, lang, n=12):
    parts = SYLLABLES[lang].split()
    return " ".join("".join(rng.choice(parts) for _ in range(rng.randint(2, 4))) for _ in range(n))


def test_languages_are_told_apart_and_texts_without_letters_rejected(spark, make_docs):
    rng = random.Random(2)
    rows = [(sentence(rng, lang), lang) for lang in SYLLABLES for _ in range(150)] + [(None, "aa"), ("text", None)]
    model = train_language_model(spark.createDataFrame(rows, "text string, lang string"))
    texts = [sentence(rng, lang).upper() for lang in ("aa", "bb") * 20] + [None, "", "12 34 !?", sentence(rng, "bb", 20_000)]
    docs = make_docs(texts)
    got = {r.doc_id: r for r in identify_languages(docs, model).collect()}
    assert sum(got[k].lang_pred == ("aa", "bb")[k % 2] for k in range(40)) >= 39
    assert [(got[k].lang_pred, got[k].score, got[k].rejected) for k in (40, 41, 42)] == [("und", 0.0, True)] * 3
    assert got[43].lang_pred == "bb" and all(0 <= r.score <= 1 for r in got.values())
    kept = keep_recognised(docs, model)
    assert {r.doc_id for r in kept.collect()} == {i for i, r in got.items() if not r.rejected} and kept.columns == docs.columns


def test_only_texts_go_to_python_when_documents_are_filtered(spark, make_docs):
    model = LanguageModel(["aa", "bb"], np.ones((BUCKETS, 2), np.float32), np.zeros(2, np.float32))
    plan = keep_recognised(make_docs(["text"]), model)._jdf.queryExecution().executedPlan().toString()
    assert "ArrowEvalPython" in plan and "MapInArrow" not in plan


def test_many_texts_are_judged_in_little_memory():
    texts = pa.array([sentence(random.Random(k), "aa", 250) for k in range(1500)])
    model = LanguageModel(["aa", "bb"], np.ones((BUCKETS, 2), np.float32), np.zeros(2, np.float32))
    tracemalloc.start()
    try:
        judge_texts(texts, model)
        assert tracemalloc.get_traced_memory()[1] < 40_000_000 and texts.nbytes > 2_000_000
    finally:
        tracemalloc.stop()


def test_copies_of_a_text_take_no_other_texts_place(spark):
    texts = spark.range(20_200).selectExpr("if(id < 20000, 'the same', concat('text ', id)) as text", "'aa' as lang")
    drawn, languages = draw_texts(texts)
    assert drawn.count() == drawn.distinct().count() == 201 and languages == ["aa"]


def test_insults_are_found_with_signs_and_gaps_in_them(spark, make_docs):
    rng = random.Random(3)
    rows = []
    for k in range(300):
        text = [sentence(rng, "aa") for _ in range(4)]
        if k % 3 == 0:
            for place in (0, 2):
                text[place] += f" {rng.choice(INSULTS)} {sentence(rng, 'aa', 2)}"
        rows.append((". ".join(text), int(k % 3 == 0)))
    model = train_toxicity_model(spark.createDataFrame(rows, "text string, label int"))
    harmless = [sentence(rng, "aa") + ". " + sentence(rng, "aa") for _ in range(20)] + [None, "", "?!", sentence(rng, "aa", 20_000)]
    altered = [f"{sentence(rng, 'aa')} {w}. {w} {sentence(rng, 'aa')}" for w in ("Nitwit!", "n-i-t-w-i-t", "n i t w i t", "DUNDERHEAD", "dunderxhead", "bl0ckhead")]
    docs = make_docs(harmless + altered)
    got = {r.doc_id: r for r in score_toxicity(docs, model).collect()}
    assert sum(got[k].predicted for k in range(len(harmless))) <= 1
    assert [got[len(harmless) + k].predicted for k in range(len(altered))] == [1] * len(altered)
    assert {r.doc_id for r in keep_harmless(docs, model).collect()} == {i for i, r in got.items() if not r.predicted}


def test_each_telling_word_of_a_language_is_a_landmark(spark):
    # Made-up words of one stem stand for insults. Most texts of "bb" are toxic, which makes none of its usual words telling.
    insults = ["achlichung", "achlichen", "achlichkeit", "achlichver"]
    # Each text has words of its own, as copies of a text count once.
    rows = [(f"haben {insults[k % 4]} w{'abcdefghij'[k % 10]}{'klmnopqrst'[k // 10 % 10]}{'uvwxyz'[k // 100]}" if k % 3 else f"haben z{'abcdefghij'[k % 10]}{'klmnopqrst'[k // 10 % 10]}{'uvwxyz'[k // 100]} zu", "bb", int(k % 3 > 0)) for k in range(300)]
    rows += [(f"other words {'abcdefghij'[k % 10]}{'klmnopqrst'[k // 10 % 10]}{'uvwxyz'[k // 100]}", "aa", int(k < 5)) for k in range(300)]
    chosen = choose_landmarks(spark.createDataFrame(rows, "text string, lang string, label int"))
    assert chosen and all(any(word.startswith(c) or c.startswith(word) for c in chosen) for word in insults) and all("achlich".startswith(c) or c.startswith("achlich") for c in chosen)


def test_kernel_values_equal_a_direct_count_of_triples():
    words = ["nitwit", "blockhead", "wit", "tiwtin", "nxixtwit"]

    def triples(word):
        weights = {}
        for i, j, k in combinations(range(len(word)), 3):
            if k - i < LONGEST_SPAN:
                weights[word[i] + word[j] + word[k]] = weights.get(word[i] + word[j] + word[k], 0) + GAP_WEIGHT ** (k - i + 1)
        norm = sum(w * w for w in weights.values()) ** 0.5
        return {t: w / norm for t, w in weights.items()}
    want = [[sum(w * triples(b).get(t, 0) for t, w in triples(a).items()) for b in words] for a in words]
    table = LandmarkTable(words)
    got = [table.compare(*_features(_encode(w)[None]))[0] for w in words]
    assert np.allclose(got, want, atol=1e-5) and len(table.weights) < 200
