import random

from pyspark.sql import functions as F

from tessera.llm import language
from tests_corpus import invented_language


def labelled(spark, rows):
    return spark.createDataFrame(rows, "text string, lang string")


def test_held_out_accuracy_on_invented_languages(spark):
    rng = random.Random(3)
    speakers = {name: invented_language(rng) for name in ("aa", "bb", "cc")}
    rows = [(speak(rng.randint(5, 80)), name) for name, speak in speakers.items() for _ in range(60)]
    filters = language.fit(labelled(spark, rows + [(None, "aa"), ("word", None)]))
    assert filters.languages == ["aa", "bb", "cc"]
    fresh = [(speak(rng.randint(5, 80)), name) for name, speak in speakers.items() for _ in range(40)]
    found = labelled(spark, fresh).select("lang", language.detect(spark, F.col("text"), filters).alias("f")).collect()
    assert sum(r["lang"] == r["f"]["lang"] for r in found) >= 0.97 * len(found)
    assert all(0 < r["f"]["score"] <= 1 for r in found)


def test_odd_texts(spark):
    filters = language.fit(labelled(spark, [("the cat and the dog", "en"), ("le chat et le chien", "fr")]))
    texts = [None, "", " 12 !? _", "é", "Ж", "x", "the " * 400_000, "THE CAT"]
    rows = labelled(spark, [(t, "clash") for t in texts]).select(language.detect(spark, F.col("text"), filters).alias("f"))
    found = [tuple(r["f"]) for r in rows.collect()]
    assert found[:3] == [("und", 0.0)] * 3
    assert all(lang in ("en", "fr") and 0 <= score <= 1 for lang, score in found[3:])
    assert found[6][0] == found[7][0] == "en"


def test_nothing_to_learn_from(spark):
    filters = language.fit(labelled(spark, []))
    row = labelled(spark, [("some text", None)]).select(language.detect(spark, F.col("text"), filters).alias("f")).first()
    assert tuple(row["f"]) == ("und", 0.0)
