import pytest
from pyspark.sql import functions as F

from postpulse.functions import text as TX
from postpulse.functions import tokens as TK


# Made-up post texts with their expected cleaned text and tokens.
GOLDEN = [
    ("RT @ann: Stay home! #COVID-19", "RT  Stay home COVID19", ["stay", "home", "covid19"]),
    ("see https://t.example/abc now", "see  now", ["see"]),
    ("see https://t.example/abc and/or more", "see  more", ["see"]),
    ("good :-) bad :(", "good  bad ", ["good", "bad"]),
    ("update:Doctors", "updateoctors", ["updateoctors"]),
    ("1,000 cases, 3.5% up", " cases  up", ["cases"]),
    ("I don't know", "I dont know", ["dont", "know"]),
    ("not good good", "not good good", ["good", "good"]),
    ("bob@example.com", "bobcom", ["bobcom"]),
    ("tea &amp; toast", "tea &amp toast", ["tea", "amp", "toast"]),
    ("one\ntwo<br /><br />", "one twobr br ", ["one", "twobr", "br"]),
    ("café", "café", ["caf"]),
    ("@ann", "", []),
    ("RT @ann: Stay home! #TOPIC-19", "RT  Stay home TOPIC19", ["stay", "home", "topic19"]),
    ("topic19 in 2029 é5 19a", "topic19 in  é5 19a", ["topic19", "5", "19a"]),
]


def _clean_and_filter(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    cleaned = TX.clean_text("t")
    return df.select(
        cleaned.alias("c"), TK.remove_stop_words(TK.tokenize(cleaned)).alias("f")
    ).collect()


def test_golden_cleaning_and_tokens(spark):
    rows = _clean_and_filter(spark, [g[0] for g in GOLDEN])
    for (text, cleaned, tokens), r in zip(GOLDEN, rows):
        assert r.c == cleaned, (text, r.c)
        assert list(r.f) == tokens, (text, r.f)
        assert TX.clean_text_py(text) == cleaned


def test_single_rules(spark):
    # Made-up texts, one per rule edge.
    df = spark.createDataFrame(
        [("RT @ann: hi", "a :/ b", "x:yz", "a-b/c", "#StayIn now #1", "tea &amp; toast!")],
        "m string, e string, j string, j2 string, h string, p string",
    )
    r = df.select(
        TX.strip_mentions("m"), TX.strip_emoticons("e"), TX.strip_joiners("j"),
        TX.strip_joiners("j2"), TX.strip_hash_signs("h"), TX.strip_punctuation("p"),
    ).first()
    assert list(r) == ["RT : hi", "a b", "xz", "abc", "StayIn now 1", "tea &amp toast"]


def test_long_texts_do_not_fail_and_match_python(spark):
    # Made-up pathological texts: long runs that repeat the patterns' groups.
    texts = [
        "https://" + "a." * 15000,
        "https://" + "a/" * 15000,
        ":" + "(" * 30000,
        "https://a" + "?b=c" * 8000,
        "word " * 7000 + "https://t.example/x :-) 12 end",
        "x" * 30000,
        None,
    ]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
        TX.clean_text("t").alias("c"), TX.strip_urls("t").alias("u"), TX.strip_emoticons("t").alias("e")
    ).collect()
    for t, r in zip(texts, rows):
        assert r.c == TX.clean_text_py(t)
    assert rows[0].u == "." and rows[2].e == ""
    assert rows[-1].c is None


def test_jvm_and_python_paths_agree_on_real_posts(spark, mid_dir):
    from postpulse.sources import tables

    posts = tables.posts(spark, mid_dir).select("full_text").where(F.col("full_text").isNotNull())
    jvm = [r[0] for r in posts.select(TX.clean_text("full_text")).collect()]
    raw = [r[0] for r in posts.collect()]
    assert jvm == [TX.clean_text_py(t) for t in raw]


def test_stop_list():
    assert len(TK.STOP_WORDS) == 155 == len(set(TK.STOP_WORDS))
    assert {"no", "nor", "not", "rt", "fav"} <= set(TK.STOP_WORDS)
    assert "dont" not in TK.STOP_WORDS and "would" not in TK.STOP_WORDS


def test_stop_words_ignore_case(spark):
    df = spark.createDataFrame([(["The", "virus", "NOT", "Spread", "rt"],)], "w array<string>")
    assert list(df.select(TK.remove_stop_words("w")).first()[0]) == ["virus", "Spread"]


def test_long_runs_are_cleaned_quickly(spark):
    import time

    from postpulse.functions import text as T

    # Made-up texts of 30,000 characters that make careless patterns search for minutes.
    runs = ["https://" + c * 30_000 + end for c in (" ", ".", "/", "a ", "a.", "a/", "?a=b", "=") for end in ("!", "")]
    runs += [":" + c * 30_000 for c in (")", "D", "/ ", "-")] + ["https://" + " " * 900 + "!"]
    df = spark.createDataFrame([(r,) for r in runs], "t string")
    start = time.time()
    rows = df.select(T.strip_urls("t").alias("u"), T.strip_emoticons("t").alias("e"), T.clean_text("t").alias("c")).collect()
    assert len(rows) == len(runs) and time.time() - start < 60
    assert rows[0].u == runs[0] and rows[16].e == ""


def test_each_pattern_stands_once_in_the_cleaning_rules(spark):
    cleaned = spark.createDataFrame([("a",)], "t string").select(TX.clean_text("t").alias("t"))
    plan = cleaned._jdf.queryExecution().analyzed().toString()
    assert [plan.count(p) for p in (TX.URL_PATTERN, TX.EMOTICON_PATTERN)] == [1, 1]
