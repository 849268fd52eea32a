"""Column cleaners on hand-made strings, edge cases included."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from saltmarsh.functions import text as T

EMOJI = T.EmojiTable({"🌊": "sea_wave", "😀": "grinning_face", "☀️": "sun", "☀": "sun_plain"})

CASES = [
    (T.remove_links, "see http://a.b/c now", "see  now"),
    (T.remove_links, "lake ink", "ake "),
    (T.remove_links, "HTTP://x stays", "HTTP://x stays"),
    (T.remove_links, "go bit.ly/abc\nthe end.", "go \nthe end."),
    (T.strip_html, "<b>x</b> &lt;i&gt;", "x &lt;i&gt;"),
    (T.strip_html, "a < b and c > d", "a  d"),
    (T.strip_html, "a <b\nc> d", "a <b\nc> d"),
    (T.remove_underscores, "a__b", "ab"),
    (T.strip_punctuation, "café, it's", "café  it s"),
    (T.strip_punctuation, "x y!", "x y "),
    (T.remove_hashtags, "a #océan_2 b", "a  b"),
    (T.remove_hashtags, "a # b", "a # b"),
    (T.remove_reddit_users, "you/they u/ab u/a", "yo  u/a"),
    (T.remove_mentions, "me@example.org", "me.org"),
    (T.ascii_only, "café", "caf"),
    (T.blank_keyword, " &gthello&gt ", "  hello  "),
    (T.blank_keyword, "&gt;", " ;"),
    (T.lowercase, "ÀB İ", "àb i̇"),
]


@pytest.mark.parametrize("fn,text,expected", CASES)
def test_cleaner(spark, fn, text, expected):
    df = spark.createDataFrame([(text,), (None,)], "t string")
    out = [r[0] for r in df.select(fn(F.col("t"))).collect()]
    assert out == [expected, None]


def test_hashtags_keep_order_and_repeats(spark):
    df = spark.createDataFrame([("#one #océan_2 #one",), ("none",), (None,)], "t string")
    out = [r[0] for r in df.select(T.extract_hashtags("t")).collect()]
    assert out == [["one", "océan_2", "one"], [], None]


def test_remove_emoji_prefers_longest(spark):
    df = spark.createDataFrame([("a😀b",), ("☀️x☀y",), ("🙂 stays",)], "t string")
    out = [r[0] for r in df.select(T.remove_emoji("t", EMOJI)).collect()]
    assert out == ["a b", " x y", "🙂 stays"]


def test_emoji_to_text(spark):
    df = spark.createDataFrame([("🌊x",), ("☀️☀",), ("plain",), (None,)], "t string")
    out = [r[0] for r in df.select(T.emoji_to_text("t", EMOJI)).collect()]
    assert out == ["sea_wavex", "sunsun_plain", "plain", None]


def test_emoji_table_from_lookup(spark):
    lookup = spark.createDataFrame([("🌊", "sea wave"), ("😀", "grinning: face, big")], "emoji string, name string")
    table = T.emoji_table(lookup)
    assert table.names == {"🌊": "sea_wave", "😀": "grinning_face_big"}


def test_reddit_term_cleaning_leaves_words_and_space(spark):
    df = spark.createDataFrame([("Hi u/bob_1! see https://x.y <i>it</i> &gt; snake_case 🌊 ok?",)], "t string")
    out = df.select(T.clean_reddit_terms(T.clean_for_sentiment("t", EMOJI), EMOJI)).first()[0]
    assert out == "hi   see  it    snakecase   ok "
    assert all(ch.isalnum() or ch.isspace() for ch in out)


def test_strip_punctuation_keeps_length(spark):
    text = "a-b, c!d 😀 é"
    out = spark.createDataFrame([(text,)], "t string").select(T.strip_punctuation("t")).first()[0]
    assert len(out) == len(text)
