"""Comment and post jobs over a folder of input tables, each ``(spark, folder) -> DataFrame``.

Comments come from ``reddit_comments``, posts from ``tweets``; the lookups ``sentiment_lexicon``,
``pos_lexicon``, ``stop_words`` and ``emoji_names`` are small fixed tables in the same folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import text as T
from ..operators import integrity, posts, sentiment, terms
from ..operators.keys import lookup_join, pin
from ..sources.readers import read_table, spread


def _comments(spark: SparkSession, folder: str) -> DataFrame:
    return spread(read_table(spark, folder, "reddit_comments"))


def _tweets(spark: SparkSession, folder: str) -> DataFrame:
    return spread(read_table(spark, folder, "tweets"))


def _emoji(spark: SparkSession, folder: str) -> T.EmojiTable:
    return T.emoji_table(read_table(spark, folder, "emoji_names"))


def _comment_text(spark: SparkSession, folder: str, fn) -> DataFrame:
    return _comments(spark, folder).select("id", fn(F.col("body")).alias("text"))


def _tweet_text(spark: SparkSession, folder: str, fn) -> DataFrame:
    return _tweets(spark, folder).select("tweet_id", fn(F.col("description")).alias("text"))


# Single cleaners applied to every comment or post, for inspecting their effect.

def text_lowercase(spark: SparkSession, folder: str) -> DataFrame:
    return _comment_text(spark, folder, T.lowercase)


def text_remove_links(spark: SparkSession, folder: str, strip_edges: bool = True) -> DataFrame:
    return _comment_text(spark, folder, lambda c: T.remove_links(c, strip_edges))


def text_strip_html(spark: SparkSession, folder: str) -> DataFrame:
    return _comment_text(spark, folder, T.strip_html)


def text_remove_underscores(spark: SparkSession, folder: str) -> DataFrame:
    return _comment_text(spark, folder, T.remove_underscores)


def text_strip_punctuation(spark: SparkSession, folder: str) -> DataFrame:
    return _comment_text(spark, folder, T.strip_punctuation)


def text_remove_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    return _comment_text(spark, folder, T.remove_hashtags)


def text_remove_reddit_users(spark: SparkSession, folder: str) -> DataFrame:
    return _comment_text(spark, folder, T.remove_reddit_users)


def text_remove_mentions(spark: SparkSession, folder: str) -> DataFrame:
    return _tweet_text(spark, folder, T.remove_mentions)


def text_ascii_only(spark: SparkSession, folder: str) -> DataFrame:
    return _comment_text(spark, folder, T.ascii_only)


def text_blank_keyword(spark: SparkSession, folder: str, kw: str = T.TRUNCATED_GT) -> DataFrame:
    return _comment_text(spark, folder, lambda c: T.blank_keyword(c, kw))


def text_remove_emoji(spark: SparkSession, folder: str) -> DataFrame:
    emoji = _emoji(spark, folder)
    return _comment_text(spark, folder, lambda c: T.remove_emoji(c, emoji))


def text_emoji_to_names(spark: SparkSession, folder: str) -> DataFrame:
    emoji = _emoji(spark, folder)
    return _comment_text(spark, folder, lambda c: T.emoji_to_text(c, emoji))


def clean_for_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    emoji = _emoji(spark, folder)
    return _comment_text(spark, folder, lambda c: T.clean_for_sentiment(c, emoji))


def clean_reddit_terms(spark: SparkSession, folder: str) -> DataFrame:
    emoji = _emoji(spark, folder)
    return _comment_text(spark, folder, lambda c: T.clean_reddit_terms(T.clean_for_sentiment(c, emoji), emoji))


def clean_tweet_terms(spark: SparkSession, folder: str) -> DataFrame:
    emoji = _emoji(spark, folder)
    return _tweet_text(spark, folder, lambda c: T.clean_tweet_terms(c, emoji))


def tweet_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    return posts.hashtags(_tweets(spark, folder))


def hashtag_counts(spark: SparkSession, folder: str) -> DataFrame:
    return posts.hashtag_counts(_tweets(spark, folder))


def keyword_filter_comments(spark: SparkSession, folder: str) -> DataFrame:
    return posts.keyword_filter(_comments(spark, folder))


def keyword_match_counts(spark: SparkSession, folder: str) -> DataFrame:
    return posts.keyword_match_counts(_comments(spark, folder))


def comment_table_profile(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.table_profile(_comments(spark, folder))


def latest_comment_per_id(spark: SparkSession, folder: str) -> DataFrame:
    return posts.latest_per_id(_comments(spark, folder))


# Sentiment.

def scored_comments(spark: SparkSession, folder: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Keyword-matched comments scored on their sentiment-cleaned body: id, forum and four scores."""
    emoji = _emoji(spark, folder)
    matched = posts.keyword_filter(_comments(spark, folder), keep=("id", "subreddit_name", "body", *extra))
    cleaned = matched.select("id", "subreddit_name", *extra, T.clean_for_sentiment(F.col("body"), emoji).alias("text"))
    lexicon = read_table(spark, folder, "sentiment_lexicon")
    return sentiment.score_sentiment(cleaned, "text", lexicon, keep=["id", "subreddit_name", *extra])


def latest_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of the latest keyword-matched comment of each id."""
    comments = _comments(spark, folder)
    latest = posts.latest_per_id(posts.keyword_filter(comments, keep=tuple(comments.columns)))
    cleaned = latest.select("id", T.clean_for_sentiment(F.col("body"), _emoji(spark, folder)).alias("text"))
    return sentiment.score_sentiment(cleaned, "text", read_table(spark, folder, "sentiment_lexicon"), keep=["id"])


def matched_cleaned_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Keyword-matched comments with their body cleaned for reading beside its scores."""
    emoji = _emoji(spark, folder)
    return posts.keyword_filter(_comments(spark, folder)).withColumn("body", T.clean_for_sentiment(F.col("body"), emoji))


def score_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    return scored_comments(spark, folder).select("id", "neg", "neu", "pos", "compound")


def sentiment_compound(spark: SparkSession, folder: str) -> DataFrame:
    return scored_comments(spark, folder).select("id", "compound")


def label_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    return sentiment.label_sentiment(scored_comments(spark, folder)).select("id", "compound", "type")


def mean_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    return sentiment.mean_sentiment(scored_comments(spark, folder))


def sentiment_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return posts.label_distribution(sentiment.label_sentiment(scored_comments(spark, folder)))


def sentiment_by_subreddit(spark: SparkSession, folder: str) -> DataFrame:
    return sentiment.sentiment_by_group(sentiment.label_sentiment(scored_comments(spark, folder)))


def sentiment_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Per forum and calendar month (UTC) of posting: keyword-matched comments, exact mean compound
    (half to even, four places) and comments per label."""
    scored = scored_comments(spark, folder, extra=("created_utc",))
    # Days since 1970 rather than a timestamp, which would fall into the session's time zone.
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("created_utc") / 86400).cast("int"))
    month = F.trunc(day, "month")
    labelled = sentiment.label_sentiment(scored).withColumn("month", month)
    return sentiment.sentiment_by_group(labelled, group=["subreddit_name", "month"])


def sentiment_report_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Scored and labelled keyword matches in the report's column order."""
    labelled = sentiment.label_sentiment(scored_comments(spark, folder))
    return labelled.select("id", "subreddit_name", "type", "neg", "neu", "pos", "compound")


# Terms.

def corpus_documents(spark: SparkSession, folder: str, corpus: str = "reddit") -> DataFrame:
    """Documents of a corpus as ``(doc_id, text)``, cleaned for term counting.

    ``reddit``: keyword-matched comments, sentiment-cleaned and then term-cleaned. ``tweets``: every
    post with text, term-cleaned, its id as decimal text.
    """
    emoji = _emoji(spark, folder)
    if corpus == "reddit":
        matched = posts.keyword_filter(_comments(spark, folder))
        text = T.clean_reddit_terms(T.clean_for_sentiment(F.col("body"), emoji), emoji)
        return matched.select(F.col("id").alias("doc_id"), text.alias("text"))
    if corpus == "tweets":
        tw = _tweets(spark, folder).where(F.col("description").isNotNull())
        return tw.select(F.col("tweet_id").cast("string").alias("doc_id"), T.clean_tweet_terms(F.col("description"), emoji).alias("text"))
    raise ValueError(f"unknown corpus {corpus!r}")


def _content(spark: SparkSession, folder: str, corpus: str) -> DataFrame:
    docs = corpus_documents(spark, folder, corpus)
    return terms._content_rows(docs, read_table(spark, folder, "pos_lexicon"), "doc_id", "text")


def content_terms(spark: SparkSession, folder: str, corpus: str = "reddit") -> DataFrame:
    return _content(spark, folder, corpus).select("doc_id", "position", "term")


def term_frequencies(spark: SparkSession, folder: str, corpus: str = "reddit") -> DataFrame:
    return terms.term_frequencies(_content(spark, folder, corpus), read_table(spark, folder, "stop_words"))


def collocations(spark: SparkSession, folder: str, corpus: str = "reddit",
                 threshold: float = terms.COLLOCATION_THRESHOLD) -> DataFrame:
    return terms.collocations(_content(spark, folder, corpus), read_table(spark, folder, "stop_words"), threshold)


def top_terms(spark: SparkSession, folder: str, corpus: str = "reddit", k: int = 100) -> DataFrame:
    return terms.top_terms(_content(spark, folder, corpus), read_table(spark, folder, "stop_words"), k=k)


def approx_term_counts(spark: SparkSession, folder: str, corpus: str = "reddit") -> DataFrame:
    return terms.approx_term_counts(_content(spark, folder, corpus), read_table(spark, folder, "stop_words"))


def terms_by_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Terms that set negative comments on microplastics apart from positive ones.

    Comments are the latest of each id, if they match the keywords. Words of the sentiment lexicon are left out,
    since they make the label.
    """
    comments, emoji = _comments(spark, folder), _emoji(spark, folder)
    lexicon = read_table(spark, folder, "sentiment_lexicon")
    latest = posts.keyword_filter(posts.latest_per_id(comments), keep=("id", "body"))
    cleaned = latest.select("id", T.clean_for_sentiment(F.col("body"), emoji).alias("text"))
    labelled = sentiment.label_sentiment(sentiment.score_sentiment(cleaned, "text", lexicon, keep=["id", "text"]))
    docs = pin(labelled.where(F.col("type") != "neutral").select(F.struct("id", F.col("type").alias("label")).alias("doc"), "text"))
    totals = {r["label"]: r["count"] for r in docs.groupBy("doc.label").count().collect()}
    content = terms._content_rows(docs.withColumn("text", T.clean_reddit_terms("text", emoji)),
                                  read_table(spark, folder, "pos_lexicon"), "doc", "text")
    found = terms.terms_by_label(content, read_table(spark, folder, "stop_words"), totals, "negative", "positive")
    return lookup_join(found, lexicon.select("word"), F.col("term") == F.col("word"), "left_anti")


# ---------------------------------------------------------------------------------------------
# Expected-result SQL (DuckDB dialect) over the input tables registered under their own names. RE2 needs
# the same explicit classes as the cleaners: word = letters, numbers, '_'; space as below.

_SPACE_SQL = r"\t\n\x0B\f\r \p{Z}\x{1C}-\x{1F}\x{85}"
_WORD_SQL = r"\p{L}\p{N}_"


def _comment_sql(expr: str) -> str:
    return "SELECT id, " + expr.replace("{c}", "body") + " AS text FROM reddit_comments"


TEXT_REMOVE_LINKS_SQL = _comment_sql(
    "trim(regexp_replace(regexp_replace({c}, 'http[^" + _SPACE_SQL + "]+', '', 'g'), "
    "'bit[^\\n]ly/[^" + _SPACE_SQL + "]+', '', 'g'), '[link]')"
)
TEXT_STRIP_HTML_SQL = _comment_sql("regexp_replace({c}, '<[^>\\n]*>', '', 'g')")
TEXT_REMOVE_UNDERSCORES_SQL = _comment_sql("replace({c}, '_', '')")
TEXT_STRIP_PUNCTUATION_SQL = _comment_sql("regexp_replace({c}, '[^" + _WORD_SQL + _SPACE_SQL + "]', ' ', 'g')")
TEXT_REMOVE_HASHTAGS_SQL = _comment_sql("regexp_replace({c}, '#[" + _WORD_SQL + "]+', '', 'g')")
TEXT_REMOVE_REDDIT_USERS_SQL = _comment_sql("regexp_replace({c}, 'u/[A-Za-z][A-Za-z0-9_-]+', '', 'g')")
TEXT_ASCII_ONLY_SQL = _comment_sql("regexp_replace({c}, '[^\\x{00}-\\x{7F}]', '', 'g')")
TEXT_BLANK_KEYWORD_SQL = _comment_sql("replace({c}, '&gt', ' ')")
TEXT_REMOVE_MENTIONS_SQL = (
    "SELECT tweet_id, regexp_replace(description, '@[A-Za-z][A-Za-z0-9_-]+', '', 'g') AS text FROM tweets"
)
TWEET_HASHTAGS_SQL = f"SELECT tweet_id, regexp_extract_all(description, '#([{_WORD_SQL}]+)', 1) AS hashtags FROM tweets"
HASHTAG_COUNTS_SQL = f"""
WITH tags AS (
  SELECT row_number() OVER () AS r, unnest(regexp_extract_all(description, '#([{_WORD_SQL}]+)', 1)) AS tag FROM tweets)
SELECT lower(tag) AS hashtag, count(*) AS n, count(DISTINCT r) AS n_posts FROM tags GROUP BY lower(tag)
"""
_KEYWORDS_SQL = (
    "(contains(body, 'micro-plastic') OR contains(body, 'microplastic') OR contains(body, 'Microplastic') "
    "OR contains(body, 'Micro-plastic')) AND (contains(body, 'ocean') OR contains(body, 'lake') "
    "OR contains(body, 'water') OR contains(body, 'Ocean') OR contains(body, 'Lake') OR contains(body, 'Water'))"
)
KEYWORD_FILTER_COMMENTS_SQL = f"SELECT id, subreddit_name, body FROM reddit_comments WHERE {_KEYWORDS_SQL}"
KEYWORD_MATCH_COUNTS_SQL = (
    f"SELECT count(body) AS n_body, count(subreddit_name) AS n_subreddit_name FROM reddit_comments WHERE {_KEYWORDS_SQL}"
)
STREAM_KEYWORD_COMMENTS_SQL = KEYWORD_FILTER_COMMENTS_SQL
LATEST_COMMENT_PER_ID_SQL = """
SELECT type, id, subreddit_id, subreddit_name, subreddit_nsfw, created_utc, permalink, body, score FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY created_utc DESC NULLS LAST, score DESC NULLS LAST,
    body DESC NULLS LAST, type DESC NULLS LAST, subreddit_id DESC NULLS LAST, subreddit_name DESC NULLS LAST,
    subreddit_nsfw DESC NULLS LAST, permalink DESC NULLS LAST) AS rn
  FROM reddit_comments) WHERE rn = 1
"""
COMMENT_TABLE_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, '{t}' AS data_type, count({c}) AS non_null, count(*) AS total_rows, "
    f"9 AS total_columns FROM reddit_comments"
    for c, t in [("type", "string"), ("id", "string"), ("subreddit_id", "string"), ("subreddit_name", "string"),
                 ("subreddit_nsfw", "boolean"), ("created_utc", "bigint"), ("permalink", "string"), ("body", "string"),
                 ("score", "bigint")]
)
