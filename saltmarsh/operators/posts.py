"""Comment and post operators: keyword filtering, counts, hashtags, deduplication and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import extract_hashtags
from .keys import lookup_join
from .sentiment import label_sentiment

# Keyword groups of the microplastics study: a body must contain a term of every group, as plain
# case-sensitive substrings.
MICROPLASTIC_TERMS = ("micro-plastic", "microplastic", "Microplastic", "Micro-plastic")
WATER_TERMS = ("ocean", "lake", "water", "Ocean", "Lake", "Water")
KEYWORD_GROUPS = (MICROPLASTIC_TERMS, WATER_TERMS)


def keyword_condition(col: str, groups=KEYWORD_GROUPS):
    """Column condition: ``col`` contains at least one term of every group (NULL never matches)."""
    cond = None
    for group in groups:
        any_term = None
        for term in group:
            hit = F.col(col).contains(term)
            any_term = hit if any_term is None else (any_term | hit)
        cond = any_term if cond is None else (cond & any_term)
    return F.coalesce(cond, F.lit(False))


def keyword_filter(df: DataFrame, col: str = "body", groups=KEYWORD_GROUPS,
                   keep: tuple[str, ...] = ("id", "subreddit_name", "body")) -> DataFrame:
    """Rows whose ``col`` mentions a term of every keyword group; repeats stay."""
    return df.where(keyword_condition(col, groups)).select(*keep)


def keyword_match_counts(df: DataFrame, col: str = "body", groups=KEYWORD_GROUPS) -> DataFrame:
    """Non-NULL bodies and forum names among the keyword matches."""
    return keyword_filter(df, col, groups).agg(
        F.count("body").cast("bigint").alias("n_body"),
        F.count("subreddit_name").cast("bigint").alias("n_subreddit_name"),
    )


def latest_per_id(df: DataFrame, id_col: str = "id", order_cols=("created_utc", "score", "body")) -> DataFrame:
    """Keep the latest row per id: largest ``order_cols`` in turn, NULL lowest.

    The remaining columns break any further tie, so the kept row never depends on input order.
    ``max_by`` aggregates partially before the shuffle, so a much-repeated id does not pile up rows.
    """
    rest = [c for c in df.columns if c not in order_cols and c != id_col]
    ranking = []
    for c in list(order_cols) + rest:
        ranking += [F.col(c).isNotNull(), F.col(c)]
    row = F.struct(*[F.col(c) for c in df.columns])
    picked = df.groupBy(id_col).agg(F.max_by(row, F.struct(*ranking)).alias("_r"))
    return picked.select(*[F.col(f"_r.{c}").alias(c) for c in df.columns])


SCORE_COLUMNS = ("neg", "neu", "pos", "compound")


def attach_scores(posts: DataFrame, scores: DataFrame, id_col: str = "id",
                  keep: tuple[str, ...] = ("subreddit_name", "body"), score_rows: int | None = None) -> DataFrame:
    """Left-join a score table to posts on ``id_col`` and label each row by its compound score.

    Emits ``id, type, neg, neu, pos, compound`` and the ``keep`` columns, one row per post row: a post
    without a score keeps NULL scores and label. Scores are first reduced to one row per id (largest
    compound, then pos, neu, neg, NULL lowest), so an id repeated on both sides can never multiply
    rows, and the label comes from the same scores instead of a second join. The score table is
    broadcast only when its counted size is below the lookup limit; otherwise the join shuffles and
    adaptive execution splits a hot id.
    """
    one = latest_per_id(scores.select(id_col, *SCORE_COLUMNS), id_col, ("compound", "pos", "neu", "neg"))
    joined = lookup_join(posts.select(id_col, *keep), one, id_col, how="left", lookup_rows=score_rows)
    return label_sentiment(joined).select(id_col, "type", *SCORE_COLUMNS, *keep)


def hashtags(df: DataFrame, text_col: str = "description", key: str = "tweet_id") -> DataFrame:
    """Hashtag words of each row, in order, repeats kept; NULL text gives NULL."""
    return df.select(key, extract_hashtags(text_col).alias("hashtags"))


def hashtag_counts(df: DataFrame, text_col: str = "description") -> DataFrame:
    """Occurrences of each lower-cased hashtag and the number of rows holding it.

    Tags are exploded per row and counted with a row key, so both counts come from one aggregate
    over (tag, row) pairs, partially aggregated before the shuffle.
    """
    tags = df.select(F.monotonically_increasing_id().alias("_row"), F.explode(extract_hashtags(text_col)).alias("_tag"))
    per_row = tags.groupBy(F.lower("_tag").alias("hashtag"), "_row").agg(F.count(F.lit(1)).alias("_k"))
    return per_row.groupBy("hashtag").agg(
        F.sum("_k").cast("bigint").alias("n"), F.count(F.lit(1)).cast("bigint").alias("n_posts")
    )


def label_distribution(labelled: DataFrame, col: str = "type") -> DataFrame:
    """Count and share per label, ordered by label (the data of a pie chart)."""
    counts = labelled.groupBy(col).agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    # At most one row per label: the total is taken over this tiny table.
    total = F.sum("n").over(Window.partitionBy(F.lit(1)))
    return counts.select(col, "n", (F.col("n") / total).cast("double").alias("share")).orderBy(col)
