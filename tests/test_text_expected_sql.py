"""Comment, post and roster queries against DuckDB SQL stating their expected results."""

from __future__ import annotations

import pytest

from saltmarsh.plans import roster, social

from table_checks import assert_same_rows, folder

CASES = [
    (social, "text_remove_links", social.TEXT_REMOVE_LINKS_SQL, ["reddit_comments"]),
    (social, "text_strip_html", social.TEXT_STRIP_HTML_SQL, ["reddit_comments"]),
    (social, "text_remove_underscores", social.TEXT_REMOVE_UNDERSCORES_SQL, ["reddit_comments"]),
    (social, "text_strip_punctuation", social.TEXT_STRIP_PUNCTUATION_SQL, ["reddit_comments"]),
    (social, "text_remove_hashtags", social.TEXT_REMOVE_HASHTAGS_SQL, ["reddit_comments"]),
    (social, "text_remove_reddit_users", social.TEXT_REMOVE_REDDIT_USERS_SQL, ["reddit_comments"]),
    (social, "text_ascii_only", social.TEXT_ASCII_ONLY_SQL, ["reddit_comments"]),
    (social, "text_blank_keyword", social.TEXT_BLANK_KEYWORD_SQL, ["reddit_comments"]),
    (social, "text_remove_mentions", social.TEXT_REMOVE_MENTIONS_SQL, ["tweets"]),
    (social, "tweet_hashtags", social.TWEET_HASHTAGS_SQL, ["tweets"]),
    (social, "hashtag_counts", social.HASHTAG_COUNTS_SQL, ["tweets"]),
    (social, "keyword_filter_comments", social.KEYWORD_FILTER_COMMENTS_SQL, ["reddit_comments"]),
    (social, "keyword_match_counts", social.KEYWORD_MATCH_COUNTS_SQL, ["reddit_comments"]),
    (social, "latest_comment_per_id", social.LATEST_COMMENT_PER_ID_SQL, ["reddit_comments"]),
    (social, "comment_table_profile", social.COMMENT_TABLE_PROFILE_SQL, ["reddit_comments"]),
    (roster, "clean_roster", roster.CLEAN_ROSTER_SQL, ["roster_lines"]),
    (roster, "parse_roster", roster.PARSE_ROSTER_SQL, ["roster_lines"]),
    (roster, "derive_usernames", roster.DERIVE_USERNAMES_SQL, ["roster_lines"]),
    (roster, "roster_count", roster.ROSTER_COUNT_SQL, ["roster_lines"]),
    (roster, "roster_duplicate_lines", roster.ROSTER_DUPLICATE_LINES_SQL, ["roster_lines"]),
    (roster, "roster_adjacent_duplicates", roster.ROSTER_ADJACENT_DUPLICATES_SQL, ["roster_lines"]),
    (roster, "username_collisions", roster.USERNAME_COLLISIONS_SQL, ["roster_lines"]),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,name,sql,tables", CASES, ids=[c[1] for c in CASES])
def test_matches_expected_sql(spark, scale, module, name, sql, tables):
    df = getattr(module, name)(spark, folder(scale))
    assert_same_rows(df, sql, folder(scale), tables)
