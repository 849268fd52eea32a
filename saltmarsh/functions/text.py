"""Column functions that clean post and comment text.

Each cleaner maps a string Column to a string Column (``extract_hashtags`` to an array) and stays
inside Spark's JVM expressions, so cleaning fuses into the scan with no Python in the loop. NULL in
gives NULL out.

Java's ``\\w`` and ``\\s`` are ASCII-only while the cleaners mean Unicode, so the character classes
are spelled out: a word character is a Unicode letter, a Unicode number or ``_``; white space is
Java's ASCII white space, the Unicode separators (``\\p{Z}``), the information separators
U+001C-U+001F and NEL U+0085. Java's ``.`` also stops at ``\\r``, so "any character but newline" is
written ``[^\\n]``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"\p{L}\p{N}_"
SPACE = r"\s\p{Z}\x{1C}-\x{1F}\x{85}"

# Characters stripped from both ends after link removal: the set of the characters of "[link]".
LINK_EDGE_CHARS = "[link]"
# Literal blanked out of comment text: an HTML entity whose ';' was already lost.
TRUNCATED_GT = "&gt"

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lowercase(c: str | Column) -> Column:
    """Unicode lower case (one character may become several, as the standard mapping says)."""
    return F.lower(_c(c))


def remove_links(c: str | Column, strip_edges: bool = True) -> Column:
    """Delete ``http...`` and ``bit?ly/...`` runs up to white space; optionally strip the characters
    ``[``, ``l``, ``i``, ``n``, ``k``, ``]`` from both ends (a character set, not the word)."""
    out = F.regexp_replace(_c(c), f"http[^{SPACE}]+", "")
    out = F.regexp_replace(out, f"bit[^\\n]ly/[^{SPACE}]+", "")
    if strip_edges:
        out = F.btrim(out, F.lit(LINK_EDGE_CHARS))
    return out


def strip_html(c: str | Column) -> Column:
    """Delete each ``<`` up to the first ``>`` on the same line; escaped entities stay."""
    return F.regexp_replace(_c(c), r"<[^>\n]*>", "")


def remove_underscores(c: str | Column) -> Column:
    """Delete every underscore, joining its neighbours."""
    return F.translate(_c(c), "_", "")


def strip_punctuation(c: str | Column) -> Column:
    """Replace each character that is neither a word character nor white space with one space."""
    return F.regexp_replace(_c(c), f"[^{WORD}{SPACE}]", " ")


def remove_hashtags(c: str | Column) -> Column:
    """Delete each ``#`` together with the word that follows it."""
    return F.regexp_replace(_c(c), f"#[{WORD}]+", "")


def extract_hashtags(c: str | Column) -> Column:
    """The words that directly follow a ``#``, left to right, repeats kept (an empty array if none)."""
    return F.regexp_extract_all(_c(c), F.lit(f"#([{WORD}]+)"), 1)


def remove_reddit_users(c: str | Column) -> Column:
    """Delete ``u/name`` references; there is no left boundary, so ``you/they`` becomes ``yo``."""
    return F.regexp_replace(_c(c), r"u/[A-Za-z][A-Za-z0-9_-]+", "")


def remove_mentions(c: str | Column) -> Column:
    """Delete ``@name`` mentions; there is no left boundary, so e-mail domains lose their first part."""
    return F.regexp_replace(_c(c), r"@[A-Za-z][A-Za-z0-9_-]+", "")


def ascii_only(c: str | Column) -> Column:
    """Delete every code point from U+0080 up."""
    return F.regexp_replace(_c(c), r"[^\x{00}-\x{7F}]", "")


def blank_keyword(c: str | Column, kw: str = TRUNCATED_GT) -> Column:
    """Replace each non-overlapping occurrence of the literal ``kw`` with one space."""
    return F.replace(_c(c), F.lit(kw), F.lit(" "))


def ascii_lowercase(c: str | Column) -> Column:
    """Lower-case the ASCII letters A-Z only; every other character is unchanged."""
    return F.translate(_c(c), ASCII_UPPER, ASCII_LOWER)


@dataclass(frozen=True)
class EmojiTable:
    """The emoji to recognise and their names, compiled into one alternation (longest first)."""

    names: dict

    @property
    def pattern(self) -> str:
        ordered = sorted(self.names, key=lambda e: (-len(e), e))
        if not ordered:
            return r"(?!)"  # matches nothing
        # The lookahead rejects most positions by one character, however long the table is.
        first = "".join(sorted({f"\\x{{{ord(e[0]):x}}}" for e in ordered}))
        return f"(?=[{first}])(?:" + "|".join(r"\Q" + e + r"\E" for e in ordered) + ")"

    def name_map(self) -> Column:
        items = []
        for emoji, name in sorted(self.names.items()):
            items += [F.lit(emoji), F.lit(name)]
        return F.create_map(*items) if items else F.create_map().cast("map<string,string>")


def emoji_table(emoji_names: DataFrame) -> EmojiTable:
    """Load the emoji lookup (columns ``emoji``, ``name``) as an :class:`EmojiTable`.

    Names lose ``,`` and ``:`` and their words are joined with ``_`` on the cluster; the lookup, whose
    size Unicode bounds (a few thousand emoji), is then fetched and compiled into the expressions.
    """
    words = F.split(F.btrim(F.translate(F.col("name"), ",:", "")), f"[{SPACE}]+")
    shaped = emoji_names.where(F.col("emoji").isNotNull() & (F.col("emoji") != "")).select(
        "emoji", F.array_join(F.filter(words, lambda w: w != ""), "_").alias("token")
    )
    return EmojiTable({r["emoji"]: r["token"] or "" for r in shaped.collect()})


def remove_emoji(c: str | Column, emoji: EmojiTable) -> Column:
    """Replace each emoji of the table with one space, preferring the longest emoji at a position."""
    return F.regexp_replace(_c(c), emoji.pattern, " ")


def emoji_to_text(c: str | Column, emoji: EmojiTable) -> Column:
    """Replace each emoji of the table with its underscore-joined name, without added spaces."""
    col = _c(c)
    pieces = F.split(col, emoji.pattern, -1)
    names = F.transform(F.regexp_extract_all(col, F.lit(emoji.pattern), 0), lambda m: F.try_element_at(emoji.name_map(), m))
    return F.array_join(F.zip_with(pieces, names, lambda p, n: F.concat(F.coalesce(p, F.lit("")), F.coalesce(n, F.lit("")))), "")


def clean_for_sentiment(c: str | Column, emoji: EmojiTable) -> Column:
    """Lower case, links removed (edges stripped), tags stripped, emoji removed; punctuation stays."""
    return remove_emoji(strip_html(remove_links(lowercase(c), strip_edges=True)), emoji)


def clean_reddit_terms(c: str | Column, emoji: EmojiTable) -> Column:
    """Further cleaning of sentiment-cleaned comment text for term counting.

    Leaves only word characters other than ``_`` and white space.
    """
    out = blank_keyword(lowercase(c), TRUNCATED_GT)
    out = strip_html(remove_links(out, strip_edges=False))
    out = remove_emoji(remove_reddit_users(out), emoji)
    return remove_underscores(strip_punctuation(out))


def clean_tweet_terms(c: str | Column, emoji: EmojiTable) -> Column:
    """Cleaning of post text for term counting: links, tags, hashtags, mentions, emoji, punctuation."""
    out = strip_html(remove_links(lowercase(c), strip_edges=False))
    out = remove_mentions(remove_hashtags(blank_keyword(out, TRUNCATED_GT)))
    out = strip_punctuation(remove_emoji(out, emoji))
    return remove_underscores(out)
