"""Tokenising review text with Spark's own string and array functions.

Both tokenisers are single expressions over one text column: ``split`` into
an array, then ``transform``/``filter`` higher-order functions per word. They
run inside the JVM, keep word order and repeats, and never ship rows to a
Python worker.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from fathom.functions.scalars import col_of

# Default stop list of the review cleaner: 155 common English function words,
# in the order the list has always been kept.
STOP_WORDS = (
    "a", "about", "above", "after", "again", "against", "all", "am", "an", "and", "any", "are",
    "arent", "as", "at",
    "be", "because", "been", "before", "being", "below", "between", "both", "but", "by",
    "can", "cant", "come", "could", "couldnt",
    "d", "did", "didn", "do", "does", "doesnt", "doing", "dont", "down", "during",
    "each",
    "few", "finally", "for", "from", "further",
    "had", "hadnt", "has", "hasnt", "have", "havent", "having", "he", "her", "here", "hers",
    "herself", "him", "himself", "his", "how",
    "i", "if", "in", "into", "is", "isnt", "it", "its", "itself",
    "just",
    "ll",
    "m", "me", "might", "more", "most", "must", "my", "myself",
    "no", "nor", "not", "now",
    "o", "of", "off", "on", "once", "only", "or", "other", "our", "ours", "ourselves", "out",
    "over", "own",
    "r", "re",
    "s", "said", "same", "she", "should", "shouldnt", "so", "some", "such",
    "t", "than", "that", "thats", "the", "their", "theirs", "them", "themselves", "then", "there",
    "these", "they", "this", "those", "through", "to", "too",
    "under", "until", "up",
    "very",
    "was", "wasnt", "we", "were", "werent", "what", "when", "where", "which", "while", "who",
    "whom", "why", "will", "with", "wont", "would",
    "y", "you", "your", "yours", "yourself", "yourselves",
)

# Runs of white space as Python's str.split() sees it: Unicode white space plus
# the information-separator controls U+001C to U+001F.
WORD_BREAK = r"(?U)[\s\x1c-\x1f]+"
MIN_WORD_LENGTH = 3


def review_text(c: str | Column) -> Column:
    """The review, or the empty string when it is missing."""
    return F.coalesce(col_of(c), F.lit(""))


def pieces(c: str | Column) -> Column:
    """The text split on runs of white space (an array of pieces)."""
    return F.split(review_text(c), WORD_BREAK)


def clean_word(piece: Column) -> Column:
    """A piece with every character that is not an ASCII letter or digit
    deleted, lower-cased."""
    return F.lower(F.regexp_replace(piece, "[^a-zA-Z0-9]", ""))


def is_content_word(word: Column, stopwords: Iterable[str] = STOP_WORDS,
                    min_len: int = MIN_WORD_LENGTH) -> Column:
    """A cleaned word is kept when it has at least ``min_len`` characters and
    is not a stop word."""
    stops = sorted({w.lower() for w in stopwords if len(w) >= min_len})
    return (F.length(word) >= min_len) & ~word.isin(*stops)


def clean_tokens(c: str | Column, stopwords: Iterable[str] = STOP_WORDS,
                 min_len: int = MIN_WORD_LENGTH) -> Column:
    """Ordered list of cleaned, lower-case content words of a text.

    Splits on runs of white space, deletes every character that is not an
    ASCII letter or digit from each piece, keeps pieces of at least ``min_len``
    characters whose lower-case form is not a stop word, and lower-cases them.
    """
    cleaned = F.transform(pieces(c), clean_word)
    return F.filter(cleaned, lambda w: is_content_word(w, stopwords, min_len))


def simple_tokens(c: str | Column) -> Column:
    """Lower-cased text split on runs of white space; punctuation stays attached
    and no empty token is produced."""
    parts = F.split(F.lower(review_text(c)), r"\s+")
    return F.filter(parts, lambda w: w != F.lit(""))
