"""Column expressions for the short-text chain.

The chain is: lower-case (Unicode default mapping), delete every Unicode
punctuation character (general category P) without leaving a space, split at
every character that is not an ASCII letter, digit or underscore, drop empty
tokens, and drop English stop words ignoring case.  Deleting punctuation
first means ``don't`` becomes ``dont`` and survives the stop-word filter, and
because the split is ASCII-only ``naive`` spelt with a diaeresis falls apart
into two tokens.  A NULL text is treated as empty.

All steps are built-in SQL functions, so they run inside whole-stage code
generation in batch and streaming plans alike.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's default English stop-word list (StopWordsRemover "english"), 181 words, in its own order.
STOP_WORDS = (
    "i", "me", "my", "myself", "we", "our", "ours", "ourselves", "you", "your",
    "yours", "yourself", "yourselves", "he", "him", "his", "himself", "she", "her", "hers",
    "herself", "it", "its", "itself", "they", "them", "their", "theirs", "themselves", "what",
    "which", "who", "whom", "this", "that", "these", "those", "am", "is", "are",
    "was", "were", "be", "been", "being", "have", "has", "had", "having", "do",
    "does", "did", "doing", "a", "an", "the", "and", "but", "if", "or",
    "because", "as", "until", "while", "of", "at", "by", "for", "with", "about",
    "against", "between", "into", "through", "during", "before", "after", "above", "below", "to",
    "from", "up", "down", "in", "out", "on", "off", "over", "under", "again",
    "further", "then", "once", "here", "there", "when", "where", "why", "how", "all",
    "any", "both", "each", "few", "more", "most", "other", "some", "such", "no",
    "nor", "not", "only", "own", "same", "so", "than", "too", "very", "s",
    "t", "can", "will", "just", "don", "should", "now", "i'll", "you'll", "he'll",
    "she'll", "we'll", "they'll", "i'd", "you'd", "he'd", "she'd", "we'd", "they'd", "i'm",
    "you're", "he's", "she's", "it's", "we're", "they're", "i've", "we've", "you've", "they've",
    "isn't", "aren't", "wasn't", "weren't", "haven't", "hasn't", "hadn't", "don't", "doesn't", "didn't",
    "won't", "wouldn't", "shan't", "shouldn't", "mustn't", "can't", "couldn't", "cannot", "could", "here's",
    "how's", "let's", "ought", "that's", "there's", "what's", "when's", "where's", "who's", "why's",
    "would",
)

PUNCTUATION_PATTERN = r"\pP"
SPLIT_PATTERN = r"\W"
WHITESPACE_RUN_PATTERN = r"\s+"
HASHTAG_PATTERN = r"#([\p{L}\p{Nd}_]+)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lowercase(c: str | Column) -> Column:
    """Unicode default lower-case mapping."""
    return F.lower(_col(c))


def strip_punctuation(c: str | Column) -> Column:
    """Delete every Unicode punctuation character (category P), leaving no space."""
    return F.regexp_replace(_col(c), PUNCTUATION_PATTERN, "")


def clean_text(c: str | Column) -> Column:
    """Lower-case and delete Unicode punctuation; NULL becomes the empty string."""
    return strip_punctuation(lowercase(F.coalesce(_col(c), F.lit(""))))


def normalise_text(c: str | Column) -> Column:
    """``clean_text`` with white-space runs collapsed to one space and trimmed.

    Used to find copies of one text posted under many ids.
    """
    collapsed = F.regexp_replace(clean_text(c), WHITESPACE_RUN_PATTERN, " ")
    return F.regexp_replace(collapsed, r"^ | $", "")


def hashtags(c: str | Column) -> Column:
    """The distinct lower-cased tags of a text in order: letters, digits and underscores right behind a '#'."""
    return F.array_sort(F.array_distinct(F.regexp_extract_all(lowercase(c), F.lit(HASHTAG_PATTERN), 1)))


def split_tokens(cleaned: str | Column, pattern: str = SPLIT_PATTERN) -> Column:
    """Lower-case, split at ``pattern`` (non-word ASCII by default), drop empty tokens."""
    parts = F.split(F.lower(_col(cleaned)), pattern)
    return F.filter(parts, lambda t: t != F.lit(""))


def drop_stop_words(tokens: str | Column, words: tuple[str, ...] = STOP_WORDS,
                    tokens_lowercase: bool = False) -> Column:
    """Remove tokens equal, ignoring case, to a stop word; order and repeats are kept.

    ``tokens_lowercase`` skips lower-casing each token when the tokens are
    known to be lower-case already (as ``split_tokens`` leaves them).
    """
    lowered = tuple(w.lower() for w in words)
    if tokens_lowercase:
        return F.filter(_col(tokens), lambda t: ~t.isin(*lowered))
    return F.filter(_col(tokens), lambda t: ~F.lower(t).isin(*lowered))


def text_tokens(c: str | Column, words: tuple[str, ...] = STOP_WORDS) -> Column:
    """The whole chain, raw text to the array of kept tokens."""
    return drop_stop_words(split_tokens(clean_text(c)), words, tokens_lowercase=True)
