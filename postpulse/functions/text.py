"""Text cleaning rules for post text.

Eight rules, applied in this order by :func:`clean_text`:

1. mentions   - delete '@' and the ASCII word characters after it
2. urls       - delete http:// and https:// links by a fixed, permissive grammar
3. emoticons  - delete ASCII emoticons such as :-) ;P =D
4. punctuation- delete 24 punctuation characters
5. hash signs - delete '#', keeping the tag word
6. newlines   - replace each line feed by a space
7. joiners    - delete hyphens, slashes, ASCII apostrophes, doubled <br /> tags
                and colon-plus-character pairs
8. numbers    - delete stand-alone ASCII digit runs

Nothing is trimmed, case-folded or collapsed; null stays null.

Every rule is a native Spark expression (``regexp_replace`` / ``translate``).
The link pattern repeats groups, and Java's regex engine recurses
once per repetition: a few thousand repetitions in one text overflow an
executor thread's stack. Texts longer than :data:`JVM_SAFE_LENGTH` characters
(a fraction of a percent of posts) are therefore cleaned by an Arrow-batched
pandas UDF running the same patterns on Python's non-recursive regex engine;
all other rows never leave the JVM.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

import pandas as pd
import regex as pyregex
from pyspark.sql import Column
from pyspark.sql import functions as F

# Regular expressions of the cleaning rules, in Java syntax. In Java (without
# UNICODE_CHARACTER_CLASS) \w is [A-Za-z0-9_] and \s is [ \t\n\x0B\f\r].
MENTION_PATTERN = r"@\w*"
# The look-ahead ends the search at once where no link can follow, such as in long white space.
URL_PATTERN = r"https?://(?=[\s./]*[\w\-])\s*(?:www\.\s*)?(?:[\w\s]+\.)*(?:[\w\-\s]+/)*[\w\-]+(?:\??[\w\s]*=\s*[\w%&]*)*"
EMOTICON_PATTERN = r"(\s?:X|:|;|=)(?:-)?(?:\)+|\(|O|D|P|S|\\|\/\s){1,}+"
JOINER_PATTERN = r"(<br\s/><br\s/?)|(-)|(/)|(\')|(:)."
# A digit run whose neighbours are not word characters (letters or digits of
# any script, or '_'); the text's ends count as non-word.
NUMBER_PATTERN = r"(?<![\p{L}\p{Nd}_])[0-9]+(?![\p{L}\p{Nd}_])"

# The 24 punctuation characters deleted by the punctuation rule.
PUNCTUATION = "._«»;:!?,\"“”’|()[]%$><{}"
HASH_SIGN = "#"
LINE_FEED = "\n"

# Longest text (in characters) cleaned by the JVM patterns; see module doc.
JVM_SAFE_LENGTH = 1000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _once(value: Column, rule: Callable[[Column], Column]) -> Column:
    """``rule`` of ``value``, which is computed once. The rules name their text several
    times, and within a CASE branch Spark would compute it anew each time."""
    return F.get(F.transform(F.array(value), rule), F.lit(0))


# --- single rules as Spark column expressions ------------------------------


def strip_mentions(text: Column | str) -> Column:
    t = _col(text)
    # A mention needs '@': texts without one skip the regex (a byte search).
    return F.when(F.instr(t, "@") > 0, F.regexp_replace(t, MENTION_PATTERN, "")).otherwise(t)


def _urls_jvm(t: Column) -> Column:
    # A link needs "http": texts without it skip the regex (a byte search).
    return F.when(F.instr(t, "http") > 0, F.regexp_replace(t, URL_PATTERN, "")).otherwise(t)


def _emoticons_jvm(t: Column) -> Column:
    # An emoticon needs ':', ';' or '=' for its eyes.
    eyes = (F.instr(t, ":") > 0) | (F.instr(t, ";") > 0) | (F.instr(t, "=") > 0)
    return F.when(eyes, F.regexp_replace(t, EMOTICON_PATTERN, "")).otherwise(t)


def strip_urls(text: Column | str) -> Column:
    t = _col(text)
    return _guarded(t, _urls_jvm(t), _strip_urls_long)


def strip_emoticons(text: Column | str) -> Column:
    return _emoticons_jvm(_col(text))


def strip_punctuation(text: Column | str) -> Column:
    return F.translate(_col(text), PUNCTUATION, "")


def strip_hash_signs(text: Column | str) -> Column:
    return F.translate(_col(text), HASH_SIGN, "")


def flatten_newlines(text: Column | str) -> Column:
    return F.translate(_col(text), LINE_FEED, " ")


def strip_joiners(text: Column | str) -> Column:
    return F.regexp_replace(_col(text), JOINER_PATTERN, "")


def strip_numbers(text: Column | str) -> Column:
    return F.regexp_replace(_col(text), NUMBER_PATTERN, "")


def clean_text(text: Column | str) -> Column:
    """All eight rules in order, as one expression.

    After the punctuation rule has removed ':', '<' and '>', the joiner rule can
    only delete '-', '/' and the ASCII apostrophe, so rules 4 to 7 are one
    character-level ``translate`` (line feed to space, the rest deleted).
    """
    t = _col(text)
    t1 = strip_mentions(t)
    t2 = _once(t1, _urls_jvm)
    t3 = _once(t2, _emoticons_jvm)
    t7 = F.translate(t3, LINE_FEED + PUNCTUATION + HASH_SIGN + "-/'", " ")
    jvm = strip_numbers(t7)
    return _guarded(t, jvm, _clean_text_long)


# --- long-text path ----------------------------------------------------------


def _guarded(text: Column, jvm_expr: Column, long_udf) -> Column:
    is_long = F.length(text) > JVM_SAFE_LENGTH
    return F.when(is_long, long_udf(F.when(is_long, text))).otherwise(jvm_expr)


@functools.lru_cache(maxsize=None)
def _py_patterns():
    ascii_ = pyregex.ASCII | pyregex.VERSION0
    # Java's '.' excludes LF, CR, U+0085, U+2028 and U+2029; Python's only LF.
    joiner = JOINER_PATTERN[:-1] + "[^\n\r\u0085\u2028\u2029]"
    return {
        "mention": pyregex.compile(MENTION_PATTERN, ascii_),
        "url": pyregex.compile(URL_PATTERN, ascii_),
        "emoticon": pyregex.compile(EMOTICON_PATTERN, ascii_),
        "joiner": pyregex.compile(joiner, ascii_),
        "number": pyregex.compile(NUMBER_PATTERN, pyregex.VERSION0),
        "punct": str.maketrans("", "", PUNCTUATION),
        "hash": str.maketrans("", "", HASH_SIGN),
        "lf": str.maketrans(LINE_FEED, " "),
    }


def clean_text_py(s: str | None) -> str | None:
    """The eight rules on one Python string (used for long texts and tests)."""
    if s is None:
        return None
    p = _py_patterns()
    s = p["mention"].sub("", s)
    s = p["url"].sub("", s)
    s = p["emoticon"].sub("", s)
    s = s.translate(p["punct"]).translate(p["hash"]).translate(p["lf"])
    s = p["joiner"].sub("", s)
    return p["number"].sub("", s)


def _map_strings(texts: pd.Series, fn) -> pd.Series:
    return texts.map(lambda s: None if s is None else fn(s))


def _strip_with(name: str):
    pat = _py_patterns()[name]
    return lambda s: pat.sub("", s)


@functools.lru_cache(maxsize=None)
def _long_udf(kind: str):
    """Arrow-batched UDF applying one Python-side rule (created on first use,
    when a session exists)."""
    fn = clean_text_py if kind == "clean" else _strip_with(kind)

    @F.pandas_udf("string")
    def apply(texts: pd.Series) -> pd.Series:
        return _map_strings(texts, fn)

    return apply


def _clean_text_long(c: Column) -> Column:
    return _long_udf("clean")(c)


def _strip_urls_long(c: Column) -> Column:
    return _long_udf("url")(c)



# The single rules by name, in the order clean_text applies them.
RULES = {
    "strip_mentions": strip_mentions,
    "strip_urls": strip_urls,
    "strip_emoticons": strip_emoticons,
    "strip_punctuation": strip_punctuation,
    "strip_hash_signs": strip_hash_signs,
    "flatten_newlines": flatten_newlines,
    "strip_joiners": strip_joiners,
    "strip_numbers": strip_numbers,
}
