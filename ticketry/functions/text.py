"""Column expressions for ticket text: cleaning, trimming, word counts and term extraction.

Everything here is a built-in Spark expression (regexes and higher-order functions), so it runs
inside whole-stage code generation with no Python worker.

Java's regex classes differ from Python's Unicode-aware ones, so the patterns spell the classes
out: a word character is a Unicode letter, number or underscore, and white space is Java's
Unicode white space plus U+001C..U+001F, which Python also treats as white space.
"""

from __future__ import annotations

import re
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketry import config

# Python-compatible character classes, for use under the (?U) flag.
WS = r"[\s\x1c-\x1f]"
NOT_WS = r"[^\s\x1c-\x1f]"
WORD = r"[\p{L}\p{N}_]"
DIGIT = r"\p{Nd}"
# A word boundary in Python's Unicode sense.
BOUNDARY = rf"(?:(?<={WORD})(?!{WORD})|(?<!{WORD})(?={WORD}))"

# Letters and digits without accents are listed first: Java looks them up in a bit set.
PLAIN = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789_"
MAIL_NAME = rf"[{PLAIN}.+\-\p{{L}}\p{{N}}]"

TOKEN_PATTERN = rf"[{PLAIN}\p{{L}}\p{{N}}]{{2,}}"


def _java_quote(text: str) -> str:
    return r"\Q" + text.replace(r"\E", r"\E\\E\Q") + r"\E"


def _sure_part(literal: str) -> str:
    """The longest part of a literal that is the same in every lower-cased text that it matches regardless of case.

    Dotted and dotless i, long s and the Kelvin sign match i, s and k.
    """
    return max(re.split(r"[isk]|[^\x00-\x7f]", literal.lower()), key=len)


def cleaning_rules(org_address: str = config.ORG_ADDRESS) -> list[tuple[str, str, tuple[str, ...]]]:
    """The ordered steps of the mail cleaner: a Java regex, its replacement, and strings.

    A lower-cased text without any of these strings has no match, so most rules need not be tried on most texts. Of a rule
    without strings, the regex looks at the next character before anything else. Names of mail addresses are tried only
    where they can begin: after another character or after the last match.
    """
    return [
        # 1. calendar invitations, across lines
        (r"(?isu)BEGIN:VCALENDAR.*?END:VCALENDAR", " ", (":vcalendar",)),
        # 2. inline image references
        (r"(?iu)\[cid:[^\]]*\]", " ", ("[c",)),
        # 3. disclaimer and external-sender warnings, to the end of the line
        (r"(?iu)(?:this (?:e-?mail|message) (?:is|was|comes from|originated from)[^\n]*"
         r"|attenzione[^\n]*mittente[^\n]*|disclaimer[^\n]*)", " ", ("th", "attenz", "cla")),
        # 4. the organisation's own web address, to the end of the line
        (r"(?iu)" + _java_quote(org_address) + r"[^\n]*", " ", (_sure_part(org_address),)),
        # 5. phone, fax and mobile lines
        (rf"(?iuU)(?=[ptfmc])(?:phone|tel|fax|mobile|cell){WS}*:?{WS}*[+{DIGIT}\s\x1c-\x1f().\-]{{6,}}", " ",
         ("phone", "tel", "fax", "mob", "cell")),
        # 6. street addresses: a street word at a word start and up to 60 more characters
        (rf"(?iuU)(?=[vpcsarb])(?<!{WORD})(?:via|viale|piazza|corso|str\.|street|avenue|ave\.?|road|rd\.?"
         r"|boulevard|blvd\.?)[^\n]{0,60}", " ", ()),
        # 7. e-mail addresses
        (rf"(?U)(?:\G|(?<!{MAIL_NAME})){MAIL_NAME}++@"
         r"[\p{L}\p{N}_.\-]+\.[\p{L}\p{N}_]+", " __email__ ", ("@",)),
        # 8. links
        (rf"(?iuU)(?:https?://|www\.){NOT_WS}+", " __url__ ", ("://", "www.")),
        # 9. remaining phone numbers (and ISO dates)
        (rf"(?U)(?=[+{DIGIT}]){BOUNDARY}[+{DIGIT}][{DIGIT}\s\x1c-\x1f().\-]{{7,}}{BOUNDARY}", " ", ()),
    ]


#: Control characters other than tab, line feed and carriage return.
CONTROL = r"[\x00-\x08\x0b\x0c\x0e-\x1f\x7f]"


def without_boilerplate(col: Column, org_address: str = config.ORG_ADDRESS) -> Column:
    """``clean_text`` without its last steps, which change letter case, white space and control characters but no ``tokens``."""
    def replaced(text: Column, lowered: Column, pattern: str, replacement: str, signs: tuple[str, ...]) -> Column:
        if not signs or not all(signs):
            return F.regexp_replace(text, pattern, replacement)
        # No rule joins what it leaves, so the signs of all rules can be looked for in the given text.
        possible = reduce(or_, [F.contains(lowered, F.lit(sign)) for sign in signs])
        # Inside the lambda the text has a name: it is computed once, not once per branch.
        return F.transform(F.array(text), lambda t: F.when(possible, F.regexp_replace(t, F.lit(pattern), F.lit(replacement))).otherwise(t))[0]

    def cleaned(lowered: Column) -> Column:
        out = col
        for pattern, replacement, signs in cleaning_rules(org_address):
            out = replaced(out, lowered, pattern, replacement, signs)
        return out

    return F.transform(F.array(F.lower(col)), cleaned)[0]


def is_blank(col: Column) -> Column:
    """True for null or for text made only of white space (Python's notion of it)."""
    return col.isNull() | col.rlike(rf"(?U)\A{WS}*\z")


def trim_ws(col: Column) -> Column:
    """Trim Unicode white space from both ends; a value of only spaces becomes ''."""
    return F.regexp_replace(col, rf"(?U)\A{WS}+|{WS}+\z", "")


def clean_text(col: Column, org_address: str = config.ORG_ADDRESS) -> Column:
    """Strip mail boilerplate, mask addresses and links, lower-case and squeeze white space.

    Null or blank input gives ''. Not idempotent: a second pass can remove more.
    """
    out = F.lower(F.regexp_replace(without_boilerplate(col, org_address), CONTROL, " "))
    # Every white-space run becomes one space, so a plain space trim finishes the job.
    out = F.trim(F.regexp_replace(out, rf"(?U){WS}+", " "))
    return F.when(is_blank(col), F.lit("")).otherwise(out)


def combine_text(subject: Column, symptom: Column, org_address: str = config.ORG_ADDRESS) -> Column:
    """Cleaned subject, one space, cleaned symptom, trimmed; null parts count as ''."""
    return F.trim(F.concat_ws(" ", clean_text(subject, org_address), clean_text(symptom, org_address)))


def word_count(col: Column) -> Column:
    """Number of maximal runs of non-white-space characters."""
    return F.regexp_count(col, F.lit(rf"(?U){NOT_WS}+"))


def tokens(col: Column) -> Column:
    """Lower-cased words of two or more letters, digits or underscores, in text order."""
    return F.regexp_extract_all(F.lower(F.coalesce(col, F.lit(""))), F.lit(TOKEN_PATTERN), 0)


def terms(t: Column) -> Column:
    """Unigrams followed by bigrams (neighbouring words joined by one space) of an array of ``tokens``."""
    n = F.greatest(F.size(t) - 1, F.lit(0))
    bigrams = F.zip_with(F.slice(t, 1, n), F.slice(t, 2, n), lambda a, b: F.concat(a, F.lit(" "), b))
    return F.concat(t, bigrams)


def with_term_counts(df: DataFrame, text: Column, out_col: str = "term_counts") -> DataFrame:
    """Add ``out_col``: array of struct(term, count), each distinct term of the text once.

    Counting happens inside the row (sort, then run lengths), so no shuffle is needed. Tokens,
    sorted terms and run starts are materialized as columns first, so the tokenizer runs once
    per row and the lambdas only read arrays. Explode the result with ``explode_outer``: a
    plain explode makes the optimizer infer a size filter that would inline the whole
    expression again.
    """
    tok, s, starts = "__tokens", "__sorted_terms", "__run_starts"
    df = df.withColumn(tok, tokens(text))
    t = F.col(tok)
    n = F.greatest(F.size(t) - 1, F.lit(0))
    bigrams = F.zip_with(F.slice(t, 1, n), F.slice(t, 2, n), lambda a, b: F.concat(a, F.lit(" "), b))
    df = df.withColumn(s, F.sort_array(F.concat(t, bigrams)))
    size = F.size(F.col(s))
    idx = F.when(size > 0, F.sequence(F.lit(0), size - 1)).otherwise(F.array().cast("array<int>"))
    df = df.withColumn(
        starts, F.filter(idx, lambda i: (i == 0) | (F.get(F.col(s), i) != F.get(F.col(s), i - 1)))
    )
    counts = F.transform(
        F.col(starts),
        lambda st, j: F.struct(
            F.get(F.col(s), st).alias("term"),
            (F.coalesce(F.get(F.col(starts), j + 1), size) - st).cast("long").alias("count"),
        ),
    )
    return df.withColumn(out_col, counts).drop(tok, s, starts)
