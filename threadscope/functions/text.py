"""Tokenizers and text normalizers for message bodies and titles.

Three tokenizers exist on purpose, because the statistics they feed were defined apart:

* message words (word counts, lengths): signature cut, lower-cased, ``! - ? , ; ( ) *``
  become spaces, periods are deleted, and markup tokens are dropped;
* lexicon words (negative-word counts): signature cut and lower-cased only, so punctuation
  stays attached (``stupid!`` is no hit);
* title words (topic statistics): lower-cased title only.

"White space" is the Unicode set (the characters Python's ``str.isspace`` accepts), so a
no-break space separates words too. Lower-casing is Unicode's full mapping
(``İ`` becomes ``i`` plus U+0307), which is what Spark's ``lower`` does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's str.isspace defines it, as a regex character class
# (Java and RE2 both read \x{...}).
WHITESPACE_CLASS = (r"[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
                    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")
TOKEN_PATTERN = "[^" + WHITESPACE_CLASS[1:] + "+"

SIGNATURE_DELIMITER = "---"

# characters the message tokenizer turns into spaces
MESSAGE_PUNCTUATION = "!-?,;()*"
# markup tokens the message tokenizer drops (after splitting, '<br />' is '<br' and '/>')
MARKUP_TOKENS = ["<br", "/>", "<br />", "<b>", "</b>", "<i>", "</i>", "<p>", "</p>"]

# default negative-word lexicon
DEFAULT_LEXICON = ["stupid", "dumb", "terrible", "sucks", "suck", "awful", "worst", "crap",
                   "bastard", "hate"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cut_signature(body, delimiter: str = SIGNATURE_DELIMITER) -> Column:
    """Text before the first delimiter; the whole text when there is none."""
    return F.substring_index(_col(body), delimiter, 1)


def signature_text(body, delimiter: str = SIGNATURE_DELIMITER) -> Column:
    """Text after the first delimiter, trimmed of white space; null when there is none or empty."""
    body = _col(body)
    pos = F.instr(body, delimiter)
    tail = F.when(pos > 0, F.substr(body, pos + F.lit(len(delimiter))))
    trimmed = F.regexp_replace(tail, f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")
    return F.when(F.length(trimmed) > 0, trimmed)


def whitespace_tokens(text) -> Column:
    """Maximal runs of non-white-space characters, in order."""
    return F.regexp_extract_all(_col(text), F.lit(TOKEN_PATTERN), 0)


def message_text(body) -> Column:
    """Signature cut, lower-cased, punctuation to spaces, periods deleted."""
    to = " " * len(MESSAGE_PUNCTUATION)
    return F.translate(F.lower(cut_signature(body)), MESSAGE_PUNCTUATION + ".", to)


def message_words(body) -> Column:
    """Array of the words the message statistics count."""
    junk = F.array(*[F.lit(t) for t in MARKUP_TOKENS])
    return F.filter(whitespace_tokens(message_text(body)), lambda w: ~F.array_contains(junk, w))


def message_length(body) -> Column:
    """Sum of (code points + 1) over message words, plus the periods deleted; 0 when empty."""
    cut = cut_signature(body)
    words = message_words(body)
    word_part = F.aggregate(words, F.lit(0).cast("long"),
                            lambda acc, w: acc + F.length(w).cast("long") + 1)
    periods = (F.length(cut) - F.length(F.replace(cut, F.lit("."), F.lit("")))).cast("long")
    return word_part + periods


def lexicon_text_tokens(body) -> Column:
    """Tokens the lexicon is matched against: signature cut, lower-cased, white-space split."""
    return whitespace_tokens(F.lower(cut_signature(body)))


def title_words(title) -> Column:
    """Lower-cased title split on white space; punctuation stays."""
    return whitespace_tokens(F.lower(_col(title)))


# ---- the same definitions as DuckDB SQL text, for the SQL statements of the results ----

def duck_lower(sql: str) -> str:
    """DuckDB's lower maps 'İ' to a bare 'i'; apply Unicode's full mapping first."""
    return f"lower(replace({sql}, 'İ', 'i' || chr(775)))"


def duck_cut(sql: str) -> str:
    return f"split_part({sql}, '{SIGNATURE_DELIMITER}', 1)"


def duck_tokens(sql: str) -> str:
    return f"regexp_extract_all({sql}, '{TOKEN_PATTERN}')"


def duck_message_words(body_sql: str) -> str:
    junk = ", ".join("'" + t + "'" for t in MARKUP_TOKENS)
    text = f"translate({duck_lower(duck_cut(body_sql))}, '{MESSAGE_PUNCTUATION}.', '{' ' * len(MESSAGE_PUNCTUATION)}')"
    return f"list_filter({duck_tokens(text)}, lambda w: w NOT IN ({junk}))"


def duck_message_length(body_sql: str) -> str:
    cut = duck_cut(body_sql)
    words = duck_message_words(body_sql)
    return (f"(CAST(coalesce(list_sum(list_transform({words}, lambda w: length(w) + 1)), 0) AS BIGINT)"
            f" + CAST(length({cut}) - length(replace({cut}, '.', '')) AS BIGINT))")


def duck_lexicon_tokens(body_sql: str) -> str:
    return duck_tokens(duck_lower(duck_cut(body_sql)))
