"""Scientific-name and file-name expressions.

Everything here returns a ``Column`` built from Spark's own functions, so the expressions stay
inside whole-stage code generation and never call into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A bracketed former name: '(=' then at least one character up to the next ')'.
SYNONYM_PATTERN = r"\(=([^)]+)\)"
# First two tokens split at Unicode whitespace, the whitespace between them kept.
SHORT_NAME_PATTERN = r"(?U)^\S+\s+\S+"
# Placeholder the catalogues use when a species has no common name.
NO_COMMON_NAME = "No common name"
# Connecting words that title case keeps in lower case unless they open the name.
SMALL_WORDS = ["a", "an", "and", "by", "for", "in", "of", "on", "or", "the", "to"]
# Characters that separate words for title case: space, hyphen, slash and brackets.
WORD_SEPARATORS = " -/()[]{}"

_SEPARATOR_CLASS = r"[ \-/()\[\]{}]"
_TOKEN_PATTERN = r"([^ \-/()\[\]{}]+|[ \-/()\[\]{}])"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_synonym(name) -> Column:
    """True when the name holds a non-empty '(=X)' group (null for a null name)."""
    return _col(name).rlike(SYNONYM_PATTERN)


def synonym_text(name) -> Column:
    """The X of the first '(=X)' group, or null."""
    return F.nullif(F.regexp_extract(_col(name), SYNONYM_PATTERN, 1), F.lit(""))


def first_token(name) -> Column:
    """Text before the first space (tokens split at U+0020 only)."""
    return F.substring_index(_col(name), " ", 1)


def last_token(name) -> Column:
    """Text after the last space."""
    return F.substring_index(_col(name), " ", -1)


def expand_synonyms(name) -> Column:
    """array<struct<variant int, name string>>: the names a catalogue entry stands for.

    'Genus (=Old) epithet' stands for 'Genus epithet' (variant 1) and 'Old epithet'
    (variant 2); only the first and last tokens are kept, so 'A (=B) c d' gives 'A d' and
    'B d'.  Any other value, null included, stands for itself as variant 1.
    """
    c = _col(name)
    last = last_token(c)
    expanded = F.array(
        F.struct(F.lit(1).alias("variant"), F.concat(first_token(c), F.lit(" "), last).alias("name")),
        F.struct(F.lit(2).alias("variant"), F.concat(synonym_text(c), F.lit(" "), last).alias("name")),
    )
    single = F.array(F.struct(F.lit(1).alias("variant"), c.alias("name")))
    return F.when(has_synonym(c), expanded).otherwise(single)


def short_name(name) -> Column:
    """First two whitespace-separated tokens; null for one token or leading whitespace."""
    return F.regexp_substr(_col(name), F.lit(SHORT_NAME_PATTERN))


def normal_form(name) -> Column:
    """Whitespace runs collapsed to one space, trimmed and lower-cased; null when empty."""
    collapsed = F.trim(F.regexp_replace(_col(name), r"(?U)\s+", " "))
    return F.nullif(F.lower(collapsed), F.lit(""))


def display_name(common, scientific) -> Column:
    """The common name, or the scientific name when it is missing or the placeholder."""
    c = _col(common)
    return F.when(c.isNull() | (c == F.lit(NO_COMMON_NAME)), _col(scientific)).otherwise(c)


def title_case(text) -> Column:
    """English title case.

    Words are split at spaces, hyphens, slashes and brackets, which are kept.  A word with an
    upper-case letter after its first character is kept as it is (acronyms, 'McCoy'); the
    connecting words in ``SMALL_WORDS`` are lower-cased unless they are the first word; every
    other word gets its first character upper-cased and the rest left alone.
    """
    tokens = F.regexp_extract_all(_col(text), F.lit(_TOKEN_PATTERN), 1)
    is_word = F.transform(tokens, lambda t: ~t.rlike("^" + _SEPARATOR_CLASS + "$"))
    first_word = F.array_position(is_word, True)
    small = F.array(*[F.lit(w) for w in SMALL_WORDS])

    def convert(t: Column, i: Column) -> Column:
        return (F.when(t.rlike("^" + _SEPARATOR_CLASS + "$"), t)
                .when(F.substring(t, 2, 1 << 30).rlike(r"\p{Lu}"), t)
                .when((i + 1 != first_word) & F.array_contains(small, F.lower(t)), F.lower(t))
                .otherwise(F.concat(F.upper(F.substring(t, 1, 1)), F.substring(t, 2, 1 << 30))))

    return F.array_join(F.transform(tokens, convert), "")


def file_slug(text) -> Column:
    """Export file stem: title case, then spaces and ASCII apostrophes removed."""
    return F.translate(title_case(text), " '", "")


def species_slug(common, scientific) -> Column:
    """File stem of a species from its first record's common name and its scientific name."""
    return file_slug(display_name(common, scientific))


def strip_extension(file_name, extension: str = ".shp") -> Column:
    """The file name without its extension, or null when it does not end with it."""
    c = _col(file_name)
    return F.when(c.endswith(extension), c.substr(F.lit(1), F.length(c) - len(extension)))


def output_path(folder: str, slug) -> Column:
    """'<folder>/<slug>.shp'."""
    return F.concat(F.lit(folder.rstrip("/") + "/"), _col(slug), F.lit(".shp"))


def whitespace_flags(name) -> dict[str, Column]:
    """Shape flags shared by the master and catalogue hygiene reports."""
    c = _col(name)
    return {
        "outer_space": c.rlike(r"(?U)^\s|\s$"),
        "odd_space": c.rlike(r"(?U)[^\S ]|\s\s"),
    }


def distinct_expansions(name) -> Column:
    """``expand_synonyms`` without repeated names ('A (=A) b' stands for 'A b' once, variant 1)."""
    arr = expand_synonyms(name)
    return F.filter(arr, lambda v, i: ~F.array_contains(
        F.transform(F.slice(arr, 1, i), lambda u: u["name"]), v["name"]) | v["name"].isNull())


def fold(name) -> Column:
    """Comparison form for spelling suggestions: Unicode whitespace trimmed, lower-cased."""
    return F.lower(F.regexp_replace(_col(name), r"(?U)^\s+|\s+$", ""))


def consonants(text) -> Column:
    """Text without the vowels a, e, i, o, u and without spaces.

    An edit of a text changes at most one character of what is left, so two texts within some
    number of edits of each other have consonants within as many.
    """
    return F.translate(_col(text), "aeiou ", "")


def _drop_each(texts: Column) -> Column:
    """Every string made by deleting one character (code point) from one of ``texts``."""
    return F.flatten(F.transform(texts, lambda s: F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(s), F.lit(1))),
        lambda i: F.concat(s.substr(F.lit(1), i - 1), s.substr(i + 1, F.length(s))))))


def deletion_keys(text, max_deletions: int = 2) -> Column:
    """Distinct strings left after deleting up to ``max_deletions`` characters, the text included.

    Two strings within ``max_deletions`` edits (insertions, deletions, substitutions) of each
    other always share a key, so an equi-join on these keys finds every close pair without
    comparing all pairs.
    """
    level = F.array(_col(text))
    keys = level
    for _ in range(max_deletions):
        level = F.array_distinct(_drop_each(level))
        keys = F.concat(keys, level)
    return F.array_distinct(keys)
