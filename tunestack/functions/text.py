"""Text-cleaning column expressions.  All run JVM-side inside codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Names that mean "no single artist"; compared with the lower-cased name.
VARIOUS_ARTISTS = ["various artists", "various", "various artist", "vaarious"]

# Title-cased tag spellings folded to one genre name.
DNB_SPELLINGS = ["Drum & Bass", "Dnb", "Drum N Bass"]
RNB_SPELLINGS = ["Rnb", "R&B"]

# Feed country names replaced by the names the country-code list uses.
COUNTRY_ALIASES = {
    "United Kingdom": "United Kingdom of Great Britain and Northern Ireland",
    "United States": "United States of America",
}

# White space removed at both ends of a title: Unicode white space plus the
# separators U+001C..U+001F, U+0085 and U+00A0.
_SPACE_CLASS = (r"[\t\n\x0B\f\r \x1C-\x1F\x85\xA0\x{1680}\x{2000}-\x{200A}"
                r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def non_latin1(c) -> Column:
    """True if the text holds a code point above U+00FF; null stays null."""
    return _col(c).rlike(r"[^\x00-\xFF]")


def title_case(c) -> Column:
    """Each maximal run of letters: first letter upper case, rest lower case.

    Other characters are unchanged, so 'r&b' gives 'R&B' and '80s' gives '80S'
    (plain ``initcap`` would give 'R&b' and '80s').
    """
    runs = F.regexp_extract_all(_col(c), F.lit(r"(\p{L}+|\P{L}+)"), 1)
    return F.array_join(F.transform(runs, lambda r: F.initcap(r)), "")


def strip_space(c) -> Column:
    """Remove leading and trailing white space (see ``_SPACE_CLASS``)."""
    return F.regexp_replace(_col(c), rf"\A{_SPACE_CLASS}+|{_SPACE_CLASS}+\z", "")


def clean_title(c) -> Column:
    """Null for non-Latin-1 text or 'untitled' (tested before stripping); else stripped."""
    t = _col(c)
    return (F.when(t.isNull() | non_latin1(t) | (F.lower(t) == "untitled"), F.lit(None))
            .otherwise(strip_space(t)))


def clean_artist(c) -> Column:
    """Null for non-Latin-1 or 'various' names; else featured artists cut off.

    A name containing 'ft.' keeps the text before ' ft.' (all of it if ' ft.'
    does not occur); else one containing 'featuring' keeps the text before
    ' featuring'.  Markers are case-sensitive; nothing is trimmed.
    """
    a = _col(c)
    return (F.when(a.isNull() | non_latin1(a) | F.lower(a).isin(VARIOUS_ARTISTS), F.lit(None))
            .when(a.contains("ft."), F.substring_index(a, " ft.", 1))
            .when(a.contains("featuring"), F.substring_index(a, " featuring", 1))
            .otherwise(a))


def country_alias(c) -> Column:
    """Exact replacement of the two short country names; others unchanged."""
    x = _col(c)
    out = x
    for short, long_name in COUNTRY_ALIASES.items():
        out = F.when(x == short, F.lit(long_name)).otherwise(out)
    return out


def normalize_tag(c) -> Column:
    """Genre names one raw tag contributes (an array; empty if it is skipped).

    Rules: skip empty and non-Latin-1 tags; a tag with '/' gives its
    title-cased parts (empty parts kept) and nothing else; otherwise '-'
    becomes ' ', one final '.' goes, the result is title-cased and the DNB and
    R&B spellings are folded.
    """
    t = _col(c)
    parts = F.transform(F.split(t, "/", -1), lambda p: title_case(p))
    single = title_case(F.regexp_replace(F.translate(t, "-", " "), r"\.\z", ""))
    folded = (F.when(single.isin(DNB_SPELLINGS), F.lit("DNB"))
              .when(single.isin(RNB_SPELLINGS), F.lit("R&B"))
              .otherwise(single))
    return (F.when(t.isNull() | (t == "") | non_latin1(t), F.array().cast("array<string>"))
            .when(t.contains("/"), parts)
            .otherwise(F.array(folded)))


def entity_words(c) -> Column:
    """Lower-cased words of a tag: split at runs of non-letters/digits, empties dropped."""
    words = F.split(F.lower(_col(c)), r"[^\p{L}\p{Nd}]+", -1)
    return F.filter(words, lambda w: w != "")


def fold_apostrophes(c) -> Column:
    return F.translate(_col(c), "'", "`")
