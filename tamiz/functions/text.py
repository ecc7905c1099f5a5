"""String normalization: null markers, trimming, casing and match keys for names."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings that spreadsheets and data tools use to represent missing values.
NULL_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Unicode whitespace and the separators U+001C to U+001F, as a string and as a regex class.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
WHITE_SPACE_CLASS = r"[\p{IsWhite_Space}\x1c-\x1f]"

_IN_TITLE_CASE = r"\A(?:\p{Lu}\p{Ll}*+(?:\P{L}++|\z))*+\z"
_ACCENTS = "".join(map(chr, range(0x0300, 0x0370)))


def _build_base_letter_map() -> dict[str, str]:
    """Map each accented lowercase Latin, Greek or Cyrillic letter to its base letter."""
    letters = (char for char in map(chr, range(0x00C0, 0x2000)) if char.islower())
    decomposed = {
        char: unicodedata.normalize("NFD", char.casefold()) for char in letters
    }
    unaccented = {char: parts.rstrip(_ACCENTS) for char, parts in decomposed.items()}
    return {
        char: base
        for char, base in unaccented.items()
        if len(base) == 1 and base != char
    }


_BASE_LETTERS = _build_base_letter_map()


def null_if_marker(text: Column) -> Column:
    """Return null if the untrimmed text is empty or exactly matches a null marker."""
    return F.when(~text.isin(*NULL_MARKERS), text)


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace; Spark's ``trim`` only removes plain spaces.

    Trimming by a character set is slow, so strings with visible ASCII at both ends skip it.
    """
    is_trimmed = text.between("!", "~") & F.substring(text, -1, 1).between("!", "~")
    return F.when(is_trimmed, text).otherwise(F.btrim(text, F.lit(WHITE_SPACE)))


def title_case(text: Column) -> Column:
    """Capitalize every run of letters, so ``d'ORO-baja`` becomes ``D'Oro-Baja``.

    ``initcap`` only splits words on spaces, so a temporary space is inserted before each run.
    """
    spaced = F.regexp_replace(text, r"\p{L}+", " $0")
    capitalized = F.regexp_replace(F.initcap(spaced), r" (\p{L}+)", "$1")
    return F.when(text.rlike(_IN_TITLE_CASE), text).otherwise(capitalized)


def name_key_sql(column: str) -> str:
    """Return the ``name_key`` expression as a SQL string, for use in view definitions."""
    accented = _escape_sql_unicode("".join(_BASE_LETTERS) + _ACCENTS)
    unaccented = _escape_sql_unicode("".join(_BASE_LETTERS.values()))
    quoted_col = f"`{column}`"
    return (
        f"rtrim(if(octet_length({quoted_col}) = length({quoted_col}), lower({quoted_col}), "
        f"translate(lower({quoted_col}), '{accented}', '{unaccented}')))"
    )


def _escape_sql_unicode(letters: str) -> str:
    """Escape non-ASCII characters, which a metastore may not preserve in view definitions."""
    return "".join(
        char if char.isascii() else f"\\u{ord(char):04x}" for char in letters
    )


def name_key(column: str) -> Column:
    """Build a match key that ignores case, accents (composed or decomposed) and trailing spaces.

    The key is a plain string rather than a collated one, so it still supports hash aggregation,
    hash joins and sketches.
    """
    return F.expr(name_key_sql(column))


def value_pattern(text: Column) -> Column:
    """Return a value's format mask: ``9`` for each digit and ``a`` for each run of letters."""
    return F.regexp_replace(F.regexp_replace(text, r"\p{L}+", "a"), "[0-8]", "9")


def natural_sort_key(text: Column) -> Column:
    """Zero-pad the numbers in a name so that ``day-2`` sorts before ``day-10``."""
    padded = F.regexp_replace(text, r"\d+", "0" * 19 + "$0")
    return F.regexp_replace(padded, r"0*(\d{20,})", "$1")
