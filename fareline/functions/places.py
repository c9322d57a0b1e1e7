"""Column expressions to normalise provinces, match the region covered by the marts and extract address wards."""

import unicodedata
from functools import cache, reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_replace, substring_index, translate, when

from fareline.functions.cleaning import WHITE_SPACE, strip

# Lowercase names of the two provinces that were merged into one region, and the region's canonical name.
REGION_PROVINCES = ("đà nẵng", "quảng nam")
REGION_NAME = "Thành Phố Đà Nẵng"

# The barred d has no Unicode decomposition, and keyboards often produce its homoglyph, eth, instead.
_BARRED_D_TRANSLATION = str.maketrans("đð", "dd")

# There are no accented Latin letters at or above this code point.
_END_OF_LATIN = 0x2200


def in_region(city: Column) -> Column:
    """Return whether `city` contains one of the region's province names, ignoring case. Null if `city` is null."""
    # Fast path: most rows are in title case, which can be matched without decoding the string.
    title_case_matches = (city.contains(name.title()) for name in REGION_PROVINCES)
    return reduce(or_, title_case_matches) | city.rlike(
        "(?iu)" + "|".join(REGION_PROVINCES)
    )


def province(city: Column) -> Column:
    """Map cities in the region to its canonical name, leaving other cities unchanged."""
    return when(in_region(city), lit(REGION_NAME)).otherwise(city)


def normalise_place_name(name: Column) -> Column:
    """Lowercase Latin letters, strip diacritics and collapse each run of whitespace to a single space."""
    unaccented = regexp_replace(
        translate(name, *_build_letter_translation()), r"\p{M}", ""
    )
    return regexp_replace(unaccented, f"[{WHITE_SPACE}]+", " ")


def resembles_region(city: Column) -> Column:
    """Return whether `city` matches the region after normalising case, accents, homoglyphs and whitespace."""
    return normalise_place_name(city).rlike(
        "|".join(_fold_case_and_accents(name) for name in REGION_PROVINCES)
    )


def ward(address: Column | str) -> Column:
    """Extract the ward: the trimmed text after the last comma, or the whole address if it has no comma."""
    return strip(substring_index(address, ",", -1))


def _fold_case_and_accents(text: str) -> str:
    decomposed = unicodedata.normalize("NFD", text.lower())
    return "".join(
        char for char in decomposed if not unicodedata.combining(char)
    ).translate(_BARRED_D_TRANSLATION)


@cache
def _build_letter_translation() -> tuple[str, str]:
    folded_by_char = {
        chr(code_point): _fold_case_and_accents(chr(code_point))
        for code_point in range(_END_OF_LATIN)
    }
    translation = {
        char: folded
        for char, folded in folded_by_char.items()
        if folded.isascii() and folded.isalpha()
    }
    return "".join(translation), "".join(translation.values())
