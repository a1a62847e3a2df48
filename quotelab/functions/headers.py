"""Mapping of French and English column headers to the quote schema."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    lit,
    lower,
    nullif,
    replace,
    transform,
    upper,
)

from quotelab.functions.cases import case_when
from quotelab.functions.text import any_of_pattern, trim, full_match_pattern

# Keywords for each target column, matched as case-insensitive substrings. The first matching column
# wins. Accents are not folded, so "clôture" is not recognised, while "nominal" maps to the low price.
HEADER_KEYWORDS = {
    "seance": ("seance", "date", "session"),
    "groupe": ("group", "grp"),
    "code": ("val", "isin"),
    "valeur": ("valeur", "lib", "societe", "company", "name"),
    "ouverture": ("ouverture", "open"),
    "cloture": ("cloture", "close", "closing", "fermeture"),
    "plus_bas": ("plus_bas", "min", "low"),
    "plus_haut": ("plus_haut", "max", "high"),
    "quantite_negociee": ("quantite", "volume", "qty", "negociee"),
    "nb_transaction": ("trans", "nb_tran", "count"),
    "capitaux": ("capitaux", "capital", "montant", "amount", "value"),
}

# The code keywords only match a header that also contains "code". These exact headers match without a keyword.
CODE_HEADERS = ("code", "symbol")

# Keywords the loose merge uses to find its two key columns among uppercased headers.
LOOSE_DATE_KEYWORDS = ("DATE", "SEANCE")
LOOSE_NAME_KEYWORDS = ("VALEUR",)


def normalize_header(header: Column) -> Column:
    """Normalize a header for consolidation reports: lowercase, replace no-break spaces with spaces, and trim."""
    return trim(replace(lower(header), lit("\xa0"), lit(" ")))


def upper_header(header: Column) -> Column:
    """Trim and uppercase a header so the loose merge can align columns by name."""
    return upper(trim(header))


def header_target(header: Column) -> Column:
    """Return the name of the quote column that a header maps to, or null."""
    patterns = {
        target: any_of_pattern(keywords) for target, keywords in HEADER_KEYWORDS.items()
    }
    patterns["code"] = (
        rf"\A(?=.*code).*{patterns['code']}|{full_match_pattern(any_of_pattern(CODE_HEADERS))}"
    )
    return case_when(
        (header.rlike(f"(?is){pattern}"), target)
        for target, pattern in patterns.items()
    )


def find_header_index(headers: Column, keywords: tuple[str, ...]) -> Column:
    """Return the zero-based index of the first header that contains any of the keywords, or null."""
    position = array_position(
        transform(headers, lambda header: header.rlike(any_of_pattern(keywords))), True
    )
    return nullif(position, lit(0)).cast("int") - 1
