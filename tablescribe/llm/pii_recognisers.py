"""PII recognisers: the regex pattern, validator and context words for each kind of PII.

Patterns use possessive quantifiers and only match from the start of a character run. They find the same matches as
their naive equivalents, but in linear time and without recursion, even on very long runs of letters or digits.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat,
    conv,
    forall,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    reverse,
    split,
    transform,
    when,
)


@dataclass(frozen=True)
class Recogniser:
    """Detection rules for one kind of PII. Texts not matching ``cue`` are skipped. Context words are space-separated."""

    kind: str
    pattern: str
    score: float
    check: Callable[[Column], Column] = lambda match: lit(True)
    supporting: str = ""
    opposing: str = ""
    cue: str = "[0-9]"
    is_base: bool = False


def passes_luhn(number: Column) -> Column:
    """Return whether the digits of a string pass the Luhn checksum."""
    doubled = lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    reversed_digits = reverse(regexp_extract_all(number, lit("[0-9]"), 0)).cast(
        "array<int>"
    )
    values = transform(
        reversed_digits,
        lambda digit, i: when(i % 2 == 1, doubled[digit]).otherwise(digit),
    )
    return aggregate(values, lit(0), lambda total, value: total + value) % 10 == 0


def passes_mod_97(iban: Column) -> Column:
    """Return whether an IBAN passes the ISO 7064 mod-97 check after moving its first four characters to the end."""
    rotated = regexp_replace(iban, "^(.{4})(.*)", "$2$1")
    numerals = transform(
        regexp_extract_all(rotated, lit("[0-9A-Z]"), 0), lambda char: conv(char, 36, 10)
    )
    return (
        aggregate(
            numerals,
            lit(0),
            lambda acc, x: concat(acc.cast("string"), x).cast("int") % 97,
        )
        == 1
    )


def _has_valid_octets(address: Column) -> Column:
    return forall(
        split(address, r"\."),
        lambda octet: octet.rlike("^0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9]?)$"),
    )


def _has_phone_length(number: Column) -> Column:
    return F.length(regexp_replace(number, "[^0-9]", "")).between(9, 15)


def _is_issuable_ssn(number: Column) -> Column:
    return ~number.rlike("^(?:000|666|9)|-00-|-0000$")


def _has_ipv6_groups(address: Column) -> Column:
    n_groups = regexp_count(address, lit("[^:]+"))
    n_double_colons = regexp_count(address, lit("::"))
    return ((n_groups == 8) & (n_double_colons == 0)) | (
        (n_groups < 8) & (n_double_colons == 1)
    )


# Country codes grouped by IBAN length.
_IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ",
    24: "AD CZ ES MD PK RO SA SE SK TN",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC SM",
    28: "AL AZ BY CY DO GT HU LB PL",
    29: "BR EG QA UA",
    30: "JO KW MU",
    31: "MT",
}
_IBAN_PATTERN = "|".join(
    f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[0-9A-Z]){{{length - 4}}}"
    for length, countries in _IBAN_COUNTRIES_BY_LENGTH.items()
)

_CARD_CONTEXT_WORDS = "card credit debit visa mastercard amex cvv expiry karte kreditkarte carte tarjeta carta"
_PHONE_CONTEXT_WORDS = "phone telephone tel mobile cell call fax whatsapp telefon handy téléphone teléfono móvil telefono"
_IP_CONTEXT_WORDS = (
    "ip ipv4 ipv6 address host server client login adresse dirección indirizzo"
)
_REFERENCE_NUMBER_CONTEXT_WORDS = "order invoice tracking serial isbn sku part ticket"

RECOGNISERS = (
    Recogniser(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        supporting="email mail contact write kontakt courriel correo",
        cue="@",
        is_base=True,
    ),
    Recogniser(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        0.6,
        _has_valid_octets,
        _IP_CONTEXT_WORDS,
        "version release build section chapter",
        is_base=True,
    ),
    Recogniser(
        "card",
        r"(?=[0-9])(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){11,18}+(?![ -]?[0-9])",
        0.65,
        passes_luhn,
        _CARD_CONTEXT_WORDS,
        _REFERENCE_NUMBER_CONTEXT_WORDS,
        is_base=True,
    ),
    Recogniser(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.65,
        _has_phone_length,
        _PHONE_CONTEXT_WORDS,
        is_base=True,
    ),
    Recogniser(
        "iban",
        rf"(?=[A-Z]{{2}}[0-9])(?<![0-9A-Za-z])(?:{_IBAN_PATTERN})(?![0-9A-Za-z])",
        0.85,
        passes_mod_97,
        "iban account bank transfer konto compte cuenta conto",
    ),
    # A card number adjacent to other numbers, where the full digit sequence is not a valid card number.
    Recogniser(
        "embedded_card",
        r"(?=[2-6])(?<![0-9.-])(?:[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}|3[47][0-9]{13})(?![0-9])",
        0.5,
        passes_luhn,
        _CARD_CONTEXT_WORDS,
        _REFERENCE_NUMBER_CONTEXT_WORDS,
    ),
    Recogniser(
        "us_phone",
        r"(?=[+(0-9])(?<![0-9])(?:\+1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}(?![0-9])",
        0.5,
        supporting=_PHONE_CONTEXT_WORDS,
        opposing=_REFERENCE_NUMBER_CONTEXT_WORDS,
    ),
    Recogniser(
        "local_phone",
        r"0(?<![0-9]0)(?:[ ./-]?[0-9]){8,11}+(?![0-9])",
        0.2,
        supporting=_PHONE_CONTEXT_WORDS,
        opposing=_REFERENCE_NUMBER_CONTEXT_WORDS,
    ),
    Recogniser(
        "us_ssn",
        r"(?=[0-9])(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        0.3,
        _is_issuable_ssn,
        "ssn social security taxpayer",
        _REFERENCE_NUMBER_CONTEXT_WORDS,
    ),
    Recogniser(
        "ipv6",
        r"(?<![0-9A-Za-z:])[0-9A-Fa-f]{1,4}+(?:::?[0-9A-Fa-f]{1,4}+){2,7}+(?!:?[0-9A-Za-z])",
        0.6,
        _has_ipv6_groups,
        _IP_CONTEXT_WORDS,
    ),
)
