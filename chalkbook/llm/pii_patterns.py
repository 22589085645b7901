"""Detect PII in text using Spark's built-in regex functions."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_except,
    array_join,
    coalesce,
    concat,
    concat_ws,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    when,
)

from chalkbook.llm.person_names import GIVEN_NAMES, TITLES

EMAIL = "email"
IPV4 = "ipv4"
IPV6 = "ipv6"
CARD = "card"
IBAN = "iban"
SSN = "ssn"
PHONE = "phone"
SECRET = "secret"
GIVEN_NAME = "given_name"
SURNAME = "surname"

ALL_GIVEN_NAMES = [name for names in GIVEN_NAMES.values() for name in names.split()]

# Latin, Greek and Cyrillic letters. Scripts written without spaces may be directly adjacent to a mention.
_LETTERS = "A-Za-zÀ-ÖØ-öø-ɏΆ-ώЀ-ӿ"
# The first lookbehind is implied by the second, but rejects most positions at a fraction of the cost.
_START = f"(?<![a-z])(?<![{_LETTERS}0-9])"
_END = f"(?![{_LETTERS}0-9])"
_NAME = r"\p{Lu}(?:\p{Ll}{0,2}['’]?\p{Lu})?\p{Ll}++"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = "[0-9A-Fa-f]{1,4}"
_COUNTRY_CODE = r"(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
_KEY_PREFIX = "(?:gh[opsur]_|xox[abp]-|[ps]k[-_](?:live_|test_)?)"
_SECRET_ASSIGNMENT = r"""(?<=(?i:token|secret|password|passwd|key)["']?\s{0,2}[=:]\s{0,2}["']?|(?i:bearer) )"""


class PiiFormat(NamedTuple):
    """The format of one kind of PII mention.

    ``prefix`` matches a non-identifying prefix that is preserved, such as a country code.
    In a ``grouped`` mention, separators are only formatting and do not affect its identity.
    """

    pattern: str
    prefix: str = ""
    grouped: bool = False


# In order of precedence. Each has a digit, an at sign or a colon before its first space.
PII_FORMATS = {
    EMAIL: PiiFormat(
        rf"[{_LETTERS}0-9][{_LETTERS}0-9._%+-]{{0,127}}+@(?:[{_LETTERS}0-9-]{{1,63}}+\.){{1,8}}[{_LETTERS}]{{2,24}}"
    ),
    IPV4: PiiFormat(rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)"),
    IPV6: PiiFormat(
        rf"{_HEXTET}(?:(?::{_HEXTET}){{7}}|(?::{_HEXTET}){{1,5}}:(?::{_HEXTET}){{1,5}})"
    ),
    CARD: PiiFormat(
        r"(?<!\d\.)(?:\d{16}|\d{4}(?:[ -]\d{4}){3}|3[47]\d\d[ -]?\d{6}[ -]?\d{5})",
        grouped=True,
    ),
    IBAN: PiiFormat(
        r"[A-Z]{2}\d\d ?[A-Z0-9]{4}(?: ?\d{4}){2,6}(?: ?\d{1,3})?", grouped=True
    ),
    SSN: PiiFormat(r"\d{3}-\d\d-\d{4}", grouped=True),
    PHONE: PiiFormat(
        r"(?:\+1[ .-]?|1[.-])?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[.-]\d{4}"
        r"|\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d(?:[ .-]?\d){6,10}"
        r"|0\d(?:[ .]\d\d){4}|0\d{2,4}[ /-]\d{3,4} ?\d{3,4}",
        prefix=rf"\+{_COUNTRY_CODE}|1(?=[.-])|0",
        grouped=True,
    ),
}
_ACCESS_KEY_PREFIX = "AKIA"
_SECRET_FORMAT = PiiFormat(
    rf"{_KEY_PREFIX}[^\W_][\w-]{{15,}}+|(?=[^\W_][\w+/-]{{7}}){_SECRET_ASSIGNMENT}[\w+/-]++(?:\.[\w+/-]{{8,}}+){{0,2}}",
    prefix=f"{_ACCESS_KEY_PREFIX}|{_KEY_PREFIX}",
)

# A cheap lookahead rejects almost every word before any format is tried. The characters are listed
# individually because the regex engine uses a lookup table for those, but not for ranges.
_TRIGGER_CHARS = "0123456789@:"
_ANY_FORMAT = "|".join(fmt.pattern for fmt in [*PII_FORMATS.values(), _SECRET_FORMAT])
_STRUCTURED_PII = rf"(?=[^ \t\r\n{_TRIGGER_CHARS}]{{0,128}}+[{_TRIGGER_CHARS}])(?:{_ANY_FORMAT})|{_ACCESS_KEY_PREFIX}[A-Z0-9]{{16}}"

_TITLE = "|".join(TITLES)
_GIVEN_NAME = "|".join(map(str.capitalize, ALL_GIVEN_NAMES))
_TWO_CAPITALIZED_WORDS = r"\p{Lu}\p{Ll}{1,20}+\.?[ -]\p{Lu}"
_PERSON = rf"(?={_TWO_CAPITALIZED_WORDS})(?:(?:{_TITLE})\.? |(?:{_GIVEN_NAME})[ -]){{1,5}}(?:\p{{Lu}}\. )?{_NAME}(?:-{_NAME})?"


def contains_pii(text: Column) -> Column:
    """Return whether the text contains PII to replace. Never null."""
    # Each full regex only runs on rows that pass a much cheaper prefilter.
    may_be_structured = text.rlike(f"[{_TRIGGER_CHARS}]") | text.contains(
        _ACCESS_KEY_PREFIX
    )
    has_structured_pii = may_be_structured & text.rlike(
        f"{_START}(?:{_STRUCTURED_PII}){_END}"
    )
    has_person_name = text.rlike(_TWO_CAPITALIZED_WORDS) & text.rlike(
        f"{_START}{_PERSON}{_END}"
    )
    return coalesce(has_structured_pii | has_person_name, lit(False))


def build_mention_pattern(text: Column) -> Column:
    """Build a per-row regex that matches every PII mention in the text.

    A name is recognised by a preceding title or known given name. Each part of the name is then matched
    anywhere in that text, so that "Mary Quill", "Ms Quill" and "Quill" resolve to the same person.
    """
    full_names = array_join(
        regexp_extract_all(text, lit(f"{_START}{_PERSON}{_END}"), 0), " "
    )
    name_parts = array_except(
        regexp_extract_all(full_names, lit(_NAME), 0), lit(list(TITLES))
    )
    return concat(
        lit(f"{_START}(?:"),
        concat_ws("|", lit(_STRUCTURED_PII), name_parts),
        lit(f"){_END}"),
    )


def classify_mention(mention: Column) -> Column:
    """Return the PII kind of a mention matched by ``build_mention_pattern``."""
    conditions = {
        kind: mention.rlike(f"^(?:{fmt.pattern})$") for kind, fmt in PII_FORMATS.items()
    }
    conditions |= {
        GIVEN_NAME: lower(mention).isin(ALL_GIVEN_NAMES),
        SURNAME: mention.rlike(f"^{_NAME}$"),
    }
    return coalesce(
        *(when(condition, kind) for kind, condition in conditions.items()), lit(SECRET)
    )


def extract_preserved_prefix(mention: Column, kind: Column) -> Column:
    """Return the prefix of a mention that is preserved in its surrogate, which is often empty."""
    prefixes = {
        name: fmt.prefix
        for name, fmt in (PII_FORMATS | {SECRET: _SECRET_FORMAT}).items()
        if fmt.prefix
    }
    matches = (
        when(kind == name, regexp_extract(mention, f"^(?:{prefix})", 0))
        for name, prefix in prefixes.items()
    )
    return coalesce(*matches, lit(""))


def split_into_slots(body: Column, kind: Column) -> Column:
    """Split the part of a mention after its prefix into identifying characters, each with its leading separators."""
    is_grouped = kind.isin([name for name, fmt in PII_FORMATS.items() if fmt.grouped])
    with_separators, single_chars = (
        regexp_extract_all(body, lit(pattern), 0) for pattern in (r"\W*\w", ".")
    )
    return when(is_grouped, with_separators).otherwise(single_chars)
