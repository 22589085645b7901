"""Keyed, format-preserving surrogates for PII. Each has the same kind as its entity and is unique to it.

An entity is a ``kind`` and an ``identity``: the mention, lowercased and stripped of formatting.
"""

import hmac

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    get,
    left,
    length,
    lit,
    lower,
    lpad,
    overlay,
    pmod,
    regexp_extract,
    repeat,
    reverse,
    right,
    row_number,
    sha2,
    split,
    str_to_map,
    substr,
    transform,
    translate,
    upper,
    when,
    xxhash64,
    zip_with,
)

from chalkbook.llm import pii_patterns as kinds
from chalkbook.llm.person_names import GENDERED_ENDINGS, GIVEN_NAMES
from chalkbook.operators.relational import union_all
from chalkbook.scratch import materialize

# After this many collisions, assume the format is exhausted and try one with more possible values.
_ATTEMPTS_PER_FORMAT = 4
_MAX_ATTEMPTS = 64

# Character classes and their replacement alphabets: digits, then vowels and consonants by script.
# Letters from any other script are replaced with Latin ones.
_ALPHABETS = (
    ("[0-9]", "0123456789"),
    ("[aeiouà-æè-ïò-öø-ü]", "aeiou"),
    ("[аеёиоуыэюя]", "аеиоу"),
    (r"\p{IsCyrillic}", "бвгдзклмнпрстш"),
    ("[αάεέηήιίοόυύωώ]", "αεηιο"),
    (r"\p{IsGreek}", "βγδκλμνπρτφχ"),
    (r"\p{L}", "bcdfghklmnprstvz"),
)


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Return ``kind``, ``identity`` and ``surrogate`` for each of the distinct ``entities``.

    Each attempt generates one candidate per pending entity. A candidate is rejected if it matches a
    real identity of the same kind or is already assigned. If several entities get the same candidate,
    it goes to the smallest identity. Rejected entities are retried. Given names cannot collide,
    because they are permuted within their gender and script.
    """
    pending = materialize(entities.select("kind", "identity"))
    real_identities = pending.filter(col("kind") != kinds.GIVEN_NAME).select(
        "kind", col("identity").alias("surrogate")
    )
    # Reserved values have a null identity, so they sort ahead of any candidate that collides with them.
    is_first = (
        row_number().over(Window.partitionBy("kind", "surrogate").orderBy("identity"))
        == 1
    )
    collides_with_given_name = (col("kind") == kinds.SURNAME) & col("surrogate").isin(
        kinds.ALL_GIVEN_NAMES
    )

    assigned = []
    for attempt in range(_MAX_ATTEMPTS):
        candidates_and_reserved = union_all(
            [
                _generate_candidates(pending, key, attempt),
                real_identities,
                *(df.drop("identity") for df in assigned),
            ]
        )
        checked = materialize(
            candidates_and_reserved.withColumn(
                "free", is_first & ~collides_with_given_name
            ).filter("identity IS NOT NULL")
        )
        assigned.append(checked.filter("free").drop("free"))
        pending = checked.filter("NOT free").select("kind", "identity")
        if not pending.count():
            return union_all(assigned)
    raise RuntimeError(
        f"There are too many entities of kind {pending.first().kind} to give each a surrogate."
    )


def format_surrogate(slots: Column, surrogate: Column) -> Column:
    """Format a surrogate with the separators and capitalization of a mention's ``slots``."""

    def fill_slot(slot: Column, character: Column) -> Column:
        cased = when(slot != lower(slot), upper(character)).otherwise(character)
        return concat_ws("", left(slot, length(slot) - 1), cased)

    return array_join(zip_with(slots, split(surrogate, ""), fill_slot), "")


def _entity_seed(key: str, attempt: int) -> Column:
    """Derive an entity's random seed. The query plan contains a digest of the key, not the key itself."""
    secret = lit(_hmac_digest(key, f"attempt {attempt}"))
    return sha2(concat_ws("\n", secret, "kind", "identity", secret), 256)


def _hmac_digest(key: str, message: str) -> str:
    return hmac.new(key.encode(), message.encode(), "sha256").hexdigest()


def _generate_candidates(entities: DataFrame, key: str, attempt: int) -> DataFrame:
    identity = col("identity")
    scrambled = col("scrambled")
    prefix_repeats = attempt // _ATTEMPTS_PER_FORMAT
    template = concat(
        repeat(regexp_extract(identity, r"[\p{L}\d]{1,2}", 0), prefix_repeats), identity
    )

    def with_original_suffix(pattern: str) -> Column:
        suffix = regexp_extract(identity, pattern, 0)
        return concat(left(scrambled, length(scrambled) - length(suffix)), suffix)

    def scrambled_tail(reserved_chars: int) -> Column:
        return right(scrambled, length(identity) - reserved_chars)

    surrogate_by_kind = {
        kinds.GIVEN_NAME: _build_given_name_map(key)[identity],
        kinds.SURNAME: with_original_suffix(
            f"(?<=..)(?:{'|'.join(GENDERED_ENDINGS)})$"
        ),
        kinds.EMAIL: with_original_suffix(r"\.[^.]+$"),
        kinds.IPV4: _random_ipv4_address(identity, same_widths=not prefix_repeats),
        kinds.CARD: _with_luhn_digit(concat(identity.substr(1, 1), scrambled_tail(2))),
        kinds.IBAN: _with_iban_check_digits(identity.substr(1, 2), scrambled_tail(4)),
        kinds.PHONE: overlay(scrambled, _random_char(lit("23456789"), lit(-1)), 1),
    }
    surrogate = coalesce(
        *(
            when(col("kind") == kind, value)
            for kind, value in surrogate_by_kind.items()
        ),
        scrambled,
    )
    seeded = entities.withColumn("seed", _entity_seed(key, attempt)).withColumn(
        "scrambled", _randomize_chars(template)
    )
    return seeded.select("kind", "identity", surrogate.alias("surrogate"))


def _build_given_name_map(key: str) -> Column:
    """Map each given name to the next one of the same gender and script, in a key-dependent cyclic order."""
    pairs = []
    for names in GIVEN_NAMES.values():
        shuffled = sorted(names.split(), key=lambda name: _hmac_digest(key, name))
        pairs += zip(shuffled, [*shuffled[1:], shuffled[0]])
    return str_to_map(lit(",".join(map(":".join, pairs))))


def _random_index(position: Column, num_choices: Column | int) -> Column:
    return pmod(xxhash64("seed", position), num_choices).cast("int")


def _random_char(alphabet: Column, position: Column) -> Column:
    return substr(alphabet, _random_index(position, length(alphabet)) + 1, lit(1))


def _randomize_chars(value: Column) -> Column:
    """Replace each character with a random one of its class. Punctuation is kept and hex stays valid hex."""
    is_hexadecimal = col("kind").isin(kinds.SECRET, kinds.IPV6) & col("identity").rlike(
        "^[0-9a-f:-]+$"
    )

    def scramble(alphabets: tuple[tuple[str, str], ...]) -> Column:
        def replace_char(character: Column, position: Column) -> Column:
            matching_alphabets = (
                when(character.rlike(pattern), alphabet)
                for pattern, alphabet in alphabets
            )
            return _random_char(coalesce(*matching_alphabets, character), position)

        return array_join(transform(split(value, ""), replace_char), "")

    return when(
        is_hexadecimal, scramble((_ALPHABETS[0], ("[a-f]", "abcdef")))
    ).otherwise(scramble(_ALPHABETS))


def _random_ipv4_address(identity: Column, same_widths: bool) -> Column:
    def random_octet(original: Column, position: Column) -> Column:
        if not same_widths:
            return 1 + _random_index(position, 254)
        min_value, num_choices = (
            get(lit(values), length(original) - 1)
            for values in ([1, 10, 100], [9, 90, 155])
        )
        return min_value + _random_index(position, num_choices)

    return array_join(
        transform(split(identity, r"\."), random_octet).cast("array<string>"), "."
    )


def _with_luhn_digit(digits: Column) -> Column:
    def luhn_value(digit: Column, position: Column) -> Column:
        return (
            when(position % 2 == 0, translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    total = aggregate(
        transform(split(reverse(digits), ""), luhn_value),
        lit(0),
        lambda acc, x: acc + x,
    )
    return concat(digits, pmod(-total, 10).cast("string"))


def _with_iban_check_digits(country: Column, account: Column) -> Column:
    def update_remainder(remainder: Column, character: Column) -> Column:
        number = conv(character, 36, 10)
        return concat(remainder.cast("string"), number).cast("int") % 97

    remainder = aggregate(
        split(concat(account, country, lit("00")), ""), lit(0), update_remainder
    )
    return concat(country, lpad((98 - remainder).cast("string"), 2, "0"), account)
