"""Tests for replacing PII with consistent, distinct surrogates. All PII in this file is synthetic."""

import ipaddress
import re
from itertools import product

import pytest

from chalkbook.llm import queries
from chalkbook.llm.inputs import read_documents
from chalkbook.llm.person_names import GIVEN_NAMES
from chalkbook.llm.pii import pseudonymize_pii
from tests.llm.samples import (
    collect_by_id,
    documents,
    physical_plan,
    random_text,
    with_conflicting_columns,
)

PII_EXAMPLES = {
    "Jo.Bloggs7@mail.example.org": "email",
    "JO.BLOGGS7@MAIL.EXAMPLE.ORG": "email",
    "иван@пример.рф": "email",
    "+1 (212) 555-0147": "phone",
    "212.555.0147": "phone",
    "+49 30 5550147": "phone",
    "192.0.2.45": "ipv4",
    "2001:db8::8a2e:370": "ipv6",
    "4000 1234 5678 9010": "card",
    "4000123456789010": "card",
    "DE00 1234 5678 9012 3456 78": "iban",
    "000-12-3456": "ssn",
    "ghp_MadeUp0ForThisTest1Only2": "secret",
}
PERSON_NAMES_TEXT = "Mary Quill met John Quill. Dr. Thorn thanked Ms Quill, and Mary left. Анна Иванова и Иван Петров."
SECRET_ASSIGNMENT_TEXT = 'token = "00112233aabbccdd00112233aabbccdd" works'
CLEAN_TEXT = "Version 1.2.3.4.5 of 2024-05-06 at 12:30 costs 1,299.00 or 0.1234567890123456, said New York. The key: 5."
NEAR_MISS_TEXT = "Herr Prof, the key: ----------: is sk-________________: here."
TEXTS = [
    *(f"See {mention}, please." for mention in PII_EXAMPLES),
    PERSON_NAMES_TEXT,
    SECRET_ASSIGNMENT_TEXT,
    CLEAN_TEXT,
    NEAR_MISS_TEXT,
]


def surrogates(row) -> list[str]:
    return [row.text[span.start : span.end] for span in row.surrogates]


def shape(text: str) -> str:
    return "".join(
        (
            "9"
            if char.isdigit()
            else "A" if char.isupper() else "a" if char.islower() else char
        )
        for char in text
    )


@pytest.fixture(scope="module")
def replaced(spark):
    return dict(
        zip(
            TEXTS,
            sorted(pseudonymize_pii(documents(spark, TEXTS), "key").collect()),
            strict=True,
        )
    )


@pytest.fixture(scope="module")
def stand_in(replaced):
    return {
        mention: surrogates(replaced[f"See {mention}, please."])[0]
        for mention in PII_EXAMPLES
    }


@pytest.mark.parametrize("mention", PII_EXAMPLES)
def test_surrogate_preserves_pii_type_and_format(replaced, stand_in, mention):
    row = replaced[f"See {mention}, please."]
    assert [span.kind for span in row.surrogates] == [PII_EXAMPLES[mention]]
    assert row.text == f"See {stand_in[mention]}, please."
    assert stand_in[mention] != mention and shape(stand_in[mention]) == shape(mention)


def test_entity_gets_same_surrogate_across_formats(stand_in):
    assert (
        stand_in["Jo.Bloggs7@mail.example.org"].upper()
        == stand_in["JO.BLOGGS7@MAIL.EXAMPLE.ORG"]
    )
    assert (
        stand_in["4000 1234 5678 9010"].replace(" ", "") == stand_in["4000123456789010"]
    )
    assert re.findall(r"\d+", stand_in["+1 (212) 555-0147"]) == [
        "1",
        *stand_in["212.555.0147"].split("."),
    ]


def test_surrogates_are_valid_for_their_pii_type(replaced, stand_in):
    card_digits = list(map(int, stand_in["4000123456789010"]))
    assert (
        card_digits[0] == 4
        and (
            sum(card_digits[1::2])
            + sum(sum(divmod(2 * digit, 10)) for digit in card_digits[::2])
        )
        % 10
        == 0
    )
    iban = stand_in["DE00 1234 5678 9012 3456 78"].replace(" ", "")
    assert (
        iban[:2] == "DE"
        and int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
    )
    assert [
        ipaddress.ip_address(stand_in[address]).version
        for address in ("192.0.2.45", "2001:db8::8a2e:370")
    ] == [4, 6]
    assert stand_in["+49 30 5550147"].startswith("+49 ") and stand_in[
        "ghp_MadeUp0ForThisTest1Only2"
    ].startswith("ghp_")
    assert re.fullmatch(r"[а-я]{4}@[а-я]{6}\.рф", stand_in["иван@пример.рф"])
    assert re.fullmatch(
        r'token = "[0-9a-f]{32}" works', replaced[SECRET_ASSIGNMENT_TEXT].text
    )
    assert replaced[SECRET_ASSIGNMENT_TEXT].text != SECRET_ASSIGNMENT_TEXT


def test_name_surrogates_preserve_gender_script_and_shared_surnames(replaced):
    *latin_names, anna, ivanova, ivan, petrov = surrogates(replaced[PERSON_NAMES_TEXT])
    mary, mary_surname, john, john_surname, thorn, ms_quill, mary_repeat = latin_names
    assert mary_surname == john_surname == ms_quill != thorn and mary == mary_repeat
    for name, script_and_gender in zip(
        (mary, john, anna, ivan),
        product(("latin", "cyrillic"), ("female", "male")),
        strict=True,
    ):
        assert name.lower() in GIVEN_NAMES[script_and_gender].split()
    assert re.fullmatch("[А-Я][а-я]+ова", ivanova) and re.fullmatch(
        "[А-Я][а-я]+ов", petrov
    )
    assert not re.search(
        "Mary|John|Quill|Thorn|Анна|Иван|Петров", replaced[PERSON_NAMES_TEXT].text
    )


@pytest.mark.parametrize("text", [CLEAN_TEXT, NEAR_MISS_TEXT])
def test_text_without_pii_is_unchanged(replaced, text):
    assert (replaced[text].text, replaced[text].surrogates) == (text, [])


def test_surrogates_are_deterministic_per_key(spark, replaced):
    docs = documents(spark, TEXTS).repartition(3)
    expected = [row.text for row in replaced.values()]
    assert collect_by_id(pseudonymize_pii(docs, "key"), "text") == expected
    assert set(collect_by_id(pseudonymize_pii(docs, "other key"), "text")) & set(
        expected
    ) == {CLEAN_TEXT, NEAR_MISS_TEXT}


def test_resolves_collisions_when_values_for_a_format_are_exhausted(spark):
    surnames = [
        consonant + vowel for consonant in "BCDFGHKLMNPRSTVZ" for vowel in "aeiou"
    ]
    addresses = [
        f"{a}.{b}.{c}.1"
        for a in range(1, 10)
        for b in range(1, 10)
        for c in range(1, 10)
    ]
    docs = documents(spark, [*(f"Mr {name}" for name in surnames), " ".join(addresses)])
    assigned = [
        surrogate
        for row in pseudonymize_pii(docs, "key").collect()
        for surrogate in surrogates(row)
    ]
    assert len(assigned) == len(set(assigned)) == len(surnames + addresses)
    assert set(assigned).isdisjoint(surnames + addresses)


def test_handles_edge_case_documents(spark):
    long_text = f"{random_text(1, 30_000)} {'9' * 50_000} {'a.' * 20_000} "
    rows = [
        (1, None),
        (2, ""),
        *[(3, "a@b.example")] * 2,
        (None, "a@b.example"),
        (4, f"{long_text}a@b.example"),
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string")
    )
    result = pseudonymize_pii(docs, "key", with_spans=False)
    assert result.columns == docs.columns
    actual = sorted(
        result.select("doc_id", "text", "surrogates").collect(),
        key=lambda row: row.doc_id or 3.5,
    )
    surrogate = actual[2].text
    assert surrogate != "a@b.example"
    assert actual == [
        (doc_id, text and text.replace("a@b.example", surrogate), "mine")
        for doc_id, text in rows
    ]


def test_handles_empty_input(spark):
    assert pseudonymize_pii(documents(spark, []), "key").collect() == []


def test_query_replaces_only_pii_in_sample_documents_without_python_udfs(
    spark, sample_dir
):
    pii_pattern = re.compile(
        r"\S+@\S+\w|\(\d{3}\) \d{3}-\d{4}|\d{16}|\d+\.\d+\.\d+\.\d+|[0-9a-fA-F]{40}"
    )
    result = queries.pii_surrogates(spark, sample_dir)
    pairs = list(
        zip(
            collect_by_id(read_documents(spark, sample_dir), "text"),
            collect_by_id(result, "text"),
            strict=True,
        )
    )
    assert sum(original != pseudonymized for original, pseudonymized in pairs) > 30
    for original, pseudonymized in pairs:
        assert (original != pseudonymized) == bool(pii_pattern.search(original))
        assert not any(
            value in pseudonymized for value in pii_pattern.findall(original)
        )
    assert "Python" not in physical_plan(result) and "Arrow" not in physical_plan(
        result
    )
