"""Test that surrogates are unique and preserve type, format and coreference. All PII and keys are synthetic."""

import re
from random import Random

import pyarrow as pa
import pytest
import regex

from tests.llm.corpus import (
    create_corpus_df,
    create_corpus_from_texts,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.rows import collect_dicts, create_df, collect_sorted_tuples
from tests.sessions import UNOPTIMISED_CONF, session_settings
from tillwatch.llm import names, queries
from tillwatch.llm.entities import find_mentions, luhn_digit
from tillwatch.llm.pseudonyms import assign_surrogates, pseudonymise

KEY = b"made-up key"
EXAMPLES = {
    "email": ["Jo.Doe+7@mail.example.com", "иван@пример.рф"],
    "phone": ["+1 (202) 555-0143", "202.555.0199", "+44 20 7946 0958"],
    "card": ["4111 1111 1111 1111", "378282246310005"],
    "iban": ["DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432"],
    "ssn": ["078-05-1120"],
    "ipv4": ["192.0.2.17"],
    "ipv6": ["2001:db8::8a2e:7334"],
}


def pseudonymise_texts(spark, texts, key=KEY) -> list[str]:
    return [
        text
        for _, text in collect_sorted_tuples(
            pseudonymise(create_corpus_from_texts(spark, texts), key), "doc_id", "text"
        )
    ]


def test_surrogates_preserve_type_and_format(spark):
    cases = [(kind, value) for kind, values in EXAMPLES.items() for value in values]
    docs = create_corpus_from_texts(
        spark, (f"😀 See {value}, thanks." for _, value in cases)
    )
    for (kind, value), doc in zip(
        cases, collect_dicts(pseudonymise(docs, KEY).orderBy("doc_id")), strict=True
    ):
        surrogate = doc["text"].removeprefix("😀 See ").removesuffix(", thanks.")
        assert surrogate != value and surrogate.isascii() == value.isascii()
        assert re.sub(r"\w", "x", surrogate) == re.sub(r"\w", "x", value)
        assert doc["surrogates"] == [
            {"kind": kind, "start": 6, "end": 6 + len(surrogate)}
        ]
        assert [
            mention.kind for mention in next(find_mentions(pa.array([surrogate])))
        ] == [kind]
        assert (
            kind != "card"
            or luhn_digit(surrogate.replace(" ", "")[:-1]) == surrogate[-1]
        )


def test_name_surrogates_preserve_gender_script_and_coreference(spark):
    texts = [
        "Maria Lopez met John Lopez. Later LOPEZ wrote to Maria.",
        "Ask Ms. Lopez or Dr. Zeynab Okafor.",
        "Анна Петрова и Иван Петров",
        "Ελένη Παπαδοπούλου",
        "김민준 씨",
    ]
    english, with_titles, russian, greek, korean = pseudonymise_texts(spark, texts)
    female_name, surname, male_name = re.match(
        r"(\w+) (\w+) met (\w+) ", english
    ).groups()
    assert (
        english
        == f"{female_name} {surname} met {male_name} {surname}. Later {surname.upper()} wrote to {female_name}."
    )
    assert not {female_name, surname, male_name} & {"Maria", "Lopez", "John"}
    assert re.fullmatch(
        rf"Ask Ms\. {surname} or Dr\. (?!Zeynab)[A-Z][a-z]+ (?!Okafor)[A-Z][a-z]+\.",
        with_titles,
    )
    assert [
        names.GIVEN_NAME_GROUPS[name]
        for name in (female_name, male_name, *russian.split()[::3], greek.split()[0])
    ] == [
        ("latin", "female"),
        ("latin", "male"),
        ("cyrillic", "female"),
        ("cyrillic", "male"),
        ("greek", "female"),
    ]
    assert (
        regex.fullmatch(r"\w+ \p{Cyrillic}+ова и \w+ \p{Cyrillic}+ов", russian)
        and "Петров" not in russian
    )
    assert regex.fullmatch(r"\w+ \p{Greek}+ου", greek) and regex.fullmatch(
        r"(?!김민준)\p{Hangul}{3} 씨", korean
    )


def test_surrogates_are_consistent_across_formats_and_deterministic_per_key(spark):
    texts = ["+1 (202) 555-0143 jo@example.com", "202-555-0143 JO@EXAMPLE.COM"]
    first, second = pseudonymise_texts(spark, texts)
    assert re.sub(r"\W", "", first).upper() == "1" + re.sub(r"\W", "", second)
    assert (
        pseudonymise_texts(spark, texts)
        == [first, second]
        != pseudonymise_texts(spark, texts, b"another made-up key")
    )


@pytest.mark.parametrize("settings", [{}, UNOPTIMISED_CONF])
def test_surrogates_avoid_collisions_in_small_value_space(spark, settings):
    addresses = [
        ".".join(f"{number:04}") for number in Random(0).sample(range(10_000), 1500)
    ]
    with session_settings(spark, settings):
        surrogates = pseudonymise_texts(spark, addresses * 2)
    assert (
        surrogates[:1500] == surrogates[1500:]
        and len(set(surrogates) - set(addresses)) == 1500
        and {*map(len, surrogates)} == {7}
    )


def test_generates_synthetic_names_when_name_pool_is_exhausted(spark):
    name_pool = names.GIVEN_NAMES["greek", "female"]
    rows = [{"kind": "given_name", "value": f"female {name}"} for name in name_pool]
    entities = create_df(spark, rows, "kind string, value string")
    surrogates = {
        name
        for (name,) in collect_sorted_tuples(
            assign_surrogates(entities, KEY), "surrogate"
        )
    }
    assert len(surrogates - set(name_pool)) == len(name_pool) and all(
        regex.fullmatch(r"\p{Greek}+α", name) for name in surrogates
    )


def test_pii_free_and_edge_case_texts_are_unchanged(spark):
    rows = make_edge_case_rows()
    rows[6][
        "text"
    ] = "On 2026-03-07 at 12:30:45, 1,234.50 of 1774833860342 in 1.2.3.4.5, std::abc. New York."
    result = pseudonymise(with_conflicting_columns(create_corpus_df(spark, rows)), KEY)
    assert sorted(collect_dicts(result.select(*rows[0])), key=repr) == sorted(
        rows, key=repr
    )
    assert result.filter(
        "retries != 'extra' OR result != 'extra' OR size(surrogates) > 0"
    ).isEmpty()


def test_replaces_all_pii_in_sample_corpus(spark, sample_dir):
    pii_pattern = re.compile(
        r"\S+@\S+\.com|\(\d{3}\) \d{3}-\d{4}|\b\d{16}\b|\b\d+\.\d+\.\d+\.\d+\b"
    )
    before = collect_sorted_tuples(
        queries.read_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    after = dict(
        collect_sorted_tuples(
            queries.pseudonymised_documents(spark, sample_dir), "doc_id", "text"
        )
    )
    assert any(pii_pattern.search(text) for _, text in before)
    for doc_id, text in before:
        assert pii_pattern.sub("", text) == pii_pattern.sub("", after[doc_id])
        assert not any(value in after[doc_id] for value in pii_pattern.findall(text))
