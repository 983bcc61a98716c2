"""All names, addresses and numbers in this file are fake test data."""

import ipaddress
import re
from itertools import product

import pytest

from curbstop.llm import jobs
from curbstop.llm.entities import GIVEN_NAMES
from curbstop.llm.surrogates import replace_personal_data
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    generate_text,
    sample,
)

PII_TEXTS = {
    "email": "Write to Jo.Doe84@Mail.example.com, jo.doe84@mail.example.com or kim@mail.example.com.",
    "phone": "+1 (714) 555-0145 / 714.555.0145 / 1-714-555-0145 / (714) 555-0146 / +49 30 5550123",
    "card": "4111 1111 1111 1111 / 4111111111111111 / 3782-822463-10005 / 5000000000000001",
    "iban": "DE00 1234 5678 9012 3456 78 / DE00123456789012345678 / GB00TEST12345612345678",
    "street": "At 120 Quill Pen Road, not 7 Quill Pen Road or 45 Anna Quill St.",
    "ssn": "000-12-3456",
    "ip": "192.0.2.17 / 198.51.100.7 / 2001:db8::8a2e:370:7334",
    "latin": "Anna Schmidt met Mr. Okafor and John Schmidt. Then SCHMIDT thanked Anna, not the Schmidts.",
    "elsewhere": "Dr Okafor-Schmidt",
    "scripts": "Ольга Петрова / Иван Петров / Νίκος Παππάς",
    "unspaced": "电话714-555-0145。🙂",
    "long": f"{generate_text(0, 300_000)} 192.0.2.17",
    "crowded": " / ".join(
        f"10.1.{100 + number // 100}.{100 + number % 100}" for number in range(10_000)
    ),
}
PII_FREE_TEXTS = [
    *EDGE_CASE_TEXTS,
    "Version 1.2.3.4.5 of 2024-01-15, 999.1.1.1, a@b, ab4111111111111111cd",
    "GNU General Public License",
    "In 1999 the Road was 3 Metres Wide, see AB12 THIS THAT",
]


def shape(text):
    return "".join(
        "9" if c.isdigit() else "A" if c.isupper() else "a" if c.isalpha() else c
        for c in text
    )


def digits(text):
    return re.sub(r"\D", "", text)


@pytest.fixture(scope="module")
def replaced(spark):
    rows = collect_sorted_by_id(
        replace_personal_data(
            make_documents(spark, [*PII_TEXTS.values(), *PII_FREE_TEXTS]), "key"
        )
    )
    return dict(zip([*PII_TEXTS, *PII_FREE_TEXTS], rows, strict=True))


@pytest.mark.parametrize("name", sorted(PII_TEXTS.keys() - {"ip", "latin", "scripts"}))
def test_surrogates_preserve_format(replaced, name):
    assert replaced[name]["text"] != PII_TEXTS[name] and shape(
        replaced[name]["text"]
    ) == shape(PII_TEXTS[name])


def test_texts_without_pii_are_unchanged(replaced):
    assert [
        (replaced[text]["text"], replaced[text]["entities"]) for text in PII_FREE_TEXTS
    ] == [(text, []) for text in PII_FREE_TEXTS]


def test_surrogates_are_consistent_across_formats_and_documents(replaced):
    mixed_case, lowercase, same_domain = (
        entity["surrogate"] for entity in replaced["email"]["entities"]
    )
    assert (
        mixed_case.lower() == lowercase
        and "doe" not in lowercase
        and "example" not in lowercase
        and lowercase.endswith(".com")
    )
    assert (
        same_domain != lowercase
        and same_domain.split("@")[1] == lowercase.split("@")[1]
    )
    international, dotted, dashed, other_number, german = map(
        digits, replaced["phone"]["text"].split(" / ")
    )
    assert (
        international == dashed == f"1{dotted}"
        and dotted == digits(replaced["unspaced"]["text"]) != other_number
    )
    assert german.startswith("49")
    assert replaced["long"]["text"].split()[-1] == replaced["ip"]["text"].split()[0]


def test_card_and_ip_surrogates_are_valid(replaced):
    cards = list(map(digits, replaced["card"]["text"].split(" / ")))
    assert cards[0] == cards[1] and [card[0] for card in cards] == list("4435")
    for card in cards:
        assert (
            sum(
                sum(divmod(int(digit) * (1 + index % 2), 10))
                for index, digit in enumerate(card[::-1])
            )
            % 10
            == 0
        )
    assert [
        ipaddress.ip_address(text).version
        for text in replaced["ip"]["text"].split(" / ")
    ] == [4, 4, 6]
    assert [entity["kind"] for entity in replaced["ip"]["entities"]] == [
        "ipv4",
        "ipv4",
        "ipv6",
    ]


def test_iban_surrogates_preserve_country_and_bank_with_valid_check_digits(replaced):
    spaced, compact, british = replaced["iban"]["text"].split(" / ")
    assert (
        spaced.replace(" ", "") == compact
        and compact.startswith("DE")
        and re.match(r"GB\d\dTEST", british)
    )
    for iban in (compact, british):
        assert (
            int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4]))
            % 97
            == 1
        )


def test_addresses_on_same_street_share_street_surrogate(replaced):
    assert re.fullmatch(
        r"At [1-9]\d\d (\w+ \w+) Road, not [1-9] \1 Road or .* St\.",
        replaced["street"]["text"],
    )
    assert not {"Quill", "Anna"} & set(replaced["street"]["text"].split())


def test_name_surrogates_preserve_gender_script_and_shared_surnames(replaced):
    pattern = r"(\w+) (\w+) met Mr\. (\w+) and (\w+) \2\. Then (\w+) thanked \1, not the Schmidts\."
    female_name, surname, other_surname, male_name, uppercase_surname = re.fullmatch(
        pattern, replaced["latin"]["text"]
    ).groups()
    assert female_name in set(GIVEN_NAMES["female", "latin"]) - {
        "Anna"
    } and male_name in set(GIVEN_NAMES["male", "latin"]) - {"John"}
    assert (
        uppercase_surname == surname.upper() != "SCHMIDT"
        and replaced["elsewhere"]["text"] == f"Dr {other_surname}-{surname}"
    )
    cyrillic_female, cyrillic_male, greek_male = (
        name.split() for name in replaced["scripts"]["text"].split(" / ")
    )
    assert cyrillic_female[0] in GIVEN_NAMES["female", "cyrillic"] and re.fullmatch(
        "[А-Я][а-я]{3}ова", cyrillic_female[1]
    )
    assert cyrillic_male[0] in GIVEN_NAMES["male", "cyrillic"] and re.fullmatch(
        "[А-Я][а-я]{3}ов", cyrillic_male[1]
    )
    assert greek_male[0] in GIVEN_NAMES["male", "greek"] and re.fullmatch(
        "[Α-Ω][α-ω]+", greek_male[1]
    )


def test_surrogates_are_unique_and_disjoint_from_inputs_in_dense_value_space(spark):
    addresses = [".".join(octets) for octets in product(*["123456789"] * 3, "1234")]
    titled_names = [
        f"Mr {consonant}{vowel}"
        for consonant in "BCDFGHJKLMNPRSTVWZ"
        for vowel in "aeiou"
    ]
    full_names = [f"{name} Quill" for pool in GIVEN_NAMES.values() for name in pool]
    texts = [*addresses, *titled_names, *full_names]
    surrogates = [
        row["text"]
        for row in collect_sorted_by_id(
            replace_personal_data(make_documents(spark, texts), "key")
        )
    ]
    assert len(set(surrogates)) == len(texts) and not set(surrogates) & set(texts)
    assert all(ipaddress.IPv4Address(text) for text in surrogates[: len(addresses)])


def test_surrogates_depend_on_secret_but_not_partitioning(spark, replaced):
    case_names = ["email", "phone", "card", "ssn", "ip", "latin"]
    docs_df = make_documents(spark, map(PII_TEXTS.get, case_names)).repartition(4)
    same_secret_texts, other_secret_texts = (
        [
            row["text"]
            for row in collect_sorted_by_id(replace_personal_data(docs_df, secret))
        ]
        for secret in ("key", "another")
    )
    assert same_secret_texts == [
        replaced[name]["text"] for name in case_names
    ] and not set(same_secret_texts) & set(other_secret_texts)


def test_job_replaces_sample_pii_and_preserves_other_text(spark, small_dir):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+com|\b\d{16}\b|\+1 \(\d{3}\) \d{3}-\d{4}|\b\d+\.\d+\.\d+\.\d+",
        re.IGNORECASE,
    )
    rows = collect_sorted_by_id(jobs.pseudonymized_documents(spark, small_dir))
    for row, document in zip(rows, sample(small_dir), strict=True):
        pii_values = pii_pattern.findall(document["text"])
        assert row["n_entities"] == len(pii_values) and not any(
            value in row["text"] for value in pii_values
        )
        assert pii_pattern.split(row["text"]) == pii_pattern.split(document["text"])
    assert sum(row["n_entities"] for row in rows) > 50
