import hashlib
import ipaddress
import random
import re
from datetime import date, datetime
from itertools import product

import pytest
from pyspark.sql.functions import col, lit

from milepost.llm.pseudonyms import feistel, pseudonymize, restore
from milepost.llm.queries import read_corpus
from milepost.scratch import materialize
from tests.comparison import get_physical_plan
from tests.llm import corpus

# The key and all PII values are synthetic or published test numbers.
_KEY = "test key"
_PII_VALUES = [
    "Jo.Doe+1@mail.example.com",
    "renée.josé@example.org",
    "4111111111111111",
    "4111 1111 1111 1111",
    "3782-822463-10005",
    "DE89370400440532013000",
    "GB82 WEST 1234 5698 7654 32",
    "123-45-6789",
    "+1 (136) 555-0142",
    "136.555.0142",
    "+44 20 7946 0958",
    "192.0.2.41",
    "1984-02-29",
    "02/29/1984",
    "29.02.1984",
    "1984-02-29T10",
]
_NON_PII_VALUES = (
    "4111111111111112 DE88370400440532013000 666-45-6789 123-00-6789 192.0.2.256 192.0.02.1 "
    "1.2.3.4.5 1983-02-29 1899-12-31 0000-00-00 0.4111111111111111 ab4111111111111111 v4.0 @home"
)


@pytest.fixture(scope="module")
def pseudonyms(spark) -> dict[str, str]:
    texts = [f"é ({value}), again {value}." for value in _PII_VALUES]
    rows = corpus.listed(pseudonymize(corpus.documents(spark, texts), _KEY))
    assert [row["n_replaced"] for row in rows] == [2] * len(_PII_VALUES)
    replacements = [
        re.fullmatch(r"é \((.*)\), again \1\.", row["text"])[1] for row in rows
    ]
    return dict(zip(_PII_VALUES, replacements))


def _get_format_mask(value: str) -> str:
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "9", value)))


def _extract_digits(value: str) -> str:
    return re.sub(r"\D", "", value)


def test_feistel_matches_reference_permutation_and_is_invertible(spark):
    radices = [3, 10, 7]
    secret = hashlib.sha256(_KEY.encode()).hexdigest()

    def reference_feistel(digits: list[int]) -> list[int]:
        for round_index in range(10):
            fixed_half = digits[(round_index + 1) % 2 :: 2]
            seed = hashlib.sha256(
                f"{secret}:{round_index}:{radices}:{fixed_half}".encode()
            ).hexdigest()
            for position in range(round_index % 2, 3, 2):
                shift = int(
                    hashlib.sha256(f"{seed}:{position}".encode()).hexdigest()[:12], 16
                )
                digits[position] = (digits[position] + shift) % radices[position]
        return digits

    domain = [list(digits) for digits in product(*map(range, radices))]
    encrypted = feistel(col("value"), lit(radices), _KEY)
    decrypted = feistel(encrypted, lit(radices), _KEY, backwards=True)
    rows = (
        spark.createDataFrame(domain, "ARRAY<INT>")
        .select("value", encrypted, decrypted)
        .collect()
    )
    assert sorted(row[1] for row in rows) == domain
    assert all(
        row[0] == row[2] and row[1] == reference_feistel(list(row[0])) for row in rows
    )


def test_pseudonyms_differ_from_originals_but_preserve_format(pseudonyms):
    assert all(
        pseudonym != original
        and _get_format_mask(pseudonym) == _get_format_mask(original)
        for original, pseudonym in pseudonyms.items()
    )


def test_pseudonyms_are_valid_values(pseudonyms):
    card_digits = [int(digit) for digit in pseudonyms["4111111111111111"]]
    assert (
        sum(
            card_digits[1::2]
            + [sum(divmod(2 * digit, 10)) for digit in card_digits[::2]]
        )
        % 10
        == 0
    )
    iban = pseudonyms["GB82 WEST 1234 5698 7654 32"].replace(" ", "")
    assert int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
    assert ipaddress.ip_address(pseudonyms["192.0.2.41"])
    assert pseudonyms["Jo.Doe+1@mail.example.com"].endswith("@mail.example.com")


def test_pseudonyms_are_consistent_across_formats(pseudonyms):
    assert (
        _extract_digits(pseudonyms["4111 1111 1111 1111"])
        == pseudonyms["4111111111111111"]
    )
    assert _extract_digits(pseudonyms["+1 (136) 555-0142"]) == "1" + _extract_digits(
        pseudonyms["136.555.0142"]
    )
    expected_date = date.fromisoformat(pseudonyms["1984-02-29"])
    assert (
        datetime.strptime(pseudonyms["02/29/1984"], "%m/%d/%Y").date() == expected_date
    )
    assert (
        datetime.strptime(pseudonyms["29.02.1984"], "%d.%m.%Y").date() == expected_date
    )


def test_detects_card_number_adjacent_to_year(spark, pseudonyms):
    card_number = "4111 1111 1111 1111"
    # These years cover all ten Luhn checksums, so one forms a valid card number with the card's
    # prefix, and another with its pseudonym's prefix.
    years = range(2020, 2030)
    texts = [f"in {year} {card_number}." for year in years] + [
        f"{card_number} {year}" for year in years
    ]
    pseudonymized_df = materialize(pseudonymize(corpus.documents(spark, texts), _KEY))
    actual = [row["text"] for row in corpus.listed(pseudonymized_df)]
    assert not any(card_number in text for text in actual)
    assert sum(pseudonyms[card_number] in text for text in actual) == len(texts) - 2
    assert [
        row["text"] for row in corpus.listed(restore(pseudonymized_df, _KEY))
    ] == texts


def test_different_key_produces_different_pseudonyms(spark, pseudonyms):
    rows = corpus.listed(
        pseudonymize(corpus.documents(spark, _PII_VALUES), "another key")
    )
    assert not {row["text"] for row in rows} & {*pseudonyms.values(), *_PII_VALUES}


def test_non_pii_values_and_edge_case_rows_are_unchanged(spark):
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        _NON_PII_VALUES,
        "7" * 100_000,
        "a." * 50_000 + "@",
        "1 " * 50_000,
    ]
    rows = [(None, text, None) for text in texts * 2]
    result_df = pseudonymize(
        corpus.with_conflicting_columns(corpus.table(spark, rows)), _KEY
    )
    assert "Python" not in get_physical_plan(result_df)
    actual = corpus.listed(result_df)
    assert sorted(str(row["text"]) for row in actual) == sorted(map(str, texts * 2))
    assert {row["n_replaced"] for row in actual} == {
        0
    } and corpus.preserves_conflicting_columns(actual)
    assert pseudonymize(corpus.table(spark, []), _KEY).collect() == []


def test_sample_corpus_and_random_value_combinations_round_trip(spark, sample_tables):
    rng = random.Random(0)
    values = [*_PII_VALUES, *_NON_PII_VALUES.split()]
    texts = [
        rng.choice([" ", ", ", "\n"]).join(rng.choices(values, k=6)) for _ in range(200)
    ]
    texts += [row["text"] for row in corpus.listed(read_corpus(spark, sample_tables))]
    pseudonymized_df = materialize(pseudonymize(corpus.documents(spark, texts), _KEY))
    assert [
        row["text"] for row in corpus.listed(restore(pseudonymized_df, _KEY))
    ] == texts
    for row, text in zip(corpus.listed(pseudonymized_df), texts):
        assert len(row["text"]) == len(text)
        contacts = re.findall(r"[\w.+]+@\w+\.[\w.]+|\+1 \(\d+\) \d+-\d+", text)
        assert not any(contact in row["text"] for contact in contacts)
