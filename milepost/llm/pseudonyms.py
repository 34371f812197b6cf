"""Format-preserving pseudonymization of personal data (PII) using built-in Spark functions.

A value that passes validation for its type is encoded as mixed-radix digits, permuted by a keyed
Feistel network and written back in the same format, with any check digits recomputed. Equal values
therefore get the same pseudonym in every document, distinct values never collide, no mapping table
is stored or shuffled, and anyone with the key can restore the text.

Supported types, and what stays visible: email addresses (accented letters and the domain), IBANs
(the country), payment cards (the first digit), US social security numbers, phone numbers (the
international prefix), IPv4 addresses (each octet's length) and numeric dates from 1900 to 2099.
"""

import hashlib
import re
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_min,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    date_diff,
    element_at,
    floor,
    format_string,
    get,
    left,
    length,
    lit,
    lpad,
    pmod,
    regexp_extract,
    regexp_extract_all,
    reverse,
    sequence,
    sha2,
    size,
    split,
    struct,
    substr,
    substring_index,
    transform,
    translate,
    when,
    zip_with,
)

from milepost.llm.columns import let

DATE_FORMATS = ("yyyy-MM-dd", "yyyy/MM/dd", "MM/dd/yyyy", "dd.MM.yyyy")
_ROUNDS = 10
# Cycle walking continues with probability 0.1 per step, so in practice it never hits this limit.
_CYCLE_WALK_STEPS = 32
# The years 1900 to 2099 have 17 × 4297 days.
_FIRST_DAY = date(1900, 1, 1)
_DAY_RADICES = (17, 4297)

Permute = Callable[[Column, Column], Column]


@dataclass(frozen=True)
class _PiiType:
    """A PII type's regex and its replacement function, which returns null for invalid values."""

    name: str
    pattern: str
    replace: Callable[[Column, Permute], Column]


def pseudonymize(
    documents: DataFrame, key: str, date_formats: Sequence[str] = DATE_FORMATS
) -> DataFrame:
    """Replace PII in ``text`` with pseudonyms and add the replacement count as ``n_replaced``.

    Text length and all other content are preserved, including matches that fail validation. Null
    text stays null, with a count of 0. ``date_formats`` are built from ``yyyy``, ``MM`` and ``dd``;
    if two match the same pattern, the first takes precedence. The query plan contains a digest of
    the key that is as sensitive as the key itself, so keep plans and event logs private.
    """
    return _rewrite_pii(documents, key, date_formats, backwards=False)


def restore(
    documents: DataFrame, key: str, date_formats: Sequence[str] = DATE_FORMATS
) -> DataFrame:
    """Reverse ``pseudonymize``, given the same key and date formats."""
    return _rewrite_pii(documents, key, date_formats, backwards=True)


def feistel(
    digits: Column, radices: Column, key: str, backwards: bool = False
) -> Column:
    """Apply a keyed Feistel permutation to an array of digits, each less than its radix.

    The two halves are the even and odd positions. Each round adds a keyed SHA-256 of one half to
    the other, element-wise, so running the rounds in reverse and subtracting inverts it.
    """
    key_digest = lit(hashlib.sha256(key.encode()).hexdigest())
    rounds, sign = (range(_ROUNDS)[::-1], -1) if backwards else (range(_ROUNDS), 1)

    def run_round(state: Column, round_index: Column, bases: Column) -> Column:
        def is_fixed(index: Column) -> Column:
            return (index + round_index) % 2 == 1

        def shift_digit(digit: Column, index: Column, seed: Column) -> Column:
            digest = sha2(concat_ws(":", seed, index), 256).substr(1, 12)
            shifted = pmod(
                digit + sign * conv(digest, 16, 10).cast("long"), bases[index]
            )
            return when(is_fixed(index), digit).otherwise(shifted.cast("int"))

        fixed_half = F.filter(state, lambda _, index: is_fixed(index))
        hash_inputs = (
            key_digest,
            round_index,
            bases.cast("string"),
            fixed_half.cast("string"),
        )
        return let(
            sha2(concat_ws(":", *hash_inputs), 256),
            lambda seed: transform(
                state, lambda digit, index: shift_digit(digit, index, seed)
            ),
        )

    def run_all_rounds(bases: Column) -> Column:
        return aggregate(
            lit(list(rounds)), digits, lambda state, n: run_round(state, n, bases)
        )

    return let(radices, run_all_rounds)


def _rewrite_pii(
    documents: DataFrame, key: str, formats: Sequence[str], backwards: bool
) -> DataFrame:
    pii_types = [*_PII_TYPES, *map(_build_date_pii_type, formats)]
    # Do not match inside a longer word or a longer dot-separated number.
    alternation = "|".join(pii.pattern for pii in pii_types)
    pattern = rf"(?<![A-Za-z0-9])(?:{alternation})(?![A-Za-z0-9]|(?<=\d)\.\d)"

    def replace_value(value: Column) -> Column:
        expr = F
        for pii in pii_types:
            permute = partial(feistel, key=f"{pii.name}:{key}", backwards=backwards)
            expr = expr.when(
                value.rlike(f"^(?:{pii.pattern})$"), pii.replace(value, permute)
            )
        return expr

    def rebuild_text(matches: Column, pseudonyms: Column) -> Column:
        def append_replacement(segment: Column, i: Column) -> Column:
            return concat_ws("", segment, coalesce(get(pseudonyms, i), get(matches, i)))

        count = size(array_compact(pseudonyms))
        new_text = array_join(transform(split("text", pattern), append_replacement), "")
        return _result_struct(when(count > 0, new_text).otherwise(col("text")), count)

    rewritten = let(
        regexp_extract_all("text", lit(pattern), 0),
        lambda matches: let(
            transform(matches, replace_value), partial(rebuild_text, matches)
        ),
    )
    unchanged = _result_struct(col("text"), lit(0))
    result = when(col("text").rlike("[0-9@]"), rewritten).otherwise(unchanged)
    return documents.withColumn("n_replaced", result).withColumns(
        {"text": col("n_replaced.text"), "n_replaced": col("n_replaced.count")}
    )


def _result_struct(text: Column, count: Column) -> Column:
    return struct(text.alias("text"), count.cast("long").alias("count"))


def _permute_alphanumerics(value: Column, permute: Permute) -> Column:
    """Permute a value's ASCII letters and digits, preserving each character's class and case."""

    def get_base_code(char: Column) -> Column:
        return (
            when(char <= "9", ord("0")).when(char <= "Z", ord("A")).otherwise(ord("a"))
        )

    def permute_chars(chars: Column) -> Column:
        digits = transform(chars, lambda char: F.ascii(char) - get_base_code(char))
        radices = transform(chars, lambda char: when(char <= "9", 10).otherwise(26))
        permuted = permute(digits, radices)
        return zip_with(
            chars, permuted, lambda char, digit: F.char(get_base_code(char) + digit)
        )

    return _replace_alphanumerics(
        value, let(_extract_alphanumerics(value), permute_chars)
    )


def _extract_alphanumerics(value: Column) -> Column:
    return regexp_extract_all(value, lit("[A-Za-z0-9]"), 0)


def _replace_alphanumerics(template: Column, chars: Column) -> Column:
    """Replace the letters and digits in ``template`` with the elements of ``chars``, in order."""
    seps = split(template, "[A-Za-z0-9]")
    return array_join(
        zip_with(seps, chars, lambda sep, char: concat_ws("", sep, char)), ""
    )


def _drop_prefix(value: Column, prefix_length: int) -> Column:
    return substr(value, lit(prefix_length + 1))


def _replace_email(value: Column, permute: Permute) -> Column:
    local_part, domain = (substring_index(value, "@", side) for side in (1, -1))
    return concat(_permute_alphanumerics(local_part, permute), lit("@"), domain)


def _luhn_checksum(number: Column) -> Column:
    """Compute the Luhn checksum of a number's digits, which is 0 for a valid card."""

    def weight_digit(digit: Column, index: Column) -> Column:
        doubled = translate(digit, string.digits, "0246813579")
        return when(index % 2 == 1, doubled).otherwise(digit).cast("int")

    terms = transform(reverse(_extract_alphanumerics(number)), weight_digit)
    return aggregate(terms, lit(0), lambda acc, term: acc + term) % 10


def _replace_card(value: Column, permute: Permute) -> Column:
    def append_check_digit(payload: Column) -> Column:
        check_digit = (10 - _luhn_checksum(concat(payload, lit("0")))) % 10
        return concat(payload, check_digit.cast("string"))

    payload = left(value, length(value) - 1)
    permuted = concat(
        payload.substr(1, 1), _permute_alphanumerics(_drop_prefix(payload, 1), permute)
    )
    return when(_luhn_checksum(value) == 0, let(permuted, append_check_digit))


def _replace_grouped_card(value: Column, permute: Permute) -> Column:
    """Replace a card within five four-digit groups, where the first or last is, say, a year.

    The first four groups are treated as the card if they pass the Luhn check. A card in the last
    four is permuted until the first four fail it (cycle walking), so ``restore`` can locate it.
    """
    width = len("0000 0000 0000 0000")

    def starts_with_card(groups: Column) -> Column:
        return _luhn_checksum(groups.substr(1, width)) == 0

    def cycle_walk(offset: Column) -> Column:
        def step(acc: Column, i: Column) -> Column:
            card = let(
                substr(acc, offset + 1, lit(width)),
                lambda pan: _replace_card(pan, permute),
            )
            updated = concat(left(acc, offset), card, substr(acc, offset + width + 1))
            return when(
                (i == 0) | ((offset > 0) & starts_with_card(acc)), updated
            ).otherwise(acc)

        return aggregate(sequence(lit(0), lit(_CYCLE_WALK_STEPS)), value, step)

    return let(
        when(starts_with_card(value), 0).otherwise(length(value) - width), cycle_walk
    )


def _replace_iban(value: Column, permute: Permute) -> Column:
    country = value.substr(1, 2)
    account = _drop_prefix(value, 4)

    def update_mod97(remainder: Column, char: Column) -> Column:
        multiplier = when(char <= "9", 10).otherwise(100)
        return (remainder * multiplier + conv(char, 36, 10).cast("int")) % 97

    def build_iban(bban: Column) -> Column:
        remainder = aggregate(
            _extract_alphanumerics(concat(bban, country, lit("00"))),
            lit(0),
            update_mod97,
        )
        return concat(country, lpad((98 - remainder).cast("string"), 2, "0"), bban)

    is_valid = build_iban(account) == value
    return when(is_valid, let(_permute_alphanumerics(account, permute), build_iban))


def _replace_ssn(value: Column, permute: Permute) -> Column:
    """Permute an SSN within the valid ranges: area 1-899 except 666, group 1-99, serial 1-9999."""
    area, group, serial = (split(value, "-")[part].cast("int") for part in range(3))
    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    digits = array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)

    def format_ssn(permuted: Column) -> Column:
        new_area = permuted[0] + 1 + (permuted[0] + 1 >= 666).cast("int")
        return format_string(
            "%03d-%02d-%04d", new_area, permuted[1] + 1, permuted[2] + 1
        )

    return when(is_valid, let(permute(digits, lit([898, 99, 9999])), format_ssn))


def _replace_phone(value: Column, permute: Permute) -> Column:
    """Permute a phone number, preserving a leading +1 or else the two digits after a plus sign.

    Preserving +1 gives a number the same pseudonym with or without that prefix.
    """
    pattern = r"^(\+1|1(?=\D)|\+\d\D*\d|)(.*)"
    prefix, number = (regexp_extract(value, pattern, group) for group in (1, 2))
    is_valid = size(_extract_alphanumerics(value)).between(8, 15)
    return when(is_valid, concat(prefix, _permute_alphanumerics(number, permute)))


def _replace_ip_address(value: Column, permute: Permute) -> Column:
    """Permute each octet within the range for its digit count: 0-9, 10-99 or 100-255."""
    octets = split(value, r"\.")
    lower_bounds, radices = (
        transform(octets, lambda octet: element_at(lit(by_length), length(octet)))
        for by_length in ([0, 10, 100], [10, 90, 156])
    )
    digits = zip_with(octets, lower_bounds, lambda octet, low: octet.cast("int") - low)
    in_range = zip_with(
        digits, radices, lambda digit, radix: digit.between(0, radix - 1)
    )
    permuted = zip_with(
        permute(digits, radices), lower_bounds, lambda digit, low: digit + low
    )
    return when(array_min(in_range), array_join(permuted.cast("array<string>"), "."))


def _build_date_pii_type(date_format: str) -> _PiiType:
    fields = ("yyyy", "MM", "dd")
    hi_radix, lo_radix = _DAY_RADICES

    def replace_date(value: Column, permute: Permute) -> Column:
        def format_date(iso_date: Column) -> Column:
            by_field = {
                field: split(iso_date, "-")[index] for index, field in enumerate(fields)
            }
            format_parts = re.split(f"({'|'.join(fields)})", date_format)
            output_parts = [by_field.get(part, lit(part)) for part in format_parts]
            return concat(*output_parts, _drop_prefix(value, len(date_format)))

        def permute_day(day: Column) -> Column:
            digits = array(floor(day / lo_radix).cast("int"), day % lo_radix)
            new_day = let(
                permute(digits, lit([hi_radix, lo_radix])),
                lambda d: d[0] * lo_radix + d[1],
            )
            iso_date = date_add(lit(_FIRST_DAY), new_day).cast("string")
            return when(
                day.between(0, hi_radix * lo_radix - 1), let(iso_date, format_date)
            )

        parts = [
            value.substr(date_format.index(field) + 1, len(field)) for field in fields
        ]
        return let(
            date_diff(concat_ws("-", *parts).try_cast("date"), lit(_FIRST_DAY)),
            permute_day,
        )

    pattern = re.sub("[yMd]", r"\\d", re.escape(date_format))
    return _PiiType(
        "date", rf"{_NOT_FRACTION_PATTERN}{pattern}(?:T\d\d)?", replace_date
    )


_NOT_FRACTION_PATTERN = r"(?=\d)(?<!\d\.)"
# Patterns depend only on properties that pseudonyms preserve, so restore matches the same spans.
_PII_TYPES = (
    _PiiType(
        "email",
        r"[A-Za-z0-9][A-Za-z0-9._%+À-ɏ-]{0,63}+@(?:[A-Za-z0-9-]{1,63}+\.){1,8}[A-Za-z]{2,24}",
        _replace_email,
    ),
    _PiiType(
        "iban",
        r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{0,2}\d|(?<=\d)))",
        _replace_iban,
    ),
    _PiiType(
        "card",
        _NOT_FRACTION_PATTERN + r"\d{4}(?:[ -]\d{4}){4}(?! \d{4}|[-/.@_%+][A-Za-z0-9])",
        _replace_grouped_card,
    ),
    _PiiType(
        "card",
        _NOT_FRACTION_PATTERN
        + r"(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5})",
        _replace_card,
    ),
    _PiiType("ssn", r"\d{3}-\d\d-\d{4}", _replace_ssn),
    _PiiType(
        "ip", _NOT_FRACTION_PATTERN + r"\d{1,3}(?:\.\d{1,3}){3}", _replace_ip_address
    ),
    _PiiType(
        "phone",
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}",
        _replace_phone,
    ),
    _PiiType("phone", r"\+\d(?:[ ()-]{0,2}\d){7,14}", _replace_phone),
)
