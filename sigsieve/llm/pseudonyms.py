"""Keyed, format-preserving pseudonymisation of PII in text, using only native Spark expressions.

Regexes match candidates at the start of every run of digits or letters, so candidates may overlap. They are validated
before being selected left to right, so an adjacent number cannot hide a valid value. `feistel.permute` maps each
selected value to another valid value of the same kind. Equal values get the same pseudonym in every document,
regardless of punctuation; distinct values never collide; and the mapping is reversible with the key.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable
from functools import cache, partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_min,
    array_position,
    array_prepend,
    array_repeat,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    date_format,
    datediff,
    decode,
    expr,
    format_string,
    get,
    greatest,
    left,
    length,
    lit,
    lpad,
    pmod,
    regexp_extract,
    regexp_extract_all,
    reverse,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    try_to_date,
    unhex,
    when,
    zeroifnull,
    zip_with,
)

from sigsieve.config import require
from sigsieve.llm import feistel
from sigsieve.llm.expressions import let, evaluate_once, integer_divide

Permute = Callable[[Column, Column], Column]

_MIN_DATE = "1900-01-01"
# Radices that encode the 73,049 days from 1900 to 2099 as two mixed-radix digits.
_DAY_RADICES = (17, 4297)
# Date formats, keyed by separator.
_DATE_FORMATS = {"-": "yyyy-MM-dd", ".": "dd.MM.yyyy", "/": "MM/dd/yyyy"}
# Code point boundaries of Cyrillic upper and lower case, so that each case is permuted separately, as for Latin.
_CYRILLIC_CASE_BOUNDARIES = (0x410, 0x430, 0x450)


def _extract_digits(value: Column) -> Column:
    return regexp_extract_all(value, lit("[0-9]"), 0).cast("array<bigint>")


def _fill_template(template: Column, slot_pattern: str, values: Column) -> Column:
    """Replace the matches of `slot_pattern` in `template` with `values`, in order."""
    filled = zip_with(
        split(template, slot_pattern),
        values,
        lambda text, value: concat_ws("", text, value),
    )
    return array_join(filled, "")


def _permute_digits(digits: Column, permute: Permute) -> Column:
    return permute(digits, array_repeat(lit(10), size(digits)))


def _append_luhn_digit(payload: Column) -> Column:
    doubled = transform(
        reverse(payload),
        lambda d, i: when((i % 2 == 0) & (d < 9), 2 * d % 9).otherwise(d),
    )
    return array_append(
        payload,
        pmod(-aggregate(doubled, lit(0).cast("long"), lambda acc, x: acc + x), 10),
    )


def _pseudonymise_card(value: Column, permute: Permute) -> Column:
    digits = _extract_digits(value)
    payload = F.slice(digits, 1, size(digits) - 1)
    new_digits = let(_permute_digits(payload, permute), _append_luhn_digit)
    return when(
        _append_luhn_digit(payload) == digits,
        _fill_template(value, "[0-9]", new_digits),
    )


def _iban_remainder(value: Column) -> Column:
    def update_remainder(remainder: Column, number: Column) -> Column:
        return (remainder * when(number < 10, 10).otherwise(100) + number) % 97

    rotated = regexp_extract_all(
        concat(substr(value, lit(5)), left(value, lit(4))), lit("[^ ]"), 0
    )
    return aggregate(
        transform(rotated, lambda char: conv(char, 36, 10).cast("int")),
        lit(0),
        update_remainder,
    )


def _build_iban(country: Column, account: Column) -> Column:
    check_digits = 98 - _iban_remainder(concat(country, lit("00"), account))
    return concat(country, lpad(check_digits.cast("string"), 2, "0"), account)


def _pseudonymise_iban(value: Column, permute: Permute) -> Column:
    country = left(value, lit(2))
    account = substr(value, lit(5))
    new_account = _fill_template(
        account, "[0-9]", _permute_digits(_extract_digits(account), permute)
    )
    return when(
        _build_iban(country, account) == value,
        let(new_account, partial(_build_iban, country)),
    )


def _pseudonymise_ssn(value: Column, permute: Permute) -> Column:
    def format_ssn(parts: Column) -> Column:
        return format_string(
            "%03d-%02d-%04d",
            parts[0] + when(parts[0] < 665, 1).otherwise(2),
            parts[1] + 1,
            parts[2] + 1,
        )

    area, group, serial = (split(value, "-")[i].cast("int") for i in range(3))
    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    symbols = array(area - when(area < 666, 1).otherwise(2), group - 1, serial - 1)
    return when(is_valid, let(permute(symbols, lit([898, 99, 9999])), format_ssn))


def _pseudonymise_phone(value: Column, permute: Permute) -> Column:
    """Pseudonymise a phone number, preserving the country code, or only its first digit if it is not delimited."""
    prefix = regexp_extract(value, r"^(?:\+[0-9]{1,3}(?![0-9])|\+[0-9])?", 0)
    number = substr(value, length(prefix) + 1)
    pseudonym = concat(
        prefix,
        _fill_template(
            number, "[0-9]", _permute_digits(_extract_digits(number), permute)
        ),
    )
    return when(size(_extract_digits(value)).between(8, 15), pseudonym)


def _pseudonymise_ipv4(value: Column, permute: Permute) -> Column:
    """Pseudonymise an IPv4 address, preserving the number of digits in each octet."""
    octets = split(value, r"\.")
    minimums = transform(octets, lambda octet: lit([0, 10, 100])[length(octet) - 1])
    radices = transform(octets, lambda octet: lit([10, 90, 156])[length(octet) - 1])
    symbols = zip_with(
        octets, minimums, lambda octet, minimum: octet.cast("int") - minimum
    )
    is_valid = array_min(
        zip_with(symbols, radices, lambda symbol, radix: symbol.between(0, radix - 1))
    )
    new_octets = zip_with(
        permute(symbols, radices),
        minimums,
        lambda symbol, minimum: (symbol + minimum).cast("string"),
    )
    return when(is_valid, array_join(new_octets, "."))


def _pseudonymise_date(value: Column, permute: Permute) -> Column:
    def apply_matching_format(convert: Callable[[str], Column]) -> Column:
        return coalesce(
            *(
                when(value.contains(sep), convert(fmt))
                for sep, fmt in _DATE_FORMATS.items()
            )
        )

    def format_date(symbols: Column) -> Column:
        new_date = date_add(min_date, (symbols[0] * low_radix + symbols[1]).cast("int"))
        return apply_matching_format(lambda fmt: date_format(new_date, fmt))

    min_date, (high_radix, low_radix) = lit(_MIN_DATE).cast("date"), _DAY_RADICES
    day_offset = datediff(
        apply_matching_format(lambda fmt: try_to_date(value, fmt)), min_date
    )
    pseudonym = let(
        permute(
            array(integer_divide(day_offset, low_radix), day_offset % low_radix),
            lit([high_radix, low_radix]),
        ),
        format_date,
    )
    return when(day_offset.between(0, high_radix * low_radix - 1), pseudonym)


@cache
def _alphabet_boundaries_sql() -> str:
    """Return a SQL array of the sorted code points at which each range of letters or digits starts and ends."""
    is_alnum = [
        unicodedata.ucd_3_2_0.category(chr(code))[0] == "L" or chr(code) in "0123456789"
        for code in range(2**16)
    ]
    boundaries = [
        code for code in range(1, 2**16) if is_alnum[code] != is_alnum[code - 1]
    ]
    return f"array({', '.join(map(str, sorted([*boundaries, *_CYRILLIC_CASE_BOUNDARIES * 2])))})"


def _pseudonymise_email(value: Column, permute: Permute) -> Column:
    """Permute the letters and digits before the @, each within its own alphabet. The mapping is case-insensitive."""
    slot_pattern = r"[\p{L}0-9](?=.*@)"
    boundaries = expr(_alphabet_boundaries_sql())

    def encode_char(char: Column) -> Column:
        def locate_in_range(n_before: Column) -> Column:
            range_start = when(n_before % 2 == 1, boundaries[n_before - 1]).otherwise(
                code_point
            )
            radix = when(
                n_before % 2 == 1, boundaries[n_before] - range_start
            ).otherwise(1)
            return struct(
                range_start.alias("first"),
                (code_point - range_start).alias("place"),
                radix.alias("radix"),
            )

        code_point = F.ascii(char)
        return let(
            array_position(
                sort_array(array_append(boundaries, code_point + 0.5)), code_point + 0.5
            )
            - 1,
            locate_in_range,
        )

    def decode_char(offset: Column, range_start: Column) -> Column:
        return decode(unhex(lpad(F.hex(offset + range_start), 8, "0")), "UTF-32")

    def replace_local_part(encoded: Column) -> Column:
        return _fill_template(
            value,
            slot_pattern,
            zip_with(
                permute(encoded["place"], encoded["radix"]),
                encoded["first"],
                decode_char,
            ),
        )

    return let(
        transform(regexp_extract_all(value, lit(slot_pattern), 0), encode_char),
        replace_local_part,
    )


class _PiiKind(NamedTuple):
    """The candidate regex and pseudonym function for one kind of PII. The pseudonym of an invalid candidate is null."""

    pattern: str
    pseudonym: Callable[[Column, Permute], Column]


PII_KINDS = {
    "email": _PiiKind(
        r"[\p{L}0-9._%+-]{1,64}+@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){0,8}\.[A-Za-z]{2,24}",
        _pseudonymise_email,
    ),
    "iban": _PiiKind(
        r"[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)",
        _pseudonymise_iban,
    ),
    "ipv4": _PiiKind(r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}", _pseudonymise_ipv4),
    "date": _PiiKind(
        r"[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}\.[0-9]{2}\.[0-9]{4}|[0-9]{2}/[0-9]{2}/[0-9]{4}",
        _pseudonymise_date,
    ),
    "ssn": _PiiKind(r"[0-9]{3}-[0-9]{2}-[0-9]{4}", _pseudonymise_ssn),
    "card": _PiiKind(
        r"[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5}",
        _pseudonymise_card,
    ),
}
# International phone numbers have no terminator. Assume that one ends with the group containing its eleventh digit, or
# earlier if what follows can only be another PII value.
_NON_PHONE_PATTERN = "|".join(
    [*(PII_KINDS[name].pattern for name in ("ipv4", "date", "ssn")), "[0-9]{13}"]
)
_NEXT_DIGIT_PATTERN = "[ .()-]{0,2}[0-9]"
_INTERNATIONAL_PHONE_PATTERN = rf"\+[0-9](?:{_NEXT_DIGIT_PATTERN}){{7}}(?:(?! (?:{_NON_PHONE_PATTERN})){_NEXT_DIGIT_PATTERN}){{0,3}}[0-9]{{0,4}}"
PII_KINDS["phone"] = _PiiKind(
    _INTERNATIONAL_PHONE_PATTERN
    + r"|(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}",
    _pseudonymise_phone,
)

# A candidate must not be part of a longer word or a decimal number, but a date may be followed by a time.
_BEGINNING = r"(?<![\p{L}0-9])(?<![0-9]\.)"
_ENDING = r"(?:(?![\p{L}0-9]|\.[0-9])|(?=T[0-9]{2}:))"
_CANDIDATE_START_PATTERN = f"{_BEGINNING}(?=(?:{'|'.join(kind.pattern for kind in PII_KINDS.values())}){_ENDING})"
# Captures enough text after a start position to cover any candidate and its end boundary check.
_LOOKAHEAD_PATTERN = (
    rf"{_CANDIDATE_START_PATTERN}(?=((?:{PII_KINDS['email'].pattern})?[\s\S]{{0,48}}))"
)


def _find_longest_valid_match(ahead: Column) -> Column:
    """Return the `kind` and `value` of the longest valid match at the start of `ahead`, or null if there is none.

    Kinds are tried in `PII_KINDS` order, and the first one with a valid match is used.
    """

    def match_kind(name: str, kind: _PiiKind) -> Column:
        def list_prefixes(longest_match: Column) -> Column:
            group_counts = sequence(size(split(longest_match, " ")), lit(1))
            return transform(
                group_counts,
                lambda n: call_function("substring_index", longest_match, lit(" "), n),
            )

        def is_valid(value: Column) -> Column:
            return when(
                value.rlike(f"^(?:{kind.pattern})$"),
                kind.pseudonym(value, lambda symbols, _: symbols).isNotNull(),
            )

        valid_matches = F.filter(
            let(
                regexp_extract(ahead, f"^(?:{kind.pattern}){_ENDING}", 0), list_prefixes
            ),
            is_valid,
        )
        return get(
            transform(
                valid_matches,
                lambda value: struct(lit(name).alias("kind"), value.alias("value")),
            ),
            0,
        )

    return coalesce(*(match_kind(name, kind) for name, kind in PII_KINDS.items()))


def _select_non_overlapping_matches(stretches: Column) -> Column:
    """Select matches left to right, skipping any that start inside a previously selected match.

    `stretches` holds the segments of a text split at each candidate start. For each segment, the result has the
    selected match (`found`, null if there is none) and the remaining text (`rest`).
    """

    def make_state(overlap: Column, previous_overlaps: Column) -> Column:
        return struct(overlap.alias("covered"), previous_overlaps.alias("earlier"))

    def consumed_length(segment: Column, overlap: Column) -> Column:
        return when(overlap > 0, overlap).otherwise(
            zeroifnull(length(segment["found"]["value"]))
        )

    def advance_state(state: Column, segment: Column) -> Column:
        next_overlap = greatest(
            consumed_length(segment, state["covered"]) - length(segment["text"]), lit(0)
        )
        return make_state(
            next_overlap, concat_ws(",", state["earlier"], state["covered"])
        )

    def resolve_segment(segment: Column, overlap: Column) -> Column:
        rest = substr(segment["text"], consumed_length(segment, overlap) + 1)
        return struct(
            when(overlap == 0, segment["found"]).alias("found"), rest.alias("rest")
        )

    overlaps = aggregate(
        stretches, make_state(lit(0), lit(None).cast("string")), advance_state
    )["earlier"]
    return zip_with(stretches, split(overlaps, ",").cast("array<int>"), resolve_segment)


def pseudonymise(docs: DataFrame, key: str, restore: bool = False) -> DataFrame:
    """Replace PII in `text` with pseudonyms derived from `key`, and add `pii_kinds`, the kind of each replacement.

    Supports card numbers that pass the Luhn check, IBANs with valid check digits, US social security numbers in issued
    ranges, phone numbers, IPv4 addresses, calendar dates from 1900 to 2099, and the local part of email addresses.
    Pseudonyms pass the same validation and preserve length and punctuation; all other text is unchanged. `restore`
    reverses the mapping, unless a pseudonym happens to form a valid value with a number immediately before it.

    Rows are processed independently, without a shuffle, so duplicate rows and empty inputs need no special handling. A
    null text stays null and gets an empty `pii_kinds`. Other columns are preserved, but an existing `pii_kinds` is
    overwritten. The key is embedded in the query plan, so protect event logs as you would the key. Each text is held
    in full by one task; cost grows with its length and, above roughly 100,000 candidates, quadratically with the
    candidate count.
    """
    require(key, "pseudonyms need a key")

    def pseudonymise_match(match: Column) -> Column:
        branches = []
        for name, kind in PII_KINDS.items():
            permute = partial(
                feistel.permute, key=key, tweak=lit(name), inverse=restore
            )
            branches.append(
                when(match["kind"] == name, kind.pseudonym(match["value"], permute))
            )
        return coalesce(*branches)

    def rebuild_text(resolved_segments: Column) -> Column:
        parts = transform(
            resolved_segments,
            lambda segment: concat_ws(
                "", pseudonymise_match(segment["found"]), segment["rest"]
            ),
        )
        text = substr(array_join(parts, ""), lit(2))
        return struct(
            text.alias("text"),
            array_compact(resolved_segments["found"]["kind"]).alias("kinds"),
        )

    # Prepend a space so that there is always a segment before the first candidate.
    padded = concat(lit(" "), "text")
    matches = array_prepend(
        transform(
            regexp_extract_all(padded, lit(_LOOKAHEAD_PATTERN), 1),
            _find_longest_valid_match,
        ),
        None,
    )
    segments = zip_with(
        split(padded, _CANDIDATE_START_PATTERN),
        matches,
        lambda text, match: struct(text.alias("text"), match.alias("found")),
    )
    unchanged = struct("text", array().cast("array<string>").alias("kinds"))
    pseudonymised = when(
        col("text").rlike("[0-9@]"),
        let(let(segments, _select_non_overlapping_matches), rebuild_text),
    ).otherwise(unchanged)
    result = docs.withColumn("pii_kinds", evaluate_once(pseudonymised))
    return result.withColumns(
        {"text": col("pii_kinds.text"), "pii_kinds": col("pii_kinds.kinds")}
    )
