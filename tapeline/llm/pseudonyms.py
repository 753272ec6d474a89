"""Format-preserving pseudonymization of personal numbers, dates and addresses, using only Spark SQL functions.

A pseudonym depends only on the key and the value, so equal values map consistently across documents and runs, even
when they use different separators. The mapping is collision-free and reversible with the key.
"""

import hashlib
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    array_prepend,
    char,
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
    left,
    lit,
    lpad,
    pmod,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    when,
    zip_with,
)

from tapeline.llm.corpus import let
from tapeline.llm.feistel import field, permute

Cipher = Callable[[Column], Column]

# Supported dates span the years 1900 to 2099: 73,049 days, which factors into 17 * 4,297.
_FIRST_DAY = "1900-01-01"
_PERIODS = 17
_PERIOD_DAYS = 4297
_DIGIT, _LETTER_OR_DIGIT = "[0-9]", "[0-9A-Za-z]"


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """Replace PII in ``text`` and add ``pseudonyms``, the ``kind`` and new ``value`` of each replacement, in order.

    ``PII_FORMATS`` defines the supported kinds. Values that fail validation, such as a card number with a wrong check
    digit or February 30, are left unchanged; pseudonyms pass the same validation. Text length is preserved. A null text
    stays null and has no pseudonyms, and rows are processed independently. Query plans expose a digest of the key that
    is as sensitive as the key itself, so treat plans and event logs as secret.
    """
    return _apply_cipher(docs, key, inverse=False)


def restore(docs: DataFrame, key: str) -> DataFrame:
    """Reverse ``pseudonymize`` using the same key."""
    return _apply_cipher(docs, key, inverse=True).drop("pseudonyms")


def _apply_cipher(docs: DataFrame, key: str, inverse: bool) -> DataFrame:
    if not key:
        raise ValueError("pseudonyms need a key")
    key_digest = hashlib.sha256(key.encode()).hexdigest()

    def build_replacement(found: Column) -> Column:
        cases = []
        for fmt in PII_FORMATS:
            new_value = fmt.rewrite(
                found,
                partial(permute, key=key_digest, tweak=lit(fmt.kind), inverse=inverse),
            )
            entry = struct(lit(fmt.kind).alias("kind"), new_value.alias("value"))
            cases.append(when(found.rlike(f"^(?:{fmt.pattern})$"), entry))
        return coalesce(*cases)

    def apply_replacements(found: Column, replacements: Column) -> Column:
        values = zip_with(
            replacements["value"], found, lambda new, old: coalesce(new, old)
        )
        replaced = F.filter(replacements, lambda entry: entry["value"].isNotNull())
        text = when(
            size(replaced) > 0,
            _replace_matches(col("text"), _PII_CANDIDATE_PATTERN, values),
        )
        return struct(text.alias("text"), replaced.alias("replaced"))

    candidates = regexp_extract_all("text", lit(_PII_CANDIDATE_PATTERN), 0)
    result = let(
        candidates,
        lambda found: let(
            transform(found, build_replacement), partial(apply_replacements, found)
        ),
    )
    return docs.withColumn(
        "pseudonyms", when(col("text").rlike("[0-9@]"), result)
    ).withColumns(
        {
            "text": coalesce("pseudonyms.text", "text"),
            "pseudonyms": coalesce("pseudonyms.replaced", array()),
        }
    )


def _replace_matches(text: Column, pattern: str, values: Column) -> Column:
    """Replace each match of ``pattern`` in ``text`` with the corresponding element of ``values``."""
    return concat_ws(
        "",
        zip_with(
            split(text, pattern), values, lambda part, value: concat_ws("", part, value)
        ),
    )


def _extract_matches(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def _char_class_field(symbol: Column) -> Column:
    """Encode a character as a cipher field that preserves its class: digit, uppercase or lowercase."""
    min_code = (
        when(symbol >= "a", ord("a")).when(symbol >= "A", ord("A")).otherwise(ord("0"))
    )
    return field(F.ascii(symbol), min_code, when(symbol >= "A", 26).otherwise(10))


def _codes_to_chars(codes: Column) -> Column:
    return transform(codes, lambda code: char(code))


def _pseudonymize_email(found: Column, cipher: Cipher) -> Column:
    """Pseudonymize the local part of an email address, preserving the domain."""
    local_part = substring_index(found, "@", 1)
    new_chars = _codes_to_chars(
        cipher(
            transform(_extract_matches(local_part, _LETTER_OR_DIGIT), _char_class_field)
        )
    )
    return concat_ws(
        "@",
        _replace_matches(local_part, _LETTER_OR_DIGIT, new_chars),
        substring_index(found, "@", -1),
    )


def _luhn_check_digit(payload: Column) -> Column:
    def weight_digit(symbol: Column, index: Column) -> Column:
        value = symbol.cast("int") * (2 - index % 2)
        return when(value > 9, value - 9).otherwise(value)

    total = aggregate(
        transform(reverse(payload), weight_digit), lit(0), lambda acc, x: acc + x
    )
    return pmod(-total, lit(10)).cast("string")


def _pseudonymize_card(found: Column, cipher: Cipher) -> Column:
    """Pseudonymize a card number, preserving the first digit (the card network) and recomputing the check digit."""
    digits = _extract_matches(found, _DIGIT)
    account = _codes_to_chars(
        cipher(transform(F.slice(digits, 2, size(digits) - 2), _char_class_field))
    )
    new_digits = let(
        array_prepend(account, digits[0]),
        lambda payload: array_append(payload, _luhn_check_digit(payload)),
    )
    is_valid = _luhn_check_digit(F.slice(digits, 1, size(digits) - 1)) == element_at(
        digits, -1
    )
    return when(is_valid, _replace_matches(found, _DIGIT, new_digits))


def _pseudonymize_iban(found: Column, cipher: Cipher) -> Column:
    """Pseudonymize an IBAN, preserving the country code and recomputing the two check digits."""
    country = left(found, lit(2))
    account = substr(found, lit(5))

    def update_mod97(remainder: Column, symbol: Column) -> Column:
        return (
            remainder * when(symbol >= "A", 100).otherwise(10)
            + conv(symbol, 36, 10).cast("int")
        ) % 97

    def build_iban(account: Column) -> Column:
        remainder = aggregate(
            _extract_matches(concat(account, country, lit("00")), _LETTER_OR_DIGIT),
            lit(0),
            update_mod97,
        )
        return concat(country, lpad((98 - remainder).cast("string"), 2, "0"), account)

    new_chars = _codes_to_chars(
        cipher(
            transform(_extract_matches(account, _LETTER_OR_DIGIT), _char_class_field)
        )
    )
    return when(
        build_iban(account) == found,
        let(_replace_matches(account, _LETTER_OR_DIGIT, new_chars), build_iban),
    )


def _pseudonymize_north_american_phone(found: Column, cipher: Cipher) -> Column:
    """Pseudonymize the last ten digits. A valid leading digit (2 to 9) of an area code or exchange stays valid."""

    def to_nanp_field(symbol: Column, index: Column) -> Column:
        code, is_valid = F.ascii(symbol), symbol >= "2"
        leading_field = when(is_valid, field(code, ord("2"), 8)).otherwise(
            field(code, ord("0"), 2)
        )
        return when(index.isin(0, 3), leading_field).otherwise(
            _char_class_field(symbol)
        )

    national_digit = rf"(?<!\+){_DIGIT}"
    new_digits = _codes_to_chars(
        cipher(transform(_extract_matches(found, national_digit), to_nanp_field))
    )
    return _replace_matches(found, national_digit, new_digits)


def _pseudonymize_international_phone(found: Column, cipher: Cipher) -> Column:
    """Pseudonymize a phone number, preserving the first two digits, which identify the country or its region."""
    digits = _extract_matches(found, _DIGIT)
    new_digits = _codes_to_chars(
        cipher(transform(F.slice(digits, 3, 15), _char_class_field))
    )
    return when(
        size(digits).between(8, 15),
        _replace_matches(found, _DIGIT, concat(F.slice(digits, 1, 2), new_digits)),
    )


def _pseudonymize_ssn(found: Column, cipher: Cipher) -> Column:
    """Pseudonymize an SSN within the valid ranges: area 1 to 899 except 666, group 1 to 99, serial 1 to 9,999."""
    area, group, serial = (split(found, "-")[i].cast("int") for i in range(3))
    fields = array(
        field(area - (area > 666).cast("int"), 1, 898),
        field(group, 1, 99),
        field(serial, 1, 9999),
    )

    def format_ssn(parts: Column) -> Column:
        return format_string(
            "%03d-%02d-%04d",
            parts[0] + (parts[0] >= 666).cast("int"),
            parts[1],
            parts[2],
        )

    return when(
        area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0),
        let(cipher(fields), format_ssn),
    )


def _pseudonymize_ip_address(found: Column, cipher: Cipher) -> Column:
    """Pseudonymize an IPv4 address, preserving the number of digits in each octet."""

    def to_octet_field(octet: Column) -> Column:
        short_field = when(octet < 10, field(octet, 0, 10)).when(
            octet < 100, field(octet, 10, 90)
        )
        return short_field.otherwise(field(octet, 100, 156))

    octets = split(found, r"\.").cast("array<int>")
    new_address = concat_ws(
        ".", cipher(transform(octets, to_octet_field)).cast("array<string>")
    )
    return when(array_max(octets) <= 255, new_address)


def _pseudonymize_date(layout: str, found: Column, cipher: Cipher) -> Column:
    """Permute the day offset rather than the date string, so a date gets the same pseudonym in every format."""
    parts = [
        substring(found, layout.index(part) + 1, len(part))
        for part in ("yyyy", "MM", "dd")
    ]
    first_day = lit(_FIRST_DAY).cast("date")
    offset = date_diff(concat_ws("-", *parts).try_cast("date"), first_day)
    fields = array(
        field(floor(offset / _PERIOD_DAYS), 0, _PERIODS),
        field(offset % _PERIOD_DAYS, 0, _PERIOD_DAYS),
    )
    new_date = let(
        cipher(fields),
        lambda values: date_add(
            first_day, (values[0] * _PERIOD_DAYS + values[1]).cast("int")
        ),
    )
    template = layout.replace("yyyy", "$1").replace("MM", "$2").replace("dd", "$3")
    return when(
        offset.isNotNull(),
        regexp_replace(new_date.cast("string"), r"(\d+)-(\d+)-(\d+)", template),
    )


class PiiFormat(NamedTuple):
    """A PII type, its regex, and a function that returns the pseudonym for a match, or null if the match is invalid."""

    kind: str
    pattern: str
    rewrite: Callable[[Column, Cipher], Column]


_YEAR = r"(?:19|20)\d\d"
_OCTET = r"(?:0|[1-9]\d{0,2})"

PII_FORMATS = [
    PiiFormat(
        "email",
        r"[0-9A-Za-z][\w.%+-]{0,63}+@(?:[0-9A-Za-z-]{1,63}\.){1,8}[A-Za-z]{2,24}",
        _pseudonymize_email,
    ),
    PiiFormat(
        "iban",
        r"[A-Z]{2}\d\d(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9A-Z]{1,3})?",
        _pseudonymize_iban,
    ),
    PiiFormat(
        "card",
        r"[2-6]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{5})",
        _pseudonymize_card,
    ),
    PiiFormat(
        "phone",
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}",
        _pseudonymize_north_american_phone,
    ),
    PiiFormat(
        "phone",
        r"\+1[ .-]?\d{3}[ .-]?\d{3}[ .-]?\d{4}",
        _pseudonymize_north_american_phone,
    ),
    PiiFormat(
        "phone",
        r"\+[2-9](?:\d{7,14}|\d{0,2}[ .-]\d{1,4}(?:[ .-]\d{2,8}){1,4})",
        _pseudonymize_international_phone,
    ),
    PiiFormat("ssn", r"\d{3}-\d\d-\d{4}", _pseudonymize_ssn),
    PiiFormat(
        "ip_address",
        rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)",
        _pseudonymize_ip_address,
    ),
    PiiFormat("date", rf"{_YEAR}-\d\d-\d\d", partial(_pseudonymize_date, "yyyy-MM-dd")),
    PiiFormat(
        "date", rf"\d\d\.\d\d\.{_YEAR}", partial(_pseudonymize_date, "dd.MM.yyyy")
    ),
    PiiFormat("date", rf"\d\d/\d\d/{_YEAR}", partial(_pseudonymize_date, "MM/dd/yyyy")),
]

# A match must not be adjacent to a letter or digit, except for the "T" separator in an ISO 8601 timestamp.
_PII_CANDIDATE_PATTERN = rf"(?<![0-9A-Za-z])(?:{'|'.join(fmt.pattern for fmt in PII_FORMATS)})(?:(?![0-9A-Za-z])|(?=T\d\d:))"
