"""Format-preserving pseudonymisation of PII using Spark built-in functions, with no UDF, shuffle or lookup table.

Each valid value is parsed into an array of slots, each an integer within a range. A keyed Feistel network permutes the
space of these arrays (Black and Rogaway, 2002), and the result is formatted like the original with recomputed check
digits. A pseudonym is therefore a valid value in the same format, equal values map to equal pseudonyms across documents
regardless of formatting, and distinct values never collide.
"""

import hashlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    char,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    datediff,
    floor,
    format_string,
    get,
    lit,
    lower,
    lpad,
    overlay,
    pmod,
    regexp_extract_all,
    regexp_replace,
    right,
    sha2,
    split,
    struct,
    substr,
    substring,
    transform,
    try_to_date,
    upper,
    when,
    xxhash64,
    zip_with,
)

_FEISTEL_ROUNDS = 10
_BEFORE = r"(?<![A-Za-z0-9])"
_AFTER = r"(?:(?![A-Za-z0-9])|(?=T\d\d:))"
# Avoid matching inside a decimal or a longer dot-separated number.
_NUMBER_BOUNDARY_TEMPLATE = r"(?<!\d\.)(?:{})(?!\.\d)"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_MONTH = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"
# The years 1900 to 2099 have 17 * 4297 days, so two slots cover them exactly.
_FIRST_DAY = "1900-01-01"
_DAY_FACTORS = (17, 4297)
# Country codes by IBAN length, from the ISO 13616 registry.
_IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}


@dataclass(frozen=True)
class PiiFormat:
    """Pattern, parser and formatter for one textual representation of a kind of PII.

    ``slots`` parses a match of ``pattern`` into an array of ``_slot`` structs, or null if validation fails. ``spell``
    formats the pseudonym from the original match and the new slot values.
    """

    kind: str
    pattern: str
    slots: Callable[[Column], Column]
    spell: Callable[[Column, Column], Column]


def _slot(number: Column, low: Column | int, high: Column | int) -> Column:
    fields = {"number": number, "low": low, "high": high}
    return struct(
        *(lit(value).cast("int").alias(name) for name, value in fields.items())
    )


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` only once however often it is referenced."""
    return transform(array(value), func)[0]


def _interleave(segments: Column, values: Column) -> Column:
    return array_join(
        zip_with(
            segments, values, lambda segment, value: concat_ws("", segment, value)
        ),
        "",
    )


def _numbers(text: Column, pattern: str = r"\d") -> Column:
    return regexp_extract_all(text, lit(pattern), 0).cast("array<int>")


def _digit_slots(digits: Column, n_fixed: int = 0) -> Column:
    def to_slot(digit: Column, i: Column) -> Column:
        return when(i < n_fixed, _slot(digit, digit, digit)).otherwise(
            _slot(digit, 0, 9)
        )

    return transform(digits, to_slot)


def _replace_digits(text: Column, digits: Column) -> Column:
    """Replace each digit in ``text`` with the corresponding element of ``digits``."""
    return _interleave(split(text, r"\d"), digits.cast("array<string>"))


def _luhn_check_digit(digits: Column) -> Column:
    doubled = lit([sum(divmod(2 * digit, 10)) for digit in range(10)])
    weighted = transform(
        F.reverse(digits),
        lambda digit, i: when(i % 2 == 0, doubled[digit]).otherwise(digit),
    )
    return pmod(
        -aggregate(weighted, lit(0), lambda total, digit: total + digit), lit(10)
    )


def _card_slots(text: Column) -> Column:
    body = _numbers(text, r"\d(?!$)")
    return when(
        _luhn_check_digit(body) == right(text, lit(1)).cast("int"),
        _digit_slots(body, n_fixed=1),
    )


def _format_card(text: Column, body: Column) -> Column:
    return _replace_digits(text, concat(body, array(_luhn_check_digit(body))))


def _iban_pattern() -> str:
    """Build the IBAN regex, preferring each country's registered length.

    Otherwise a match could consume the next word and fail checksum validation.
    """
    by_country = [
        rf"(?:{'|'.join(codes.split())})\d\d(?: ?[A-Z0-9]){{{n - 4}}}"
        for n, codes in _IBAN_COUNTRIES_BY_LENGTH.items()
    ]
    any_length = r"[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?"
    return rf"(?=[A-Z][A-Z]\d)(?:{'|'.join([*by_country, any_length])})"


def _iban_remainder(text: Column) -> Column:
    rotated = regexp_extract_all(
        regexp_replace(text, "^(.{4})(.*)", "$2$1"), lit(r"\w"), 0
    )
    numbers = transform(rotated, lambda character: conv(character, 36, 10).cast("int"))
    return aggregate(
        numbers, lit(0), lambda acc, n: (acc * when(n < 10, 10).otherwise(100) + n) % 97
    )


def _iban_slots(text: Column) -> Column:
    is_valid = (_iban_remainder(text) == 1) & substring(text, 3, 2).between("02", "98")
    return when(is_valid, _digit_slots(_numbers(substr(text, lit(5)))))


def _format_iban(text: Column, account: Column) -> Column:
    def set_check_digits(iban: Column) -> Column:
        return overlay(
            iban, lpad((98 - _iban_remainder(iban)).cast("string"), 2, "0"), 3
        )

    return _let(_replace_digits(text, concat(lit([0, 0]), account)), set_check_digits)


def _ssn_slots(text: Column) -> Column:
    """Parse an SSN into slots, or null if invalid. Area 666, areas 900+ and all-zero fields are never issued."""
    area, group, serial = (split(text, "-")[i].cast("int") for i in range(3))
    slots = array(
        _slot(area - (area > 666).cast("int"), 1, 898),
        _slot(group, 1, 99),
        _slot(serial, 1, 9999),
    )
    return when(
        area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0), slots
    )


def _format_ssn(_: Column, new: Column) -> Column:
    return format_string(
        "%03d-%02d-%04d", new[0] + (new[0] >= 666).cast("int"), new[1], new[2]
    )


def _nanp_phone_slots(text: Column) -> Column:
    """Parse a NANP phone number into slots, preserving whether the area code starts with a valid digit (2-9)."""

    def to_slot(digit: Column, i: Column) -> Column:
        return (
            when(i > 0, _slot(digit, 0, 9))
            .when(digit >= 2, _slot(digit, 2, 9))
            .otherwise(_slot(digit, 0, 1))
        )

    return transform(F.slice(_numbers(text), -10, 10), to_slot)


def _format_nanp_phone(text: Column, national: Column) -> Column:
    return _replace_digits(
        text, concat(_numbers(text, r"1(?=(?:\D*\d){10}$)"), national)
    )


def _international_phone_slots(text: Column) -> Column:
    """Parse a phone number of 8 to 15 digits into slots, fixing the first three to preserve any country code."""
    return when(
        F.size(_numbers(text)).between(8, 15), _digit_slots(_numbers(text), n_fixed=3)
    )


def _ipv4_slots(text: Column) -> Column:
    """Parse an IPv4 address into slots that preserve each octet's digit count."""
    return transform(
        _numbers(text, r"\d+"),
        lambda n: when(n < 10, _slot(n, 0, 9))
        .when(n < 100, _slot(n, 10, 99))
        .otherwise(_slot(n, 100, 255)),
    )


def _format_ipv4(_: Column, octets: Column) -> Column:
    return array_join(octets.cast("array<string>"), ".")


# Matches the letters and digits of an email address, excluding the top-level domain.
_EMAIL_CHARACTER = r"[A-Za-z0-9](?![A-Za-z]*$)"


def _email_slots(text: Column) -> Column:
    def to_slot(character: Column) -> Column:
        code = F.ascii(character)
        return when(code <= ord("9"), _slot(code, *b"09")).otherwise(
            _slot(code, *b"az")
        )

    return transform(regexp_extract_all(lower(text), lit(_EMAIL_CHARACTER), 0), to_slot)


def _format_email(text: Column, codes: Column) -> Column:
    def restore_case(original: Column, code: Column) -> Column:
        return when(original.between("A", "Z"), upper(char(code))).otherwise(char(code))

    characters = zip_with(
        regexp_extract_all(text, lit(_EMAIL_CHARACTER), 0), codes, restore_case
    )
    return _interleave(split(text, _EMAIL_CHARACTER), characters)


def _make_date_format(pattern: str, date_format: str) -> PiiFormat:
    radix, n_blocks = _DAY_FACTORS

    def parse_date(text: Column) -> Column:
        def to_slots(day: Column) -> Column:
            slots = array(
                _slot(day % radix, 0, radix - 1),
                _slot(floor(day / radix), 0, n_blocks - 1),
            )
            return when(day.isNotNull(), slots)

        return _let(datediff(try_to_date(text, date_format), lit(_FIRST_DAY)), to_slots)

    def format_date(_: Column, new: Column) -> Column:
        return F.date_format(
            date_add(lit(_FIRST_DAY), new[1] * radix + new[0]), date_format
        )

    return PiiFormat(
        "date",
        _NUMBER_BOUNDARY_TEMPLATE.format(pattern.replace("YEAR", r"(?:19|20)\d\d")),
        parse_date,
        format_date,
    )


# Order matters: if several formats match a value, the first that passes validation is used.
PII_FORMATS = (
    PiiFormat(
        "email",
        r"[A-Za-z0-9][A-Za-z0-9._%+-]{0,63}+@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}",
        _email_slots,
        _format_email,
    ),
    PiiFormat("iban", _iban_pattern(), _iban_slots, _format_iban),
    PiiFormat(
        "card",
        _NUMBER_BOUNDARY_TEMPLATE.format(
            r"\d{16}|\d{4}(?:[ -]\d{4}){3}|[2-6]\d{12,18}|3\d{3}[ -]\d{6}[ -]\d{4,5}"
        ),
        _card_slots,
        _format_card,
    ),
    PiiFormat(
        "ip_address",
        _NUMBER_BOUNDARY_TEMPLATE.format(rf"{_OCTET}(?:\.{_OCTET}){{3}}"),
        _ipv4_slots,
        _format_ipv4,
    ),
    PiiFormat("ssn", r"\d{3}-\d\d-\d{4}", _ssn_slots, _format_ssn),
    PiiFormat(
        "phone",
        r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|[2-9]\d\d[ .-])\d{3}[ .-]\d{4}|\+1(?:[ .-]?\d{3}){2}[ .-]?\d{4}",
        _nanp_phone_slots,
        _format_nanp_phone,
    ),
    PiiFormat(
        "phone",
        r"\+[2-9]\d{0,2}(?: ?\(\d{1,4}\))?(?:[ .-]?\d){5,12}",
        _international_phone_slots,
        _replace_digits,
    ),
    _make_date_format(r"YEAR-\d\d-\d\d", "yyyy-MM-dd"),
    _make_date_format(r"\d\d\.\d\d\.YEAR", "dd.MM.yyyy"),
    _make_date_format(r"\d\d/\d\d/YEAR", "MM/dd/yyyy"),
    _make_date_format(r"\d\d/\d\d/YEAR", "dd/MM/yyyy"),
    _make_date_format(rf"{_MONTH} [1-3]?\d, YEAR", "MMMM d, yyyy"),
    _make_date_format(rf"[1-3]?\d {_MONTH} YEAR", "d MMMM yyyy"),
)
PII_KINDS = tuple(dict.fromkeys(fmt.kind for fmt in PII_FORMATS))


def pseudonymise(
    docs: DataFrame,
    key: str,
    text_column: str = "text",
    kinds: Sequence[str] = PII_KINDS,
    reverse: bool = False,
) -> DataFrame:
    """Replace PII with pseudonyms and add ``replaced``, listing each ``kind`` and ``pseudonym`` in text order.

    Card numbers must pass the Luhn check, IBANs the mod-97 check, SSNs and IPv4 addresses must be in range, and dates
    must be valid and fall within 1900-2099. Invalid values are left unchanged. A card's first digit, country codes and
    top-level domains are preserved. Null text stays null, with no replacements. Duplicate rows and other columns are
    preserved, except that an existing ``replaced`` column is overwritten. Empty input returns no rows.

    ``reverse`` restores the original values, except for a dd/MM/yyyy date whose pseudonym also parses as MM/dd/yyyy.
    A digest of ``key`` appears in the query plan, so plans and event logs are as sensitive as the key itself.
    """
    if not kinds or set(kinds) - set(PII_KINDS):
        raise ValueError(f"kinds must be some of {', '.join(PII_KINDS)}.")
    formats = [fmt for fmt in PII_FORMATS if fmt.kind in kinds]
    text = col(text_column)
    pattern = f"{_BEFORE}(?:{'|'.join(fmt.pattern for fmt in formats)}){_AFTER}"
    secret = hashlib.sha256(key.encode()).hexdigest()

    def apply_replacements(replacements: Column) -> Column:
        new_text = when(
            F.size(replacements) > 0,
            _interleave(split(text, pattern), replacements["pseudonym"]),
        ).otherwise(text)
        return struct(
            new_text.alias("text"),
            F.filter(replacements, lambda x: x["kind"].isNotNull()).alias("replaced"),
        )

    # Prefilter on a digit or "@": every format contains one, and this is much cheaper than running the full regex.
    matches = when(
        text.rlike("[0-9@]"), regexp_extract_all(text, lit(pattern), 0)
    ).otherwise(array())
    result = _let(
        transform(
            matches, lambda match: _pseudonymise_match(match, formats, secret, reverse)
        ),
        apply_replacements,
    )
    return docs.withColumn("replaced", result).withColumns(
        {text_column: col("replaced.text"), "replaced": col("replaced.replaced")}
    )


def _pseudonymise_match(
    match: Column, formats: Sequence[PiiFormat], secret: str, reverse: bool
) -> Column:
    """Return the ``kind`` and ``pseudonym`` of a match, or a null kind and the original match if it is invalid."""
    candidates = array(
        *(
            struct(
                lit(i).alias("format"),
                lit(fmt.kind).alias("kind"),
                when(match.rlike(f"^(?:{fmt.pattern})$"), fmt.slots(match)).alias(
                    "slots"
                ),
            )
            for i, fmt in enumerate(formats)
        )
    )

    def build_replacement(parsed: Column) -> Column:
        def format_pseudonym(new: Column) -> Column:
            formatted = (
                when(parsed["format"] == i, fmt.spell(match, new))
                for i, fmt in enumerate(formats)
            )
            return coalesce(*formatted, match)

        pseudonym = _let(
            _feistel_permute(parsed["slots"], parsed["kind"], secret, reverse),
            format_pseudonym,
        )
        return struct(parsed["kind"].alias("kind"), pseudonym.alias("pseudonym"))

    return _let(
        get(F.filter(candidates, lambda parsed: parsed["slots"].isNotNull()), 0),
        build_replacement,
    )


def _feistel_permute(
    slots: Column, tweak: Column, secret: str, reverse: bool
) -> Column:
    """Return the slot values after applying an alternating Feistel network whose halves are the even and odd slots.

    Each round hashes the secret and one half with SHA-256, then shifts each slot of the other half by an offset derived
    from the digest, modulo the slot's range. ``reverse`` inverts this by running the rounds backwards and subtracting.
    """
    rounds = list(range(_FEISTEL_ROUNDS))[:: -1 if reverse else 1]

    def apply_round(state: Column, round_index: Column) -> Column:
        fixed_half = F.filter(state, lambda _, i: i % 2 != round_index % 2)[
            "number"
        ].cast("array<string>")

        def shift_half(digest: Column) -> Column:
            def shift_slot(slot: Column, i: Column) -> Column:
                size = slot["high"] - slot["low"] + 1
                offset = pmod(xxhash64(digest, i), size) * (-1 if reverse else 1)
                number = slot["low"] + pmod(slot["number"] - slot["low"] + offset, size)
                return when(
                    i % 2 == round_index % 2, _slot(number, slot["low"], slot["high"])
                ).otherwise(slot)

            return transform(state, shift_slot)

        context = [
            lit(secret),
            tweak,
            F.size(state).cast("string"),
            round_index.cast("string"),
        ]
        return _let(sha2(concat_ws(",", *context, fixed_half), 256), shift_half)

    return aggregate(lit(rounds), slots, apply_round)["number"]
