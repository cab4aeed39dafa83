"""Format-preserving pseudonymization of PII, using only built-in Spark functions.

A value that passes validation is permuted within the valid values of its format by a keyed Feistel network: a card
number keeps a valid check digit, and a date remains a real date. The permutation needs no mapping table, so equal
values get the same pseudonym across documents and runs without a shuffle, and distinct values never collide.

Values may be of any length. Candidates are scanned left to right, including those inside one that failed validation.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    datediff,
    dayofmonth,
    decode,
    flatten,
    floor,
    format_string,
    greatest,
    inline,
    left,
    lit,
    lpad,
    pmod,
    regexp_extract,
    regexp_extract_all,
    reverse,
    sequence,
    size,
    split,
    struct,
    substr,
    substring_index,
    transform,
    unhex,
    when,
    zip_with,
)

from sensorgrid.llm.feistel import FeistelCipher, let_bind

_SCAN_STATE_TYPE = "struct<covered: int, text: string, formats: array<string>>"


@dataclass(frozen=True)
class PiiFormat:
    """A type of PII, defined by a regex pattern, a permutation function and an optional validator."""

    name: str
    pattern: str
    permute: Callable[[Column, FeistelCipher], Column]
    is_valid: Callable[[Column], Column] | None = None


def _replace_matches(
    text: Column, pattern: str, replace: Callable[[Column], Column]
) -> Column:
    """Apply `replace` to the array of all regex matches and substitute the results back into the text."""
    return _interleave(
        split(text, pattern),
        let_bind(regexp_extract_all(text, lit(pattern), 0), replace),
    )


def _interleave(gaps: Column, parts: Column) -> Column:
    return array_join(
        zip_with(
            gaps,
            parts.cast("array<string>"),
            lambda gap, part: concat_ws("", gap, part),
        ),
        "",
    )


# Each alphabet is given by its first and last character. Characters are only permuted within their own alphabet.
_DIGITS = ("09",)
_HEXADECIMAL = (*_DIGITS, "AF", "af")
_ALPHANUMERIC = (*_DIGITS, "AZ", "az")
_INTERNATIONAL = (
    *_ALPHANUMERIC,
    "ÀÖ",
    "ØÞ",
    "ßß",
    "àö",
    "øþ",
    "ÿɏ",
    "Ḁỿ",
    "ΑΡ",
    "ΣΩ",
    "άώ",
    "ЀЯ",
    "аџ",
)


def _permute_characters(
    text: Column, pattern: str, cipher: FeistelCipher, alphabets: Sequence[str]
) -> Column:
    """Permute the characters that match `pattern`, each within its own alphabet."""

    def get_bounds(code_point: Column, _: Column) -> Column:
        ranges = ([ord(first), ord(last)] for first, last in alphabets)
        return coalesce(
            *(when(code_point.between(*bounds), lit(bounds)) for bounds in ranges)
        )

    def replace(characters: Column) -> Column:
        code_points = _permute_ranges(
            transform(characters, lambda character: F.ascii(character)),
            get_bounds,
            cipher,
        )
        return transform(
            code_points,
            lambda code_point: decode(
                unhex(lpad(F.hex(code_point), 4, "0")), "UTF-16BE"
            ),
        )

    return _replace_matches(text, pattern, replace)


def _make_character_permuter(
    pattern: str, alphabets: Sequence[str]
) -> Callable[[Column, FeistelCipher], Column]:
    return lambda value, cipher: _permute_characters(value, pattern, cipher, alphabets)


_LETTER_OR_DIGIT = "".join(f"{first}-{last}" for first, last in _INTERNATIONAL)


def _permute_email_address(value: Column, cipher: FeistelCipher) -> Column:
    """Permute an email address, preserving the top-level domain."""
    tld = substring_index(value, ".", -1)
    prefix = left(value, F.length(value) - F.length(tld))
    return concat(
        _permute_characters(prefix, f"[{_LETTER_OR_DIGIT}]", cipher, _INTERNATIONAL),
        tld,
    )


def _luhn_remainder(number: Column) -> Column:
    digits = reverse(regexp_extract_all(number, lit(r"\d"), 0).cast("array<int>"))
    weighted = transform(digits, lambda digit, index: digit * (1 + index % 2))
    return (
        aggregate(
            weighted, lit(0), lambda acc, term: acc + term - 9 * (term > 9).cast("int")
        )
        % 10
    )


def _with_luhn_remainder(number: Column, remainder: Column) -> Column:
    """Replace the last digit so that the number has the given Luhn remainder."""
    prefix = left(number, F.length(number) - 1)
    return concat_ws(
        "", prefix, pmod(remainder - _luhn_remainder(concat(prefix, lit("0"))), 10)
    )


# Prefixes of the major card networks. No recent year matches, so a year before a card number is not read as part of it.
_CARD_NETWORK_PATTERN = r"(?=2[2-7]|3[04-8]|4|5[0-8]|6[02-7])"


def _permute_card_number(number: Column, cipher: FeistelCipher) -> Column:
    """Permute a card number, preserving the two-digit network prefix and the Luhn remainder of each four-digit group.

    Groups are counted from the right. The pseudonym therefore passes the Luhn check, and forms a valid card number with
    preceding numbers only if the original did.
    """

    def split_groups(digits: Column) -> Column:
        return split(digits, r"(?=(?:\d{4})+$)")

    permuted_groups = let_bind(
        _permute_characters(number, r"(?<=..)\d(?!(?:\d{4})*$)", cipher, _DIGITS),
        split_groups,
    )
    corrected_groups = zip_with(
        split_groups(number),
        permuted_groups,
        lambda old, new: _with_luhn_remainder(new, _luhn_remainder(old)),
    )
    return array_join(corrected_groups, "")


def _permute_card(value: Column, cipher: FeistelCipher) -> Column:
    """Permute a formatted card number, preserving its separators."""
    return _replace_matches(
        value,
        r"\d",
        lambda digits: split(_permute_card_number(array_join(digits, ""), cipher), ""),
    )


def _iban_check_digits(country: Column, account: Column) -> Column:
    characters = regexp_extract_all(concat(account, country, lit("00")), lit(r"\w"), 0)
    remainder = aggregate(
        characters,
        lit(0),
        lambda acc, character: concat_ws("", acc, conv(character, 36, 10)).cast("int")
        % 97,
    )
    return lpad((98 - remainder).cast("string"), 2, "0")


def _is_iban(value: Column) -> Column:
    return _iban_check_digits(
        value.substr(1, 2), substr(value, lit(5))
    ) == value.substr(3, 2)


def _permute_iban(value: Column, cipher: FeistelCipher) -> Column:
    """Permute an IBAN, preserving the country code and recomputing the check digits."""
    country = value.substr(1, 2)
    account = _permute_characters(substr(value, lit(5)), r"\w", cipher, _ALPHANUMERIC)
    return let_bind(
        account,
        lambda account: concat(country, _iban_check_digits(country, account), account),
    )


def _permute_ranges(
    numbers: Column,
    get_bounds: Callable[[Column, Column], Column],
    cipher: FeistelCipher,
) -> Column:
    """Permute an array of numbers, each within the inclusive [min, max] range given by ``get_bounds(number, index)``."""

    def permute_within(bounds: Column) -> Column:
        digits = zip_with(numbers, bounds, lambda number, bound: number - bound[0])
        permuted = cipher.permute(
            digits, transform(bounds, lambda bound: bound[1] - bound[0] + 1)
        )
        return zip_with(permuted, bounds, lambda digit, bound: digit + bound[0])

    return let_bind(transform(numbers, get_bounds), permute_within)


def _permute_ip_address(value: Column, cipher: FeistelCipher) -> Column:
    """Permute an IPv4 address, preserving the number of digits in each octet."""

    def get_bounds(octet: Column, _: Column) -> Column:
        return (
            when(octet < 10, lit([0, 9]))
            .when(octet < 100, lit([10, 99]))
            .otherwise(lit([100, 255]))
        )

    return _replace_matches(
        value,
        r"\d+",
        lambda parts: _permute_ranges(parts.cast("array<int>"), get_bounds, cipher),
    )


def _permute_social_security_number(value: Column, cipher: FeistelCipher) -> Column:
    """Permute an SSN. No part becomes zero, and the area number stays on the same side of 666, which is never issued."""

    def get_bounds(part: Column, index: Column) -> Column:
        area_bounds = when(part < 666, lit([1, 665])).otherwise(lit([667, 899]))
        return (
            when(index == 0, area_bounds)
            .when(index == 1, lit([1, 99]))
            .otherwise(lit([1, 9999]))
        )

    parts = _permute_ranges(split(value, "-").cast("array<int>"), get_bounds, cipher)
    return let_bind(
        parts,
        lambda parts: format_string("%03d-%02d-%04d", parts[0], parts[1], parts[2]),
    )


# The years 1900 to 2099 span exactly 17 * 4,297 days.
_MIN_DATE = date(1900, 1, 1)
_DAY_RADICES = [17, 4297]
# Each cycle-walking step terminates with probability at least 39%, so fewer than 1 in 10 ** 27 walks exceed this limit.
_MAX_CYCLE_WALK_STEPS = 128


def _date_order(parts: Column) -> Column:
    """Return the indices of year, month and day. Unless the year comes first, assume day-first order where possible."""
    year_last_order = when(parts[1] <= 12, lit([2, 1, 0])).otherwise(lit([2, 0, 1]))
    return when(parts[0] > 99, lit([0, 1, 2])).otherwise(year_last_order)


def _parse_date_parts(parts: Column) -> Column:
    ymd_parts = transform(_date_order(parts), lambda index: parts[index].cast("string"))
    return array_join(ymd_parts, "-").try_cast("date")


def _is_date(value: Column) -> Column:
    return let_bind(
        split(value, r"\D").cast("array<int>"), _parse_date_parts
    ).isNotNull()


def _permute_day(day: Column, cipher: FeistelCipher) -> Column:
    """Permute a date by cycle-walking, so that days 1-12 of a month map to days 1-12 and later days to later days.

    The pseudonym's day/month order is therefore ambiguous exactly when the original's is, and both parse the same way.
    """

    def permute_once(current: Column) -> Column:
        radix = _DAY_RADICES[1]
        digits = let_bind(
            datediff(current, lit(_MIN_DATE)),
            lambda n: array(floor(n / radix), n % radix),
        )
        days = let_bind(
            cipher.permute(digits, lit(_DAY_RADICES)),
            lambda permuted: (permuted[0] * radix + permuted[1]).cast("int"),
        )
        return date_add(lit(_MIN_DATE), days)

    def cycle_walk(current: Column, n_steps: Column) -> Column:
        is_done = (n_steps > 0) & (
            (dayofmonth(current) <= 12) == (dayofmonth(day) <= 12)
        )
        return when(is_done, current).otherwise(permute_once(current))

    return aggregate(sequence(lit(0), lit(_MAX_CYCLE_WALK_STEPS - 1)), day, cycle_walk)


def _permute_date(value: Column, cipher: FeistelCipher) -> Column:
    """Permute a numeric date, preserving field order and separators. Day and month are zero-padded to two digits."""

    def replace(parts: Column) -> Column:
        def format_parts(day: Column) -> Column:
            fields = split(day.cast("string"), "-")
            return transform(
                parts,
                lambda _, index: fields[array_position(_date_order(parts), index) - 1],
            )

        return let_bind(
            let_bind(_parse_date_parts(parts), lambda day: _permute_day(day, cipher)),
            format_parts,
        )

    return _replace_matches(
        value, r"\d+", lambda parts: let_bind(parts.cast("array<int>"), replace)
    )


_MONTH_NAMES = "January February March April May June July August September October November December".split()


def _parse_month_name_date(value: Column) -> Column:
    year, month, day = (
        regexp_extract(value, pattern, 0)
        for pattern in (r"\d{4}", "[A-Z][a-z]{2}", r"\d+")
    )
    return concat_ws(
        "-", year, array_position(lit([name[:3] for name in _MONTH_NAMES]), month), day
    ).try_cast("date")


def _permute_month_name_date(value: Column, cipher: FeistelCipher) -> Column:
    """Permute a date, preserving day/month order. The output uses the full month name and no ordinal suffix."""

    def format_date(day: Column) -> Column:
        parts = dayofmonth(day), lit(_MONTH_NAMES)[F.month(day) - 1], F.year(day)
        day_first, month_first = (
            format_string(template, *parts)
            for template in ("%d %s %d", "%2$s %1$d, %3$d")
        )
        return when(value.rlike(r"^\d"), day_first).otherwise(month_first)

    return let_bind(
        let_bind(_parse_month_name_date(value), lambda day: _permute_day(day, cipher)),
        format_date,
    )


_OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_YEAR_PATTERN = r"(?:19|20)\d\d"
_MONTH_PATTERN = rf"(?=[ADFJMNOS])(?:{'|'.join(_MONTH_NAMES)}|(?:{'|'.join(name[:3] for name in _MONTH_NAMES)}|Sept)\.?)"
_DAY_PATTERN = r"\d\d?(?:st|nd|rd|th)?"
_HEX_PATTERN = r"[\dA-Fa-f]"
_LOCAL_PART_PATTERN = f"[{_LETTER_OR_DIGIT}_.%+-]"
_PHONE_PATTERNS = (
    r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?\d{3}[ .-]|\d{3}[.-]\d{3}[.-])\d{4}",
    # An international number ends with the group containing its tenth digit, even if another number follows.
    r"\+[1-9](?:(?:[ .()-]{0,2}\d){9,14}?|(?:[ .()-]{0,2}\d){7,8})",
    r"0(?:\d\d?[ -]\d{4}[ -]\d{4}|\d{2,3}[ -]\d{3}[ -]\d{4}|\d{3,4} \d{3} ?\d{3}|\d(?:[ .]\d\d){4})",
)
# Country codes by IBAN length. The length distinguishes an IBAN's last group from a following number or word.
_IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK|FI|FK|FO|GL|NL|SD",
    19: "MK|SI",
    20: "AT|BA|EE|KZ|LT|LU|MN|XK",
    21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA",
    23: "AE|GI|IL|IQ|OM|SO|TL",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "AO|CV|GW|LY|MZ|PT|ST",
    26: "DZ|IR|IS|TR",
    27: "BI|CF|CG|CM|DJ|FR|GA|GQ|GR|IT|KM|MC|MG|MR|SM|TD",
    28: "AL|AZ|BF|BJ|BY|CI|CY|DO|GT|HN|HU|LB|MA|ML|NE|NI|PL|SN|SV|TG",
    29: "BR|EG|PS|QA|UA",
    30: "JO|KW|MU|YE",
    31: "MT|SC",
    32: "LC",
    33: "RU",
}
_SPACED_IBAN_PATTERN = "|".join(
    rf"(?:{countries})\d\d(?: [A-Z\d]{{4}}){{{length // 4 - 1}}}"
    + rf" [A-Z\d]{{{length % 4}}}" * (length % 4 > 0)
    for length, countries in _IBAN_LENGTHS.items()
)
_IBAN_PATTERN = rf"(?=[A-Z]{{2}}\d\d)(?:[A-Z\d]{{15,34}}|{_SPACED_IBAN_PATTERN})"
# No PII value contains these delimiters, so a passage with candidates can end at one and be scanned independently.
_PASSAGE_END_PATTERN = r"""(?=[\n\t;"]|,(?! \d{4}\b)| [a-z]{5}|\z)"""

# The first matching pattern takes precedence. Unbounded quantifiers only match from the start of a run, for linear time.
PII_FORMATS = (
    PiiFormat(
        "email",
        rf"(?<!{_LOCAL_PART_PATTERN}){_LOCAL_PART_PATTERN}++@[{_LETTER_OR_DIGIT}.-]+\.[{_LETTER_OR_DIGIT[3:]}]{{2,}}+",
        _permute_email_address,
    ),
    PiiFormat(
        "hex_secret",
        rf"(?!\d++\b|[A-Fa-f]{{32}}){_HEX_PATTERN}{{32,}}+",
        _make_character_permuter(r"\w", _HEXADECIMAL),
    ),
    PiiFormat(
        "access_key",
        r"(?:AKIA[A-Z\d]{16}|gh[opsur]_[A-Za-z\d]{36,}+|sk-[A-Za-z\d]{32,}+)",
        _make_character_permuter(r"(?<=....|-)[A-Za-z\d]", _ALPHANUMERIC),
    ),
    PiiFormat(
        "iban", f"(?:{_IBAN_PATTERN}|{_IBAN_PATTERN.lower()})", _permute_iban, _is_iban
    ),
    PiiFormat(
        "card",
        _CARD_NETWORK_PATTERN
        + r"(?<!\d\.)\d{4}(?:\d{9,15}|[ -]\d{6}[ -]\d{4,5}|(?:[ -]\d{4}){3}(?![./-]\d\d?[./-]\d))",
        _permute_card,
        lambda value: _luhn_remainder(value) == 0,
    ),
    PiiFormat(
        "social_security_number",
        r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}",
        _permute_social_security_number,
    ),
    PiiFormat(
        "phone",
        f"(?:{'|'.join(_PHONE_PATTERNS)})",
        _make_character_permuter(
            r"(?<!\+)(?!^0(?!\d\d[.-]\d{3}[.-]\d{4}$))\d", _DIGITS
        ),
    ),
    PiiFormat(
        "ipv6_address",
        rf"(?=[A-Fa-f:]{{0,38}}\d){_HEX_PATTERN}{{4}}"
        rf"(?:(?::{_HEX_PATTERN}{{1,4}}){{7}}|(?::{_HEX_PATTERN}{{1,4}}){{0,5}}:(?::{_HEX_PATTERN}{{1,4}}){{1,6}})",
        _make_character_permuter(r"\w", _HEXADECIMAL),
    ),
    PiiFormat(
        "ip_address",
        rf"(?<!\d\.){_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}(?!\.\d)",
        _permute_ip_address,
    ),
    PiiFormat(
        "date",
        rf"(?<!\d\.)(?:{_YEAR_PATTERN}[/.-]\d\d?[/.-]\d\d?|\d\d?[/.-]\d\d?[/.-]{_YEAR_PATTERN})(?!\.\d)",
        _permute_date,
        _is_date,
    ),
    PiiFormat(
        "date",
        f"(?:{_DAY_PATTERN} {_MONTH_PATTERN}|{_MONTH_PATTERN} {_DAY_PATTERN}),? {_YEAR_PATTERN}",
        _permute_month_name_date,
        lambda value: _parse_month_name_date(value).isNotNull(),
    ),
)


def pseudonymize(
    docs: DataFrame, secret: str, formats: Sequence[PiiFormat] = PII_FORMATS
) -> DataFrame:
    """Return each document's ``doc_id``, pseudonymized ``text`` and the format names ``replaced``, in text order.

    Values that fail validation are left unchanged, as is all other text. A pseudonym does not depend on context, unless
    a preceding number forms a valid value with the leading groups, in which case that match takes precedence. Null and
    empty texts pass through with no replacements. Duplicate rows each produce a result and other columns are ignored.
    Anyone with the secret, or the query plan containing the keys derived from it, can reverse the pseudonyms.

    The pattern of a custom format must not match a line break, tab, comma, semicolon, quote or words of prose.
    """
    pseudonymized_df = docs.select(
        "doc_id",
        inline(array(_replace_pii(col("text"), secret, formats, inverse=False))),
    )
    return pseudonymized_df.select("doc_id", "text", "replaced")


def pseudonymize_text(
    text: Column, secret: str, formats: Sequence[PiiFormat] = PII_FORMATS
) -> Column:
    """Return a column expression for the text that `pseudonymize` produces."""
    return _replace_pii(text, secret, formats, inverse=False)["text"]


def depseudonymize_text(
    text: Column, secret: str, formats: Sequence[PiiFormat] = PII_FORMATS
) -> Column:
    """Restore the original of a pseudonymized text. Dates keep the formatting of their pseudonyms.

    One case is ambiguous: a value inside an invalid account number may get a pseudonym that makes that number valid.
    """
    return _replace_pii(text, secret, formats, inverse=True)["text"]


def _replace_pii(
    text: Column, secret: str, formats: Sequence[PiiFormat], inverse: bool
) -> Column:
    if not secret or not formats:
        raise ValueError("Pseudonyms need a secret and at least one format")
    pattern = rf"(?<!\w)(?:{'|'.join(pii_format.pattern for pii_format in formats)})(?:(?!\w)|(?=T\d\d:))"
    passage_pattern = f"(?={pattern})(?s:.+?){_PASSAGE_END_PATTERN}"

    def get_replacement(value: Column) -> Column:
        replacements = []
        for pii_format in formats:
            pseudonym = pii_format.permute(
                value, FeistelCipher(secret, pii_format.name, inverse)
            )
            replacement = struct(
                lit(pii_format.name).alias("format"), pseudonym.alias("value")
            )
            if pii_format.is_valid:
                replacement = when(pii_format.is_valid(value), replacement)
            replacements.append(
                when(value.rlike(f"^(?:{pii_format.pattern})$"), replacement)
            )
        return coalesce(*replacements)

    def build_result(scan_results: Column) -> Column:
        replaced = coalesce(flatten(scan_results["formats"]), array())
        rewritten = when(
            size(replaced) > 0,
            _interleave(split(text, passage_pattern), scan_results["text"]),
        ).otherwise(text)
        return struct(rewritten.alias("text"), replaced.alias("replaced"))

    passages = regexp_extract_all(text, lit(passage_pattern), 0)
    return let_bind(
        transform(
            passages, lambda passage: _scan_passage(passage, pattern, get_replacement)
        ),
        build_result,
    )


def _scan_passage(
    passage: Column, pattern: str, get_replacement: Callable[[Column], Column]
) -> Column:
    """Scan a passage that starts with a candidate, and return its rewritten ``text`` and the ``formats`` replaced.

    The passage is split at the start of each candidate. ``covered`` counts the upcoming characters already consumed by
    a replacement, and candidates that start within them are skipped.
    """

    def scan_segment(state: Column, segment: Column) -> Column:
        def update_state(replacement: Column) -> Column:
            covered = when(replacement.isNull(), state.covered).otherwise(
                F.length(segment.candidate)
            )
            return struct(
                greatest(covered - F.length(segment.piece), lit(0)).alias("covered"),
                concat_ws(
                    "",
                    state.text,
                    replacement.value,
                    substr(segment.piece, covered + 1),
                ).alias("text"),
                when(replacement.isNull(), state.formats).otherwise(
                    array_append(state.formats, replacement.format)
                ),
            ).cast(_SCAN_STATE_TYPE)

        return let_bind(
            when(state.covered == 0, get_replacement(segment.candidate)), update_state
        )

    pieces = split(passage, f"(?={pattern})")
    candidates = regexp_extract_all(passage, lit(f"(?=({pattern}))"), 1)
    segments = zip_with(
        pieces,
        candidates,
        lambda piece, candidate: struct(
            piece.alias("piece"), candidate.alias("candidate")
        ),
    )
    return aggregate(
        segments, struct(lit(0), lit(""), array()).cast(_SCAN_STATE_TYPE), scan_segment
    )
