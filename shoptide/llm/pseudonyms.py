"""Format-preserving pseudonymisation of personally identifiable information (PII).

Values are detected by regex and then validated. Their variable symbols are encrypted with a keyed
Feistel network, which permutes the valid values of that format. The mapping is therefore consistent
across documents, collision-free, and reversible with the secret. Separators are preserved and check
digits are recomputed. Only built-in column functions are used, and there is no shuffle.
"""

import hashlib
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_repeat,
    char,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    date_format,
    datediff,
    floor,
    format_string,
    left,
    length,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    reverse,
    sha2,
    size,
    split,
    struct,
    substr,
    substring_index,
    transform,
    try_to_date,
    when,
    xxhash64,
    zip_with,
)

from shoptide.llm.documents import let

ROUNDS = 10
FIRST_DAY = "1900-01-01"
# The years 1900 to 2099 have exactly 17 * 4297 days, so dates map one-to-one to symbol pairs.
DAY_RADICES = [17, 4297]
# A match cannot start or end inside a word or a dotted number. A date may be followed by a time.
BEFORE = r"(?<![A-Za-z0-9_])(?<!\d\.)"
AFTER = r"(?:(?![A-Za-z0-9_]|\.\d)|(?=T\d\d:))"
MONTH_NAME = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"
MONTH_ABBREVIATION = "(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)"
YEAR = r"(?:19|20)\d\d"
OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
# A four-character IBAN group. Requires at least one digit to avoid matching the next word.
ACCOUNT_GROUP = r"(?: ?(?=[A-Z]{0,3}\d)[A-Z0-9]{4})"

# Maps an array of symbols and an array of their radices to the permuted symbols.
Permutation = Callable[[Column, Column], Column]


@dataclass(frozen=True)
class PiiFormat:
    """A PII format. ``rewrite`` maps a match of ``shape`` to its pseudonym, or null if invalid."""

    kind: str
    shape: str
    rewrite: Callable[[Column, Permutation], Column]
    context: str = ""


def pseudonymise(docs: DataFrame, secret: str) -> DataFrame:
    """Pseudonymise PII in ``text``, and add the replaced ``kinds`` in order, and ``n_replaced``.

    Supported kinds are card, iban, ssn, phone, ip, date, email (local part only) and token. Anyone
    who can read the job's query plans can compute the pseudonyms, so restrict log access too.

    Each row is processed independently and in full, so null ids, ties and duplicate rows need no
    special handling. Null and empty texts are unchanged. Other columns pass through unless they
    share a name with an output column. Empty input returns an empty DataFrame.
    """
    return _rewrite_pii(docs, secret, direction=1)


def depseudonymise(docs: DataFrame, secret: str) -> DataFrame:
    """Reverse :func:`pseudonymise`.

    A pseudonymised date may match two formats, e.g. 11/12/1990. It is then parsed month first and
    restored with leading zeros. A pseudonym in May is restored with the full month name.
    """
    return _rewrite_pii(docs, secret, direction=-1)


def feistel(key: str, direction: int, symbols: Column, radices: Column) -> Column:
    """Permute an array of symbols, each below its radix. ``direction`` 1 encrypts, -1 decrypts.

    The halves are the even and odd indices. Each round adds a keyed hash of one half to the other,
    element-wise and modulo the radix, so it is invertible for any radices.
    """

    def apply_round(moduli: Column, state: Column, round_index: Column) -> Column:
        fixed_half = F.filter(state, lambda _, index: (index + round_index) % 2 == 1)
        hash_inputs = concat(moduli, fixed_half).cast("array<string>")
        message = concat_ws(",", lit(key), round_index, hash_inputs)

        def shift_symbol(digest: Column, symbol: Column, index: Column) -> Column:
            shift = direction * pmod(xxhash64(digest, index), moduli[index])
            is_active = (index + round_index) % 2 == 0
            return when(is_active, pmod(symbol + shift, moduli[index])).otherwise(
                symbol
            )

        return let(
            sha2(message, 384),
            lambda digest: transform(state, partial(shift_symbol, digest)),
        )

    rounds = lit(list(range(ROUNDS))[::direction])
    initial_state = symbols.cast("array<long>")
    return let(
        radices,
        lambda moduli: aggregate(rounds, initial_state, partial(apply_round, moduli)),
    )


def _rewrite_pii(docs: DataFrame, secret: str, direction: int) -> DataFrame:
    if not secret:
        raise ValueError("Pseudonyms need a secret.")
    alternatives = "|".join(
        dict.fromkeys(
            pii_format.context + pii_format.shape for pii_format in PII_FORMATS
        )
    )
    pii_pattern = f"{BEFORE}(?:{alternatives}){AFTER}"

    def rewrite_match(value: Column) -> Column:
        candidates = []
        for pii_format in PII_FORMATS:
            key = hashlib.sha256(f"{pii_format.kind}:{secret}".encode()).hexdigest()
            pseudonym = pii_format.rewrite(value, partial(feistel, key, direction))
            tagged = let(pseudonym, partial(_tag_with_kind, pii_format.kind))
            candidates.append(when(value.rlike(f"^{pii_format.shape}$"), tagged))
        return coalesce(*candidates, _tag_with_kind(None, value))

    # Stage the replacements in the "kinds" output column to avoid overwriting any other column.
    matches = regexp_extract_all("text", lit(pii_pattern), 0)
    replacements = col("kinds")
    kinds = coalesce(array_compact(replacements["kind"]), array())
    rewritten = when(
        size(replacements) > 0,
        _replace_matches(col("text"), pii_pattern, replacements["text"]),
    )
    return docs.withColumn("kinds", transform(matches, rewrite_match)).withColumns(
        {"text": coalesce(rewritten, "text"), "kinds": kinds, "n_replaced": size(kinds)}
    )


def _tag_with_kind(kind: str | None, text: Column) -> Column:
    label = lit(kind).cast("string")
    return when(text.isNotNull(), struct(label.alias("kind"), text.alias("text")))


def _replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace each match of ``pattern`` with the corresponding element of ``replacements``."""
    segments = split(text, pattern)
    replacement_strings = replacements.cast("array<string>")
    return array_join(
        zip_with(segments, replacement_strings, lambda a, b: concat_ws("", a, b)), ""
    )


def _extract_numbers(value: Column, pattern: str = r"\d") -> Column:
    return regexp_extract_all(value, lit(pattern), 0).cast("array<long>")


def _permute_digits(
    digits: Column, prefix_length: Column | int, permute: Permutation
) -> Column:
    """Permute all digits except the first ``prefix_length``."""
    suffix_length = size(digits) - prefix_length
    permuted = permute(
        F.slice(digits, lit(prefix_length) + 1, suffix_length),
        array_repeat(lit(10), suffix_length),
    )
    return concat(F.slice(digits, 1, prefix_length), permuted)


def _with_luhn_digit(digits: Column) -> Column:
    def apply_luhn_weight(digit: Column, index: Column) -> Column:
        return when(index % 2 == 0, digit * 2 % 10 + (digit > 4).cast("int")).otherwise(
            digit
        )

    terms = transform(reverse(digits), apply_luhn_weight)
    total = aggregate(terms, lit(0).cast("long"), lambda acc, x: acc + x)
    return array_append(digits, pmod(-total, 10))


def _rewrite_card(value: Column, permute: Permutation) -> Column:
    """Rewrite a card number, preserving the first digit, which identifies the card network."""
    digits = _extract_numbers(value)
    payload = F.slice(digits, 1, size(digits) - 1)
    pseudonym = let(_permute_digits(payload, 1, permute), _with_luhn_digit)
    return when(
        _with_luhn_digit(payload) == digits, _replace_matches(value, r"\d", pseudonym)
    )


def _with_iban_check(value: Column) -> Column:
    country = left(value, lit(2))
    account = substr(value, lit(5))
    characters = regexp_extract_all(concat(account, country, lit("00")), lit(r"\w"), 0)

    def update_mod97(remainder: Column, character: Column) -> Column:
        return (
            concat(remainder.cast("string"), conv(character, 36, 10)).cast("int") % 97
        )

    check_digits = 98 - aggregate(characters, lit(0), update_mod97)
    return format_string("%s%02d%s", country, check_digits, account)


def _rewrite_iban(value: Column, permute: Permutation) -> Column:
    permuted = _replace_matches(
        value, r"\d", _permute_digits(_extract_numbers(value), 2, permute)
    )
    return when(_with_iban_check(value) == value, let(permuted, _with_iban_check))


def _rewrite_ssn(value: Column, permute: Permutation) -> Column:
    """Rewrite an SSN within the valid ranges: area 1-899 except 666, group 1-99, serial 1-9999."""
    area, group, serial = (
        _extract_numbers(value, r"\d+")[index] - 1 for index in range(3)
    )
    symbols = array(area - (area > 665).cast("int"), group, serial)

    def format_ssn(permuted: Column) -> Column:
        new_area = permuted[0] + 1 + (permuted[0] >= 665).cast("int")
        return format_string(
            "%03d-%02d-%04d", new_area, permuted[1] + 1, permuted[2] + 1
        )

    return let(permute(symbols, lit([898, 99, 9999])), format_ssn)


def _rewrite_phone(value: Column, permute: Permutation) -> Column:
    """Rewrite a phone number, preserving the leading 1 (North America) or two digits (elsewhere)."""
    digits = _extract_numbers(value)
    prefix_length = when(value.rlike(r"^\+[2-9]"), 2).otherwise(size(digits) - 10)
    return _replace_matches(
        value, r"\d", _permute_digits(digits, prefix_length, permute)
    )


def _rewrite_ip(value: Column, permute: Permutation) -> Column:
    """Rewrite an IPv4 address, preserving the number of digits in each octet."""
    octets = _extract_numbers(value, r"\d+")
    offsets = transform(
        octets, lambda x: when(x < 10, 0).when(x < 100, 10).otherwise(100)
    )
    radices = transform(
        octets, lambda x: when(x < 10, 10).when(x < 100, 90).otherwise(156)
    )
    return _replace_matches(
        value, r"\d+", _permute_with_offsets(octets, offsets, radices, permute)
    )


def _rewrite_email(value: Column, permute: Permutation) -> Column:
    """Rewrite an email's local part, preserving each character's class (upper, lower or digit)."""
    local_part = substring_index(value, "@", 1)
    alnum_pattern = "[A-Za-z0-9]"
    characters = regexp_extract_all(local_part, lit(alnum_pattern), 0)
    base_characters = transform(
        characters, lambda c: when(c < "A", "0").when(c < "a", "A").otherwise("a")
    )
    radices = transform(characters, lambda c: when(c < "A", 10).otherwise(26))
    codes = transform(characters, F.ascii)
    offsets = transform(base_characters, F.ascii)
    permuted = transform(_permute_with_offsets(codes, offsets, radices, permute), char)
    return concat_ws(
        "@",
        _replace_matches(local_part, alnum_pattern, permuted),
        substring_index(value, "@", -1),
    )


def _permute_with_offsets(
    values: Column, offsets: Column, radices: Column, permute: Permutation
) -> Column:
    permuted = permute(zip_with(values, offsets, lambda a, b: a - b), radices)
    return zip_with(permuted, offsets, lambda a, b: a + b)


def _rewrite_token(value: Column, permute: Permutation) -> Column:
    """Rewrite a hex token, preserving its case. The permutation itself is case-insensitive."""
    nibbles = transform(split(value, ""), lambda digit: conv(digit, 16, 10))
    permuted = permute(nibbles, array_repeat(lit(16), length(value)))
    hex_string = array_join(transform(permuted, F.hex), "")
    return let(
        hex_string,
        lambda upper: when(value.rlike("[A-F]"), upper).otherwise(lower(upper)),
    )


def _rewrite_date(layout: str, value: Column, permute: Permutation) -> Column:
    """Rewrite a date. A given date maps to the same pseudonymised date in every format."""
    epoch = lit(FIRST_DAY).cast("date")
    radix = DAY_RADICES[1]
    day_offset = datediff(try_to_date(value, layout), epoch)
    permuted = permute(
        array(floor(day_offset / radix), day_offset % radix), lit(DAY_RADICES)
    )
    new_offset = let(permuted, lambda pair: pair[0] * radix + pair[1]).cast("int")
    return when(
        day_offset.isNotNull(), date_format(date_add(epoch, new_offset), layout)
    )


# Ordered by precedence: if several formats match, the first one that validates the value is used.
PII_FORMATS = [
    PiiFormat(
        "email",
        r"[A-Za-z0-9][\w.%+-]{0,63}+@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]+",
        _rewrite_email,
    ),
    PiiFormat(
        "iban",
        rf"[A-Z]{{2}}\d\d ?[A-Z0-9]{{4}}{ACCOUNT_GROUP}{{1,6}}(?: ?\d{{1,3}})?",
        _rewrite_iban,
    ),
    PiiFormat(
        "card",
        r"[2-9]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})",
        _rewrite_card,
    ),
    PiiFormat("ssn", r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", _rewrite_ssn),
    PiiFormat(
        "phone",
        r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}",
        _rewrite_phone,
    ),
    PiiFormat("phone", r"\+1(?:[ .-]?\d){10}", _rewrite_phone),
    PiiFormat(
        "phone", r"\+[2-9]\d{0,2}(?: ?\(\d{1,4}\))?(?:[ -]?\d){7,12}", _rewrite_phone
    ),
    PiiFormat("ip", rf"{OCTET}(?:\.{OCTET}){{3}}", _rewrite_ip),
    PiiFormat("date", rf"{YEAR}-\d\d-\d\d", partial(_rewrite_date, "yyyy-MM-dd")),
    PiiFormat("date", rf"{YEAR}/\d\d/\d\d", partial(_rewrite_date, "yyyy/MM/dd")),
    PiiFormat("date", rf"\d\d/\d\d/{YEAR}", partial(_rewrite_date, "MM/dd/yyyy")),
    PiiFormat("date", rf"\d\d/\d\d/{YEAR}", partial(_rewrite_date, "dd/MM/yyyy")),
    PiiFormat("date", rf"\d\d?/\d\d?/{YEAR}", partial(_rewrite_date, "M/d/yyyy")),
    PiiFormat("date", rf"\d\d?/\d\d?/{YEAR}", partial(_rewrite_date, "d/M/yyyy")),
    PiiFormat("date", rf"\d\d\.\d\d\.{YEAR}", partial(_rewrite_date, "dd.MM.yyyy")),
    PiiFormat("date", rf"\d\d?\.\d\d?\.{YEAR}", partial(_rewrite_date, "d.M.yyyy")),
    PiiFormat("date", rf"\d\d-\d\d-{YEAR}", partial(_rewrite_date, "dd-MM-yyyy")),
    PiiFormat(
        "date", rf"\d\d? {MONTH_NAME} {YEAR}", partial(_rewrite_date, "d MMMM yyyy")
    ),
    PiiFormat(
        "date", rf"{MONTH_NAME} \d\d?, {YEAR}", partial(_rewrite_date, "MMMM d, yyyy")
    ),
    PiiFormat(
        "date",
        rf"\d\d? {MONTH_ABBREVIATION} {YEAR}",
        partial(_rewrite_date, "d MMM yyyy"),
    ),
    PiiFormat(
        "date",
        rf"{MONTH_ABBREVIATION} \d\d?, {YEAR}",
        partial(_rewrite_date, "MMM d, yyyy"),
    ),
    PiiFormat(
        "token",
        "(?:[0-9a-f]{32,128}|[0-9A-F]{32,128})",
        _rewrite_token,
        context=r"""(?=[0-9a-fA-F]{32})(?<=(?i:token|secret|key|password)["']? ?[=:] ?["']?)""",
    ),
]
