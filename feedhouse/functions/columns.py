"""Column expressions for feed lines, dates, hashes and address parts.

Everything here builds Catalyst expressions (no Python UDFs), so the work stays
inside whole-stage code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A comma separates fields only when an even number of double quotes follows it
# on the line, i.e. when it is outside any quoted field.
_COMMA_OUTSIDE_QUOTES = ',(?=(?:[^"]*"[^"]*")*[^"]*$)'
# White space as the feeds define it: space, tab, CR and LF.
_BLANK_LINE = "^[ \t\r\n]*$"
_HAS_TEXT = "[^ \t\r\n]"


def is_blank(value: Column) -> Column:
    """True for an empty line or one of only spaces, tabs, CR and LF."""
    return value.rlike(_BLANK_LINE)


def has_text(value: Column) -> Column:
    """True when the line holds a character other than white space."""
    return value.rlike(_HAS_TEXT)


def _unquote(field: Column) -> Column:
    quoted = (F.length(field) >= 2) & field.startswith('"') & field.endswith('"')
    inner = F.regexp_replace(field.substr(F.lit(2), F.length(field) - 2), '""', '"')
    text = F.when(quoted, inner).otherwise(field)
    return F.when(text == "", F.lit(None)).otherwise(text)


def csv_fields(value: Column) -> Column:
    """Split a CSV line into its fields as ``array<string>``.

    Commas inside double quotes do not split; a field wrapped in quotes loses
    the wrapping quotes and reads a doubled quote as one; an empty field,
    quoted or not, becomes null. Nothing is trimmed. Lines without a quote take
    the plain single-character split, and their fields aren't searched for quotes.
    """
    plain = F.transform(F.split(value, ",", -1), lambda field: F.nullif(field, F.lit("")))
    return F.when(value.contains('"'), F.transform(F.split(value, _COMMA_OUTSIDE_QUOTES, -1), _unquote)).otherwise(plain)


def is_strict_yyyymmdd(text: Column) -> Column:
    """True when the text is exactly eight ASCII digits forming a real date."""
    return text.rlike("^[0-9]{8}$") & F.try_to_date(text, "yyyyMMdd").isNotNull()


def parse_yyyymmdd(text: Column) -> Column:
    """The date of a yyyyMMdd text; null for null or malformed text."""
    return F.when(text.rlike("^[0-9]{8}$"), F.try_to_date(text, "yyyyMMdd"))


def _enc(x: Column) -> Column:
    # Length-prefixed text, '~' for null: an injective encoding of one value.
    return F.coalesce(F.concat(F.length(x).cast("string"), F.lit(":"), x), F.lit("~"))


def pair_encoding(*cols: Column) -> Column:
    """Injective text encoding of a tuple of nullable strings.

    ('a', null), (null, 'a') and ('a', '') all encode differently, which plain
    ``concat_ws`` or a struct hash that skips nulls would not guarantee.
    """
    return F.concat(*[_enc(c) for c in cols])


def record_hash(address: Column, type_: Column) -> Column:
    """64-bit hash of (address, type); equal pairs hash equally anywhere."""
    return F.xxhash64(pair_encoding(address, type_))


def row_digest_parts(address: Column, type_: Column, source_date: Column) -> tuple[Column, Column]:
    """Two independent 64-bit digests of a clean row, as decimals.

    Summing them over a snapshot gives an order-independent checksum of the
    row set; two independent halves make accidental equality of different sets
    negligible (about 2^-128).
    """
    enc = pair_encoding(address, type_, F.date_format(source_date, "yyyy-MM-dd"))
    first = F.xxhash64(enc).cast("decimal(38,0)")
    second = F.xxhash64(F.concat(F.lit("#"), enc)).cast("decimal(38,0)")
    return first, second


def set_fingerprint(count: Column, sum_a: Column, sum_b: Column) -> Column:
    """Hex SHA-256 over the count and the two digest sums of a row set."""
    return F.sha2(F.concat_ws(":", count.cast("string"),
                              F.coalesce(sum_a, F.lit(0).cast("decimal(38,0)")).cast("string"),
                              F.coalesce(sum_b, F.lit(0).cast("decimal(38,0)")).cast("string")), 256)


def domain_of(address: Column) -> Column:
    """Text after the last '@', or the whole address when it has none."""
    return F.substring_index(address, "@", -1)


def local_part_of(address: Column) -> Column:
    """Text before the last '@'; null for a bare address."""
    return F.when(address.contains("@"),
                  address.substr(F.lit(1), F.length(address) - F.length(domain_of(address)) - 1))
