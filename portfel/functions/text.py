"""Text helpers: Unicode trimming, Windows-1250 decoding, delimited fields, number text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing characters with the Unicode White_Space property
# (Spark's own trim only removes ASCII spaces).
_EDGE_SPACE = r"(?U)^\s+|\s+\z"

# Numbers as written by brokers and exchanges: optional sign, digits with an
# optional decimal point; no exponent, no grouping.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
INTEGER_TEXT = r"^[+-]?[0-9]+$"

# A field after its ';'. A quote wraps the field only if it opens it and another one closes it.
_FIELD = r';("[^"]*(?:""[^"]*)*"(?=;|\z)|[^;]*)'


def utrim(c: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def _windows_1250_upper_half() -> tuple[str, str]:
    """Latin-1 code points 0x80-0xFF and the Windows-1250 characters they stand for.

    Bytes the code page leaves undefined keep their own code point.
    """
    src, dst = [], []
    for b in range(0x80, 0x100):
        try:
            ch = bytes([b]).decode("cp1250")
        except UnicodeDecodeError:
            continue
        if ch != chr(b):
            src.append(chr(b))
            dst.append(ch)
    return "".join(src), "".join(dst)


_CP1250_FROM, _CP1250_TO = _windows_1250_upper_half()
UTF8_BOM = bytes([0xEF, 0xBB, 0xBF])


def has_utf8_bom(content: Column) -> Column:
    """True when binary content starts with the UTF-8 byte-order mark."""
    return F.substring(content, 1, 3) == F.lit(UTF8_BOM)


def decode_windows_1250(content: Column) -> Column:
    """Decode Windows-1250 bytes, via Latin-1 and a code-point translation."""
    return F.translate(F.decode(content, "ISO-8859-1"), _CP1250_FROM, _CP1250_TO)


def decode_export(content: Column) -> Column:
    """Decode UTF-8 content with a byte-order mark (mark dropped), else Windows-1250.

    Malformed UTF-8 gives null.
    """
    utf8 = F.try_validate_utf8(content.substr(F.lit(4), F.length(content)).cast("string"))
    return F.when(has_utf8_bom(content), utf8).otherwise(decode_windows_1250(content))


def split_fields(line: Column) -> Column:
    """Split a ';'-separated line into fields.

    A field wrapped in double quotes may hold ';'; doubled quotes inside it
    stand for one. Empty fields are empty strings.
    """
    quoted = F.transform(F.regexp_extract_all(F.concat(F.lit(";"), line), F.lit(_FIELD), F.lit(1)), lambda f: F.when(
        f.rlike(r'^".*"$') & (F.length(f) >= 2),
        F.replace(f.substr(F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f))
    return F.when(line.contains('"'), quoted).otherwise(F.split(line, ";", -1))


def quote_field(c: Column) -> Column:
    """Quote a text field for ';' output only when it holds ';', '"', CR or LF."""
    return F.when(c.rlike('[;"\r\n]'),
                  F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
                  ).otherwise(c)


def _strip_fraction_zeros(s: Column) -> Column:
    return F.when(s.contains("."), F.rtrim(F.rtrim(s, F.lit("0")), F.lit("."))).otherwise(s)


def plain_decimal(c: Column) -> Column:
    """A decimal as plain text: no exponent, no trailing zeros, no trailing point."""
    return _strip_fraction_zeros(c.cast("string"))


def plain_double(c: Column) -> Column:
    """A double as its shortest round-trip text, without an exponent ('8.974', '12')."""
    s = c.cast("string")
    part = lambda i: F.regexp_extract(s, r"^(-?)([0-9])\.([0-9]*?)0*E(-?[0-9]+)$", i)
    digits, power = F.concat(part(2), part(3)), part(4).try_cast("int")
    whole = F.rpad(digits, F.greatest(F.length(digits), power + 1), "0")
    large = F.concat_ws(".", F.substring(whole, F.lit(1), power + 1),
                        F.nullif(F.substring(whole, power + 2, F.length(whole)), F.lit("")))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    moved = F.concat(part(1), F.when(power < 0, small).otherwise(large))
    return _strip_fraction_zeros(F.when(s.contains("E"), moved).otherwise(s))
