"""HTML to plain lines of text, as a Column expression.

Markup is removed with native regular expressions (comments, script and style
blocks, then every tag becomes a line break, so inline tags break lines too).
Character references are then decoded once, exactly as Python's
``html.unescape`` decodes them, with built-in expressions only: the text is
split at ``&`` and every piece is decoded on its own, since a reference never
spans an ``&``. Nothing leaves the JVM, so the whole cleaning stays inside
whole-stage codegen and keeps the partitioning of its input.
"""

from __future__ import annotations

import html as _html
import json
from html.entities import html5 as _HTML5

from pyspark.sql import Column
from pyspark.sql import functions as F

from caseport.functions.text import col_of, lines_to_text

_COMMENT = r"(?s)<!--.*?(-->|$)"
_SCRIPT_STYLE = r"(?is)<(script|style)\b[^>]*>.*?(</\1\s*>|$)"
_TAG = r"<[A-Za-z/!?][^>]*>"

# The character-reference forms html.unescape recognises right after an '&'.
_DECIMAL_REF = r"^#([0-9]+);?"
_HEX_REF = r"^#[xX]([0-9a-fA-F]+);?"
_NAMED_REF = r"^[^\t\n\f <&#;]{1,32};?"

# Named references as the standard library decodes them. The frequent ones come
# first because a map lookup scans its keys in order.
_FREQUENT = ("amp;", "lt;", "gt;", "quot;", "nbsp;", "apos;")
_NAMED = {**{k: _HTML5[k] for k in _FREQUENT}, **_HTML5}
# Names that also match without ';' and may match as a prefix of a longer name.
_LEGACY = {k: v for k, v in _HTML5.items() if not k.endswith(";")}
_LEGACY_LENGTHS = sorted({len(k) for k in _LEGACY}, reverse=True)
# Numeric references the standard library replaces (NUL, CR, the windows-1252 range)
# and code points it drops.
_NUMERIC_FIXES = {str(k): v for k, v in _html._invalid_charrefs.items()}
_DROPPED_CODEPOINTS = sorted(_html._invalid_codepoints)
_MAX_CODEPOINT = 0x10FFFF


def _string_map(d: dict[str, str]) -> Column:
    """A map literal (folded to a constant by the optimizer)."""
    return F.from_json(F.lit(json.dumps(d)), "map<string,string>")


def _codepoint_text(n: Column) -> Column:
    """Text of numeric reference ``n`` (a bigint), as ``html.unescape`` gives it."""
    fixed = F.try_element_at(_string_map(_NUMERIC_FIXES), n.cast("string"))
    dropped = F.from_json(F.lit(json.dumps(_DROPPED_CODEPOINTS)), "array<bigint>")
    return (F.when(fixed.isNotNull(), fixed)
            .when(((n >= 0xD800) & (n <= 0xDFFF)) | (n > _MAX_CODEPOINT), F.lit("\ufffd"))
            .when(F.array_contains(dropped, n), F.lit(""))
            .otherwise(F.decode(F.unhex(F.lpad(F.hex(n), 8, "0")), "UTF-32")))


def _number(digits: Column, base: int, max_len: int) -> Column:
    """Value of a digit string; anything longer than ``max_len`` digits is beyond every code point."""
    d = F.regexp_replace(digits, "^0+", "")
    value = d.cast("bigint") if base == 10 else F.conv(d, 16, 10).cast("bigint")
    return (F.when(F.length(d) > max_len, F.lit(_MAX_CODEPOINT + 1).cast("bigint"))
            .when(d == "", F.lit(0).cast("bigint"))
            .otherwise(value))


def _decode_piece(p: Column) -> Column:
    """Decode the reference at the start of ``p``, the text after one ``&``."""
    dec = F.regexp_extract(p, _DECIMAL_REF, 0)
    hexa = F.regexp_extract(p, _HEX_REF, 0)
    name = F.regexp_extract(p, _NAMED_REF, 0)
    named = F.try_element_at(_string_map(_NAMED), name)
    legacy = _string_map(_LEGACY)
    as_is = F.concat(F.lit("&"), p)
    # Longest legacy name that is a proper prefix of the token (at least two characters).
    prefix = F.coalesce(*[
        F.when(F.length(name) - 1 >= n,
               F.concat(F.try_element_at(legacy, F.substr(p, F.lit(1), F.lit(n))), F.substr(p, F.lit(n + 1))))
        for n in _LEGACY_LENGTHS if n >= 2], as_is)
    return (F.when(dec != "", F.concat(_codepoint_text(_number(F.regexp_extract(p, _DECIMAL_REF, 1), 10, 9)),
                                       F.substr(p, F.length(dec) + 1)))
            .when(hexa != "", F.concat(_codepoint_text(_number(F.regexp_extract(p, _HEX_REF, 1), 16, 8)),
                                       F.substr(p, F.length(hexa) + 1)))
            .when(name == "", as_is)
            .when(named.isNotNull(), F.concat(named, F.substr(p, F.length(name) + 1)))
            .otherwise(prefix))


def unescape(c) -> Column:
    """Python's ``html.unescape`` as a column expression; text without ``&`` passes unchanged."""
    s = col_of(c)
    parts = F.split(s, "&", -1)
    decoded = F.array_join(F.transform(F.slice(parts, 2, F.size(parts) - 1), _decode_piece), "")
    return F.when(s.contains("&"), F.concat(F.get(parts, 0), decoded)).otherwise(s)


def strip_markup(c) -> Column:
    """Remove comments, script/style blocks, and turn every tag into a line break."""
    s = F.regexp_replace(col_of(c), _COMMENT, "")
    s = F.regexp_replace(s, _SCRIPT_STYLE, "")
    return F.regexp_replace(s, _TAG, "\n")


def html_to_text(c) -> Column:
    """Plain text of an HTML fragment; null and '' pass through unchanged."""
    raw = col_of(c)
    text = lines_to_text(unescape(strip_markup(raw)))
    return F.when(raw.isNull() | (raw == ""), raw).otherwise(text)
