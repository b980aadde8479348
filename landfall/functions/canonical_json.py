"""One way to write each JSON value, so that equal documents have equal text.

Keys stand in code-point order, there is no white space between tokens, characters are escaped only
where JSON demands it, and numbers are plain decimals without needless zeros. Unlike Spark's own
JSON functions, nothing is rounded or left out, whatever the keys and numbers.
"""

from __future__ import annotations

import json
import re
from decimal import Decimal

# Digits that a number may have when written without an exponent.
MOST_DIGITS = 100_000
_HALF_PAIR = re.compile("[\ud800-\udfff]")


class _Number(str):
    """A number's canonical text."""


def _number(text: str) -> _Number:
    value = Decimal(text)
    if abs(value.as_tuple().exponent) + len(value.as_tuple().digits) > MOST_DIGITS:
        raise ValueError("number_too_long")
    plain = format(value, "f")
    if "." in plain:
        plain = plain.rstrip("0").rstrip(".")
    return _Number("0" if value == 0 else plain)


def _constant(text: str) -> None:
    raise ValueError("invalid_json")  # NaN and Infinity are not JSON


def _object(pairs: list[tuple[str, object]]) -> dict[str, object]:
    found = dict(pairs)
    if len(found) < len(pairs):
        raise ValueError("repeated_key")
    return found


_DECODER = json.JSONDecoder(object_pairs_hook=_object, parse_float=_number, parse_int=_number, parse_constant=_constant)


def _write(value: object) -> str:
    if isinstance(value, _Number):
        return value
    if isinstance(value, dict):
        return "{" + ",".join([f"{_write(key)}:{_write(value[key])}" for key in sorted(value)]) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(_write, value)) + "]"
    # Half of a surrogate pair has no UTF-8 form, so it can only be written as an escape.
    return _HALF_PAIR.sub(lambda half: f"\\u{ord(half[0]):04x}", json.dumps(value, ensure_ascii=False))


def array_elements(content: bytes) -> tuple[list[str], str | None]:
    """The elements of a file's JSON array as canonical text, or why the file can't be read.

    A document that isn't an array is its own single element. The reasons are invalid_utf8,
    invalid_json, repeated_key, number_too_long and nested_too_deep.
    """
    try:
        document = _DECODER.decode(content.decode("utf-8"))
        return [_write(element) for element in (document if isinstance(document, list) else [document])], None
    except UnicodeDecodeError:
        return [], "invalid_utf8"
    except json.JSONDecodeError:
        return [], "invalid_json"
    except RecursionError:
        return [], "nested_too_deep"
    except ValueError as error:
        return [], str(error)
