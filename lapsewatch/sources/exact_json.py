"""Parse a single JSON object without precision loss or limits on number length or nesting depth.

The module is pickled by value, so executors do not need this package installed.
"""

import json
import re
import sys
from decimal import Decimal, InvalidOperation

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NUMBER = re.compile(r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?")
_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_WHITESPACE = r"[ \t\r\n]*+"
_VALUE = re.compile(
    rf"{_WHITESPACE}({_STRING}|{_NUMBER.pattern}|true|false|null|\[{_WHITESPACE}\]|\{{{_WHITESPACE}\}}|[\[{{])"
)
_MEMBER_NAME = re.compile(rf"{_WHITESPACE}({_STRING}){_WHITESPACE}:")
_AFTER_VALUE = re.compile(rf"{_WHITESPACE}([,\]}}]|\Z)")


def members(payload: str) -> dict[str, str] | None:
    """Map each top-level key to the first token of its value; duplicate keys keep the last value.

    Return None unless the payload is exactly one valid JSON object.
    """
    if not payload.lstrip(" \t\r\n").startswith("{"):
        return None
    tokens_by_key, closer_stack, pos = {}, [""], 0
    while True:
        if closer_stack[-1] == "}":
            if not (key_match := _MEMBER_NAME.match(payload, pos)):
                return None
            pos = key_match.end()
        if not (value_match := _VALUE.match(payload, pos)):
            return None
        pos = value_match.end()
        if len(closer_stack) == 2:
            tokens_by_key[json.loads(key_match[1])] = value_match[1]
        if value_match[1] in ("[", "{"):
            closer_stack.append("]" if value_match[1] == "[" else "}")
            continue
        while (delimiter_match := _AFTER_VALUE.match(payload, pos)) and delimiter_match[
            1
        ] == closer_stack[-1]:
            pos = delimiter_match.end()
            if not closer_stack.pop():
                return tokens_by_key
        if not delimiter_match or delimiter_match[1] != "," or len(closer_stack) == 1:
            return None
        pos = delimiter_match.end()


def string_in(token: str) -> str | None:
    """Decode a string token, replacing unpaired surrogates with `?`. Return None for other tokens."""
    return (
        json.loads(token).encode(errors="replace").decode()
        if token.startswith('"')
        else None
    )


def number_in(token: str) -> str | None:
    """Return the numeric literal in a number token or a numeric string token, otherwise None."""
    text = string_in(token) or token
    return text if _NUMBER.fullmatch(text) else None


def whole_number_in(token: str) -> str | None:
    """Return the token's number as an integer string if it is exactly integral and under 10**19 in magnitude."""
    try:
        number = Decimal(number_in(token) or "")
    except InvalidOperation:
        return None
    return (
        str(int(number))
        if 0 <= number.adjusted() < 19 and number == int(number)
        else None
    )
