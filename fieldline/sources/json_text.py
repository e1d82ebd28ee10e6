"""Exact reading of JSON text with Spark's decoder.

The decoder turns numbers into values before it hands them out as strings, so
``1.50`` would come back as ``1.5`` and a long fraction rounded. It also stops
after the first value and doesn't notice what follows. The two functions here
keep the digits as they were sent and tell whole bodies from cut or joined
ones. Both work on the text alone, so they run inside the scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNumLen": "1000000",
}

# Each match starts where the last one ended and takes whole strings and other
# text up to the next number that isn't a key. The loops never give back what
# they took, so long bodies need no stack.
_UP_TO_NUMBER = r'(?s)\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)'
_NUMBER = r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?!\s*+:)"


def quoted_numbers(body: Column) -> Column:
    """The body with every number outside of strings turned into a string of
    its literal digits. An invalid body stays invalid."""
    return F.regexp_replace(body, _UP_TO_NUMBER + _NUMBER, '$1"$2"')


def is_one_value(body: Column) -> Column:
    """Whether the body is exactly one JSON value.

    It is if it stands both as the only element of an array and as the value of
    an object: text after the value would break one of the two.
    """
    element = F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<string>", OPTIONS)
    member = F.from_json(F.concat(F.lit('{"value":'), body, F.lit("}")), "other string, _corrupt string", OPTIONS)
    return F.coalesce((F.size(element) == 1) & member["_corrupt"].isNull(), F.lit(False))
