"""Reading a table block of a JSON document without changing how its numbers are written.

Parsers turn ``1.10`` into 1.1 and a long amount into a rounded one. Here every number is made a
marked string before the document is parsed, so each cell keeps its own text and can still be
told from a string.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A number that follows strings and signs only; each match begins where the one before ended.
NUMBER = (
    r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?=[\s,\]}]|$)"
)
#: Stands before a number's text. It is a control character, which no field of the API holds.
MARK = "\x01"
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "mode": "PERMISSIVE"}
EXACT = "decimal(38,18)"


def table_block(body: Column, name: str) -> Column:
    """The block ``name`` of the one JSON object that ``body`` holds: a struct of ``columns`` and ``data``.

    The result is a struct holding that block, and is null unless the body is exactly one object
    with nothing but white space around it. Of a key that is repeated the last value counts. A
    parser stops at the end of the first value, so the body is parsed as the first of two items,
    and the second must be the checksum put there.
    """
    end = F.xxhash64(body).cast("string")
    quoted = F.regexp_replace(body, NUMBER, r'$1"\\u0001$2"')
    listed = F.concat(F.lit("["), quoted, F.lit(',{"end":"'), end, F.lit('"}]'))
    block = "struct<columns: array<string>, data: array<array<string>>>"
    items = F.from_json(listed, f"array<struct<`{name}`: {block}, end: string>>", STRICT)
    is_alone = (F.size(items) == 2) & (F.get(items, F.lit(1))["end"] == end)
    return F.when(is_alone, F.get(items, F.lit(0)))


def is_number(cell: Column) -> Column:
    return cell.startswith(MARK)


def cell_text(cell: Column) -> Column:
    """The cell as the document has it: strings unchanged, numbers as written, lists as JSON text."""
    inner = F.regexp_replace(cell, r'"\\u0001([^"]*)"', "$1")
    return F.when(is_number(cell), F.substring(cell, 2, 2**31 - 1)).when(cell.rlike(r"^[\[{]"), inner).otherwise(cell)


def exact_number(cell: Column, kind: str) -> Column:
    """The cell as a number of type ``kind``; null if it has no such value exactly."""
    value = F.ltrim(cell, F.lit(MARK)).try_cast(EXACT)
    number = value.try_cast(kind)
    return F.when(number == value, number)
