"""CSV field splitting of one physical line, as JVM-side regular expressions.

Spark's own CSV reader drops blank lines, turns empty fields into NULL and
treats backslashes as escapes, none of which fits delivered publication files.
Here every line is parsed alone with these rules:

* fields are separated by commas;
* a field that starts with a double quote runs to the next lone quote; inside
  it commas are data and a doubled quote stands for one quote;
* text after the closing quote, up to the next comma, joins the field;
* an unterminated quote takes the rest of the line;
* backslashes are ordinary characters and nothing is trimmed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field, matched after a leading comma: either a quoted run (with doubled
# quotes inside, an optional closing quote and trailing text) or plain text.
FIELD_PATTERN = r',("(?:[^"]++|"")*+"?[^,]*+|[^,]*+)'
# A field that starts with a quote: group 1 is the quoted body, group 2 the
# text after the closing quote.
QUOTED_FIELD_PATTERN = r'(?s)^"((?:[^"]++|"")*+)"?(.*)$'


def csv_fields(line: Column) -> Column:
    """All raw fields of ``line`` as an array; quoted fields keep their quotes.

    Lines without any quote take the cheap ``split`` path.  An empty line has
    one empty field; a NULL line gives NULL.
    """
    quoted = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)
    return F.when(F.instr(line, '"') == 0, F.split(line, ",", -1)).otherwise(quoted)


def field_value(raw: Column) -> Column:
    """Value of one raw field: quotes removed and doubled quotes collapsed."""
    body = F.regexp_replace(F.regexp_extract(raw, QUOTED_FIELD_PATTERN, 1), '""', '"')
    tail = F.regexp_extract(raw, QUOTED_FIELD_PATTERN, 2)
    return F.when(raw.startswith('"'), F.concat(body, tail)).otherwise(raw)


def csv_field_values(fields: Column, names: tuple[str, ...]) -> list[Column]:
    """The first ``len(names)`` field values of a field array, named in order."""
    return [field_value(F.get(fields, i)).alias(name) for i, name in enumerate(names)]
