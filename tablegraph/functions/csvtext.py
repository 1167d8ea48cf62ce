"""RFC 4180 CSV text as Spark expressions.

Landed CSV files sometimes arrive as one table row per physical line. A
quoted field may hold a newline, so a record can span lines. These
expressions split a record into its fields and undo the quoting, with no
Python in the row path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field after the start of the record or a comma: either a quoted field
# (inner quotes doubled) or a run of non-comma characters, possibly empty. The
# possessive runs never go back, so a field may be of any length.
FIELD_PATTERN = r'(?<=^|,)("[^"]*+(?:""[^"]*+)*+"|[^,]*+)'


def quote_count(line: Column) -> Column:
    """Number of double-quote characters in a line."""
    return F.length(line) - F.length(F.regexp_replace(line, '"', ""))


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes of a quoted field and undouble inner quotes."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.regexp_replace(field.substr(F.lit(2), F.length(field) - 2), '""', '"')
    return F.when(quoted, inner).otherwise(field)


def split_record(record: Column) -> Column:
    """ARRAY<STRING> of the record's fields, unquoted, with '' for empty fields."""
    raw = F.regexp_extract_all(record, F.lit(FIELD_PATTERN), 1)
    return F.transform(raw, unquote)

