"""Parse individual CSV lines.

Spark's CSV reader requires one schema for all files and tolerates unclosed quotes. Delivered files have differing
headers and every rejected record needs a rejection reason, so lines are parsed with regular expressions instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a quoted field with inner quotes doubled, or a field that does not start with a quote. The quantifiers
# are possessive to avoid backtracking and stack overflows on very long fields.
FIELD_PATTERN = '"(?:[^"]++|"")*+"|(?!")[^,]*+'


def strip_bom_and_cr(line: str) -> Column:
    """Strip a leading byte-order mark and a trailing carriage return from a line."""
    bom_length = rf"int(startswith({line}, '\uFEFF'))"
    cr_length = rf"int(endswith({line}, '\r'))"
    return F.expr(
        f"substring({line}, 1 + {bom_length}, length({line}) - {bom_length} - {cr_length})"
    )


def fields(line: str) -> Column:
    """Split a line into unquoted fields. Return null if its quoting is malformed."""
    unquoted = """if(startswith(field, '"'), replace(substring(field, 2, length(field) - 2), '""', '"'), field)"""
    return F.expr(f"""CASE
            WHEN NOT contains({line}, '"') THEN split({line}, ',')
            WHEN (',' || {line}) RLIKE r'\\A(?:,(?:{FIELD_PATTERN}))++\\z'
            THEN transform(regexp_extract_all(',' || {line}, r',({FIELD_PATTERN})'), field -> {unquoted})
        END""")
