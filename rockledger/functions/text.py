"""String helpers with the whitespace and JSON rules the source data uses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that Python's str.split()/str.strip() treat as white space.
# The JVM's \s is narrower, so the class is spelled out.
WS_CLASS = (
    "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x85\\xA0\\u1680\\u2000-\\u200A"
    "\\u2028\\u2029\\u202F\\u205F\\u3000]"
)
WS_RUN = WS_CLASS + "+"
WS_CHARS = (
    "\t\n\x0b\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The same class in RE2 syntax, for the reference SQL run by DuckDB.
SQL_WS_CLASS = (
    r"[\t\n\x0B\f\r\x1C-\x1F \x85\xA0\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)


def sql_strip(expr: str) -> str:
    """DuckDB SQL text that strips SQL_WS_CLASS from both ends of expr."""
    return f"regexp_replace({expr}, '^{SQL_WS_CLASS}+|{SQL_WS_CLASS}+$', '', 'g')"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing white space (all kinds, not only spaces)."""
    return F.btrim(col_(c), F.lit(WS_CHARS))


def is_blank(c) -> Column:
    """True for NULL, empty or white-space-only text."""
    c = col_(c)
    return c.isNull() | (strip_ws(c) == "")


def has_text(c) -> Column:
    """True for text with at least one non-white-space character."""
    return ~is_blank(c)


def sql_trim_nonempty(c) -> Column:
    """Not NULL and not empty after trimming spaces (SQL TRIM semantics)."""
    c = col_(c)
    return c.isNotNull() & (F.trim(c) != "")


def tokens(c) -> Column:
    """Split on runs of white space and drop empty pieces, like str.split()."""
    s = strip_ws(c)
    return F.when(s == "", F.array().cast("array<string>")).otherwise(F.split(s, WS_RUN))


def collapse_ws(c) -> Column:
    """Turn every run of white space into one space and trim the ends."""
    return strip_ws(F.regexp_replace(col_(c), WS_RUN, " "))


def json_string(c) -> Column:
    """The JSON literal of a string (quoted and escaped); NULL stays NULL.

    Text without quotes, backslashes or control characters is quoted as is;
    only the rest goes through the JSON writer.
    """
    c = col_(c)
    # to_json of a one-element array is ["..."]; cut the brackets.
    j = F.to_json(F.array(c))
    escaped = F.substring(j, F.lit(2), F.length(j) - 2)
    plain = F.concat(F.lit('"'), c, F.lit('"'))
    return F.when(c.isNull(), F.lit(None).cast("string")).when(
        c.rlike('["\\\\\\x00-\\x1F]'), escaped
    ).otherwise(plain)


def canonical_json_from_maps(as_text: Column, as_variant: Column) -> Column:
    """Re-serialize a JSON object with sorted keys, nested ones too, and no white space.

    as_text is the object parsed as map<string,string> (numbers keep their
    shortest JSON text) and as_variant the same object as map<string,variant>
    (to tell strings from other values). Strings are written as UTF-8 JSON
    literals and null as null, so two spellings of one record (key order,
    spacing, escaped or literal non-ASCII) give the same text. Pass columns,
    not expressions: the per-key lambda reads them once per key.
    """
    keys = F.array_sort(F.map_keys(as_text))

    def entry(k):
        v = F.try_element_at(as_text, k)
        kind = F.schema_of_variant(F.try_element_at(as_variant, k))
        rendered = (
            F.when(v.isNull(), F.lit("null"))
            .when(kind == "STRING", json_string(v))
            .when(kind.rlike("^(OBJECT|ARRAY)"), F.to_json(F.try_element_at(as_variant, k)))
            .otherwise(v)
        )
        return F.concat(json_string(k), F.lit(":"), rendered)

    body = F.array_join(F.transform(keys, entry), ",")
    return F.when(as_text.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(F.lit("{"), body, F.lit("}"))
    )
