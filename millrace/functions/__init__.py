"""Column expressions.  Every function returns a ``Column`` built from Spark's native
functions, so it runs inside the JVM (and inside whole-stage code generation where Spark
supports it)."""

from millrace.functions.maps import (
    count_entries,
    count_map,
    counts_valid,
    entry_at,
    last_value_map,
    lookup_count,
    parse_pairs,
    record_texts,
)
from millrace.functions.text import (
    concat_text,
    field_at,
    fill_null,
    percent,
    prefix,
    relabel,
    stem,
    to_number,
    unwrap,
    url_resource,
)

__all__ = [
    "concat_text",
    "count_entries",
    "count_map",
    "counts_valid",
    "entry_at",
    "field_at",
    "fill_null",
    "last_value_map",
    "lookup_count",
    "parse_pairs",
    "percent",
    "prefix",
    "record_texts",
    "relabel",
    "stem",
    "to_number",
    "unwrap",
    "url_resource",
]
