"""JSON payload access.

Operators that need several fields parse a payload once with ``from_json``
and a narrow schema; a corrupt-record column tells truncated or invalid
payloads apart from ones that merely lack a field.  Where it matters whether a
value is an object, they go through the variant type.  Both write numbers anew
(1.50 becomes 1.5), so ``with_scalars``, which keeps their spelling, reads
payloads in Arrow batches with a parser that leaves numbers as text.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_record"


def parse_json(c, schema: T.StructType) -> Column:
    """Parse a JSON string once; the result carries ``_corrupt_record`` set for invalid input."""
    full = T.StructType(list(schema.fields) + [T.StructField(CORRUPT, T.StringType())])
    return F.from_json(c if isinstance(c, Column) else F.col(c), full,
                       {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT})


def is_one_object(raw: Column) -> Column:
    """True when the text is one JSON object and nothing else.

    The parsers stop at the end of the object; inside brackets, text after it
    is an error or one more element.
    """
    return F.coalesce((F.json_array_length(F.concat(F.lit("["), raw, F.lit("]"))) == 1) & raw.rlike(r"^\s*\{"), F.lit(False))


def is_valid(parsed: Column, raw: Column) -> Column:
    """True when the raw text was parsed as a JSON object."""
    return parsed.isNotNull() & parsed[CORRUPT].isNull() & is_one_object(raw)


def variant_scalar(v: Column, path: str) -> Column:
    """Scalar at a JSON path as text; NULL when absent, JSON null, an object or an array."""
    node = F.try_variant_get(v, path, "variant")
    kind = F.schema_of_variant(node)
    scalar = ~(kind.startswith("OBJECT") | kind.startswith("ARRAY") | (kind == "VOID"))
    return F.when(node.isNotNull() & scalar, F.try_variant_get(v, path, "string"))


def _no_number(text: str) -> str:
    raise ValueError(f"{text} is not JSON")


def scalars(text: str | None, paths: list[list[str]]) -> list[str | None]:
    """The scalar at each path (a list of keys) as text, numbers as spelled.

    None for a path that is absent or leads to null, an object or an array,
    and for all paths if the text is not valid JSON.  Of a repeated key the last value counts.
    """
    try:
        whole = json.loads(text or "", parse_int=str, parse_float=str, parse_constant=_no_number)
    except (ValueError, RecursionError):
        return [None] * len(paths)
    found = []
    for path in paths:
        value = whole
        for key in path:
            value = value.get(key) if isinstance(value, dict) else None
        if isinstance(value, bool):
            value = "true" if value else "false"
        found.append(value.encode("utf-16", "surrogatepass").decode("utf-16", "replace") if isinstance(value, str) else None)
    return found


def with_scalars(df: DataFrame, key: str, payload: str, paths: list[tuple[str, str]]) -> DataFrame:
    """``key`` and one text column for each ``(name, JSON path)``, as ``scalars`` reads them from ``payload``."""
    keys, names = [path.removeprefix("$.").split(".") for _, path in paths], [name for name, _ in paths]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [scalars(text, keys) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array([r[i] for r in rows], pa.string()) for i in range(len(keys))]], [key, *names])

    rows = df.select(key, payload)
    return rows.mapInArrow(run, T.StructType([rows.schema[key], *[T.StructField(name, T.StringType()) for name in names]]))
