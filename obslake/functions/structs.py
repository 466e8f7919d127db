"""Schema-driven flattening of struct columns and JSON encoding of records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def struct_leaves(schema: T.StructType, path: tuple[str, ...] = ()) -> list[tuple[str, ...]]:
    """Paths of the non-struct leaves of a schema, in schema order."""
    out: list[tuple[str, ...]] = []
    for f in schema.fields:
        p = path + (f.name,)
        if isinstance(f.dataType, T.StructType):
            out.extend(struct_leaves(f.dataType, p))
        else:
            out.append(p)
    return out


def flatten_struct(df: DataFrame, column: str | None = None, sep: str = "_",
                   dash_to: str | None = None) -> DataFrame:
    """One ``select`` lifting every nested leaf to a top-level column named by
    its path joined with ``sep`` (an empty parent adds no separator).

    With ``column`` only that struct column is flattened (its own name is not
    part of the new names); other columns are kept.  ``dash_to`` replaces
    ``-`` in the new names.  A later path giving an existing name wins.
    """
    schema = df.schema[column].dataType if column else df.schema
    base = (column,) if column else ()
    cols: dict[str, Column] = {}
    for path in struct_leaves(schema):
        name = sep.join(p for p in path if p != "")
        if dash_to is not None:
            name = name.replace("-", dash_to)
        c = F.col(f"`{base[0]}`") if base else None
        for part in path:
            c = F.col(f"`{part}`") if c is None else c.getField(part)
        cols.pop(name, None)
        cols[name] = c.alias(name)
    keep = [F.col(f"`{c}`") for c in df.columns if column and c != column and c not in cols]
    return df.select(*keep, *cols.values())


def encode_record(df: DataFrame, columns: list[str] | None = None) -> Column:
    """The row (or ``columns``) as UTF-8 JSON bytes with NULL fields kept."""
    names = columns or df.columns
    return F.to_json(F.struct(*[F.col(f"`{c}`") for c in names]),
                     {"ignoreNullFields": "false"}).cast("binary")
