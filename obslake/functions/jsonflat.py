"""Flattening nested JSON replies into one level of names.

Rules: only objects recurse; a leaf's name is its path joined by a separator,
where an empty parent adds no separator; lists (even of objects) and nulls
are leaves; empty objects produce nothing; when two paths give one name the
later one in the document wins; names keep their case and punctuation.

The walk is a small per-row helper in plain Python UDFs, so Spark still
partitions the work; typing the flat record is left to the JVM (``from_json``).
Spark sends such UDFs a hundred rows at a time, where a pandas UDF gets ten
thousand: a worker's memory follows the size of a few bodies, not of the table.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from obslake.schema import READING_SCHEMA


def leaf_items(doc: dict, prefix: str = "", sep: str = "_") -> Iterator[tuple[str, object]]:
    """(name, value) of every leaf of ``doc`` in document order, without recursion."""
    stack = [(prefix, iter(doc.items()))]
    while stack:
        base, items = stack[-1]
        for key, value in items:
            name = f"{base}{sep}{key}" if base else key
            if isinstance(value, dict):
                stack.append((name, iter(value.items())))
                break
            yield name, value
        else:
            stack.pop()


def load_object(text) -> dict | None:
    """The JSON object in ``text``, or None when it is not one."""
    if text is None:
        return None
    try:
        doc = json.loads(text)
    except (ValueError, TypeError):
        return None
    return doc if isinstance(doc, dict) else None


def flatten_object(doc: dict, prefix: str = "", sep: str = "_", dash_to: str | None = None) -> dict:
    """The flat record of ``doc``; with ``dash_to`` set, ``-`` in names is
    replaced before duplicates are resolved (so the later spelling wins)."""
    flat: dict = {}
    for name, value in leaf_items(doc, prefix, sep):
        if dash_to is not None:
            name = name.replace("-", dash_to)
        flat.pop(name, None)
        flat[name] = value
    return flat


# Half of an escaped pair, which UTF-8 cannot hold.
_LONE_SURROGATE = re.compile("[\ud800-\udfff]")


def _plain(text: str) -> str:
    return _LONE_SURROGATE.sub("\ufffd", text)


def _dumps(value) -> str:
    return _plain(json.dumps(value, ensure_ascii=False, allow_nan=True))


_IS_TEXT = {f.name: isinstance(f.dataType, T.StringType) for f in READING_SCHEMA.fields}


def _right_type(name: str, value) -> bool:
    """Whether a known field has the JSON type of its column: text or not."""
    return name not in _IS_TEXT or isinstance(value, str) == _IS_TEXT[name]


@F.udf(T.StringType(), useArrow=False)
def flat_json(body: str | None, stamp: str | None) -> str | None:
    """Flat record of a body as JSON text, with ``timestamp`` set to ``stamp``
    (replacing any such key); None where the body is not a JSON object."""
    doc = load_object(body)
    if doc is None:
        return None
    flat = flatten_object(doc)
    flat.pop("timestamp", None)
    flat["timestamp"] = stamp
    return _dumps(flat)


@F.udf(T.StringType(), useArrow=False)
def normalised_flat_json(body: str | None) -> str | None:
    """Flat record of a body as JSON text with ``-`` in names read as ``_``,
    without the known fields whose value has the wrong JSON type."""
    doc = load_object(body)
    if doc is None:
        return None
    return _dumps({k: v for k, v in flatten_object(doc, dash_to="_").items() if _right_type(k, v)})


LEAVES = T.StructType([T.StructField("names", T.ArrayType(T.StringType())),
                       T.StructField("values", T.ArrayType(T.StringType()))])


@F.udf(LEAVES, useArrow=False)
def json_leaves(body: str | None) -> tuple[list[str] | None, list[str] | None]:
    """Leaf names and JSON-text values of a body (later duplicates win);
    NULL lists where the body is not a JSON object."""
    doc = load_object(body)
    if doc is None:
        return None, None
    flat = flatten_object(doc)
    return [_plain(name) for name in flat], [_dumps(v) for v in flat.values()]


def explode_leaves(body: Column) -> Column:
    """Rows of (name, value) for a body, via ``inline`` over the zipped lists."""
    leaves = json_leaves(body)
    return F.inline(F.arrays_zip(leaves["names"].alias("name"), leaves["values"].alias("value")))
