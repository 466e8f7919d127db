"""Fill-in-the-middle examples: the parts in their order, and the exact text back."""

from __future__ import annotations

import hashlib
import re

from hypothesis import given, strategies as st

from obslake.llm.fill_in_middle import fill_in_middle, restore, restore_texts, transform

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def plain_example(doc, text, seed=42):
    """The same example written out with string slices."""
    parts = TOKEN.findall(text or "")
    digest = hashlib.sha256(f"{seed}:{'' if doc is None else doc}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(parts), "plain", None, None, text or ""
    a, b = sorted(x % (len(parts) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(x) for x in (parts[:a], parts[a:b], parts[b:]))
    if h[3] % 100 < 80:
        return len(parts), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(parts), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_equals_string_slices(spark):
    # Made-up texts: marks and half marks inside, accents, white space of all kinds, one very long.
    odd = ["", None, " ", "\n\t ", "word", " lead", "trail ", "é ü ñ", "a b c", "with <P> mark", "ends in <", "<S", "M> begins", "🙂 🙃 x", "long word " * 60_000]
    rows = [(i, odd[i % len(odd)], "x") for i in range(20 * len(odd))] + [(None, "no id here", "x"), (3, "same id, other text", "x"), (3, "same id, other text", "x")]
    found = restore_texts(fill_in_middle(spark.createDataFrame(rows, "doc_id long, text string, output string"))).collect()
    got = sorted((repr(r[0]), r.n, r.form, r.prefix_chars or 0, r.middle_chars or 0, bytes(r.output).decode()) for r in found)
    assert got == sorted((repr(i), e[0], e[1], e[2] or 0, e[3] or 0, e[4]) for i, t, _ in rows for e in [plain_example(i, t)])
    assert sorted(bytes(r.restored).decode() for r in found) == sorted(t or "" for _, t, _ in rows)
    assert {r.form for r in found} == {"plain", "psm", "spm"}


@given(st.text(alphabet="ab <>PSM\né"), st.integers(0, 50), st.integers(0, 50), st.sampled_from(["psm", "spm"]))
def test_round_trip(text, one, two, form):
    if not re.search("<[PSM]>", text):
        data = text.encode()
        a, b = sorted(min(x, len(data)) for x in (one, two))
        assert restore(transform(data, a, b, form), form) == data


def test_empty_table(spark):
    assert restore_texts(fill_in_middle(spark.createDataFrame([], "doc_id long, text string"))).collect() == []
