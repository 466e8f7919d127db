"""Held-out accuracy of the licence classifier on made-up paragraphs."""

from __future__ import annotations

import random
import textwrap

import pyarrow as pa
from pyspark.sql import functions as F

from obslake.llm.license_scan import fit, license_notices, sample_ordinary

#: Wordings that are not among the notices the model is fitted on.
HELD_OUT = {
    "gpl": "This software is licensed under the GNU General Public License, version 3.",
    "mit": "The code is released under the MIT License.",
    "apache": "Files here are licensed under the Apache License, Version 2.0.",
    "cc-by-nc": "All pictures are licensed under CC BY-NC 4.0.",
}


def test_families_and_ordinary_text(spark):
    r = random.Random(2)
    unit = "the a of to and under version work released public general free software house river 3 2 0 walked green".split() + [f"w{k}" for k in range(300)]
    line = lambda: " ".join(r.choice(unit) for _ in range(r.randint(4, 120)))
    rows, want = [], {}
    for i in range(600):
        lines = [line() for _ in range(r.randint(1, 4))]
        if i % 6 == 0:
            family = r.choice(sorted(HELD_OUT))
            at = r.randrange(len(lines))
            lines[at] = HELD_OUT[family] if i % 12 else f"{line()} {HELD_OUT[family]} {line()}"
            want[i] = (at, family)
        rows.append((i, "\n".join(lines), "x"))
    rows += [(1000, None, None), (1001, "", None), (1002, "\n\n", None), (1003, "word " * 50000, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, paragraph string").repartition(3)
    model = fit(sample_ordinary(documents, 300))
    got = documents.select("doc_id", F.inline(license_notices(F.col("text"), model))).collect()
    found = {x.doc_id: (x.paragraph, x.family) for x in got}
    right = sum(found.get(i) == w for i, w in want.items())
    assert right >= 0.95 * len(want) and len(set(found) - set(want)) <= 1, (right, len(want), set(found) - set(want))


WRAPPED = {
    "gpl": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "lgpl": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "apache": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction.",
}


def test_notices_wrapped_over_lines():
    r = random.Random(5)
    line = lambda: " ".join(f"w{r.randint(0, 300)}" for _ in range(r.randint(8, 60)))
    model = fit([line() for _ in range(300)])
    for family, notice in WRAPPED.items():
        for width in (50, 70, 1000):
            text = f"{line()}\n\n{textwrap.fill(notice, width, initial_indent='# ', subsequent_indent='# ')}\n\n{line()}"
            (found,) = model.find(pa.chunked_array([[line(), text]]))[1:]
            assert {x["family"] for x in found} == {family} and all(2 <= x["paragraph"] < 9 for x in found), (family, width, found)


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    model = fit(sample_ordinary(empty), rounds=2)
    assert empty.select(license_notices(F.col("text"), model)).collect() == []
