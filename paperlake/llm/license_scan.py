"""License scan: MinHash bands over text windows find templates, exact containment confirms them."""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_GNU = "{} is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version"


def _gnu(name: str, version: str, dated: str) -> tuple[str, ...]:
    return (
        f"This work is licensed under the GNU {name}, version {version}", f"GNU {name} Version {version}, {dated}",
        _GNU.format("This program", name, version),
    )


#: Notices, standard headers and telling passages of license texts, by SPDX identifier.
NOTICES = {
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0", "Apache License Version 2.0, January 2004"),
    "MIT": (
        "Released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
        "(the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    "ISC": (
        "Released under the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that "
        "the above copyright notice and this permission notice appear in all copies",
    ),
    "GPL-2.0": _gnu("General Public License", "2", "June 1991"),
    "GPL-3.0": _gnu("General Public License", "3", "29 June 2007"),
    "LGPL-2.1": _gnu("Lesser General Public License", "2.1", "February 1999"),
    "LGPL-3.0": _gnu("Lesser General Public License", "3", "29 June 2007"),
    "AGPL-3.0": _gnu("Affero General Public License", "3", "19 November 2007"),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0",),
    "CC-BY-4.0": ("Licensed under CC BY 4.0",),
    "CC-BY-SA-4.0": ("Licensed under CC BY-SA 4.0",),
    "CC0-1.0": (
        "Licensed under CC0 1.0 Universal",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work",
    ),
    # The conditions that the licenses of two and of three clauses share.
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    ),
    "BSD-2-Clause": ("Released under the BSD 2-Clause License",),
    "BSD-3-Clause": (
        "Released under the BSD 3-Clause License",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from "
        "this software without specific prior written permission",
    ),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",),
}
_ID = r"[(]*[A-Za-z0-9][A-Za-z0-9.+\-]*(?<![.\-])[)]*"
SPDX_LINE = rf"(?i:SPDX-License-Identifier):[ \t]*({_ID}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{_ID})*)"
SHINGLE = 2
BANDS = 12
WINDOW_STEP = 4
PIECE = 256  # words of a passage that is looked at as one


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}.\-]+"), lambda w: F.length(F.regexp_replace(w, r"[.\-]", "")) > 0)


def _shingles(words: Column) -> Column:
    """Two-word shingles of a word list, without a full stop at a word's end."""
    bare = F.transform(words, lambda w: F.regexp_replace(w, r"[.\-]+$", ""))
    pairs = F.zip_with(F.slice(bare, 1, F.greatest(F.size(bare) - 1, F.lit(0))), F.slice(bare, 2, F.size(bare)), lambda a, b: F.concat_ws(" ", a, b))
    return F.array_distinct(F.filter(pairs, lambda p: p.isNotNull()))


def _bands(shingles: Column) -> Column:
    """One MinHash value per band: (band, smallest hash)."""

    def band(i: int) -> Column:
        return F.struct(F.lit(i).alias("band"), F.array_min(F.transform(shingles, lambda s: F.xxhash64(F.lit(i), s))).alias("value"))

    return F.array(*map(band, range(BANDS)))


def _needed_words(template: str, percent: int) -> list[str]:
    """Words of which a text must have one to hold ``percent`` of the template's shingles.

    Of shingles without a common word, one more than may be missing is enough:
    one of these is in the text, and so is its longest word.
    """
    words = [w.rstrip(".-") for w in re.findall(r"[\w.\-]+", template.lower())]
    missing = (100 - percent) * (len(words) - 1) // 100
    apart = [max(words[i : i + SHINGLE], key=len) for i in range(0, len(words) - 1, SHINGLE)]
    return sorted(apart, key=len)[-missing - 1 :] if len(apart) > missing else words


def _telling(notices: list[tuple[str, str]], percent: int) -> list[list[str]]:
    """For each notice, the shingles that tell it from other licenses' notices that hold ``percent`` of it, such as its version."""
    words = [[w.rstrip(".-") for w in re.findall(r"[\w.\-]+", text.lower())] for _, text in notices]
    held = [{f"{a} {b}" for a, b in zip(w, w[1:], strict=False)} for w in words]
    names = [name for name, _ in notices]
    return [
        sorted({s for other, theirs in zip(names, held, strict=True) if other != name and 100 * len(mine & theirs) >= percent * len(mine) for s in mine - theirs})
        for name, mine in zip(names, held, strict=True)
    ]


def _spdx_lines(docs: DataFrame) -> DataFrame:
    """Licenses named by ``SPDX-License-Identifier`` lines, without exceptions and the suffixes for later versions."""
    named = F.explode(F.regexp_extract_all("text", F.lit(SPDX_LINE), F.lit(1))).alias("named")
    found = docs.where(F.col("text").rlike(SPDX_LINE)).select("doc_id", named)
    each = F.split(F.regexp_replace("named", r"[()]|[ \t]+WITH[ \t]+[^ \t]+", ""), r"[ \t]+(AND|OR)[ \t]+")
    found = found.select("doc_id", F.explode(each).alias("license"))
    return found.select("doc_id", F.regexp_replace("license", r"(-only|-or-later|\+)$", "").alias("license"), F.lit(1.0).alias("containment"))


def scan_licenses(
    df: DataFrame, templates: dict[str, str] | None = None, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Find the license templates of which a text window holds at least ``percent`` of the two-word shingles.

    Texts are cut into windows that fit the templates of one length class, a new
    one every four words. Twelve bands of one MinHash value each let a window
    meet a template of Jaccard similarity 0.4 with probability 0.998; a window
    that holds a whole notice has at least that. Each meeting is then verified on the
    exact shingles. Texts and passages without any word that a match needs are
    left out before, which loses no match. Where another license's template
    holds that much of one, too, a window must hold all that tells them apart.
    Without ``templates``, NOTICES and ``SPDX-License-Identifier`` lines count.

    Returns doc_id, license and containment (of the best window), one row per
    document id and license. Null and empty texts give no row. ``templates``
    maps names to texts of two words or more; it is an argument and thus small.
    """
    known = {name: (text,) for name, text in templates.items()} if templates else NOTICES
    notices = [(name, text) for name, texts in known.items() for text in texts]
    classes: dict[int, list[tuple[str, str, list[str]]]] = {}
    for (name, text), telling in zip(notices, _telling(notices, percent), strict=True):
        classes.setdefault(len(text.split()).bit_length(), []).append((name, text, telling))
    docs = df.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    found = reduce(DataFrame.union, (_scan(docs, part, 2**size + WINDOW_STEP, percent) for size, part in sorted(classes.items())))
    if not templates:
        found = found.union(_spdx_lines(docs))
    return found.groupBy("doc_id", "license").agg(F.max("containment").alias("containment"))


def _scan(docs: DataFrame, notices: list[tuple[str, str, list[str]]], width: int, percent: int) -> DataFrame:
    needed = sorted({word for _, text, _ in notices for word in _needed_words(text, percent)})
    known = docs.sparkSession.createDataFrame(notices, "license string, notice string, telling array<string>")
    known = known.select("license", "telling", _shingles(_words(F.col("notice"))).alias("template"))
    bands = known.select("license", "telling", "template", F.explode(_bands(F.col("template"))).alias("key"))

    some = docs.where(F.lower("text").rlike("|".join(map(re.escape, needed))))
    # Arrays that later steps cut up come out of a generator, so that they are made once.
    some = some.select("doc_id", F.explode(F.array(_words(F.col("text")))).alias("words"))
    pieces = F.transform(F.sequence(F.lit(1), F.greatest(F.size("words"), F.lit(1)), F.lit(PIECE)), lambda i: F.slice("words", i, F.lit(PIECE + width)))
    passages = some.select("doc_id", F.explode(pieces).alias("words"))
    passages = passages.where(F.exists("words", lambda w: F.regexp_replace(w, r"[.\-]+$", "").isin(needed)))
    cuts = F.transform(F.sequence(F.lit(1), F.greatest(F.size("words"), F.lit(1)), F.lit(WINDOW_STEP)), lambda i: F.slice("words", i, F.lit(width)))
    windows = passages.select("doc_id", F.explode(cuts).alias("window")).select("doc_id", F.explode(F.array(_shingles(F.col("window")))).alias("shingles"))
    met = windows.select("doc_id", "shingles", F.explode(_bands(F.col("shingles"))).alias("key")).join(F.broadcast(bands), "key")
    held = F.size(F.array_intersect("shingles", "template")) / F.size("template")
    met = met.where(F.size(F.array_except("telling", "shingles")) == 0)
    return met.select("doc_id", "license", held.alias("containment")).where(F.col("containment") >= percent / 100)
