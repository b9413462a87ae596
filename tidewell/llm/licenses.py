"""License scans by canonical digest lookup.

Case, punctuation, copyright lines and equivalent spellings are levelled out,
then the digest of an entire text is looked up among those of known licenses.
A document is looked up as a whole and line by line, since licenses are often
stated in a line of their own.
"""

from __future__ import annotations

import re
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.llm.common import if_small, read_documents

#: Spellings that license texts use for one another.
EQUIVALENT = {"licence": "license", "sub license": "sublicense", "non commercial": "noncommercial", "organisation": "organization",
              "authorised": "authorized", "copyright holder": "copyright owner", "whilst": "while", "favour": "favor",
              "fulfil ": "fulfill ", "merchantibility": "merchantability"}

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to
use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES
OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE
LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED
WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

#: Short licenses and notices that stand for a license: SPDX identifier and text. Longer texts are in ``license_texts``.
KNOWN = [
    ("MIT", MIT), ("MIT", "MIT License\n\n" + MIT), ("MIT", "The MIT License (MIT)\n\n" + MIT),
    ("ISC", ISC), ("ISC", "ISC License\n\n" + ISC),
    *[(spdx, f"{verb} {name}.") for spdx, names in {
        "MIT": ("the MIT License",),
        "ISC": ("the ISC License",),
        "BSD-2-Clause": ("the BSD 2-Clause License", "the 2-Clause BSD License", "the Simplified BSD License"),
        "BSD-3-Clause": ("the BSD 3-Clause License", "the 3-Clause BSD License", "the New BSD License"),
        "Apache-2.0": ("the Apache License, Version 2.0", "the Apache License 2.0"),
        "GPL-2.0-only": ("the GNU General Public License, version 2",),
        "GPL-3.0-only": ("the GNU General Public License, version 3",),
        "LGPL-3.0-only": ("the GNU Lesser General Public License, version 3",),
        "AGPL-3.0-only": ("the GNU Affero General Public License, version 3",),
        "MPL-2.0": ("the Mozilla Public License, version 2.0",),
        "CC0-1.0": ("CC0 1.0",), "CC-BY-4.0": ("CC BY 4.0",), "CC-BY-SA-4.0": ("CC BY-SA 4.0",),
        "CC-BY-NC-4.0": ("CC BY-NC 4.0",), "CC-BY-ND-4.0": ("CC BY-ND 4.0",), "CC-BY-NC-SA-4.0": ("CC BY-NC-SA 4.0",),
    }.items() for name in names for verb in ("Licensed under", "Released under", "This work is licensed under", "Distributed under")],
]


#: Headings that short license texts are often given.
HEADINGS = {"BSD-2-Clause": ("BSD 2-Clause License", 'BSD 2-Clause "Simplified" License', "The BSD 2-Clause License"),
            "BSD-3-Clause": ("BSD 3-Clause License", 'BSD 3-Clause "New" or "Revised" License', "The BSD 3-Clause License")}


def full_texts() -> list[tuple[str, str]]:
    """The texts in ``license_texts`` in their usual forms.

    A file is named by its SPDX identifier, with ``_`` and a word for another
    wording. Texts also count without the advice on use that follows their
    terms; those with headings also without them and with bullets for numbers.
    """
    texts = []
    for file in sorted(files("tidewell.llm").joinpath("license_texts").iterdir(), key=lambda f: f.name):
        spdx, text = file.name.removesuffix(".txt").split("_")[0], file.read_text("utf-8")
        forms = [text]
        if end := re.search(r"END OF TERMS AND CONDITIONS", text):
            forms += [text[:end.start()], text[:end.end()]]
        if spdx in HEADINGS:
            forms.append(re.sub(r"(?m)^\s*\d\.", "*", text))
            forms += [f"{heading}\n\n{form}" for heading in HEADINGS[spdx] for form in forms]
        texts += [(spdx, form) for form in forms]
    return texts


def canonical(text: Column) -> Column:
    """Lower case, no copyright lines, one spelling, and single spaces for punctuation and white space."""
    text = F.regexp_replace(F.lower(text), r"(?m)^\W*(?:copyright\b|\(c\)|©)(?! (?:notice|holder|owner)).*$|^\W*all rights reserved\W*$", " ")
    text = F.trim(F.regexp_replace(text, r"[^\p{L}\p{N}]+", " "))
    for spelling, usual in EQUIVALENT.items():
        text = F.replace(text, F.lit(spelling), F.lit(usual))
    return text


def known_digests(spark: SparkSession, known: list[tuple[str, str]] | None = None) -> DataFrame:
    """License identifier by digest; of two licenses with one canonical text the first identifier counts."""
    texts = spark.createDataFrame(known or KNOWN + full_texts(), "license_id string, text string")
    return texts.groupBy(F.sha2(canonical(F.col("text")), 256).alias("digest")).agg(F.min("license_id").alias("license_id"))


def scan(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Where documents (doc_id, text) state a known license.

    One row per document row, license and scope: ``document`` when the whole
    text is the license, ``line`` when a line is; ``digest`` tells which text.
    Null and empty texts state none. ``known`` (license_id, digest) is a list
    kept by hand, a row per license text, and is joined as the small side.
    """
    line = lambda text: F.filter(F.transform(F.split(text, "\n"), lambda one: F.sha2(canonical(one), 256)), lambda d: d.isNotNull())
    entry = lambda scope, digest: F.struct(F.lit(scope).alias("scope"), digest.alias("digest"))
    whole = F.array(entry("document", F.sha2(canonical(F.col("text")), 256)))
    lines = F.transform(F.array_distinct(line(F.col("text"))), lambda d: entry("line", d))
    return (docs.select("doc_id", F.explode(F.concat(whole, lines)).alias("found")).select("doc_id", "found.*")
            .join(if_small(known), "digest").select("doc_id", "license_id", "scope", "digest"))


def documents_licensed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every license that a document of the corpus states, as a whole or in a line."""
    return scan(read_documents(spark, data_dir, "doc_id", "text"), known_digests(spark))
