"""Licence texts found in documents by their canonical digest.

Two copies of a licence differ in line breaks, case, punctuation, the copyright
line and a few spellings. The canonical form takes all that away, so equal
licences get equal digests and an ordinary hash join finds them among any
number of documents. Whole documents are looked up, and each of their lines.
"""

from __future__ import annotations

import re
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.llm.words import NOT_ALPHANUMERIC, pieces, sequence_hashes, words

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

# Licence name and one of its texts: the licence itself or a usual notice.
LICENCES = (
    ("MIT", _MIT),
    ("MIT", "MIT License\n\n" + _MIT),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("ISC", _ISC),
    ("ISC", "ISC License\n\n" + _ISC),
    ("ISC", "SPDX-License-Identifier: ISC"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Released under the Apache License, Version 2.0."),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "SPDX-License-Identifier: GPL-3.0-only"),
    ("GPL-2.0", "Licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "SPDX-License-Identifier: GPL-2.0-only"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Released under CC0 1.0."),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""),
    *((licence, f"{start} the {name}.") for start in ("Licensed under", "Released under", "This project is licensed under")
      for licence, name in (
          ("BSD-2-Clause", "BSD 2-Clause License"), ("BSD-3-Clause", "BSD 3-Clause License"),
          ("LGPL-2.1", "GNU Lesser General Public License, version 2.1"),
          ("LGPL-3.0", "GNU Lesser General Public License, version 3"),
          ("MPL-2.0", "Mozilla Public License, version 2.0"), ("Unlicense", "Unlicense"))),
    *((licence, f"SPDX-License-Identifier: {licence}") for licence in ("BSD-2-Clause", "BSD-3-Clause", "MPL-2.0", "Unlicense", "CC0-1.0")),
    *((licence, f"SPDX-License-Identifier: {licence}-{which}") for licence in ("GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0")
      for which in ("only", "or-later")),
)

# Headings that copies of a text may have or lack.
_TITLES = {"BSD-2-Clause": "BSD 2-Clause License", "BSD-3-Clause": "BSD 3-Clause License"}

# Spellings that mean the same in a licence, by the one that digests use.
SPELLINGS = {
    "license": "licence licenses licences licensed licenced licensing licencing",
    "sublicense": "sublicence sublicensed sublicenced",
    "owner": "holder owners holders",
    "organization": "organisation organizations organisations",
    "authorized": "authorised",
    "favor": "favour",
    "fulfill": "fulfil fulfillment fulfilment",
    "judgment": "judgement",
    "merchantability": "merchantibility merchantabilty",
    "noninfringement": "noninfringment",
    "percent": "percentum",
    "program": "programme",
    "recognize": "recognise",
    "version": "v ver",
    "while": "whilst",
}


def _word_hashes(listed: list[str]) -> np.ndarray:
    return words(pa.array([" ".join(listed)]), NOT_ALPHANUMERIC, fold_case=True).hashes


_VARIANTS = _word_hashes([v for others in SPELLINGS.values() for v in others.split()])
_USED = _word_hashes([base for base, others in SPELLINGS.items() for _ in others.split()])
_ORDER = np.argsort(_VARIANTS)
_COPYRIGHT, _SIGN, _C = _word_hashes(["copyright", "©", "c"])
_RESERVED = _word_hashes(["all", "rights", "reserved"])


def _runs(keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys begins, and the end of the last."""
    return np.concatenate((np.flatnonzero(np.diff(keys, prepend=-1)), [len(keys)]))


def _digests(piece: pa.RecordBatch) -> pa.RecordBatch:
    """Digests of every text and of every line in it that has a word."""
    w = words(piece.column("text"), NOT_ALPHANUMERIC, fold_case=True)
    at = np.minimum(np.searchsorted(_VARIANTS, w.hashes, sorter=_ORDER), len(_ORDER) - 1)
    hashes = np.where(_VARIANTS[_ORDER[at]] == w.hashes, _USED[_ORDER[at]], w.hashes)
    breaks = np.flatnonzero(w.data == 0x0A)
    text = np.repeat(np.arange(piece.num_rows), w.counts)
    line = np.searchsorted(breaks, w.starts) + text  # rises with each line and each text

    first = _runs(line)
    second = np.minimum(first[:-1] + 1, max(len(line) - 1, 0))
    dated = np.isin(hashes[second], [_SIGN, _C]) | ((w.data[w.starts[second]] >= 0x30) & (w.data[w.starts[second]] <= 0x39))
    claim = np.isin(hashes[first[:-1]], [_COPYRIGHT, _SIGN, _C]) & dated & (line[second] == line[first[:-1]])
    reserved = np.diff(first) == len(_RESERVED)
    for k, word in enumerate(_RESERVED):
        reserved &= hashes[np.minimum(first[:-1] + k, max(len(line) - 1, 0))] == word
    kept = ~np.repeat(claim | reserved, np.diff(first))
    hashes, text, line = hashes[kept], text[kept], line[kept]

    by_text, by_line = _runs(text), _runs(line)
    texts, lines = text[by_text[:-1]], text[by_line[:-1]]
    number = line[by_line[:-1]] - lines - np.searchsorted(breaks, w.offsets[lines])
    several = np.bincount(lines, minlength=piece.num_rows)[lines] > 1  # else the line is the whole text
    starts = np.concatenate((by_text[:-1], by_line[:-1][several]))
    ends = np.concatenate((by_text[1:], by_line[1:][several]))
    whole = np.arange(len(starts)) < len(texts)
    return pa.RecordBatch.from_arrays(
        [piece.column("id").take(pa.array(np.concatenate((texts, lines[several])))),
         pa.array(np.concatenate((np.zeros(len(texts), np.int64), number[several])), mask=whole),
         pa.array(ends - starts), pa.array(sequence_hashes(hashes, starts, ends).view(np.int64))],
        ["id", "line", "n_words", "digest"])


def digests(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Canonical digests: ``id_column``, ``line`` (null: the whole text), ``n_words``, ``digest``."""
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(
        lambda it: (_digests(piece) for batch in it for piece in pieces(batch, "text")),
        f"id {kind}, line bigint, n_words bigint, digest bigint").withColumnRenamed("id", id_column)


def _full_texts() -> list[tuple[str, str]]:
    """The texts in ``licence_texts``, in the forms in which they are usually copied."""
    found = set()
    for file in files("vitrina.llm").joinpath("licence_texts").iterdir():
        licence, text = file.name.removesuffix(".txt"), file.read_text(encoding="utf-8")
        # With and without: the advice after the terms, the numbers of clauses, a heading.
        forms = {text, re.sub(r"(END OF TERMS AND CONDITIONS).*", r"\1", text, flags=re.DOTALL)}
        if licence in _TITLES:
            forms |= {re.sub(r"(?m)^\d\. ", "* ", form) for form in forms}
            forms |= {f"{_TITLES[licence]}\n\n{form}" for form in forms}
        found |= {(licence, form) for form in forms}
    return sorted(found)


def known_licences(spark: SparkSession) -> DataFrame:
    """``LICENCES`` and the full texts of common licences as a table of ``licence`` and ``text``."""
    known = [*LICENCES, *_full_texts()]
    links = [(licence, text.replace(old, new)) for licence, text in known
             for old, new in (("http://", "https://"), ("https://", "http://")) if old in text]
    return spark.createDataFrame(known + links, "licence string, text string")


def licence_matches(docs: DataFrame, licences: DataFrame, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """Documents, and lines of documents, that are a known licence text.

    ``licences`` has the columns ``licence`` and ``text``. Returns one row per
    match: ``id_column``, ``line`` (from 0; null if the whole document matches),
    ``licence``, ``n_words`` and ``digest``. Where only one line of a document
    has words, apart from copyright lines, the document matches as a whole.

    Null, empty and blank texts match nothing on either side. Repeated rows
    each give their matches; a text listed under two licences gives both. Empty
    tables give an empty result. Other columns are ignored.
    """
    known = digests(licences, "licence", "text").where("line is null").select("licence", "n_words", "digest").distinct()
    return digests(docs, id_column, text_column).join(known, ["n_words", "digest"]).select(
        id_column, "line", "licence", "n_words", "digest")
