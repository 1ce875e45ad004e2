"""Finding licence texts and notices in documents.

A licence is given as a template with markup: wording that must be there
exactly, optional regions, and regions that may hold any words, such as the
copyright holder. A template compiles to an automaton over words, written as a
regular expression on the document's words joined by single spaces. Case,
punctuation and line breaks never matter.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

#: Phrases that name a licence wherever they stand.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

_BSD = """
    Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following
    conditions are met: <<var;words=1>> Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer. <<var;words=1>> Redistributions in binary form must reproduce the above copyright
    notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
    distribution."""
_FREE = "is free software you can redistribute it and/or modify it under the terms of the"
_VERBATIM = "version <<var;words=5>> copyright <<var;words=26>> everyone is permitted to copy and distribute verbatim copies of this license document"
_UNDER_CC = "licensed under <<beginOptional>>a <<endOptional>><<beginOptional>>the <<endOptional>>"
_GNU = [("gpl", "general public license"), ("lgpl", "lesser general public license"), ("lgpl", "library general public license"), ("agpl", "affero general public license")]
_CC = [("cc-by-sa", "sharealike"), ("cc-by-nd", "noderivatives"), ("cc-by-nc", "noncommercial")]
_CC_TERMS = "terms and conditions of this creative commons"

#: Licence notices and texts with their markup: label, template.
TEMPLATES = [
    ("mit", "<<beginOptional>>this <<var;words=3>> is<<endOptional>> <<var;words=1>> under the mit license"),
    ("mit", """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files<<beginOptional>> (the "Software")<<endOptional>>, to deal in the Software without restriction,
        including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following
        conditions: The above copyright notice and this permission notice <<beginOptional>>(including the next paragraph)
        <<endOptional>>shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED
        "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
        MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL <<var;words=12>> BE LIABLE
        FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF
        OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
    ("isc", """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies."""),
    ("apache", "licensed under the apache license<<beginOptional>>, version 2.0<<endOptional>>"),
    ("gpl", "licensed under the <<beginOptional>>gnu <<endOptional>>general public license<<beginOptional>>, version 3<<endOptional>>"),
    ("cc-by-nc", "licensed under <<beginOptional>>a <<endOptional>>cc by-nc<<beginOptional>>-sa<<endOptional>> <<var;words=2>>"),
    ("cc-by-nc", "licensed under a creative commons attribution-noncommercial <<var;words=2>> license"),
    ("bsd-2-clause", f"{_BSD} this software is provided by"),
    ("bsd-3-clause", f"{_BSD} <<var;words=1>> neither the name of <<var;words=16>> may be used to endorse or promote products derived from this software"),
    ("bsd-3-clause", f"{_BSD} <<var;words=1>> the name of <<var;words=12>> may not be used to endorse or promote products derived from this software"),
    ("apache", "apache license version 2.0 <<var;words=8>> terms and conditions for use, reproduction, and distribution"),
    *((label, f"{_FREE} gnu {name}") for label, name in _GNU),
    *((label, f"gnu {name} {_VERBATIM}") for label, name in _GNU),
    ("mpl", "subject to the terms of the mozilla public license"),
    ("mpl", "mozilla public license version 2.0 <<var;words=1>> definitions"),
    *(("cc-by", f"{_UNDER_CC}{name} {version}") for name in ("cc by", "creative commons attribution") for version in ("4.0", "3.0", "2.5", "2.0")),
    ("cc-by", f"{_CC_TERMS} attribution 4.0 international public license"),
    *((f"cc-by-{short}", f"{_UNDER_CC}cc by-{short}") for short in ("sa", "nd")),
    *((label, f"{start}attribution-{name}") for label, name in _CC for start in (f"{_UNDER_CC}creative commons ", f"{_CC_TERMS} ")),
    ("cc0", "has waived all copyright and related or neighboring rights"),
    ("cc0", "cc0 1.0 universal"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
    ("all-rights-reserved", "all rights reserved"),
]

#: This sentence belongs to a licence that it stands in, or that begins at most so many words later.
RESERVED, HEADER_WORDS = "all-rights-reserved", 20

_MARKUP = re.compile(r"<<(beginOptional|endOptional|var;words=\d+)>>")
#: Bytes that part words become spaces, and A-Z become a-z; words are 0-9, a-z and all beyond ASCII.
_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def joined_words(text: str | None) -> tuple[bytes, int]:
    """The words of a text, each between single spaces, and their number."""
    words = (text or "").encode().translate(_WORDS).split()
    return b" " + b" ".join(words) + b" ", len(words)


def word_places(words: bytes, at: list[int] | np.ndarray) -> np.ndarray:
    """How many spaces are before each of these places in ``joined_words``."""
    return np.searchsorted(np.flatnonzero(np.frombuffer(words, np.uint8) == 32), at)


@dataclass
class Template:
    """An automaton over words, and wording that any text it accepts contains."""

    label: str
    automaton: re.Pattern
    required: bytes


def compile_template(label: str, template: str) -> Template:
    """Raises ValueError if regions are not closed or nothing is mandatory."""
    pattern, depth, required = "", 0, [b""]
    for i, part in enumerate(_MARKUP.split(template)):
        if i % 2 == 0:
            text, count = joined_words(part)
            pattern += re.escape(text[:-1].decode()) if count else ""
            if count and not depth:
                required.append(text[:-1])
        elif part == "beginOptional":
            pattern, depth = pattern + "(?:", depth + 1
        elif part == "endOptional":
            pattern, depth = pattern + ")?", depth - 1
            if depth < 0:
                raise ValueError(f"a region of template {label} ends before it begins")
        else:
            pattern += rf"(?: [^ ]+){{0,{part.partition('=')[2]}}}?"
    longest = max(required, key=len)
    if depth or not longest:
        raise ValueError(f"template {label} has an open region or no mandatory wording")
    return Template(label, re.compile(f"{pattern}(?= )".encode()), longest)


def accepted_labels(words: bytes, compiled: list[Template]) -> set[str]:
    """The labels of the templates that accept part of ``words``; reserved rights count
    only where the sentence is not the header of a licence or part of it."""
    matching = [t for t in compiled if t.required in words and t.automaton.search(words)]
    labels = {t.label for t in matching}
    if RESERVED in labels and len(labels) > 1:
        found = lambda own: np.array(sorted(m.span() for t in matching if (t.label == RESERVED) == own for m in t.automaton.finditer(words)))
        (starts, ends), (first, last) = found(False).T, found(True).T
        reach = np.append(np.maximum.accumulate(ends), 0)  # of all licences so far; none is before the first
        inside = reach[np.searchsorted(starts, first, side="right") - 1] > first
        after = np.append(word_places(words, starts), np.iinfo(np.int64).max)[np.searchsorted(starts, last)]
        if (inside | (after - word_places(words, last) <= HEADER_WORDS)).all():
            labels.remove(RESERVED)
    return labels


def find_licences(docs: DataFrame, phrases: dict[str, str] = PHRASES, templates: list[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """doc_id, n_words, places (words at which a phrase starts), phrase_labels,
    template_labels and score for each row of ``docs``.

    score is 1 where a template accepts part of the text, one half where only a
    phrase is there, else 0. NULL and empty texts have no words. Repeated rows
    give repeated results; columns other than doc_id and text are ignored.
    """
    named = [(re.compile(re.escape(joined_words(p)[0][:-1]) + b"(?= )"), label) for p, label in phrases.items()]
    compiled = [compile_template(*t) for t in templates]

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch.text:
                words, count = joined_words(text)
                found = [(m.start(), label) for p, label in named for m in p.finditer(words)]
                places = word_places(words, sorted(at for at, _ in found)) if found else []
                accepted = accepted_labels(words, compiled)
                labels = sorted({label for _, label in found})
                rows.append((count, places, labels, sorted(accepted), 1.0 if accepted else 0.5 if found else 0.0))
            frame = pd.DataFrame(rows, columns=["n_words", "places", "phrase_labels", "template_labels", "score"])
            frame.insert(0, "doc_id", batch.doc_id.astype("Int64").to_numpy())
            yield frame

    return docs.select("doc_id", "text").mapInPandas(
        scan, "doc_id long, n_words long, places array<long>, phrase_labels array<string>, template_labels array<string>, score double"
    )
