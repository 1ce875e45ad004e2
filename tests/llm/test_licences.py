"""Licence templates and phrases."""

import re

import pytest

from sigclass.llm import licences


def accepts(template: str, text: str) -> bool:
    compiled = licences.compile_template("x", template)
    words = licences.joined_words(text)[0]
    found = bool(compiled.automaton.search(words))
    assert not found or compiled.required in words
    return found


def test_templates_need_all_mandatory_words():
    template = "Use of <<var;words=2>> is free<<beginOptional>> of (any <<var;words=1>>) charge<<endOptional>> for all."
    assert accepts(template, "x USE OF this Software\nis free, for all y")
    assert accepts(template, "Use of it is free of any kind charge for all")
    assert not accepts(template, "Use of this fine old software is free for all")
    assert not accepts(template, "Use of it is free of charge for all")
    assert not accepts(template, "Use of it is free for allies")
    for bad in ("<<beginOptional>>a b", "a<<endOptional>>", "<<var;words=3>>", ""):
        with pytest.raises(ValueError):
            licences.compile_template("x", bad)


def test_full_text_with_its_own_holder():
    text = re.sub("<<var;words=12>>", "Jane Doe or her heirs", re.sub("<<(begin|end)Optional>>", "", licences.TEMPLATES[1][1]))
    assert accepts(licences.TEMPLATES[1][1], text.title())
    assert not accepts(licences.TEMPLATES[1][1], text.replace("free of charge", "for a fee"))


def test_places_and_odd_rows(spark):
    rows = [
        (1, "MIT License, mit-license. The Apache\tLicense! summit license", "a"),
        (2, "General Public Licenses", "b"), (3, None, "c"), (3, "", "c"), (None, "é All rights reserved.", "d"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    found = {(r.doc_id, r.n_words): (r.places, r.phrase_labels, r.template_labels, r.score) for r in licences.find_licences(docs).collect()}
    assert found == {
        (1, 9): ([0, 2, 5], ["apache", "mit"], [], 0.5), (2, 3): ([], [], [], 0.0), (3, 0): ([], [], [], 0.0),
        (None, 4): ([], [], ["all-rights-reserved"], 1.0),
    }
    assert licences.find_licences(docs.limit(0)).count() == 0


def test_common_licences_and_reserved_rights():
    compiled = [licences.compile_template(*t) for t in licences.TEMPLATES]
    labels = lambda text: licences.accepted_labels(licences.joined_words(text)[0], compiled)
    bsd = re.sub("<<var;words=1>>", "*", licences._BSD)
    header, end = "Copyright (c) 2020, Jane Doe. All rights reserved.", 'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS "AS IS"'
    third = "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software"
    assert labels(f"{header}\n{bsd}\n{end}") == {"bsd-2-clause"}
    assert labels(f"{header}\n{bsd}\n{third} without permission. {end}") == {"bsd-3-clause"}
    assert labels(header) == {"all-rights-reserved"}
    assert labels(f"{header} {'word ' * 30} {bsd} {end}") == {"all-rights-reserved", "bsd-2-clause"}
    for text, label in {
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as": "gpl",
        "It is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License": "lgpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "mpl",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.": "cc-by",
        "This work is licensed under the Creative Commons Attribution-ShareAlike 4.0 International License.": "cc-by-sa",
        "Licensed under CC BY-SA 4.0": "cc-by-sa",
        "has waived all copyright and related or neighboring rights to it": "cc0",
        "This is free and unencumbered software released into the public domain.": "unlicense",
    }.items():
        assert labels(text) == {label}


def test_places_and_headers_in_a_long_text():
    text = "Copyright. All rights reserved. " + "MIT License, x, " * 30_000
    words, count = licences.joined_words(text)
    starts = [m.start() for m in re.finditer(b" mit license(?= )", words)]
    assert licences.word_places(words, starts).tolist() == list(range(4, count, 3))
    compiled = [licences.compile_template(label, t) for label, t in ((licences.RESERVED, "all rights reserved"), ("x", "mit license"))]
    assert licences.accepted_labels(words, compiled) == {"x"}
    far = licences.joined_words("mit license " + "word " * 30 + "all rights reserved " + "word " * 21 + "mit license")[0]
    assert licences.accepted_labels(far, compiled) == {"x", licences.RESERVED}
    near = licences.joined_words("all rights reserved " + "word " * 20 + "mit license")[0]
    assert licences.accepted_labels(near, compiled) == {"x"}
