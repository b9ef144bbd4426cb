"""Licence notices against a search for each phrase."""

import re

from alertlens.llm.licenses import PHRASES, licence_notices

#: Made-up texts.
TEXTS = [None, "", "Released under the MIT License.", "CC BY-NC cc by nc", "apache license", "the mit license",
         "Licensed under the Apache License, Version 2.0.\n\nUnder the MIT license", "cc by", "nc 4.0", "é CC—BY NC",
         "This work is licensed under the GNU General Public License, version 3.", "under the mit", "license",
         "x " * 5000 + "CC_BY.NC", "ünder the mit license version 2 apache License version 2"]


def plain(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = [(i, name) for name, phrase in PHRASES.items() for i in range(len(words))
             if words[i:i + len(phrase.split())] == phrase.split()]
    places = [i for i, _ in found]
    return (len(words), len(found), min(places, default=None), max(places, default=None),
            ",".join(sorted({n for _, n in found})))


GPL_3 = """/* This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version. */"""
GPL_2 = """# This program is free software; you can redistribute it and/or
# modify it under the terms of the GNU General Public License
# as published by the Free Software Foundation; either version 2
# of the License, or (at your option) any later version."""


def test_file_headers_of_the_gpl(spark):
    only = GPL_2.replace("either ", "").replace(", or (at your option) any later version", "")
    lesser = GPL_2.replace("General", "Lesser General").replace("version 2", "version 2.1")
    texts = [GPL_3, GPL_2, only, lesser, GPL_3.split(", either")[0]]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.labels, r.score) for r in licence_notices(frame).collect()}
    assert [got[i] for i in range(3)] == [("gpl-3", 1), ("gpl-2", 1), ("gpl-2", 1)]
    assert got[3][0] == "lgpl" and got[4] == ("", 0)


MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction"""
WORDINGS = [
    (MIT, "mit"),
    ("""The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you may not use this
    file except in compliance with the License. You may obtain a copy of the License at http://www.mozilla.org/MPL/""", "mpl-1.1"),
    ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "mpl-2"),
    ("""Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and
    accompanying documentation covered by this license""", "boost"),
    ("Distributed under the Boost Software License, Version 1.0.", "boost"),
    ("Permission is hereby granted, free of charge, to any person obtaining a copy of the Font Software, to use, study", "ofl"),
    ("This Font Software is licensed under the SIL Open Font License, Version 1.1.", "ofl"),
    (GPL_3.replace("GNU General", "GNU Affero General"), "agpl-3"),
    ("licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License", "cc-by-nc-sa"),
    ("licensed under a Creative Commons Attribution-NonCommercial 4.0 International License", "cc-by-nc"),
    ("licensed under a Creative Commons Attribution 4.0 International License", "cc-by"),
    ("CC BY-NC-SA 4.0", "cc-by-nc,cc-by-nc-sa"),
    ("// SPDX-License-Identifier: GPL-2.0-or-later", "gpl-2"),
    ("# SPDX-License-Identifier: MIT", "mit"),
    ("""Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
    with the License.""", "apache-2"),
    (MIT + "\nSPDX-License-Identifier: Apache-2.0", "apache-2,mit"),
    ("you may not use this file except in compliance with the License", ""),
]


def test_similar_licences_are_told_apart(spark):
    frame = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(WORDINGS)], "doc_id long, text string")
    assert {r.doc_id: r.labels for r in licence_notices(frame).collect()} == {i: x for i, (_, x) in enumerate(WORDINGS)}


def test_counted_phrases_equal_a_plain_search(spark, data_root):
    stored = spark.read.parquet(f"{data_root}/odd/documents.parquet").select("text").collect()
    texts = TEXTS + [r.text for r in stored]
    frame = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, labels string")
    got = {r.doc_id: r for r in licence_notices(frame.repartition(3)).collect()}
    for i, text in enumerate(texts):
        r = got[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == plain(text)
        assert set(filter(None, r.base_labels.split(","))) <= set(filter(None, r.labels.split(",")))
        assert 0 <= r.score <= 1 and (r.score > 0) == bool(r.labels)
    assert got[10].labels == "gpl-3" and got[10].score == 1
    assert licence_notices(frame.limit(0)).count() == 0
