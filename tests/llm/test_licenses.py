"""License scans against a plain word-by-word search, and how overlaps are resolved."""

import re

import pytest

from telemetra.llm import licenses

TEXTS = [None, "", "  ", "MIT License", "mit license mit license. MIT-License!", "permit license", "mit licenses",
         "Licensed under the Apache License, Version 2.0.", "Apache License", "This work is licensed under CC BY-NC 4.0. é cc by",
         "GNU General Public License, version 3 and GNU GENERAL\nPUBLIC LICENSE", "SPDX-License-Identifier: GPL-3.0-or-later",
         "ücc by ccé by cc by1", "x " * 4000 + "apache license " * 300, "K mit license", "das haus mit licht"]


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("docs"))
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(3, TEXTS[3], "x"), (None, TEXTS[7], "x")]
    spark.createDataFrame(rows, "doc_id long, text string, labels string").write.parquet(f"{folder}/documents.parquet")
    return folder


def plain(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    found = [(i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(words))
             if words[i:i + len(phrase.split())] == phrase.split()]
    at = [i for i, _ in found]
    return (len(words), len(found), min(at, default=None), max(at, default=None), ",".join(sorted({x for _, x in found})))


def test_phrases_match_a_plain_search(spark, docs):
    rows = licenses.license_notices(spark, docs).collect()
    assert len(rows) == len(TEXTS) + 2
    for r in rows:
        if r.doc_id is not None:
            assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == plain(TEXTS[r.doc_id]), TEXTS[r.doc_id]
            assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(","))
            assert 0 <= r.score <= 1
    labels = {r.doc_id: r.labels for r in rows}
    assert labels[7] == "Apache-2.0,apache" and labels[8] == "apache"
    assert labels[9] == "CC-BY-NC-4.0,cc-by"
    assert labels[10] == "GPL-3.0,gpl" and labels[11] == "GPL-3.0"


def test_inner_detections_are_suppressed(spark, docs):
    found = licenses.scan_licenses(spark.read.parquet(f"{docs}/documents.parquet").where("doc_id = 7")).first().detections
    assert [(x.label, x.first_word, x.last_word) for x in found] == [("apache", 3, 4), ("Apache-2.0", 0, 7)]
    assert len(licenses.signature_rules()) > 200


BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
       "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of "
       "conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this "
       "list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. ")
WORDINGS = {
    'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software")': "MIT",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice": "ISC",
    "Redistribution and use in source and binary forms": "BSD",
    BSD + "THIS SOFTWARE IS PROVIDED BY THE AUTHOR": "BSD-2-Clause",
    BSD + "3. Neither the name of the owner nor the names of its contributors may be used to endorse or promote products": "BSD-3-Clause",
    "under the terms of the GNU General Public License as published by the Free Software Foundation; either version 3 of the License, or (at your option) any later version.": "GPL-3.0,gpl",
    "GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License": "LGPL-2.1",
    "GPLv3": "GPL-3.0", "GNU GPL version 2 or later": "GPL-2.0", "LGPL": "LGPL", "LGPL 2.1": "LGPL-2.1", "BSD license": "BSD",
    "MIT licensed": "MIT", "https://creativecommons.org/licenses/by/4.0/": "CC-BY-4.0",
    "http://creativecommons.org/licenses/by-nc-sa/3.0/us/": "CC-BY-NC-SA-3.0",
    "https://www.gnu.org/licenses/old-licenses/gpl-2.0.html": "GPL-2.0", "http://www.apache.org/licenses/LICENSE-2.0": "Apache-2.0",
    "das Haus mit Lizenz": "",
}


def test_license_texts_headers_abbreviations_and_addresses(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(WORDINGS)], "doc_id long, text string")
    found = {r.text: ",".join(sorted({x.label for x in r.detections})) for r in licenses.scan_licenses(docs).collect()}
    assert found == WORDINGS
