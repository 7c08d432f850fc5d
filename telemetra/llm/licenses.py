"""Scanning texts for license notices with ordered signature rules.

Texts are reduced to lower-case words. Each rule is a pattern over these words
with a keyword that gates it: only rules whose keyword occurs in a text are
tried. Rules have a priority. Where detections overlap, one that lies inside
another of higher priority, or inside a longer one of equal priority, is
suppressed, so `Apache License, Version 2.0` is reported as such and not also as
some Apache license. Everything runs as Spark expressions.
"""

from __future__ import annotations

import json
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Phrases that are always reported, with their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: SPDX id, keyword that gates its rules, and the ways its name is written, as words.
LICENSES = [
    ("0BSD", "bsd", "bsd zero clause license|zero clause bsd"),
    ("AFL-3.0", "academic free", "academic free license( v| version)? ?3( 0)?"),
    ("AGPL-3.0", "affero", "(gnu )?affero general public license( v| version)? ?3( 0)?"),
    ("Apache-1.1", "apache", "apache( software)? license( v| version)? ?1 1"),
    ("Apache-2.0", "apache", "apache( software)? license( v| version)? ?2( 0)?"),
    ("Artistic-2.0", "artistic", "artistic license( v| version)? ?2( 0)?"),
    ("BSD-2-Clause", "bsd", "(simplified bsd|bsd 2 clause|2 clause bsd|freebsd) license"),
    ("BSD-3-Clause", "bsd", "(new bsd|modified bsd|revised bsd|bsd 3 clause|3 clause bsd) license"),
    ("BSD-4-Clause", "bsd", "(original bsd|bsd 4 clause|4 clause bsd) license"),
    ("BSL-1.0", "boost", "boost software license( v| version)? ?1( 0)?"),
    ("BUSL-1.1", "business source", "business source license( v| version)? ?1 1"),
    ("CC0-1.0", "cc0", "(creative commons )?cc0( 1 0)?( universal)?"),
    ("CDDL-1.0", "common development", "common development and distribution license( v| version)? ?1( 0)?"),
    ("CECILL-2.1", "cecill", "cecill( free software license agreement)?( v| version)? ?2 1"),
    ("CPL-1.0", "common public", "common public license( v| version)? ?1( 0)?"),
    ("ECL-2.0", "educational community", "educational community license( v| version)? ?2( 0)?"),
    ("EPL-1.0", "eclipse", "eclipse public license( v| version)? ?1( 0)?"),
    ("EPL-2.0", "eclipse", "eclipse public license( v| version)? ?2( 0)?"),
    ("EUPL-1.2", "european union", "european union public licen[cs]e( v| version)? ?1 2"),
    ("GFDL-1.3", "free documentation", "(gnu )?free documentation license( v| version)? ?1 3"),
    ("GPL-1.0", "general public", "(gnu )?general public license( v| version)? ?1( 0)?"),
    ("GPL-2.0", "general public", "(gnu )?general public license( v| version)? ?2( 0)?"),
    ("GPL-3.0", "general public", "(gnu )?general public license( v| version)? ?3( 0)?"),
    ("ISC", "isc", "isc license"),
    ("LGPL-2.1", "lesser general", "(gnu )?lesser general public license( v| version)? ?2 1"),
    ("LGPL-3.0", "lesser general", "(gnu )?lesser general public license( v| version)? ?3( 0)?"),
    ("LPPL-1.3c", "latex project", "latex project public license( v| version)? ?1 3c?"),
    ("MIT", "mit license", "mit license"),
    ("MIT-0", "mit no", "mit no attribution( license)?"),
    ("MPL-1.1", "mozilla", "mozilla public license( v| version)? ?1 1"),
    ("MPL-2.0", "mozilla", "mozilla public license( v| version)? ?2( 0)?"),
    ("MS-PL", "microsoft public", "microsoft public license"),
    ("NCSA", "ncsa", "(university of illinois )?ncsa( open source)? license"),
    ("ODbL-1.0", "open database", "open database license( v| version)?( 1 0)?"),
    ("OFL-1.1", "open font", "(sil )?open font license( v| version)?( 1 1)?"),
    ("OSL-3.0", "open software", "open software license( v| version)? ?3( 0)?"),
    ("PHP-3.01", "php license", "php license( v| version)? ?3 01"),
    ("PostgreSQL", "postgresql license", "postgresql license"),
    ("PSF-2.0", "python software", "python software foundation license( v| version)?( 2( 0)?)?"),
    ("Ruby", "ruby license", "ruby license"),
    ("Unlicense", "unlicense", "the unlicense"),
    ("UPL-1.0", "universal permissive", "universal permissive license( v| version)?( 1 0)?"),
    ("Vim", "vim license", "vim license"),
    ("WTFPL", "wtfpl", "wtfpl( version 2)?"),
    ("X11", "x11", "x11 license"),
    ("Zlib", "zlib", "zlib license"),
    ("ZPL-2.1", "zope", "zope public license( v| version)? ?2 1"),
]
#: Creative Commons terms by their short and long names; each exists in these versions.
CC_TERMS = {
    "by": "attribution",
    "by sa": "attribution share ?alike",
    "by nd": "attribution no ?deriv(ative)?s",
    "by nc": "attribution non ?commercial",
    "by nc sa": "attribution non ?commercial share ?alike",
    "by nc nd": "attribution non ?commercial no ?deriv(ative)?s",
}
CC_VERSIONS = ("1 0", "2 0", "2 5", "3 0", "4 0")

_GRANT = "as published by the free software foundation (either )?version"
_LATER = "( of the license)?( or( at your option)? any later version)?"
#: Rules for wordings that do not follow from a license's name: label, priority, keyword, pattern, confidence.
WORDINGS = [
    # license texts, by sentences that only they have
    ("MIT", 2, "permission is hereby granted", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files( the software)?", 0.95),
    ("MIT", 1, "permission is hereby granted", "permission is hereby granted free of charge", 0.8),
    ("BSL-1.0", 2, "permission is hereby granted", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation", 0.95),
    ("OFL-1.1", 2, "permission is hereby granted", "permission is hereby granted free of charge to any person obtaining a copy of the font software", 0.95),
    ("UPL-1.0", 2, "permission is hereby granted", "permission is hereby granted free of charge to any person obtaining a copy of this software associated documentation and or data", 0.95),
    ("ISC", 2, "permission to use copy modify", "permission to use copy modify and( or)? distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice", 0.95),
    ("0BSD", 1, "permission to use copy modify", "permission to use copy modify and( or)? distribute this software for any purpose with or without fee is hereby granted", 0.85),
    ("BSD", 1, "redistribution and use in source and binary forms", "redistribution and use in source and binary forms( with or without modification are permitted)?", 0.9),
    ("BSD-3-Clause", 2, "redistribution and use in source and binary forms", "redistribution and use in source and binary forms( [^ ]+){20,110} (neither the names? of|the names? of( [^ ]+){1,12} may not)( [^ ]+){0,25} (endorse or promote|promote)( products)?", 0.95),
    ("BSD-4-Clause", 3, "all advertising materials mentioning", "redistribution and use in source and binary forms( [^ ]+){20,110} all advertising materials mentioning features( [^ ]+){0,90} endorse or promote( products)?", 0.95),
    ("BSD-2-Clause", 2, "redistribution and use in source and binary forms", "redistribution and use in source and binary forms( [^ ]+){20,70} in the documentation and or other materials provided with the distribution this software is provided", 0.95),
    ("Zlib", 2, "as is without any express or implied", "this software is provided as is without any express or implied warranty in no event will the authors be held liable", 0.95),
    ("Unlicense", 2, "unencumbered software", "this is free and unencumbered software released into the public domain", 0.95),
    ("WTFPL", 2, "what the fuck", "do what the fuck you want to( public license)?", 0.95),
    ("MPL-2.0", 3, "source code form is subject", "this source code form is subject to the terms of the mozilla public license v 2 0", 1.0),
    ("Apache-2.0", 2, "apache org", "apache org licenses license 2 0( txt| html)?", 0.95),
    ("public-domain", 1, "public domain", "(released|placed|dedicated|is) (in|into|to) the public domain", 0.8),
    # headers that name the version after the publisher
    *[(f"{tag}-{version}", 3, "free software foundation", f"gnu {name} {_GRANT} {words}{_LATER}", 1.0)
      for tag, name, versions in (
          ("GPL", "general public license", ("1.0", "2.0", "3.0")), ("AGPL", "affero general public license", ("3.0",)),
          ("LGPL", "(lesser|library) general public license", ("2.0", "2.1", "3.0")), ("GFDL", "free documentation license", ("1.1", "1.2", "1.3")))
      for version in versions for words in [version.replace(".0", "( 0)?").replace(".", " ")]],
    *[(f"{tag}-{version}", 3, "free documentation license", f"gnu free documentation license version {version.replace('.', ' ')} or any later version published by the free software foundation", 1.0)
      for tag, version in (("GFDL", "1.1"), ("GFDL", "1.2"), ("GFDL", "1.3"))],
    # abbreviations, with and without a version
    *[(f"{tag}-{version}", 2, tag.lower(), f"(gnu )?{tag.lower()}( license)?( version)? ?v? ?{words}( only| or later)?", 0.9)
      for tag, versions in (("GPL", ("1.0", "2.0", "3.0")), ("LGPL", ("2.0", "2.1", "3.0")), ("AGPL", ("3.0",)), ("GFDL", ("1.1", "1.2", "1.3")),
                            ("MPL", ("1.1", "2.0")), ("EPL", ("1.0", "2.0")), ("CDDL", ("1.0",)), ("EUPL", ("1.2",)), ("OFL", ("1.1",)))
      for version in versions for words in [version.replace(".0", "( 0)?").replace(".", " ")]],
    *[(tag, 1, tag.lower(), f"(gnu )?{tag.lower()}", 0.7) for tag in ("GPL", "LGPL", "AGPL", "GFDL")],
    ("LGPL", 1, "general public license", "(gnu )?(lesser|library) general public license", 0.8),
    ("AGPL", 1, "affero general public license", "(gnu )?affero general public license", 0.8),
    ("BSD", 1, "bsd", "bsd( style)? licen[cs]ed?", 0.7),
    *[("MIT", 1, words, f"{words}(e|ed)?", 0.8) for words in ("mit licenc", "mit style licens", "mit licens")],
    *[("MIT", 1, words, words, 0.8) for words in ("licensed under mit", "released under mit", "license mit")],
    ("Apache-2.0", 1, "apache", "apache ?v?2( 0)?( licen[cs]ed?)?", 0.8),
    # addresses
    *[(f"{tag}-{version}", 3, "gnu org", f"gnu org (licenses|copyleft)( old licenses)? {tag.lower()} {version.replace('.0', '( 0)?').replace('.', ' ')}( en)?( html| txt)?", 0.95)
      for tag, version in (("GPL", "1.0"), ("GPL", "2.0"), ("GPL", "3.0"), ("LGPL", "2.0"), ("LGPL", "2.1"), ("LGPL", "3.0"),
                           ("AGPL", "3.0"), ("GFDL", "1.1"), ("GFDL", "1.2"), ("GFDL", "1.3"))],
    *[(tag, 2, "gnu org", f"gnu org (licenses|copyleft) {tag.lower()}( html| txt)?", 0.8) for tag in ("GPL", "LGPL", "AGPL")],
    *[(f"CC-{terms.replace(' ', '-').upper()}-{version.replace(' ', '.')}", 3, "creativecommons org",
       f"creativecommons org licenses {terms} {version}", 0.95)
      for terms in CC_TERMS for version in CC_VERSIONS],
    ("CC0-1.0", 3, "creativecommons org", "creativecommons org publicdomain zero 1 0", 0.95),
    ("public-domain", 3, "creativecommons org", "creativecommons org publicdomain mark 1 0", 0.95),
    ("MPL-2.0", 2, "mozilla org", "mozilla org mpl 2 0", 0.95),
    ("MPL-1.1", 2, "mozilla org", "mozilla org mpl (mpl )?1 1( html)?", 0.95),
    ("BSL-1.0", 2, "boost org", "boost org license 1 0( txt)?", 0.95),
    ("EPL-1.0", 2, "eclipse org", "eclipse org legal epl v10( html)?", 0.95),
    ("EPL-2.0", 2, "eclipse org", "eclipse org legal epl (2 0|v20)( html)?", 0.95),
    ("WTFPL", 2, "wtfpl net", "wtfpl net", 0.95),
    ("Unlicense", 2, "unlicense org", "unlicense org", 0.95),
]


class Rule(NamedTuple):
    """A pattern over lower-case words. Higher priority wins; confidence is from 0 to 1."""

    label: str
    priority: int
    keyword: str
    pattern: str
    confidence: float


def signature_rules() -> list[Rule]:
    """All rules in order: phrases, for every license its name, a grant, its tag and its address, then other wordings."""
    rules = [Rule(label, 0, phrase, phrase, 0.7) for phrase, label in PHRASES.items()]
    named = [(spdx, keyword, names) for spdx, keyword, names in LICENSES]
    for terms, long_name in CC_TERMS.items():
        for version in CC_VERSIONS:
            spdx = f"CC-{terms.replace(' ', '-').upper()}-{version.replace(' ', '.')}"
            named.append((spdx, f"cc {terms}", f"cc {terms} {version}"))
            named.append((spdx, "creative commons", f"creative commons {long_name} {version}( international)?"))
    for spdx, keyword, names in named:
        tag = " ".join(spdx.lower().replace("-", " ").replace(".", " ").split())
        rules += [
            Rule(spdx, 1, keyword, f"({names})", 0.9),
            Rule(spdx, 2, keyword, f"((re)?licensed|released|distributed|available|published) under( the)?( terms of the)? ({names})", 0.95),
            Rule(spdx, 3, "spdx license identifier", f"spdx license identifier {tag}( only| or later)?", 1.0),
            Rule(spdx, 2, "spdx org", f"spdx org licenses {tag}", 0.95),
            Rule(spdx, 2, "opensource org", f"opensource org licenses? {tag}", 0.95),
        ]
    return list(dict.fromkeys([*rules, *(Rule(*x) for x in WORDINGS)]))


def words_only(text: str = "text") -> Column:
    """The text's lower-case words, each after one space, with a space at the end; null counts as empty.

    Words are runs of letters, digits and characters beyond ASCII; only A-Z change case.
    """
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    lowered = F.translate(F.coalesce(F.col(text).cast("string"), F.lit("")), upper, upper.lower())
    return F.regexp_replace(F.concat(F.lit(" "), lowered, F.lit(" ")), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ")


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _places(words: Column, rule: Column) -> Column:
    """All places of a rule's pattern, counted in words: gaps before matches are summed up in turn."""
    pattern = F.concat(F.lit("(?<= )"), rule["pattern"], F.lit("(?= )"))
    gaps, found = F.split(words, pattern), F.regexp_extract_all(words, pattern, F.lit(0))
    lengths = F.zip_with(F.slice(gaps, 1, F.size(found)), found,
                         lambda gap, hit: F.struct(_spaces(gap).alias("gap"), _spaces(hit).alias("hit")))
    place = "struct<label:string,priority:int,confidence:double,first_word:int,last_word:int>"
    start = F.struct(F.lit(-1).alias("at"), F.array().cast(f"array<{place}>").alias("places"))

    def step(done: Column, x: Column) -> Column:
        first = done["at"] + x["gap"]
        here = F.struct(rule["label"].alias("label"), rule["priority"].alias("priority"),
                        rule["confidence"].alias("confidence"), first.alias("first_word"), (first + x["hit"]).alias("last_word"))
        return F.struct((first + x["hit"]).alias("at"), F.concat(done["places"], F.array(here)).alias("places"))

    return F.aggregate(lengths, start, step, lambda done: done["places"])


def scan_licenses(docs: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Add n_words and detections to every row: label, priority, confidence, first_word, last_word.

    Words count from 0 and last_word is included. Rules of priority 0 are never
    suppressed. Columns of the new names are replaced; a null text has no words.
    """
    rules = rules or signature_rules()
    # one literal, which Spark reads once for all rows
    table = F.from_json(F.lit(json.dumps([r._asdict() for r in rules])),
                        "array<struct<label:string,priority:int,keyword:string,pattern:string,confidence:double>>")
    gate = F.exists(F.array_distinct(table["keyword"]), lambda k: F.contains(F.col("_words"), k))
    found = F.flatten(F.transform(F.filter(table, lambda r: F.contains(F.col("_words"), r["keyword"])),
                                  lambda r: _places(F.col("_words"), r)))
    inside = lambda a, b: (b["first_word"] <= a["first_word"]) & (a["last_word"] <= b["last_word"]) & (
        (b["priority"] > a["priority"]) | ((b["priority"] == a["priority"]) & (
            b["last_word"] - b["first_word"] > a["last_word"] - a["first_word"])))
    kept = F.filter("_found", lambda a: (a["priority"] == 0) | ~F.exists("_found", lambda b: inside(a, b)))
    docs = docs.drop("n_words", "detections")
    return (docs.withColumn("_words", words_only())
            .withColumn("_found", F.when(gate, found))
            .select(*docs.columns, (_spaces(F.col("_words")) - 1).cast("long").alias("n_words"),
                    F.coalesce(kept, F.array()).alias("detections")))


def license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License notices of every document: places of the basic phrases, labels and a score."""
    found = scan_licenses(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")).drop("text")
    basic = F.filter("detections", lambda x: x["priority"] == 0)
    labels = lambda x: F.array_join(F.array_sort(F.array_distinct(x["label"])), ",")
    return found.withColumn("_basic", basic).select(
        "doc_id", "n_words", F.size("_basic").cast("long").alias("n_base"),
        F.array_min("_basic.first_word").cast("long").alias("first_word"),
        F.array_max("_basic.first_word").cast("long").alias("last_word"),
        labels(F.col("_basic")).alias("base_labels"), labels(F.col("detections")).alias("labels"),
        F.coalesce(F.array_max("detections.confidence"), F.lit(0.0)).alias("score"))
