r"""Find licences by their sentences.

A text is cut into sentences, each sentence is normalised, and known sentences
are mapped to identifiers. The sequence of identifiers is then matched against
licence rules in order: a rule that fits takes its identifiers out, so a long
licence is not also reported as the short one whose sentence it holds. Known
sentences that no rule claims are reported as such. All of it happens within a
row, so nothing is shuffled.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.tables import packed, table, text_of

#: Identifier and sentence, as licence texts and notices have it.
SENTENCES = (
    ("mit-name", "The MIT License"),
    ("mit-name", "MIT License"),
    ("mit-notice", "Released under the MIT License"),
    ("mit-notice", "Licensed under the MIT License"),
    ("mit-notice", "This project is licensed under the MIT License"),
    ("mit-grant", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                  "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
                  "including without limitation the rights to use, copy, modify, merge, publish, distribute, "
                  "sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is "
                  "furnished to do so, subject to the following conditions"),
    ("mit-keep", "The above copyright notice and this permission notice shall be included in all copies or "
                 "substantial portions of the Software"),
    ("as-is", "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT "
              "NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT"),
    ("isc-grant", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
                  "fee is hereby granted, provided that the above copyright notice and this permission notice appear "
                  "in all copies"),
    ("bsd-grant", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                  "provided that the following conditions are met"),
    ("bsd-source", "Redistributions of source code must retain the above copyright notice, this list of conditions "
                   "and the following disclaimer"),
    ("bsd-binary", "Redistributions in binary form must reproduce the above copyright notice, this list of conditions "
                   "and the following disclaimer in the documentation and/or other materials provided with the "
                   "distribution"),
    ("bsd-names", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse "
                  "or promote products derived from this software without specific prior written permission"),
    ("bsd-notice", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file"),
    ("apache-notice", "Licensed under the Apache License, Version 2.0"),
    ("apache-notice", "Licensed under the Apache License, Version 2.0 (the \"License\")"),
    ("apache-use", "you may not use this file except in compliance with the License"),
    ("apache-copy", "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("apache-copy", "You may obtain a copy of the License at\n\nhttp://www.apache.org/licenses/LICENSE-2.0"),
    ("gpl3-notice", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl3-notice", "Licensed under the GNU General Public License, version 3"),
    ("gpl-hope", "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY"),
    ("mpl2-notice", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
    ("cc0-waiver", "To the extent possible under law, the person who associated CC0 with this work has waived all copyright "
                   "and related or neighboring rights to this work"),
    ("epl2-notice", "This program and the accompanying materials are made available under the terms of the Eclipse Public "
                    "License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/"),
    ("epl2-notice", "This program and the accompanying materials are made available under the terms of the Eclipse Public "
                    "License 2.0 which is available at http://www.eclipse.org/legal/epl-2.0"),
    ("zlib-as-is", "This software is provided 'as-is', without any express or implied warranty"),
    ("zlib-grant", "Permission is granted to anyone to use this software for any purpose, including commercial applications, "
                   "and to alter it and redistribute it freely, subject to the following restrictions"),
    ("boost-notice", "Distributed under the Boost Software License, Version 1.0"),
    ("boost-grant", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the "
                    "software and accompanying documentation covered by this license (the \"Software\") to use, reproduce, "
                    "display, distribute, execute, and transmit the Software, and to prepare derivative works of the "
                    "Software, and to permit third-parties to whom the Software is furnished to do so, all subject to the "
                    "following"),
)

#: Sentences of full licence texts: their titles and openings.
FULL_TEXTS = (
    ("apache-title", "Apache License Version 2.0, January 2004"),
    ("apache-title", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("gpl3-title", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("gpl3-opening", "The GNU General Public License is a free, copyleft license for software and other kinds of works"),
    ("gpl2-title", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("gpl2-opening", "The licenses for most software are designed to take away your freedom to share and change it"),
    ("lgpl2-title", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"),
    ("lgpl3-title", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("agpl3-title", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
    ("mpl2-title", "Mozilla Public License Version 2.0"),
    ("mpl2-opening", "means each individual or legal entity that creates, contributes to the creation of, or owns Covered Software"),
    ("mpl2-opening", "\"Contributor\" means each individual or legal entity that creates, contributes to the creation of, or "
                     "owns Covered Software"),
    ("epl2-title", "Eclipse Public License - v 2.0"),
    ("boost-title", "Boost Software License - Version 1.0 - August 17th, 2003"),
    ("artistic2-title", "The Artistic License 2.0"),
    ("cc0-title", "CC0 1.0 Universal"),
)

#: Licences that source files name by their SPDX identifiers.
MARKED = (
    "0BSD", "AGPL-3.0", "AGPL-3.0-only", "AGPL-3.0-or-later", "Apache-2.0", "Artistic-2.0", "BSD-2-Clause", "BSD-3-Clause",
    "BSL-1.0", "CC-BY-3.0", "CC-BY-4.0", "CC-BY-NC-4.0", "CC-BY-SA-3.0", "CC-BY-SA-4.0", "CC0-1.0", "EPL-1.0", "EPL-2.0",
    "GPL-2.0", "GPL-2.0-only", "GPL-2.0-or-later", "GPL-3.0", "GPL-3.0-only", "GPL-3.0-or-later", "ISC", "LGPL-2.1",
    "LGPL-2.1-only", "LGPL-2.1-or-later", "LGPL-3.0", "LGPL-3.0-only", "LGPL-3.0-or-later", "MIT", "MIT-0", "MPL-2.0",
    "Unlicense", "Zlib",
)
MARKER_SENTENCES = tuple((f"spdx-{name.lower()}", f"SPDX-License-Identifier {name}") for name in MARKED)

#: Notices of the GNU licences: identifier, licence, its name and version.
GNU = (
    ("gpl-free", "GPL-3.0-or-later", "General Public License", "3"),
    ("gpl2-free", "GPL-2.0-or-later", "General Public License", "2"),
    ("lgpl-free", "LGPL-2.1-or-later", "Lesser General Public License", "2.1"),
    ("lgpl3-free", "LGPL-3.0-or-later", "Lesser General Public License", "3"),
    ("agpl-free", "AGPL-3.0-or-later", "Affero General Public License", "3"),
)
GNU_SENTENCES = tuple(
    (name, f"This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {title} as "
           f"published by the Free Software Foundation{stop} either version {version} of the License, or (at your option) any "
           "later version")
    for name, _, title, version in GNU for work in ("program", "library") for stop in ",;")

#: Creative Commons licences: the short name and the long one.
COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
COMMONS_SENTENCES = tuple(
    (f"cc-{short.lower()}{version[0]}-notice", f"{start}{form}")
    for short, long in COMMONS.items() for version, area in (("4.0", "International"), ("3.0", "Unported"))
    for start in ("Licensed under ", "This work is licensed under ")
    for form in (f"CC {short} {version}", f"a Creative Commons {long} {version} {area} License",
                 f"the Creative Commons {long} {version} {area} License"))

#: Licence and its identifiers in order; "?" marks those that can be missing. Earlier rules go first.
RULES = (
    ("BSD-3-Clause", "bsd-grant bsd-source bsd-binary bsd-names"),
    ("BSD-2-Clause", "bsd-grant bsd-source bsd-binary"),
    ("MIT", "mit-name? mit-grant mit-keep as-is?"),
    ("MIT", "mit-notice"),
    ("MIT", "mit-name"),
    ("ISC", "isc-grant as-is?"),
    ("Apache-2.0", "apache-notice apache-use? apache-copy?"),
    *((licence, f"{name} gpl-hope?") for name, licence, *_ in GNU),
    ("GPL-3.0-only", "gpl3-notice"),
    ("MPL-2.0", "mpl2-notice"),
    *((f"CC-{short}-{version}.0", f"cc-{short.lower()}{version}-notice") for short in COMMONS for version in "43"),
    ("Unlicense", "unlicense"),
    ("BSD-style", "bsd-notice"),
    ("Apache-2.0", "apache-title"),
    *((licence, f"{name}-{part}") for licence, name in (("GPL-3.0", "gpl3"), ("GPL-2.0", "gpl2"), ("MPL-2.0", "mpl2"))
      for part in ("title", "opening")),
    ("LGPL-2.1", "lgpl2-title"),
    ("LGPL-3.0", "lgpl3-title"),
    ("AGPL-3.0", "agpl3-title"),
    ("CC0-1.0", "cc0-title"),
    ("CC0-1.0", "cc0-waiver"),
    ("EPL-2.0", "epl2-title"),
    ("EPL-2.0", "epl2-notice"),
    ("Zlib", "zlib-as-is? zlib-grant"),
    ("BSL-1.0", "boost-title? boost-grant as-is?"),
    ("BSL-1.0", "boost-title"),
    ("BSL-1.0", "boost-notice"),
    ("Artistic-2.0", "artistic2-title"),
    *((name, f"spdx-{name.lower()}") for name in MARKED),
)

#: Every known sentence holds one of these words, so texts without them need no closer look.
HINTS = r"(?i)licen[cs]e|permission|copyright|redistribution|warranty|unencumbered|covered|cc0"
#: Where sentences end: at a stop, colon or semicolon before white space, and at lines without a letter or digit.
END = r"(?<=[.!?:;])\s+|\n[^A-Za-z0-9\n]*\n"
#: A line that names the holder of the rights; it often has no stop.
HOLDER = r"(?im)^([^a-z0-9\n]*(?:copyright|\(c\)|©)[ \t]+(?:\(c\)|©|[0-9]{4})[^\n]*)$"
#: What marks a licence in a source file, and what stands between several: each one becomes a sentence.
MARKER = r"(?i)SPDX-License-Identifier:[ \t]*\(?"
NEXT_MARKED = r"[ )]+(?:OR|AND)[ (]+(?<=SPDX-License-Identifier [^\n]{1,200})"
ONE_MARKED = "\n\nSPDX-License-Identifier "
#: An exception to a marked licence, and what closes the comment around it.
AFTER_MARKED = r"(SPDX-License-Identifier [A-Za-z0-9.+-]+)[^\n]*"
#: The BSD clause on names, for any holder; a stop in the holder's name cuts it in two.
NAMES = (r"^(neither the names? of .*)?nor the names of .*contributors may be used to endorse or promote products derived from "
         r"this software without specific prior written permission$")
#: What is passed over: nothing, the number of a list item, the start of a cut clause on names.
SKIPPED = r"^([0-9]{1,2}( [0-9]{1,2}){0,3}|[a-z]|neither the names? of .*)?$"


def _plain(sentence: str) -> str:
    """As ``normalised``, for the sentences above."""
    return " ".join("".join(c if c.isascii() and c.isalnum() else " " for c in sentence.lower()).split())


def _known() -> tuple[dict[str, str], dict[str, str]]:
    """Identifiers of normalised pieces of the sentences, and sequences of them that make up a sentence."""
    cut = [(name, [_plain(piece) for piece in re.split(END, text)])
           for name, text in SENTENCES + FULL_TEXTS + MARKER_SENTENCES + GNU_SENTENCES + COMMONS_SENTENCES]
    pieces = {parts[0]: name for name, parts in cut if len(parts) == 1}
    sequences = {}
    for name, parts in cut:
        if len(parts) > 1:
            sequences[" ".join(pieces.setdefault(part, f"~{len(pieces)}") for part in parts)] = name
    return pieces, sequences


PIECES, SEQUENCES = _known()


def _known_sentence(sentence: Column) -> Column:
    """The identifier of a normalised sentence or piece of one, ``-`` if unknown, or nothing if it is passed over."""
    known = F.create_map(*[F.lit(part) for item in PIECES.items() for part in item])
    return F.coalesce(F.try_element_at(known, sentence), F.when(sentence.rlike(NAMES), "bsd-names"),
                      F.when(sentence.rlike(SKIPPED), ""), F.lit("-"))


def normalised(sentence: Column) -> Column:
    """ASCII letters and digits in lower case between single spaces."""
    return F.trim(F.regexp_replace(F.lower(sentence), "[^a-z0-9]+", " "))


def identifiers(text: Column) -> Column:
    """Identifiers of the sentences of ``text`` in order, ``-`` for each run of others, all between spaces.

    Known sentences are cut at the same places (``END``) and put together again. A sentence
    can span lines, as notices in source code do; where one doesn't turn out to
    be known as a whole, its lines are looked up one by one.
    """
    marked = F.regexp_replace(text, MARKER, ONE_MARKED)
    marked = F.regexp_replace(F.regexp_replace(marked, NEXT_MARKED, ONE_MARKED), AFTER_MARKED, "$1\n\n")
    text = F.when(text.rlike(MARKER), marked).otherwise(text)
    sentences = F.split(F.regexp_replace(text, HOLDER, "\n$1\n\n"), END)

    def known(sentence: Column) -> Column:
        whole = _known_sentence(normalised(sentence))
        lines = F.array_join(F.transform(F.split(sentence, r"\n"), lambda line: _known_sentence(normalised(line))), " ")
        return F.when((whole == "-") & sentence.contains("\n"), lines).otherwise(whole)

    found = F.concat(F.lit(" "), F.array_join(F.transform(sentences, known), " "), F.lit(" "))
    found = F.regexp_replace(found, " +", " ")
    for sequence, name in sorted(SEQUENCES.items(), key=lambda item: -len(item[0].split())):
        found = F.replace(found, F.lit(f" {sequence} "), F.lit(f" {name} "))
    # In two steps: a repeated choice would fill the stack on a long text.
    return F.regexp_replace(F.regexp_replace(found, "~[0-9]+", "-"), "(?: -)+(?= )", " -")


def find_licences(docs: DataFrame) -> DataFrame:
    """Rows of ``docs`` that hold a known licence sentence: ``row, sentences, licences, unclaimed``.

    ``licences`` names each licence once, in the order of ``RULES``;
    ``unclaimed`` are known sentences that fit no rule. Rows with NULL or empty
    text hold none; repeated rows are answered each.
    """
    rows = packed(docs).where(F.col("row.text").rlike(HINTS))
    rows = rows.withColumn("sentences", identifiers(text_of("row.text"))).where(F.col("sentences").rlike("[a-z]"))
    rows = rows.withColumn("left", F.col("sentences")).withColumn("found", F.array().cast("array<string>"))
    alone = {rule: licence for licence, rule in RULES if " " not in rule}
    for licence, rule in RULES:
        if rule in alone:
            continue
        # The space after an identifier is the one before the next.
        pattern = "".join(f"(?: {part[:-1]}(?= ))?" if part.endswith("?") else f" {part}(?= )" for part in rule.split())
        rows = rows.withColumn("found", F.when(F.col("left").rlike(pattern), F.array_append("found", F.lit(licence)))
                               .otherwise(F.col("found")))
        rows = rows.withColumn("left", F.regexp_replace("left", pattern, " -"))

    def names(column: str) -> Column:
        return F.filter(F.split(F.trim(F.col(column)), " +"), lambda part: part != "-")

    # Rules of one sentence claim what the others left.
    by_name = F.create_map(*[F.lit(part) for item in alone.items() for part in item])
    rows = rows.select("row", names("sentences").alias("sentences"), "found", names("left").alias("left"))
    found = F.concat("found", F.transform("left", lambda name: F.try_element_at(by_name, name)))
    order = F.array(*[F.lit(licence) for licence in dict.fromkeys(licence for licence, _ in RULES)])
    return rows.select("row", "sentences", F.array_intersect(order, found).alias("licences"),
                       F.filter("left", lambda name: F.try_element_at(by_name, name).isNull()).alias("unclaimed"))


def document_licences(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per document with licence sentences: what they are and the licences they make up."""
    return find_licences(table(spark, source_dir, "documents")).select(
        "row.doc_id", "row.source", "sentences", "licences", "unclaimed")
