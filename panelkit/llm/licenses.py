"""Licence notices found sentence by sentence.

A text's sentences are normalised and looked up among known licence
sentences. The identifiers found, in order, are matched against rules that
say which sequence of sentences makes up which licence.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Names that notices of one line give a licence, normalised, without "license" at the end.
NAMES = {
    "MIT": ("mit", "expat"),
    "ISC": ("isc",),
    "Apache-2.0": ("apache license version 2 0", "apache license 2 0", "apache license v2 0", "apache 2 0", "apache 2",
                   "apache license version 2 0 the"),
    "BSD-3-Clause": ("bsd 3 clause", "3 clause bsd", "new bsd", "modified bsd"),
    "BSD-2-Clause": ("bsd 2 clause", "2 clause bsd", "simplified bsd"),
    "MPL-2.0": ("mozilla public license version 2 0", "mozilla public license 2 0", "mozilla public license v2 0", "mpl 2 0"),
    "CC-BY-4.0": ("cc by 4 0", "creative commons attribution 4 0", "creative commons attribution 4 0 international"),
    "CC-BY-SA-4.0": ("cc by sa 4 0", "creative commons attribution sharealike 4 0",
                     "creative commons attribution sharealike 4 0 international"),
    "CC-BY-NC-4.0": ("cc by nc 4 0", "creative commons attribution noncommercial 4 0",
                     "creative commons attribution noncommercial 4 0 international"),
    "CC0-1.0": ("cc0", "cc0 1 0", "cc0 1 0 universal", "creative commons zero", "creative commons cc0 1 0 universal",
                "creative commons zero v1 0 universal"),
    "Unlicense": ("unlicense",),
}
#: Licences of the GNU family: short name, long name and versions.
GNU = (("GPL", "gnu general public license", ("2.0", "3.0")), ("LGPL", "gnu lesser general public license", ("2.1", "3.0")),
       ("AGPL", "gnu affero general public license", ("3.0",)))
NAMES |= {f"{short}-{v}-only": tuple(
    name + mark + number for name in (long, f"gnu {short.lower()}", short.lower()) for mark in (" version ", " v", "v", " ")
    for number in dict.fromkeys((v.removesuffix(".0").replace(".", " "), v.replace(".", " "))))
    for short, long, versions in GNU for v in versions}
NAMES |= {k.replace("-only", "-or-later"): tuple(f"{n} {later}" for n in names for later in (
    "or later", "or any later version", "or at your option any later version")) for k, names in NAMES.items() if k.endswith("-only")}

#: Licences that source files only name by their identifier.
IDENTIFIED = (*NAMES, "0BSD", "Artistic-2.0", "BSL-1.0", "EPL-2.0", "Zlib")
IDENTIFIER = "SPDX-License-Identifier: "

#: What a notice of one line says around the licence's name, and the form that it is looked up in.
WORDING = (r"^(?:copyright (?:.* )?)?(?:(?:this|the|all|our) (?:[^ ]+ ){1,6}?(?:is|are) )?(?<!not )"
           r"(?:(?:licensed|released|distributed|available|published|provided) under|marked with) (?:the terms of )?(?:the |an? )?"
           r"(.+?)(?: license)?(?: (?:see|please see|refer to) .*)?$")
NAMED = "licensed under "

#: Parts of known sentences that name an owner, a work or a kind of program, and what is looked up in their place.
#: An owner's initials may have cut off what stands before the name.
VARIABLE = (
    (r"^(?:.* )?nor the names of (?:its|their|the|any) contributors", "neither the name of the copyright holder nor the names of its contributors"),
    (r"^(?:.* )?waived all copyright and related or neighboring rights to .+$", "to the extent possible under law the owner has waived all copyright"),
    (r"^this (?:library|software|file) is distributed in the hope", "this program is distributed in the hope"),
)


def named(license_id: str) -> str:
    """Identifier of the sentences that name a licence."""
    return license_id.lower().replace("-", "_").replace(".", "_") + "_named"


#: Known sentences of licence texts, as ``sentences`` cuts and ``normalized`` writes them.
SENTENCES = {
    "mit_title": "mit license",
    "mit_grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions",
    "mit_notice": "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "mit_warranty": "the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement",
    "isc_grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "apache_use": "you may not use this file except in compliance with the license",
    "apache_copy": "you may obtain a copy of the license at",
    "apache_place": "apache org licenses license 2 0",
    "apache_copy_place": "you may obtain a copy of the license at apache org licenses license 2 0",
    "gpl_hope": "this program is distributed in the hope that it will be useful but without any warranty",
    "gpl_implied": "without even the implied warranty of merchantability or fitness for a particular purpose",
    "bsd_grant": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "bsd_source": "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
    "bsd_binary": "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution",
    "bsd_names": "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "mpl_grant": "this source code form is subject to the terms of the mozilla public license v",
    "mpl_copy": "if a copy of the mpl was not distributed with this file you can obtain one at mozilla org mpl 2 0",
    "cc0_waiver": "to the extent possible under law the owner has waived all copyright",
    "unlicense": "this is free and unencumbered software released into the public domain",
}
TERMS = {short: f"you can redistribute it and or modify it under the terms of the {long} as published by the free software foundation"
         for short, long, _ in GNU}
VERSIONS = {v: f"either version {v.removesuffix('.0').replace('.', ' ')} of the license or at your option any later version"
            for _, _, versions in GNU for v in versions}
SENTENCES |= {f"{k.lower()}_terms": terms for k, terms in TERMS.items()}
SENTENCES |= {f"gnu_version_{v}": version for v, version in VERSIONS.items()}
SENTENCES |= {f"{k.lower()}_{v}_grant": f"{TERMS[k]} {VERSIONS[v]}" for k, _, versions in GNU for v in versions}

#: Licence, and the sentences that make it up in this order. Of rules that match, the longest counts first.
RULES = (
    ("MIT", ("mit_grant", "mit_notice", "mit_warranty")), ("MIT", ("mit_title",)),
    ("ISC", ("isc_grant",)),
    ("Apache-2.0", (named("Apache-2.0"), "apache_use", "apache_copy", "apache_place")),
    ("Apache-2.0", (named("Apache-2.0"), "apache_use", "apache_copy_place")),
    *((f"{k}-{v}-or-later", (*grant, *hope)) for k, _, versions in GNU for v in versions
      for grant in ((f"{k.lower()}_{v}_grant",), (f"{k.lower()}_terms", f"gnu_version_{v}"))
      for hope in (("gpl_hope", "gpl_implied"), ())),
    ("BSD-3-Clause", ("bsd_grant", "bsd_source", "bsd_binary", "bsd_names")),
    ("BSD-2-Clause", ("bsd_grant", "bsd_source", "bsd_binary")),
    ("MPL-2.0", ("mpl_grant", "mpl_copy")),
    ("CC0-1.0", ("cc0_waiver",)), ("Unlicense", ("unlicense",)),
    *((k, (named(k),)) for k in IDENTIFIED),
)

#: Every known sentence has one of these words; texts without any are not split up.
ANCHORS = (r"(?i)licen[sc]e|warranty|copyright|redistribution|free software|permission|public domain"
           r"|(?:released|distributed|available|published|provided)\s+under\s|marked\s+with\s")


def normalized(sentence: Column) -> Column:
    """Lower case, with every run of characters other than letters and digits as one space.

    The start of a web address is left out, and "licence" is spelt "license".
    """
    plain = F.regexp_replace(F.lower(sentence), r"https?://(?:www\.)?", "")
    return F.replace(F.trim(F.regexp_replace(plain, r"[^\p{L}\p{N}]+", " ")), F.lit("licence"), F.lit("license"))


def sentences(text: Column) -> Column:
    """Sentences of a text: cut after ``.``, ``;``, ``:``, ``!`` or ``?`` before white space, and at blank lines.

    A line of comment marks alone is blank, as notices often stand in comments. A line break alone doesn't end a sentence, unless the line ends with one of those marks.
    A licence identifier is a sentence of its own, up to the end of its line.
    """
    text = F.regexp_replace(text, r"SPDX-License-Identifier:[ \t]*([^\r\n]*)", f"\n\n{IDENTIFIER}$1\n\n")
    return F.split(text, r"(?<=[.;:!?])(?<!SPDX-License-Identifier:)\s+|\n\s*(?:(?:[#*;%]+|//+|--+)[ \t]*)?\n")


def _identified(license_id: str) -> str:
    """The normalised sentence of an identifier line."""
    return re.sub("[^a-z0-9]+", " ", (IDENTIFIER + license_id).lower())


def identifiers(sentence: Column) -> Column:
    """A sentence as an array of itself, or of one sentence for each licence that an identifier combines."""
    sentence = F.btrim(sentence, F.lit(" \t\r\n"))
    plain = F.regexp_replace(F.replace(sentence, F.lit(IDENTIFIER), F.lit("")), r"\s+WITH\s+\S+", "")
    each = F.transform(F.split(plain, r"\s+(?:OR|AND)\s+"), lambda x: F.concat(
        F.lit(IDENTIFIER), F.regexp_replace(x, r"([0-9])\+", "$1-or-later")))
    return F.when(sentence.startswith(IDENTIFIER), each).otherwise(F.array(sentence))


def find_licenses(docs: DataFrame) -> DataFrame:
    """Licences named or quoted in each document.

    Returns doc_id, ``license``, the matched sentence identifiers in order
    (``sentences``) and the number of the sentence where the match starts
    (``position``, from 0), one row per match. Sentences of a rule must follow
    one another among the known sentences of the text, whatever unknown ones
    lie between. Known sentences that complete no rule come with a NULL
    licence, one row per document, so a damaged notice isn't overlooked. Texts
    without known sentences, empty and NULL ones have no row; rows with the
    same doc_id and text count as one.
    """
    spark = docs.sparkSession
    names = {(NAMED + n, named(k)) for k, all_names in NAMES.items() for n in all_names}
    for k in IDENTIFIED:
        # Identifiers once did without "only".
        names |= {(_identified(i), named(k)) for i in (k, k.removesuffix("-only"))}
    known = spark.createDataFrame([(s, k) for k, s in SENTENCES.items()] + sorted(names), "sentence string, name string")
    found = docs.where(F.col("text").rlike(ANCHORS)).select(
        "doc_id", F.posexplode(sentences(F.col("text"))).alias("position", "sentence")) \
        .select("doc_id", "position", F.explode(identifiers(F.col("sentence"))).alias("sentence"))
    # The known sentences are a fixed table of this module, so broadcasting them is safe at any size.
    plain = F.regexp_replace(normalized(F.col("sentence")), WORDING, NAMED + "$1")
    for pattern, known_form in VARIABLE:
        plain = F.regexp_replace(plain, pattern, known_form)
    recognised = found.select("doc_id", "position", plain.alias("sentence")) \
        .join(F.broadcast(known), "sentence").distinct()
    per = recognised.groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("position", "name"))).alias("found"))
    per = per.withColumn("names", F.transform("found", lambda x: x["name"]))

    def matches(license_id: str, wanted: tuple[str, ...]) -> Column:
        chosen = F.array(*map(F.lit, wanted))
        starts = F.filter(F.sequence(F.lit(1), F.size("names")),
                          lambda i: F.slice("names", i, len(wanted)) == chosen)
        return F.transform(starts, lambda i: F.struct(
            F.lit(license_id).alias("license"), chosen.alias("sentences"),
            F.get("found", i - 1)["position"].alias("position"), i.alias("first"),
            (i + len(wanted) - 1).alias("last")))

    per = per.withColumn("matches", F.flatten(F.array(*[matches(*r) for r in RULES])))
    # A match inside a longer one is part of it.
    outer = F.filter("matches", lambda m: ~F.exists("matches", lambda o: (o["first"] <= m["first"])
                     & (o["last"] >= m["last"]) & (F.size(o["sentences"]) > F.size(m["sentences"]))))
    nothing = F.array(F.struct(F.lit(None).cast("string").alias("license"), F.col("names").alias("sentences"),
                               F.get("found", F.lit(0))["position"].alias("position"),
                               F.lit(1).alias("first"), F.size("names").alias("last")))
    return per.select("doc_id", F.explode(F.when(F.size("matches") > 0, outer).otherwise(nothing)).alias("m")) \
        .select("doc_id", "m.license", "m.sentences", "m.position")
