"""Recognise software and content licences in texts by their sentences.

Every text is normalised and searched for known licence sentences. A document's
sentence identifiers, in order, are then held against ordered rules: a rule
names a licence where its sentences come in that order. Each rule reads the
identifiers once. Only built-in column functions are used.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm.common import documents



def _gnu_names(kind: str, short: str, version: str, published: str) -> tuple[str, ...]:
    """Names of a GNU licence, its heading with the date, and the rest of the notice that programs carry."""
    full, major = f"gnu {kind}general public license", version.removesuffix(".0")
    numbers = dict.fromkeys((major, version))
    return (
        *(f"{the}{name} {v}{n}" for the, name in (("", full), ("", full.removeprefix("gnu ")), ("gnu ", short), ("", short))
          for v in ("version ", "v", "v ", "") for n in numbers),
        *(f"{short}v{n}" for n in numbers), *(f"gnu {short}v{n}" for n in numbers), f"{short}{major}",
        f"{full} version {major} {published}",
        *(f"{full} as published by the free software foundation {either}version {n} of the license"
          for either in ("either ", "") for n in numbers))


def _cc_names(parts: str, version: str) -> tuple[str, ...]:
    """Short and full names of a Creative Commons licence, given by its parts as in "by nc"."""
    full = {"by": "attribution", "nc": "noncommercial", "sa": "sharealike", "nd": "noderivatives"}
    words = " ".join(full[p] for p in parts.split())
    older = words.replace("noncommercial", "non commercial").replace("sharealike", "share alike").replace(
        "noderivatives", "noderivs")
    return tuple(dict.fromkeys((f"cc {parts} {version}", f"creative commons {parts} {version}",
                                f"creative commons {words} {version}", f"creative commons {older} {version}")))


#: Names by which a sentence like "Released under the ... License" calls a licence.
NAMES = {
    "Apache-2.0": ("apache license version 2.0", "apache license 2.0", "apache license v2.0", "apache 2.0 license",
                   "apache 2.0", "apache license version 2.0 january 2004"),
    "MIT": ("mit license", "mit licence"),
    "ISC": ("isc license",),
    "BSD-2-Clause": ("bsd 2 clause license", "bsd 2 clause", "2 clause bsd license", "simplified bsd license"),
    "BSD-3-Clause": ("bsd 3 clause license", "bsd 3 clause", "3 clause bsd license", "new bsd license",
                     "modified bsd license"),
    "GPL-2.0": _gnu_names("", "gpl", "2.0", "june 1991"),
    "GPL-3.0": _gnu_names("", "gpl", "3.0", "29 june 2007"),
    "LGPL-2.0": (*_gnu_names("library ", "lgpl", "2.0", "june 1991"),
                 "gnu lesser general public license version 2"),
    "LGPL-2.1": _gnu_names("lesser ", "lgpl", "2.1", "february 1999"),
    "LGPL-3.0": _gnu_names("lesser ", "lgpl", "3.0", "29 june 2007"),
    "AGPL-3.0": _gnu_names("affero ", "agpl", "3.0", "19 november 2007"),
    "MPL-2.0": ("mozilla public license version 2.0", "mozilla public license v 2.0", "mozilla public license v2.0",
                "mozilla public license 2.0", "mpl 2.0", "mpl v2.0"),
    **{f"CC-{parts.upper().replace(' ', '-')}-{version}": _cc_names(parts, version)
       for version in ("4.0", "3.0", "2.5", "2.0")
       for parts in ("by", "by sa", "by nc", "by nd", "by nc sa", "by nc nd")},
    "CC0-1.0": ("cc0 1.0", "cc0 1.0 universal", "creative commons zero v1.0 universal"),
    "Unlicense": ("unlicense",),
    "BSL-1.0": ("boost software license version 1.0", "boost software license 1.0", "bsl 1.0",
                "boost software license version 1.0 august 17th 2003"),
    "Zlib": ("zlib license", "zlib libpng license"),
    **{f"EPL-{v}": tuple(f"{name} {mark}{v}" for name in ("eclipse public license", "epl")
                         for mark in ("", "v", "v ", "version ")) for v in ("1.0", "2.0")},
}

#: Identifiers that are too short to name a licence elsewhere than after the SPDX tag.
SPDX_ONLY = {"MIT": "mit", "ISC": "isc", "Zlib": "zlib"}

#: Sentences of the licence texts themselves, normalised.
SENTENCES = {
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and "
                 "associated documentation files the software to deal in the software without restriction including "
                 "without limitation the rights to use copy modify merge publish distribute sublicense and or sell "
                 "copies of the software and to permit persons to whom the software is furnished to do so subject to "
                 "the following conditions",
    "mit-notice": "the above copyright notice and this permission notice shall be included in all copies or "
                  "substantial portions of the software",
    "isc-grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is "
                 "hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "isc-grant-and": "permission to use copy modify and distribute this software for any purpose with or without fee is "
                     "hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted provided "
                 "that the following conditions are met",
    "bsd-source": "redistributions of source code must retain the above copyright notice this list of conditions and the "
                  "following disclaimer",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice this list of conditions and "
                  "the following disclaimer in the documentation and or other materials provided with the distribution",
    # Stands after "neither the name of" and any organisation.
    "bsd-names": "nor the names of its contributors may be used to endorse or promote products derived from this software "
                 "without specific prior written permission",
    "apache-unless": "unless required by applicable law or agreed to in writing software distributed under the license is "
                     "distributed on an as is basis without warranties or conditions of any kind either express or implied",
    "apache-may-not": "you may not use this file except in compliance with the license",
    "boost-grant": "permission is hereby granted free of charge to any person or organization obtaining a copy of the "
                   "software and accompanying documentation covered by this license the software to use reproduce display "
                   "distribute execute and transmit the software",
    "zlib-warranty": "in no event will the authors be held liable for any damages arising from the use of this software",
    "zlib-grant": "permission is granted to anyone to use this software for any purpose including commercial applications "
                  "and to alter it and redistribute it freely subject to the following restrictions",
    "public-domain": "this is free and unencumbered software released into the public domain",
}

#: Licences by the sentences that must follow each other, the longest rule of a family first.
RULES = (
    ("MIT", ("mit-grant", "mit-notice")),
    ("ISC", ("isc-grant",)),
    ("ISC", ("isc-grant-and",)),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("Apache-2.0", ("apache-may-not", "apache-unless")),
    ("Unlicense", ("public-domain",)),
    ("BSL-1.0", ("boost-grant",)),
    ("Zlib", ("zlib-warranty", "zlib-grant")),
    *((name, (f"names-{name}",)) for name in NAMES),
)

#: How a sentence that names a licence begins.
LEAD = ("(?:(?:this|the) (?:work|software|file|program|project|document|text|content|code|article|page) (?:is|are) )?"
        "(?:dual |also )?(?:licensed|released|distributed|available|published|provided) under "
        "(?:the )?(?:terms of )?(?:the |an? )?"
        "|you can redistribute it and or modify it under the terms of the "
        "|this source code form is subject to the terms of the "
        "|this program and the accompanying materials are made available under the terms of the ")
#: What stands before an organisation that may not be named in advertisements, and how long its name may be.
_NEITHER, _LONGEST_NAME = "neither the name of ", 200
#: What may follow a name that stands alone on its line.
_TAIL = "(?: (?:international|unported|generic|universal|public|licen[sc]e|only|or later))*+"

#: What stands for the end of a sentence in a normalised text; its words are in lower case.
_STOP = "S"
_GAP = rf"[ \n{_STOP}]++"


def _normal(text: Column) -> Column:
    """Words in lower case between spaces, line ends and stops; points only inside numbers."""
    stops = F.regexp_replace(F.lower(text), r"[.:;!?]\s|\n[^a-z0-9\n]*+\n", f" \n{_STOP} ")
    return F.regexp_replace(stops, rf"[^a-z0-9.\n{_STOP}]+|\.(?![0-9])|(?<![0-9])\.", " ")


def _any_of(phrases: Iterable[str]) -> str:
    """A pattern for the phrases, longer ones first, whose words may stand on several lines."""
    return "|".join(p.replace(".", r"\.").replace(" ", _GAP) for p in sorted(phrases, key=len, reverse=True))


def sentence_ids(text: Column) -> Column:
    """Identifiers of the known licence sentences in ``text``, in order.

    They start where a sentence or a line does, since a heading above may lack
    a full stop, and may run over several lines. After a lead or an SPDX tag
    further words may follow a name, and further names after "or" or "and"; a
    name without either must stand alone.
    """
    names = {words: f"names-{name}" for name, some in NAMES.items() for words in some}
    tagged = names | {words: f"names-{name}" for name, words in SPDX_ONLY.items()}
    known = {words: name for name, words in SENTENCES.items()} | tagged
    start, end = rf"(?:^|[\n{_STOP}]) *+(?:[0-9] ++)?", rf"(?= *+(?:[\n{_STOP}]|$))"
    whole = r"(?![a-z0-9.])"
    tail, lead = _TAIL.replace(" ", _GAP), LEAD.replace(" ", _GAP)
    spdx = "spdx license identifier ".replace(" ", _GAP)
    # \G continues where the last match ended, with the next of several licences.
    more = rf"(?<=[a-z0-9])\G(?:{_GAP}(?:only|or{_GAP}later))?+{_GAP}(?:or|and|with)(?:{_GAP}the)?+{_GAP}"
    neither = rf"{_NEITHER.replace(' ', _GAP)}[^\x00]{{1,{_LONGEST_NAME}}}?(?<![a-z0-9])(?=nor{_GAP}the{_GAP}names)"
    pattern = (rf"(?:{start}{neither}|{start}(?:{lead})(?!(?:mit|isc){_GAP}(?!or |and |licen)[a-z0-9])|{spdx}|{more}"
               rf"|{start}(?=(?:{_any_of(SENTENCES.values())}){whole}|(?:{_any_of(names)}){tail}{end}))"
               rf"({_any_of(known)}){whole}")
    ids = F.create_map(*[F.lit(x) for pair in known.items() for x in pair])
    return F.transform(F.regexp_extract_all(_normal(text), F.lit(pattern), F.lit(1)),
                       lambda found: F.element_at(ids, F.regexp_replace(found, _GAP, " ")))


def _in_order(found: Column, ids: tuple[str, ...]) -> Column:
    """Whether ``found`` has all ``ids`` in their order, others between them or not."""
    if len(ids) == 1:
        return F.array_contains(found, ids[0])
    wanted = F.array(*map(F.lit, ids))
    # The number of ids met so far is the place of the next one.
    met = F.aggregate(found, F.lit(0), lambda n, x: n + F.when(F.get(wanted, n) == x, 1).otherwise(0))
    return met == len(ids)


def scan_licences(docs: DataFrame) -> DataFrame:
    """``doc_id, licences, sentences`` for every row: licences named or quoted, and the evidence in order.

    Both lists are empty for null or empty texts and those without a known
    licence sentence. Of BSD licences only the most specific is reported.
    """
    found = docs.select("doc_id", F.coalesce(sentence_ids(F.col("text")), F.array().cast("array<string>")).alias("sentences"))
    matches = [F.when(_in_order(F.col("sentences"), ids), F.lit(name)) for name, ids in RULES]
    licences = F.array_distinct(F.filter(F.array(*matches), lambda x: x.isNotNull()))
    specific = F.when(F.array_contains(licences, "BSD-3-Clause") & ~F.array_contains("sentences", "names-BSD-2-Clause"),
                      F.array_remove(licences, "BSD-2-Clause")).otherwise(licences)
    return found.select("doc_id", F.when(F.size("sentences") > 0, specific).otherwise(
        F.array().cast("array<string>")).alias("licences"), "sentences")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that each document names or quotes."""
    return scan_licences(documents(spark, folder))
