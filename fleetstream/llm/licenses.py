"""Finding licence notices in texts with ordered signature rules.

A licence has several signatures: its SPDX tag, its address, a field ("license: ..."), sentences of
its own text, a grant ("licensed under the ...") and its bare name. A rule's regular expression runs
only on texts that contain its keyword. Where detections overlap, one that lies inside another of the
same or a higher priority is dropped, so the most telling signature of each place remains.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fleetstream.llm.text import WORDS_ONLY, as_bytes
from fleetstream.sources.tables import read_table

#: Phrases that always count where their words stand in a row, with their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Label, keyword, and name as a regular expression over lower-case words with single spaces.
#: Every match of the name contains the keyword.
LICENSES = [
    ("agpl-3.0", "affero", r"(?:gnu )?affero general public licen[sc]e(?: version 3| v3)?"),
    ("agpl-3.0", "agpl", r"agpl(?: ?v?3(?: 0)?)?"),
    ("apache-1.1", "apache", r"apache software licen[sc]e version 1 1"),
    ("apache-2.0", "apache", r"apache (?:software )?licen[sc]e(?: version)? v?2(?: 0)?"),
    ("apache-2.0", "apache", r"apache 2(?: 0)? licen[sc]e"),
    ("artistic-1.0", "artistic", r"(?:perl )?artistic licen[sc]e(?: 1 0)?"),
    ("artistic-2.0", "artistic", r"artistic licen[sc]e (?:version )?2(?: 0)?"),
    ("beerware", "beer", r"beer ?ware licen[sc]e"),
    ("bsd-2-clause", "bsd", r"(?:simplified bsd|bsd 2 clause|2 clause bsd|freebsd) licen[sc]e"),
    ("bsd-3-clause", "bsd", r"(?:new|modified|revised) bsd licen[sc]e"),
    ("bsd-3-clause", "bsd", r"(?:bsd 3 clause|3 clause bsd) licen[sc]e"),
    ("bsd-4-clause", "bsd", r"(?:original bsd|bsd 4 clause|4 clause bsd) licen[sc]e"),
    ("bsd", "bsd", r"bsd (?:style )?licen[sc]e"),
    ("bsl-1.0", "boost", r"boost software licen[sc]e(?: version)?(?: 1 0)?"),
    ("busl-1.1", "business source", r"business source licen[sc]e(?: 1 1)?"),
    ("cc0-1.0", "cc0", r"cc0(?: 1 0)?(?: universal)?"),
    ("cc0-1.0", "creative commons", r"creative commons zero(?: v?1 0)?"),
    ("cc-by-2.0", "cc by", r"cc by 2 0"),
    ("cc-by-3.0", "cc by", r"cc by 3 0"),
    ("cc-by-4.0", "cc by", r"cc by 4 0"),
    ("cc-by", "creative commons", r"creative commons attribution(?: [1-4] [05])?(?: international| unported)?"),
    ("cc-by-nc", "cc by", r"cc by nc(?: [1-4] [05])?"),
    ("cc-by-nc", "creative commons", r"creative commons attribution non ?commercial(?: [1-4] [05])?"),
    ("cc-by-nc-nd", "cc by", r"cc by nc nd(?: [1-4] [05])?"),
    ("cc-by-nc-nd", "creative commons",
     r"creative commons attribution non ?commercial no ?deriv(?:ative)?s(?: [1-4] [05])?"),
    ("cc-by-nc-sa", "cc by", r"cc by nc sa(?: [1-4] [05])?"),
    ("cc-by-nc-sa", "creative commons",
     r"creative commons attribution non ?commercial share ?alike(?: [1-4] [05])?"),
    ("cc-by-nd", "cc by", r"cc by nd(?: [1-4] [05])?"),
    ("cc-by-nd", "creative commons", r"creative commons attribution no ?deriv(?:ative)?s(?: [1-4] [05])?"),
    ("cc-by-sa", "cc by", r"cc by sa(?: [1-4] [05])?"),
    ("cc-by-sa", "creative commons", r"creative commons attribution share ?alike(?: [1-4] [05])?"),
    ("cddl-1.0", "cddl", r"cddl(?: 1 0)?"),
    ("cddl-1.0", "common development", r"common development and distribution licen[sc]e"),
    ("cecill-2.1", "cecill", r"cecill(?: free software)?(?: licen[sc]e)?(?: 2 1)?"),
    ("cpl-1.0", "common public", r"common public licen[sc]e(?: version)?(?: 1 0)?"),
    ("epl", "eclipse", r"eclipse public licen[sc]e"),
    ("epl-1.0", "eclipse", r"eclipse public licen[sc]e(?: version| v)? ?1(?: 0)?"),
    ("epl-2.0", "eclipse", r"eclipse public licen[sc]e(?: version| v)? ?2(?: 0)?"),
    ("eupl-1.2", "european union public", r"european union public licen[sc]e(?: 1 2)?"),
    ("gfdl", "free documentation", r"(?:gnu )?free documentation licen[sc]e(?: version 1 [1-3])?"),
    ("gpl", "gpl", r"(?:gnu )?gpl"),
    ("gpl", "general public", r"(?:gnu )?general public licen[sc]e"),
    ("gpl-1.0", "gpl", r"(?:gnu )?gpl ?(?:version |v)?1(?: 0)?"),
    ("gpl-2.0", "gpl", r"(?:gnu )?gpl ?(?:version |v)?2(?: 0)?"),
    ("gpl-3.0", "gpl", r"(?:gnu )?gpl ?(?:version |v)?3(?: 0)?"),
    ("gpl-2.0", "general public", r"(?:gnu )?general public licen[sc]e(?: version| v)? ?2(?: 0)?"),
    ("gpl-3.0", "general public", r"(?:gnu )?general public licen[sc]e(?: version| v)? ?3(?: 0)?"),
    ("isc", "isc", r"isc licen[sc]e"),
    ("json", "json", r"json licen[sc]e"),
    ("lgpl", "lgpl", r"(?:gnu )?lgpl"),
    ("lgpl-2.0", "lgpl", r"(?:gnu )?lgpl ?(?:version |v)?2(?: 0)?"),
    ("lgpl-2.1", "lgpl", r"(?:gnu )?lgpl ?(?:version |v)?2 1"),
    ("lgpl-3.0", "lgpl", r"(?:gnu )?lgpl ?(?:version |v)?3(?: 0)?"),
    ("lgpl", "lesser general", r"(?:gnu )?lesser general public licen[sc]e(?: version (?:2 1|3))?"),
    ("lgpl-2.0", "library general", r"(?:gnu )?library general public licen[sc]e(?: version 2)?"),
    ("lppl-1.3c", "latex project", r"latex project public licen[sc]e(?: 1 3c?)?"),
    ("mit", "mit", r"mit (?:expat |x11 )?licen[sc]e"),
    ("mit-0", "mit", r"mit no attribution(?: licen[sc]e)?"),
    ("mpl", "mozilla", r"mozilla public licen[sc]e"),
    ("mpl-1.1", "mozilla", r"mozilla public licen[sc]e(?: version| v)? ?1 1"),
    ("mpl-2.0", "mozilla", r"mozilla public licen[sc]e(?: version| v)? ?2(?: 0)?"),
    ("ms-pl", "microsoft", r"microsoft public licen[sc]e"),
    ("ms-rl", "microsoft", r"microsoft reciprocal licen[sc]e"),
    ("ncsa", "ncsa", r"(?:university of illinois )?ncsa (?:open source )?licen[sc]e"),
    ("odbl-1.0", "open database", r"open database licen[sc]e(?: 1 0)?"),
    ("ofl-1.1", "open font", r"(?:sil )?open font licen[sc]e(?: 1 1)?"),
    ("openssl", "openssl", r"openssl licen[sc]e"),
    ("osl-3.0", "open software", r"open software licen[sc]e(?: 3 0)?"),
    ("pddl-1.0", "public domain", r"public domain dedication and licen[sc]e"),
    ("php-3.01", "php", r"php licen[sc]e(?: version)?(?: 3 0 ?1?)?"),
    ("postgresql", "postgresql", r"postgresql licen[sc]e"),
    ("psf-2.0", "python", r"python software foundation licen[sc]e(?: version 2)?"),
    ("public-domain", "public domain", r"(?:released (?:in|in ?to)|placed in|in) the public domain"),
    ("ruby", "ruby", r"ruby licen[sc]e"),
    ("sspl-1.0", "server side public", r"server side public licen[sc]e"),
    ("unlicense", "unlicense", r"(?:the )?unlicense"),
    ("vim", "vim", r"vim licen[sc]e"),
    ("w3c", "w3c", r"w3c (?:software )?(?:notice and )?licen[sc]e"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("x11", "x11", r"x11 licen[sc]e"),
    ("zlib", "zlib", r"zlib(?: libpng)? licen[sc]e"),
    ("zpl-2.1", "zope", r"zope public licen[sc]e(?: 2 1)?"),
]

#: Label, keyword and regular expression of addresses where licences stand.
ADDRESSES = [
    ("agpl-3.0", "gnu org", r"gnu org (?:licenses|copyleft) agpl(?: 3 0)?"),
    ("apache-1.1", "apache org", r"apache org licenses license 1 1"),
    ("apache-2.0", "apache org", r"apache org licenses(?: license 2 0)?"),
    ("artistic-2.0", "perlfoundation", r"perlfoundation org artistic license 2 0"),
    ("bsl-1.0", "boost org", r"boost org license 1 0"),
    ("busl-1.1", "mariadb com", r"mariadb com bsl11"),
    ("cc-by", "creativecommons", r"creativecommons org licenses by"),
    ("cc-by-2.0", "creativecommons", r"creativecommons org licenses by 2 0"),
    ("cc-by-3.0", "creativecommons", r"creativecommons org licenses by 3 0"),
    ("cc-by-4.0", "creativecommons", r"creativecommons org licenses by 4 0"),
    ("cc-by-nc", "creativecommons", r"creativecommons org licenses by nc(?: [1-4] [05])?"),
    ("cc-by-nc-nd", "creativecommons", r"creativecommons org licenses by nc nd(?: [1-4] [05])?"),
    ("cc-by-nc-sa", "creativecommons", r"creativecommons org licenses by nc sa(?: [1-4] [05])?"),
    ("cc-by-nd", "creativecommons", r"creativecommons org licenses by nd(?: [1-4] [05])?"),
    ("cc-by-sa", "creativecommons", r"creativecommons org licenses by sa(?: [1-4] [05])?"),
    ("cc0-1.0", "creativecommons", r"creativecommons org publicdomain zero(?: 1 0)?"),
    ("elastic-2.0", "elastic co", r"elastic co licensing elastic license"),
    ("epl-1.0", "eclipse org", r"eclipse org legal epl v10"),
    ("epl-2.0", "eclipse org", r"eclipse org legal epl (?:v20|2 0)"),
    ("eupl-1.2", "eupl", r"eupl(?: eu)? 1 2"),
    ("gfdl", "gnu org", r"gnu org (?:licenses|copyleft) fdl(?: 1 [1-3])?"),
    ("gpl", "gnu org", r"gnu org (?:licenses|copyleft) gpl"),
    ("gpl-2.0", "gnu org", r"gnu org (?:licenses|copyleft) (?:old licenses )?gpl 2 0"),
    ("gpl-3.0", "gnu org", r"gnu org (?:licenses|copyleft) gpl 3 0"),
    ("json", "json org", r"json org license"),
    ("lgpl", "gnu org", r"gnu org (?:licenses|copyleft) lgpl"),
    ("lgpl-2.1", "gnu org", r"gnu org (?:licenses|copyleft) (?:old licenses )?lgpl 2 1"),
    ("lgpl-3.0", "gnu org", r"gnu org (?:licenses|copyleft) lgpl 3 0"),
    ("mpl-1.1", "mozilla org", r"mozilla org mpl mpl 1 1"),
    ("mpl-2.0", "mozilla org", r"mozilla org (?:[a-z]{2} [a-z]{2} )?mpl 2 0"),
    ("odbl-1.0", "opendatacommons", r"opendatacommons org licenses odbl"),
    ("odc-by-1.0", "opendatacommons", r"opendatacommons org licenses by"),
    ("ofl-1.1", "sil org", r"scripts sil org ofl"),
    ("ofl-1.1", "openfontlicense", r"openfontlicense org"),
    ("pddl-1.0", "opendatacommons", r"opendatacommons org licenses pddl"),
    ("php-3.01", "php net", r"php net license(?: 3 01)?"),
    ("postgresql", "postgresql org", r"postgresql org about licence"),
    ("public-domain", "creativecommons", r"creativecommons org publicdomain mark(?: 1 0)?"),
    ("psf-2.0", "python org", r"python org psf license"),
    ("sspl-1.0", "mongodb com", r"mongodb com licensing server side public license"),
    ("unlicense", "unlicense org", r"unlicense org"),
    ("wtfpl", "wtfpl net", r"wtfpl net"),
    ("zlib", "zlib net", r"zlib net zlib license"),
]

#: Label, keyword and regular expression of short forms, which name a licence without the word.
SHORT_FORMS = [
    ("0bsd", "0bsd", r"0bsd"),
    ("0bsd", "clause", r"(?:bsd zero clause|zero clause bsd|bsd 0 clause|0 clause bsd)"),
    ("agpl-3.0", "agpl", r"agpl ?v?3(?: 0)?(?: only| or later)?"),
    ("apache", "under", r"under (?:the )?apache"),
    ("apache-2.0", "apache", r"(?:under|licen[sc]e|licen[sc]ed|with) (?:the )?apache ?(?:v|version )?2(?: 0)?"),
    ("apache-2.0", "asl", r"(?:under|licen[sc]e) (?:the )?asl ?(?:v|version )?2(?: 0)?"),
    ("artistic-2.0", "artistic", r"under (?:the )?artistic ?(?:v|version )?2(?: 0)?"),
    ("bsd", "bsd", r"(?:licen[sc]ed|released|distributed|available|published|provided) under (?:the |a )?bsd"),
    ("bsd-2-clause", "clause", r"(?:bsd 2 clause|2 clause bsd|two clause bsd|bsd two clause)"),
    ("bsd-3-clause", "clause", r"(?:bsd 3 clause|3 clause bsd|three clause bsd|bsd three clause)"),
    ("bsd-4-clause", "clause", r"(?:bsd 4 clause|4 clause bsd|four clause bsd|bsd four clause)"),
    ("bsl-1.0", "boost", r"under (?:the )?boost"),
    ("busl-1.1", "busl", r"busl(?: 1 1)?"),
    ("cc0-1.0", "cc zero", r"cc zero(?: 1 0)?"),
    ("cecill-b", "cecill", r"cecill b"),
    ("cecill-c", "cecill", r"cecill c"),
    ("epl-1.0", "epl", r"epl ?(?:v|version )?1(?: 0)?"),
    ("epl-2.0", "epl", r"epl ?(?:v|version )?2(?: 0)?"),
    ("eupl-1.1", "eupl", r"eupl ?v?1 1"),
    ("eupl-1.2", "eupl", r"eupl ?v?1 2"),
    ("gfdl", "gfdl", r"gfdl(?: 1 [1-3])?"),
    ("gpl-2.0", "gplv2", r"gplv2(?: only| or later)?"),
    ("gpl-3.0", "gplv3", r"gplv3(?: only| or later)?"),
    ("isc", "under", r"under (?:the )?isc"),
    ("lgpl-2.1", "lgplv2", r"lgplv2 1(?: only| or later)?"),
    ("lgpl-2.1", "lesser general", r"(?:gnu )?lesser general public licen[sc]e(?: version| v)? ?2 1"),
    ("lgpl-3.0", "lgplv3", r"lgplv3(?: only| or later)?"),
    ("lgpl-3.0", "lesser general", r"(?:gnu )?lesser general public licen[sc]e(?: version| v)? ?3(?: 0)?"),
    ("mit", "mit", r"(?:licen[sc]ed|released|distributed|available|published|provided) under (?:the )?mit"),
    ("mit", "expat", r"(?:under (?:the )?expat|expat licen[sc]e)"),
    ("mpl", "mpl", r"under (?:the )?mpl"),
    ("mpl-1.1", "mpl", r"(?:under (?:the )?)?mpl ?(?:v|version )?1 1"),
    ("mpl-2.0", "mpl", r"(?:under (?:the )?)?mpl ?(?:v|version )?2(?: 0)?"),
    ("odbl-1.0", "odbl", r"odbl(?: 1 0)?"),
    ("ofl-1.1", "ofl", r"(?:sil ofl|ofl 1 1|under (?:the )?ofl)"),
    ("psf-2.0", "psf", r"psf licen[sc]e"),
    ("sspl-1.0", "sspl", r"sspl(?: ?v?1(?: 0)?)?"),
    ("zlib", "under", r"under (?:the )?zlib"),
]

#: Label, keyword and regular expression of sentences that stand in the licences or their notices.
SENTENCES = [
    ("agpl-3.0", "a copy of the gnu", r"received a copy of the gnu affero general public licen[sc]e"),
    ("apache-1.1", "apache software foundation",
     r"this product includes software developed by the apache software foundation"),
    ("apache-2.0", "in compliance with the license",
     r"you may not use this file except in compliance with the license"),
    ("apache-2.0", "no charge royalty free", r"perpetual worldwide non exclusive no charge royalty free irrevocable"),
    ("bsd", "redistributions of source code", r"redistributions of source code must retain the above copyright notice"),
    ("bsd", "redistributions in binary form",
     r"redistributions in binary form must reproduce the above copyright notice"),
    ("bsd-3-clause", "neither the name", r"neither the names? of (?:\S+ ){1,12}?nor the names of"),
    ("cc0-1.0", "neighboring rights", r"waived all copyright and related or neighboring rights"),
    ("cddl-1.0", "common development", r"subject to the terms of the common development and distribution licen[sc]e"),
    ("epl", "accompanying materials",
     r"this program and the accompanying materials are made available under the terms of the eclipse public licen[sc]e"),
    ("gfdl", "no invariant sections", r"with no invariant sections"),
    ("gpl", "a copy of the gnu", r"received a copy of the gnu general public licen[sc]e"),
    ("gpl", "this program is free software",
     r"this program is free software you can redistribute it and or modify it under the terms of the gnu "
     r"general public licen[sc]e"),
    ("lgpl", "a copy of the gnu", r"received a copy of the gnu lesser general public licen[sc]e"),
    ("lgpl", "this library is free software",
     r"this library is free software you can redistribute it and or modify it under the terms of the gnu "
     r"(?:lesser|library) general public licen[sc]e"),
    ("mit", "substantial portions of the software",
     r"shall be included in all copies or substantial portions of the software"),
    ("mpl", "a copy of the mpl", r"if a copy of the mpl was not distributed with this file"),
    ("mpl-2.0", "this source code form", r"this source code form is subject to the terms of the mozilla public licen[sc]e"),
    ("ms-pl", "you bear the risk", r"the software is licensed as is you bear the risk of using it"),
    ("openssl", "openssl project", r"this product includes software developed by the openssl project"),
    ("php-3.01", "php software", r"this product includes php software freely available from"),
    ("unlicense", "anyone is free to copy",
     r"anyone is free to copy modify publish use compile sell or distribute this software"),
    ("wtfpl", "changing it is allowed", r"verbatim or modified copies of this licen[sc]e document and changing it is allowed"),
    ("zlib", "must not be misrepresented", r"the origin of this software must not be misrepresented"),
    ("zlib", "from any source distribution", r"this notice may not be removed or altered from any source distribution"),
    ("0bsd", "without fee",
     r"permission to use copy modify and(?: or)? distribute this software for any "
     r"purpose with or without fee is hereby granted"),
    ("agpl-3.0", "affero",
     r"affero general public licen[sc]e as published by the free software foundation"
     r"(?: either)?(?: version 3)?"),
    ("apache-2.0", "required by applicable law",
     r"unless required by applicable law or agreed to in writing "
     r"software distributed under the license is distributed on an as is basis"),
    ("artistic-2.0", "standard version",
     r"you are permitted to use the standard version and create and use "
     r"modified versions for any purpose without restriction"),
    ("bsd", "source and binary forms",
     r"redistribution and use in source and binary forms with or without "
     r"modification are permitted"),
    ("bsd-3-clause", "contributors may be used",
     r"nor the names of (?:its |the |other )?contributors may be used "
     r"to endorse or promote products"),
    ("bsd-4-clause", "advertising materials",
     r"all advertising materials mentioning features or use of this "
     r"software must display"),
    ("bsl-1.0", "person or organization",
     r"to any person or organization obtaining a copy of the software and "
     r"accompanying documentation covered by this license"),
    ("gpl-2.0", "free software foundation",
     r"(?:gnu )?general public licen[sc]e as published by the free software "
     r"foundation (?:either )?version 2"),
    ("gpl-3.0", "free software foundation",
     r"(?:gnu )?general public licen[sc]e as published by the free software "
     r"foundation (?:either )?version 3"),
    ("isc", "without fee",
     r"permission to use copy modify and(?: or)? distribute this software for any purpose "
     r"with or without fee is hereby granted provided that the above copyright notice"),
    ("lgpl-2.0", "library general",
     r"(?:gnu )?library general public licen[sc]e as published by the "
     r"free software foundation (?:either )?version 2"),
    ("lgpl-2.1", "lesser general",
     r"(?:gnu )?lesser general public licen[sc]e as published by the free software "
     r"foundation (?:either )?version 2 1"),
    ("lgpl-3.0", "lesser general",
     r"(?:gnu )?lesser general public licen[sc]e as published by the free software "
     r"foundation (?:either )?version 3"),
    ("mit", "to deal in the software", r"to deal in the software without restriction"),
    ("ncsa", "to deal with the software", r"to deal with the software without restriction"),
    ("ofl-1.1", "font software",
     r"to use study copy merge embed modify redistribute and sell modified and "
     r"unmodified copies of the font software"),
    ("postgresql", "written agreement", r"for any purpose without fee and without a written agreement is hereby granted"),
    ("unlicense", "unencumbered", r"this is free and unencumbered software released into the public domain"),
    ("wtfpl", "you want to", r"do what the fuck you want to public licen[sc]e"),
    ("zlib", "altered source versions", r"altered source versions must be plainly marked as such"),
]

#: Also names of software, which often follow the word licence without being its name.
SOFTWARE = frozenset(["json", "openssl", "postgresql", "ruby", "vim", "w3c", "x11"])

#: How a licence is referred to, most telling first: priority, and what surrounds its name or tag.
GRANT = (r"(?:licen[sc]ed|released|distributed|available|published|provided) under "
         r"(?:the )?(?:terms (?:and conditions )?of )?(?:the |a |an )?{name}")
FORMS = [("tag", 100, r"spdx licen[sc]e identifier {tag}"),
         # A further licence of an expression such as "mit or apache 2 0"; the group is where it stands.
         ("further tag", 100, r"spdx licen[sc]e identifier (?:\S+ ){{1,12}}?(?:or|and|with) ({tag})"),
         ("address", 90, r"(?:opensource org licenses?|spdx org licenses) {tag}"),
         ("field", 85, r"licen[sc]e {tag}(?! licen[sc]e)"),
         ("grant", 80, GRANT),
         ("name", 60, "{name}")]
ADDRESS_PRIORITY = 90
SENTENCE_PRIORITY = 85
SHORT_PRIORITY = 70
PHRASE_PRIORITY = 50


class Rule(NamedTuple):
    label: str
    form: str
    priority: int
    keyword: bytes
    pattern: re.Pattern[bytes]


class Detection(NamedTuple):
    """A signature in a text; ``start`` and ``end`` are places in its spaced words."""

    label: str
    form: str
    priority: int
    start: int
    end: int


def rules() -> list[Rule]:
    """All signature rules, sentences first, then the other forms by how telling they are."""
    made = {}
    for form, priority, signatures in (("sentence", SENTENCE_PRIORITY, SENTENCES),
                                       ("address", ADDRESS_PRIORITY, ADDRESSES),
                                       ("short", SHORT_PRIORITY, SHORT_FORMS)):
        for label, keyword, signature in signatures:
            pattern = f" {signature}(?= )".encode()
            made[pattern] = Rule(label, form, priority, keyword.encode(), re.compile(pattern))
    for form, priority, frame in FORMS:
        for label, keyword, name in LICENSES:
            tag = re.sub("[^0-9a-z]+", " ", label)
            if form == "field" and label in SOFTWARE:
                continue
            needs = {"address": " org license", "tag": " identifier", "further tag": " identifier", "field": f"e {tag}"}.get(form, keyword)
            pattern = " " + frame.format(name=f"(?:{name})", tag=tag) + "(?= )"
            made.setdefault(pattern, Rule(label, form, priority, needs.encode(), re.compile(pattern.encode())))
    return list(made.values())


def places(spaced: bytes, phrase: bytes) -> list[int]:
    """Where the words of ``phrase`` stand in a row in ``spaced``."""
    found, at = [], spaced.find(phrase)
    while at >= 0:
        found.append(at)
        at = spaced.find(phrase, at + 1)
    return found


class Scanner:
    """The rules grouped by keyword, so that a text is searched once for each keyword."""

    def __init__(self) -> None:
        self.by_keyword: dict[bytes, list[Rule]] = {}
        for rule in rules():
            self.by_keyword.setdefault(rule.keyword, []).append(rule)
        self.phrases = [(f" {phrase} ".encode(), label) for phrase, label in PHRASES.items()]

    def scan(self, spaced: bytes) -> tuple[list[Detection], list[Detection]]:
        """The places of the phrases, and the detections that remain of phrases and signatures.

        ``spaced`` is a text's words, each between single spaces.
        """
        base = [Detection(label, "phrase", PHRASE_PRIORITY, at, at + len(phrase) - 1)
                for phrase, label in self.phrases for at in places(spaced, phrase)]
        found = list(base)
        for keyword, its_rules in self.by_keyword.items():
            if keyword in spaced:
                found += [Detection(rule.label, rule.form, rule.priority, *match.span(match.lastindex or 0))
                          for rule in its_rules for match in rule.pattern.finditer(spaced)]
        return base, outermost(found)


def outermost(found: list[Detection]) -> list[Detection]:
    """Without detections that lie inside one of the same or a higher priority, in text order.

    By start, and longest first, a detection lies inside an earlier one exactly if one of those
    reaches as far; so it is enough to remember the farthest end for each priority.
    """
    reach: dict[int, int] = {}
    kept = []
    for one in sorted(found, key=lambda d: (d.start, -d.end, -d.priority)):
        if all(end < one.end for priority, end in reach.items() if priority >= one.priority):
            kept.append(one)
        reach[one.priority] = max(one.end, reach.get(one.priority, 0))
    return kept


def license_notices(docs: DataFrame) -> DataFrame:
    """Licence notices in every whole text.

    ``doc_id, n_words, n_base`` (places of the base phrases), ``first_word, last_word`` (first and
    last of these places, in words from 0), ``base_labels, labels`` (distinct, sorted, joined by
    commas; ``labels`` has those of the signature rules too), ``score`` (the most telling signature,
    0 without any) and ``notices``, the detections with their places. Null texts count as empty.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner()
        for batch in batches:
            rows = []
            for text in as_bytes(batch["text"]):
                words = text.translate(WORDS_ONLY).split()
                spaced = b" %s " % b" ".join(words)
                base, found = scanner.scan(spaced)
                starts = [one.start for one in base]
                spaces = np.flatnonzero(np.frombuffer(spaced, np.uint8) == ord(" ")) if found else []

                def word_at(place: int) -> int:
                    return int(np.searchsorted(spaces, place))

                base_labels = {one.label for one in base}
                rows.append({
                    "n_words": len(words), "n_base": len(base),
                    "first_word": word_at(min(starts)) if starts else None,
                    "last_word": word_at(max(starts)) if starts else None,
                    "base_labels": ",".join(sorted(base_labels)),
                    "labels": ",".join(sorted(base_labels | {one.label for one in found})),
                    "score": max((one.priority for one in found), default=0) / 100,
                    "notices": [{"label": one.label, "form": one.form,
                                 "word": word_at(one.start),
                                 "words": word_at(one.end) - word_at(one.start)} for one in found]})
            columns = pa.RecordBatch.from_pylist(rows, schema=pa.schema([
                ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()),
                ("last_word", pa.int64()), ("base_labels", pa.string()), ("labels", pa.string()),
                ("score", pa.float64()), ("notices", pa.list_(pa.struct([
                    ("label", pa.string()), ("form", pa.string()), ("word", pa.int64()),
                    ("words", pa.int64())])))]))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns.columns],
                                             names=["doc_id", *columns.schema.names])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {kind}, n_words long, n_base long, first_word long, last_word long, "
              "base_labels string, labels string, score double, "
              "notices array<struct<label: string, form: string, word: long, words: long>>")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence notices of every document."""
    return license_notices(read_table(spark, tables_dir, "documents"))
