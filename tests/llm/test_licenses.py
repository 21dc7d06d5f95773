import re
from itertools import product
from re import _parser as regex

import pytest

from made_up import documents
from fleetstream.llm.licenses import LICENSES, PHRASES, Scanner, license_notices, rules
from fleetstream.llm.text import WORDS_ONLY
from fleetstream.sources.tables import read_table


def base(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words))
              if words[i:i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in places]
    return (len(words), len(places), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in places})))


def check(docs):
    texts = {(r.doc_id, len(r.text or "")): r.text for r in docs.collect()}
    rows = license_notices(docs).collect()
    got = sorted([(r.doc_id, *r[1:6]) for r in rows], key=str)
    assert got == sorted([(r.doc_id, *base(r.text)) for r in docs.collect()], key=str) and texts
    for r in rows:
        labels = set(filter(None, r.labels.split(",")))
        assert set(filter(None, r.base_labels.split(","))) <= labels and 0 <= r.score <= 1
        assert (r.score > 0) == bool(r.notices)


def test_base_phrases_match_plain_search(spark, data_dir, odd_docs, no_docs):
    check(read_table(spark, f"{data_dir}/sf0.01", "documents"))
    check(odd_docs)
    assert license_notices(no_docs).count() == 0


def labels(spark, *texts):
    docs = documents(spark, [(i, text, None, None) for i, text in enumerate(texts)])
    return [r.labels for r in sorted(license_notices(docs).collect())]


def test_signatures(spark):
    assert labels(
        spark, "SPDX-License-Identifier: BSD-3-Clause", "Licensed under the Apache License, Version 2.0",
        "under CC BY-NC-SA 4.0.", "the GNU Lesser General Public License version 2.1 or later",
        "MIT License, mit license", "in the public domain", "cc by", "no licence at all",
        "https://opensource.org/licenses/MPL-2.0") == [
        "bsd-3-clause", "apache,apache-2.0", "cc-by,cc-by-nc-sa", "lgpl-2.1", "mit", "public-domain",
        "cc-by", "", "mpl-2.0"]


def test_notices_without_a_version_fields_and_sentences(spark):
    assert labels(
        spark, "Licensed under the GPL.", "under the LGPL", "License: MIT", '{"license": "MIT", "main": "x"}',
        "GPL version 2", "Permission is granted to deal in the Software without restriction, including",
        "the GNU General Public License as published by the Free Software Foundation; either version 3 of",
        "License: BSD-3-Clause", "MIT License. Ruby 3", "Mozilla Public License") == [
        "gpl", "lgpl", "mit", "mit", "gpl-2.0", "mit", "gpl,gpl-3.0", "bsd-3-clause", "mit", "mpl"]


def test_a_detection_inside_another_is_dropped(spark):
    docs = documents(spark, [(1, "Distributed under the terms of the MIT License. Apache License 2.0", None, None)])
    notices = license_notices(docs).first().notices
    assert [(n.label, n.form, n.word, n.words) for n in notices] == [
        ("mit", "grant", 0, 8), ("apache-2.0", "name", 8, 4)]


def test_keywords_gate_no_match():
    names = {name: keyword for _, keyword, name in LICENSES}
    assert len(rules()) > 200
    for name, keyword in names.items():
        if "gpl" not in keyword and "(" not in name and "?" not in name and "[" not in name:
            assert keyword in name


def variants(parsed):
    """Every text that a parsed pattern of letters, choices and optional parts matches."""
    parts = []
    for kind, value in parsed:
        name = str(kind)
        if name == "LITERAL":
            parts.append([chr(value)])
        elif name == "IN":
            parts.append([chr(c) for k, v in value for c in (
                [v] if str(k) == "LITERAL" else range(v[0], v[1] + 1) if str(k) == "RANGE" else b"#")])
        elif name == "BRANCH":
            parts.append([text for branch in value[1] for text in variants(branch)])
        elif name == "SUBPATTERN":
            parts.append(variants(value[-1]))
        elif name in ("MAX_REPEAT", "MIN_REPEAT"):
            least, most, repeated = value
            parts.append([text * least for text in variants(repeated)] if least else ["", *variants(repeated)])
            assert least or most == 1
        else:
            assert name in ("ASSERT", "ASSERT_NOT")
    return ["".join(choice) for choice in product(*parts)]


def test_every_variant_of_a_signature_contains_its_keyword():
    for rule in rules():
        keyword = rule.keyword.decode()
        assert all(keyword in text for text in variants(regex.parse(rule.pattern.pattern.decode()))), rule


@pytest.mark.parametrize("text, labels", [
    ("SPDX-License-Identifier: MIT OR Apache-2.0", "apache-2.0,mit"),
    ("SPDX-License-Identifier: (GPL-2.0 WITH Classpath-exception-2.0) OR (MIT AND BSD-3-Clause)",
     "bsd-3-clause,gpl-2.0,mit"),
    ("Licensed under Apache 2.0", "apache-2.0"),
    ("Released under MIT", "mit"),
    ("Licensed under the MPL 2.0", "mpl-2.0"),
    ("BSD-3-Clause", "bsd-3-clause"),
    ("http://www.apache.org/licenses/LICENSE-2.0", "apache-2.0"),
    ("https://creativecommons.org/licenses/by-sa/4.0/", "cc-by-sa"),
    ("GNU Lesser General Public License version 2.1", "lgpl-2.1"),
    ("Listed under the heading of things that last, with or without a fee", "")])
def test_common_notices(text, labels):
    base, found = Scanner().scan(b" %s " % b" ".join(text.encode().translate(WORDS_ONLY).split()))
    assert ",".join(sorted({one.label for one in [*base, *found]})) == labels


def test_addresses_in_the_singular(spark):
    assert labels(spark, "https://opensource.org/license/mit", "https://spdx.org/licenses/ISC.html") == ["mit", "isc"]


def test_a_very_long_text_full_of_notices(spark):
    row = license_notices(documents(spark, [(1, "MIT License. " * 100_000, None, None)])).first()
    assert (row.n_words, row.n_base, row.first_word, row.last_word) == (200_000, 100_000, 0, 199_998)
    assert [n.word for n in row.notices] == list(range(0, 200_000, 2))
