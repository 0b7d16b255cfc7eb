"""Licence statements by sentence sequences."""

from __future__ import annotations

from shelfwise.llm.licences import RULES, SENTENCES, SentenceRules, find_licences

MIT = f"{SENTENCES['mit-grant']}\n\n{SENTENCES['mit-notice']}".replace(" to ", "\n  to ")


def names(text: str) -> list[str]:
    return [licence for licence, _, _ in SentenceRules(SENTENCES, RULES).licences(text)]


def test_statements_are_found_where_they_stand():
    text = "Some words\nReleased under the MIT License.\nMore, all rights reserved by law. ALL RIGHTS RESERVED."
    found = SentenceRules(SENTENCES, RULES).licences(text)
    assert [(licence, text[s:e]) for licence, s, e in found] == [
        ("MIT", "Released under the MIT License"), ("LicenseRef-all-rights-reserved", "ALL RIGHTS RESERVED")]


def test_rules_need_their_sentences_in_order():
    assert names(MIT) == ["MIT"]
    assert names("\n\n".join(reversed(MIT.split("\n\n")))) == []
    whole = " ".join(SENTENCES[n] for n in ("apache-use", "apache-copy", "apache-as-is"))
    assert names(whole) == ["Apache-2.0"]
    assert all(names(SENTENCES[rule[0]]) == [licence] for rule, licence in RULES.items() if len(rule) == 1)


def test_notices_of_other_common_licences():
    bsd = [SENTENCES[n].replace("{name}", "Example Works, Inc") for n in ("bsd-use", "bsd-source", "bsd-binary", "bsd-name")]
    assert names("Copyright 2020 Example. All rights reserved.\n\n" + "\n * ".join(bsd[:3])) == ["BSD-2-Clause"]
    assert names("Copyright 2020 Example. All rights reserved.\n\n" + "\n3. ".join(bsd)) == ["BSD-3-Clause"]
    free = "This library is free software; you can redistribute it and/or\nmodify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."
    assert names(free) == ["LGPL-2.1-or-later"]
    assert names(free.replace("Lesser", "Affero").replace("2.1", "3")) == ["AGPL-3.0-or-later"]
    assert names(free.replace("Lesser ", "").replace("2.1", "2")) == ["GPL-2.0-or-later"]
    for notice, licence in (("isc", "ISC"), ("mpl2", "MPL-2.0"), ("cc0", "CC0-1.0"), ("unlicense", "Unlicense")):
        assert names(SENTENCES[notice]) == [licence]
    assert names("Licensed under CC BY-SA 4.0.") == ["CC-BY-SA-4.0"]


def test_sentences_begin_after_spaces_and_comment_marks():
    for before in ("  ", "\t", "x\n    ", "   # ", "//  ", "-- ", ";; ", "<!-- ", " *   ", "2020 Example.  ", "2020 Example.\t", "x = 1  # "):
        assert names(f"{before}Licensed under the MIT License.") == ["MIT"], before
    for before in ("It is ", "It is  ", "not-", "either - "):
        assert names(f"{before}Licensed under the MIT License.") == [], before


def test_names_of_any_words():
    bsd = [SENTENCES[n] for n in ("bsd-use", "bsd-source", "bsd-binary", "bsd-name")]
    for name in ("the Xiph.org Foundation", "Example Works, Inc. and its partners", "the " + "very " * 50 + "long name"):
        assert names("\n".join(bsd).replace("{name}", name)) == ["BSD-3-Clause"], name
    assert names("To the extent possible under law, A. Uthor has waived all copyright and related or neighboring rights to This Work v1.2. More.") == ["CC0-1.0"]


def test_spdx_lines_titles_and_notices_that_go_on():
    assert names("// SPDX-License-Identifier: MIT\nint x;") == ["MIT"]
    assert names("# SPDX-License-Identifier: (Apache-2.0 OR GPL-2.0+) AND BSD-3-Clause") == ["Apache-2.0", "GPL-2.0+", "BSD-3-Clause"]
    assert names("/* SPDX-License-Identifier: GPL-2.0-only WITH Linux-syscall-note */") == ["GPL-2.0-only"]
    assert names("This project is licensed under the MIT License - see the LICENSE file for details.") == ["MIT"]
    assert names("                                 Apache License\n                           Version 2.0, January 2004\n   http://x") == ["Apache-2.0"]
    assert names("                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n\n Copyright") == ["GPL-3.0-only"]
    assert names("This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.") == ["CC-BY-SA-3.0"]
    assert names("Licensed under CC BY 2.5.") == ["CC-BY-2.5"]
    assert names("Licensed under the MIT License agreement.") == []


def test_long_texts_are_scanned_whole():
    text = "word " * 400_000 + "\nLicensed under " * 3000 + "\n" + MIT
    assert names(text) == ["MIT"]


def test_tables_with_odd_rows(spark):
    rows = [(1, "x\nLicensed under CC BY-NC 4.0.", "a")] * 2 + [(2, None, "a"), (None, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, licences string")
    found = [r["licences"] for r in find_licences(docs).collect()]
    assert sorted(found) == [[], [], ["CC-BY-NC-4.0"], ["CC-BY-NC-4.0"]]
    assert find_licences(docs.where("false")).count() == 0
