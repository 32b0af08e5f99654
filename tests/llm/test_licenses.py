"""License notices in made-up texts."""

import textwrap

import pytest

from cellar.llm.licenses import TEMPLATES, match_license, notices, scan_licenses


@pytest.mark.parametrize("name,notice", [(n, t) for n, notices in TEMPLATES.items() for t in notices])
def test_every_notice_is_its_own(name, notice):
    assert match_license(notice)[0] == name


def test_wording_decides():
    assert match_license("This program is licensed under the GNU General Public License, version 2.")[0] == "GPL-2.0"
    assert match_license("Licensed under the Apache License, Version 1.1.") is None
    assert match_license("He lost his driving license in May.") is None
    name, saved, missing, added = match_license("Source code released under the MIT License.")
    assert (name, missing) == ("MIT", []) and saved > 0


@pytest.mark.parametrize("name,notice", [(n, t) for n, notices in TEMPLATES.items() for t in notices])
def test_notices_may_run_over_lines(name, notice):
    lines = "\n".join(f"    # {line}" for line in textwrap.wrap(notice, 40))
    text = f"Some words of the work before.\n{lines}\nThe software goes on here, with other words."
    assert [n[1] for n in notices(text)] == [name]


def test_usual_file_headers():
    header = ("/* This file is part of a made-up tool.\n *\n * This program is free software; you can redistribute it and/or modify\n"
              " * it under the terms of the GNU General Public License as published by\n * the Free Software Foundation, either "
              "version 3 of the License, or\n * (at your option) any later version.\n */\n// SPDX-License-Identifier: GPL-3.0-or-later\n")
    assert {n[1] for n in notices(header)} == {"GPL-3.0"}
    assert [n[1] for n in notices("Photo: Creative Commons Attribution 4.0 International")] == ["CC-BY-4.0"]


def test_bsd_licenses_differ_by_their_clauses():
    grant = ("Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided that "
             "the following conditions are met:\n#\n# 1. Redistributions of source code must retain this notice.\n\n")
    adverts = "# 3. All advertising materials mentioning features of this software must say so.\n\n"
    names = "# 3. Neither the name of the holder nor others may be used to endorse\n# or promote products.\n\n"
    end = "# THIS SOFTWARE IS PROVIDED AS IS.\n\n"
    found = lambda text: [n[1] for n in notices(text)]
    assert found(grant + end) == ["BSD-2-Clause"] == found(grant + end + "We endorse or promote nothing.")
    assert found(grant + names + end) == ["BSD-3-Clause"] == found("Licensed under the BSD 3-Clause License.")
    assert found(grant + adverts + names + end) == ["BSD-4-Clause"]
    assert found(grant + end + grant + names + end) == ["BSD-2-Clause", "BSD-3-Clause"]


def test_every_notice_of_a_block_is_told():
    both = "Licensed under the Apache License, Version 2.0. Released under the MIT License. All rights reserved."
    assert [n[1] for n in notices(both)] == ["Apache-2.0", "MIT", "LicenseRef-all-rights-reserved"]
    many = "A license is a license. " * 60 + both + " No license. " * 60 + both
    found = list(notices(many))
    assert [n[1] for n in found] == 2 * ["Apache-2.0", "MIT", "LicenseRef-all-rights-reserved"]
    assert many[found[1][0]:].startswith("Released under the MIT")


def test_odd_rows(spark):
    long = "words " * 30_000 + "\nAll rights reserved.\n" + "more " * 30_000 + "Released under the MIT License."
    rows = [(1, None), (2, ""), (3, long), (4, "All rights reserved."), (4, "All rights reserved."),
            (None, "nothing here")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as license")
    found = sorted((r["doc_id"], r["license"]) for r in scan_licenses(docs).collect())
    reserved = "LicenseRef-all-rights-reserved"
    assert found == [(3, reserved), (3, "MIT"), (4, reserved), (4, reserved)]
    assert scan_licenses(docs.limit(0)).collect() == []
