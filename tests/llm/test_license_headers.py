"""Licence headers as real files carry them. The files around them are made up for the tests."""

from __future__ import annotations

import pytest

from loadstar.llm.license_scan import Matcher

GNU = """/*
 * sort.c - sorts things
 *
 * This {what} is free software{mark} you can redistribute it and/or
 * modify it under the terms of the {name} as published by
 * the Free Software Foundation{comma} either version {version} of the License, or
 * (at your option) any later version.
 *
 * This {what} is distributed in the hope that it will be useful,
 * but WITHOUT ANY WARRANTY; without even the implied warranty of
 * MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.
 */
int main() {{ return 0; }}
"""


def gnu(name, version, what="program", mark=";", comma=";"):
    return GNU.format(name=name, version=version, what=what, mark=mark, comma=comma)


HEADERS = [
    ("GPL-2.0", gnu("GNU General Public License", 2)),
    ("GPL-3.0", gnu("GNU General Public License", 3, mark=":", comma=",")),
    ("LGPL-2.1", gnu("GNU Lesser General Public\n * License", "2.1", "library")),
    ("AGPL-3.0", gnu("GNU Affero General Public License", 3, mark=":", comma=",")),
    ("GPL-2.0", "# This program is free software; you can redistribute it and/or modify\n# it under the terms of the GNU "
                "General Public License version 2 as\n# published by the Free Software Foundation.\nx = 1\n"),
    ("MPL-2.0", "/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the "
                "MPL was not distributed with this\n * file, You can obtain one at http://mozilla.org/MPL/2.0/. */\nvar a;\n"),
    ("Apache-2.0", "# Licensed to the Apache Software Foundation (ASF) under one or more\n# contributor license agreements.  "
                   "See the NOTICE file distributed with\n# this work for additional information regarding copyright ownership."
                   "\n# The ASF licenses this file to You under the Apache License, Version 2.0\n# (the \"License\"); you may not "
                   "use this file except in compliance with\n# the License.  You may obtain a copy of the License at\n#\n#    "
                   "http://www.apache.org/licenses/LICENSE-2.0\n#\nimport os\n"),
    ("BSD", "// Copyright 2009 The Authors. All rights reserved.\n// Use of this source code is governed by a BSD-style\n"
            "// license that can be found in the LICENSE file.\npackage main\n"),
    ("GPL-2.0 WITH Linux-syscall-note", "/* SPDX-License-Identifier: GPL-2.0 WITH Linux-syscall-note */\nint x;\n"),
    ("MIT OR Apache-2.0", "// SPDX-License-Identifier: MIT OR Apache-2.0\nfn main() {}\n"),
    ("(MIT AND ISC) OR Zlib", "<!-- SPDX-License-Identifier: (MIT AND ISC) OR Zlib -->\n"),
    ("MIT", "# SPDX-License-Identifier: MIT\n# Some parts follow the GNU GPL version 2.\n"),
    (None, "This tool is not released under the MIT License.\n"),
    (None, "This tool is not licensed under the\nGNU General Public License, version 3, nor free.\n"),
    ("Apache-2.0", "This tool is not covered by the MIT License. \nLicensed under the Apache License, Version 2.0\n"),
    (None, "SPDX-License-Identifier: see below\n"),
    (None, "A driving license is needed to rent a car.\n"),
]


@pytest.fixture(scope="module")
def matcher():
    return Matcher()


@pytest.mark.parametrize("licence,text", HEADERS)
def test_headers_name_their_licence(matcher, licence, text):
    found = matcher.text(text)
    assert (found and found[2]) == licence


def test_full_texts_are_still_found(matcher):
    from loadstar.llm.license_scan import TEXTS
    for path in TEXTS.glob("*.txt"):
        assert matcher.text(path.read_text())[2] == path.stem
