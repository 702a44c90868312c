"""Licence files and headers as they stand in real source trees, wrapped and commented; the names in them are made up."""

import pytest
from pyspark.sql import functions as F

from ledgerline.llm.license_scan import notice, scan_licenses

MIT = """MIT License

Copyright (c) 2021 Some Person

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE.
"""
GNU = """/*
 * This program is free software; you can redistribute it and/or modify
 * it under the terms of the GNU {kind}General Public License as published by
 * the Free Software Foundation; either version {version} of the License, or
 * (at your option) any later version.
 *
 * This program is distributed in the hope that it will be useful,
 * but WITHOUT ANY WARRANTY; without even the implied warranty of
 * MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
 * GNU {kind}General Public License for more details.
 */
int main(void) {{ return 0; }}
"""
BSD = """# Redistribution and use in source and binary forms, with or without
# modification, are permitted provided that the following conditions are met:
#
# 1. Redistributions of source code must retain the above copyright notice,
#    this list of conditions and the following disclaimer.
# 2. Redistributions in binary form must reproduce the above copyright notice,
#    this list of conditions and the following disclaimer in the documentation
#    and/or other materials provided with the distribution.
"""
THIRD = """# 3. Neither the name of the copyright holder nor the names of its contributors
#    may be used to endorse or promote products derived from this software
#    without specific prior written permission.
"""


def test_a_wrapped_licence_file_covers_its_directory(spark):
    files = spark.createDataFrame([(1, "a/LICENSE", MIT), (2, "a/b/x.py", "print()")], "doc_id int, path string, text string")
    assert {r.doc_id: (r.license, r.inherited_from) for r in scan_licenses(files).collect()} == {1: ("MIT", None), 2: ("MIT", "a")}


@pytest.mark.parametrize("whole", [False, True])
def test_headers_name_the_right_version(spark, whole):
    gnu = lambda kind, version: GNU.format(kind=kind, version=version)
    texts = {
        gnu("", "2"): "GPL-2.0",
        gnu("", "3"): "GPL-3.0",
        gnu("Affero ", "3"): "AGPL-3.0",
        gnu("Lesser ", "2.1"): "LGPL-2.1",
        BSD + "import os\n": "BSD-2-Clause",
        BSD + THIRD + "import os\n": "BSD-3-Clause",
        "This program is free software; you can redistribute it and/or modify": None,
    }
    found = spark.createDataFrame([(t,) for t in texts], "text string").select("text", notice(F.col("text"), F.lit(whole))["license"]).collect()
    assert {r[0]: r[1] for r in found} == texts
