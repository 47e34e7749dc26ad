"""Licence sentences in odd surroundings, and full notices as sequences."""

from sheetsmith.llm.license_scan import SENTENCES, scan_licenses

MIT = "\n".join(SENTENCES[x][0] for x in ("mit-name", "mit-grant", "mit-notice"))
TEXTS = [None, "", "Some text.\nLicensed under CC BY-NC 4.0.", "we like the MIT License a lot.", MIT, "LICENSED under  the\tApache License, Version 2.0",
         "é.\nReleased under the MIT License.\nText. This work is licensed under the GNU General Public License, version 3.", "x " * 9000 + ".\nMIT License",
         "Words.\n\n" + SENTENCES["mit-notice"][0].replace(" and ", "\nand ") + "\nThe end."]
EXPECTED = [[], [], ["CC-BY-NC-4.0"], [], ["MIT"], ["Apache-2.0"], ["MIT", "GPL-3.0"], ["MIT"], ["MIT"]]


def test_licences_and_offsets(spark):
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(TEXTS)], "doc_id bigint, text string, matches int")
    rows = {r.doc_id: r for r in scan_licenses(docs).collect()}
    assert [rows[i].licences for i in range(len(TEXTS))] == EXPECTED
    assert len(rows[4].matches) == 1 and rows[4].matches[0].end == len(MIT)
    m = rows[6].matches[0]
    assert TEXTS[6].encode()[m.start:m.end].decode() == "Released under the MIT License."
    assert scan_licenses(docs.limit(0)).count() == 0


def test_documents_naming_a_licence(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    found = scan_licenses(docs).filter("size(licences) > 0").count()
    assert found == docs.filter("text rlike 'icensed under |Released under the MIT'").count() > 0


def test_usual_notices(spark):
    bsd = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
    neither = """
3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""
    isc = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies."""
    expected = {"This project is licensed under the MIT License - see the LICENSE file for details.": "MIT",
                "This project is licensed under the MIT License - see the [LICENSE.md](LICENSE.md) file for details": "MIT",
                "This software is released under the GNU Lesser General Public License v2.1.": "LGPL-2.1", "Licensed under the AGPL-3.0.": "AGPL-3.0",
                "// SPDX-License-Identifier: EPL-2.0": "EPL-2.0", "This work is licensed under CC0 1.0 Universal.": "CC0-1.0",
                "This work is licensed under a Creative Commons Attribution-ShareAlike 2.5 Generic License.": "CC-BY-SA-2.5",
                isc: "ISC", bsd: "BSD-2-Clause", bsd + neither: "BSD-3-Clause"}
    docs = spark.createDataFrame(list(enumerate(expected)), "doc_id bigint, text string")
    assert [r.licences for r in scan_licenses(docs).orderBy("doc_id").collect()] == [[x] for x in expected.values()]
