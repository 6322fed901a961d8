"""Licences stated in texts, recognised sentence by sentence.

Sentences are brought to a normal form and looked up in a table of known licence
sentences.  What a text says is then a sequence of sentence names, against which
ordered rules are matched: a rule's sentences must follow each other with nothing
but clause numbers between them, and those it takes are gone for later rules.  So the three clauses of one licence
are not also read as the two clauses of another.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# GNU licences: their identifier, name, and versions with the dates in their headings.
GNU = [("GPL", "General Public License", {"2.0": "June 1991", "3.0": "29 June 2007"}),
       ("LGPL", "Lesser General Public License", {"2.1": "February 1999", "3.0": "29 June 2007"}),
       ("AGPL", "Affero General Public License", {"3.0": "19 November 2007"})]


def _gnu_sentences() -> list[tuple[str, str]]:
    """Notices of the GNU licences.  Some end the sentence before the version, some don't."""
    found = []
    for short, name, versions in GNU:
        modify, published = "you can redistribute it and/or modify it under the terms of", "as published by the Free Software Foundation"
        terms = f"{modify} the GNU {name} {published}"
        found.append((f"{short.lower()}-terms", f"{terms};"))
        for version, date in versions.items():
            key, number = f"{short.lower()}-{version.removesuffix('.0')}", version.removesuffix(".0")
            later = f"either version {number} of the License, or (at your option) any later version."
            found += [
                *[(f"{key}-named", f"{start} the GNU {name}{comma} version {number}{only}.")
                  for start in ("This work is licensed under", "This program is licensed under", "Licensed under")
                  for comma in (",", "") for only in ("", " only")],
                *[(f"{key}-named", f"{modify} the GNU {name} version {number}{only} {published}.") for only in ("", " only")],
                (f"{key}-named", f"SPDX-License-Identifier: {short}-{version}"),
                (f"{key}-named", f"SPDX-License-Identifier: {short}-{version}-only"),
                (f"{key}-later", f"SPDX-License-Identifier: {short}-{version}-or-later"),
                (f"{key}-later", f"{terms}, {later}"),
                (f"gnu-{number}-later", later),
                (f"gnu-{number}-alone", f"version {number} of the License."),
                (f"{key}-named", f"GNU {name} Version {number}, {date}")]
    return found


def _gnu_rules() -> list[tuple[str, list[str]]]:
    rules = []
    for short, _, versions in GNU:
        for version in reversed(versions):
            number, name = version.removesuffix(".0"), short.lower()
            rules += [(f"{short}-{version}-or-later", [f"{name}-{number}-later"]),
                      (f"{short}-{version}-or-later", [f"{name}-terms", f"gnu-{number}-later"]),
                      (f"{short}-{version}-only", [f"{name}-terms", f"gnu-{number}-alone"]),
                      (f"{short}-{version}-only", [f"{name}-{number}-named"])]
    return rules


# Known sentences by name. Several sentences may share a name.
SENTENCES = [
    ("mit-named", "Released under the MIT License."),
    ("mit-named", "Licensed under the MIT License."),
    ("mit-named", "This project is licensed under the MIT License."),
    ("mit-named", "SPDX-License-Identifier: MIT"),
    ("mit-grant", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
     "and associated documentation files (the \"Software\"), to deal in the Software without restriction, "
     "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
     "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
     "subject to the following conditions:"),
    ("mit-notice", "The above copyright notice and this permission notice shall be included in all copies or "
     "substantial portions of the Software."),
    ("apache-2-named", "Licensed under the Apache License, Version 2.0."),
    ("apache-2-named", "Licensed under the Apache License, Version 2.0 (the \"License\");"),
    ("apache-2-named", "SPDX-License-Identifier: Apache-2.0"),
    ("apache-comply", "you may not use this file except in compliance with the License."),
    ("apache-copy", "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    *_gnu_sentences(),
    ("mpl-2-named", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("mpl-2-named", "Licensed under the Mozilla Public License, Version 2.0."),
    ("mpl-2-named", "SPDX-License-Identifier: MPL-2.0"),
    *[("isc-grant", f"Permission to use, copy, modify, {also} distribute this software for any purpose with or without "
       "fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.")
      for also in ("and", "and/or")],
    ("isc-named", "Licensed under the ISC License."),
    ("isc-named", "SPDX-License-Identifier: ISC"),
    ("bsd-3-named", "SPDX-License-Identifier: BSD-3-Clause"),
    ("bsd-2-named", "SPDX-License-Identifier: BSD-2-Clause"),
    ("bsd-grant", "Redistribution and use in source and binary forms, with or without modification, are permitted "
     "provided that the following conditions are met:"),
    ("bsd-source", "Redistributions of source code must retain the above copyright notice, this list of "
     "conditions and the following disclaimer."),
    ("bsd-binary", "Redistributions in binary form must reproduce the above copyright notice, this list of "
     "conditions and the following disclaimer in the documentation and/or other materials provided with the "
     "distribution."),
    ("bsd-advertising", "All advertising materials mentioning features or use of this software must display the "
     "following acknowledgement:"),
    ("bsd-acknowledgement", "This product includes software developed by the copyright holder."),
    *[("bsd-endorse", f"{names} be used to endorse or promote products derived from this software without specific "
       "prior written permission.")
      for names in ("Neither the name of the copyright holder nor the names of its contributors may",
                    "Neither the name of the copyright holder nor the names of their contributors may",
                    "Neither the name of the copyright holder nor the names of any contributors may",
                    "Neither the name of the copyright holder nor the names of contributors may",
                    "The name of the author may not", "The names of its contributors may not")],
    ("cc-by-named", "Licensed under CC BY 4.0."),
    ("cc-by-named", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("cc-by-sa-named", "Licensed under CC BY-SA 4.0."),
    ("cc-by-nc-named", "Licensed under CC BY-NC 4.0."),
    ("cc-by-nc-named", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 "
     "International License."),
    ("cc0-named", "Licensed under CC0 1.0."),
    ("cc0-named", "CC0 1.0 Universal"),
    ("cc0-named", "SPDX-License-Identifier: CC0-1.0"),
    *[("cc0-named", f"To the extent possible under law, the {who} all copyright and related {also} neighboring rights to "
       f"this {what}.")
      for who in ("author has waived", "author(s) have dedicated") for also in ("and", "or")
      for what in ("work", "software to the public domain worldwide")],
]

# Licence and the names of its sentences in order; earlier rules come first.
RULES = [
    ("BSD-4-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-acknowledgement", "bsd-endorse"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("BSD-3-Clause", ["bsd-3-named"]),
    ("BSD-2-Clause", ["bsd-2-named"]),
    ("Apache-2.0", ["apache-2-named", "apache-comply", "apache-copy"]),
    ("Apache-2.0", ["apache-2-named"]),
    ("MIT", ["mit-named", "mit-grant", "mit-notice"]),
    ("MIT", ["mit-grant", "mit-notice"]),
    ("MIT", ["mit-named"]),
    ("ISC", ["isc-grant"]),
    ("ISC", ["isc-named"]),
    *_gnu_rules(),
    ("MPL-2.0", ["mpl-2-named"]),
    ("CC-BY-4.0", ["cc-by-named"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-named"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-named"]),
    ("CC0-1.0", ["cc0-named"]),
]

# Every licence has a known sentence with one of these; a text with none of them needs no look-up.
MARKS = ("licen", "permi", "redistribut", "cc0", "possible under law")
# An unknown sentence holding this may state a licence that no rule covers.
LICENCE_MARK = "licen"
UNKNOWN = "?"

# Neither the colon of an SPDX tag nor the stop of "v. 2.0" ends a sentence.
_SENTENCE_END = r"(?<=[.:;!?])(?<!(?i:-Identifier:))(?<!\b[vV]\.)\s+"
# Names like "Example Inc." would end a sentence, so holders' names are replaced.
_HOLDERS = [
    (r"(?is)\bneither[^a-z0-9]+the[^a-z0-9]+names?[^a-z0-9]+of\b.{1,200}?\bnor[^a-z0-9]+the[^a-z0-9]+names?[^a-z0-9]+of\b",
     "Neither the name of the copyright holder nor the names of"),
    (r"(?is)\bthis[^a-z0-9]+product[^a-z0-9]+includes[^a-z0-9]+software[^a-z0-9]+developed[^a-z0-9]+by\b.{1,200}?\."
     r"(?=\s+(?:[^a-z0-9]*[0-9]|[^a-z0-9]*neither)|\s*$)",
     "This product includes software developed by the copyright holder."),
]
# An SPDX tag may name several licences, exceptions to them, and "+" for later versions.
_TAG = "SPDX-License-Identifier:"
_IN_TAG = rf"(?<={_TAG}[^\n]{{1,200}})"
_TAGS = [(rf"[ \t]WITH[ \t]+[\w.-]+{_IN_TAG}", ""), (rf"\+{_IN_TAG}", "-or-later"),
         (rf"[ \t](?:OR|AND)[ \t]+{_IN_TAG}", f"\n{_TAG} ")]
# The number of a clause, before it or as a part of its own.
_NUMBER = r"^[^a-z0-9]*(?:[0-9]{1,2}|[a-z])(?:[.)]+\s+|[.)]*$)"


def normal_form(sentence: str) -> str:
    """Lower case, without a clause number, and with single spaces in place of everything
    but letters and digits."""
    return re.sub("[^a-z0-9]+", " ", re.sub(_NUMBER, "", sentence.lower())).strip(" ")


def _normal(sentence: Column) -> Column:
    return F.trim(F.regexp_replace(F.regexp_replace(F.lower(sentence), _NUMBER, ""), "[^a-z0-9]+", " "))


def _matched(names: Column, rules: list[tuple[str, list[str]]]) -> Column:
    """Licences whose rules match a sequence of names, in the order of the rules.  An
    unknown sentence has the name ``UNKNOWN``."""
    if not rules:
        return F.array().cast("array<string>")
    table = F.array(*[F.struct(F.lit(licence).alias("licence"), F.lit("".join(f"<{n}>" for n in needed)).alias("needed"))
                      for licence, needed in rules])
    start = F.struct(F.array_join(F.transform(names, lambda n: F.concat(F.lit("<"), n, F.lit(">"))), "").alias("left"),
                     F.array().cast("array<string>").alias("found"))

    def apply(state: Column, rule: Column) -> Column:
        hit = F.contains(state["left"], rule["needed"])
        return F.struct(
            F.replace(state["left"], rule["needed"], F.lit("|")).alias("left"),
            F.when(hit, F.array_append(state["found"], rule["licence"])).otherwise(state["found"]).alias("found"))

    return F.array_distinct(F.aggregate(table, start, apply, lambda state: state["found"]))


def find_licences(docs: DataFrame, sentences: list[tuple[str, str]] = SENTENCES,
                  rules: list[tuple[str, list[str]]] = RULES, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """``(id_col, sentence_names, licences, unknown_sentences)`` for every row.

    A text is read twice: line by line, for notices among other lines, and by
    paragraph, for sentences broken over lines.  The licences of both readings count,
    but where paragraphs hold a sequence of clauses, lines are not read for sequences:
    they may miss a clause that is broken over lines.  ``unknown_sentences`` are lines' sentences that speak of a licence but
    are not in the table.  NULL and empty texts state nothing: empty lists.
    """
    known = F.create_map(*[F.lit(x) for name, text in {normal_form(t): n for n, t in sentences}.items()
                           for x in (name, text)])
    low, text = F.lower(text_col), F.col(text_col)
    for pattern, plain in _HOLDERS + _TAGS:
        text = F.regexp_replace(text, pattern, plain)
    marked = F.when(F.greatest(*[F.contains(low, F.lit(m)) for m in MARKS]), text).otherwise("")

    def named(parts: Column) -> Column:
        normal = F.filter(F.transform(parts, _normal), lambda s: s != "")
        return F.transform(normal, lambda s: F.coalesce(known[s], F.lit(UNKNOWN)))

    by_line = F.split(F.col("_marked"), rf"\n|{_SENTENCE_END}")
    by_paragraph = F.split(F.col("_marked"), rf"\n[^a-zA-Z0-9\n]*\n|{_SENTENCE_END}")
    unknown = F.filter(by_line, lambda s: F.contains(F.lower(s), F.lit(LICENCE_MARK)) & known[_normal(s)].isNull())
    read = docs.select(F.col(id_col), F.coalesce(marked, F.lit("")).alias("_marked"))
    none = F.array().cast("array<string>")

    def if_marked(value: Column) -> Column:
        return F.when(F.col("_marked") == "", none).otherwise(value)

    lines, paragraphs = F.col("_by_line"), F.col("_by_paragraph")
    notices, sequences = [r for r in rules if len(r[1]) == 1], [r for r in rules if len(r[1]) > 1]
    return read.select(id_col, if_marked(named(by_line)).alias("_by_line"),
                       if_marked(named(by_paragraph)).alias("_by_paragraph"), if_marked(unknown).alias("unknown_sentences")).select(
        id_col, F.array_remove("_by_line", UNKNOWN).alias("sentence_names"),
        F.array_union(F.when(F.size(_matched(paragraphs, sequences)) > 0, _matched(lines, notices)).otherwise(
            _matched(lines, rules)), _matched(paragraphs, rules)).alias("licences"),
        "unknown_sentences")
