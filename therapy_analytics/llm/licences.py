"""Licences named or quoted in texts, recognised sentence by sentence.

Each sentence is reduced to its lower-case words and looked up among known
licence sentences. The identifiers found in a text, in order, are then matched
against rules: a licence is present if its sentences follow one another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Known licence sentences by identifier.
SENTENCES = {
    "mit-notice": "Released under the MIT License.",
    "mit-notice-licensed": "Licensed under the MIT License.",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    "mit-condition": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "apache-notice": "Licensed under the Apache License, Version 2.0.",
    "apache-header": "Licensed under the Apache License, Version 2.0 (the \"License\");",
    "apache-condition": "you may not use this file except in compliance with the License.",
    "gpl3-notice": "This work is licensed under the GNU General Public License, version 3.",
    "gpl-grant": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "gpl-warranty": "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "isc-grant-and": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "mpl2-title": "Mozilla Public License Version 2.0",
    "mpl2-notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v.",
    "apache-title": "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    "gpl2-title": "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
    "gpl3-title": "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "lgpl21-title": "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999",
    "lgpl3-title": "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "agpl3-title": "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
    "cc-by": "Licensed under CC BY 4.0.",
    "cc-by-sa": "Licensed under CC BY-SA 4.0.",
    "cc-by-nc": "Licensed under CC BY-NC 4.0.",
    "cc-by-work": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "boost-title": "Boost Software License - Version 1.0 - August 17th, 2003",
    "unlicense": "This is free and unencumbered software released into the public domain.",
    "cc0": "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
}
#: GNU licences that a notice grants: identifier, name and version.
_GNU = [
    ("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"), ("LGPL-2.1", "Lesser General", "2.1"),
    ("LGPL-3.0", "Lesser General", "3"), ("AGPL-3.0", "Affero General", "3"),
]
_NOTICES = []
for _id, _name, _version in _GNU:
    _terms = f"you can redistribute it and/or modify it under the terms of the GNU {_name} Public License"
    _later = f"either version {_version} of the License, or (at your option) any later version."
    _family, _key = _id.split("-")[0].lower(), _id.lower()
    # The notice is one sentence with a comma before its version, and two with a semicolon.
    SENTENCES |= {
        f"{_family}-terms": f"{_terms} as published by the Free Software Foundation;",
        f"later-{_version}": _later,
        f"{_key}-only": f"{_terms} version {_version} as published by the Free Software Foundation.",
    }
    _NOTICES += [(f"{_id}-or-later", [f"{_family}-terms", f"later-{_version}"]), (f"{_id}-only", [f"{_key}-only"])]
    if _id != "GPL-3.0":
        SENTENCES[f"{_key}-grant"] = f"{_terms} as published by the Free Software Foundation, {_later}"
        _NOTICES.append((f"{_id}-or-later", [f"{_key}-grant"]))
#: Licence and the sentences that must follow one another; longer rules stand first.
RULES = [
    # A whole GNU licence ends with a sample notice, which grants nothing.
    ("GPL-2.0-only", ["gpl2-title", "gpl-terms", "later-2"]),
    ("GPL-3.0-only", ["gpl3-title", "gpl-grant"]),
    ("LGPL-2.1-only", ["lgpl21-title", "lgpl-terms", "later-2.1"]),
    ("AGPL-3.0-only", ["agpl3-title", "agpl-3.0-grant"]),
    ("Apache-2.0", ["apache-title", "apache-header", "apache-condition"]),
    ("MPL-2.0", ["mpl2-title", "mpl2-notice"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("MIT", ["mit-grant", "mit-condition"]),
    ("Apache-2.0", ["apache-header", "apache-condition"]),
    ("GPL-3.0-or-later", ["gpl-grant"]),
    ("MIT", ["mit-notice"]),
    ("MIT", ["mit-notice-licensed"]),
    ("Apache-2.0", ["apache-notice"]),
    ("GPL-3.0-only", ["gpl3-notice"]),
    ("CC-BY-4.0", ["cc-by"]),
    ("CC-BY-4.0", ["cc-by-work"]),
    ("CC-BY-SA-4.0", ["cc-by-sa"]),
    ("CC-BY-NC-4.0", ["cc-by-nc"]),
    ("CC0-1.0", ["cc0"]),
    ("BSL-1.0", ["boost-title"]),
    ("Unlicense", ["unlicense"]),
    ("ISC", ["isc-grant"]),
    ("ISC", ["isc-grant-and"]),
    ("MPL-2.0", ["mpl2-notice"]),
    ("MPL-2.0", ["mpl2-title"]),
    ("Apache-2.0", ["apache-title"]),
    ("GPL-2.0-only", ["gpl2-title"]),
    ("GPL-3.0-only", ["gpl3-title"]),
    ("LGPL-2.1-only", ["lgpl21-title"]),
    ("LGPL-3.0-only", ["lgpl3-title"]),
    ("AGPL-3.0-only", ["agpl3-title"]),
    *_NOTICES,
]
# The line in a source file that names its licence, for every licence above.
for _id in dict.fromkeys(name for name, _ in RULES):
    SENTENCES[f"spdx-{_id.lower()}"] = f"SPDX-License-Identifier: {_id}"
    RULES.append((_id, [f"spdx-{_id.lower()}"]))
# How a project's own description points to its licence file.
for _id, _name in [("MIT", "MIT License"), ("Apache-2.0", "Apache License 2.0"), ("BSD-3-Clause", "BSD 3-Clause License")]:
    for _file in ("LICENSE", "[LICENSE](LICENSE)", "[LICENSE.md](LICENSE.md)"):
        _key = f"readme-{_id.lower()}-{_file.count('md')}{_file.count('(')}"
        SENTENCES[_key] = f"This project is licensed under the {_name} - see the {_file} file for details"
        RULES.append((_id, [_key]))
#: Every known sentence has one of these words; a text without them is not split.
_SIGNS = r"(?i)licen[sc]e|copyright|redistribut|warranty|permission|unencumbered"
#: Ends a heading or paragraph without a full stop: a blank line, or a line that names the copyright's owner.
_BREAKS = r"(?im)\n[^\p{L}\p{N}\n]*\n|^[^\p{L}\p{N}\n]*copyright\b[^\n]*(?:\(c\)|©|[0-9]{4})[^\n]*$"


def _plain(sentence: Column) -> Column:
    words = F.trim(F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}]+", " "))
    return F.regexp_replace(words, "^neither the name of .+ nor the names of its", "neither the name of the copyright holder nor the names of its")


def recognised_licences(docs: DataFrame) -> DataFrame:
    """Licences in docs (doc_id, text): doc_id, licences, sentence_ids.

    One row per row of docs in which a licence is recognised. sentence_ids are
    all known sentences in order, licences the distinct names in order of the
    rules; a rule whose sentences all lie in a longer match adds nothing. A
    sentence may be wrapped over lines or stand on a line by itself, and a heading
    or copyright line before it needs no full stop. Case,
    punctuation and white space do not matter.

    Null and empty texts have none. Repeated rows and rows that share an id are
    read one by one; other columns are ignored.
    """
    known = F.create_map(*[c for name, text in SENTENCES.items() for c in (_plain(F.lit(text)), F.lit(name))])
    text = F.col("text").cast("string")
    rows = docs.where(text.rlike(_SIGNS)).select("doc_id", F.split(text, r"(?<=[.:;!?])(?<!Identifier:)\s+").alias("sentences"))

    def identified(sentence: Column) -> Column:
        whole = F.element_at(known, _plain(sentence))
        return F.when(whole.isNotNull(), F.array(whole)).otherwise(F.flatten(F.transform(F.split(sentence, _BREAKS), by_lines)))

    def by_lines(part: Column) -> Column:
        whole = F.element_at(known, _plain(part))
        lines = F.transform(F.split(part, r"\n"), lambda line: F.element_at(known, _plain(line)))
        return F.when(whole.isNotNull(), F.array(whole)).otherwise(lines)

    likely = F.filter("sentences", lambda s: s.rlike(_SIGNS + "|use"))
    ids = F.filter(F.flatten(F.transform(likely, identified)), lambda i: i.isNotNull())
    found = rows.select("doc_id", ids.alias("sentence_ids")).where(F.size("sentence_ids") > 0)
    left, names = F.concat(F.lit(" "), F.array_join("sentence_ids", "  "), F.lit(" ")), []
    for i, (name, rule) in enumerate(RULES):
        wanted = " " + "  ".join(rule) + " "
        found = found.withColumn("left", left).withColumn(f"name{i}", F.when(F.col("left").contains(wanted), name))
        left = F.replace(F.col("left"), F.lit(wanted), F.lit(" . "))
        names.append(F.col(f"name{i}"))
    licences = F.array_distinct(F.array_compact(F.array(*names)))
    return found.select("doc_id", licences.alias("licences"), "sentence_ids").where(F.size("licences") > 0)
