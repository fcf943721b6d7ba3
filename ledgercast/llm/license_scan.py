"""Licence scan: known licence sentences, then rules on their order.

A text is cut into sentences, each is normalised (lower case, words and numbers
only) and looked up among known licence sentences. What remains of a document is
a short sequence of sentence identifiers. A licence is recognised where the
sentences of one of its rules follow each other in that sequence. All of it is
built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Sentences by identifier, as they stand in licences and notices.
SENTENCES: dict[str, list[str]] = {
    "mit-notice": ["Released under the MIT License.", "Licensed under the MIT License.",
                   "This project is licensed under the MIT License.", "SPDX-License-Identifier: MIT"],
    "mit-grant": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                  "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
                  "including without limitation the rights to use, copy, modify, merge, publish, distribute, "
                  "sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is "
                  "furnished to do so, subject to the following conditions:"],
    "mit-condition": ["The above copyright notice and this permission notice shall be included in all copies or "
                      "substantial portions of the Software."],
    "apache-notice": ["Licensed under the Apache License, Version 2.0.", "SPDX-License-Identifier: Apache-2.0",
                      "Licensed under the Apache License, Version 2.0 (the \"License\");"],
    "apache-compliance": ["you may not use this file except in compliance with the License."],
    "gpl3-notice": ["This work is licensed under the GNU General Public License, version 3.",
                    "SPDX-License-Identifier: GPL-3.0-only", "SPDX-License-Identifier: GPL-3.0-or-later"],
    "free-software": ["This program is free software: you can redistribute it and/or modify it under the terms of the "
                      "GNU General Public License as published by the Free Software Foundation, either version 3 of "
                      "the License, or (at your option) any later version."],
    "cc-by-nc-notice": ["Licensed under CC BY-NC 4.0.", "SPDX-License-Identifier: CC-BY-NC-4.0"],
    "cc-by-notice": ["Licensed under CC BY 4.0.", "SPDX-License-Identifier: CC-BY-4.0"],
    "reserved": ["All rights reserved."],
    "gpl2-grant": ["This program is free software; you can redistribute it and/or modify it under the terms of the GNU "
                   "General Public License as published by the Free Software Foundation; either version 2 of the License, "
                   "or (at your option) any later version."],
    "lgpl21-grant": ["This library is free software; you can redistribute it and/or modify it under the terms of the GNU "
                     "Lesser General Public License as published by the Free Software Foundation; either version 2.1 of "
                     "the License, or (at your option) any later version."],
    "lgpl3-grant": [f"This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU "
                    "Lesser General Public License as published by the Free Software Foundation, either version 3 of the "
                    "License, or (at your option) any later version." for work in ("program", "library")],
    "agpl3-grant": ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                    "Affero General Public License as published by the Free Software Foundation, either version 3 of the "
                    "License, or (at your option) any later version."],
    # the version that follows is a sentence of its own, as "v." ends one
    "mpl-notice": ["This Source Code Form is subject to the terms of the Mozilla Public License, v."],
    "bsd-grant": ["Redistribution and use in source and binary forms, with or without modification, are permitted "
                  "provided that the following conditions are met:"],
    "bsd-source": ["Redistributions of source code must retain the above copyright notice, this list of conditions "
                   "and the following disclaimer."],
    "bsd-binary": ["Redistributions in binary form must reproduce the above copyright notice, this list of conditions "
                   "and the following disclaimer in the documentation and/or other materials provided with the "
                   "distribution."],
    "bsd-endorse": ["Neither the name of the copyright holder nor the names of its contributors may be used to endorse "
                    "or promote products derived from this software without specific prior written permission."],
}

#: Sentences of short notices, to be filled with a licence's name.
NOTICES = ["Licensed under {}.", "Released under {}.", "This work is licensed under {}.", "This project is licensed under {}."]
#: Licences by names, as notices give them, and by SPDX tags.
NAMES: dict[str, tuple[list[str], list[str]]] = {
    "GPL-2.0": (["the GNU General Public License, version 2", "the GNU General Public License v2.0", "the GPL-2.0 license"],
                ["GPL-2.0", "GPL-2.0-only", "GPL-2.0-or-later"]),
    "LGPL-2.1": (["the GNU Lesser General Public License, version 2.1", "the GNU Lesser General Public License v2.1",
                  "the LGPL-2.1 license"], ["LGPL-2.1", "LGPL-2.1-only", "LGPL-2.1-or-later"]),
    "LGPL-3.0": (["the GNU Lesser General Public License, version 3", "the GNU Lesser General Public License v3.0",
                  "the LGPL-3.0 license"], ["LGPL-3.0", "LGPL-3.0-only", "LGPL-3.0-or-later"]),
    "AGPL-3.0": (["the GNU Affero General Public License, version 3", "the GNU Affero General Public License v3.0",
                  "the AGPL-3.0 license"], ["AGPL-3.0", "AGPL-3.0-only", "AGPL-3.0-or-later"]),
    "MPL-2.0": (["the Mozilla Public License, version 2.0", "the Mozilla Public License 2.0", "the MPL-2.0 license"], ["MPL-2.0"]),
    "BSD-2-Clause": (["the BSD 2-Clause License"], ["BSD-2-Clause"]),
    "BSD-3-Clause": (["the BSD 3-Clause License"], ["BSD-3-Clause"]),
    "ISC": (["the ISC License"], ["ISC"]),
    "CC0-1.0": (["CC0 1.0"], ["CC0-1.0"]),
    "CC-BY-SA-4.0": (["CC BY-SA 4.0", "a Creative Commons Attribution-ShareAlike 4.0 International License"], ["CC-BY-SA-4.0"]),
    "CC-BY-ND-4.0": (["CC BY-ND 4.0", "a Creative Commons Attribution-NoDerivatives 4.0 International License"], ["CC-BY-ND-4.0"]),
    "CC-BY-NC-SA-4.0": (["CC BY-NC-SA 4.0", "a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"],
                        ["CC-BY-NC-SA-4.0"]),
    "CC-BY-NC-ND-4.0": (["CC BY-NC-ND 4.0", "a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License"],
                        ["CC-BY-NC-ND-4.0"]),
}
SENTENCES |= {licence: [notice.format(name) for notice in NOTICES for name in names] + [f"SPDX-License-Identifier: {tag}" for tag in tags]
              for licence, (names, tags) in NAMES.items()}

#: Licence and the identifiers that must follow each other. Of rules that begin at the same sentence, the longest holds.
RULES: list[tuple[str, list[str]]] = [
    ("MIT", ["mit-notice"]), ("MIT", ["mit-grant", "mit-condition"]),
    ("Apache-2.0", ["apache-notice"]), ("Apache-2.0", ["apache-notice", "apache-compliance"]),
    ("GPL-3.0", ["gpl3-notice"]), ("GPL-3.0", ["free-software"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-notice"]), ("CC-BY-4.0", ["cc-by-notice"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"]),
    ("All-rights-reserved", ["reserved"]), ("GPL-2.0", ["gpl2-grant"]), ("LGPL-2.1", ["lgpl21-grant"]),
    ("LGPL-3.0", ["lgpl3-grant"]), ("AGPL-3.0", ["agpl3-grant"]), ("MPL-2.0", ["mpl-notice"]),
    *((licence, [licence]) for licence in NAMES),
]

#: A sentence ends after its full stop, at a blank line, after a line that ends in ; or :, before a line that opens as a
#: known sentence does, after a licence tag, and around a reservation of all rights.
SENTENCE_BREAK = (r"(?<=[.!?])\s+|(?<=[;:])\s*\n\s*|\n\s*\n"
                  r"|\n(?=\W*(?:Licensed|Released|This|The|Permission|Redistributions?|Neither|SPDX)\b)"
                  r"|(?<=SPDX-License-Identifier: [^\n]{1,40})\n"
                  r"|\s+(?=\W*(?i:all rights reserved))|(?<=(?i:all rights reserved))\s*\n")
#: Every known sentence holds one of these words; texts without any are not cut into sentences.
MARKERS = r"(?i)licen[sc]e|copyright|permission|redistribut|released\s+under|rights\s+reserved"


def normalised(sentence: Column) -> Column:
    """Lower case, with one space for whatever is neither letter nor digit, and none at the ends."""
    return F.trim(F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}]+", " "))


def licence_sentences(text: Column) -> Column:
    """Array of (at, id): the known sentences of a text with their places among all its sentences.

    Lines of one sentence are joined first, so wrapped licence texts match.
    """
    known = {sentence: name for name, sentences in SENTENCES.items() for sentence in sentences}
    # the texts to look up are normalised by the same expression as the documents'
    ids = F.map_from_arrays(F.array(*(normalised(F.lit(s)) for s in known)), F.array(*map(F.lit, known.values())))
    cut = F.transform(F.split(text, SENTENCE_BREAK), lambda s, i: F.struct(i.alias("at"), ids[normalised(s)].alias("id")))
    return F.when(text.rlike(MARKERS), F.filter(cut, lambda s: s["id"].isNotNull()))


def scan_licences(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add ``licences``: an array of (licence, at, sentences), in text order, for each document that has any.

    ``at`` is the first sentence's place among the document's sentences. A
    reservation of all rights counts as one, also beside another licence.
    Documents without a licence, null and empty texts are left out. Other
    columns and repeated rows stay; a column named ``licences`` is replaced.
    """
    found = licence_sentences(F.col(text))
    rules = sorted(RULES, key=lambda rule: -len(rule[1]))

    def begins(ids: Column, i: Column) -> Column:
        """The longest rule whose identifiers stand from place i on."""
        choice = F.lit(None).cast("struct<licence: string, at: int, sentences: int>")
        for licence, wanted in reversed(rules):
            fits = F.slice(ids["id"], i + 1, len(wanted)) == F.array(*map(F.lit, wanted))
            choice = F.when(fits, F.struct(F.lit(licence).alias("licence"), ids[i]["at"].alias("at"),
                                           F.lit(len(wanted)).alias("sentences"))).otherwise(choice)
        return choice

    hits = documents.withColumn("licences", found).where(F.size("licences") > 0)
    ids = F.col("licences")
    return (hits.withColumn("licences", F.filter(F.transform(ids, lambda _, i: begins(ids, i)), lambda x: x.isNotNull()))
            .where(F.size("licences") > 0))
