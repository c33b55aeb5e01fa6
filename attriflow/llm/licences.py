"""Licence notices in texts, recognised sentence by sentence.

Sentences are normalised and looked up among the sentences of known licence texts. What is
left of a document is a short sequence of sentence identifiers, and a licence is found
where the identifiers of one of its rules follow each other in order.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Sentences of public licence texts and notices, by identifier.
SENTENCES = {
    "mit-grant": 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:',
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "mit-warranty": 'The Software is provided "as is", without warranty of any kind, express or implied, including but not limited to the warranties of merchantability, fitness for a particular purpose and noninfringement.',
    "mit-liability": "In no event shall the authors or copyright holders be liable for any claim, damages or other liability, whether in an action of contract, tort or otherwise, arising from, out of or in connection with the Software or the use or other dealings in the Software.",
    "mit-line": "Released under the MIT License.",
    "mit-line-2": "Licensed under the MIT License.",
    "apache-line": "Licensed under the Apache License, Version 2.0.",
    "apache-use": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
    "apache-copy": "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "apache-basis": 'Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
    "apache-see": "See the License for the specific language governing permissions and limitations under the License.",
    "gpl3-line": "This work is licensed under the GNU General Public License, version 3.",
    "gpl3-redistribute": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "gpl-hope": "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.",
    "gpl-see": "See the GNU General Public License for more details.",
    "cc-by-nc-line": "Licensed under CC BY-NC 4.0.",
    "cc-by-line": "Licensed under CC BY 4.0.",
    "cc-by-sa-line": "Licensed under CC BY-SA 4.0.",
    "cc-by-work": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "cc0-line": "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
    "gpl2-redistribute": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    "gpl2-only": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; version 2 of the License.",
    "gpl2-only-2": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation.",
    "lgpl21-redistribute": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
    "lgpl3-redistribute": "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "lgpl3-program": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "lgpl-hope": "This library is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.",
    "lgpl-see": "See the GNU Lesser General Public License for more details.",
    "agpl3-redistribute": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "agpl-see": "See the GNU Affero General Public License for more details.",
    # "v." ends a sentence here as well.
    "mpl-form": "This Source Code Form is subject to the terms of the Mozilla Public License, v.",
    "mpl-version": "2.0.",
    "mpl-copy": "If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    "mpl-copy-2": "If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    "bsd-conditions": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "bsd-conditions-1": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: 1.",
    "item-1": "1.",
    "item-2": "2.",
    "item-3": "3.",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    "bsd-warranty": 'This software is provided by the copyright holders and contributors "as is" and any express or implied warranties, including, but not limited to, the implied warranties of merchantability and fitness for a particular purpose are disclaimed.',
    "bsd-liability": "In no event shall the copyright holder or contributors be liable for any direct, indirect, incidental, special, exemplary, or consequential damages (including, but not limited to, procurement of substitute goods or services; loss of use, data, or profits; or business interruption) however caused and on any theory of liability, whether in contract, strict liability, or tort (including negligence or otherwise) arising in any way out of the use of this software, even if advised of the possibility of such damage.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "isc-grant-2": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "0bsd-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.",
    "isc-warranty": 'The software is provided "as is" and the author disclaims all warranties with regard to this software including all implied warranties of merchantability and fitness.',
    "isc-liability": "In no event shall the author be liable for any special, direct, indirect, or consequential damages or any damages whatsoever resulting from loss of use, data or profits, whether in an action of contract, negligence or other tortious action, arising out of or in connection with the use or performance of this software.",
    "unlicense-free": "This is free and unencumbered software released into the public domain.",
    "unlicense-anyone": "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means.",
    "all-rights-reserved": "All rights reserved.",
}

# Licence rules: SPDX identifier and the sentences that follow each other.
RULES = {
    "mit-text": ("MIT", ["mit-grant", "mit-notice", "mit-warranty", "mit-liability"]),
    "mit-line": ("MIT", ["mit-line"]),
    "mit-line-2": ("MIT", ["mit-line-2"]),
    "apache-notice": ("Apache-2.0", ["apache-use", "apache-copy", "apache-basis", "apache-see"]),
    "apache-use": ("Apache-2.0", ["apache-use"]),
    "apache-line": ("Apache-2.0", ["apache-line"]),
    "gpl3-notice": ("GPL-3.0-or-later", ["gpl3-redistribute", "gpl-hope", "gpl-see"]),
    "gpl3-redistribute": ("GPL-3.0-or-later", ["gpl3-redistribute"]),
    "gpl3-line": ("GPL-3.0-only", ["gpl3-line"]),
    "cc-by-nc-line": ("CC-BY-NC-4.0", ["cc-by-nc-line"]),
    "cc-by-line": ("CC-BY-4.0", ["cc-by-line"]),
    "cc-by-sa-line": ("CC-BY-SA-4.0", ["cc-by-sa-line"]),
    "cc-by-work": ("CC-BY-4.0", ["cc-by-work"]),
    "cc0-line": ("CC0-1.0", ["cc0-line"]),
    "gpl2-notice": ("GPL-2.0-or-later", ["gpl2-redistribute", "gpl-hope", "gpl-see"]),
    "gpl2-redistribute": ("GPL-2.0-or-later", ["gpl2-redistribute"]),
    "gpl2-only-notice": ("GPL-2.0-only", ["gpl2-only", "gpl-hope", "gpl-see"]),
    "gpl2-only": ("GPL-2.0-only", ["gpl2-only"]),
    "gpl2-only-2-notice": ("GPL-2.0-only", ["gpl2-only-2", "gpl-hope", "gpl-see"]),
    "gpl2-only-2": ("GPL-2.0-only", ["gpl2-only-2"]),
    "lgpl21-notice": ("LGPL-2.1-or-later", ["lgpl21-redistribute", "lgpl-hope", "lgpl-see"]),
    "lgpl21-redistribute": ("LGPL-2.1-or-later", ["lgpl21-redistribute"]),
    "lgpl3-notice": ("LGPL-3.0-or-later", ["lgpl3-redistribute", "lgpl-hope", "lgpl-see"]),
    "lgpl3-redistribute": ("LGPL-3.0-or-later", ["lgpl3-redistribute"]),
    "lgpl3-program-notice": ("LGPL-3.0-or-later", ["lgpl3-program", "gpl-hope", "lgpl-see"]),
    "lgpl3-program": ("LGPL-3.0-or-later", ["lgpl3-program"]),
    "agpl3-notice": ("AGPL-3.0-or-later", ["agpl3-redistribute", "gpl-hope", "agpl-see"]),
    "agpl3-redistribute": ("AGPL-3.0-or-later", ["agpl3-redistribute"]),
    "mpl-notice": ("MPL-2.0", ["mpl-form", "mpl-version", "mpl-copy"]),
    "mpl-notice-2": ("MPL-2.0", ["mpl-form", "mpl-version", "mpl-copy-2"]),
    "mpl-form": ("MPL-2.0", ["mpl-form", "mpl-version"]),
    "isc-text": ("ISC", ["isc-grant", "isc-warranty", "isc-liability"]),
    "isc-grant": ("ISC", ["isc-grant"]),
    "isc-text-2": ("ISC", ["isc-grant-2", "isc-warranty", "isc-liability"]),
    "isc-grant-2": ("ISC", ["isc-grant-2"]),
    "0bsd-text": ("0BSD", ["0bsd-grant", "isc-warranty", "isc-liability"]),
    "unlicense-text": ("Unlicense", ["unlicense-free", "unlicense-anyone"]),
    "unlicense-free": ("Unlicense", ["unlicense-free"]),
    "all-rights-reserved": ("LicenseRef-all-rights-reserved", ["all-rights-reserved"]),
}

# The BSD conditions come as a numbered list, after an empty line or not, or with bullets;
# "All rights reserved." before them belongs to the notice.
for _form, _start, _second, _third in (
    ("numbered", ["bsd-conditions", "item-1"], ["item-2"], ["item-3"]),
    ("wrapped", ["bsd-conditions-1"], ["item-2"], ["item-3"]),
    ("bullets", ["bsd-conditions"], [], []),
):
    _two = [*_start, "bsd-source", *_second, "bsd-binary"]
    for _spdx, _parts in (("BSD-2-Clause", _two), ("BSD-3-Clause", [*_two, *_third, "bsd-names"])):
        for _name, _before in (("", []), ("-reserved", ["all-rights-reserved"])):
            RULES[f"{_spdx.lower()}-{_form}{_name}"] = (_spdx, [*_before, *_parts, "bsd-warranty", "bsd-liability"])

# Names of licences in short lines such as "Licensed under the ISC License."
NAMES = {
    "MIT": ["the MIT License"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache License 2.0"],
    "BSD-2-Clause": ["the BSD 2-Clause License", "the 2-Clause BSD License", "the Simplified BSD License"],
    "BSD-3-Clause": ["the BSD 3-Clause License", "the 3-Clause BSD License", "the New BSD License"],
    "ISC": ["the ISC License"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0", "the Mozilla Public License 2.0"],
    "Unlicense": ["the Unlicense"],
    "GPL-2.0-only": ["the GNU General Public License, version 2", "the GNU General Public License v2.0"],
    "GPL-3.0-only": ["the GNU General Public License, version 3", "the GNU General Public License v3.0"],
    "LGPL-2.1-only": ["the GNU Lesser General Public License, version 2.1", "the GNU Lesser General Public License v2.1"],
    "LGPL-3.0-only": ["the GNU Lesser General Public License, version 3", "the GNU Lesser General Public License v3.0"],
    "AGPL-3.0-only": ["the GNU Affero General Public License, version 3", "the GNU Affero General Public License v3.0"],
    "CC-BY-4.0": ["CC BY 4.0", "a Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-ND-4.0": ["CC BY-ND 4.0", "a Creative Commons Attribution-NoDerivatives 4.0 International License"],
    "CC-BY-NC-SA-4.0": ["CC BY-NC-SA 4.0", "a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"],
    "CC-BY-NC-ND-4.0": ["CC BY-NC-ND 4.0", "a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License"],
}
for _spdx, _names in NAMES.items():
    for _i, _name in enumerate(_names, 1):
        for _opening in ("Licensed", "Released", "This work is licensed", "This project is licensed"):
            _line = f"{_opening} under {_name}."
            if _line not in SENTENCES.values():
                _key = f"{_spdx.lower()}-{_opening.lower().replace(' ', '-')}-{_i}"
                SENTENCES[_key] = _line
                RULES[_key] = (_spdx, [_key])

# SPDX lines name a licence by its identifier, some by one that is now deprecated, or give a
# choice or an exception.
SPDX_LINE = "SPDX-License-Identifier:"
SPDX = {spdx: spdx for spdx, _ in RULES.values() if not spdx.startswith("LicenseRef")} | {
    "BSL-1.0": "BSL-1.0",
    "EPL-2.0": "EPL-2.0",
    "Zlib": "Zlib",
    "GPL-2.0": "GPL-2.0-only",
    "GPL-3.0": "GPL-3.0-only",
    "LGPL-2.1": "LGPL-2.1-only",
    "LGPL-3.0": "LGPL-3.0-only",
    "AGPL-3.0": "AGPL-3.0-only",
    "MIT OR Apache-2.0": "MIT OR Apache-2.0",
    "Apache-2.0 OR MIT": "MIT OR Apache-2.0",
    "Apache-2.0 WITH LLVM-exception": "Apache-2.0 WITH LLVM-exception",
    "GPL-2.0 WITH Linux-syscall-note": "GPL-2.0-only WITH Linux-syscall-note",
    "GPL-2.0-only WITH Linux-syscall-note": "GPL-2.0-only WITH Linux-syscall-note",
}
for _named, _spdx in SPDX.items():
    _key = f"spdx-{_named.lower().replace(' ', '-')}"
    SENTENCES[_key] = f"{SPDX_LINE} {_named}"
    RULES[_key] = (_spdx, [_key])

# Marks that begin the lines of a comment in source files.
COMMENT_MARKS = r"(?m)^[ \t]*(?:/\*+|\*+/?|//+|#+|;+|--+|<!--)[ \t]*"

# Places where notices carry a name of their own, and the wording that SENTENCES has there, by
# a word that all such places hold: texts without it need no search.
NAMED = {
    "contributors": {
        "neither the names? of .{1,200}? nor the names of (?:its|their|any) contributors": "Neither the name of the copyright holder nor the names of its contributors",
        "this software is provided by .{1,200}? and contributors": "This software is provided by the copyright holders and contributors",
        "in no event shall .{1,200}? or contributors be liable": "In no event shall the copyright holder or contributors be liable",
    },
    SPDX_LINE.lower(): {rf"({SPDX_LINE}\s*[a-z0-9.-]+)\+": "$1-or-later"},
}


def _sentence_break(sentences: dict[str, str]) -> str:
    """Sentences end at closing punctuation before white space, at empty lines and at the end
    of an SPDX line. Another single line break may be a wrapped line; it ends a sentence only
    before the first two words of a known one that begins with a letter."""
    openers = "|".join(sorted({" ".join(s.partition(":")[0].split()[:2]) for s in sentences.values() if s[0].isalpha()}))
    return rf"(?<=[.!?])\s+|\n\s*\n\s*|\n(?=(?:{openers})\b)|\n(?<={SPDX_LINE}[^\n]{{1,100}}\n)"


def _common_wording(text: Column) -> Column:
    """The text without comment marks, and with one wording where notices carry names."""
    common, lower = F.regexp_replace(text, COMMENT_MARKS, ""), F.lower(text)
    for word, places in NAMED.items():
        replaced = common
        for pattern, wording in places.items():
            replaced = F.regexp_replace(replaced, "(?is)" + pattern.replace(" ", r"\s+"), wording)
        common = F.when(lower.contains(word), replaced).otherwise(common)
    return common


def normalised(sentence: Column) -> Column:
    """Letters and digits in lower case, anything else as single spaces."""
    return F.trim(F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}]+", " "))


def _constants(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """A table of constants, read from one literal so that the plan stays small."""
    return spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")))


def find_licences(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    sentences: dict[str, str] = SENTENCES,
    rules: dict[str, tuple[str, list[str]]] = RULES,
) -> DataFrame:
    """One row per licence notice: the id, ``licence`` (SPDX identifier), ``rule``,
    ``first_sentence`` (its number in the text, from 0) and ``n_sentences``.

    Notices are also found in the comments of source files, with the name of an organisation in
    the BSD conditions, and as SPDX lines.

    A notice that lies within a longer one is not reported. Documents without a notice, with
    a null or empty text or without an id have no row. Rows that repeat an id count as one
    document, so equal copies are reported once.
    """
    spark = docs.sparkSession
    # These tables are constants of the call, a few rows each.
    known = _constants(spark, [{"sentence": name, "wording": wording} for name, wording in sentences.items()], "sentence: string, wording: string")
    known = F.broadcast(known.select("sentence", normalised(F.col("wording")).alias("wording")))
    steps = [
        {"rule": rule, "licence": spdx, "step": i, "sentence": s, "n_sentences": len(parts)}
        for rule, (spdx, parts) in rules.items()
        for i, s in enumerate(parts)
    ]
    ordered = F.broadcast(_constants(spark, steps, "rule: string, licence: string, step: int, sentence: string, n_sentences: int"))

    cut = docs.select(F.col(id_col).alias("id"), F.posexplode(F.split(_common_wording(F.col(text_col)), _sentence_break(sentences))).alias("place", "wording"))
    found = cut.where("id is not null").select("id", "place", normalised(F.col("wording")).alias("wording")).join(known, "wording")
    # The sentences of a rule agree on where the rule starts.
    starts = found.join(ordered, "sentence").withColumn("start", F.col("place") - F.col("step"))
    whole = starts.groupBy("id", "rule", "licence", "start", "n_sentences").agg(F.count_distinct("step").alias("steps")).where("steps = n_sentences")
    earlier = Window.partitionBy("id").orderBy("start", F.desc("n_sentences"), "rule").rowsBetween(Window.unboundedPreceding, -1)
    reach = F.max(F.col("start") + F.col("n_sentences")).over(earlier)
    whole = whole.withColumn("reach", F.coalesce(reach, F.lit(-1))).where(F.col("start") + F.col("n_sentences") > F.col("reach"))
    return whole.select(F.col("id").alias(id_col), "licence", "rule", F.col("start").alias("first_sentence"), "n_sentences")


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence notices in ``documents``."""
    return find_licences(spark.read.parquet(f"{data_dir}/documents.parquet"))
