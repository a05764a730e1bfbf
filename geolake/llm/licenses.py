"""Licence notices in texts, recognized sentence by sentence.

Normalized sentences are looked up among known licence sentences. The identifiers found in a text,
in order, are then matched against rules: sequences of identifiers that make up a licence. Where
several rules start at a sentence, the longest one that fits wins.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Known sentences of public licences and notices, by identifier. Texts are split after punctuation, so
#: a sentence with a colon inside stands here in two parts.
SENTENCES = {
    "mit-notice": "Released under the MIT License.",
    "mit-notice-2": "Licensed under the MIT License.",
    "mit-title": "MIT License",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    "mit-condition": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "apache-notice": "Licensed under the Apache License, Version 2.0.",
    "apache-grant": "Licensed under the Apache License, Version 2.0 (the \"License\");",
    "apache-condition": "you may not use this file except in compliance with the License.",
    "gpl3-notice": "This work is licensed under the GNU General Public License, version 3.",
    "gpl-title": "This program is free software:",
    "gpl-grant": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "gpl-foundation": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation;",
    "agpl-grant": "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "lgpl-grant": "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "lgpl-foundation": "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation;",
    "from-version-2": "either version 2 of the License, or (at your option) any later version.",
    "from-version-2.1": "either version 2.1 of the License, or (at your option) any later version.",
    "from-version-3": "either version 3 of the License, or (at your option) any later version.",
    "apache-title": "Apache License",
    "gpl-name": "GNU GENERAL PUBLIC LICENSE",
    "lgpl-name": "GNU LESSER GENERAL PUBLIC LICENSE",
    "agpl-name": "GNU AFFERO GENERAL PUBLIC LICENSE",
    "mpl-title": "Mozilla Public License Version 2.0",
    "january-2004": "Version 2.0, January 2004",
    "june-1991": "Version 2, June 1991",
    "february-1999": "Version 2.1, February 1999",
    "june-2007": "Version 3, 29 June 2007",
    "november-2007": "Version 3, 19 November 2007",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "mpl-notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "unlicense-grant": "This is free and unencumbered software released into the public domain.",
    "cc-by": "Licensed under CC BY 4.0.",
    "cc-by-sa": "Licensed under CC BY-SA 4.0.",
    "cc-by-nc": "Licensed under CC BY-NC 4.0.",
    "cc-by-nd": "Licensed under CC BY-ND 4.0.",
    "reserved": "All rights reserved.",
}

#: (licence, kind, sentences that must follow each other among the known ones of a text).
RULES = [
    ("MIT", "permissive", ["mit-notice"]),
    ("MIT", "permissive", ["mit-notice-2"]),
    ("MIT", "permissive", ["mit-grant", "mit-condition"]),
    ("Apache-2.0", "permissive", ["apache-notice"]),
    ("Apache-2.0", "permissive", ["apache-grant", "apache-condition"]),
    ("GPL-3.0", "copyleft", ["gpl3-notice"]),
    ("GPL-3.0", "copyleft", ["gpl-title", "gpl-grant"]),
    ("GPL-2.0", "copyleft", ["gpl-foundation", "from-version-2"]),
    ("GPL-3.0", "copyleft", ["gpl-foundation", "from-version-3"]),
    ("LGPL-2.1", "copyleft", ["lgpl-foundation", "from-version-2.1"]),
    ("LGPL-3.0", "copyleft", ["lgpl-foundation", "from-version-3"]),
    ("LGPL-3.0", "copyleft", ["lgpl-grant"]),
    ("AGPL-3.0", "copyleft", ["agpl-grant"]),
    ("Apache-2.0", "permissive", ["apache-title", "january-2004"]),
    ("GPL-2.0", "copyleft", ["gpl-name", "june-1991"]),
    ("GPL-3.0", "copyleft", ["gpl-name", "june-2007"]),
    ("LGPL-2.1", "copyleft", ["lgpl-name", "february-1999"]),
    ("LGPL-3.0", "copyleft", ["lgpl-name", "june-2007"]),
    ("AGPL-3.0", "copyleft", ["agpl-name", "november-2007"]),
    ("MPL-2.0", "copyleft", ["mpl-title"]),
    ("BSD-2-Clause", "permissive", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("BSD-3-Clause", "permissive", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    # The copyright line of these licences ends with a reservation that the grant then takes back.
    ("BSD-2-Clause", "permissive", ["reserved", "bsd-grant", "bsd-source", "bsd-binary"]),
    ("BSD-3-Clause", "permissive", ["reserved", "bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("ISC", "permissive", ["isc-grant"]),
    ("MPL-2.0", "copyleft", ["mpl-notice"]),
    ("Unlicense", "public domain", ["unlicense-grant"]),
    ("CC-BY-4.0", "permissive", ["cc-by"]),
    ("CC-BY-SA-4.0", "copyleft", ["cc-by-sa"]),
    ("CC-BY-NC-4.0", "non-commercial", ["cc-by-nc"]),
    ("CC-BY-ND-4.0", "no derivatives", ["cc-by-nd"]),
    ("all-rights-reserved", "proprietary", ["reserved"]),
]

# Source files often name their licence in a tag of one line; GNU licences have two more identifiers each.
for _name, _kind in sorted({(name, kind) for name, kind, _ in RULES if kind != "proprietary"}):
    for _tag in [_name, f"{_name}-only", f"{_name}-or-later"] if "GPL" in _name else [_name]:
        SENTENCES[f"tag-{_tag}"] = f"SPDX-License-Identifier: {_tag}"
        RULES.append((_name, _kind, [f"tag-{_tag}"]))

#: Spaces after punctuation, but not between "v." and a version number or inside a licence tag.
_SENTENCE_END = r"(?<=[.;:!?])(?<!Identifier:)(?!(?<=\b[vV]\.)\s+\d)\s+"


def normalized(sentence: Column) -> Column:
    """Lower-case letters and digits with single spaces: wording without its typography."""
    return F.trim(F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}]+", " "))


def known_sentences(spark: SparkSession) -> DataFrame:
    rows = spark.createDataFrame(list(SENTENCES.items()), "sentence_id string, sentence string")
    return rows.select("sentence_id", normalized(F.col("sentence")).alias("sentence"))


def _line(ids: list[str]) -> str:
    return "".join(f"<{i}>" for i in ids)


def find_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: the key, its ``licenses`` and their ``kinds``, both sorted, and ``n_sentences``.

    Sentences end at punctuation and blank lines, so licence texts may be wrapped; each line of such a
    sentence is looked up as well. ``n_sentences`` is the number of different known sentences found.
    Documents without a notice, such as null and empty texts, have empty lists. Rows that repeat a key
    share the notices of all its rows; rows without a key have empty lists.
    """
    spark = docs.sparkSession
    # Both constant tables above have a fixed, small size, so they are broadcast.
    sentences = F.broadcast(known_sentences(spark))
    rules = F.broadcast(spark.createDataFrame([(_line(ids), name, kind) for name, kind, ids in RULES], "rule string, license string, kind string"))
    longest_first = "|".join(re.escape(_line(ids)) for _, _, ids in sorted(RULES, key=lambda rule: -len(rule[2])))
    lines = F.array_distinct(F.transform(F.concat(F.array("part"), F.split("part", r"\n+")), normalized))
    found = (
        docs.filter(F.col(key).isNotNull() & F.col(text).isNotNull()).select(F.col(key).alias("key"), F.col(text).alias("text"))
        .select("key", F.xxhash64("text").alias("version"), F.posexplode(F.split("text", rf"\n\s*\n|{_SENTENCE_END}")).alias("place", "part"))
        .filter(F.length("part") >= 10)
        .select("key", "version", "place", F.posexplode(lines).alias("line", "sentence")).join(sentences, "sentence")
    )
    ordered = found.groupBy("key", "version").agg(F.array_sort(F.collect_set(F.struct("place", "line", "sentence_id"))).alias("found"))
    ordered = ordered.select("key", F.col("found.sentence_id").alias("ids"))
    matches = F.regexp_extract_all(F.concat(F.lit("<"), F.array_join("ids", "><"), F.lit(">")), F.lit(longest_first), F.lit(0))
    matched = (
        ordered.select("key", "ids", F.explode_outer(matches).alias("rule")).join(rules, "rule", "left")
        .groupBy("key").agg(
            F.sort_array(F.collect_set("license")).alias("licenses"),
            F.sort_array(F.collect_set("kind")).alias("kinds"),
            F.size(F.array_distinct(F.flatten(F.collect_set("ids")))).alias("n_sentences"),
        )
    )
    none = F.array().cast("array<string>")
    return docs.select(F.col(key).alias("key")).join(matched, "key", "left").select(
        F.col("key").alias(key), F.coalesce("licenses", none).alias("licenses"), F.coalesce("kinds", none).alias("kinds"), F.coalesce("n_sentences", F.lit(0)).cast("long").alias("n_sentences")
    )
