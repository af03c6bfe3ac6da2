"""Recognise licences by their sentences.

A text's sentences are normalised and looked up among known licence sentences, which may
be wrapped over several lines.  The identifiers found, in order, are matched against rules;
an earlier rule takes its identifiers away from later ones.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import without

_GNU = {"gpl": ("general public license", ("2", "3")), "lgpl": ("lesser general public license", ("2 1", "3")),
        "agpl": ("affero general public license", ("3",))}
_FREE = "this ? is free software you can redistribute it and or modify it under the terms of the gnu"
_CC = {"by": "attribution", "by sa": "attribution sharealike", "by nc": "attribution noncommercial", "by nd": "attribution noderivatives",
       "by nc sa": "attribution noncommercial sharealike", "by nc nd": "attribution noncommercial noderivatives"}


def _gnu_sentences() -> dict[str, str]:
    """Headers and titles of the GNU licences, for each version."""
    found = {}
    for short, (name, versions) in _GNU.items():
        found |= {f"see the gnu {name} for more details": f"{short}-details",
                  f"you should have received a copy of the gnu {name} along with this ?": f"{short}-copy"}
        for version in versions:
            one = f"{short}-{version.replace(' ', '.')}"
            found |= {
                f"{_FREE} {name} as published by the free software foundation either version {version} of the license or at your option any later version": f"{one}-or-later",
                f"{_FREE} {name} as published by the free software foundation version {version} of the license": one,
                f"{_FREE} {name} version {version} as published by the free software foundation": one,
                f"licensed under the gnu {name} version {version}": one,
                f"this work is licensed under the gnu {name} version {version}": one,
            }
    dates = {"gpl-2": "june 1991", "gpl-3": "29 june 2007", "lgpl-2.1": "february 1999", "lgpl-3": "29 june 2007", "agpl-3": "19 november 2007"}
    for one, date in dates.items():
        short, version = one.split("-")
        found[f"gnu {_GNU[short][0]} version {version.replace('.', ' ')} {date}"] = one
    return found


#: Normalised sentences (lower case, letters and digits only) and their identifiers.
#: A ``?`` stands for any word and ``*``, not at the beginning, for any words.
SENTENCES = _gnu_sentences() | {
    f"{start}licensed under a creative commons {name} 4 0 international license": f"cc-{short.replace(' ', '-')}-4"
    for short, name in _CC.items() for start in ("", "this work is ")
} | {f"licensed under cc {short} 4 0": f"cc-{short.replace(' ', '-')}-4" for short in _CC} | {
    "licensed under the apache license version 2 0": "apache-2",
    "licensed under the apache license version 2 0 the license": "apache-2",
    "you may not use this file except in compliance with the license": "apache-compliance",
    "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license": "apache-2",
    "you may obtain a copy of the license at ? www apache org licenses license 2 0": "apache-copy",
    "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis without warranties or conditions of any kind either express or implied": "apache-warranty",
    "see the license for the specific language governing permissions and limitations under the license": "apache-limits",
    "apache license version 2 0 january 2004": "apache-2",
    "released under the mit license": "mit",
    "licensed under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction": "mit-grant",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions": "mit-grant",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software": "mit-notice",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies": "isc",
    "permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies": "isc",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd-grant",
    "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer": "bsd-source",
    "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution": "bsd-binary",
    "neither the name of * nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission": "bsd-names",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl-2",
    "if a copy of the mpl was not distributed with this file you can obtain one at ? mozilla org mpl 2 0": "mpl-copy",
    "mozilla public license version 2 0": "mpl-2",
    "to the extent possible under law * waived all copyright and related or neighboring rights to *": "cc0-1",
    "cc0 1 0 universal": "cc0-1",
    "all rights reserved": "all-rights",
}

#: Licences and the identifiers that show them, one after another; the first rule that fits counts.
RULES = (
    ("Apache-2.0", ("apache-2", "apache-compliance")),
    ("Apache-2.0", ("apache-2",)),
    ("GPL-3.0-or-later", ("gpl-3-or-later",)),
    ("GPL-2.0-or-later", ("gpl-2-or-later",)),
    ("LGPL-3.0-or-later", ("lgpl-3-or-later",)),
    ("LGPL-2.1-or-later", ("lgpl-2.1-or-later",)),
    ("AGPL-3.0-or-later", ("agpl-3-or-later",)),
    ("GPL-3.0", ("gpl-3",)),
    ("GPL-2.0", ("gpl-2",)),
    ("LGPL-3.0", ("lgpl-3",)),
    ("LGPL-2.1", ("lgpl-2.1",)),
    ("AGPL-3.0", ("agpl-3",)),
    ("MPL-2.0", ("mpl-2",)),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("BSD-3-Clause", ("bsd-3",)),
    ("BSD-2-Clause", ("bsd-2",)),
    ("ISC", ("isc",)),
    ("MIT", ("mit-grant", "mit-notice")),
    ("MIT", ("mit",)),
    ("CC-BY-NC-4.0", ("cc-by-nc-4",)),
    ("CC-BY-SA-4.0", ("cc-by-sa-4",)),
    ("CC-BY-ND-4.0", ("cc-by-nd-4",)),
    ("CC-BY-NC-SA-4.0", ("cc-by-nc-sa-4",)),
    ("CC-BY-NC-ND-4.0", ("cc-by-nc-nd-4",)),
    ("CC-BY-4.0", ("cc-by-4",)),
    ("CC0-1.0", ("cc0-1",)),
    ("All rights reserved", ("all-rights",)),
)

# Short identifiers name licences too, as in a line ``SPDX-License-Identifier: MIT``.
SENTENCES |= {f"spdx license identifier {re.sub('[^a-z0-9]+', ' ', form.lower())}": shown[0]
              for name, shown in RULES if len(shown) == 1 for form in (name, f"{name}-only")}

_LIKELY = r"(?i)licen[sc]e|rights\s+reserved|permission|permitted|free\s+software|neighboring|cc0"


def _pattern(sentence: str, gap: str = " ") -> str:
    """A regular expression for a known sentence, with ``gap`` between its words."""
    return gap.join({"?": "[a-z0-9]+", "*": "[a-z0-9E ]+?"}.get(word, word) for word in sentence.split(" "))


def scan_licenses(documents: DataFrame, sentences: dict[str, str] = SENTENCES, rules=RULES) -> DataFrame:
    """Add the licences that each document's ``text`` states.

    ``license_sentences`` has the identifiers of its licence sentences in their order,
    with ``unknown`` for a sentence that speaks of a licence but isn't known;
    ``licenses`` has the licences that rules make of them, each once, in the order of
    the rules.  Reserved rights are only reported where no licence is stated.  Both are empty for texts without such sentences and for null texts.
    Sentences end at line ends, full stops and colons, but a known sentence may go on over
    these, as in wrapped texts.  Input columns with the names of results are replaced.
    """
    open_ones = {k: v for k, v in sentences.items() if {"?", "*"} & set(k.split(" "))}
    known = F.create_map(*(F.lit(x) for k, v in sentences.items() if k not in open_ones for x in (k, v)))

    def identifier(sentence):
        plain = F.regexp_replace(sentence, "^[a-z0-9] |E ", "")
        return F.coalesce(known[plain], *(F.when(plain.rlike(f"^{_pattern(k)}$"), v) for k, v in open_ones.items()), F.lit("unknown"))

    # In lower-case text a capital E can mark the ends.  A number or letter may stand before list items.
    ends = F.regexp_replace(F.lower("text"), r"[\n\r]+|(?<=[.!?:])\s+", " E ")
    plain = F.regexp_replace(F.concat(F.lit("E "), ends, F.lit(" E")), "[^a-z0-9E]+", " ")
    whole = "|".join(_pattern(k, " (?:E )*+") for k in sorted(sentences, key=len, reverse=True))
    either = rf"(?<=E )(?:(?:[a-z0-9] )?(?:{whole})(?= (?:[a-z0-9] )?E)|[a-z0-9 ]*?\blicen[sc]ed?\b[a-z0-9 ]*+)"
    none = F.array().cast("array<string>")
    found = F.transform(F.regexp_extract_all(plain, F.lit(either), F.lit(0)), identifier)
    out = without(documents, ["license_sentences", "licenses"]).withColumn(
        "license_sentences", F.when(F.col("text").rlike(_LIKELY), found).otherwise(none))

    # A rule's identifiers leave their marks behind, so that those around them don't become neighbours.
    state = F.struct(F.concat(F.lit(";"), F.array_join("license_sentences", ";"), F.lit(";")).alias("left"), none.alias("licenses"))
    for name, sequence in rules:
        pattern = f"(?<=;){';'.join(map(re.escape, sequence))}(?=;)"

        def apply(s):
            shown = F.when(s["left"].rlike(pattern), F.array(F.lit(name))).otherwise(none)
            return F.struct(F.regexp_replace(s["left"], pattern, "").alias("left"), F.concat(s["licenses"], shown).alias("licenses"))

        # Within a lambda the state so far is computed once, however often it is used.
        state = F.transform(F.array(state), apply)[0]
    named = F.filter("licenses", lambda name: name != "All rights reserved")
    out = out.withColumn("licenses", F.array_distinct(state["licenses"]))
    return out.withColumn("licenses", F.when(F.size(named) > 0, named).otherwise(F.col("licenses")))
