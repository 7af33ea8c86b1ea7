"""License detection by ordered signature rules.

Hundreds of patterns are laid over the words of a text.  Each has a keyword, and only rules
whose keyword occurs are tried.  Where detections overlap, one that lies within a better or
longer one is dropped, so "GNU Lesser General Public License" is not also a "Public License".
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.own_columns import set_aside
from tallyspark.llm.text_columns import blocks, match_spans, once

#: Phrases that always count, as words in lower case, and their labels.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: Licenses with versions: label, keyword and pattern of the full name, abbreviation, versions, label without a version.
VERSIONED = (
    ("gpl", "general public licen", r"(?:gnu )?general public licen[cs]e", "gpl", ("1", "2", "3"), "gpl"),
    ("lgpl", "general public licen", r"(?:gnu )?(?:lesser|library) general public licen[cs]e", "lgpl", ("2", "2.1", "3"), "lgpl"),
    ("agpl", "affero general public", r"(?:gnu )?affero general public licen[cs]e", "agpl", ("1", "3"), "agpl-3"),
    ("gfdl", "free documentation licen", r"(?:gnu )?free documentation licen[cs]e", "gfdl", ("1.1", "1.2", "1.3"), "gfdl"),
    ("apache", "apache", r"apache (?:software )?licen[cs]e", "apache", ("1", "1.1", "2"), "apache"),
    ("mpl", "mozilla public", r"mozilla public licen[cs]e", "mpl", ("1", "1.1", "2"), "mpl"),
    ("epl", "eclipse public", r"eclipse public licen[cs]e", "epl", ("1", "2"), "epl"),
    ("cddl", "common development and distribution", r"common development and distribution licen[cs]e", "cddl", ("1", "1.1"), "cddl-1"),
    ("eupl", "european union public", r"european union public licen[cs]e", "eupl", ("1.1", "1.2"), "eupl-1.2"),
    ("ofl", "open font licen", r"(?:sil )?open font licen[cs]e", "ofl", ("1", "1.1"), "ofl-1.1"),
    ("artistic", "artistic licen", r"artistic licen[cs]e", "artistic", ("1", "2"), "artistic"),
    ("boost", "boost software", r"boost software licen[cs]e", "boost", ("1",), "boost-1"),
    ("odbl", "open database licen", r"open (?:data commons open )?database licen[cs]e", "odbl", ("1",), "odbl"),
    ("busl", "business source licen", r"business source licen[cs]e", "busl", ("1.1",), "busl"),
    ("sspl", "server side public", r"server side public licen[cs]e", "sspl", ("1",), "sspl"),
)
#: Abbreviations that mean the license without a version as well.
ALONE = ("gpl", "lgpl", "agpl", "gfdl", "mpl", "cddl", "eupl", "odbl", "busl", "sspl")
#: Label, keyword and pattern of other names, on lower-case words with single spaces.
NAMES = (
    ("mit", "mit ", r"mit"),
    ("bsd-2-clause", "bsd", r"(?:bsd 2 clause|2 clause bsd)"),
    ("bsd-2-clause", "simplified bsd", r"simplified bsd"),
    ("bsd-2-clause", "freebsd", r"freebsd"),
    ("bsd-3-clause", "bsd", r"(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd|revised bsd)"),
    ("bsd-4-clause", "bsd", r"(?:bsd 4 clause|4 clause bsd|original bsd)"),
    ("bsd", "bsd", r"bsd(?: style)?"),
    ("0bsd", "0bsd", r"0bsd"),
    ("cc0", "cc0", r"cc0(?: 1 0)?(?: universal)?"),
    ("cc-by", "cc by", r"cc by(?: \d 0)?"),
    ("cc-by-sa", "cc by", r"cc by sa(?: \d 0)?"),
    ("cc-by-nd", "cc by", r"cc by nd(?: \d 0)?"),
    ("cc-by-nc", "cc by", r"cc by nc(?: \d 0)?"),
    ("cc-by-nc-sa", "cc by", r"cc by nc sa(?: \d 0)?"),
    ("cc-by-nc-nd", "cc by", r"cc by nc nd(?: \d 0)?"),
    ("cc-by", "creative commons", r"creative commons attribution(?: \d 0)?(?: international| unported)?"),
    ("cc-by-sa", "creative commons", r"creative commons attribution share ?alike(?: \d 0)?(?: international| unported)?"),
    ("cc-by-nd", "creative commons", r"creative commons attribution no ?deriv(?:ative)?s?(?: \d 0)?(?: international| unported)?"),
    ("cc-by-nc", "creative commons", r"creative commons attribution non ?commercial(?: \d 0)?(?: international| unported)?"),
    ("cc-by-nc-sa", "creative commons", r"creative commons attribution non ?commercial share ?alike(?: \d 0)?(?: international| unported)?"),
    ("cc-by-nc-nd", "creative commons", r"creative commons attribution non ?commercial no ?deriv(?:ative)?s?(?: \d 0)?(?: international| unported)?"),
    ("isc", "isc ", r"isc"),
    ("zlib", "zlib", r"zlib(?: libpng)?"),
    ("unlicense", "unlicense", r"unlicense"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("python", "python software foundation", r"python software foundation"),
    ("postgresql", "postgresql", r"postgresql"),
    ("ms-pl", "microsoft public", r"microsoft public"),
    ("ms-pl", "ms pl", r"ms pl"),
    ("ms-rl", "microsoft reciprocal", r"microsoft reciprocal"),
    ("ms-rl", "ms rl", r"ms rl"),
)
#: How texts state a license, with the priority of the statement from 0 to 100.
STATEMENTS = (
    (95, r"spdx license identifier {}"),
    # Further licenses of an SPDX expression, such as "MIT OR Apache-2.0".
    (95, r"(?:or|and) {}(?<=spdx license identifier [^\n]{{1,60}})"),
    (90, r"(?:(?:licensed|released|distributed|available|published|provided|offered) under|governed by) (?:the |an? )?(?:terms of )?(?:the )?{}(?: licen[cs]e)?"),
    (80, r"under (?:the )?terms (?:and conditions )?of (?:the )?{}(?: licen[cs]e)?"),
    (80, r"subject to (?:the )?(?:terms of )?(?:the )?{}(?: licen[cs]e)?"),
    (70, r"licen[cs]e {}"),
    (60, r"(?:the )?{} licen[cs]e"),
)
#: Identifiers that mean a license only behind "SPDX-License-Identifier:".
SPDX_ONLY = (
    ("boost-1", "bsl 1 0"), ("python", "(?:psf|python) 2 0(?: 1)?"), ("ncsa", "ncsa"), ("x11", "x11"), ("w3c", "w3c"),
    ("openssl", "openssl"), ("php", r"php 3 0\d?"), ("ruby", "ruby"), ("vim", "vim"), ("afl-3", "afl 3 0"), ("osl-3", "osl 3 0"),
    ("upl-1", "upl 1 0"), ("cpl-1", "cpl 1 0"), ("ecl-2", "ecl 2 0"), ("mit-0", "mit 0"), ("cecill", r"cecill(?: [bc]| \d \d)?"),
    ("blueoak-1", "blueoak 1 0 0"), ("mulan-psl-2", "mulanpsl 2 0"), ("libpng", r"libpng(?: 2 0)?"), ("apsl-2", "apsl 2 0"),
)
_BSD = r"redistribution and use in source and binary forms"
#: Sentences of license texts: label, keyword and pattern.
TEXTS = (
    ("mit", "permission is hereby granted", r"permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("boost-1", "permission is hereby granted", r"permission is hereby granted free of charge to any person or organization obtaining a copy of the software"),
    ("isc", "permission to use copy", r"permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted provided"),
    ("0bsd", "permission to use copy", r"permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted(?! provided)"),
    ("postgresql", "permission to use copy", r"permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement"),
    ("bsd", "redistribution and use", _BSD),
    ("bsd-2-clause", "redistribution and use", _BSD + r"(?: [^ ]++){0,120}? provided with the distribution this software is provided"),
    ("bsd-3-clause", "redistribution and use", _BSD + r"(?: [^ ]++){0,120}? neither the names? of"),
    ("bsd-4-clause", "redistribution and use", _BSD + r"(?: [^ ]++){0,120}? all advertising materials mentioning features(?:(?: [^ ]++){0,60}? neither the names? of)?"),
    ("zlib", "without any express or implied warranty", r"without any express or implied warranty in no event will the authors be held liable"),
    ("unlicense", "free and unencumbered", r"free and unencumbered software released into the public domain"),
    ("cc0", "related or neighboring rights", r"copyright and related or neighboring rights"),
    ("python", "psf hereby grants", r"psf hereby grants licensee"),
    ("wtfpl", "do what the", r"do what the fuck you want to public license"),
)
#: Weaker statements: label, keyword, priority and pattern.
OTHERS = (
    ("other", "spdx license identifier", 50, r"spdx license identifier [^ ]+"),
    ("gpl", "gpl", 50, r"the (?:gnu )?gpl"),
    ("lgpl", "lgpl", 50, r"the (?:gnu )?lgpl"),
    ("agpl-3", "agpl", 50, r"the (?:gnu )?agpl"),
    ("public-domain", "public domain", 50, r"(?:in|into|to) the public domain"),
    ("proprietary", "all rights reserved", 40, r"all rights reserved"),
)
#: "All rights reserved" is part of the notice of a license that follows within so many words.
NOTICE_WORDS = 30
_RULES = "array<struct<keyword:string,rules:array<struct<label:string,priority:int,pattern:string>>>>"
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Each phrase and each rule needs one of these.
GATE_WORDS = ("licen", "under", "spdx", "public", "reserved", "subject", "cc", "gpl", "govern", "permission", "redistribution", "warranty", "neighboring")


def _versions() -> Iterator[tuple[str, str, str, bool]]:
    """Label, keyword and pattern of each version of a license, and whether the name alone states it."""
    for label, keyword, name, short, versions, any_version in VERSIONED:
        published = r"(?: as published by the free software foundation)?(?: either)?" if "gnu" in name else ""
        yield any_version, keyword, name, True
        if short in ALONE:
            yield any_version, short, f"(?:gnu )?{short}", False
        for version in versions:
            number = version.replace(".", " ") if "." in version else f"{version}(?: 0)?"
            wanted = rf"(?: version| ver)?(?: ?v)? ?{number}(?: only| or later)?"
            yield f"{label}-{version}", keyword, f"(?:{name}{published}{wanted}|version {number} of the {name})", True
            yield f"{label}-{version}", short, f"(?:gnu )?{short}{wanted}", short.endswith("gpl")


@lru_cache(maxsize=1)
def rules_json() -> str:
    """All rules by keyword: each statement with each name, unmistakable names alone, and sentences of license texts."""
    names = [*_versions(), *((*name, False) for name in NAMES)]
    rules = [(label, keyword, priority, statement.format(name)) for label, keyword, name, _ in names for priority, statement in STATEMENTS]
    rules += [(label, keyword, 60, f"(?:the )?{name}") for label, keyword, name, alone in names if alone]
    rules += [(label, "spdx license identifier", priority, statement.format(name)) for label, name in SPDX_ONLY for priority, statement in STATEMENTS[:2]]
    rules += [(label, keyword, 85, pattern) for label, keyword, pattern in TEXTS]
    groups = defaultdict(list)
    for label, keyword, priority, pattern in [*rules, *OTHERS]:
        groups[f" {keyword}"].append({"label": label, "priority": priority, "pattern": f"(?<= ){pattern}(?= )"})
    return json.dumps([{"keyword": keyword, "rules": found} for keyword, found in groups.items()])


def _placed(words: Column, pattern: str | Column) -> Column:
    """Matches on a text of single-spaced words as first word, last word + 1."""
    def spaces(part: Column) -> Column:
        return F.regexp_count(part, F.lit(" "))

    return F.transform(match_spans(words, pattern, measure=spaces), lambda m: F.struct((m["start"] - 1).alias("start"), m["end"].alias("end")))


def _unsuppressed(found: Column) -> Column:
    """Detections that no other suppresses, in order of their place.

    Another detection suppresses one that it covers if it is better, or as good and longer, and
    an unnamed owner's notice that it is part of.  Only blocks of detections near enough are searched.
    """
    def suppresses(o: Column, d: Column) -> Column:
        length = d["end"] - d["start"]
        return (o["start"] <= d["start"]) & (o["end"] >= d["end"]) & (
            (o["end"] - o["start"] > length) & (o["priority"] >= d["priority"])
            | (o["end"] - o["start"] == length) & (o["priority"] > d["priority"])) | (
            (d["label"] == "proprietary") & (o["label"] != "proprietary") & o["start"].between(d["end"], d["end"] + NOTICE_WORDS))

    def left(parts: Column) -> Column:
        near = F.transform(parts, lambda part: F.struct(
            part[0]["start"].alias("first"), F.array_max(part["end"]).alias("last"), part.alias("found")))
        return once(near, lambda near: F.filter(F.flatten(parts), lambda d: ~F.exists(near, lambda part: (
            part["first"] <= d["end"] + NOTICE_WORDS) & (part["last"] >= d["start"]) & F.exists(part["found"], lambda o: suppresses(o, d)))))

    # Several rules may find the same; in order, equal detections are neighbours.
    different = once(F.array_sort(found), lambda all_: F.filter(all_, lambda d, at: (at == 0) | (d != F.get(all_, at - 1))))
    return once(blocks(different), left)


def scan_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with n_words, ``phrases`` and ``licenses``.

    ``phrases`` has every place of a fixed phrase (start, end, label), ``licenses`` the rule
    detections that are left after suppression (start, end, label, priority).  Places count
    words of letters, digits and non-ASCII characters from 0, ends excluded.  A null text
    and one without words have none.  Repeated rows stay, and other columns are kept unless
    they are named like the new ones.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    spaced = F.translate(F.regexp_replace(content, _BETWEEN, " "), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    # Every text starts and ends with one space, and word 0 stands behind the first.
    docs, back = set_aside(docs, "_lower", "_words", "_found")
    columns = [c for c in docs.columns if c not in ("n_words", "phrases", "licenses")]
    docs = docs.withColumn("_lower", F.lower(content))
    gate = reduce(Column.__or__, [F.contains("_lower", F.lit(part)) for part in GATE_WORDS])
    docs = docs.withColumn("_words", F.when(gate, F.concat(F.lit(" "), F.trim(spaced), F.lit(" "))))
    words = F.col("_words")
    phrase_type, rule_type = "array<struct<start:int,end:int,label:string>>", "array<struct<start:int,end:int,label:string,priority:int>>"

    def phrase(value: str, label: str) -> Column:
        found = F.transform(_placed(words, f"(?<= ){value}(?= )"), lambda m: F.struct(m["start"], m["end"], F.lit(label)))
        return F.when(F.contains(words, F.lit(f" {value} ")), found.cast(phrase_type)).otherwise(F.array().cast(phrase_type))

    groups = F.filter(F.from_json(F.lit(rules_json()), _RULES), lambda group: F.contains(words, group["keyword"]))
    tried = F.flatten(F.transform(groups, lambda group: F.filter(group["rules"], lambda rule: F.rlike(words, rule["pattern"]))))
    found = F.flatten(F.transform(tried, lambda rule: F.transform(_placed(words, rule["pattern"]), lambda m: F.struct(
        m["start"].alias("start"), m["end"].alias("end"), rule["label"].alias("label"), rule["priority"].alias("priority")))))
    docs = docs.withColumn("_found", F.when(F.rlike(words, F.lit(
        "licen[cs]e|spdx|public domain|rights reserved|under |subject to |governed by |permission |redistribution |warranty |neighboring rights|gpl")), found).cast(rule_type))

    none = F.array().cast(phrase_type)
    return back(docs.select(
        *columns, F.regexp_count(content, F.lit(_WORD)).cast("long").alias("n_words"),
        F.when(words.isNull(), none).otherwise(F.array_sort(F.concat(*[phrase(*x) for x in PHRASES.items()]))).alias("phrases"),
        F.when(F.size("_found") > 0, _unsuppressed(F.col("_found"))).otherwise(F.array().cast(rule_type)).alias("licenses")))
