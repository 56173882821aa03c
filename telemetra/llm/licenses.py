"""License scan: ordered signature rules on the words of a text.

Texts are compared as lower-case words, so that line breaks, punctuation and case
don't matter. A cheap search for a few keywords decides which texts are looked at
closely; there, every rule is tried only around its own keyword. Of detections that
lie within each other the longest stays, and of equal spans the rule that comes first.

Everything runs as built-in functions within the scan of the documents; nothing is
shuffled.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Phrases that are always reported, wherever they stand, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Licenses: label, the word that a text must have, the name as a pattern, versions.
NAMES = (
    ("apache", "apache", "apache(?: software)?(?: foundation)?", "1 0|1 1|2 0"),
    ("mit", "mit", "mit(?: x11| expat)?", ""),
    ("x11", "x11", "x11", ""),
    ("isc", "isc", "isc", ""),
    ("isc", "consortium", "internet systems consortium", ""),
    ("bsd-2-clause", "bsd", "(?:simplified|freebsd|2 clause|two clause) bsd|bsd (?:2|two) clause", ""),
    ("bsd-3-clause", "bsd", "(?:new|revised|modified|3 clause|three clause) bsd|bsd (?:3|three) clause", ""),
    ("bsd-4-clause", "bsd", "(?:original|4 clause|four clause) bsd|bsd (?:4|four) clause", ""),
    ("bsd", "bsd", "(?:berkeley )?bsd", ""),
    ("agpl", "affero", "(?:gnu )?affero(?: general public)?", "1 0|3 0|3"),
    ("agpl", "agpl", "(?:gnu )?agpl", "1 0|3 0|3"),
    ("lgpl", "lesser", "(?:gnu )?lesser(?: general public)?", "2 1|3 0|3"),
    ("lgpl", "library", "(?:gnu )?library general public", "2 0|2"),
    ("lgpl", "lgpl", "(?:gnu )?lgpl", "2 0|2 1|3 0|3"),
    ("gpl", "general", "(?:gnu )?general public", "1 0|1|2 0|2|3 0|3"),
    ("gpl", "gpl", "(?:gnu )?gpl", "1 0|1|2 0|2|3 0|3"),
    ("gfdl", "documentation", "(?:gnu )?free documentation", "1 1|1 2|1 3"),
    ("mpl", "mozilla", "mozilla(?: public)?", "1 0|1 1|2 0"),
    ("epl", "eclipse", "eclipse(?: public)?", "1 0|2 0"),
    ("eupl", "european", "european union(?: public)?", "1 1|1 2"),
    ("cddl", "distribution", "common development and distribution", "1 0|1 1"),
    ("cpl", "common", "common public", "1 0"),
    ("artistic", "artistic", "(?:perl )?artistic", "1 0|2 0"),
    ("boost", "boost", "boost(?: software)?", "1 0"),
    ("zlib", "zlib", "zlib(?: libpng)?", ""),
    ("python", "python", "python software foundation", "2 0"),
    ("postgresql", "postgresql", "postgresql", ""),
    ("unlicense", "unlicense", "unlicense", ""),
    ("wtfpl", "wtfpl", "wtfpl", ""),
    ("ofl", "font", "(?:sil )?open font", "1 0|1 1"),
    ("odbl", "database", "open (?:data commons open )?database", "1 0"),
    ("cc0", "cc0", "cc0", "1 0"),
    ("cc-by-nc-nd", "cc", "cc by nc nd", "2 0|3 0|4 0"),
    ("cc-by-nc-sa", "cc", "cc by nc sa", "2 0|3 0|4 0"),
    ("cc-by-nc", "cc", "cc by nc", "2 0|3 0|4 0"),
    ("cc-by-nd", "cc", "cc by nd", "2 0|3 0|4 0"),
    ("cc-by-sa", "cc", "cc by sa", "2 0|3 0|4 0"),
    ("cc-by", "cc", "cc by", "2 0|3 0|4 0"),
    ("cc-by-nc-nd", "creative", "creative commons attribution non ?commercial no ?deriv(?:ative)?s", "3 0|4 0"),
    ("cc-by-nc-sa", "creative", "creative commons attribution non ?commercial share ?alike", "3 0|4 0"),
    ("cc-by-nc", "creative", "creative commons attribution non ?commercial", "3 0|4 0"),
    ("cc-by-nd", "creative", "creative commons attribution no ?deriv(?:ative)?s", "3 0|4 0"),
    ("cc-by-sa", "creative", "creative commons attribution share ?alike", "3 0|4 0"),
    ("cc-by", "creative", "creative commons attribution", "3 0|4 0"),
)
#: Words that tie a name to a grant of rights.
_GRANT = "(?:licen[sc]ed|released|distributed|available|published|provided|covered) (?:under|by) (?:the )?(?:terms of (?:the )?)?"
_LICENSE = "(?: public)?(?: licen[sc]e)?(?: international)?"
_VERSION = "(?: version| v|)"
#: What the texts of licenses say, mostly in their first sentence: label, keyword, pattern.
TEXTS = (
    ("mit", "obtaining", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("boost-1.0", "obtaining", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software"),
    ("isc", "fee", "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted provided that"),
    ("0bsd", "fee", "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted"),
    ("hpnd", "fee", "permission to use copy modify and distribute this software and its documentation for any purpose(?: and)? without fee is hereby granted"),
    ("postgresql", "agreement", "for any purpose without fee and without a written agreement is hereby granted"),
    ("bsd", "redistribution", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd-4-clause", "advertising", "all advertising materials mentioning features or use of this software must display"),
    ("zlib", "anyone", "permission is granted to anyone to use this software for any purpose"),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain"),
    ("cc0", "deed", "the person who associated a work with this deed has dedicated the work to the public domain"),
    ("python", "python", f"{_GRANT}python licen[sc]e"),
)
#: Licenses whose notice gives the version after their publisher: label, name, versions.
PUBLISHED = (
    ("gpl", "gnu general public license", "1|2|3"),
    ("lgpl", "gnu lesser general public license", "2 1|3"),
    ("lgpl", "gnu library general public license", "2"),
    ("agpl", "gnu affero general public license", "3"),
)
#: Notices that name no license: label, keyword, pattern, relevance.
NOTICES = (
    ("reserved", "reserved", "(?:all|some|no) rights(?: are)? reserved", 0.8),
    ("copyright", "copyright", r"copyright (?:c )?(?:by )?(?:19|20)\d\d", 0.6),
    ("public-domain", "domain", "(?:in|into|to) the public domain", 0.8),
    ("proprietary", "proprietary", "proprietary and confidential", 0.9),
)
#: Words looked at on either side of a rule's keyword.
REACH = 16
#: Follows the keyword that a match must cover; no word has it.
MARK = "#"
_WORD = r"[0-9A-Za-z\x{80}-\x{10ffff}]+"
_NO_WORD = r"[^0-9A-Za-z\x{80}-\x{10ffff}]+"


class Rule(NamedTuple):
    """``place`` orders the rules; the first wins for equal spans.

    Every match of ``pattern`` has ``keyword`` as one of its words.
    """

    place: int
    keyword: str
    pattern: str
    label: str
    relevance: float


def signature_rules() -> list[Rule]:
    """All rules in order: for each license the strictest patterns come first."""
    found = []
    for label, keyword, name, versions in NAMES:
        name = f"(?:{name})"
        short, spdx = label.split("-")[0], f"spdx licen[sc]e identifier {label.replace('-', ' ')}"
        for version in filter(None, versions.split("|")):
            full = f"{label}-{version.replace(' ', '.')}"
            found.append((keyword, f"{_GRANT}{name}{_LICENSE}{_VERSION} v?{version}", full, 1.0))
            found.append((short, f"{spdx} {version}", full, 1.0))
            found.append((keyword, f"{name}{_LICENSE}{_VERSION} v?{version}", full, 0.9))
        found.append((keyword, f"{_GRANT}{name}{_LICENSE}", label, 0.9))
        found.append((short, spdx, label, 0.9))
        found.append((keyword, f"{name} (?:public )?licen[sc]e", label, 0.7))
    for label, name, versions in PUBLISHED:
        for version in versions.split("|"):
            full = f"{label}-{version.replace(' ', '.')}"
            notice = f"{name} as published by the free software foundation(?: either)? version {version}(?: of the license)?"
            found.append(("foundation", f"{notice} or at your option any later version", f"{full}-or-later", 1.0))
            found.append(("foundation", notice, full, 1.0))
    found += [(keyword, pattern, label, 1.0) for label, keyword, pattern in TEXTS]
    found += [(keyword, pattern, label, relevance) for label, keyword, pattern, relevance in NOTICES]
    return [Rule(place, *rule) for place, rule in enumerate(dict.fromkeys(found))]


def keyword_pattern(rules: list[Rule]) -> str:
    """A text that this doesn't match has neither a phrase nor a match of ``rules``.

    It finds the rules' keywords and the longest word of each phrase, as whole words.
    """
    words = {r.keyword for r in rules} | {max(p.split(" "), key=len) for p in PHRASES}
    return f"(?i)(?:^|{_NO_WORD[:-1]})(?:{'|'.join(sorted(words))})(?:{_NO_WORD[:-1]}|$)"


def _phrase_starts(words: Column, phrase: str) -> Column:
    """Numbers of the words at which ``phrase`` starts."""
    first, *rest = phrase.split(" ")

    def starts(word: Column, i: Column) -> Column:
        found = word == first
        for k, other in enumerate(rest, 1):
            found = found & F.coalesce(F.get(words, i + k) == other, F.lit(False))
        return F.when(found, i)

    return F.array_compact(F.transform(words, starts))


def _detections(words: Column, rules: list[Rule]) -> Column:
    """Every rule's match at each place of its keyword: start, end, order, label, relevance.

    The keyword's word is marked, and patterns match only the marked one. So other
    mentions nearby neither hide a match nor are found twice.
    """
    by_keyword: dict[str, list[Column]] = {}
    for r in rules:
        marked = re.sub(rf"\b{r.keyword}\b", f"{r.keyword}{MARK}", r.pattern)
        fields = (F.lit(r.place).alias("place"), F.lit(rf"^((?:\S+ )*?)({marked})(?: |$)").alias("pattern"), F.lit(r.label).alias("label"), F.lit(r.relevance).alias("relevance"))
        by_keyword.setdefault(r.keyword, []).append(F.struct(*fields))
    table = F.create_map(*(x for k, v in by_keyword.items() for x in (F.lit(k), F.array(*v))))
    hits = F.array_compact(
        F.transform(words, lambda w, i: F.when(w.isin(*by_keyword), F.struct(w.alias("word"), i.alias("at"), F.greatest(i - REACH, F.lit(0)).alias("from"))))
    )

    def matches(hit: Column) -> Column:
        before = F.slice(words, hit["from"] + 1, hit["at"] - hit["from"])
        marked = F.array(F.concat(hit["word"], F.lit(MARK)))
        around = F.array_join(F.concat(before, marked, F.slice(words, hit["at"] + 2, F.lit(REACH))), " ")
        length = lambda text: F.size(F.split(text, " ")) - 1
        group = lambda rule, k: F.call_function("regexp_extract", around, rule["pattern"], F.lit(k))

        def match(rule: Column) -> Column:
            start = hit["from"] + length(group(rule, 1))
            end = start + 1 + length(group(rule, 2))
            found = F.struct(start.alias("start"), (-end).alias("before_end"), rule["place"].alias("place"), rule["label"].alias("label"), rule["relevance"].alias("relevance"))
            return F.when(group(rule, 2) != "", found)

        return F.array_compact(F.transform(F.element_at(table, hit["word"]), match))

    return F.array_sort(F.flatten(F.transform(hits, matches)))


def _outermost(detections: Column) -> Column:
    """Detections that no earlier one in the order contains.

    They are sorted by start, then longest first, then by rule; so one is contained
    in another exactly if it ends no later than all before it.
    """
    empty = F.filter(detections, lambda d: F.lit(False))

    def step(state: Column, d: Column) -> Column:
        new = -d["before_end"] > state["end"]
        return F.when(new, F.struct((-d["before_end"]).alias("end"), F.concat(state["kept"], F.array(d)).alias("kept"))).otherwise(state)

    return F.aggregate(detections, F.struct(F.lit(-1).alias("end"), empty.alias("kept")), step, lambda s: s["kept"])


def scan(docs: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """License mentions in each row of ``docs``.

    Returns ``doc_id``, ``n_words``, ``n_base`` (places of ``PHRASES``), ``first_word``
    and ``last_word`` (where the first and last of these start, or null),
    ``base_labels``, ``labels`` (the rules' too), ``score`` (relevance of the best
    detection, 0 without any) and ``detections`` (start and end in words, label,
    relevance). A null text is empty. Repeated rows are scanned each.
    """
    rules = signature_rules() if rules is None else rules
    text = F.coalesce("text", F.lit(""))
    plain = F.trim(F.regexp_replace(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), _NO_WORD, " "))
    none = F.array().cast("array<int>")
    places = F.array(*(F.struct(F.lit(label).alias("label"), F.coalesce(_phrase_starts(F.col("words"), p), none).alias("starts")) for p, label in PHRASES.items()))
    starts = F.flatten(F.transform("places", lambda p: p["starts"]))
    labels = F.transform(F.filter("places", lambda p: F.size(p["starts"]) > 0), lambda p: p["label"])
    joined = lambda found: F.array_join(F.array_sort(F.array_distinct(found)), ",")
    found = F.coalesce("found", F.filter(F.array(F.struct(F.lit(0).alias("start"), F.lit(0).alias("end"), F.lit("").alias("label"), F.lit(0.0).alias("relevance"))), lambda x: F.lit(False)))
    outer = F.transform(
        _outermost(_detections(F.col("words"), rules)),
        lambda d: F.struct(d["start"].alias("start"), (-d["before_end"]).alias("end"), d["label"].alias("label"), d["relevance"].alias("relevance")),
    )
    return (
        docs.select("doc_id", F.regexp_count(text, F.lit(_WORD)).cast("long").alias("n_words"), F.when(text.rlike(keyword_pattern(rules)), F.split(plain, " ")).alias("words"))
        .select("doc_id", "n_words", places.alias("places"), outer.alias("found"))
        .select("doc_id", "n_words", starts.alias("starts"), labels.alias("base"), found.alias("detections"))
        .select(
            "doc_id",
            "n_words",
            F.size("starts").cast("long").alias("n_base"),
            F.array_min("starts").cast("long").alias("first_word"),
            F.array_max("starts").cast("long").alias("last_word"),
            joined(F.col("base")).alias("base_labels"),
            joined(F.concat("base", F.transform("detections", lambda d: d["label"]))).alias("labels"),
            F.greatest(F.coalesce(F.array_max(F.transform("detections", lambda d: d["relevance"])), F.lit(0.0)), F.when(F.size("base") > 0, 0.5).otherwise(0.0)).alias("score"),
            "detections",
        )
    )
