"""License scans: ordered signature rules over whole texts, in built-in expressions.

Three phrases are counted exactly, word by word. Beyond them, every license below gives one
rule per form in which a text may name it: a machine-readable identifier, a notice, a link,
or the bare name. Sentences of the licenses' own texts are rules too. A rule's expression runs
only on passages that contain one of its keywords. A detection inside another of the same or a
higher form is not reported, such as a name inside a longer notice; detections that merely
overlap all stay.
"""

from __future__ import annotations

import json
import re
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.spans import groups, let, match_spans, running

# A word is a run of ASCII letters, digits and any non-ASCII characters.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
BREAK = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Phrases counted exactly, by label.
PHRASES = {"mit": "under the mit license", "apache-2": "apache license version 2", "cc-by-nc": "cc by nc"}

# Label, keywords of which a passage must contain one (lower case, split by |), then identifier, name and link as regular expressions.
LICENSES = [
    ("mit", "mit|expat", "(?:mit|expat)(?!-)", r"(?:mit|expat)[ -]licen[sc]e", r"opensource\.org/licenses?/mit"),
    ("mit-0", "mit", "mit-0", r"mit[ -]no[ -]attribution", r"opensource\.org/licenses?/mit-0"),
    ("apache-1", "apache", r"apache-1\.[01]", r"apache(?: software)? licen[sc]e,? (?:version |v)?1", r"apache\.org/licenses/license-1"),
    ("apache-2", "apache", r"apache-2(?:\.0)?", r"apache(?: software)?(?: licen[sc]e)?,? ?(?:version |v|-)?2(?:\.0)?", r"apache\.org/licenses/license-2\.0"),
    ("gpl-2", "gpl|general public", r"gpl-?2(?:\.0)?", r"(?:gnu )?(?:general public licen[sc]e|gpl),? ?(?:version |v|-)?2(?:\.0)?", r"gnu\.org/licenses/(?:old-licenses/)?gpl-2"),
    ("gpl-3", "gpl|general public", r"gpl-?3(?:\.0)?", r"(?:gnu )?(?:general public licen[sc]e|gpl),? ?(?:version |v|-)?3(?:\.0)?", r"gnu\.org/licenses/gpl-3"),
    ("gpl", "gnu|gpl", "gpl(?!-)", r"(?:gnu general public licen[sc]e|gnu gpl)", r"gnu\.org/licenses/gpl"),
    ("lgpl-2.1", "lgpl|lesser general", r"lgpl-?2(?:\.[01])?", r"(?:gnu )?(?:lesser general public licen[sc]e|lgpl),? ?(?:version |v|-)?2(?:\.1)?", r"gnu\.org/licenses/(?:old-licenses/)?lgpl-2"),
    ("lgpl-3", "lgpl|lesser general", r"lgpl-?3(?:\.0)?", r"(?:gnu )?(?:lesser general public licen[sc]e|lgpl),? ?(?:version |v|-)?3(?:\.0)?", r"gnu\.org/licenses/lgpl-3"),
    ("agpl-3", "agpl|affero", r"agpl-?3(?:\.0)?", r"(?:gnu )?(?:affero general public licen[sc]e|agpl),? ?(?:version |v|-)?3(?:\.0)?", r"gnu\.org/licenses/agpl"),
    ("gfdl", "gnu|gfdl", r"gfdl-1\.[123]", r"gnu free documentation licen[sc]e", r"gnu\.org/licenses/fdl"),
    ("bsd-2-clause", "bsd", "bsd-2-clause", r"(?:bsd[ -]2[ -]clause|2[ -]clause bsd|simplified bsd|freebsd)(?: licen[sc]e)?", r"opensource\.org/licenses?/bsd-2-clause"),
    ("bsd-3-clause", "bsd", "bsd-3-clause", r"(?:bsd[ -]3[ -]clause|3[ -]clause bsd|new bsd|modified bsd)(?: licen[sc]e)?", r"opensource\.org/licenses?/bsd-3-clause"),
    ("bsd-4-clause", "bsd", "bsd-4-clause", r"(?:bsd[ -]4[ -]clause|4[ -]clause bsd|original bsd)(?: licen[sc]e)?", r"spdx\.org/licenses/bsd-4-clause"),
    ("0bsd", "bsd", "0bsd", r"(?:0bsd|zero[ -]clause bsd)(?: licen[sc]e)?", r"opensource\.org/licenses?/0bsd"),
    ("isc", "isc", "isc", r"isc licen[sc]e", r"opensource\.org/licenses?/isc"),
    ("mpl-1.1", "mpl|mozilla", r"mpl-1\.1", r"(?:mozilla public licen[sc]e|mpl),? ?(?:version |v|-)?1\.1", r"mozilla\.org/mpl/1\.1"),
    ("mpl-2", "mpl|mozilla", r"mpl-2\.0", r"(?:mozilla public licen[sc]e|mpl),? ?(?:version |v|-)?2(?:\.0)?", r"mozilla\.org/mpl/2\.0"),
    ("epl-1", "epl|eclipse", r"epl-1\.0", r"(?:eclipse public licen[sc]e|epl),? ?(?:version |v|-)?1(?:\.0)?", r"eclipse\.org/legal/epl-v10"),
    ("epl-2", "epl|eclipse", r"epl-2\.0", r"(?:eclipse public licen[sc]e|epl),? ?(?:version |v|-)?2(?:\.0)?", r"eclipse\.org/legal/epl-2\.0"),
    ("cddl-1", "cddl", r"cddl-1\.[01]", r"(?:common development and distribution licen[sc]e \(?)?cddl\)?(?:[ -]1(?:\.[01])?)?", r"opensource\.org/licenses?/cddl"),
    ("eupl-1.2", "eupl|european union", r"eupl-1\.2", r"(?:european union public licen[sc]e|eupl),? ?(?:version |v|-)?1\.2", r"joinup\.ec\.europa\.eu/.{0,60}eupl"),
    ("artistic-2", "artistic", r"artistic-2\.0", r"artistic licen[sc]e,? ?(?:version |v)?2(?:\.0)?", r"opensource\.org/licenses?/artistic-2"),
    ("zlib", "zlib", "zlib", r"zlib(?:/libpng)? licen[sc]e", r"opensource\.org/licenses?/zlib"),
    ("boost-1", "boost|bsl", r"bsl-1\.0", r"boost software licen[sc]e", r"boost\.org/license_1_0"),
    ("unlicense", "unlicense", "unlicense", r"(?:the )?unlicense", r"unlicense\.org"),
    ("wtfpl", "wtfpl", "wtfpl", r"wtfpl", r"wtfpl\.net"),
    ("python-2", "python|psf", r"(?:psf|python)-2\.0", r"python software foundation licen[sc]e|psf licen[sc]e", r"docs\.python\.org/.{0,20}license"),
    ("postgresql", "postgresql", "postgresql", r"postgresql licen[sc]e", r"opensource\.org/licenses?/postgresql"),
    ("ofl-1.1", "ofl|open font", r"ofl-1\.1", r"(?:sil )?open font licen[sc]e|ofl[ -]1\.1", r"scripts\.sil\.org/ofl"),
    ("bsl-1.1", "business source|mariadb|busl", r"busl-1\.1", r"business source licen[sc]e", r"mariadb\.com/bsl11"),
    ("sspl-1", "sspl|server side|mongodb", r"sspl-1\.0", r"server side public licen[sc]e|sspl", r"mongodb\.com/licensing/server-side"),
    ("elastic-2", "elastic", r"elastic-2\.0", r"elastic licen[sc]e", r"elastic\.co/licensing/elastic-license"),
    ("ms-pl", "microsoft|ms-pl", "ms-pl", r"microsoft public licen[sc]e", r"opensource\.org/licenses?/ms-pl"),
    ("ms-rl", "microsoft|ms-rl", "ms-rl", r"microsoft reciprocal licen[sc]e", r"opensource\.org/licenses?/ms-rl"),
    ("openrail", "rail|huggingface", "(?:creativeml-|bigscience-)?openrail", r"(?:creativeml )?open ?rail(?:[+-]?\+?[md])?(?: licen[sc]e)?", r"huggingface\.co/spaces/.{0,40}license"),
    ("odbl-1", "odbl|open database", r"odbl-1\.0", r"open database licen[sc]e|odbl", r"opendatacommons\.org/licenses/odbl"),
    ("odc-by", "odc|open data|opendata", r"odc-by-1\.0", r"open data commons attribution licen[sc]e|odc[ -]by", r"opendatacommons\.org/licenses/by"),
    ("pddl-1", "pddl|public domain", r"pddl-1\.0", r"public domain dedication and licen[sc]e|pddl", r"opendatacommons\.org/licenses/pddl"),
    ("cc0", "cc0|creative", r"cc0-1\.0", r"(?:creative commons zero|cc0)(?:[ -]1\.0)?", r"creativecommons\.org/publicdomain/zero"),
    ("cc-by", "cc|creative", r"cc-by-[1-4]\.\d", r"(?:creative commons |cc[ -])(?:by|attribution)(?! ?-?(?:nc|nd|sa|non|no |share))(?:[ -][1-4]\.\d)?", r"creativecommons\.org/licenses/by/"),
    ("cc-by-sa", "cc|creative", r"cc-by-sa-[1-4]\.\d", r"(?:creative commons |cc[ -])(?:by|attribution)[ -](?:sa|share[ -]?alike)(?:[ -][1-4]\.\d)?", r"creativecommons\.org/licenses/by-sa"),
    ("cc-by-nd", "cc|creative", r"cc-by-nd-[1-4]\.\d", r"(?:creative commons |cc[ -])(?:by|attribution)[ -](?:nd|no ?derivatives)(?:[ -][1-4]\.\d)?", r"creativecommons\.org/licenses/by-nd"),
    ("cc-by-nc", "cc|creative", r"cc-by-nc-[1-4]\.\d", r"(?:creative commons |cc[ -])(?:by|attribution)[ -](?:nc|non ?-?commercial)(?![ -](?:sa|nd|share|no))(?:[ -][1-4]\.\d)?", r"creativecommons\.org/licenses/by-nc/"),
    ("cc-by-nc-sa", "cc|creative", r"cc-by-nc-sa-[1-4]\.\d", r"(?:creative commons |cc[ -])(?:by|attribution)[ -](?:nc|non ?-?commercial)[ -](?:sa|share[ -]?alike)(?:[ -][1-4]\.\d)?", r"creativecommons\.org/licenses/by-nc-sa"),
    ("cc-by-nc-nd", "cc|creative", r"cc-by-nc-nd-[1-4]\.\d", r"(?:creative commons |cc[ -])(?:by|attribution)[ -](?:nc|non ?-?commercial)[ -](?:nd|no ?derivatives)(?:[ -][1-4]\.\d)?", r"creativecommons\.org/licenses/by-nc-nd"),
    ("public-domain", "public", "public[ -]domain", r"(?:dedicated to|released into|in) the public domain", r"creativecommons\.org/publicdomain/mark"),
    ("proprietary", "reserved|proprietary|unlicensed", "(?:proprietary|unlicensed)", r"all rights reserved", r"$^"),
]

# Order, confidence and expression of each form; ID, NAME and LINK stand for a license's own.
# One identifier line may list several licenses, so each is found without what stands before it.
FORMS = [
    (1, 1.0, r"(?:ID)(?<=spdx-license-identifier:[^\n]{1,99})(?: licen[sc]e)?"),
    (2, 0.95, r"(?:licen[sc]ed|released|distributed|published|available|provided|use) under (?:the )?(?:terms of )?(?:the )?(?:NAME|ID)(?: licen[sc]e)?"),
    (3, 0.9, r"(?:https?://)?(?:www\.)?LINK[^\s\x22'<>]*"),
    (4, 0.8, r"licen[sc]e[\x22']?\s{0,3}[:=]\s{0,9}[\x22']?(?:NAME|ID)"),
    (5, 0.6, r"NAME"),
]
# Sentences by which a license's own text or its notice in a source file is known: label, a
# keyword, and the words. Line breaks, punctuation and comment marks may stand between words.
SENTENCES = [
    ("mit", "hereby", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("boost-1", "hereby", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software"),
    ("isc", "hereby", "distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice"),
    ("0bsd", "hereby", "distribute this software for any purpose with or without fee is hereby granted the software is provided as is"),
    ("postgresql", "hereby", "for any purpose without fee and without a written agreement is hereby granted"),
    ("bsd", "redistribution", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd-3-clause", "endorse", "may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("bsd-4-clause", "acknowledgement", "mentioning features or use of this software must display the following acknowledgement"),
    ("zlib", "implied", "this software is provided as is without any express or implied warranty"),
    ("apache-2", "applicable", "unless required by applicable law or agreed to in writing software distributed under the license"),
    ("gpl-2", "general", "gnu general public license as published by the free software foundation either version 2"),
    ("gpl-3", "general", "gnu general public license as published by the free software foundation either version 3"),
    ("lgpl-2.1", "lesser", "gnu lesser general public license as published by the free software foundation either version 2"),
    ("lgpl-3", "lesser", "gnu lesser general public license as published by the free software foundation either version 3"),
    ("agpl-3", "affero", "gnu affero general public license as published by the free software foundation either version 3"),
    ("gfdl", "documentation", "under the terms of the gnu free documentation license"),
    ("mpl-1.1", "mozilla", "subject to the mozilla public license version 1 1"),
    ("mpl-2", "mozilla", "subject to the terms of the mozilla public license v 2 0"),
    ("epl-1", "eclipse", "under the terms of the eclipse public license v 1 0"),
    ("epl-2", "eclipse", "under the terms of the eclipse public license v 2 0"),
    ("cddl-1", "development", "subject to the terms of the common development and distribution license"),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain"),
    ("wtfpl", "verbatim", "copy and distribute verbatim or modified copies of this license document"),
    ("ofl-1.1", "font", "this font software is licensed under the sil open font license"),
    ("cc0", "deed", "the person who associated a work with this deed has dedicated the work to the public domain"),
    ("bsl-1.1", "licensor", "the licensor hereby grants you the right to copy modify create derivative works redistribute and make non production use"),
    ("python-2", "licensee", "psf is making python available to licensee on an as is basis"),
]
# Every name, link and sentence above contains one of these or stands near one, so a text
# without any names no license; the rules run on passages around them. Short names count with what follows them, as "mpl" alone is
# in "example".
HINTS = (
    *("licen", "creative commons", "creativecommons", "public domain", "all rights reserved", "no attribution", "no-attribution"),
    *("cc0", "cc by", "cc-by", "cc attribution", "cc-attribution", "odc by", "odc-by", "open rail", "openrail", "ofl 1.1", "ofl-1.1", "/ofl", "/bsl11"),
    *("hereby", "redistribution", "endorse", "acknowledgement", "implied", "unencumbered", "this deed"),
    *("apache", "gpl", "bsd", "cddl", "eupl", "odbl", "pddl", "sspl", "wtfpl"),
    *(name + after for name in ("mpl", "epl") for after in (" ", ",", "-", "/", "v", "1", "2")),
)
# Characters around a hint that a rule may match too. What follows a hint without a break, such
# as the rest of a link, always belongs to its passage.
AROUND = 120
HINT_PATTERN = "(?i)(?:" + "|".join(re.escape(hint) for hint in HINTS) + r")[^\s\x22'<>]*"


DETECTIONS = "array<struct<start:int,minus_end:int,rank:int,label:string,confidence:double>>"
RULES = "array<struct<rank:int,confidence:double,label:string,keywords:array<string>,pattern:string>>"
# Sentences rank with the notices.
SENTENCE_RANK, SENTENCE_CONFIDENCE = 2, 0.95
RANKS = [order for order, _, _ in FORMS]


def signature_rules() -> list[tuple[int, float, str, list[str], str]]:
    """Order, confidence, label, keywords and expression of every rule."""
    fill = lambda form, own_id, name, link: form.replace("ID", own_id).replace("NAME", f"(?:{name})").replace("LINK", link)
    whole = lambda pattern: f"(?i)(?<![a-z0-9]){pattern}(?![a-z0-9])"
    named = [(order, confidence, label, keywords.split("|"), whole(fill(form, *own))) for order, confidence, form in FORMS for label, keywords, *own in LICENSES]
    return named + [(SENTENCE_RANK, SENTENCE_CONFIDENCE, label, [keyword], whole(words.replace(" ", "[^a-z0-9]{1,12}"))) for label, keyword, words in SENTENCES]


def count_words(text: Column) -> Column:
    """Number of words, by the breaks between them: far fewer steps than matching each word."""
    parts = F.split(text, BREAK, -1)
    at_edges = F.when(F.element_at(parts, 1) == "", 1).otherwise(0) + F.when(F.element_at(parts, -1) == "", 1).otherwise(0)
    return F.greatest(F.size(parts) - at_edges, F.lit(0)).cast("long")


def _places(text: Column, n_words: Column, phrase: str) -> Column:
    """How often a phrase's words stand in a row, and the first and last place, in words."""
    words = phrase.split()
    # What precedes the phrase is looked at once its first letter fits.
    letter = words[0][0]
    pattern = rf"(?i){letter}(?<!{WORD}{letter})" + BREAK.join(words)[1:] + rf"(?!{WORD})"
    around = F.split(text, pattern, -1)
    return F.struct(
        (F.size(around) - 1).cast("long").alias("n"),
        count_words(F.element_at(around, 1)).alias("first"),
        (n_words - count_words(F.element_at(around, -1)) - len(words)).alias("last"),
    )


def _passages(text: Column) -> Column:
    """The parts of a text that lie near a hint, merged where they meet."""
    near = F.transform(match_spans(text, F.lit(HINT_PATTERN)), lambda s: F.struct(F.greatest(s["start"] - AROUND, F.lit(0)).alias("start"), (s["end"] + AROUND).alias("end")))

    whole = lambda group: F.struct(F.get(group, F.lit(0))["start"].alias("start"), F.element_at(group, -1)["end"].alias("end"))
    merged = F.transform(groups(near, lambda previous, this: this["start"] > previous["end"]), whole)
    part = lambda p: F.substring(text, p["start"] + 1, p["end"] - p["start"])
    return F.transform(merged, lambda p: F.struct(p["start"].alias("start"), part(p).alias("text"), F.lower(part(p)).alias("lower")))


def _detections(passages: Column) -> Column:
    """What the signature rules find, with overlaps resolved, by place."""
    # One literal for all rules: building thousands takes seconds.
    listed = [dict(zip(("rank", "confidence", "label", "keywords", "pattern"), rule)) for rule in signature_rules()]
    rules = F.from_json(F.lit(json.dumps(listed)), RULES)

    def in_passage(passage: Column) -> Column:
        tried = F.filter(rules, lambda rule: F.exists(rule["keywords"], lambda word: F.contains(passage["lower"], word)))
        start = passage["start"]
        found = lambda rule: F.transform(
            match_spans(passage["text"], rule["pattern"]),
            lambda s: F.struct((start + s["start"]).alias("start"), (-start - s["end"]).alias("minus_end"), rule["rank"].alias("rank"), rule["label"].alias("label"), rule["confidence"].alias("confidence")),
        )
        return F.flatten(F.transform(tried, found))

    # How far the detections up to each one reach, by rank: no further than those of that rank or a higher one.
    reach = lambda found, ends: F.struct(found.alias("found"), ends.alias("ends"))
    alone = lambda d: reach(d, F.array(*(F.when(d["rank"] <= rank, -d["minus_end"]).otherwise(0) for rank in RANKS)))
    further = lambda earlier, later: reach(later["found"], F.zip_with(earlier["ends"], later["ends"], lambda a, b: F.greatest(a, b)))

    def resolve(reached: Column) -> Column:
        # By start and then length, whatever contains a detection stands before it.
        contained = lambda r, i: F.coalesce(F.element_at(F.get(reached, i - 1)["ends"], r["found"]["rank"]) >= -r["found"]["minus_end"], F.lit(False))
        return F.transform(F.filter(reached, lambda r, i: ~contained(r, i)), lambda r: r["found"])

    ordered = F.array_sort(F.flatten(F.transform(passages, in_passage)))
    return let(running(F.transform(ordered, alone), further), resolve)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """The licenses that each text of ``docs`` (doc_id, text) names; one row per input row.

    ``n_words``, ``n_base`` (places of the exact phrases), ``first_word`` and ``last_word``
    (their smallest and largest start; null without a place), ``base_labels`` and ``labels``
    (sorted, comma-joined), ``score`` (confidence of the best detection, 0 without any) and
    ``detections`` (start and end in code points, label, confidence). A null text counts as
    empty; other columns are ignored.
    """
    text, lower = F.col("text"), F.col("lower")
    # Only texts with a hint go through the expressions; plain searches tell which do.
    lowered = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("lower", F.lower("text"))
    holds = lambda words: [F.contains(lower, F.lit(word)) for word in words]
    maybe = {f"maybe_{i}": reduce(and_, holds(phrase.split())) for i, phrase in enumerate(PHRASES.values())}
    hinted = lowered.withColumns(maybe | {"hinted": reduce(or_, holds(HINTS))}).drop("lower")
    counted = hinted.withColumn("n_words", count_words(text))
    placed = counted.withColumns({f"places_{i}": F.when(F.col(f"maybe_{i}"), _places(text, F.col("n_words"), phrase)) for i, phrase in enumerate(PHRASES.values())})
    passaged = placed.withColumn("passages", F.when(F.col("hinted"), _passages(text))).drop("text")
    found = lambda i: F.when(F.col(f"places_{i}")["n"] > 0, F.col(f"places_{i}"))
    places = [found(i) for i in range(len(PHRASES))]
    base = F.array_compact(F.array(*(F.when(p.isNotNull(), F.lit(label)) for p, label in zip(places, PHRASES))))
    scanned = passaged.select(
        "doc_id",
        "n_words",
        sum((F.coalesce(p["n"], F.lit(0)) for p in places), F.lit(0)).cast("long").alias("n_base"),
        F.least(*(p["first"] for p in places)).alias("first_word"),
        F.greatest(*(p["last"] for p in places)).alias("last_word"),
        base.alias("base"),
        F.coalesce(F.when(F.col("hinted"), _detections(F.col("passages"))), F.array().cast(DETECTIONS)).alias("hits"),
    )
    return scanned.select(
        "doc_id",
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        F.array_join(F.array_sort("base"), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("base", F.col("hits")["label"])), ",").alias("labels"),
        F.greatest(F.coalesce(F.array_max(F.col("hits")["confidence"]), F.lit(0.0)), F.when(F.size("base") > 0, F.lit(0.95)).otherwise(F.lit(0.0))).alias("score"),
        F.transform("hits", lambda d: F.struct(d["start"], (-d["minus_end"]).alias("end"), d["label"], d["confidence"])).alias("detections"),
    )
