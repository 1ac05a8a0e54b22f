"""Licence mentions in documents, found by ordered signature rules."""

from __future__ import annotations

import json
import re
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text_sql import words

#: Phrases that are always reported, with their labels.
BASE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Licence families: label, and how their names read once text is cut into lower-case words.
FAMILIES = {
    "mit": "mit", "apache": "apache", "gpl": "gnu general public", "lgpl": "gnu (?:lesser|library) general public",
    "agpl": "(?:gnu )?affero general public", "gfdl": "gnu free documentation", "bsd": "(?:(?:2|3|4|two|three|four) clause )?bsd",
    "bsd-new": "(?:new|revised|modified) bsd", "bsd-simplified": "simplified bsd", "isc": "isc", "zlib": "zlib(?: libpng)?",
    "mpl": "mozilla public", "epl": "eclipse public", "cpl": "common public", "cddl": "common development and distribution",
    "ms-pl": "microsoft public", "ms-rl": "microsoft reciprocal", "artistic": "artistic", "boost": "boost software",
    "unlicense": "unlicense|the unlicense", "wtfpl": "do what the fuck you want to public", "cc0": "(?:creative commons |cc )?cc0(?: universal)?",
    "cc-by-sa": "creative commons attribution share ?alike", "cc-by-nc": "creative commons attribution non ?commercial",
    "cc-by-nd": "creative commons attribution no ?deriv(?:ative)?s", "cc-by": "creative commons attribution",
    "eupl": "european union public", "ofl": "(?:sil )?open font", "odbl": "open database", "odc-by": "open data commons attribution",
    "pddl": "public domain dedication and", "python": "python software foundation", "php": "php", "ruby": "ruby", "postgresql": "postgresql",
    "openssl": "openssl", "w3c": "w3c software", "ncsa": "(?:university of illinois )?ncsa open source", "osl": "open software", "afl": "academic free",
    "ecl": "educational community", "upl": "universal permissive", "blueoak": "blue oak model", "mulan": "mulan permissive software", "sspl": "server side public",
    "busl": "business source", "elastic": "elastic", "ipl": "ibm public", "lppl": "latex project public", "qpl": "q public",
    "cecill": "cecill(?: free software)?", "vim": "vim", "json": "json", "curl": "curl", "hpnd": "historical permission notice and disclaimer",
}
#: Further numbers of a version, each a whole word.  The match never gives one back, so that a text may hold any number of them.
NUMBERS = r"(?: \d++(?![^ ]))*+"
#: Ways to state a licence, strongest first: a pattern around the family's name, and how sure the statement is.
FORMS = (
    (r"(?:released|licensed|distributed|available|provided|published) under (?:the )?(?:terms of )?(?:the )?(?:{name}) licen[cs]e(?: version)?(?: v?\d+" + NUMBERS + ")?", 1.0),
    (r"subject to (?:the )?(?:terms of )?(?:the )?(?:{name}) licen[cs]e(?: version)?(?: v?\d+" + NUMBERS + ")?", 0.95),
    (r"licen[cs]e[ds]? (?:is )?(?:the )?(?:{name})(?: licen[cs]e)?", 0.9),
    (r"(?:{name}) licen[cs]e version v?\d+" + NUMBERS, 0.8),
    (r"(?:{name}) licen[cs]e", 0.6),
)
#: A version and what may follow it in a short name.
VERSION = r"(?: version)?(?: ?v? ?\d+" + NUMBERS + r")?(?: only| or later| international| unported| generic)?(?: public)?(?: licen[cs]e)?"
#: Short names that stand for a licence by themselves.
CLEAR_NAMES = (
    ("gpl", "(?:gnu )?gpl"), ("lgpl", "(?:gnu )?lgpl"), ("agpl", "(?:gnu )?agpl"), ("gfdl", "(?:gnu )?gfdl"), ("cddl", "cddl"), ("eupl", "eupl"),
    ("wtfpl", "wtfpl"), ("sspl", "sspl"), ("odbl", "odbl"), ("cc0", "cc0"), ("0bsd", "0bsd"), ("bsd", "bsd [234] clause"), ("bsd", "(?:[234]|two|three|four) clause bsd"),
    ("cc-by-sa", "cc by sa"), ("cc-by-nc", "cc by nc"), ("cc-by-nd", "cc by nd"), ("cc-by-nc-sa", "cc by nc sa"), ("cc-by-nc-nd", "cc by nc nd"),
    ("cc-by", "creative commons attribution"), ("cc-by-sa", "creative commons attribution share ?alike"),
    ("cc-by-nc", "creative commons attribution non ?commercial"), ("cc-by-nd", "creative commons attribution no ?deriv(?:ative)?s?(?: works)?"),
    ("cc-by-nc-sa", "creative commons attribution non ?commercial share ?alike"), ("cc-by-nc-nd", "creative commons attribution non ?commercial no ?deriv(?:ative)?s?(?: works)?"),
)
#: Short names that mean a licence only where a licence is stated, or with a version such as 2.0 if so marked.
CONTEXT_NAMES = (
    ("mit", "mit(?! (?:press|university|media|lab))"), ("apache", "apache(?! (?:software|foundation|spark|hadoop|kafka))"), ("bsd", "bsd"), ("isc", "isc"), ("zlib", "zlib"),
    ("cpl", "cpl"), ("ms-pl", "ms pl"), ("ms-rl", "ms rl"), ("boost", "bsl 1 0"), ("unlicense", "unlicense"), ("ofl", "(?:sil )?ofl"), ("upl", "upl"), ("busl", "busl"), ("python", "psf"), ("mulan", "mulanpsl"),
)
VERSIONED_NAMES = (("mpl", "mpl"), ("epl", "epl"), ("cc-by", "cc by"))
#: Ways to state a licence by its short name, as in FORMS.
SHORT_FORMS = (
    (r"(?:released|licen[cs]ed|distributed|available|provided|published) under (?:an? |the )?(?:terms of )?(?:the )?(?:{name})" + VERSION, 1.0),
    (r"licen[cs]e[ds]? (?:is |type |name )?(?:the )?(?:{name})" + VERSION, 0.9),
    (r"(?:{name})(?: ?v? ?\d+" + NUMBERS + r")? licen[cs]ed?", 0.6),
)
#: Sentences that the texts of common licences open with: label, the words they must hold, pattern.
BODIES = (
    ("mit", "hereby granted", "permission is hereby granted free of charge(?: to any person obtaining a copy of this software and associated documentation files)?(?! to any person (?:or organization|obtaining a copy))"),
    ("boost", "hereby granted", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software"),
    ("upl", "hereby granted", "permission is hereby granted free of charge to any person obtaining a copy of this software associated documentation"),
    ("ofl", "hereby granted", "permission is hereby granted free of charge to any person obtaining a copy of the font software"),
    ("isc", "hereby granted", "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted"),
    ("hpnd", "hereby granted", "permission to use copy modify(?: and)? distribute(?: and sell)? this software and its documentation for any purpose (?:and without fee |is hereby granted without fee|is hereby granted)(?:is hereby granted)?"),
    ("postgresql", "hereby granted", "permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted"),
    ("bsd", "redistribution and use", "redistribution and use in source and binary forms(?: with or without modification are permitted)?"),
    ("zlib", "express or implied warranty", "this software is provided as is without any express or implied warranty in no event will the authors be held liable"),
    ("gpl", "free software", "is free software you can redistribute it and or modify it under the terms of (?:version [0-9] of )?the gnu general public licen[cs]e"),
    ("lgpl", "free software", "is free software you can redistribute it and or modify it under the terms of (?:version [0-9] of )?the gnu (?:lesser|library) general public licen[cs]e"),
    ("agpl", "free software", "is free software you can redistribute it and or modify it under the terms of (?:version [0-9] of )?the gnu affero general public licen[cs]e"),
    ("unlicense", "public domain", "this is free and unencumbered software released into the public domain"),
    ("cc0", "public domain", "the person who associated a work with this deed has dedicated the work to the public domain"),
    ("wtfpl", "verbatim or modified", "everyone is permitted to copy and distribute verbatim or modified copies of this licen[cs]e document"),
    ("artistic", "conditions under which", "the intent of this document is to state the conditions under which a package may be copied"),
)
#: Statements that name no licence: label, the words they must hold, pattern.
NOTICES = (
    ("copyright", "copyright", r"copyright (?:c )?(?:19|20)\d\d"),
    ("all-rights-reserved", "rights reserved", "all rights reserved"),
    ("public-domain", "public domain", "(?:in|into|to) the public domain"),
)
#: No rule can match a text that has none of these.
KEYWORDS = (
    "licen", "copyright", "rights reserved", "public domain", "ed under", "able under", "hereby granted", "redistribution and use", "express or implied warranty", "conditions under which",
    "gpl", "gfdl", "cddl", "eupl", "wtfpl", "sspl", "odbl", "cc0", "0bsd", "clause", "cc by", "creative commons", "mpl 1", "mpl 2", "mplv", "mpl v", "epl 1", "epl 2", "eplv", "epl v",
)
RULE_TYPE = "array<struct<priority int, label string, keyword string, confidence double, pattern string>>"


def _identifier_rules() -> list[tuple]:
    """Rules for SPDX tags: one for the first identifier of an expression, one for those after ``OR`` and ``AND``."""
    short = (*CLEAR_NAMES, *CONTEXT_NAMES, *VERSIONED_NAMES)
    known = " ".join(name for _, name in short)
    names = [*short, *((label, label.replace("-", " ")) for label in FAMILIES if label.replace("-", " ") not in known)]
    parts = {part for label, _ in names for part in label.split("-")} | {"bsl", "psf", "mulanpsl", "clause", "only", "or", "later", "and", "with", "classpath", "exception", r"\d{1,2}"}
    word = f"(?:(?:{'|'.join(sorted(parts))}) )"
    before = f"(?<=spdx license identifier {word}{(word + '?') * 9}(?:or|and) )"  # Java allows no repeated group when looking back
    tag = "spdx license identifier"
    return [(label, tag, 1.0, f"{tag} (?:{name}){VERSION}") for label, name in names] + [(label, tag, 1.0, f"(?={name}){before}(?:{name}){VERSION}") for label, name in names]


def signature_rules() -> list[dict]:
    """All rules, first the most specific: every family in every form, short names, licence texts, then the notices.

    A rule's keyword is text that every match holds, so the pattern is tried only where it occurs.
    """
    short = (*CLEAR_NAMES, *CONTEXT_NAMES, *VERSIONED_NAMES)
    rules = [
        *((label, _keyword(name), confidence, form.replace("{name}", name)) for form, confidence in FORMS for label, name in FAMILIES.items()),
        *_identifier_rules(),
        *((label, _keyword(name), confidence, form.replace("{name}", name)) for form, confidence in SHORT_FORMS for label, name in short),
        *((label, keyword, 1.0, pattern) for label, keyword, pattern in BODIES),
        *((label, _keyword(name), 0.5, f"(?:{name}){VERSION}") for label, name in CLEAR_NAMES),
        *((label, _keyword(name), 0.5, rf"{name}(?: ?v?[1-4] \d| ?v[1-4])(?: licen[cs]e)?") for label, name in VERSIONED_NAMES),
        *((label, keyword, 0.3, pattern) for label, keyword, pattern in NOTICES),
    ]
    names = ("label", "keyword", "confidence", "pattern")
    return [{"priority": i, **dict(zip(names, rule, strict=True))} | {"pattern": whole_words(rule[3])} for i, rule in enumerate(rules)]


def whole_words(pattern: str) -> str:
    """The pattern where no word continues before or after it."""
    return f"(?<![^ ])(?:{pattern})(?![^ ])"


def _keyword(name: str) -> str:
    """The longest plain word of a name outside its optional parts, or a word that every licence rule needs."""
    plain = re.sub(r"\w\?", " ", name)
    while "(" in plain:
        plain = re.sub(r"\([^()]*\)\??", " ", plain)
    return "licen" if "|" in plain else max((w for w in plain.split() if w.isalnum()), key=len, default="licen")


def places(text: Column, pattern: Column) -> Column:
    """Start and end offsets, from 0, of all matches of a pattern that never matches an empty string."""
    between = F.transform(F.split(text, pattern, -1), lambda piece: F.length(piece))
    matched = F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), lambda match: F.length(match))
    none = F.array().cast("array<struct<start:int,end:int>>")
    start = F.struct(F.lit(0).alias("at"), none.alias("found"))

    def step(done: Column, pair: Column) -> Column:
        begin = done["at"] + pair["between"]
        end = begin + pair["matched"]
        return F.struct(end.alias("at"), F.concat(done["found"], F.array(F.struct(begin.alias("start"), end.alias("end")))).alias("found"))

    pairs = F.zip_with(F.slice(between, F.lit(1), F.size(matched)), matched, lambda b, m: F.struct(b.alias("between"), m.alias("matched")))
    return F.aggregate(pairs, start, step, lambda done: done["found"])


def _surviving(spans: Column) -> Column:
    """Labels and highest confidence of the detections that no longer or earlier rule's detection contains."""
    ordered = F.array_sort(
        F.transform(spans, lambda s: F.struct(s["start"].alias("start"), (-s["end"]).alias("back"), s["priority"].alias("priority"), s["label"].alias("label"), s["confidence"].alias("confidence")))
    )
    nothing = F.struct(F.lit(0).alias("reach"), F.array().cast("array<string>").alias("labels"), F.lit(0.0).alias("score"))

    def step(done: Column, s: Column) -> Column:
        more = F.struct((-s["back"]).alias("reach"), F.array_union(done["labels"], F.array(s["label"])).alias("labels"), F.greatest(done["score"], s["confidence"]).alias("score"))
        return F.when(-s["back"] > done["reach"], more).otherwise(done)

    return F.aggregate(ordered, nothing, step)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licence statements of each whole text, one row per document.

    ``n_words`` counts the words; ``n_base`` the places of the base phrases, of
    which ``first_word`` and ``last_word`` are the smallest and largest start
    (words from 0, null without any); ``base_labels`` and ``labels`` are sorted and
    comma-joined; ``score`` is the confidence of the surest statement, 0 without
    one.  Where detections overlap so that one contains another, only the outer
    one counts; of equal ones, that of the earlier rule.  Base labels always
    stay.  Null and wordless texts have no words and no labels.
    """
    rules = F.from_json(F.lit(json.dumps(signature_rules())), RULE_TYPE)
    cut = docs.select("doc_id", words(F.col("text")).alias("words"))
    read = cut.select("doc_id", F.size("words").cast("long").alias("n_words"), F.array_join("words", " ").alias("line"))
    line = F.col("line")
    worth = reduce(or_, [line.contains(word) for word in KEYWORDS])
    no_span = F.array().cast("array<struct<start:int,end:int,priority:int,label:string,confidence:double>>")

    def spans(rule: Column) -> Column:
        return F.transform(places(line, rule["pattern"]), lambda p: F.struct(p["start"].alias("start"), p["end"].alias("end"), rule["priority"].alias("priority"), rule["label"].alias("label"), rule["confidence"].alias("confidence")))

    tried = F.filter(rules, lambda rule: line.contains(rule["keyword"]))
    found = read.select("*", F.when(worth, F.flatten(F.transform(tried, spans))).otherwise(no_span).alias("spans"))

    def base(phrase: str) -> Column:
        return F.when(line.contains(phrase), F.transform(places(line, F.lit(whole_words(phrase))), lambda p: p["start"])).otherwise(F.array().cast("array<int>"))

    found = found.select("*", *(base(phrase).alias(label) for phrase, label in BASE_PHRASES.items()))
    starts = F.concat(*BASE_PHRASES.values())
    base_labels = F.array_sort(F.array_compact(F.array(*(F.when(F.size(label) > 0, F.lit(label)) for label in BASE_PHRASES.values()))))
    found = found.select("doc_id", "n_words", "line", starts.alias("starts"), base_labels.alias("base_labels"), _surviving(F.col("spans")).alias("kept"))

    def word_at(offset: Column) -> Column:
        before = F.substring(line, F.lit(1), offset)
        return F.when(offset.isNotNull(), F.length(before) - F.length(F.replace(before, F.lit(" "), F.lit("")))).cast("long")

    return found.select(
        "doc_id",
        "n_words",
        F.size("starts").cast("long").alias("n_base"),
        word_at(F.array_min("starts")).alias("first_word"),
        word_at(F.array_max("starts")).alias("last_word"),
        F.array_join("base_labels", ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("base_labels", "kept.labels")), ",").alias("labels"),
        F.col("kept.score").alias("score"),
    )
