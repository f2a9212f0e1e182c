"""Finds license statements in documents with ordered signature rules.

Every license has a few forms in which it is stated, and each form is one
regular expression. A rule runs only where its keyword occurs, which is part of
all that the rule matches; keywords are looked for with one blank for every gap
between words, so line breaks and marks don't hide them. Where
detections overlap, one that lies within another is dropped; of equal ones the
rule with the highest priority stays.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters between words, once letters are lower case.
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"
WORD = r"[0-9a-z\x{80}-\x{10FFFF}]"
# Runs of such characters before letters are made lower case.
ANY_CASE_GAPS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Phrases that are reported wherever their words follow each other.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Label, keyword that must occur (a blank is any gap, also at its start), and the name as a regular expression in which a
# blank stands for any gap between words.
LICENSES = (
    ("0bsd", "bsd", r"(?:zero clause bsd|0bsd|bsd zero clause)(?: license)?"),
    ("afl-3.0", "academic free", r"academic free license(?:(?: v(?:ersion)?)? 3(?: 0)?)?"),
    ("agpl-3.0", "affero", r"(?:gnu )?affero general public license(?:(?: v(?:ersion)?)? 3(?: 0)?)?"),
    ("apache-1.1", "apache", r"apache (?:software )?license(?: v(?:ersion)?)? 1 1"),
    ("apache-2.0", "apache", r"apache (?:software )?license(?:(?: v(?:ersion)?)? 2(?: 0)?)?"),
    ("artistic-2.0", "artistic license", r"artistic license(?:(?: v(?:ersion)?)? 2(?: 0)?)?"),
    ("bsd-2-clause", "bsd", r"(?:simplified bsd|bsd 2 clause|2 clause bsd)(?: license)?"),
    ("bsd-3-clause", "bsd", r"(?:(?:new|revised|modified) bsd|bsd 3 clause|3 clause bsd)(?: license)?"),
    ("bsd-4-clause", "bsd", r"(?:original bsd|bsd 4 clause|4 clause bsd)(?: license)?"),
    ("bsl-1.0", "boost software", r"boost software license(?:(?: v(?:ersion)?)? 1(?: 0)?)?"),
    ("cc-by-4.0", " cc by", r"cc by(?: license)? 4(?: 0)?"),
    ("cc-by-3.0", " cc by", r"cc by(?: license)? 3(?: 0)?"),
    ("cc-by-nc-4.0", " cc by", r"cc by nc(?: license)? 4(?: 0)?"),
    ("cc-by-nc-nd-4.0", " cc by", r"cc by nc nd(?: license)? 4(?: 0)?"),
    ("cc-by-nc-sa-4.0", " cc by", r"cc by nc sa(?: license)? 4(?: 0)?"),
    ("cc-by-nd-4.0", " cc by", r"cc by nd(?: license)? 4(?: 0)?"),
    ("cc-by-sa-3.0", " cc by", r"cc by sa(?: license)? 3(?: 0)?"),
    ("cc-by-sa-4.0", " cc by", r"cc by sa(?: license)? 4(?: 0)?"),
    ("cc-by-4.0", "creative commons", r"creative commons attribution(?: license)? 4(?: 0)?(?: international)?"),
    ("cc-by-sa-4.0", "creative commons",
     r"creative commons attribution share ?alike(?: license)? 4(?: 0)?(?: international)?"),
    ("cc-by-nc-4.0", "creative commons",
     r"creative commons attribution non ?commercial(?: license)? 4(?: 0)?(?: international)?"),
    ("cc0-1.0", "cc0", r"cc0(?: 1(?: 0)?)?(?: universal)?"),
    ("cddl-1.0", "distribution license", r"common development and distribution license(?: 1(?: 0)?)?"),
    ("cpl-1.0", "common public", r"common public license(?:(?: v(?:ersion)?)? 1(?: 0)?)?"),
    ("ecl-2.0", "educational community", r"educational community license(?:(?: v(?:ersion)?)? 2(?: 0)?)?"),
    ("epl-1.0", "eclipse public", r"eclipse public license(?: v(?:ersion)?)? 1(?: 0)?"),
    ("epl-2.0", "eclipse public", r"eclipse public license(?:(?: v(?:ersion)?)? 2(?: 0)?)?"),
    ("eupl-1.2", "european union", r"european union public licen[cs]e(?:(?: v(?:ersion)?)? 1 2)?"),
    ("gfdl-1.3", "free documentation", r"(?:gnu )?free documentation license(?:(?: v(?:ersion)?)? 1 3)?"),
    ("gpl", "general public", r"(?:gnu )?general public license"),
    ("gpl-2.0", "general public", r"(?:gnu )?general public license(?: v(?:ersion)?)? 2(?: 0)?"),
    ("gpl-3.0", "general public", r"(?:gnu )?general public license(?: v(?:ersion)?)? 3(?: 0)?"),
    ("gpl-2.0", "gpl", r"(?:gnu )?gpl ?v? ?2(?: 0)?"),
    ("gpl-3.0", "gpl", r"(?:gnu )?gpl ?v? ?3(?: 0)?"),
    ("isc", " isc license", r"isc license"),
    ("lgpl-2.1", "lesser general", r"(?:gnu )?lesser general public license(?: v(?:ersion)?)? 2 1"),
    ("lgpl-3.0", "lesser general", r"(?:gnu )?lesser general public license(?:(?: v(?:ersion)?)? 3(?: 0)?)?"),
    ("mit", " mit license", r"mit license"),
    ("mit", "expat license", r"expat license"),
    ("mpl-1.1", "mozilla public", r"mozilla public license(?: v(?:ersion)?)? 1 1"),
    ("mpl-2.0", "mozilla public", r"mozilla public license(?:(?: v(?:ersion)?)? 2(?: 0)?)?"),
    ("ms-pl", "microsoft public", r"microsoft public license"),
    ("ncsa", "ncsa", r"(?:university of illinois )?ncsa open source license"),
    ("odbl-1.0", "database license", r"open (?:data commons open )?database license(?: 1(?: 0)?)?"),
    ("ofl-1.1", "open font", r"(?:sil )?open font license(?:(?: v(?:ersion)?)? 1 1)?"),
    ("osl-3.0", "open software", r"open software license(?:(?: v(?:ersion)?)? 3(?: 0)?)?"),
    ("python-2.0", "python", r"python (?:software foundation )?license(?:(?: v(?:ersion)?)? 2)?"),
    ("unlicense", "unlicense", r"(?:the )?unlicense"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("zlib", "zlib", r"zlib(?: libpng)? license"),
)

# Sentences that stand for a license without naming it.
NOTICES = (
    ("mit", "permission is hereby granted", r"permission is hereby granted free of charge to any "
     r"person obtaining a copy"),
    ("isc", "permission to use", r"permission to use copy modify and or distribute this software for "
     r"any purpose with or without fee"),
    ("bsd", "redistribution and use", r"redistribution and use in source and binary forms with or "
     r"without modification are permitted"),
    ("zlib", "altered source", r"altered source versions must be plainly marked as such"),
    ("public-domain", "public domain", r"(?:released|dedicated|placed) (?:in ?to|to|in) the public domain"),
    ("proprietary", "all rights reserved", r"all rights reserved"),
)

# Form, priority, confidence, and the expression around a name or its label.
FORMS = (
    ("tag", 4, 1.0, r"spdx license identifier {label}"),
    ("grant", 3, 0.95, r"(?:licensed|released|distributed|published|available|provided) under"
     r"(?: the)?(?: terms of)?(?: the)?(?: conditions of the)? {name}"),
    ("link", 2, 0.9, r"(?:opensource org|spdx org) licenses {label}"),
    ("name", 1, 0.7, r"{name}"),
)


def _expression(words: str) -> str:
    return f"(?<!{WORD})(?:{words.replace(' ?', GAP + '*').replace(' ', GAP + '+')})(?!{WORD})"


def signature_rules() -> list[tuple[str, str, str, int, float]]:
    """Label, keyword, regular expression, priority and confidence of every rule."""
    rules = []
    for label, keyword, name in LICENSES:
        spaced = label.replace("-", " ").replace(".", " ")
        for form, priority, confidence, around in FORMS:
            needed = {"tag": "spdx license", "link": "org licenses"}.get(form, keyword)
            rules.append((label, needed, _expression(around.format(name=name, label=spaced)),
                          priority, confidence))
    rules += [(label, keyword, _expression(text), 2, 0.8) for label, keyword, text in NOTICES]
    return list(dict.fromkeys(rules))


# Items that one fold goes through; it copies its list at every item.
BLOCK = 128


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value worked out once, also where a lambda repeats it."""
    return F.transform(F.array(value), use)[0]


def _carry(items: Column, first: Column, total, join, step, kind: str) -> Column:
    """Go through an array with a running value, in time that grows with its length.

    ``step(running, item)`` gives the next running value and the array of type ``kind`` to put
    out. Blocks of items are gone through apart, each from the value that ``join`` makes of
    ``first`` and the ``total`` of every block before it.
    """
    def through(blocks: Column) -> Column:
        starts = F.aggregate(
            blocks, F.struct(first.alias("now"), F.array(first).alias("all")),
            lambda s, b: _let(join(s["now"], total(b)), lambda now: F.struct(
                now.alias("now"), F.concat(s["all"], F.array(now)).alias("all"))),
            lambda s: F.slice(s["all"], 1, F.size(s["all"]) - 1))

        def block(b: Column, start: Column) -> Column:
            def one(s, item):
                now, out = step(s["now"], item)
                return F.struct(now.alias("now"), F.concat(s["out"], out).alias("out"))
            begin = F.struct(start.alias("now"), F.expr(f"cast(array() as {kind})").alias("out"))
            return F.aggregate(b, begin, one, lambda s: s["out"])
        return F.flatten(F.zip_with(blocks, starts, block))

    return _let(items, lambda all_items: _let(
        F.transform(F.sequence(F.lit(0), F.floor(F.size(all_items) / BLOCK).cast("int")),
                    lambda i: F.slice(all_items, i * BLOCK + 1, F.lit(BLOCK))), through))


def _places(text: Column, expression: Column) -> Column:
    """Start and end, in code points, of every match of an expression."""
    found = F.zip_with(F.split(text, expression), F.regexp_extract_all(text, expression, F.lit(0)),
                       lambda before, match: F.struct(F.length(before).alias("before"),
                                                      F.length(match).alias("match")))

    def width(x: Column) -> Column:
        return x["before"] + F.coalesce(x["match"], F.lit(0))

    def step(at, x):
        begin = at + x["before"]
        place = F.array(F.struct(begin.alias("start"), (at + width(x)).alias("end")))
        return at + width(x), F.when(x["match"].isNotNull(), place).otherwise(F.array())
    return _carry(found, F.lit(0), lambda b: F.aggregate(b, F.lit(0), lambda n, x: n + width(x)),
                  lambda at, n: at + n, step, "array<struct<start:int,end:int>>")


def _detections(text: Column, spaced: Column) -> Column:
    """What the rules find in a text, without what lies within another detection.

    ``spaced`` is the text with one blank for every gap, and one at either end.
    """
    rules = F.array(*[F.struct(F.lit(label).alias("label"), F.lit(keyword).alias("keyword"),
                               F.lit(regex).alias("regex"), F.lit(priority).alias("priority"),
                               F.lit(confidence).alias("confidence"))
                      for label, keyword, regex, priority, confidence in signature_rules()])
    active = F.filter(rules, lambda r: F.contains(spaced, r["keyword"]))
    # In this order, whatever contains a detection comes before it.
    found = F.array_sort(F.flatten(F.transform(active, lambda r: F.transform(
        _places(text, r["regex"]), lambda p: F.struct(
            p["start"].alias("start"), (-p["end"]).alias("before_end"),
            (-r["priority"]).alias("rank"), r["label"].alias("label"),
            r["confidence"].alias("confidence"))))))

    def step(covered, x):
        end = -x["before_end"]
        row = F.array(F.struct(x["label"].alias("label"), x["start"].alias("start"),
                               end.alias("end"), x["confidence"].alias("confidence")))
        return F.greatest(covered, end), F.when(end > covered, row).otherwise(F.array())
    return _carry(found, F.lit(-1), lambda b: F.aggregate(
        b, F.lit(-1), lambda most, x: F.greatest(most, -x["before_end"])), F.greatest, step,
        "array<struct<label:string,start:int,end:int,confidence:double>>")


def _word_count(text: Column) -> Column:
    """Words of a text, which are what lies between gaps once there is one at either end."""
    closed = F.concat(F.lit("."), F.coalesce(text, F.lit("")), F.lit("."))
    return (F.size(F.split(closed, ANY_CASE_GAPS)) - 2).cast("long")


def _labelled(places: Column, label: str) -> Column:
    return F.transform(places, lambda p: F.struct(
        F.lit(label).alias("label"), p["start"].alias("start"), p["end"].alias("end")))


def scan_licenses(documents: DataFrame) -> DataFrame:
    """License statements in every document.

    Returns, for every row, ``doc_id``, ``text``, ``n_words``, ``phrases`` (label,
    start and end of each place of a phrase) and ``detections`` (label, start,
    end and confidence of what the rules find). Places are code points from 0.
    NULL and empty texts hold nothing. Only the row itself is looked at, so
    nothing is shuffled.
    """
    low = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    closed = F.concat(F.lit("."), F.lower("text"), F.lit("."))
    telling = F.lit(False)
    for part in dict.fromkeys([*PHRASES, *(keyword for _, keyword, *_ in signature_rules())]):
        telling = telling | F.contains("spaced", F.lit(part))
    phrases = F.concat(*[_labelled(_places(F.col("low"), F.lit(_expression(phrase))), label)
                         for phrase, label in PHRASES.items()])
    return (documents.select("doc_id", "text", F.regexp_replace(closed, ANY_CASE_GAPS, " ").alias("spaced"))
            .select("doc_id", "text", "spaced", F.when(telling, low).alias("low"))
            .select("doc_id", "text",
                    _word_count(F.col("text")).alias("n_words"),
                    F.when(F.col("low").isNotNull(), phrases).alias("phrases"),
                    F.when(F.col("low").isNotNull(), _detections(F.col("low"), F.col("spaced"))).alias("detections")))


def license_report(documents: DataFrame) -> DataFrame:
    """License labels of every document, and where the phrases stand.

    ``first_word`` and ``last_word`` are the numbers, from 0, of the words at
    which the first and the last phrase begin. ``score`` is the confidence of the
    surest detection, 0.5 for a phrase alone and 0 for nothing.
    """
    def word_of(start: Column) -> Column:
        return _word_count(F.substring("text", F.lit(1), start))

    starts = F.transform("phrases", lambda p: p["start"])
    labels = lambda column: F.coalesce(F.transform(column, lambda p: p["label"]),
                                       F.array().cast("array<string>"))
    n_base = F.coalesce(F.array_size("phrases"), F.lit(0)).cast("long")
    sure = F.array_max(F.transform("detections", lambda d: d["confidence"]))
    joined = lambda x: F.array_join(F.array_sort(F.array_distinct(x)), ",")
    return scan_licenses(documents).select(
        "doc_id", "n_words", n_base.alias("n_base"),
        F.when(n_base > 0, word_of(F.array_min(starts))).alias("first_word"),
        F.when(n_base > 0, word_of(F.array_max(starts))).alias("last_word"),
        joined(labels("phrases")).alias("base_labels"),
        joined(F.concat(labels("phrases"), labels("detections"))).alias("labels"),
        F.coalesce(F.greatest(sure, F.when(n_base > 0, 0.5)), F.lit(0.0)).alias("score"))
