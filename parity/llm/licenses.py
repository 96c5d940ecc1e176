"""Detect license statements with ordered signature rules.

Each rule is a pattern over lower-cased words with a keyword that must occur in
the text before the pattern is tried.  Where detections overlap, the rule of
higher priority wins and drops those it contains.  Notice rules are always kept.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql.functions import pandas_udf

from parity.llm.words import WORD_BYTE, char_offsets, count_words, lower_ascii

# Phrases reported wherever their words stand consecutively, with their labels.
NOTICES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# License label: the names it goes by in prose, as regular expressions over
# words separated by single spaces.
NAMES = {
    "apache-1.1": [r"apache (software )?license (version |v )?1 1"],
    "apache-2.0": [r"apache (software )?license (version |v )?2( 0)?", r"apache 2 0"],
    "apache": [r"apache (software )?license"],
    "mit": [r"mit license", r"expat license"],
    "mit-0": [r"mit no attribution( license)?"],
    "bsd-2-clause": [r"(simplified|freebsd|2 clause|two clause) bsd license", r"bsd 2 clause"],
    "bsd-3-clause": [r"(new|revised|modified|3 clause|three clause) bsd license", r"bsd 3 clause"],
    "bsd-4-clause": [r"(original|4 clause|four clause) bsd license", r"bsd 4 clause"],
    "bsd": [r"bsd (style )?license"],
    "0bsd": [r"(zero clause|0 clause) bsd( license)?", r"bsd zero clause"],
    "isc": [r"isc license"],
    "gpl-1.0": [r"(gnu )?general public license (version |v )?1( 0)?", r"gpl ?v?1"],
    "gpl-2.0": [r"(gnu )?general public license (version |v )?2( 0)?", r"gpl ?v?2"],
    "gpl-3.0": [r"(gnu )?general public license (version |v )?3( 0)?", r"gpl ?v?3"],
    "lgpl-2.0": [r"(gnu )?library general public license (version |v )?2( 0)?"],
    "lgpl-2.1": [r"(gnu )?lesser general public license (version |v )?2 1", r"lgpl ?v?2 1"],
    "lgpl-3.0": [r"(gnu )?lesser general public license (version |v )?3( 0)?", r"lgpl ?v?3"],
    "lgpl": [r"(gnu )?(lesser|library) general public license"],
    "agpl-3.0": [r"(gnu )?affero general public license (version |v )?3( 0)?", r"agpl ?v?3"],
    "agpl": [r"(gnu )?affero general public license"],
    "gfdl-1.1": [r"(gnu )?free documentation license (version |v )?1 1"],
    "gfdl-1.2": [r"(gnu )?free documentation license (version |v )?1 2"],
    "gfdl-1.3": [r"(gnu )?free documentation license (version |v )?1 3"],
    "gfdl": [r"(gnu )?free documentation license"],
    "mpl-1.0": [r"mozilla public license (version |v )?1 0"],
    "mpl-1.1": [r"mozilla public license (version |v )?1 1"],
    "mpl-2.0": [r"mozilla public license (version |v )?2( 0)?"],
    "mpl": [r"mozilla public license"],
    "epl-1.0": [r"eclipse public license (version |v )?1( 0)?"],
    "epl-2.0": [r"eclipse public license (version |v )?2( 0)?"],
    "cddl-1.0": [r"common development and distribution license( (version |v )?1( 0)?)?"],
    "cpl-1.0": [r"common public license( (version |v )?1( 0)?)?"],
    "eupl-1.1": [r"european union public licen[cs]e (version |v )?1 1"],
    "eupl-1.2": [r"european union public licen[cs]e( (version |v )?1 2)?"],
    "artistic-1.0": [r"artistic license (version |v )?1( 0)?"],
    "artistic-2.0": [r"artistic license (version |v )?2( 0)?"],
    "artistic": [r"artistic license"],
    "bsl-1.0": [r"boost software license( (version |v )?1( 0)?)?"],
    "busl-1.1": [r"business source license( (version |v )?1 1)?"],
    "sspl-1.0": [r"server side public license( (version |v )?1( 0)?)?"],
    "elastic-2.0": [r"elastic license( (version |v )?2( 0)?)?"],
    "unlicense": [r"(the )?unlicense"],
    "wtfpl": [r"do what the fuck you want to public license"],
    "zlib": [r"zlib license"],
    "libpng": [r"libpng license"],
    "openssl": [r"openssl license"],
    "python-2.0": [r"python (software foundation )?license( (version |v )?2)?"],
    "php-3.01": [r"php license( (version |v )?3 01)?"],
    "postgresql": [r"postgresql licen[cs]e"],
    "ruby": [r"ruby license"],
    "vim": [r"vim license"],
    "w3c": [r"w3c software (notice and )?license"],
    "x11": [r"x11 license"],
    "ncsa": [r"university of illinois ncsa open source license", r"ncsa license"],
    "ofl-1.1": [r"sil open font license( (version |v )?1 1)?", r"open font license"],
    "upl-1.0": [r"universal permissive license( (version |v )?1( 0)?)?"],
    "ms-pl": [r"microsoft public license"],
    "ms-rl": [r"microsoft reciprocal license"],
    "odbl-1.0": [r"open database license( (version |v )?1( 0)?)?"],
    "odc-by-1.0": [r"open data commons attribution license( (version |v )?1( 0)?)?"],
    "pddl-1.0": [r"public domain dedication and license( (version |v )?1( 0)?)?"],
    "cc0-1.0": [r"cc ?0( 1 0)?( universal)?", r"creative commons zero"],
    "cc-by-nc-nd": [r"cc by nc nd", r"attribution non ?commercial no ?deriv(ative)?s"],
    "cc-by-nc-sa": [r"cc by nc sa", r"attribution non ?commercial share ?alike"],
    "cc-by-nc": [r"cc by nc", r"attribution non ?commercial"],
    "cc-by-nd": [r"cc by nd", r"attribution no ?deriv(ative)?s"],
    "cc-by-sa": [r"cc by sa", r"attribution share ?alike"],
    "creative-commons": [r"creative commons( attribution)?( license)?"],
    "public-domain": [r"(in|into|to) the public domain", r"public domain dedication"],
    "proprietary": [r"proprietary and confidential", r"unauthorized (copying|use|distribution) .{0,40}prohibited"],
    "copyright-notice": [r"copyright (c )?(19|20)\d\d", r"© ?(19|20)\d\d"],
}
# SPDX identifiers whose label differs from the identifier without "-only", "-or-later" or "+".
SPDX_LABELS = {
    "cc-by": ["cc-by-1.0", "cc-by-2.0", "cc-by-2.5", "cc-by-3.0", "cc-by-4.0"],
    "cc-by-sa": ["cc-by-sa-1.0", "cc-by-sa-2.0", "cc-by-sa-2.5", "cc-by-sa-3.0", "cc-by-sa-4.0"],
    "cc-by-nc": ["cc-by-nc-1.0", "cc-by-nc-2.0", "cc-by-nc-2.5", "cc-by-nc-3.0", "cc-by-nc-4.0"],
    "cc-by-nd": ["cc-by-nd-1.0", "cc-by-nd-2.0", "cc-by-nd-2.5", "cc-by-nd-3.0", "cc-by-nd-4.0"],
    "cc-by-nc-sa": ["cc-by-nc-sa-1.0", "cc-by-nc-sa-2.0", "cc-by-nc-sa-2.5", "cc-by-nc-sa-3.0", "cc-by-nc-sa-4.0"],
    "cc-by-nc-nd": ["cc-by-nc-nd-1.0", "cc-by-nc-nd-2.0", "cc-by-nc-nd-2.5", "cc-by-nc-nd-3.0", "cc-by-nc-nd-4.0"],
}
# All other SPDX identifiers known here; each is its own label.
SPDX = """
0bsd aal afl-1.1 afl-1.2 afl-2.0 afl-2.1 afl-3.0 agpl-1.0 agpl-3.0 apache-1.0 apache-1.1 apache-2.0 apl-1.0 apsl-1.0
apsl-1.1 apsl-1.2 apsl-2.0 artistic-1.0 artistic-1.0-perl artistic-2.0 beerware blueoak-1.0.0 bsd-1-clause bsd-2-clause
bsd-2-clause-patent bsd-2-clause-views bsd-3-clause bsd-3-clause-clear bsd-3-clause-lbnl bsd-4-clause bsd-4-clause-uc
bsd-source-code bsl-1.0 busl-1.1 bzip2-1.0.6 cal-1.0 catosl-1.1 cc0-1.0 cddl-1.0 cddl-1.1 cdla-permissive-1.0
cdla-permissive-2.0 cdla-sharing-1.0 cecill-1.0 cecill-1.1 cecill-2.0 cecill-2.1 cecill-b cecill-c cern-ohl-1.1
cern-ohl-1.2 cern-ohl-p-2.0 cern-ohl-s-2.0 cern-ohl-w-2.0 cpal-1.0 cpl-1.0 cua-opl-1.0 curl ecl-1.0 ecl-2.0 efl-1.0
efl-2.0 elastic-2.0 entessa epl-1.0 epl-2.0 eudatagrid eupl-1.0 eupl-1.1 eupl-1.2 fair frameworx-1.0 fsfap fsful fsfullr
ftl gfdl-1.1 gfdl-1.2 gfdl-1.3 gpl-1.0 gpl-2.0 gpl-3.0 hpnd icu ijg imagemagick intel ipa ipl-1.0 isc jasper-2.0 json
lgpl-2.0 lgpl-2.1 lgpl-3.0 libpng libpng-2.0 libtiff liliq-p-1.1 liliq-r-1.1 liliq-rplus-1.1 linux-openib lpl-1.0
lpl-1.02 lppl-1.0 lppl-1.1 lppl-1.2 lppl-1.3a lppl-1.3c miros mit mit-0 mit-cmu mit-modern-variant motosoto mpl-1.0
mpl-1.1 mpl-2.0 mpl-2.0-no-copyleft-exception ms-pl ms-rl mulanpsl-1.0 mulanpsl-2.0 multics naist-2003 nasa-1.3 naumen
ncsa netcdf ngpl nokia nosl nposl-3.0 npl-1.0 npl-1.1 ntp odbl-1.0 odc-by-1.0 ofl-1.0 ofl-1.1 ogl-uk-3.0 ogtsl oldap-2.8
openssl osl-1.0 osl-2.0 osl-2.1 osl-3.0 pddl-1.0 php-3.0 php-3.01 postgresql psf-2.0 python-2.0 qpl-1.0 rpl-1.1 rpl-1.5
rpsl-1.0 rscpl ruby sgi-b-2.0 simpl-2.0 sissl sleepycat spl-1.0 sspl-1.0 tcl ucl-1.0 unicode-3.0 unicode-dfs-2015
unicode-dfs-2016 unlicense upl-1.0 vim vsl-1.0 w3c watcom-1.0 wtfpl x11 xfree86-1.1 xnet zend-2.0 zimbra-1.3 zlib
zlib-acknowledgement zpl-2.0 zpl-2.1
""".split()
# License label: characteristic wording of its text or of its notice in source files, each
# after a keyword that the wording holds.  Longer wording wins over wording it contains.
_GRANT = "permission is hereby granted free of charge"
_MIT_GRANT = (_GRANT + " to any person obtaining a copy of this software and associated documentation files the software to deal in the"
              " software without restriction including without limitation the rights to use copy modify merge publish distribute"
              " sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so")
_USE = "permission to use copy modify and( or)? distribute this software"
_FSF = r"as published by the free software foundation( either)? version "
TEXTS = {
    "mit": [("hereby", _GRANT), ("sublicense", _MIT_GRANT + " subject to the following conditions"),
            ("substantial", "this permission notice( including the next paragraph)? shall be included in all copies or substantial portions of the software")],
    "mit-0": [("sublicense", _MIT_GRANT + " the software is provided as is")],
    "ncsa": [("hereby", _GRANT + " to any person obtaining a copy of this software and associated documentation files the software to deal with the software")],
    "bsl-1.0": [("accompanying", _GRANT + " to any person or organization obtaining a copy of the software and accompanying documentation")],
    "ofl-1.1": [("font", _GRANT + " to any person obtaining a copy of the font software")],
    "unicode": [("unicode", _GRANT + " to any person obtaining a copy of( the unicode)? data files and any associated documentation")],
    "json": [("evil", "the software shall be used for good not evil")],
    "x11": [("advertising", "except as contained in this notice the name of (?s:.{1,200}?) shall not be used in advertising")],
    "bsd": [("redistribution", "redistribution and use in source and binary forms")],
    "bsd-2-clause": [("redistributions", "redistributions in binary form must reproduce the above copyright notice this list of conditions and the"
                      " following disclaimer in the documentation and or other materials provided with the distribution this software is provided")],
    "bsd-3-clause": [("endorse", "neither the names? of (?s:.{1,200}?) may be used to endorse or promote products derived from this software")],
    "bsd-4-clause": [("advertising", "all advertising materials mentioning features or use of this software must display the following acknowledge?ment")],
    "isc": [("fee", _USE + " for any purpose with or without fee is hereby granted provided that")],
    "0bsd": [("fee", _USE + " for any purpose with or without fee is hereby granted the software is provided")],
    "hpnd": [("fee", _USE + " and its documentation for any purpose( and)? without fee is hereby granted")],
    "postgresql": [("agreement", _USE + " and its documentation for any purpose without fee and without a written agreement is hereby granted")],
    "zlib": [("altered", "altered source versions must be plainly marked as such"),
             ("liable", "in no event will the authors be held liable for any damages arising from the use of this software")],
    "apache-2.0": [("compliance", "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license"),
                   ("perpetual", "each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright license")],
    "apache-1.1": [("apache", "this product includes software developed by the apache software foundation")],
    "mpl-2.0": [("mpl", "if a copy of the mpl was not distributed with this file you can obtain one at"),
                ("mozilla", "this source code form is subject to the terms of the mozilla public license (version |v )?2 0")],
    "mpl-1.1": [("mozilla", "the contents of this file are subject to the mozilla public license version 1 1")],
    "epl-1.0": [("eclipse", "made available under the terms of the eclipse public license (version |v )?1 0")],
    "epl-2.0": [("eclipse", "made available under the terms of the eclipse public license (version |v )?2 0")],
    "cddl-1.0": [("distribution", "the contents of this file are subject to the terms of the common development and distribution license")],
    "gpl-2.0": [("foundation", "gnu general public license " + _FSF + "2")],
    "gpl-3.0": [("foundation", "gnu general public license " + _FSF + "3"),
                ("copyleft", "the gnu general public license is a free copyleft license for software and other kinds of works")],
    "lgpl-2.0": [("foundation", "gnu library general public license " + _FSF + "2")],
    "lgpl-2.1": [("foundation", "gnu lesser general public license " + _FSF + "2 1")],
    "lgpl-3.0": [("foundation", "gnu lesser general public license " + _FSF + "3")],
    "agpl-3.0": [("affero", "gnu affero general public license " + _FSF + "3")],
    "unlicense": [("unencumbered", "this is free and unencumbered software released into the public domain")],
    "wtfpl": [("fuck", "you just do what the fuck you want to")],
    "beerware": [("beer", "you can do whatever you want with this stuff if we meet some day")],
    "artistic-1.0": [("artistic", "the intent of this document is to state the conditions under which a package may be copied")],
    "artistic-2.0": [("redistributed", "this license establishes the terms under which a given free software package may be copied modified distributed and or redistributed")],
    "openssl": [("openssl", "this product includes software developed by the openssl project")],
    "python-2.0": [("psf", "psf is making python available to licensee on an as is basis")],
    "upl-1.0": [("condition", "subject to the condition set forth below permission is hereby granted to any person obtaining a copy of this software")],
    "ms-pl": [("accompanying", "this license governs use of the accompanying software if you use the software you accept this license")],
    "cc0-1.0": [("affirmer", "affirmer hereby overtly fully permanently irrevocably and unconditionally waives")],
}
# Ways to state a license, as templates around its name; the confidence of each.
STATEMENTS = {
    r"spdx license identifier {name}": 1.0,
    r"(licensed|released|distributed|available|published) under (the )?(terms of )?(the )?{name}": 0.95,
    r"{name}": 0.7,
}
# Words any license name needs; a rule whose keyword is absent is never tried.
_COMMON = {"license", "licence", "public", "software", "version", "the", "of", "to", "and", "in", "into", "v", "general"}


@dataclass(frozen=True)
class Rule:
    """One signature: earlier rules win over later ones of equal priority."""

    label: str
    keyword: bytes
    pattern: re.Pattern
    priority: int
    confidence: float
    notice: bool = False


def _compile(words: str) -> re.Pattern:
    """Pattern of words separated by single spaces -> pattern on lower-cased bytes."""
    edge = WORD_BYTE.decode("latin-1")
    gap = edge.replace("[", "[^", 1) + "+"
    body = words.encode("utf-8").decode("latin-1").replace(" ?", f"(?:{gap})?").replace(" ", gap)
    return re.compile(f"(?<!{edge})(?:{body})(?!{edge})".encode("latin-1"))


def _keyword(name: str) -> bytes:
    """The longest word, or else the copyright sign, that every match of ``name`` holds; empty if there is none."""
    plain = re.sub(r"\([^()]*(\([^()]*\)[^()]*)*\)\??|\[[^]]*\]|\S\?|\\d|\.\{\d+,\d+\}", "  ", name)
    fixed = [w for w in re.findall(r"(?<!\S)[a-z0-9]+(?!\S)", plain)]
    return max(fixed, key=lambda w: (w not in _COMMON, len(w)), default="©" if "©" in plain else "").encode()


def _spdx_rule(label: str, identifier: str) -> Rule:
    """An identifier anywhere in the expression after the SPDX tag; the detection covers only the identifier."""
    before = rb"spdx-license-identifier:[ \t]*\(*(?:[a-z0-9.+-]+[ \t)]+(?:and|or|with)[ \t(]+)*?"
    after = rb"(?:-only|-or-later)?\+?(?![a-z0-9+-]|\.[a-z0-9])"
    pattern = re.compile(before + b"(?P<name>" + re.escape(identifier.encode()) + after + b")")
    return Rule(label, b"spdx-license-identifier", pattern, len(STATEMENTS), 1.0)


def license_rules() -> list[Rule]:
    """All rules in order: notices, SPDX identifiers, wording of licenses, then each way to state each name."""
    rules = [Rule(label, phrase.split()[-1].encode(), _compile(phrase), 0, 0.8, notice=True) for phrase, label in NOTICES.items()]
    rules += [_spdx_rule(label, i) for label, identifiers in [*SPDX_LABELS.items(), *((i, [i]) for i in SPDX)] for i in identifiers]
    rules += [Rule(label, keyword.encode(), _compile(words), len(STATEMENTS), 0.9) for label, texts in TEXTS.items() for keyword, words in texts]
    for rank, (template, confidence) in enumerate(STATEMENTS.items()):
        for label, names in NAMES.items():
            for name in names:
                rules.append(Rule(label, _keyword(name), _compile(template.replace("{name}", f"(?:{name})")),
                                  len(STATEMENTS) - rank, confidence))
    return rules


@dataclass(frozen=True)
class Detection:
    """A rule's match; ``start`` and ``end`` are offsets in the UTF-8 text."""

    rule: Rule
    start: int
    end: int


def detect(lowered: bytes, rules: Iterable[Rule]) -> tuple[list[Detection], list[Detection]]:
    """``(notices, licenses)`` in a lower-cased text.

    A license is dropped when it lies inside another one of higher priority, or of
    the same priority if that is longer or comes first in rule order.
    """
    present: dict[bytes, bool] = {}
    notices, others = [], []
    for rule in rules:
        if rule.keyword not in present:
            present[rule.keyword] = rule.keyword in lowered
        if present[rule.keyword]:
            (notices if rule.notice else others).extend(
                Detection(rule, *m.span("name" if "name" in rule.pattern.groupindex else 0)) for m in rule.pattern.finditer(lowered))
    kept: list[Detection] = []
    # How far the detections so far reach, by priority; all of them start no later than the next.
    reach: dict[int, int] = {}
    for d in sorted(others, key=lambda d: (d.start, -d.end, -d.rule.priority)):
        if all(end < d.end for priority, end in reach.items() if priority >= d.rule.priority):
            kept.append(d)
        reach[d.rule.priority] = max(reach.get(d.rule.priority, 0), d.end)
    return sorted(notices, key=lambda d: d.start), kept


FOUND_TYPE = ("n_words long, n_base long, first_word long, last_word long, base_labels array<string>, "
              "labels array<string>, score double, spans array<struct<label:string,start:int,end:int>>")


def license_finder(rules: list[Rule] | None = None):
    """Column function ``text -> found`` (see ``FOUND_TYPE``).

    ``n_base`` counts the notices, ``first_word`` and ``last_word`` number the
    words at which the first and the last of them start (null without any).
    ``spans`` are code-point offsets of all detections.  ``score`` is the
    highest confidence.  Null and empty texts have no detections and score 0.
    """
    rules = license_rules() if rules is None else rules

    def scan(text: str | None) -> dict:
        lowered = lower_ascii(text)
        notices, licenses = detect(lowered, rules)
        base = {d.rule.label for d in notices}
        spans = char_offsets(lowered, [(d.start, d.end) for d in notices + licenses])
        return {
            "n_words": count_words(lowered), "n_base": len(notices),
            "first_word": count_words(lowered[:notices[0].start]) if notices else None,
            "last_word": count_words(lowered[:notices[-1].start]) if notices else None,
            "base_labels": sorted(base), "labels": sorted(base | {d.rule.label for d in licenses}),
            "score": max((d.rule.confidence for d in notices + licenses), default=0.0),
            "spans": [{"label": d.rule.label, "start": a, "end": b} for d, (a, b) in zip(notices + licenses, spans)],
        }

    @pandas_udf(FOUND_TYPE)
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = pd.DataFrame([scan(t) for t in texts], columns=[c.split()[0] for c in (
                "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "spans")])
            yield found.astype({"first_word": "Int64", "last_word": "Int64"})

    return find
