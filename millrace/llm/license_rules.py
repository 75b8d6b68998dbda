"""Detection rules for licences, rights notices and terms of use. Rule order breaks ties.

Each pattern is a Java regular expression applied to normalized text (lower-case tokens joined by single
spaces), so "GPL-2.0+" becomes "gpl 2 0". Patterns match whole words only, and every match must contain or
follow the rule's keyword. Patterns and contexts must be safe for prose in any language: "mit", for example,
is also a German word.
"""

from typing import NamedTuple

# Priorities, lowest first: a boilerplate phrase, a licence name, a name with a version or variant, an excerpt
# of the licence text, and a negation (a statement that a licence does not apply).
PHRASE, NAME, VERSION, TEXT, DENIAL = range(1, 6)
CONFIDENCE = {PHRASE: 0.5, NAME: 0.7, VERSION: 0.9, TEXT: 1.0, DENIAL: 0.0}


class Rule(NamedTuple):
    """A licence detection rule. A rule without a label only suppresses overlapping matches.

    ``context`` is a bounded-length lookbehind pattern: it must immediately precede the match but is not part of it.
    """

    priority: int
    label: str | None
    keyword: str
    pattern: str
    context: str = ""


LICENSE = "licen[sc]e"
V = "(version |ver |v ?)?"
GNU = f"general public {LICENSE}"
FSF = "as published by the free software foundation"
OR_LATER = "or (at your option )?(any )?later( version)?"
GRANT_VERBS = f"({LICENSE}d|released|distributed|available)"
# Matches an SPDX tag, plus any earlier operands in the licence expression.
SPDX = "spdx license identifier |spdx license identifier [a-z0-9 ]{1,120} (or|and) "
CC = "creative commons attribution"
CC_URL = "creativecommons org licenses"
NC = "non ?commercial"
SA = "share ?alike"
ND = "no ?deriv(s|atives|ative works)"

STOCK_PHRASES = (
    ("cc-by", "cc", "cc by"),
    ("gpl", "general", "general public license"),
    ("reserved", "reserved", "all rights reserved"),
)

_PHRASES = (
    *STOCK_PHRASES,
    ("copyright", "copyright", r"copyright (c |© )?(19|20)\d\d"),
    ("copyright", "©", r"© (copyright )?(19|20)\d\d"),
    ("cc", "commons", "creative commons"),
    ("cc", "reserved", "some rights reserved"),
    ("public-domain", "domain", "(in|into|to) the public domain"),
    ("reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("reserved", "droits", "tous droits r[eé]serv[eé]s"),
    (
        "reserved",
        "derechos",
        "todos los derechos reservados|reservados todos los derechos",
    ),
    ("reserved", "direitos", "todos os direitos reservados"),
    ("reserved", "diritti", "tutti i diritti (sono )?riservati"),
    ("reserved", "voorbehouden", "alle rechten voorbehouden"),
    ("reserved", "prawa", "wszelkie prawa zastrze[zż]one"),
    ("reserved", "защищены", "[Вв]се права защищены"),
)

_NAMES = (
    ("mit", "mit", f"mit (x11 |style )?{LICENSE}d?"),
    ("mit", "mit", f"({LICENSE}d?|{GRANT_VERBS} under)( the terms of)?( the)? mit"),
    ("mit", "expat", f"expat {LICENSE}"),
    ("x11", "x11", f"x11 {LICENSE}"),
    ("apache", "apache", f"apache (software )?{LICENSE}d?"),
    ("bsd", "bsd", f"bsd (style |like )?{LICENSE}d?"),
    ("isc", "isc", f"isc {LICENSE}d?"),
    ("gpl", "gnu", f"gnu (gpl|{GNU})"),
    ("gpl", "gpl", f"under (the terms of )?the gpl|gpl {LICENSE}d?"),
    ("lgpl", "lesser", f"(gnu )?lesser (gnu )?{GNU}"),
    ("lgpl", "library", f"(gnu )?library {GNU}"),
    ("lgpl", "lgpl", "(gnu )?lgpl"),
    ("agpl", "affero", f"(gnu )?affero (gnu )?(gpl|{GNU})"),
    ("agpl", "agpl", "(gnu )?agpl"),
    ("gfdl", "documentation", f"gnu free documentation {LICENSE}"),
    ("gfdl", "gfdl", "gfdl"),
    ("mpl", "mozilla", f"mozilla public {LICENSE}"),
    ("epl", "eclipse", f"eclipse public {LICENSE}"),
    ("bsd-3-clause", "eclipse", f"eclipse distribution {LICENSE}"),
    ("cddl", "distribution", f"common development and distribution {LICENSE}"),
    ("cpl", "common", f"common public {LICENSE}"),
    ("cpal", "attribution", f"common public attribution {LICENSE}"),
    ("eupl", "european", f"european union public {LICENSE}"),
    ("osl", "software", f"open software {LICENSE}"),
    ("afl", "academic", f"academic free {LICENSE}"),
    ("artistic", "artistic", f"(under|terms of) the (perl )?artistic {LICENSE}"),
    ("artistic", "perl", "same terms as perl( 5)? itself"),
    ("bsl-1.0", "boost", f"boost software {LICENSE}"),
    ("zlib", "zlib", f"zlib (libpng )?{LICENSE}"),
    ("psf", "python", f"python software foundation {LICENSE}"),
    ("php", "php", f"the php {LICENSE}"),
    ("ruby", "ruby", f"the ruby {LICENSE}|same terms as ruby"),
    ("postgresql", "postgresql", f"postgresql {LICENSE}"),
    ("openssl", "openssl", f"openssl {LICENSE}"),
    ("oldap", "openldap", f"openldap public {LICENSE}"),
    ("ncsa", "ncsa", f"ncsa open source {LICENSE}"),
    ("ms-pl", "microsoft", f"microsoft public {LICENSE}"),
    ("ms-rl", "microsoft", f"microsoft reciprocal {LICENSE}"),
    ("apsl", "apple", f"apple public source {LICENSE}"),
    ("ipl", "ibm", f"ibm public {LICENSE}"),
    ("npl", "netscape", f"netscape public {LICENSE}"),
    ("zpl", "zope", f"zope public {LICENSE}"),
    ("upl", "permissive", f"universal permissive {LICENSE}"),
    ("ecl", "educational", f"educational community {LICENSE}"),
    ("lppl", "latex", f"latex project public {LICENSE}"),
    ("ofl", "font", f"(sil )?open font {LICENSE}"),
    ("cecill", "cecill", "cecill"),
    ("mulan-psl", "mulan", f"mulan (psl|permissive software {LICENSE})"),
    ("blue-oak", "oak", f"blue oak model {LICENSE}"),
    ("w3c", "w3c", f"w3c (software|document)( and document)?( notice and)? {LICENSE}"),
    ("unicode", "unicode", f"unicode (inc )?{LICENSE}"),
    ("unlicense", "unlicense", "the unlicense|unlicense org"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("beerware", "beer", f"beer ware {LICENSE}"),
    ("sspl", "server", f"server side public {LICENSE}"),
    ("busl", "business", f"business source {LICENSE}"),
    ("elastic", "elastic", f"elastic {LICENSE}"),
    ("fsl", "functional", f"functional source {LICENSE}"),
    (
        "polyform",
        "polyform",
        "polyform (noncommercial|strict|shield|perimeter|small business|free trial)",
    ),
    ("commons-clause", "clause", "commons clause"),
    ("hippocratic", "hippocratic", f"hippocratic {LICENSE}"),
    ("openrail", "openrail", "openrail"),
    ("openrail", "responsible", f"responsible ai {LICENSE}"),
    ("odbl", "database", f"open database {LICENSE}"),
    ("odbl", "odbl", "odbl"),
    ("odc-by", "commons", f"open data commons attribution {LICENSE}"),
    ("odc-by", "odc", "odc by"),
    ("pddl", "dedication", f"public domain dedication and {LICENSE}"),
    ("cdla", "community", f"community data {LICENSE} agreement"),
    ("ogl", "government", f"open government {LICENSE}"),
    ("etalab", "ouverte", "licence ouverte"),
    ("dl-de", "datenlizenz", "datenlizenz deutschland"),
    ("free-art", "art", f"free art {LICENSE}|licence art libre"),
    ("cc0", "cc0", "cc0"),
    ("cc0", "zero", "(creative commons|cc) zero"),
    ("cc-by", "attribution", CC),
    ("cc-by", "creativecommons", f"{CC_URL} by"),
    ("cc-by", "namensnennung", "creative commons namensnennung"),
    (
        "public-domain",
        "domain",
        "(dedicated|released|placed) (in|into|to) the public domain",
    ),
    ("public-domain", "mark", "public domain mark"),
    (
        "public-domain",
        "government",
        "work of the (u s|us|united states) (federal )?government",
    ),
    (
        "proprietary",
        "proprietary",
        "proprietary and confidential|confidential and proprietary",
    ),
    ("proprietary", "agreement", f"end user {LICENSE} agreement"),
    (
        "no-copying",
        "unauthorized",
        r"unauthorized (copying|reproduction|distribution)( \S+){0,8} (strictly )?prohibited",
    ),
    ("no-copying", "reproduced", r"no part of this \S+ may be reproduced"),
    (
        "no-copying",
        "redistributed",
        "may not be published broadcast rewritten or redistributed",
    ),
    ("non-commercial", "only", f"for (personal (and )?)?{NC} (use|purposes) only"),
    (
        "research-only",
        "only",
        "for (academic|research|educational) (use|purposes) only",
    ),
    (
        "no-ai-training",
        "used",
        "(may|must) not be used (to train|for training) (ai|machine learning|language models)",
    ),
    ("no-ai-training", "mining", "text and data mining rights (are )?reserved"),
)

_VERSIONS = (
    ("apache-2.0", "apache", f"apache (software )?({LICENSE} )?{V}2 0"),
    ("apache-2.0", "apache", f"apache (software )?({LICENSE} {V}2|{V}2 {LICENSE})"),
    ("apache-2.0", "apache", "apache org licenses license 2 0"),
    ("apache-1.1", "apache", f"apache (software )?{LICENSE} {V}1 1"),
    ("mit", "spdx", "mit", SPDX),
    ("mit", "opensource", "opensource org licenses? mit"),
    ("mit-0", "spdx", "mit 0", SPDX),
    (
        "mit-0",
        "mit",
        f"mit no attribution|mit 0 {LICENSE}|({LICENSE}|{GRANT_VERBS} under( the)?) mit 0",
    ),
    ("isc", "spdx", "isc", SPDX),
    ("zlib", "spdx", "zlib", SPDX),
    ("x11", "spdx", "x11", SPDX),
    ("postgresql", "spdx", "postgresql", SPDX),
    ("openssl", "spdx", "openssl", SPDX),
    ("unlicense", "spdx", "unlicense", SPDX),
    ("0bsd", "0bsd", "0bsd"),
    ("0bsd", "bsd", "zero clause bsd|bsd zero clause"),
    ("bsd-2-clause", "bsd", "bsd (2|two) clause|((2|two) clause|simplified) bsd"),
    ("bsd-2-clause", "freebsd", f"freebsd {LICENSE}"),
    ("bsd-3-clause", "bsd", "bsd (3|three) clause|(3|three) clause bsd"),
    ("bsd-3-clause", "bsd", f"(new|modified|revised) bsd {LICENSE}"),
    ("bsd-4-clause", "bsd", "bsd (4|four) clause|((4|four) clause|original) bsd"),
    ("gpl-2.0", "general", f"(gnu )?{GNU} (gpl )?({FSF} )?{V}2( 0)?"),
    ("gpl-3.0", "general", f"(gnu )?{GNU} (gpl )?({FSF} )?{V}3( 0)?"),
    (
        "gpl-2.0-or-later",
        "general",
        f"(gnu )?{GNU} ({FSF} )?(either )?{V}2( 0)? (of the {LICENSE} )?{OR_LATER}",
    ),
    (
        "gpl-3.0-or-later",
        "general",
        f"(gnu )?{GNU} ({FSF} )?(either )?{V}3( 0)? (of the {LICENSE} )?{OR_LATER}",
    ),
    ("gpl-2.0", "gpl", f"gpl {V}2( 0)?"),
    ("gpl-3.0", "gpl", f"gpl {V}3( 0)?"),
    ("gpl-2.0-or-later", "gpl", f"gpl {V}2( 0)? {OR_LATER}"),
    ("gpl-3.0-or-later", "gpl", f"gpl {V}3( 0)? {OR_LATER}"),
    ("gpl-2.0", "gplv2", "gplv2"),
    ("gpl-3.0", "gplv3", "gplv3"),
    ("gpl-2.0-or-later", "gplv2", f"gplv2 {OR_LATER}"),
    ("gpl-3.0-or-later", "gplv3", f"gplv3 {OR_LATER}"),
    (
        "lgpl-2.0",
        "library",
        f"(gnu )?library {GNU} ({FSF} )?(either )?{V}2( 0)?( of the {LICENSE})?( {OR_LATER})?",
    ),
    (
        "lgpl-2.1",
        "lesser",
        f"(gnu )?lesser {GNU} ({FSF} )?(either )?{V}2( 1)?( of the {LICENSE})?( {OR_LATER})?",
    ),
    (
        "lgpl-3.0",
        "lesser",
        f"(gnu )?lesser {GNU} ({FSF} )?(either )?{V}3( 0)?( of the {LICENSE})?( {OR_LATER})?",
    ),
    ("lgpl-2.1", "lgpl", f"lgpl {V}2 1"),
    ("lgpl-3.0", "lgpl", f"lgpl {V}3( 0)?"),
    ("lgpl-2.1", "lgplv2", "lgplv2 1"),
    ("lgpl-3.0", "lgplv3", "lgplv3"),
    (
        "agpl-3.0",
        "affero",
        f"(gnu )?affero (gpl|{GNU}) ({FSF} )?(either )?{V}3( 0)?( of the {LICENSE})?( {OR_LATER})?",
    ),
    ("agpl-3.0", "agpl", f"agpl {V}3( 0)?"),
    ("agpl-3.0", "agplv3", "agplv3"),
    ("gfdl-1.2", "documentation", f"gnu free documentation {LICENSE} {V}1 2"),
    ("gfdl-1.3", "documentation", f"gnu free documentation {LICENSE} {V}1 3"),
    ("classpath-exception", "classpath", "classpath exception"),
    ("gcc-exception", "gcc", "gcc runtime library exception"),
    ("llvm-exception", "llvm", "llvm exceptions?"),
    ("mpl-1.1", "mozilla", f"mozilla public {LICENSE} {V}1 1"),
    ("mpl-2.0", "mozilla", f"mozilla public {LICENSE} {V}2( 0)?"),
    ("mpl-1.1", "mpl", f"mpl {V}1 1"),
    ("mpl-2.0", "mpl", f"mpl {V}2 0"),
    ("epl-1.0", "eclipse", f"eclipse (public {LICENSE} {V}1 0|org legal epl v10)"),
    ("epl-2.0", "eclipse", f"eclipse public {LICENSE} {V}2 0"),
    ("epl-1.0", "epl", f"epl {V}1 0"),
    ("epl-2.0", "epl", f"epl {V}2 0"),
    ("cddl-1.0", "cddl", f"cddl {V}1 0"),
    ("cddl-1.1", "cddl", f"cddl {V}1 1"),
    ("eupl-1.1", "eupl", f"eupl {V}1 1"),
    ("eupl-1.2", "eupl", f"eupl {V}1 2"),
    ("osl-3.0", "osl", f"osl {V}3 0"),
    ("afl-3.0", "academic", f"academic free {LICENSE} {V}3 0"),
    ("artistic-2.0", "artistic", f"artistic ({LICENSE} )?{V}2 0"),
    ("bsl-1.0", "bsl", "bsl 1 0"),
    ("ofl-1.1", "font", f"(sil )?open font {LICENSE} {V}1 1"),
    ("ofl-1.1", "ofl", f"ofl {V}1 1"),
    ("lppl-1.3", "lppl", f"lppl {V}1 3[abc]?"),
    ("cecill-b", "cecill", "cecill b"),
    ("cecill-c", "cecill", "cecill c"),
    ("sspl-1.0", "sspl", f"sspl {V}1( 0)?"),
    ("busl-1.1", "busl", "busl 1 1"),
    ("elastic-2.0", "elastic", f"elastic {LICENSE} {V}2( 0)?"),
    ("cdla-permissive", "cdla", "cdla permissive"),
    ("cdla-sharing", "cdla", "cdla sharing"),
    ("cc0", "creativecommons", "creativecommons org publicdomain zero"),
    ("public-domain", "creativecommons", "creativecommons org publicdomain mark"),
    ("cc-by", "cc", "cc by [1-4] [05]"),
    ("cc-by-sa", "cc", "cc by sa"),
    ("cc-by-nd", "cc", "cc by nd"),
    ("cc-by-nc", "cc", "cc by nc"),
    ("cc-by-nc-sa", "cc", "cc by nc sa"),
    ("cc-by-nc-nd", "cc", "cc by nc nd"),
    ("cc-by", "attribution", f"{CC} [1-4] [05]"),
    ("cc-by-sa", "attribution", f"{CC} {SA}"),
    ("cc-by-nd", "attribution", f"{CC} {ND}"),
    ("cc-by-nc", "attribution", f"{CC} {NC}"),
    ("cc-by-nc-sa", "attribution", f"{CC} {NC} {SA}"),
    ("cc-by-nc-nd", "attribution", f"{CC} {NC} {ND}"),
    ("cc-by-sa", "creativecommons", f"{CC_URL} by sa"),
    ("cc-by-nd", "creativecommons", f"{CC_URL} by nd"),
    ("cc-by-nc", "creativecommons", f"{CC_URL} by nc"),
    ("cc-by-nc-sa", "creativecommons", f"{CC_URL} by nc sa"),
    ("cc-by-nc-nd", "creativecommons", f"{CC_URL} by nc nd"),
)

_TEXTS = (
    (
        "mit",
        "hereby",
        "permission is hereby granted free of charge to any person obtaining a copy",
    ),
    (
        "mit",
        "substantial",
        "shall be included in all copies or substantial portions of the software",
    ),
    (
        "bsl-1.0",
        "hereby",
        "permission is hereby granted free of charge to any person or organization obtaining",
    ),
    (
        "isc",
        "fee",
        "distribute this software for any purpose with or without fee is hereby granted provided",
    ),
    (
        "hpnd",
        "fee",
        "its documentation for any purpose and without fee is hereby granted",
    ),
    ("hpnd", "fee", "its documentation for any purpose is hereby granted without fee"),
    (
        "bsd",
        "redistribution",
        "redistribution and use in source and binary forms with or without modification",
    ),
    (
        "bsd-3-clause",
        "endorse",
        "be used to endorse or promote products derived from this software",
    ),
    (
        "bsd-4-clause",
        "advertising",
        "all advertising materials mentioning features or use of this software",
    ),
    (
        "apache-2.0",
        "reproduction",
        "terms and conditions for use reproduction and distribution",
    ),
    (
        "apache-2.0",
        "asf",
        "licensed to the apache software foundation asf under one or more contributor",
    ),
    (
        "gpl-3.0",
        "copyleft",
        f"the gnu {GNU} is a free copyleft {LICENSE} for software and other kinds of works",
    ),
    (
        "agpl-3.0",
        "cooperation",
        "ensure cooperation with the community in the case of network server software",
    ),
    ("gfdl", "invariant", "with no invariant sections"),
    (
        "fsf-ap",
        "royalty",
        "are permitted in any medium without royalty provided the copyright notice",
    ),
    ("mpl-2.0", "mpl", "if a copy of the mpl was not distributed with this file"),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    (
        "unlicense",
        "unencumbered",
        "free and unencumbered software released into the public domain",
    ),
    ("json", "evil", "the software shall be used for good not evil"),
    ("beerware", "beer", "you can buy (me|us) a beer in return"),
    ("openssl", "openssl", "includes software developed by the openssl project"),
    (
        "postgresql",
        "fee",
        "for any purpose without fee and without a written agreement is hereby granted",
    ),
    ("ofl", "font", "neither the font software nor any of its individual components"),
    ("cc0", "waived", "has waived all copyright and related or neighbou?ring rights"),
    (
        "public-domain",
        "disclaims",
        "the author disclaims copyright to this source code",
    ),
)

# Negations stop at the first word of the licence name: enough to suppress that match without affecting the next.
_DENIALS = (
    (
        None,
        "under",
        rf"(not|never|no longer) {GRANT_VERBS} under (the terms of )?(the |an? )?(gnu )?\S+",
    ),
    (None, "covered", r"(not|no longer) covered by (the |an? )?(gnu )?\S+"),
    (None, "domain", "not (yet )?in the public domain"),
    (None, "incompatible", r"incompatible with (the )?(gnu )?\S+"),
)

RULES = tuple(
    Rule(priority, *rule)
    for priority, rules in {
        PHRASE: _PHRASES,
        NAME: _NAMES,
        VERSION: _VERSIONS,
        TEXT: _TEXTS,
        DENIAL: _DENIALS,
    }.items()
    for rule in rules
)
