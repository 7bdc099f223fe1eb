"""License detection signatures, in order of precedence.

Patterns are matched against normalized text (lowercased words joined by single spaces), so punctuation, comment
markers and line breaks are ignored: ``GPL-2.0+`` becomes ``gpl 2 0``. A match starts and ends at word boundaries and
contains one of the signature's keywords. Labels are lowercase SPDX identifiers, or the license family name if no
version is given.
"""

from enum import IntEnum
from typing import NamedTuple


class Priority(IntEnum):
    """Evidence type of a signature. When detections overlap, the higher priority takes precedence."""

    MENTION = 1
    NAME = 2
    NOTICE = 3
    LINK = 4
    WORDING = 5
    TAG = 6
    DENIAL = 7


class Signature(NamedTuple):
    priority: Priority
    label: str | None
    keywords: str
    pattern: str


LICENSE = "licen[cs]e"
LICENSE_WORDS = "license licence"
VERSION_PREFIX = "(?:version |ver |v ?)?"
ATTACHED_VERSION_PREFIX = f"(?:v?| {VERSION_PREFIX})"
OR_LATER = "or (?:at your option )?(?:any )?(?:later|newer|higher)(?: version)?"
FSF = f"as published by the free software foundation (?:either )?{VERSION_PREFIX}"
LICENSED_UNDER = "(?:licen[cs]ed|released|distributed|available|published|provided) under (?:the terms of )?(?:the |an? )?"
SPDX = "spdx license identifier"
CC_SITE = "creativecommons org"
CC = "creative commons attribution"
NC = "non ?commercial"
ND = "no ?deriv(?:atives|ative works|s)"
SA = "share ?alike"

# Negations and other false positives. These have no label and only suppress overlapping detections.
_NEGATION_SIGNATURES = [
    (
        None,
        "under",
        rf"(?:not|never|no longer) {LICENSED_UNDER}(?:\S+ ){{0,4}}?(?:{LICENSE}|[al]?gpl)",
    ),
    (
        None,
        "compatible incompatible",
        rf"(?:in)?compatible with (?:the )?(?:\S+ ){{0,4}}?(?:{LICENSE}|[al]?gpl)",
    ),
    (None, "domain", "(?:not|never|no longer) (?:in )?(?:the )?public domain"),
    (None, "plate plates", rf"\S+ {LICENSE} plates?"),
]

_TAG_SIGNATURES = [
    ("0bsd", "spdx", f"{SPDX} 0bsd"),
    ("agpl-3.0-or-later", "spdx", f"{SPDX} agpl 3 0 or later"),
    ("agpl-3.0", "spdx", f"{SPDX} agpl 3 0(?: only)?"),
    ("apache-1.1", "spdx", f"{SPDX} apache 1 1"),
    (
        "apache-2.0-with-llvm-exception",
        "spdx",
        f"{SPDX} apache 2 0 with llvm exception",
    ),
    ("apache-2.0", "spdx", f"{SPDX} apache 2 0"),
    ("artistic-2.0", "spdx", f"{SPDX} artistic 2 0"),
    ("blueoak-1.0.0", "spdx", f"{SPDX} blueoak 1 0 0"),
    ("bsd-2-clause-patent", "spdx", f"{SPDX} bsd 2 clause patent"),
    ("bsd-2-clause", "spdx", f"{SPDX} bsd 2 clause"),
    ("bsd-3-clause-clear", "spdx", f"{SPDX} bsd 3 clause clear"),
    ("bsd-3-clause", "spdx", f"{SPDX} bsd 3 clause"),
    ("bsd-4-clause", "spdx", f"{SPDX} bsd 4 clause"),
    ("bsl-1.0", "spdx", f"{SPDX} bsl 1 0"),
    ("busl-1.1", "spdx", f"{SPDX} busl 1 1"),
    ("cc-by", "spdx", rf"{SPDX} cc by \d \d"),
    ("cc-by-nc", "spdx", rf"{SPDX} cc by nc \d \d"),
    ("cc-by-sa", "spdx", rf"{SPDX} cc by sa \d \d"),
    ("cc0-1.0", "spdx", f"{SPDX} cc0 1 0"),
    ("cddl-1.0", "spdx", f"{SPDX} cddl 1 0"),
    ("epl-1.0", "spdx", f"{SPDX} epl 1 0"),
    ("epl-2.0", "spdx", f"{SPDX} epl 2 0"),
    ("eupl-1.2", "spdx", f"{SPDX} eupl 1 2"),
    ("gpl-2.0-or-later", "spdx", f"{SPDX} gpl 2 0 or later"),
    ("gpl-2.0", "spdx", f"{SPDX} gpl 2 0(?: only)?"),
    ("gpl-3.0-or-later", "spdx", f"{SPDX} gpl 3 0 or later"),
    ("gpl-3.0", "spdx", f"{SPDX} gpl 3 0(?: only)?"),
    ("isc", "spdx", f"{SPDX} isc"),
    ("lgpl-2.1-or-later", "spdx", f"{SPDX} lgpl 2 1 or later"),
    ("lgpl-2.1", "spdx", f"{SPDX} lgpl 2 1(?: only)?"),
    ("lgpl-3.0-or-later", "spdx", f"{SPDX} lgpl 3 0 or later"),
    ("lgpl-3.0", "spdx", f"{SPDX} lgpl 3 0(?: only)?"),
    ("mit-0", "spdx", f"{SPDX} mit 0"),
    ("mit", "spdx", f"{SPDX} mit"),
    ("mpl-1.1", "spdx", f"{SPDX} mpl 1 1"),
    ("mpl-2.0", "spdx", f"{SPDX} mpl 2 0"),
    ("ms-pl", "spdx", f"{SPDX} ms pl"),
    ("ncsa", "spdx", f"{SPDX} ncsa"),
    ("ofl-1.1", "spdx", f"{SPDX} ofl 1 1"),
    ("postgresql", "spdx", f"{SPDX} postgresql"),
    ("psf-2.0", "spdx", f"{SPDX} (?:psf|python) 2 0"),
    ("unlicense", "spdx", f"{SPDX} unlicense"),
    ("upl-1.0", "spdx", f"{SPDX} upl 1 0"),
    ("zlib", "spdx", f"{SPDX} zlib"),
    ("proprietary", "spdx", f"{SPDX} (?:unlicensed|licenseref proprietary)"),
]

# Distinctive excerpts from the license texts.
_LICENSE_TEXT_SIGNATURES = [
    (
        "mit",
        "hereby",
        "permission is hereby granted free of charge to any person obtaining a copy of this software",
    ),
    (
        "mit",
        "substantial",
        "this permission notice shall be included in all copies or substantial portions",
    ),
    (
        "x11",
        "consortium",
        "the name of the x consortium shall not be used in advertising",
    ),
    (
        "isc",
        "hereby",
        "with or without fee is hereby granted provided that the above copyright notice",
    ),
    (
        "0bsd",
        "hereby",
        "with or without fee is hereby granted the software is provided",
    ),
    (
        "hpnd",
        "supporting",
        "both (?:that|the) copyright notice and this permission notice appear in supporting",
    ),
    (
        "bsd",
        "redistribution",
        "redistribution and use in source and binary forms with or without modification",
    ),
    (
        "bsd",
        "redistributions",
        "redistributions (?:of source code must retain|in binary form must reproduce)",
    ),
    (
        "bsd-3-clause",
        "endorse",
        "may (?:not )?be used to endorse or promote products derived from this software",
    ),
    (
        "bsd-4-clause",
        "advertising",
        "all advertising materials mentioning features or use of this software",
    ),
    (
        "bsd-3-clause-clear",
        "patent",
        "no express or implied licenses to any party s patent rights are granted",
    ),
    (
        "apache-2.0",
        "apache",
        "licensed to the apache software foundation asf under one or more contributor",
    ),
    (
        "apache-2.0",
        "reproduction",
        "terms and conditions for use reproduction and distribution",
    ),
    (
        "apache-1.1",
        "apache",
        "this product includes software developed by the apache software foundation",
    ),
    (
        "gpl-2.0",
        "freedom",
        "the licenses for most software are designed to take away your freedom",
    ),
    (
        "gpl-3.0",
        "copyleft",
        "the gnu general public license is a free copyleft license for software",
    ),
    (
        "gpl",
        "received",
        "you should have received a copy of the gnu general public license",
    ),
    (
        "lgpl",
        "received",
        "you should have received a copy of the gnu (?:lesser|library) general public license",
    ),
    (
        "agpl",
        "received",
        "you should have received a copy of the gnu affero general public license",
    ),
    (
        "lgpl-3.0",
        "incorporates",
        "this version of the gnu lesser general public license incorporates the terms",
    ),
    (
        "agpl-3.0",
        "cooperation",
        "to ensure cooperation with the community in the case of network server software",
    ),
    ("gfdl", "invariant", "with no invariant sections (?:with )?no front cover texts"),
    (
        "classpath-exception-2.0",
        "independent",
        "permission to link this library with independent modules",
    ),
    (
        "fsfap",
        "royalty",
        "are permitted in any medium without royalty provided the copyright notice",
    ),
    (
        "fsful",
        "unlimited",
        "the free software foundation gives unlimited permission to copy",
    ),
    (
        "mpl-2.0",
        "mozilla",
        "this source code form is subject to the terms of the mozilla public license(?: v 2 0)?",
    ),
    ("mpl-2.0", "mpl", "if a copy of the mpl was not distributed with this file"),
    (
        "mpl-1.1",
        "mozilla",
        "the contents of this file are subject to the mozilla public license version 1 1",
    ),
    (
        "epl",
        "eclipse",
        "the accompanying program is provided under the terms of this eclipse public license",
    ),
    ("cddl", "cddl", "include this cddl header in each file"),
    (
        "bsl-1.0",
        "organization",
        "to any person or organization obtaining a copy of the software and accompanying",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    ("zlib", "plainly", "altered source versions must be plainly marked as such"),
    (
        "unlicense",
        "unencumbered",
        "this is free and unencumbered software released into the public domain",
    ),
    (
        "cc0-1.0",
        "waived",
        "(?:has|have) waived all copyright and related or neighbou?ring rights",
    ),
    (
        "beerware",
        "beer",
        "you think this stuff is worth it you can buy me a beer in return",
    ),
    ("json", "evil", "the software shall be used for good not evil"),
    ("ncsa", "deal", "to deal with the software without restriction"),
    (
        "openssl",
        "openssl",
        "this product includes software developed by the openssl project",
    ),
    (
        "postgresql",
        "agreement",
        "for any purpose without fee and without a written agreement is hereby granted",
    ),
    (
        "psf-2.0",
        "python",
        "this license agreement is between the python software foundation",
    ),
    (
        "artistic-1.0-perl",
        "perl",
        "under the same terms as (?:the )?perl (?:5 )?(?:programming language|itself)",
    ),
    ("ofl-1.1", "font", "to any person obtaining a copy of the font software"),
    ("ms-pl", "governs", "this license governs use of the accompanying software"),
    (
        "blueoak-1.0.0",
        "everyone",
        "this license gives everyone as much permission to work with this software",
    ),
    ("blessing", "blessing", "in place of a legal notice here is a blessing"),
    (
        "elastic-2.0",
        "hosted",
        "you may not provide the software to third parties as a hosted or managed service",
    ),
    (
        "commons-clause",
        "sell",
        "the license does not grant to you the right to sell the software",
    ),
    (
        "proprietary",
        "copying",
        "unauthori[sz]ed copying of this file via any medium is strictly prohibited",
    ),
    (
        "proprietary",
        "reproduced",
        "no part of this (?:publication|book|document|work|website) may be reproduced",
    ),
    (
        "proprietary",
        "rewritten",
        "this material may not be published broadcast rewritten or redistributed",
    ),
]

_URL_SIGNATURES = [
    ("apache-2.0", "apache", "apache org licenses license 2 0"),
    (
        "apache-2.0",
        "opensource choosealicense",
        "(?:opensource org|choosealicense com) licenses? apache 2 0",
    ),
    (
        "mit",
        "opensource choosealicense",
        "(?:opensource org|choosealicense com) licenses? mit(?: license)?",
    ),
    ("mit", "org", "mit license org"),
    ("isc", "opensource", "opensource org licenses? isc"),
    ("bsd-2-clause", "opensource", "opensource org licenses? bsd 2 clause"),
    ("bsd-3-clause", "opensource", "opensource org licenses? bsd 3 clause"),
    ("gpl-2.0", "gnu", "gnu org licenses (?:old licenses )?gpl 2 0"),
    ("gpl-3.0", "gnu", "gnu org licenses gpl 3 0"),
    ("gpl", "gnu", "gnu org (?:licenses|copyleft) gpl"),
    ("lgpl-2.1", "gnu", "gnu org licenses (?:old licenses )?lgpl 2 1"),
    ("lgpl-3.0", "gnu", "gnu org licenses lgpl 3 0"),
    ("lgpl", "gnu", "gnu org (?:licenses lgpl|copyleft lesser)"),
    ("agpl-3.0", "gnu", "gnu org licenses agpl(?: 3 0)?"),
    ("gfdl", "gnu", "gnu org (?:licenses|copyleft) fdl"),
    ("mpl-2.0", "mozilla", "mozilla org (?:en us )?mpl 2 0"),
    ("epl-1.0", "eclipse", "eclipse org legal epl v10"),
    ("epl-2.0", "eclipse", "eclipse org legal epl (?:2 0|v20)"),
    ("bsl-1.0", "boost", "boost org license 1 0 txt"),
    ("ofl-1.1", "sil openfontlicense", "scripts sil org ofl|openfontlicense org"),
    ("unlicense", "unlicense", "unlicense org"),
    ("wtfpl", "wtfpl", "wtfpl net"),
    ("cc-by", "creativecommons", f"{CC_SITE} licenses by"),
    ("cc-by-sa", "creativecommons", f"{CC_SITE} licenses by sa"),
    ("cc-by-nd", "creativecommons", f"{CC_SITE} licenses by nd"),
    ("cc-by-nc", "creativecommons", f"{CC_SITE} licenses by nc"),
    ("cc-by-nc-sa", "creativecommons", f"{CC_SITE} licenses by nc sa"),
    ("cc-by-nc-nd", "creativecommons", f"{CC_SITE} licenses by (?:nc nd|nd nc)"),
    ("cc0-1.0", "creativecommons", f"{CC_SITE} publicdomain zero"),
    (
        "public-domain",
        "creativecommons",
        f"{CC_SITE} (?:publicdomain mark|licenses publicdomain)",
    ),
    ("odbl-1.0", "opendatacommons", "opendatacommons org licenses odbl"),
    ("odc-by-1.0", "opendatacommons", "opendatacommons org licenses by"),
    ("pddl-1.0", "opendatacommons", "opendatacommons org licenses pddl"),
    (
        "ogl-uk",
        "nationalarchives",
        "nationalarchives gov uk doc open government licence",
    ),
]

# Notices that grant a license or restrict use.
_NOTICE_SIGNATURES = [
    (
        "mit",
        "under",
        f"{LICENSED_UNDER}(?:mit|expat)(?! 0| no attribution)(?: {LICENSE})?",
    ),
    ("mit", "lizenz", "unter (?:der )?mit lizenz"),
    ("mit", "licence licencia", "(?:sous|bajo) (?:la )?(?:licence|licencia) mit"),
    ("mit", "governed", "governed by an? mit style license"),
    ("bsd", "governed", "governed by a bsd style license"),
    ("isc", "isc", f"{LICENSED_UNDER}isc(?: {LICENSE})?"),
    (
        "apache-2.0",
        "apache",
        f"{LICENSED_UNDER}apache (?:software )?(?:{LICENSE} )?{VERSION_PREFIX}2(?: 0)?",
    ),
    ("bsl-1.0", "boost", f"{LICENSED_UNDER}boost software {LICENSE}"),
    ("zlib", "zlib", f"{LICENSED_UNDER}zlib(?: libpng)?(?: {LICENSE})?"),
    (
        "gpl-2.0-or-later",
        "gnu",
        f"gnu general public {LICENSE} {FSF}2 (?:of the {LICENSE} )?{OR_LATER}",
    ),
    (
        "gpl-3.0-or-later",
        "gnu",
        f"gnu general public {LICENSE} {FSF}3 (?:of the {LICENSE} )?{OR_LATER}",
    ),
    ("gpl-2.0", "gnu", f"gnu general public {LICENSE} {FSF}2"),
    ("gpl-3.0", "gnu", f"gnu general public {LICENSE} {FSF}3"),
    (
        "lgpl-2.0-or-later",
        "library",
        f"library general public {LICENSE} {FSF}2 (?:of the {LICENSE} )?{OR_LATER}",
    ),
    (
        "lgpl-2.1-or-later",
        "lesser",
        f"lesser general public {LICENSE} {FSF}2 1 (?:of the {LICENSE} )?{OR_LATER}",
    ),
    (
        "lgpl-3.0-or-later",
        "lesser",
        f"lesser general public {LICENSE} {FSF}3 (?:of the {LICENSE} )?{OR_LATER}",
    ),
    ("lgpl-2.1", "lesser", f"lesser general public {LICENSE} {FSF}2 1"),
    ("lgpl-3.0", "lesser", f"lesser general public {LICENSE} {FSF}3"),
    (
        "agpl-3.0-or-later",
        "affero",
        f"affero general public {LICENSE} {FSF}3 (?:of the {LICENSE} )?{OR_LATER}",
    ),
    ("agpl-3.0", "affero", f"affero general public {LICENSE} {FSF}3"),
    (
        "public-domain",
        "domain",
        "(?:placed|released|dedicated|put|is) (?:in|into|to) the public domain",
    ),
    ("public-domain", "gemeinfrei", "(?:ist|sind) gemeinfrei"),
    ("public-domain", "domaine", "dans le domaine public"),
    ("public-domain", "dominio", "(?:de|en el) dominio público"),
    (
        "proprietary",
        "confidential",
        "proprietary and confidential|confidential and proprietary",
    ),
    ("all-rights-reserved", "reserved", "all rights reserved"),
    ("all-rights-reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("all-rights-reserved", "droits", "tous (?:les )?droits r[ée]serv[ée]s"),
    (
        "all-rights-reserved",
        "reservados",
        "todos l?os (?:derechos|direitos) reservados",
    ),
    ("all-rights-reserved", "riservati", "tutti i diritti (?:sono )?riservati"),
    ("all-rights-reserved", "voorbehouden", "alle rechten voorbehouden"),
    (
        "non-commercial",
        "only",
        f"for (?:personal (?:and )?)?{NC} (?:use|purposes) only",
    ),
    ("research-only", "research", "for (?:academic )?research (?:use|purposes) only"),
    (
        "no-machine-learning",
        "train training",
        "not be used (?:to train|for training) (?:ai|machine learning)",
    ),
]

_NAME_SIGNATURES = [
    ("afl-3.0", "academic", f"academic free {LICENSE}(?: {VERSION_PREFIX}3 0)?"),
    (
        "agpl-3.0",
        "affero",
        f"(?:gnu )?affero (?:general public {LICENSE}|gpl) {VERSION_PREFIX}3(?: 0)?",
    ),
    ("agpl-3.0", "agpl agpl3 agplv3", f"agpl{ATTACHED_VERSION_PREFIX}3(?: 0)?"),
    ("apache-1.1", "apache", f"apache (?:software )?{LICENSE} {VERSION_PREFIX}1 1"),
    (
        "apache-2.0",
        "apache",
        f"apache (?:software )?(?:{LICENSE}|lizenz) {VERSION_PREFIX}2(?: 0)?",
    ),
    (
        "apache-2.0",
        "apache",
        f"apache {VERSION_PREFIX}2(?: 0)? {LICENSE}d?|(?:{LICENSE}|licencia) apache {VERSION_PREFIX}2(?: 0)?",
    ),
    ("apsl-2.0", "apple", f"apple public source {LICENSE}(?: {VERSION_PREFIX}2 0)?"),
    ("artistic-1.0", "artistic", f"artistic {LICENSE} {VERSION_PREFIX}1(?: 0)?"),
    ("artistic-2.0", "artistic", f"artistic {LICENSE} {VERSION_PREFIX}2(?: 0)?"),
    ("0bsd", "bsd", "(?:zero|0) clause bsd|bsd (?:zero|0) clause"),
    ("bsd-2-clause", "bsd", "(?:(?:2|two) clause|simplified) bsd|bsd (?:2|two) clause"),
    (
        "bsd-3-clause",
        "bsd",
        "(?:(?:3|three) clause|new|modified|revised) bsd|bsd (?:3|three) clause",
    ),
    ("bsd-4-clause", "bsd", "(?:(?:4|four) clause|original) bsd|bsd (?:4|four) clause"),
    ("bsl-1.0", "boost", f"boost software {LICENSE}(?: {VERSION_PREFIX}1 0)?"),
    ("busl-1.1", "business", f"business source {LICENSE}(?: {VERSION_PREFIX}1 1)?"),
    ("cc-by", "commons", CC),
    ("cc-by-sa", "commons", f"{CC} {SA}"),
    ("cc-by-nd", "commons", f"{CC} {ND}"),
    ("cc-by-nc", "commons", f"{CC} {NC}"),
    ("cc-by-nc-sa", "commons", f"{CC} {NC} {SA}"),
    ("cc-by-nc-nd", "commons", f"{CC} {NC} {ND}"),
    ("cc-by", "cc", rf"cc by (?:\d \d|{LICENSE}d?)"),
    ("cc-by-sa", "cc", "cc by sa"),
    ("cc-by-nd", "cc", "cc by nd"),
    ("cc-by-nc", "cc", "cc by nc"),
    ("cc-by-nc-sa", "cc", "cc by nc sa"),
    ("cc-by-nc-nd", "cc", "cc by nc nd"),
    ("cc0-1.0", "cc0 commons", "cc0(?: 1 0)?(?: universal)?|creative commons zero"),
    ("cddl-1.0", "cddl", f"cddl {VERSION_PREFIX}1 0"),
    ("cddl-1.1", "cddl", f"cddl {VERSION_PREFIX}1 1"),
    (
        "cdla-permissive",
        "permissive",
        f"(?:cdla|community data {LICENSE} agreement) permissive",
    ),
    ("cdla-sharing", "sharing", f"(?:cdla|community data {LICENSE} agreement) sharing"),
    ("cecill-2.1", "cecill", f"cecill (?:{LICENSE} )?{VERSION_PREFIX}2 1"),
    ("cpl-1.0", "common", f"common public {LICENSE}(?: {VERSION_PREFIX}1 0)?"),
    ("cpal-1.0", "attribution", f"common public attribution {LICENSE}"),
    (
        "ecl-2.0",
        "educational",
        f"educational community {LICENSE}(?: {VERSION_PREFIX}2 0)?",
    ),
    ("elastic-2.0", "elastic", f"elastic {LICENSE} {VERSION_PREFIX}2(?: 0)?"),
    ("epl-1.0", "eclipse epl", f"(?:eclipse public {LICENSE}|epl) {VERSION_PREFIX}1 0"),
    ("epl-2.0", "eclipse epl", f"(?:eclipse public {LICENSE}|epl) {VERSION_PREFIX}2 0"),
    (
        "eupl-1.1",
        "european eupl",
        f"(?:european union public {LICENSE}|eupl) {VERSION_PREFIX}1 1",
    ),
    (
        "eupl-1.2",
        "european eupl",
        f"(?:european union public {LICENSE}|eupl) {VERSION_PREFIX}1 2",
    ),
    (
        "gfdl-1.2",
        "documentation gfdl",
        f"(?:free documentation {LICENSE}|gfdl) {VERSION_PREFIX}1 2",
    ),
    (
        "gfdl-1.3",
        "documentation gfdl",
        f"(?:free documentation {LICENSE}|gfdl) {VERSION_PREFIX}1 3",
    ),
    ("gpl-1.0", "general", f"general public {LICENSE} {VERSION_PREFIX}1(?: 0)?"),
    (
        "gpl-2.0",
        "general",
        f"general public {LICENSE} (?:gpl )?{VERSION_PREFIX}2(?: 0)?",
    ),
    (
        "gpl-3.0",
        "general",
        f"general public {LICENSE} (?:gpl )?{VERSION_PREFIX}3(?: 0)?",
    ),
    ("gpl-2.0", "gnu", f"version 2 of the gnu general public {LICENSE}"),
    ("gpl-3.0", "gnu", f"version 3 of the gnu general public {LICENSE}"),
    ("gpl-2.0", "gpl gpl2 gplv2", f"gpl{ATTACHED_VERSION_PREFIX}2(?: 0)?"),
    ("gpl-3.0", "gpl gpl3 gplv3", f"gpl{ATTACHED_VERSION_PREFIX}3(?: 0)?"),
    (
        "gpl-2.0-or-later",
        "gnu gpl gpl2 gplv2",
        f"(?:gnu general public {LICENSE} {VERSION_PREFIX}|gpl{ATTACHED_VERSION_PREFIX})2(?: 0)? {OR_LATER}",
    ),
    (
        "gpl-3.0-or-later",
        "gnu gpl gpl3 gplv3",
        f"(?:gnu general public {LICENSE} {VERSION_PREFIX}|gpl{ATTACHED_VERSION_PREFIX})3(?: 0)? {OR_LATER}",
    ),
    ("ipl-1.0", "ibm", f"ibm public {LICENSE}"),
    (
        "lgpl-2.0",
        "library",
        f"library general public {LICENSE} {VERSION_PREFIX}2(?: 0)?",
    ),
    (
        "lgpl-2.1",
        "lesser",
        f"lesser (?:general public {LICENSE}|gpl) (?:lgpl )?{VERSION_PREFIX}2 1",
    ),
    (
        "lgpl-3.0",
        "lesser",
        f"lesser (?:general public {LICENSE}|gpl) (?:lgpl )?{VERSION_PREFIX}3(?: 0)?",
    ),
    ("lgpl-2.1", "lgpl lgpl2 lgplv2", f"lgpl{ATTACHED_VERSION_PREFIX}2 1"),
    ("lgpl-3.0", "lgpl lgpl3 lgplv3", f"lgpl{ATTACHED_VERSION_PREFIX}3(?: 0)?"),
    ("lppl", "latex", f"latex project public {LICENSE}"),
    ("mit-0", "attribution", "mit no attribution"),
    ("mpl-1.1", "mozilla mpl", f"(?:mozilla public {LICENSE}|mpl) {VERSION_PREFIX}1 1"),
    (
        "mpl-2.0",
        "mozilla mpl",
        f"(?:mozilla public {LICENSE}|mpl) {VERSION_PREFIX}2(?: 0)?",
    ),
    ("ms-pl", "microsoft", f"microsoft public {LICENSE}"),
    ("ms-rl", "microsoft", f"microsoft reciprocal {LICENSE}"),
    (
        "mulanpsl-2.0",
        "mulan",
        f"mulan (?:psl|permissive software {LICENSE}) {VERSION_PREFIX}2",
    ),
    ("ncsa", "ncsa", f"(?:university of illinois )?ncsa open source {LICENSE}"),
    (
        "odbl-1.0",
        "database odbl",
        f"open database {LICENSE}|odbl(?: {VERSION_PREFIX}1 0)?",
    ),
    ("odc-by-1.0", "commons odc", f"open data commons attribution {LICENSE}|odc by"),
    ("ofl-1.1", "font", f"(?:sil )?open font {LICENSE}(?: {VERSION_PREFIX}1 1)?"),
    ("ogl-uk", "government", f"open government licence(?: {VERSION_PREFIX}[123] 0)?"),
    ("openrail", "openrail rail", "(?:creativeml |bigscience )?open ?rail m"),
    ("osl-3.0", "software osl", f"(?:open software {LICENSE}|osl) {VERSION_PREFIX}3 0"),
    ("pddl-1.0", "dedication", f"public domain dedication and {LICENSE}"),
    ("polyform-noncommercial-1.0.0", "polyform", f"polyform {NC}"),
    ("psf-2.0", "python psf", f"(?:python software foundation|psf) {LICENSE}"),
    (
        "sspl-1.0",
        "server sspl",
        f"server side public {LICENSE}|sspl {VERSION_PREFIX}1(?: 0)?",
    ),
    ("upl-1.0", "universal", f"universal permissive {LICENSE}"),
    ("w3c", "w3c", f"w3c software (?:notice and |and document )?{LICENSE}"),
    ("zpl-2.1", "zope", f"zope public {LICENSE}(?: zpl)?(?: {VERSION_PREFIX}2 1)?"),
]

# Basic phrases for the three most common license families.
COMMON_PHRASES = [
    ("mit", "license", "mit license"),
    ("apache", "apache", "apache license"),
    ("gpl", "general", "general public license"),
]

_MENTION_SIGNATURES = [
    *COMMON_PHRASES,
    (
        "mit",
        "licence licensed lizenz licencia",
        "mit (?:licence|licensed|lizenz)|licenc(?:e|ia) mit",
    ),
    (
        "apache",
        "apache",
        f"apache (?:licence|licensed|lizenz|software {LICENSE})|licenc(?:e|ia) apache",
    ),
    ("gpl", "gpl licence", "(?:gnu )?gpl|general public licence"),
    ("gpl", "publique pública", "licence publique générale|licencia pública general"),
    (
        "lgpl",
        "lesser library lgpl",
        f"(?:gnu )?(?:(?:lesser|library) (?:general public {LICENSE}|gpl)|lgpl)",
    ),
    (
        "agpl",
        "affero agpl",
        f"(?:gnu )?(?:affero (?:general public {LICENSE}|gpl)|agpl)",
    ),
    ("gfdl", "documentation gfdl", f"free documentation {LICENSE}|gfdl"),
    ("bsd", "bsd", f"bsd (?:style |like )?{LICENSE}d?"),
    ("mpl", "mozilla", f"mozilla public {LICENSE}"),
    ("epl", "eclipse", f"eclipse public {LICENSE}"),
    ("eupl", "european eupl", f"european union public {LICENSE}|eupl"),
    ("cddl", "development cddl", f"common development and distribution {LICENSE}|cddl"),
    ("cecill", "cecill", "cecill(?: [bc])?"),
    ("artistic", "artistic", f"(?:perl|clarified) artistic {LICENSE}"),
    (
        "cc",
        "commons",
        f"creative commons (?:{LICENSE}|lizenz)|licenc(?:e|ia) creative commons",
    ),
    ("isc", "isc", f"isc {LICENSE}d?"),
    ("zlib", "zlib", f"zlib (?:libpng )?{LICENSE}"),
    ("x11", "x11", f"x11 {LICENSE}"),
    ("openssl", "openssl", f"openssl {LICENSE}"),
    ("postgresql", "postgresql", f"postgresql {LICENSE}"),
    ("php", LICENSE_WORDS, f"the php {LICENSE}"),
    ("ruby", "ruby", f"ruby (?:s )?{LICENSE}"),
    ("vim", "vim", f"vim {LICENSE}"),
    ("unlicense", "unlicense", "the unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("beerware", "beer beerware", f"beer ?ware {LICENSE}"),
    ("proprietary", "agreement eula", f"end user {LICENSE} agreement|eula"),
]

SIGNATURES = tuple(
    Signature(priority, *row)
    for priority, rows in {
        Priority.DENIAL: _NEGATION_SIGNATURES,
        Priority.TAG: _TAG_SIGNATURES,
        Priority.WORDING: _LICENSE_TEXT_SIGNATURES,
        Priority.LINK: _URL_SIGNATURES,
        Priority.NOTICE: _NOTICE_SIGNATURES,
        Priority.NAME: _NAME_SIGNATURES,
        Priority.MENTION: _MENTION_SIGNATURES,
    }.items()
    for row in rows
)
