"""License detection rules, ordered from highest to lowest confidence.

Each line has a label (the lowercase SPDX identifier, where one exists), keywords and a regex. The
regex is matched against words separated by single spaces: "BSD-3-Clause" becomes `bsd 3 clause`.
Rules are prefiltered by keyword, so every match must contain one of the rule's keywords.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Rule:
    """A license detection rule.

    `pattern` may contain spaces only between words, not in a character class or before a quantifier.
    """

    label: str
    keywords: tuple[str, ...]
    pattern: str
    confidence: float


# Phrases that are always counted, with their labels.
BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Regex fragments shared across rules.
REGEX_MACROS = {
    "LICENSE": "licen[cs]e",
    "VERSION": "(?:version |ver |v |v)?",
    "BY_FSF": "(?:as published by the free software foundation )?(?:either )?",
    "OR_LATER": "(?: of the license)? or (?:at your option )?(?:any )?(?:later|newer)(?: version)?",
    "CC_BY": "(?:cc by|creative commons (?:by|attribution))",
    "NC": "(?:nc|noncommercial|non commercial)",
    "SA": "(?:sa|sharealike|share alike)",
    "ND": "(?:nd|noderivs|noderivatives|no derivatives|no derivative works)",
}

# Excerpts from license texts and their standard headers.
LICENSE_TEXT_RULES = r"""
mit           hereby        permission is hereby granted free of charge to any person obtaining
mit           substantial   this permission notice shall be included in all copies or substantial
bsl-1.0       hereby        permission is hereby granted free of charge to any person or organization
isc           fee           distribute this software for any purpose with or without fee
hpnd          fee           its documentation for any purpose and without fee is hereby granted
postgresql    fee           for any purpose without fee and without a written agreement
json          evil          the software shall be used for good not evil
x11           consortium    the name of the x consortium shall not be used in advertising
bsd-4-clause  advertising   all advertising materials mentioning features or use of this software
bsd-3-clause  endorse       may be used to endorse or promote products derived from this software
bsd           binary        redistribution and use in source and binary forms with or without
apache-2.0    compliance    apache LICENSE version 2 0 the LICENSE you may not use this file except in compliance
apache-2.0    reproduction  terms and conditions for use reproduction and distribution
apache-2.0    asf           licensed to the apache software foundation asf under one or more
mpl-2.0       mozilla       source code form is subject to the terms of the mozilla public LICENSE v 2 0
zlib          misrepresented  the origin of this software must not be misrepresented
unlicense     unencumbered  free and unencumbered software released into the public domain
cc0-1.0       waived        has waived all copyright and related or neighbou?ring rights
beerware      beer          you think this stuff is worth it you can buy me a beer
ofl-1.1       font          neither the font software nor any of its individual components
fsfap         royalty       are permitted in any medium without royalty provided the copyright notice
fsful         unlimited     free software foundation gives unlimited permission to copy
blessing      blessing      in place of a legal notice here is a blessing
gfdl          invariant     with no invariant sections no front cover texts and no back cover texts
commons-clause  sell        does not grant to you the right to sell the software
fair          instrument    usage of the works is permitted provided that this instrument is retained
proprietary   unauthorized  unauthorized copying of this file via any medium is strictly prohibited
"""

# URLs where the licenses are published.
URL_RULES = r"""
apache-2.0    apache           apache org licenses license 2 0
apache-1.1    apache           apache org licenses license 1 1
mit           opensource       opensource org licenses? mit
isc           opensource       opensource org licenses? isc
bsd-2-clause  opensource       opensource org licenses? bsd 2 clause
bsd-3-clause  opensource       opensource org licenses? bsd 3 clause
mpl-2.0       mozilla          mozilla org (?:en us )?mpl 2 0
epl-1.0       eclipse          eclipse org legal epl v10
epl-2.0       eclipse          eclipse org legal epl (?:v20|2 0)
bsl-1.0       boost            boost org license 1 0
cc0-1.0       creativecommons  creativecommons org publicdomain zero
cc-pdm-1.0    creativecommons  creativecommons org publicdomain mark
unlicense     unlicense        unlicense org
wtfpl         wtfpl            wtfpl net
ofl-1.1       sil              scripts sil org ofl
odbl-1.0      opendatacommons  opendatacommons org licenses odbl
odc-by-1.0    opendatacommons  opendatacommons org licenses by
pddl-1.0      opendatacommons  opendatacommons org licenses pddl
php-3.01      php              php net license 3 01
lppl          lppl             latex project org lppl
"""

# License names with a version.
VERSION_RULES = r"""
apache-2.0    apache,asl      (?:apache(?: software)?(?: LICENSE)?|asl) VERSION2 0
apache-2.0    apache          apache(?: software)? LICENSE VERSION2
apache-1.1    apache          apache(?: software)?(?: LICENSE)? VERSION1 1
apache-1.0    apache          apache(?: software)?(?: LICENSE)? VERSION1 0
mpl-2.0       mozilla,mpl     (?:mozilla public LICENSE|mpl) VERSION2(?: 0)?
mpl-1.1       mozilla,mpl     (?:mozilla public LICENSE|mpl) VERSION1 1
mpl-1.0       mozilla,mpl     (?:mozilla public LICENSE|mpl) VERSION1 0
npl-1.1       netscape        netscape public LICENSE VERSION1 1
npl-1.0       netscape        netscape public LICENSE VERSION1 0
epl-2.0       eclipse,epl     (?:eclipse public LICENSE|epl) VERSION2 0
epl-1.0       eclipse,epl     (?:eclipse public LICENSE|epl) VERSION1 0
cddl-1.1      distribution,cddl  (?:common development and distribution LICENSE|cddl) VERSION1 1
cddl-1.0      distribution,cddl  (?:common development and distribution LICENSE|cddl) VERSION1 0
eupl-1.2      european,eupl   (?:european union public LICENSE|eupl) VERSION1 2
eupl-1.1      european,eupl   (?:european union public LICENSE|eupl) VERSION1 1
artistic-2.0  artistic        artistic(?: LICENSE)? VERSION2 0
artistic-1.0  artistic        artistic(?: LICENSE)? VERSION1 0
afl-3.0       academic,afl    (?:academic free LICENSE|afl) VERSION3 0
afl-2.1       academic,afl    (?:academic free LICENSE|afl) VERSION2 1
osl-3.0       software,osl    (?:open software LICENSE|osl) VERSION3 0
osl-2.1       software,osl    (?:open software LICENSE|osl) VERSION2 1
ecl-2.0       educational,ecl  (?:educational community LICENSE|ecl) VERSION2 0
apsl-2.0      apple,apsl      (?:apple public source LICENSE|apsl) VERSION2 0
bsl-1.0       boost,bsl       (?:boost software LICENSE|bsl) VERSION1 0
busl-1.1      business,busl   (?:business source LICENSE|busl) VERSION1 1
elastic-2.0   elastic         elastic LICENSE VERSION2(?: 0)?
ofl-1.1       font,ofl        (?:(?:sil )?open font LICENSE|ofl) VERSION1 1
ofl-1.0       font,ofl        (?:(?:sil )?open font LICENSE|ofl) VERSION1 0
lppl-1.3c     latex,lppl      (?:latex project public LICENSE|lppl) VERSION1 3c?
php-3.01      php             php LICENSE VERSION3 01
zpl-2.1       zope,zpl        (?:zope public LICENSE|zpl) VERSION2 1
zpl-2.0       zope,zpl        (?:zope public LICENSE|zpl) VERSION2 0
cecill-2.1    cecill          cecill(?: LICENSE)? VERSION2 1
cecill-b      cecill          cecill b
cecill-c      cecill          cecill c
mulanpsl-2.0  mulan           mulan (?:permissive software LICENSE|psl) VERSION2
ogl-uk-3.0    government,ogl  (?:open government LICENSE|ogl(?: uk)?) VERSION3(?: 0)?
ogl-uk-2.0    government,ogl  (?:open government LICENSE|ogl(?: uk)?) VERSION2(?: 0)?
etalab-2.0    ouverte,etalab  (?:licence ouverte|etalab) VERSION2 0
dl-de-by-2.0  datenlizenz     datenlizenz deutschland namensnennung VERSION2 0
dl-de-zero-2.0  datenlizenz   datenlizenz deutschland zero VERSION2 0
cdla-permissive-2.0  cdla     cdla permissive VERSION2 0
cdla-permissive-1.0  cdla     cdla permissive VERSION1 0
cdla-sharing-1.0     cdla     cdla sharing VERSION1 0
cc0-1.0       cc0             cc0 1 0(?: universal)?(?: public domain dedication)?
mit-0         mit             mit no attribution(?: LICENSE)?|mit 0 LICENSE
0bsd          bsd,0bsd        0bsd|bsd zero clause(?: LICENSE)?|zero clause bsd(?: LICENSE)?
bsd-1-clause  bsd             bsd (?:1|one) clause|(?:1|one) clause bsd(?: LICENSE)?
bsd-2-clause-patent  bsd      bsd 2 clause (?:plus )?patent
bsd-2-clause  bsd             bsd (?:2|two) clause|(?:(?:2|two) clause|simplified) bsd(?: LICENSE)?
bsd-3-clause-clear  bsd       bsd 3 clause clear|clear bsd LICENSE
bsd-3-clause  bsd             bsd (?:3|three) clause|(?:3|three) clause bsd(?: LICENSE)?
bsd-3-clause  bsd             (?:new|modified|revised) bsd LICENSE
bsd-4-clause  bsd             bsd (?:4|four) clause|(?:(?:4|four) clause|original) bsd LICENSE
"""

# License and exception names without a version.
NAME_RULES = r"""
agpl          affero,agpl     (?:gnu )?(?:affero (?:gnu )?(?:general public LICENSE|gpl)|agpl)
lgpl          lesser,library,lgpl  (?:gnu )?(?:(?:lesser|library) (?:gnu )?(?:general public LICENSE|gpl)|lgpl)
gpl           general,gpl     (?:gnu )?(?:general public LICENSE|gpl)
gpl           gnu             gnu public LICENSE
gpl           gnu             licence publique générale gnu|licencia pública general (?:de )?gnu
gfdl          gnu,gfdl        gnu (?:free documentation LICENSE|fdl)|gfdl
gfdl          gnu             gnu lizenz für freie dokumentation|licence de documentation libre gnu
apache        apache          apache(?: software)? (?:LICENSEd?|lizenz)|licenc(?:e|ia) apache
mit           mit             mit(?: x11| expat| style)? LICENSEd?|(?:LICENSE(?: identifier)?|licencia) mit
mit           expat           expat LICENSE
x11           x11             x11 LICENSE
isc           isc             isc LICENSEd?|LICENSE(?: identifier)? isc
bsd-2-clause  freebsd         freebsd LICENSE
bsd           bsd             bsd(?: style| like)? (?:LICENSEd?|lizenz)|licenc(?:e|ia) bsd
bsd-3-clause  eclipse         eclipse distribution LICENSE
mpl           mozilla         mozilla public LICENSE
npl           netscape        netscape public LICENSE
epl           eclipse         eclipse public LICENSE
cpl-1.0       common          common public LICENSE
cpal-1.0      attribution     common public attribution LICENSE
ipl-1.0       ibm             ibm public LICENSE
cddl          distribution,cddl  common development and distribution LICENSE|cddl
eupl          european,eupl   european union public LICENSE|eupl
artistic      artistic        (?:perl|under the(?: terms of the)?) artistic LICENSE
artistic      perl            under the same terms as perl itself
afl           academic        academic free LICENSE
osl           software        open software LICENSE
ecl           educational     educational community LICENSE
apsl          apple           apple public source LICENSE
bsl-1.0       boost           boost software LICENSE
ms-pl         microsoft       microsoft public LICENSE
ms-rl         microsoft       microsoft reciprocal LICENSE
upl-1.0       permissive      universal permissive LICENSE
ncsa          ncsa            (?:university of illinois )?ncsa open source LICENSE
nasa-1.3      nasa            nasa open source agreement
zlib          zlib            zlib(?: libpng)? LICENSE|LICENSE identifier zlib
libpng        libpng          libpng LICENSE
openssl       openssl         openssl LICENSE
curl          curl            curl LICENSE
postgresql    postgresql      postgresql LICENSE
psf-2.0       python,psf      (?:python software foundation|psf) LICENSE
php           php             php LICENSE
ruby          ruby            ruby(?: s)? LICENSE
vim           vim             vim LICENSE
zpl           zope            zope public LICENSE
qpl-1.0       q               q public LICENSE
spl-1.0       sun             sun public LICENSE
sissl         sun             sun industry standards source LICENSE
rpl           reciprocal      reciprocal public LICENSE
lpl           lucent          lucent public LICENSE
sleepycat     sleepycat       sleepycat(?: public)? LICENSE
oldap         openldap        openldap public LICENSE
ftl           freetype        freetype(?: project)? LICENSE
ijg           jpeg            independent jpeg group(?: s)? LICENSE
imagemagick   imagemagick     imagemagick LICENSE
w3c           w3c             w3c (?:software (?:and document |notice and )?|document )LICENSE
unicode       unicode         unicode (?:inc )?LICENSE(?: agreement)?
efl           eiffel          eiffel forum LICENSE
erlpl-1.1     erlang          erlang public LICENSE
wxwindows     wxwindows       wxwindows library LICENSE
blueoak-1.0.0  oak            blue oak model LICENSE
cecill        cecill          cecill
mulanpsl      mulan           mulan (?:permissive software LICENSE|psl)
cern-ohl      cern            cern (?:open hardware LICENSE|ohl)
tapr-ohl-1.0  tapr            tapr open hardware LICENSE
shl           solderpad       solderpad hardware LICENSE
lppl          latex           latex project public LICENSE
ofl           font            (?:sil )?open font LICENSE
ubuntu-font-1.0  ubuntu       ubuntu font LICENSE
ipa           ipa             ipa font LICENSE
unlicense     unlicense       unlicense
wtfpl         wtfpl           wtfpl
beerware      beer,beerware   (?:beer ware|beerware) LICENSE
sspl-1.0      server,sspl     server side public LICENSE|sspl
busl          business        business source LICENSE
elastic       elastic         elastic LICENSE
fsl           functional      functional source LICENSE
polyform-noncommercial   polyform  polyform noncommercial
polyform-small-business  polyform  polyform small business
polyform-shield          polyform  polyform shield
prosperity    prosperity      prosperity public LICENSE
parity        parity          parity public LICENSE
hippocratic   hippocratic     hippocratic LICENSE
aladdin       aladdin         aladdin free public LICENSE
commons-clause  commons       commons clause
openrail      openrail,rail   openrail(?: m)?|open rail m
odbl-1.0      database,odbl   (?:open data commons )?open database LICENSE|odbl
odc-by-1.0    commons,odc     open data commons attribution LICENSE|odc by
pddl-1.0      dedication      (?:open data commons )?public domain dedication (?:and )?LICENSE
cdla          community       community data LICENSE agreement
c-uda-1.0     computational   computational use of data agreement
o-uda-1.0     agreement       open use of data agreement
ogl-canada    canada          open government LICENSE canada
ogl-uk        government      open government LICENSE
opl-uk        parliament      open parliament LICENSE
nlod          norwegian       norwegian LICENSE for open government data
etalab        ouverte         licence ouverte
lal           art             free art LICENSE|licence art libre
opubl-1.0     publication     open publication LICENSE
open-game     game            open game LICENSE
cc0-1.0       cc0,zero        cc0|(?:cc|creative commons) zero
cc-pdm-1.0    domain          public domain mark
cc-by         namensnennung   creative commons namensnennung
cc-by-sa      namensnennung   (?:creative commons )?namensnennung weitergabe unter gleichen bedingungen
cc-by-nc      namensnennung   (?:creative commons )?namensnennung nicht kommerziell
cc-by-nd      namensnennung   (?:creative commons )?namensnennung keine bearbeitung(?:en)?
cc-by-sa      partage         (?:creative commons )?attribution partage dans les mêmes conditions
cc-by-nd      attribution     (?:creative commons )?attribution pas de modification
cc-by         commons         creative commons (?:atribución|reconocimiento)
cc-by-sa      compartirigual  (?:creative commons )?(?:atribución|reconocimiento) compartirigual
cc-by-nc      nocomercial     (?:creative commons )?(?:atribución|reconocimiento) nocomercial
classpath-exception  classpath  classpath exception
llvm-exception       llvm       llvm exceptions?
gcc-exception        gcc        gcc runtime library exception
linux-syscall-note   syscall    linux syscall note
"""

# Rights statements that do not name a license.
HINT_RULES = r"""
all-rights-reserved   reserved     all rights reserved
all-rights-reserved   vorbehalten  alle rechte vorbehalten
all-rights-reserved   droits       tous droits r[ée]serv[ée]s
all-rights-reserved   reservados   todos (?:los derechos|os direitos) reservados
all-rights-reserved   riservati    tutti i diritti (?:sono )?riservati
all-rights-reserved   voorbehouden  alle rechten voorbehouden
all-rights-reserved   reproduced   no part of this (?:book|publication|work|document) may be reproduced
proprietary           proprietary  proprietary and confidential|confidential and proprietary
proprietary           agreement,eula  end user LICENSE agreement|eula
proprietary           redistributed  may not be published broadcast rewritten or redistributed
non-commercial        commercial,noncommercial  for (?:non commercial|noncommercial) (?:use|purposes) only
non-commercial        commercial   not for commercial use|commercial use is (?:prohibited|not permitted)
research-only         research     for (?:academic )?research (?:use|purposes) only
no-text-mining        mining       text and data mining (?:is prohibited|rights are reserved)
public-domain         domain       (?:is in|(?:released|placed) in(?:to)?|dedicated to) the public domain
public-domain         gemeinfrei   gemeinfrei
public-domain         domaine,dominio  dans le domaine public|en el dominio público
creative-commons      commons      creative commons
some-rights-reserved  reserved     some rights reserved
crown-copyright       crown        crown copyright
"""

# GNU licenses as (label, full-name keywords, full-name pattern, published versions).
GNU_LICENSES = [
    ("agpl", "affero", "affero (?:gnu )?(?:general public LICENSE|gpl)", "1.0 3.0"),
    (
        "lgpl",
        "lesser,library",
        "(?:lesser|library) (?:general public LICENSE|gpl)",
        "2.1 2.0 3.0",
    ),
    ("gpl", "general", "general public LICENSE", "1.0 2.0 3.0"),
    ("gfdl", "documentation", "free documentation LICENSE", "1.1 1.2 1.3"),
]

# The conditions that Creative Commons licenses add to attribution, and their published versions.
CC_CONDITIONS = ["NC SA", "NC ND", "NC", "SA", "ND", ""]
CC_VERSIONS = ["1.0", "2.0", "2.5", "3.0", "4.0"]


def _build_gnu_version_rules() -> str:
    lines = []
    for label, keywords, name, versions in GNU_LICENSES:
        for version in versions.split():
            major, minor = version.split(".")
            version_pattern = f"{major}(?: 0)?" if minor == "0" else f"{major} {minor}"
            pattern = f"(?:gnu )?(?:(?:{name}|{label}) BY_FSFVERSION|{label}v?){version_pattern}"
            rule_keywords = f"{keywords},{label},{label}{major},{label}v{major}"
            lines.append(
                f"{label}-{version}-or-later {rule_keywords} {pattern}OR_LATER"
            )
            lines.append(f"{label}-{version} {rule_keywords} {pattern}(?: only)?")
    return "\n".join(lines)


def _build_creative_commons_rules(versions: list[str]) -> str:
    lines = []
    for conditions in map(str.split, CC_CONDITIONS):
        for version in map(str.split, versions):
            label = "-".join(["cc-by", *conditions, *version]).lower()
            suffix = "".join(f" {part}" for part in (*conditions, *version)).replace(
                ".", " "
            )
            lines.append(f"{label} cc,commons CC_BY{suffix}")
            lines.append(
                f"{label} creativecommons creativecommons org licenses by{suffix}"
            )
    return "\n".join(lines)


def _parse_rules(table: str, confidence: float) -> list[Rule]:
    rules = []
    for line in filter(None, table.splitlines()):
        label, keywords, pattern = line.split(maxsplit=2)
        for macro, expansion in REGEX_MACROS.items():
            pattern = pattern.replace(macro, expansion)
        rules.append(Rule(label, tuple(keywords.split(",")), pattern, confidence))
    return rules


RULES = (
    *_parse_rules(LICENSE_TEXT_RULES, 1.0),
    *_parse_rules(URL_RULES, 0.95),
    *_parse_rules(_build_gnu_version_rules(), 0.9),
    *_parse_rules(_build_creative_commons_rules(CC_VERSIONS), 0.9),
    *_parse_rules(VERSION_RULES, 0.9),
    *_parse_rules(_build_creative_commons_rules([""]), 0.75),
    *_parse_rules(NAME_RULES, 0.75),
    *_parse_rules(HINT_RULES, 0.5),
)
