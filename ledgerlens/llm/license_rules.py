"""License detection rules, in order of precedence.

Each pattern is a regular expression over normalized text (lowercase, single-spaced, no punctuation), so
"GPL-2.0+" becomes "gpl 2 0". Patterns match whole words only. A rule's keyword must appear in every match
and should be as rare as possible. In the tables below, ``LICENSE`` expands to both spellings, ``V`` to an
optional "version" or "v" before a number, and ``LATER`` to the variants of "or any later version".
"""

from typing import NamedTuple


class LicenseRule(NamedTuple):
    label: str
    keyword: str
    pattern: str
    kind: str = "notice"
    priority: int = 0
    confidence: float = 1.0


_PATTERN_MACROS = {
    "LICENSE": "licen[cs]e",
    "LATER": "(of the licen[cs]e )?(or|and) (at your option )?(any )?(later|newer|above)( version)?",
    "V": "(version |ver |v ?)?",
}

# Phrases that are always reported, regardless of context.
_BASE_RULES = """
mit                     mit             under the mit license
apache-2                apache          apache license version 2
cc-by-nc                nc              cc by nc
"""

# Excerpts from the license texts.
_TEXT_RULES = """
mit                     hereby          permission is hereby granted free of charge to any person obtaining a copy of this software
mit                     substantial     this permission notice shall be included in all copies or substantial portions of the software
x11                     consortium      except as contained in this notice the name of the x consortium shall not be used
isc                     fee             permission to use copy modify (and or|and) distribute this software for any purpose with or without fee is hereby granted provided that
0bsd                    fee             for any purpose with or without fee is hereby granted the software is provided as is
bsd                     redistribution  redistribution and use in source and binary forms with or without modification are permitted
bsd-3-clause            endorse         (may|shall) (not )?be used to endorse or promote products derived from this software
bsd-4-clause            advertising     all advertising materials mentioning features or use of this software must display
bsd-3-clause-clear      patent          no express or implied licenses to any party s patent rights are granted by this license
apache-2                compliance      you may not use this file except in compliance with the license you may obtain a copy of the license at
apache-2                asf             licensed to the apache software foundation asf under one or more contributor license agreements
apache-2                reproduction    terms and conditions for use reproduction and distribution
apache-1.1              apache          this product includes software developed by the apache software foundation
gpl-2                   1991            gnu general public license version 2 june 1991
gpl-3                   2007            gnu general public license version 3 29 june 2007
gpl-3                   copyleft        the gnu general public license is a free copyleft license for software and other kinds of works
lgpl-2                  1991            gnu library general public license version 2 june 1991
lgpl-2.1                1999            gnu lesser general public license version 2 1 february 1999
lgpl-3                  2007            gnu lesser general public license version 3 29 june 2007
agpl-3                  affero          gnu affero general public license version 3 19 november 2007
gfdl                    invariant       with no invariant sections (with )?no front cover texts and (with )?no back cover texts
mpl-2                   mozilla         this source code form is subject to the terms of the mozilla public license v 2 0
mpl-2                   incompatible    this source code form is incompatible with secondary licenses
epl                     eclipse         the accompanying program is provided under the terms of this eclipse public license
zlib                    misrepresented  the origin of this software must not be misrepresented you must not claim that you wrote the original software
bsl-1                   organization    permission is hereby granted free of charge to any person or organization obtaining a copy of the software
unlicense               unencumbered    this is free and unencumbered software released into the public domain
cc0                     waived          has waived all copyright and related or neighbou?ring rights to
cc0                     dedicated       dedicated all copyright and related and neighbou?ring rights to this software to the public domain
json                    evil            the software shall be used for good not evil
beerware                beer            you can buy me a beer in return
postgresql              agreement       for any purpose without fee and without a written agreement is hereby granted
openssl                 openssl         this product includes software developed by the openssl project
ofl                     font            permission is hereby granted free of charge to any person obtaining a copy of the font software
ms-pl                   governs         this license governs use of the accompanying software if you use the software you accept this license
artistic                artistic        the intent of this document is to state the conditions under which a package may be copied (.{1,120} )?artistic control
fsfap                   royalty         copying and distribution of this file with or without modification are permitted in any medium without royalty
fsful                   unlimited       the free software foundation gives unlimited permission to copy
hpnd                    supporting      that both that copyright notice and this permission notice appear in supporting documentation
fair                    instrument      usage of the works is permitted provided that this instrument is retained with the works
blessing                blessing        in place of a legal notice here is a blessing
commons-clause          sell            the license does not grant to you the right to sell the software
"""

# Machine-readable tags and license URLs.
_TAG_RULES = """
mit                     spdx            spdx license identifier mit
mit-0                   spdx            spdx license identifier mit 0
apache-2                spdx            spdx license identifier apache 2 0
bsd-2-clause            spdx            spdx license identifier bsd 2 clause
bsd-3-clause            spdx            spdx license identifier bsd 3 clause
isc                     spdx            spdx license identifier isc
gpl-2                   spdx            spdx license identifier gpl 2 0( only)?
gpl-2-or-later          spdx            spdx license identifier gpl 2 0 or later
gpl-3                   spdx            spdx license identifier gpl 3 0( only)?
gpl-3-or-later          spdx            spdx license identifier gpl 3 0 or later
lgpl-2.1                spdx            spdx license identifier lgpl 2 1( only)?
lgpl-3                  spdx            spdx license identifier lgpl 3 0( only)?
agpl-3                  spdx            spdx license identifier agpl 3 0( only)?
mpl-2                   spdx            spdx license identifier mpl 2 0
epl-2                   spdx            spdx license identifier epl 2 0
bsl-1                   spdx            spdx license identifier bsl 1 0
zlib                    spdx            spdx license identifier zlib
unlicense               spdx            spdx license identifier unlicense
cc0                     spdx            spdx license identifier cc0 1 0
mit                     opensource      opensource org licenses? mit( license)?
mit                     mit             mit license org
bsd-2-clause            opensource      opensource org licenses? bsd 2 clause
bsd-3-clause            opensource      opensource org licenses? bsd 3 clause
isc                     opensource      opensource org licenses? isc
apache-2                apache          apache org licenses license 2 0
gpl                     gnu             gnu org (licenses|copyleft) gpl
gpl-2                   gnu             gnu org licenses (old licenses )?gpl 2 0
gpl-3                   gnu             gnu org licenses gpl 3 0
lgpl                    gnu             gnu org (licenses|copyleft) (lgpl|lesser)
agpl-3                  gnu             gnu org licenses agpl( 3 0)?
gfdl                    gnu             gnu org (licenses|copyleft) fdl
mpl-2                   mozilla         mozilla org (en us )?mpl 2 0
epl-1                   eclipse         eclipse org legal epl v10
epl-2                   eclipse         eclipse org legal epl (2 0|v20)
bsl-1                   boost           boost org license 1 0 txt
unlicense               unlicense       unlicense org
wtfpl                   wtfpl           wtfpl net
ofl                     ofl             scripts sil org ofl
cc-by                   creativecommons creativecommons org licenses by [1-4] [05]
cc-by-sa                creativecommons creativecommons org licenses by sa
cc-by-nd                creativecommons creativecommons org licenses by nd
cc-by-nc                creativecommons creativecommons org licenses by nc
cc-by-nc-sa             creativecommons creativecommons org licenses by nc sa
cc-by-nc-nd             creativecommons creativecommons org licenses by nc nd
cc0                     creativecommons creativecommons org publicdomain zero
public-domain           creativecommons creativecommons org publicdomain mark
odbl                    opendatacommons opendatacommons org licenses odbl
odc-by                  opendatacommons opendatacommons org licenses by
pddl                    opendatacommons opendatacommons org licenses pddl
ogl-uk                  nationalarchives nationalarchives gov uk doc open government licence
"""

# License grant notices and full license names.
_NOTICE_RULES = """
mit                     mit             (licen[cs]ed|released|distributed|available|published|provided) under (the terms of )?(the |an )?mit( LICENSE)?
mit                     mit             governed by (the|an) mit (style )?LICENSE
mit                     mit             unter der mit lizenz
mit                     mit             sous (la )?licence mit
mit                     mit             bajo (la )?licencia mit
mit-0                   mit             mit no attribution( LICENSE)?
apache-2                apache          apache (software |public )?LICENSE V2( 0)?
apache-1.1              apache          apache (software )?LICENSE V1 1
apache-2                apache          (licence|licencia) apache V2( 0)?
apache-2                apache          apache lizenz V2( 0)?
bsd                     bsd             governed by a bsd (style )?LICENSE
bsd-2-clause            bsd             (bsd (2|two) clause|(2|two) clause bsd|simplified bsd)( LICENSE)?
bsd-3-clause            bsd             (bsd (3|three) clause|(3|three) clause bsd|(new|modified|revised) bsd)( LICENSE)?
bsd-4-clause            bsd             (bsd (4|four) clause|(4|four) clause bsd|original bsd)( LICENSE)?
0bsd                    bsd             (bsd zero clause|zero clause bsd)( LICENSE)?
gpl-1                   general         (gnu )?general public LICENSE V1( 0)?
gpl-2                   general         (gnu )?general public LICENSE (as published by the free software foundation )?(either )?V2( 0)?
gpl-2-or-later          general         (gnu )?general public LICENSE (as published by the free software foundation )?(either )?V2( 0)? LATER
gpl-3                   general         (gnu )?general public LICENSE (as published by the free software foundation )?(either )?V3( 0)?
gpl-3-or-later          general         (gnu )?general public LICENSE (as published by the free software foundation )?(either )?V3( 0)? LATER
lgpl-2                  library         (gnu )?library general public LICENSE (as published by the free software foundation )?(either )?V2( 0)?( LATER)?
lgpl-2.1                lesser          (gnu )?lesser general public LICENSE (as published by the free software foundation )?(either )?V2( 1)?
lgpl-2.1-or-later       lesser          (gnu )?lesser general public LICENSE (as published by the free software foundation )?(either )?V2( 1)? LATER
lgpl-3                  lesser          (gnu )?lesser general public LICENSE (as published by the free software foundation )?(either )?V3( 0)?
lgpl-3-or-later         lesser          (gnu )?lesser general public LICENSE (as published by the free software foundation )?(either )?V3( 0)? LATER
agpl-3                  affero          (gnu )?affero general public LICENSE (as published by the free software foundation )?(either )?V3( 0)?
agpl-3-or-later         affero          (gnu )?affero general public LICENSE (as published by the free software foundation )?(either )?V3( 0)? LATER
gpl                     gnu             gnu (general )?public LICENSE
gpl                     gnu             licence publique générale gnu
gpl                     gnu             licencia pública general (de )?gnu
lgpl                    general         (gnu )?(lesser|library) general public LICENSE
agpl                    affero          (gnu )?affero (general )?public LICENSE
gfdl                    documentation   gnu free documentation LICENSE( V1 [1-3])?
classpath-exception     classpath       classpath exception
llvm-exception          llvm            with llvm exceptions?
gcc-exception           gcc             gcc runtime library exception
mpl                     mozilla         mozilla public LICENSE
mpl-1.1                 mozilla         mozilla public LICENSE V1 1
mpl-2                   mozilla         mozilla public LICENSE V2( 0)?
epl                     eclipse         eclipse public LICENSE
epl-1                   eclipse         eclipse public LICENSE V1 0
epl-2                   eclipse         eclipse public LICENSE V2 0
edl-1                   eclipse         eclipse distribution LICENSE
cddl                    distribution    common development and distribution LICENSE
cpl-1                   common          common public LICENSE
cpal-1                  attribution     common public attribution LICENSE
eupl                    european        european union public LICENSE( V1 [0-2])?
cecill                  cecill          (licence cecill|cecill LICENSE)
cecill-b                cecill          (licence )?cecill b( LICENSE)?
cecill-c                cecill          (licence )?cecill c( LICENSE)?
osl                     software        open software LICENSE( V[1-3] [01])?
afl                     academic        academic free LICENSE( V[1-3] [0-2])?
ecl-2                   educational     educational community LICENSE
artistic                artistic        (perl )?artistic LICENSE
artistic-2              artistic        artistic LICENSE V2( 0)?
perl                    perl            under the same terms as perl( 5)? itself
psf                     python          python software foundation LICENSE
ruby                    ruby            under the same terms as ruby
php                     php             (version 3 01? of the )?php LICENSE
bsl-1                   boost           boost software LICENSE( V1 0)?
ms-pl                   microsoft       microsoft public LICENSE
ms-rl                   reciprocal      microsoft reciprocal LICENSE
apsl                    apple           apple public source LICENSE
ipl-1                   ibm             ibm public LICENSE
upl-1                   permissive      universal permissive LICENSE
ncsa                    ncsa            (university of illinois )?ncsa open source LICENSE
nasa-1.3                nasa            nasa open source agreement
lppl                    latex           latex project public LICENSE
ofl                     font            (sil )?open font LICENSE
w3c                     w3c             w3c (software|document)( notice)?( and document)?( and)? LICENSE
unicode                 unicode         unicode (inc )?(license agreement|terms of use|license v3)
mulan                   mulan           mulan (psl|permissive software LICENSE)
blue-oak                oak             blue oak model LICENSE
cern-ohl                cern            cern open hardware LICENSE
hippocratic             hippocratic     hippocratic LICENSE
sspl                    server          server side public LICENSE
busl                    business        business source LICENSE
elastic-2               elastic         elastic LICENSE( V2 0)?
fsl                     functional      functional source LICENSE
polyform-noncommercial  polyform        polyform noncommercial LICENSE
polyform-shield         polyform        polyform shield LICENSE
commons-clause          clause          commons clause( LICENSE)?( condition)?
openrail                openrail        (creativeml |bigscience |bigcode )?openrail( m)?
llama                   llama           llama( [2-4]( [1-3])?)? community LICENSE
cc-by                   commons         creative commons attribution( [1-4] [05])?
cc-by-sa                commons         creative commons attribution share ?alike
cc-by-nd                commons         creative commons attribution no ?deriv(s|atives|ative works)
cc-by-nc                commons         creative commons attribution non ?commercial
cc-by-nc-sa             commons         creative commons attribution non ?commercial share ?alike
cc-by-nc-nd             commons         creative commons attribution non ?commercial no ?deriv(s|atives|ative works)
cc-by                   namensnennung   creative commons namensnennung
cc-by-sa                namensnennung   (creative commons )?namensnennung weitergabe unter gleichen bedingungen
cc-by-nc                namensnennung   (creative commons )?namensnennung (nicht ?kommerziell|keine kommerzielle nutzung)
cc-by-sa                partage         (creative commons )?attribution partage dans les mêmes conditions
cc-by-nc                commerciale     (creative commons )?attribution pas d utilisation commerciale
cc-by                   commons         creative commons (atribución|reconocimiento)
cc-by-sa                compartirigual  (creative commons )?(atribución|reconocimiento) compartirigual
cc-by-nc                nocomercial     (creative commons )?(atribución|reconocimiento) nocomercial
cc0                     commons         creative commons (zero|cc0)( V1 0)?( universal)?
odbl                    database        (open data commons )?open database LICENSE
odc-by                  commons         open data commons attribution LICENSE
pddl                    dedication      public domain dedication and LICENSE
cdla                    community       community data LICENSE agreement
ogl-uk                  government      open government licence V[1-3]( 0)?
ogl-canada              government      open government licence canada
etalab                  ouverte         licence ouverte
dl-de                   datenlizenz     datenlizenz deutschland
free-art                art             (free art LICENSE|licence art libre)
ogl-gaming              game            open game LICENSE
public-domain           domain          (released|placed|dedicated|put) (in|into|to) the public domain
public-domain           domain          this (work|file|code|software|text|image) is in the public domain
public-domain           gemeinfrei      (ist|sind) gemeinfrei
public-domain           domaine         dans le domaine public
public-domain           dominio         (de|en el) dominio público
us-government-work      government      work of the (united states|u s|us) (federal )?government
"""

# Short names and abbreviations.
_NAME_RULES = """
mit                     mit             mit LICENSE(d)?|LICENSE mit
mit                     expat           expat LICENSE
x11                     x11             x11 LICENSE
isc                     isc             isc LICENSE
apache                  apache          apache (software )?LICENSE
apache-2                apache          apache V2 0
bsd                     bsd             bsd (style )?LICENSE(d)?
bsd-2-clause            freebsd         freebsd LICENSE
0bsd                    0bsd            0bsd
gpl                     gpl             (gnu gpl|gpl LICENSE(d)?|under the gpl)
gpl-2                   gpl             (gnu )?gpl V2( 0)?
gpl-2-or-later          gpl             (gnu )?gpl V2( 0)? LATER
gpl-3                   gpl             (gnu )?gpl V3( 0)?
gpl-3-or-later          gpl             (gnu )?gpl V3( 0)? LATER
gpl-2                   gplv2           (gnu )?gplv2
gpl-3                   gplv3           (gnu )?gplv3
lgpl                    lgpl            (gnu )?lgpl
lgpl-2.1                lgpl            (gnu )?lgpl V2 1
lgpl-3                  lgpl            (gnu )?lgpl V3( 0)?
lgpl-2.1                lgplv2          (gnu )?lgplv2 1
lgpl-3                  lgplv3          (gnu )?lgplv3
agpl                    agpl            (gnu )?agpl
agpl-3                  agpl            (gnu )?agpl V3( 0)?
agpl-3                  agplv3          (gnu )?agplv3
gfdl                    gfdl            gfdl
mpl-1.1                 mpl             mpl V1 1
mpl-2                   mpl             mpl V2 0
epl-1                   epl             epl V1 0
epl-2                   epl             epl V2 0
cddl                    cddl            cddl
eupl                    eupl            eupl
sspl                    sspl            sspl
zlib                    zlib            zlib (libpng )?LICENSE
postgresql              postgresql      postgresql LICENSE
openssl                 openssl         openssl LICENSE
vim                     vim             vim LICENSE
sleepycat               sleepycat       sleepycat LICENSE
unlicense               unlicense       the unlicense
wtfpl                   wtfpl           wtfpl
beerware                beerware        beerware
odbl                    odbl            odbl
cc0                     cc0             cc0( 1 0)?
cc-by                   cc              cc by( [1-4] [05])?
cc-by-sa                cc              cc by sa( [1-4] [05])?
cc-by-nd                cc              cc by nd( [1-4] [05])?
cc-by-nc                cc              cc by nc [1-4] [05]
cc-by-nc-sa             cc              cc by nc sa( [1-4] [05])?
cc-by-nc-nd             cc              cc by nc nd( [1-4] [05])?
"""

# Rights reservations and weak signals that do not name a specific license.
_CLUE_RULES = """
all-rights-reserved     reserved        all rights reserved
all-rights-reserved     vorbehalten     alle rechte vorbehalten
all-rights-reserved     droits          tous (les )?droits (sont )?r(é|É|e)serv(é|É|e)s
all-rights-reserved     reservados      todos (los derechos|os direitos) reservados
all-rights-reserved     riservati       tutti i diritti (sono )?riservati
all-rights-reserved     voorbehouden    alle rechten voorbehouden
some-rights-reserved    reserved        some rights reserved
proprietary             proprietary     (proprietary and confidential|confidential and proprietary)
proprietary             unauthorized    unauthorized (copying|reproduction|distribution|use)( [^ ]+){0,8} is (strictly )?prohibited
proprietary             reproduced      no part of this [^ ]+ may be reproduced
proprietary             written         without (the )?(prior|express) written (permission|consent)
proprietary             agreement       end user LICENSE agreement
non-commercial          only            for (personal (and |or )?)?non ?commercial (use|purposes) only
research-only           research        for (academic )?research (use|purposes) only
no-ai-training          train           (may|must|shall) not be used to train (ai|artificial intelligence|machine learning|language models)
no-ai-training          mining          (rights (for|to) )?text and data mining( [^ ]+){0,8} (reserved|prohibited)
crown-copyright         crown           crown copyright
copyright               copyright       copyright (c |© )?(19|20)[0-9]{2}
creative-commons        commons         creative commons
public-domain           domain          public domain
warranty-disclaimer     warranty        provided as is without warranty of any kind
"""


def _parse_rules(
    table: str, kind: str, priority: int, confidence: float
) -> list[LicenseRule]:
    for macro, expansion in _PATTERN_MACROS.items():
        table = table.replace(macro, expansion)
    return [
        LicenseRule(*line.split(maxsplit=2), kind, priority, confidence)
        for line in table.strip().splitlines()
    ]


RULES = (
    *_parse_rules(_TEXT_RULES, "text", 5, 1.0),
    *_parse_rules(_TAG_RULES, "tag", 4, 0.95),
    *_parse_rules(_BASE_RULES, "base", 3, 0.9),
    *_parse_rules(_NOTICE_RULES, "notice", 3, 0.9),
    *_parse_rules(_NAME_RULES, "name", 2, 0.7),
    *_parse_rules(_CLUE_RULES, "clue", 1, 0.4),
)
