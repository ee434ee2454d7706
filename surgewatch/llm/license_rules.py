"""Signatures of licences, as regular expressions over lower-case words with one space between them.

Punctuation is gone from the text by then, so "Version 2.0" reads "version 2 0".
"""

LICENCE = "licen[sc]e"

#: label, what every form of the name holds (a space where a word must begin), the name as texts write it, and the identifier
LICENSES = [
    ("mit", " mit", f"(mit|mit x11|mit style) {LICENCE}", "mit"),
    ("mit-0", " mit", f"mit no attribution( {LICENCE})?", "mit 0"),
    ("x11", " x11", f"x11 {LICENCE}", "x11"),
    ("isc", " isc", f"isc {LICENCE}", "isc"),
    ("apache-1.1", " apache", f"apache (software )?{LICENCE},?( version)? 1 1", "apache 1 1"),
    ("apache-2.0", " apache", f"apache (software )?{LICENCE}( version| v)? ?2( 0)?", "apache 2 0"),
    ("bsd-2-clause", "bsd", f"(simplified bsd|freebsd|bsd 2 clause|2 clause bsd)( {LICENCE})?", "bsd 2 clause"),
    ("bsd-3-clause", "bsd", f"(new bsd|modified bsd|revised bsd|bsd 3 clause|3 clause bsd)( {LICENCE})?", "bsd 3 clause"),
    ("bsd-4-clause", "bsd", f"(original bsd|bsd 4 clause|4 clause bsd)( {LICENCE})?", "bsd 4 clause"),
    ("bsd-0-clause", "bsd", f"(zero clause bsd|bsd zero clause|0bsd)( {LICENCE})?", "0bsd"),
    ("gpl-1.0", " general", f"(gnu )?general public {LICENCE}( gpl)?( version| v)? ?1( 0)?", "gpl 1 0( only| or later)?"),
    ("gpl-2.0", " general", f"(gnu )?general public {LICENCE}( gpl)?( version| v)? ?2( 0)?", "gpl 2 0( only| or later)?"),
    ("gpl-3.0", " general", f"(gnu )?general public {LICENCE}( gpl)?( version| v)? ?3( 0)?", "gpl 3 0( only| or later)?"),
    ("gpl", " general", f"(gnu )?general public {LICENCE}", "gpl"),
    ("lgpl-2.0", " general", f"(gnu )?library general public {LICENCE}( version| v)? ?2( 0)?", "lgpl 2 0( only| or later)?"),
    ("lgpl-2.1", " general", f"(gnu )?lesser general public {LICENCE}( lgpl)?( version| v)? ?2 1", "lgpl 2 1( only| or later)?"),
    ("lgpl-3.0", " general", f"(gnu )?lesser general public {LICENCE}( lgpl)?( version| v)? ?3( 0)?", "lgpl 3 0( only| or later)?"),
    ("lgpl", " general", f"(gnu )?(lesser|library) general public {LICENCE}", "lgpl"),
    ("agpl-3.0", " affero", f"(gnu )?affero general public {LICENCE}( agpl)?( version| v)? ?3( 0)?", "agpl 3 0( only| or later)?"),
    ("agpl", " affero", f"(gnu )?affero general public {LICENCE}", "agpl"),
    ("gfdl", " free", f"(gnu )?free documentation {LICENCE}( version| v)?( 1 [123])?", "gfdl 1 [123]( only| or later)?"),
    ("mpl-1.1", " mozilla", f"mozilla public {LICENCE}( version| v)? ?1 1", "mpl 1 1"),
    ("mpl-2.0", " mozilla", f"mozilla public {LICENCE}( version| v)? ?2( 0)?", "mpl 2 0"),
    ("epl-1.0", " eclipse", f"eclipse public {LICENCE}( version| v)? ?1( 0)?", "epl 1 0"),
    ("epl-2.0", " eclipse", f"eclipse public {LICENCE}( version| v)? ?2( 0)?", "epl 2 0"),
    ("cddl-1.0", " common", f"common development and distribution {LICENCE}( cddl)?( version| v)?( 1 0)?", "cddl 1 0"),
    ("cpl-1.0", " common", f"common public {LICENCE}( version| v)?( 1 0)?", "cpl 1 0"),
    ("eupl-1.2", " european", f"european union public {LICENCE}( version| v)?( 1 2)?", "eupl 1 2"),
    ("artistic-2.0", " artistic", f"artistic {LICENCE}( version| v)?( 2 0)?", "artistic 2 0"),
    ("bsl-1.0", " boost", f"boost software {LICENCE}( version| v)?( 1 0)?", "bsl 1 0"),
    ("busl-1.1", " business", f"business source {LICENCE}( version| v)?( 1 1)?", "busl 1 1"),
    ("zlib", " zlib", f"zlib( libpng)? {LICENCE}", "zlib"),
    ("unlicense", " unlicense", "unlicense", "unlicense"),
    ("wtfpl", " public", f"do what the fuck you want to public {LICENCE}", "wtfpl"),
    ("python-2.0", " python", f"python software foundation {LICENCE}( version| v)?( 2)?", "(python|psf) 2 0"),
    ("php-3.01", " php", f"php {LICENCE}( version| v)?( 3 01)?", "php 3 01"),
    ("postgresql", " postgresql", f"postgresql {LICENCE}", "postgresql"),
    ("openssl", " openssl", f"openssl {LICENCE}", "openssl"),
    ("ofl-1.1", " open", f"(sil )?open font {LICENCE}( version| v)?( 1 1)?", "ofl 1 1"),
    ("odbl-1.0", " open", f"open (data commons open )?database {LICENCE}( odbl)?( version| v)?( 1 0)?", "odbl 1 0"),
    ("sspl-1.0", " server", f"server side public {LICENCE}( version| v)?( 1)?", "sspl 1 0"),
    ("ms-pl", " microsoft", f"microsoft public {LICENCE}", "ms pl"),
    ("cc0-1.0", " cc0", "(creative commons )?cc0( 1 0)?( universal)?", "cc0 1 0"),
    ("proprietary", " rights", "all rights reserved", "licenseref proprietary"),
]

#: Creative Commons terms: the abbreviation and the words for it
CREATIVE_COMMONS = {
    "by": "attribution",
    "by-sa": "attribution share ?alike",
    "by-nd": "attribution no ?derivatives",
    "by-nc": "attribution non ?commercial",
    "by-nc-sa": "attribution non ?commercial share ?alike",
    "by-nc-nd": "attribution non ?commercial no ?derivatives",
}
CREATIVE_COMMONS_VERSIONS = ("2.0", "2.5", "3.0", "4.0")

#: Sentences that stand in a licence's own text or in the notice it asks for, as label and words
TEXTS = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("mit", "the above copyright notice and this permission notice shall be included in all copies or substantial portions"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd", "redistributions of source code must retain the above copyright notice"),
    ("bsd", "redistributions in binary form must reproduce the above copyright notice"),
    ("bsd-4-clause", "all advertising materials mentioning features or use of this software must display the following acknowledgement"),
    ("apache-1.1", "the end user documentation included with the redistribution if any must include the following acknowledgment"),
    ("apache-2.0", "you may not use this file except in compliance with the license"),
    ("apache-2.0", "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("gpl", "the licenses for most software are designed to take away your freedom to share and change it"),
    ("gpl-3.0", "the gnu general public license is a free copyleft license for software and other kinds of works"),
    ("lgpl", "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license"),
    ("agpl-3.0", "the gnu affero general public license is a free copyleft license for software and other kinds of works"),
    ("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("mpl-1.1", "the contents of this file are subject to the mozilla public license version 1 1"),
    ("epl-2.0", "this program and the accompanying materials are made available under the terms of the eclipse public license 2 0"),
    ("cddl-1.0", "the contents of this file are subject to the terms of the common development and distribution license"),
    ("bsl-1.0", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software"),
    ("zlib", "the origin of this software must not be misrepresented you must not claim that you wrote the original software"),
    ("zlib", "altered source versions must be plainly marked as such and must not be misrepresented as being the original software"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
    ("wtfpl", "everyone is permitted to copy and distribute verbatim or modified copies of this license document and changing it is allowed"),
    ("artistic-2.0", "everyone is permitted to copy and distribute verbatim copies of this license document but changing it is not allowed"),
    ("postgresql", "permission to use copy modify and distribute this software and its documentation for any purpose without fee"),
    ("ofl-1.1", "the fonts and derivatives however cannot be released under any other type of license"),
    ("gfdl", "permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license"),
    ("cc0-1.0", "to the extent possible under law the author has waived all copyright and related or neighboring rights"),
    ("busl-1.1", "the licensor hereby grants you the right to copy modify create derivative works redistribute and make non production use"),
]

#: Short names as notices write them: label, keyword and pattern
SHORT_NAMES = [
    ("gpl-1.0", "gpl", "gpl( version)? ?v?1"),
    ("gpl-2.0", "gpl", "gpl( version)? ?v?2"),
    ("gpl-3.0", "gpl", "gpl( version)? ?v?3"),
    ("lgpl-2.1", "lgpl", "lgpl( version)? ?v?2 1"),
    ("lgpl-3.0", "lgpl", "lgpl( version)? ?v?3"),
    ("agpl-3.0", "agpl", "agpl( version)? ?v?3"),
    ("apache-2.0", " apache", f"{LICENCE} apache 2 0"),
    ("mit", " mit", f"{LICENCE} mit"),
    ("mit", " mit", f"{LICENCE}d under (the )?mit"),
    ("isc", " isc", f"{LICENCE} isc"),
    ("bsd", "bsd", f"bsd( style)? {LICENCE}"),
    ("mpl-2.0", " mpl", f"{LICENCE} mpl 2 0"),
]

#: What every identifier holds: the licence's name need not stand beside it
IDENTIFIER_KEYWORD = " spdx "

#: How a name is used, with the rule's priority: an identifier says more than a grant, and a grant more than a mention
WORDINGS = [
    (3, f"spdx {LICENCE} identifier {{identifier}}"),
    (2, "(licensed|released|distributed|published|available|redistribute it) under (the )?(terms of )?(the )?{name}"),
    (1, "{name}"),
]


def signature_rules() -> list[tuple[str, str, int, str]]:
    """All rules as ``(label, keyword, priority, pattern)``: every licence in every wording.

    Whatever a pattern matches holds its keyword, so texts without the keyword can be passed over.
    """
    named = list(LICENSES)
    for terms, words in CREATIVE_COMMONS.items():
        short = f"cc {terms.replace('-', ' ')}"
        for version in CREATIVE_COMMONS_VERSIONS:
            number = version.replace(".", " ")
            for keyword, name in ((" cc", short), (" commons", f"creative commons {words}( {LICENCE})?")):
                named.append((f"cc-{terms}-{version}", keyword, f"{name} {number}", f"{short} {number}"))
    found = [
        (label, IDENTIFIER_KEYWORD if priority == 3 else keyword, priority, f"(?<= ){wording.format(name=f'({name})', identifier=f'({identifier})')}(?= )")
        for label, keyword, name, identifier in named
        for priority, wording in WORDINGS
        if (priority < 3 or keyword != " commons")
    ]
    found += [(label, keyword, 1, f"(?<= ){name}(?= )") for label, keyword, name in SHORT_NAMES]
    return found + [(label, f" {text} ", 2, f"(?<= ){text}(?= )") for label, text in TEXTS]


def expression_rules() -> list[tuple[str, str, int, str]]:
    """Rules for the further licences of an identifier that joins several with OR or AND."""
    before = f"(?<=spdx {LICENCE} identifier [a-z0-9 ]{{1,80}} (?:or|and) )"
    return [(label, IDENTIFIER_KEYWORD, 3, f"{before}({identifier})(?= )") for label, _, _, identifier in LICENSES]
