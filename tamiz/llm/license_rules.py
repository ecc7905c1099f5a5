"""Sentence patterns and matching rules for common public licences.

Sentence patterns are regular expressions over normalised sentences: lower case, American spelling,
and single spaces in place of all punctuation, so that "Version 2.0" becomes "version 2 0".
"""

from typing import NamedTuple


class LicenseRule(NamedTuple):
    """A licence's ordered sentence ids; ``?`` marks optional ids, ``|`` separates alternatives."""

    license: str
    terms: str
    sentences: str


# Licence categories, from least to most restrictive.
TERMS = (
    "public_domain",
    "permissive",
    "copyleft",
    "unknown",
    "restricted",
    "proprietary",
)

# Matches "licensed under" and equivalent phrases, unless negated.
_LICENSED_UNDER = (
    r"(?<!not |never |longer |n t )(?:licensed|released|distributed|available|published|provided"
    r"|modify it)(?: to you)? under(?: the terms of)?(?: the| an?)?"
)
_PUBLISHER = "(?: as published by the free software foundation)?(?: either)?"
_CREATIVE_COMMONS = f"{_LICENSED_UNDER} (?:cc by|creative commons attribution)"
_NC = "(?:nc|non ?commercial)"
_SA = "(?:sa|share ?alike)"
_ND = "(?:nd|no ?deriv(?:ative)?s)"

# GNU licence family -> (pattern for its long and short names, versions).
_GNU = {
    "GPL": ("general public license|gpl", ("2.0", "3.0")),
    "LGPL": ("(?:lesser|library) general public license|lgpl", ("2.0", "2.1", "3.0")),
    "AGPL": ("affero general public license|agpl", ("3.0",)),
}
# Creative Commons licence family -> (pattern following "Attribution", terms).
_CC = {
    "CC-BY": ("", "permissive"),
    "CC-BY-SA": (f" {_SA}", "copyleft"),
    "CC-BY-ND": (f" {_ND}", "restricted"),
    "CC-BY-NC": (f" {_NC}", "restricted"),
    "CC-BY-NC-SA": (f" {_NC} {_SA}", "restricted"),
    "CC-BY-NC-ND": (f" {_NC} {_ND}", "restricted"),
}


def _version_pattern(version: str) -> str:
    major, minor = version.split(".")
    return f" ?(?:version |v ?)?{major}" + (
        "(?: 0)?(?! [0-9]\\b)" if minor == "0" else f" {minor}"
    )


# Licences identified by a single sentence: name -> (pattern, terms). The name is the sentence id.
_NAMED_LICENSES = {
    "MIT": (f"{_LICENSED_UNDER} mit(?: license|$)", "permissive"),
    "Apache-2.0": (
        f"{_LICENSED_UNDER} apache(?: software)?(?: license)?{_version_pattern('2.0')}",
        "permissive",
    ),
    "BSD-2-Clause": (
        f"{_LICENSED_UNDER} (?:bsd 2 clause|2 clause bsd|simplified bsd)",
        "permissive",
    ),
    "BSD-3-Clause": (
        f"{_LICENSED_UNDER} (?:bsd 3 clause|3 clause bsd|new bsd)",
        "permissive",
    ),
    "ISC": (f"{_LICENSED_UNDER} isc license", "permissive"),
    "MPL-2.0": (
        f"(?:{_LICENSED_UNDER}|subject to the terms of the) (?:mozilla public license|mpl){_version_pattern('2.0')}",
        "copyleft",
    ),
    "CC0-1.0": (
        f"{_LICENSED_UNDER} (?:cc0|creative commons (?:zero|cc0))",
        "public_domain",
    ),
    "Unlicense": (
        "unencumbered software released into the public domain",
        "public_domain",
    ),
    **{
        f"{family}-{version}": (
            f"{_LICENSED_UNDER}(?: gnu)? (?:{names}){_PUBLISHER}{_version_pattern(version)}",
            "copyleft",
        )
        for family, (names, versions) in _GNU.items()
        for version in versions
    },
    **{
        f"{family}-{version}": (
            f"{_CREATIVE_COMMONS}{options}{_version_pattern(version)}",
            terms,
        )
        for family, (options, terms) in _CC.items()
        for version in ("3.0", "4.0")
    },
}


def _spdx_tag_pattern(license_id: str) -> str:
    return "spdx license identifier " + license_id.lower().replace("-", " ").replace(
        ".", " "
    )


SENTENCE_PATTERNS = {
    **{
        name: f"{pattern}|{_spdx_tag_pattern(name)}"
        for name, (pattern, _) in _NAMED_LICENSES.items()
    },
    "copyright": "copyright (?:c )?[0-9]{4}",
    "reserved": "all rights reserved",
    "or-later": "at your option any later version|[0-9] or later",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit-notice": "the above copyright notice and this permission notice shall be included",
    "mit-warranty": "the software is provided as is without warranty of any kind",
    "isc-grant": "permission to use copy modify and(?: or)? distribute this software for any",
    "isc-warranty": "the authors? disclaims? all warranties with regard to this software",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification",
    "bsd-source": "redistributions of source code must retain the above copyright notice",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd-advertising": "all advertising materials mentioning features or use of this software",
    "bsd-endorsement": "be used to endorse or promote products derived from this software",
    "bsd-warranty": "as is and any express or implied warranties",
    "liability": "in no event shall the .{1,80} be liable for any",
    "apache-use": "you may not use this file except in compliance with the license",
    "apache-copy": "you may obtain a copy of the license at",
    "apache-warranty": "distributed under the license is distributed on an as is basis",
    "apache-details": "see the license for the specific language governing permissions",
    "gnu-warranty": "in the hope that it will be useful but without any warranty",
    "gnu-details": "see the gnu (?:[a-z]+ )?general public license for more details",
    "gnu-copy": "you should have received a copy of the gnu",
    "mpl-copy": "if a copy of the mpl was not distributed with this file",
}

# Rules are applied in order; each consumes the sentences it matches, so later rules cannot use them.
RULES = (
    LicenseRule(
        "MIT", "permissive", "reserved? mit-grant mit-notice mit-warranty? liability?"
    ),
    LicenseRule("ISC", "permissive", "reserved? isc-grant isc-warranty liability?"),
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        "reserved? bsd-grant bsd-source bsd-binary bsd-advertising bsd-endorsement bsd-warranty",
    ),
    LicenseRule(
        "BSD-3-Clause",
        "permissive",
        "reserved? bsd-grant bsd-source bsd-binary bsd-endorsement bsd-warranty",
    ),
    LicenseRule(
        "BSD-2-Clause",
        "permissive",
        "reserved? bsd-grant bsd-source bsd-binary bsd-warranty",
    ),
    *(
        LicenseRule(
            f"{family}-{version}-or-later", "copyleft", f"{family}-{version} or-later"
        )
        for family, (_, versions) in _GNU.items()
        for version in versions
    ),
    *(LicenseRule(name, terms, name) for name, (_, terms) in _NAMED_LICENSES.items()),
    LicenseRule("LicenseRef-altered", "unknown", "mit-grant|isc-grant|bsd-grant"),
    LicenseRule("LicenseRef-all-rights-reserved", "proprietary", "reserved"),
)

# A sentence counts as legal text if it contains one of these word stems or whole abbreviations.
LEGAL_STEMS = (
    r"licen[cs]|copyright|rights|permission|permitted|redistribut|warrant|liable|endorse"
    r"|advertising\W+materials|public\W+domain|creative\W+commons"
    r"|(?:apache|gnu|[al]?gpl|mpl|bsd|cc0|cc\W+by|under\W+(?:the\W+)?mit)(?:v?[0-9])?\b"
)
