"""Text templates for public license notices, labelled with their SPDX identifiers."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license identifier and one variant of its notice text."""

    license: str
    text: str


ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Every template contains one of these substrings at least every few lines.
LICENSE_KEYWORDS = (
    "licen",
    "copyright",
    "rights reserved",
    "permission",
    "redistribut",
    "software",
    "warrant",
    "liab",
    "damage",
    "public domain",
    "creative commons",
    "cc by",
    "cc-by",
    "cc0",
    "gpl",
    "apache",
)

# Words that change the license terms. Text that adds or omits one does not match the template.
SIGNIFICANT_WORDS = frozenset(
    {
        "not",
        "no",
        "non",
        "never",
        "without",
        "only",
        "later",
        "lesser",
        "affero",
        "endorse",
        "advertising",
        "nc",
        "nd",
        "sa",
        "commercial",
        "noncommercial",
        "noderivatives",
        "sharealike",
    }
)

# Optional words that are ignored when matching, as in "under the terms of the MIT License".
STOP_WORDS = frozenset({"a", "the", "terms", "of"})

# Maps alternative spellings to their canonical form.
SYNONYMS = {
    "licence": "license",
    "licenced": "licensed",
    "v": "version",
    "https": "http",
    "noderivs": "noderivatives",
}

# License names as they appear in statements such as "Released under the MIT License".
_LICENSE_NAMES = {
    "MIT": ("the MIT License",),
    "ISC": ("the ISC License",),
    "Apache-2.0": (
        "the Apache License, Version 2.0",
        "the Apache License 2.0",
        "the Apache 2.0 License",
    ),
    "BSD-2-Clause": ("the BSD 2-Clause License", "the 2-Clause BSD License"),
    "BSD-3-Clause": ("the BSD 3-Clause License", "the 3-Clause BSD License"),
    "MPL-2.0": ("the Mozilla Public License, v. 2.0", "the Mozilla Public License 2.0"),
    "EPL-2.0": ("the Eclipse Public License 2.0",),
    "Unlicense": ("the Unlicense",),
    "CC0-1.0": ("CC0",),
}
_GNU_LICENSES = (
    ("GPL", "GNU General Public License", "2.0"),
    ("GPL", "GNU General Public License", "3.0"),
    ("LGPL", "GNU Lesser General Public License", "2.1"),
    ("LGPL", "GNU Lesser General Public License", "3.0"),
    ("AGPL", "GNU Affero General Public License", "3.0"),
)
_CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_VARIANTS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_CC_VERSIONS = ("3.0", "4.0")

# The standard notices, as published by the license stewards for inclusion in a work.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License."""

_BSD_TWO_CLAUSES = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""

_BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_MOZILLA = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."""

_UNLICENSE = (
    """This is free and unencumbered software released into the public domain."""
)

_GNU = """is free software: you can redistribute it and/or modify it under the terms of the {name} as published by the
Free Software Foundation, either version {version} of the License, or (at your option) any later version."""


def build_standard_templates() -> list[LicenseTemplate]:
    """Build templates for the notices, one-line statements and SPDX tags of common licenses."""
    templates = [
        LicenseTemplate("MIT", _MIT),
        LicenseTemplate("ISC", _ISC),
        LicenseTemplate("Apache-2.0", _APACHE),
        LicenseTemplate("BSD-2-Clause", _BSD_TWO_CLAUSES),
        LicenseTemplate("BSD-3-Clause", f"{_BSD_TWO_CLAUSES}\n{_BSD_THIRD_CLAUSE}"),
        LicenseTemplate("MPL-2.0", _MOZILLA),
        LicenseTemplate("Unlicense", _UNLICENSE),
        LicenseTemplate(ALL_RIGHTS_RESERVED, "All rights reserved."),
    ]
    aliases_by_id = dict(_LICENSE_NAMES)
    for short_name, name, version in _GNU_LICENSES:
        aliases_by_id[f"{short_name}-{version}"] = (
            f"the {name}, version {version}",
            f"the {short_name} v{version}",
        )
        or_later_id = f"{short_name}-{version}-or-later"
        aliases_by_id[or_later_id] = ()
        templates.append(
            LicenseTemplate(or_later_id, _GNU.format(name=name, version=version))
        )
    for variant in _CC_VARIANTS:
        terms = "-".join(_CC_TERMS[term] for term in variant.split("-"))
        for version in _CC_VERSIONS:
            aliases_by_id[f"CC-{variant}-{version}"] = (
                f"CC {variant} {version}",
                f"a Creative Commons {terms} {version}",
            )
    for spdx_id, aliases in aliases_by_id.items():
        templates.append(
            LicenseTemplate(spdx_id, f"SPDX-License-Identifier: {spdx_id}")
        )
        templates += [LicenseTemplate(spdx_id, f"under {alias}") for alias in aliases]
    return templates
