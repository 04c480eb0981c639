"""Default license texts and notices for license scanning. Licenses are identified by their SPDX IDs."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# In increasing precedence. A document gets its highest matching category, so any grant overrides "reserved".
USAGE_CATEGORIES = ("reserved", "public-domain", "permissive", "copyleft", "restricted")

# Verbatim license texts, without titles or copyright lines.
_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"""
_MIT_TERMS = """The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution."""
_BSD_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""
_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN
ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted"""
_ISC_CONDITION = "provided that the above copyright notice and this permission notice appear in all copies."
_ISC_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR
ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH
THE USE OR PERFORMANCE OF THIS SOFTWARE."""
_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
in compliance with the License. You may obtain a copy of the License at"""
_GNU_HEADER = """This {work} is free software: you can redistribute it and/or modify it under the terms of the {name}
as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version."""
_MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy
of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""
_UNLICENSE_HEADER = (
    "This is free and unencumbered software released into the public domain."
)

# Versioned licenses: short name, full name, versions and usage category.
_VERSIONED_LICENSES = (
    ("Apache", "Apache License", ("2.0",), "permissive"),
    ("MPL", "Mozilla Public License", ("1.1", "2.0"), "copyleft"),
    ("EPL", "Eclipse Public License", ("1.0", "2.0"), "copyleft"),
    ("LGPL", "GNU Lesser General Public License", ("2.1", "3.0"), "copyleft"),
    ("GPL", "GNU General Public License", ("2.0", "3.0"), "copyleft"),
    ("AGPL", "GNU Affero General Public License", ("3.0",), "copyleft"),
)
# Creative Commons licenses: code, license elements and usage category.
_CREATIVE_COMMONS = (
    ("BY", "Attribution", "permissive"),
    ("BY-SA", "Attribution-ShareAlike", "copyleft"),
    ("BY-ND", "Attribution-NoDerivatives", "restricted"),
    ("BY-NC", "Attribution-NonCommercial", "restricted"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "restricted"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "restricted"),
)
# Phrases that precede the license name in a one-line notice.
_NOTICE_SUBJECTS = ("", "This work is", "This project is", "This software is")
_NOTICE_VERBS = (
    "licensed under",
    "released under",
    "distributed under",
    "available under",
)


def iter_license_texts() -> Iterator[tuple[str, str, str]]:
    """Yield ``(license, usage, text)`` for each known license text and notice."""
    yield ALL_RIGHTS_RESERVED, "reserved", "All rights reserved."
    for license_id, usage, names, bodies in _iter_licenses():
        notices = map(
            " ".join, product(_NOTICE_SUBJECTS, _NOTICE_VERBS, ("", "the"), names)
        )
        titles = (
            "",
            *names,
            *[f"The {name}" for name in names],
            f"The {names[0]} ({license_id})",
        )
        texts = map("\n".join, product(titles, bodies))
        for text in (f"SPDX-License-Identifier: {license_id}", *notices, *texts):
            yield license_id, usage, text


def _iter_licenses() -> Iterator[tuple[str, str, list[str], list[str]]]:
    """Yield each license's ID, usage category, names and the text bodies that identify it."""
    isc_grant = f"{_ISC_GRANT}, {_ISC_CONDITION}"
    short_licenses = {
        "MIT": [_MIT_GRANT, f"{_MIT_GRANT}\n{_MIT_TERMS}"],
        "BSD-2-Clause": [f"{_BSD_GRANT}\n{_BSD_DISCLAIMER}"],
        "BSD-3-Clause": [
            _BSD_ENDORSEMENT,
            f"{_BSD_GRANT}\n{_BSD_ENDORSEMENT}\n{_BSD_DISCLAIMER}",
        ],
        "ISC": [isc_grant, f"{isc_grant}\n{_ISC_DISCLAIMER}"],
        "0BSD": [_ISC_GRANT, f"{_ISC_GRANT}\n{_ISC_DISCLAIMER}"],
    }
    for license_id, bodies in short_licenses.items():
        yield license_id, "permissive", [f"{license_id} License", license_id], bodies
    yield "Unlicense", "public-domain", ["Unlicense"], [_UNLICENSE_HEADER]
    yield "CC0-1.0", "public-domain", ["CC0 1.0 Universal", "CC0 1.0", "CC0"], []

    headers = {
        "Apache-2.0": [
            _APACHE_HEADER,
            f"{_APACHE_HEADER} http://www.apache.org/licenses/LICENSE-2.0",
        ],
        "MPL-2.0": [_MOZILLA_HEADER],
    }
    for short_name, name, versions, usage in _VERSIONED_LICENSES:
        for version in versions:
            license_id, version_aliases = f"{short_name}-{version}", sorted(
                {version, version.removesuffix(".0")}
            )
            names = list(
                map(
                    " ".join,
                    product((name, short_name), ("version", "v", ""), version_aliases),
                )
            )
            bodies = headers.get(license_id, [])
            if name.startswith("GNU"):
                work_types = ("program", "library")
                bodies = [
                    _GNU_HEADER.format(work=work, name=name, version=version_aliases[0])
                    for work in work_types
                ]
                bodies += [
                    f"SPDX-License-Identifier: {license_id}-{suffix}"
                    for suffix in ("only", "or-later")
                ]
            yield license_id, usage, names, bodies

    for code, elements, usage in _CREATIVE_COMMONS:
        for version, jurisdiction in (("3.0", "Unported"), ("4.0", "International")):
            name = f"Creative Commons {elements} {version}"
            names = [
                f"CC {code} {version}",
                f"{name} License",
                f"{name} {jurisdiction} License",
            ]
            yield f"CC-{code}-{version}", usage, names, []
