"""Built-in licence catalog: full texts of short licences, digests of long ones, and common one-line notices."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

# Ordered from least to most restrictive.
CATEGORIES = ("public_domain", "permissive", "copyleft", "restricted", "proprietary")

# Published licence texts and standard headers, without their copyright lines.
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

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted{condition}.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""
_ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
{third_clause}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_APACHE_OPENING = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at"""
_APACHE_HEADER = f"""{_APACHE_OPENING} http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

_GPL_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
General Public License as published by the Free Software Foundation, either version {version} of the License, or (at
your option) any later version."""

_MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

# Each entry is (SPDX identifier, category, names used in notices, full texts).
_SOFTWARE_LICENSES = (
    (
        "MIT",
        "permissive",
        ["MIT", "MIT License"],
        [_MIT, f"MIT License\n{_MIT}", f"The MIT License (MIT)\n{_MIT}"],
    ),
    ("ISC", "permissive", ["ISC License"], [_ISC.format(condition=_ISC_CONDITION)]),
    ("0BSD", "public_domain", ["Zero-Clause BSD License"], [_ISC.format(condition="")]),
    (
        "BSD-2-Clause",
        "permissive",
        ["BSD 2-Clause License"],
        [_BSD.format(third_clause="")],
    ),
    (
        "BSD-3-Clause",
        "permissive",
        ["BSD 3-Clause License"],
        [_BSD.format(third_clause=_BSD_THIRD_CLAUSE)],
    ),
    (
        "Apache-2.0",
        "permissive",
        ["Apache License 2.0", "Apache 2.0 License"],
        [_APACHE_OPENING, _APACHE_HEADER],
    ),
    ("MPL-2.0", "copyleft", ["Mozilla Public License 2.0"], [_MPL_HEADER]),
    (
        "GPL-2.0",
        "copyleft",
        ["GNU General Public License 2", "GNU GPL 2", "GPLv2"],
        [_GPL_HEADER.format(version=2)],
    ),
    (
        "GPL-3.0",
        "copyleft",
        ["GNU General Public License 3", "GNU GPL 3", "GPLv3"],
        [_GPL_HEADER.format(version=3)],
    ),
    ("LGPL-3.0", "copyleft", ["GNU Lesser General Public License 3", "LGPLv3"], []),
    ("AGPL-3.0", "copyleft", ["GNU Affero General Public License 3", "AGPLv3"], []),
    (
        "Unlicense",
        "public_domain",
        [],
        ["This is free and unencumbered software released into the public domain."],
    ),
    ("CC0-1.0", "public_domain", ["CC0", "CC0 1.0 Universal"], []),
)

# SHA-256 digest of each long licence's published text after normalization.
_LONG_TEXT_DIGESTS = (
    (
        "Apache-2.0",
        "permissive",
        "b412aeeb86fe38c81346febf64a650d75e54bd7cce7f2a9f5b260e6b14977d10",
    ),
    (
        "CC0-1.0",
        "public_domain",
        "ba52b84208ce1ecdbe30cb62c4a01c4e95df4658d8cdce41480576287004550c",
    ),
    (
        "GFDL-1.3",
        "copyleft",
        "91acf7f9d561f8acb9ab31f25bf3650fec7d203d4bf7fd8316a878ed3deb7127",
    ),
    (
        "GPL-2.0",
        "copyleft",
        "7db972e5ece03c0b30212f607313e8a3a2a73211bba54196b5708bba230e404c",
    ),
    (
        "GPL-3.0",
        "copyleft",
        "92a5856344a0ff00752d4573a3c993670af27a4812e0906dcb6306b48dd777f5",
    ),
    (
        "LGPL-2.1",
        "copyleft",
        "3d012f06339ff7d51fc614cd2a1a0376db39b54668f48aeaf0d14f409dad16eb",
    ),
    (
        "LGPL-3.0",
        "copyleft",
        "00dfb93ff308afc9eebea79b77c3135b53c235b175e286d9277db7ebb51d1d9b",
    ),
    (
        "MPL-2.0",
        "copyleft",
        "6124fdacb069a6f44ba8e3687238b0fbccd98be002b241f7dbd3f18d875457dc",
    ),
)

# The terms that Creative Commons licences add to attribution.
_CREATIVE_COMMONS_TERMS = {
    "NC": "NonCommercial",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
}

_NOTICE_SUBJECTS = ("", "This work is", "This project is", "This software is")
_NOTICE_VERBS = ("licensed", "released", "distributed")


def iter_builtin_licenses() -> Iterator[dict[str, str]]:
    """Yield every built-in ``text`` or ``digest`` with its ``license`` and ``category``."""
    yield from (
        dict(zip(("license", "category", "digest"), entry))
        for entry in _LONG_TEXT_DIGESTS
    )
    yield {
        "license": "LicenseRef-All-Rights-Reserved",
        "category": "proprietary",
        "text": "All rights reserved.",
    }
    for spdx_id, category, names, texts in (
        *_SOFTWARE_LICENSES,
        *_iter_creative_commons_licenses(),
    ):
        notice_parts = product(
            _NOTICE_SUBJECTS,
            _NOTICE_VERBS,
            ("under", "under the", "under a"),
            (spdx_id, *names),
        )
        for text in (
            *texts,
            f"SPDX-License-Identifier: {spdx_id}",
            *map(" ".join, notice_parts),
        ):
            yield {"license": spdx_id, "category": category, "text": text.strip()}


def _iter_creative_commons_licenses() -> (
    Iterator[tuple[str, str, list[str], list[str]]]
):
    for commercial_terms, derivative_terms in product(
        ([], ["NC"]), ([], ["SA"], ["ND"])
    ):
        terms = commercial_terms + derivative_terms
        category = (
            "restricted"
            if {"NC", "ND"} & set(terms)
            else "copyleft" if terms else "permissive"
        )
        expanded_terms = "-".join(
            ["Attribution", *map(_CREATIVE_COMMONS_TERMS.get, terms)]
        )
        name = f"Creative Commons {expanded_terms} 4.0 International License"
        yield "-".join(["CC-BY", *terms, "4.0"]), category, [name], []
