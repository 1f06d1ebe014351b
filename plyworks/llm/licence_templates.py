"""Licence detection templates by SPDX identifier: short notices, standard headers and full texts."""

from itertools import product
from typing import NamedTuple


class Template(NamedTuple):
    licence: str
    text: str


# Maps spelling variants and synonyms in licence text to the canonical form used for matching.
EQUIVALENT_WORDS = {
    "licence": "license",
    "licenced": "licensed",
    "available": "licensed",
    "distributed": "licensed",
    "released": "licensed",
    "https": "http",
}

# Names used for each licence in "licensed under ..." notices.
_LICENCE_NAMES = {
    "AGPL-3.0": ["the GNU Affero General Public License, version 3", "the AGPLv3"],
    "Apache-2.0": [
        "the Apache License, Version 2.0",
        "the Apache License 2.0",
        "the Apache 2.0 license",
    ],
    "BSD-2-Clause": ["the BSD 2-Clause License", "the 2-clause BSD license"],
    "BSD-3-Clause": ["the BSD 3-Clause License", "the 3-clause BSD license"],
    "BSL-1.0": ["the Boost Software License, Version 1.0"],
    "CC0-1.0": ["CC0 1.0", "the CC0 1.0 Universal Public Domain Dedication"],
    "EPL-2.0": [
        "the terms of the Eclipse Public License 2.0",
        "the Eclipse Public License, version 2.0",
    ],
    "GFDL-1.3": ["the GNU Free Documentation License, version 1.3"],
    "GPL-2.0": ["the GNU General Public License, version 2", "the GPLv2"],
    "GPL-3.0": ["the GNU General Public License, version 3", "the GPLv3"],
    "ISC": ["the ISC License"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1", "the LGPLv2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3", "the LGPLv3"],
    "MIT": ["the MIT License", "the terms of the MIT License"],
    "MPL-2.0": [
        "the Mozilla Public License, version 2.0",
        "the Mozilla Public License 2.0",
    ],
}

# Creative Commons licence codes and the full names of their conditions.
_CC_LICENCES = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# Creative Commons versions and the suffix that follows each in the full licence name.
_CC_VERSIONS = {
    "2.0": "Generic",
    "2.5": "Generic",
    "3.0": "Unported",
    "4.0": "International",
}

_GNU_HEADER = """This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU
{kind} General Public License as published by the Free Software Foundation, either version {version} of the License,
or (at your option) any later version."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS"
BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

_MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED
"AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT
HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS
PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES
OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF
CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution. {third_clause} THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS
OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY
OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""


def _build_cc_names(code: str, version: str) -> list[str]:
    name = (
        _CC_LICENCES[code]
        if version == "4.0"
        else _CC_LICENCES[code].replace("NoDerivatives", "NoDerivs")
    )
    full_name = f"Creative Commons {name} {version} {_CC_VERSIONS[version]} License"
    return [f"CC {code} {version}", f"a {full_name}", f"the {full_name}"]


def _build_notice_templates() -> list[Template]:
    cc_variants = product(_CC_LICENCES, _CC_VERSIONS)
    cc_names = {
        f"CC-{code}-{version}": _build_cc_names(code, version)
        for code, version in cc_variants
    }
    return [
        Template(licence, text)
        for licence, names in (_LICENCE_NAMES | cc_names).items()
        for text in [
            f"SPDX-License-Identifier: {licence}",
            *(f"Licensed under {name}" for name in names),
        ]
    ]


TEMPLATES = (
    *_build_notice_templates(),
    Template("AGPL-3.0", _GNU_HEADER.format(work="program", kind="Affero", version=3)),
    Template("Apache-2.0", _APACHE_HEADER),
    Template("BSD-2-Clause", _BSD.format(third_clause="")),
    Template("BSD-3-Clause", _BSD.format(third_clause=_BSD_THIRD_CLAUSE)),
    Template("GPL-2.0", _GNU_HEADER.format(work="program", kind="", version=2)),
    Template("GPL-3.0", _GNU_HEADER.format(work="program", kind="", version=3)),
    Template("ISC", _ISC),
    Template(
        "LGPL-2.1", _GNU_HEADER.format(work="library", kind="Lesser", version=2.1)
    ),
    Template("LGPL-3.0", _GNU_HEADER.format(work="program", kind="Lesser", version=3)),
    Template("LicenseRef-All-Rights-Reserved", "All rights reserved"),
    Template("MIT", _MIT),
    Template("MPL-2.0", _MOZILLA_HEADER),
)
