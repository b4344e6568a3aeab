"""Default templates for the license scanner, labeled with their SPDX identifiers.

The full texts of long licenses are stored in ``texts``, one file per license, named after it.
A license mentioned without a version is reported as ``LicenseRef-`` followed by its name.
"""

from __future__ import annotations

from collections.abc import Iterator
from importlib import resources
from typing import NamedTuple


class Template(NamedTuple):
    """A reference text for a license. A license can have multiple templates."""

    license: str
    text: str


# Full texts of short licenses and standard notices of long ones.
_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so{conditions}.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
_MIT_CONDITIONS = """, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software"""
_ISC_CONDITIONS = """, provided that the above copyright notice and this permission notice appear
in all copies"""
_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted{conditions}.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""
_BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution.
{further_clauses}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
_BSD_ADVERTISING = """
All advertising materials mentioning features or use of this software must display the following
acknowledgement: This product includes software developed by the copyright holder.
"""
_BSD_ENDORSEMENT = """
Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.
"""
_APACHE = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License
is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.
"""
_GNU_GRANT = """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU
{name} as published by the Free Software Foundation, either version {version} of the License, or
(at your option) any later version.
"""
_GNU_WARRANTY = """
This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU
{name} for more details.
You should have received a copy of the GNU {name} along with this program.
"""
_MPL = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""
_UNLICENSE = "This is free and unencumbered software released into the public domain."
_END_OF_TERMS = "END OF TERMS AND CONDITIONS"

# The names and versions of the GNU and Creative Commons licenses.
_GNU_LICENSES = {
    "GPL-1.0": ("General Public License", "1"),
    "GPL-2.0": ("General Public License", "2"),
    "GPL-3.0": ("General Public License", "3"),
    "LGPL-2.0": ("Library General Public License", "2"),
    "LGPL-2.1": ("Lesser General Public License", "2.1"),
    "LGPL-3.0": ("Lesser General Public License", "3"),
    "AGPL-3.0": ("Affero General Public License", "3"),
}
_CC_TERMS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_CC_VERSIONS = {
    "1.0": "Generic",
    "2.0": "Generic",
    "2.5": "Generic",
    "3.0": "Unported",
    "4.0": "International",
}

# A one-line notice is a prefix followed by a license name.
_NOTICE_PREFIXES = ("Licensed under", "This work is licensed under", "License:")

# These prefixes also occur in ordinary prose, so they are only used with unambiguous license names.
_WEAK_NOTICE_PREFIXES = ("Under", "Governed by", "Subject to", "Uses")
_AMBIGUOUS_NAMES = ("MIT", "ISC", "Apache 2.0")

# Common alternative license names.
_ALIASES = {
    "Apache-2.0": (
        "version 2.0 of the Apache License",
        "the Apache Software License 2.0",
    ),
    "BSD-2-Clause": ("the Simplified BSD License",),
    "BSD-3-Clause": (
        "the New BSD License",
        "the Modified BSD License",
        "the Revised BSD License",
    ),
    "GFDL-1.2": ("the GNU Free Documentation License, Version 1.2",),
    "GFDL-1.3": ("the GNU Free Documentation License, Version 1.3",),
    "MIT": ("the Expat License",),
    "Unlicense": ("the Unlicense",),
}


def _names() -> Iterator[tuple[str, str]]:
    """Yield ``(spdx_id, name)`` for every name a notice may use for a license."""
    for short_name in (
        "MIT",
        "MIT-0",
        "ISC",
        "0BSD",
        "BSD-2-Clause",
        "BSD-3-Clause",
        "BSD-4-Clause",
    ):
        yield from ((short_name, short_name), (short_name, f"the {short_name} License"))
    for n_clauses in (2, 3, 4):
        yield f"BSD-{n_clauses}-Clause", f"the {n_clauses}-Clause BSD License"
    yield from (
        ("Apache-2.0", name)
        for name in ("the Apache License, Version 2.0", "Apache 2.0")
    )
    yield from (("CC0-1.0", name) for name in ("CC0 1.0", "CC0"))
    for version in ("1.1", "2.0"):
        yield f"MPL-{version}", f"the Mozilla Public License {version}"
        yield f"MPL-{version}", f"MPL {version}"
    for spdx_id, (name, version) in _GNU_LICENSES.items():
        yield spdx_id, f"the GNU {name}, version {version}"
        yield spdx_id, f"version {version} of the GNU {name}"
        yield from ((spdx_id, spdx_id), (spdx_id, f"the GNU {spdx_id}"))
    for short_name, terms in _CC_TERMS.items():
        for version, jurisdiction in _CC_VERSIONS.items():
            long_name = f"a Creative Commons {terms} {version}"
            full_names = (
                f"{long_name} {jurisdiction} License",
                f"a Creative Commons {terms} License {version}",
            )
            for name in (f"CC {short_name} {version}", long_name, *full_names):
                yield f"CC-{short_name}-{version}", name
    yield from (
        (spdx_id, name) for spdx_id, aliases in _ALIASES.items() for name in aliases
    )


def _unversioned_names() -> Iterator[tuple[str, str]]:
    yield "Apache", "the Apache License"
    yield from (("BSD", name) for name in ("a BSD License", "a BSD-style License"))
    for spdx_id in ("GPL-3.0", "LGPL-3.0", "AGPL-3.0"):
        short_name = spdx_id.partition("-")[0]
        yield from (
            (short_name, f"the {short_name}"),
            (short_name, f"the GNU {_GNU_LICENSES[spdx_id][0]}"),
        )
    for short_name, terms in _CC_TERMS.items():
        for name in (f"CC {short_name}", f"a Creative Commons {terms} License"):
            yield f"CC-{short_name}", name


def _notice_templates() -> Iterator[Template]:
    """Yield one-line notices: "<prefix> <name>", plus "Is <name> licensed" for short names."""
    unversioned = [
        (f"LicenseRef-{short_name}", name) for short_name, name in _unversioned_names()
    ]
    for spdx_id, name in (*_names(), *unversioned):
        prefixes = (
            _NOTICE_PREFIXES[:1] if (spdx_id, name) in unversioned else _NOTICE_PREFIXES
        )
        if name not in _AMBIGUOUS_NAMES:
            prefixes += _WEAK_NOTICE_PREFIXES
        yield from (Template(spdx_id, f"{prefix} {name}.") for prefix in prefixes)
        if name.replace(" ", "-") == spdx_id:
            yield Template(spdx_id, f"Is {name} licensed.")


def _full_text_templates() -> Iterator[Template]:
    """Yield the text of each long license, with and without the instructions after its terms."""
    files = resources.files(__package__).joinpath("texts").iterdir()
    texts = {
        file.name.removesuffix(".txt"): file.read_text(encoding="utf-8")
        for file in files
    }
    # Derive the AGPL text from the GPL, since they differ only in name and a few paragraphs.
    texts["AGPL-3.0"] = texts["GPL-3.0"].replace("GNU GENERAL", "GNU AFFERO GENERAL")
    texts["AGPL-3.0"] = texts["AGPL-3.0"].replace("GNU General", "GNU Affero General")
    for spdx_id, text in sorted(texts.items()):
        yield Template(spdx_id, text)
        terms, end_marker, _ = text.partition(_END_OF_TERMS)
        if end_marker:
            yield Template(spdx_id, terms + end_marker)


TEMPLATES = (
    Template("MIT", _MIT.format(conditions=_MIT_CONDITIONS)),
    Template("MIT-0", _MIT.format(conditions="")),
    Template("ISC", _ISC.format(conditions=_ISC_CONDITIONS)),
    Template("0BSD", _ISC.format(conditions="")),
    Template("BSD-2-Clause", _BSD.format(further_clauses="")),
    Template("BSD-3-Clause", _BSD.format(further_clauses=f"3. {_BSD_ENDORSEMENT}")),
    Template(
        "BSD-4-Clause",
        _BSD.format(further_clauses=f"3. {_BSD_ADVERTISING} 4. {_BSD_ENDORSEMENT}"),
    ),
    Template("Apache-2.0", _APACHE),
    Template("MPL-2.0", _MPL),
    *(
        Template(spdx_id, notice.format(name=name, version=version))
        for spdx_id, (name, version) in _GNU_LICENSES.items()
        for notice in (_GNU_GRANT, _GNU_GRANT + _GNU_WARRANTY)
    ),
    Template("Unlicense", _UNLICENSE),
    Template("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    Template("LicenseRef-All-Rights-Reserved", "All rights are reserved."),
    *_notice_templates(),
    *(
        Template(spdx_id, f"SPDX-License-Identifier: {spdx_id}{suffix}")
        for spdx_id in dict(_names())
        for suffix in (
            ("", "-only", "-or-later") if spdx_id in _GNU_LICENSES else ("",)
        )
    ),
    *_full_text_templates(),
)
