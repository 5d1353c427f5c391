"""Built-in license catalog: full texts of short licenses, digests of long ones, standard headers and notices."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

_MIT_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO
EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN
AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE
OR OTHER DEALINGS IN THE SOFTWARE."""

_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including
without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is furnished to do so"""

_MIT_TEXT = f"""{_MIT_GRANT}, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software.

{_MIT_DISCLAIMER}"""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted"""

_ISC_CONDITION = "provided that the above copyright notice and this permission notice appear in all copies"

_ISC_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE
LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM
LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING
OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the
following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution."""

_BSD_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR
A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY
DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO,
PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER
CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR
OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH
DAMAGE."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
in compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See
the License for the specific language governing permissions and limitations under the License."""

_GPL_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
General Public License as published by the Free Software Foundation, either version {} of the License, or (at
your option) any later version."""

_MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""

# Published text or standard header of each license, keyed by SPDX identifier.
LICENSE_TEXTS = {
    "0BSD": f"{_ISC_GRANT}.\n\n{_ISC_DISCLAIMER}",
    "Apache-2.0": _APACHE_HEADER,
    "BSD-2-Clause": f"{_BSD_CONDITIONS}\n\n{_BSD_DISCLAIMER}",
    "BSD-3-Clause": f"{_BSD_CONDITIONS}\n\n{_BSD_ENDORSEMENT}\n\n{_BSD_DISCLAIMER}",
    "GPL-2.0-or-later": _GPL_HEADER.format(2),
    "GPL-3.0-or-later": _GPL_HEADER.format(3),
    "ISC": f"{_ISC_GRANT}, {_ISC_CONDITION}.\n\n{_ISC_DISCLAIMER}",
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
    "MIT": _MIT_TEXT,
    "MIT-0": f"{_MIT_GRANT}.\n\n{_MIT_DISCLAIMER}",
    "MPL-2.0": _MPL_HEADER,
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}

# SHA-256 digest of the normalized published text of each long license. Licenses with an appendix after
# their terms are listed both with and without it.
LICENSE_DIGESTS = {
    "465c0b1710f277ed651a3b35aacd3e49cb686e679f396dd77faef754769697c8": "Apache-2.0",
    "108472c690cd6c30d0f89b9d8902ac6eae5a43c1cf01710dc5389b04dada733a": "Apache-2.0",
    "e1fa9a11cce5cc6214496f02833af373a6b77897fa3287b804c2488f505d058c": "Artistic-1.0-Perl",
    "6f3cace02a6df9041aef9c2a334279febd77e3401e7cdb9fb15084d084079567": "BSD-3-Clause",
    "982e930b05041091f8768f9064644a6f44c73c335d341fef43dacb909b81004a": "CC0-1.0",
    "a52ade75e42029c853f718f5ffdc321c3101f428e723035dd126c8c1248ca8f9": "GFDL-1.2-only",
    "45858bdb704677188cab58efff17aad91bb01b805d8084b20f2dadf451fa4103": "GFDL-1.3-only",
    "05459af5f64a384280be72d7b1570d260665b66e110084a4acf61936c781324e": "GPL-1.0-only",
    "a55397f8727ae7acc389584246534d95bed1ac7c8d39baeafa4eccdb4c20637b": "GPL-1.0-only",
    "b00706f3ea6a9085d444740db6d39d0eba74a563db26c578c18518349a18e1e8": "GPL-2.0-only",
    "f7eff6292492707fab3a3277d4686cf29741010e825652bc6290276be5f88017": "GPL-2.0-only",
    "e702d2d9d2b6909f3a884d2895ecd8ea2c6f4dc1914ef84b5587e3dd7857a9ed": "GPL-3.0-only",
    "7fcd902aa0da0d6989674f01ac9882fb3e8c4fe407ed1a8282b525465b261903": "GPL-3.0-only",
    "9c605ac1baafe7fecfa5992647a430501a3e1d758205af8d28443f7b487d6cd4": "LGPL-2.0-only",
    "8e47f47c0d29da672548a42b493f9daa7feda94b5e786242cf6886d175bd5674": "LGPL-2.0-only",
    "c3eb20dce867ac44c490f1c9e22a60be1d3e3d7a14e446559b536ed01e99edce": "LGPL-2.1-only",
    "0ee3efb78dfadae0e3b326d8c0d94336441c1fe32fbd6fbdbc4e4e87750bb6d9": "LGPL-2.1-only",
    "a998df015deafedebb3ccb9677c0a7656a455b5b9aac95fb4356cdc13ef54d98": "LGPL-3.0-only",
    "b93b0c0e747a55b6c1ab43b8c5039bcd075e9f574ef6abd2fa9af5b27ad02fa8": "MPL-1.1",
    "86def89f6c27e0d338c450dcb879a9cb010f8115eadfcaf3b374f338af6f9723": "MPL-2.0",
}

# Common names of unversioned licenses.
_LICENSE_ALIASES = {
    "BSD-2-Clause": (
        "BSD 2-Clause License",
        "2-Clause BSD License",
        "Simplified BSD License",
    ),
    "BSD-3-Clause": ("BSD 3-Clause License", "3-Clause BSD License", "New BSD License"),
    "ISC": ("ISC License",),
    "MIT": ("MIT License", "MIT License (MIT)"),
}

# Full name and versions of each license family.
_LICENSE_FAMILIES = {
    "AGPL": ("GNU Affero General Public License", ("3.0",)),
    "Apache": ("Apache License", ("1.1", "2.0")),
    "CC0": ("Creative Commons Zero", ("1.0",)),
    "EPL": ("Eclipse Public License", ("1.0", "2.0")),
    "GFDL": ("GNU Free Documentation License", ("1.2", "1.3")),
    "GPL": ("GNU General Public License", ("2.0", "3.0")),
    "LGPL": ("GNU Lesser General Public License", ("2.1", "3.0")),
    "MPL": ("Mozilla Public License", ("1.1", "2.0")),
    "CC-BY": ("Creative Commons Attribution", ("3.0", "4.0")),
    "CC-BY-NC": ("Creative Commons Attribution-NonCommercial", ("3.0", "4.0")),
    "CC-BY-NC-ND": (
        "Creative Commons Attribution-NonCommercial-NoDerivatives",
        ("3.0", "4.0"),
    ),
    "CC-BY-NC-SA": (
        "Creative Commons Attribution-NonCommercial-ShareAlike",
        ("3.0", "4.0"),
    ),
    "CC-BY-ND": ("Creative Commons Attribution-NoDerivatives", ("3.0", "4.0")),
    "CC-BY-SA": ("Creative Commons Attribution-ShareAlike", ("3.0", "4.0")),
}

# Phrases that mark the start of a license text or notice after a copyright statement.
LICENSE_START_PHRASES = (
    "distributed under",
    "everyone is permitted",
    "licenced under",
    "licensed under",
    "permission is",
    "permission to",
    "redistribution and",
    "released under",
    "spdx-license-identifier",
    "this is free",
    "this program is",
    "this project is",
    "this software is",
    "this source code",
    "this work is",
)

# A notice is one of these prefixes followed by a license identifier or name.
NOTICE_PREFIXES = tuple(
    " ".join(parts)
    for parts in product(
        ("", "This work is", "This project is", "This software is"),
        ("licensed under", "released under", "distributed under"),
        ("", "the", "the terms of the"),
    )
)


def iter_entries() -> Iterator[dict[str, object]]:
    """Yield each SPDX ``license_id`` with its ``names`` for use in notices and its other text variants (``wordings``)."""
    names_by_id = _names()
    for license_id in sorted({*LICENSE_TEXTS, *names_by_id}):
        aliases = names_by_id.get(license_id, ())
        titles = [
            f"{article} {name}"
            for name in aliases
            if "License" in name
            for article in ("", "The")
        ]
        texts = (
            [f"{title}\n{LICENSE_TEXTS[license_id]}" for title in ("", *titles)]
            if license_id in LICENSE_TEXTS
            else []
        )
        variants = [f"SPDX-License-Identifier: {license_id}", *titles, *texts]
        yield {
            "license_id": license_id,
            "names": [license_id, *aliases],
            "wordings": variants,
        }


def _names() -> dict[str, tuple[str, ...]]:
    names_by_id = dict(_LICENSE_ALIASES)
    for family, (full_name, versions) in _LICENSE_FAMILIES.items():
        for version in versions:
            version_forms = dict.fromkeys((version, version.removesuffix(".0")))
            aliases = tuple(
                map(
                    " ".join,
                    product((family, full_name), ("", "v", "version"), version_forms),
                )
            )
            if full_name.startswith("GNU"):
                names_by_id[f"{family}-{version}-only"] = aliases
                names_by_id[f"{family}-{version}-or-later"] = tuple(
                    f"{name} or later" for name in aliases
                )
            elif family.startswith("CC-"):
                official_name = f"{full_name} {version} International License"
                names_by_id[f"{family}-{version}"] = (
                    *aliases,
                    official_name,
                    f"a {official_name}",
                )
            else:
                names_by_id[f"{family}-{version}"] = aliases
    return names_by_id
