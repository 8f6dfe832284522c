"""Text templates for detecting common licences, keyed by SPDX identifier.

Each licence has its usual one-line notices and, where available, its standard header or the
operative part of its text.
"""


def _build_notices(*names: str) -> list[str]:
    prefixes = (
        "licensed under",
        "released under",
        "this work is licensed under",
        "SPDX-License-Identifier:",
    )
    return [f"{prefix} {name}" for name in names for prefix in prefixes]


def _gnu_templates(variant: str, spdx_id: str, version: str) -> list[str]:
    name = f"GNU {variant} Public License"
    header = f"""This program is free software: you can redistribute it and/or modify it under the terms of the
        {name} as published by the Free Software Foundation, either version {version} of the License, or (at
        your option) any later version."""
    return [
        header,
        f"{name} Version {version}",
        *_build_notices(f"the {name}, version {version}", spdx_id),
    ]


def _creative_commons_templates(code: str, terms: str) -> dict[str, list[str]]:
    templates = {}
    for version, jurisdiction in (("3.0", "Unported"), ("4.0", "International")):
        versioned_terms = (
            terms.replace("NoDerivatives", "NoDerivs") if version == "3.0" else terms
        )
        name = f"Creative Commons {versioned_terms} {version} {jurisdiction}"
        notices = _build_notices(f"CC {code} {version}", f"a {name} License")
        templates[f"CC-{code}-{version}"] = [f"{name} Public License", *notices]
    return templates


MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
    associated documentation files (the "Software"), to deal in the Software without restriction, including
    without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
    copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
    following conditions: The above copyright notice and this permission notice shall be included in all copies
    or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND,
    EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR
    PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
    DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
    CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
    compliance with the License. You may obtain a copy of the License at
    http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing,
    software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS
    OF ANY KIND, either express or implied. See the License for the specific language governing permissions and
    limitations under the License."""

APACHE_GRANT = """Grant of Copyright License. Subject to the terms and conditions of this License, each Contributor
    hereby grants to You a perpetual, worldwide, non-exclusive, no-charge, royalty-free, irrevocable copyright
    license to reproduce, prepare Derivative Works of, publicly display, publicly perform, sublicense, and
    distribute the Work and such Derivative Works in Source or Object form."""

BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: Redistributions of source code must retain the above
    copyright notice, this list of conditions and the following disclaimer. Redistributions in binary form must
    reproduce the above copyright notice, this list of conditions and the following disclaimer in the
    documentation and/or other materials provided with the distribution."""

BSD_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written permission."""

BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
    IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR
    A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY
    DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO,
    PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER
    CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE
    OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH
    DAMAGE."""

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
    hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""

MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
    MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""

UNLICENSE_TEXT = """This is free and unencumbered software released into the public domain. Anyone is free to copy,
    modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled
    binary, for any purpose, commercial or non-commercial, and by any means."""

PROPRIETARY_LICENSE = "LicenseRef-Proprietary"

TEMPLATES = {
    "AGPL-3.0": _gnu_templates("Affero General", "AGPL-3.0", "3"),
    "Apache-2.0": [
        APACHE_HEADER,
        APACHE_GRANT,
        *_build_notices("the Apache License, Version 2.0", "Apache-2.0"),
    ],
    "BSD-2-Clause": [
        f"{BSD_CONDITIONS} {BSD_DISCLAIMER}",
        *_build_notices("the BSD 2-Clause License", "BSD-2-Clause"),
    ],
    "BSD-3-Clause": [
        f"{BSD_CONDITIONS} {BSD_ENDORSEMENT} {BSD_DISCLAIMER}",
        *_build_notices("the BSD 3-Clause License", "BSD-3-Clause"),
    ],
    "BUSL-1.1": _build_notices("the Business Source License 1.1", "BUSL-1.1"),
    **_creative_commons_templates("BY", "Attribution"),
    **_creative_commons_templates("BY-NC", "Attribution-NonCommercial"),
    **_creative_commons_templates(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"
    ),
    **_creative_commons_templates("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    **_creative_commons_templates("BY-ND", "Attribution-NoDerivatives"),
    **_creative_commons_templates("BY-SA", "Attribution-ShareAlike"),
    "CC0-1.0": ["CC0 1.0 Universal", *_build_notices("CC0-1.0")],
    "EPL-2.0": _build_notices("the Eclipse Public License 2.0", "EPL-2.0"),
    "GPL-2.0": _gnu_templates("General", "GPL-2.0", "2"),
    "GPL-3.0": _gnu_templates("General", "GPL-3.0", "3"),
    "ISC": [ISC, *_build_notices("the ISC License", "ISC")],
    "LGPL-2.1": _gnu_templates("Lesser General", "LGPL-2.1", "2.1"),
    "LGPL-3.0": _gnu_templates("Lesser General", "LGPL-3.0", "3"),
    PROPRIETARY_LICENSE: ["All rights reserved."],
    "MIT": [MIT, *_build_notices("the MIT License", "MIT")],
    "MPL-2.0": [
        MPL_HEADER,
        *_build_notices("the Mozilla Public License, Version 2.0", "MPL-2.0"),
    ],
    "SSPL-1.0": _build_notices("the Server Side Public License, version 1", "SSPL-1.0"),
    "Unlicense": [UNLICENSE_TEXT, *_build_notices("the Unlicense")],
}
