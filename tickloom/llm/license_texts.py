"""Text templates for common licenses and license notices, keyed by SPDX identifier.

Words in braces distinguish a license from similar ones and are required for a match.
"""

from collections.abc import Iterator

# Common names for each license.
_NAMES = {
    "AGPL-3.0": ["the GNU {Affero} General Public License, version {3}"],
    "Apache-2.0": ["the {Apache} License, Version {2}.0", "the {Apache 2}.0 License"],
    "BSD-2-Clause": ["the {BSD 2}-Clause License"],
    "BSD-3-Clause": ["the {BSD 3}-Clause License"],
    "CC-BY-4.0": [
        "{CC BY 4}.0",
        "a Creative {Commons Attribution 4}.0 International License",
    ],
    "CC-BY-NC-4.0": [
        "{CC BY-NC 4}.0",
        "a Creative {Commons Attribution-NonCommercial 4}.0 International License",
    ],
    "CC-BY-NC-ND-4.0": [
        "{CC BY-NC-ND 4}.0",
        "a Creative {Commons Attribution-NonCommercial-NoDerivatives 4}.0 International License",
    ],
    "CC-BY-NC-SA-4.0": [
        "{CC BY-NC-SA 4}.0",
        "a Creative {Commons Attribution-NonCommercial-ShareAlike 4}.0 International License",
    ],
    "CC-BY-ND-4.0": [
        "{CC BY-ND 4}.0",
        "a Creative {Commons Attribution-NoDerivatives 4}.0 International License",
    ],
    "CC-BY-SA-4.0": [
        "{CC BY-SA 4}.0",
        "a Creative {Commons Attribution-ShareAlike 4}.0 International License",
    ],
    "CC0-1.0": ["{CC0} 1.0 Universal"],
    "GPL-2.0": ["the {GNU General} Public License, version {2}"],
    "GPL-3.0": ["the {GNU General} Public License, version {3}"],
    "ISC": ["the {ISC} License"],
    "LGPL-2.1": ["the GNU {Lesser} General Public License, version {2.1}"],
    "LGPL-3.0": ["the GNU {Lesser} General Public License, version {3}"],
    "MIT": ["the {MIT License}"],
    "MPL-2.0": ["the {Mozilla} Public License, version {2}.0"],
}
_NOTICE_PREFIXES = ("Licensed {under}", "Released {under}", "Distributed {under}")
# Titles of full license texts, which often appear without an accompanying license notice.
_TITLES = {
    "AGPL-3.0": "GNU {Affero} General Public License Version {3}, 19 November {2007}",
    "Apache-2.0": "{Apache} License Version {2}.0, January {2004}",
    "BSL-1.0": "{Boost} Software License - Version {1}.0 - August 17th, {2003}",
    "CC0-1.0": "Creative {Commons} Legal Code {CC0} 1.0 Universal",
    "EPL-1.0": "{Eclipse} Public {License} - v {1.0}",
    "EPL-2.0": "{Eclipse} Public {License} - v {2.0}",
    "GFDL-1.2": "GNU Free {Documentation} License Version 1.2, November {2002}",
    "GFDL-1.3": "GNU Free {Documentation} License Version 1.3, 3 November {2008}",
    "GPL-1.0": "{GNU General} Public License Version {1}, February {1989}",
    "GPL-2.0": "{GNU General} Public License Version {2}, June {1991}",
    "GPL-3.0": "{GNU General} Public License Version {3}, 29 June {2007}",
    "LGPL-2.0": "GNU {Library} General Public License Version {2}, June {1991}",
    "LGPL-2.1": "GNU {Lesser} General Public License Version {2.1}, February {1999}",
    "LGPL-3.0": "GNU {Lesser} General Public License Version {3}, 29 June {2007}",
    "MPL-1.1": "{Mozilla} Public {License} Version {1.1} {1. Definitions}",
}

_MIT = """
{Permission} is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
{sublicense}, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions: The above copyright notice and this
permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
{fee} is hereby granted, provided that the above copyright notice and this permission notice
{appear} in all copies.
"""
_ZERO_CLAUSE_BSD = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
{fee} is hereby {granted}. THE SOFTWARE IS PROVIDED "{AS IS}"
"""
_APACHE = """
Licensed under the {Apache} License, Version 2.0 (the "License"); you may not use this file except
in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License.
"""
_BSD = """
Redistribution and use in source and {binary} forms, with or without modification, are permitted
provided that the following conditions are met: Redistributions of source code must {retain} the
above copyright notice, this list of conditions and the following disclaimer. Redistributions in
binary form must {reproduce} the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""
_BSD_THIRD_CLAUSE = """
Neither the name of the copyright holder nor the names of its contributors may be used to {endorse}
or promote products derived from this software without specific prior written permission.
"""
_GNU = """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU
%s Public License as published by the Free Software Foundation, either version {%s} of the License,
or (at your option) any later version.
"""
_MOZILLA = """
This Source Code Form is subject to the terms of the {Mozilla} Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""
_LICENSE_TEXTS = {
    "0BSD": _ZERO_CLAUSE_BSD,
    "AGPL-3.0": _GNU % ("{Affero} General", "3"),
    "Apache-2.0": _APACHE,
    "BSD-2-Clause": _BSD,
    "BSD-3-Clause": _BSD + _BSD_THIRD_CLAUSE,
    "GPL-2.0": _GNU % ("{General}", "2"),
    "GPL-3.0": _GNU % ("{General}", "3"),
    "ISC": _ISC,
    "LGPL-2.0": _GNU % ("{Library} General", "2"),
    "LGPL-2.1": _GNU % ("{Lesser} General", "2.1"),
    "LGPL-3.0": _GNU % ("{Lesser} General", "3"),
    "LicenseRef-All-Rights-Reserved": "{All rights reserved}",
    "MIT": _MIT,
    "MPL-2.0": _MOZILLA,
    "Unlicense": "This is free and {unencumbered} software released into the {public domain}.",
}


def common_templates() -> Iterator[tuple[str, str]]:
    """Yield (license id, template) pairs for license texts, titles, SPDX tags, URLs and notices."""
    yield from _LICENSE_TEXTS.items()
    yield from _TITLES.items()
    for license_id in _LICENSE_TEXTS | _TITLES | _NAMES:
        yield license_id, f"{{SPDX-License-Identifier: {license_id}}}"
        if license_id.startswith("CC-"):
            yield license_id, f"{{creativecommons.org/licenses/{license_id.removeprefix('CC-')}}}"
    for license_id, names in _NAMES.items():
        for name in names:
            for prefix in _NOTICE_PREFIXES:
                yield license_id, f"{prefix} {name}"
