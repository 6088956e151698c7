"""Templates for the published text of common licenses and their notices, written in the ``markup`` syntax."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """A ``markup`` pattern and the ``label`` for its matches. ``kind`` is "mention", "notice" or "text" (full text)."""

    label: str
    markup: str
    kind: str = "text"


def _optional(text: str) -> str:
    return f"<<beginOptional>>{text}<<endOptional>>"


def _one_of(*alternatives: str) -> str:
    return '<<var;match="{}">>'.format("|".join(alternatives).replace(".", r"\."))


def _wildcard(name: str) -> str:
    return f'<<var;name="{name}";match=".+">>'


# License names on their own, matched anywhere in the text.
MENTION_TEMPLATES = (
    LicenseTemplate("gpl", "GNU General Public License", "mention"),
    LicenseTemplate("apache", "Apache License", "mention"),
    LicenseTemplate("cc-by", "CC BY", "mention"),
    LicenseTemplate("mit", "MIT License", "mention"),
)

_COPYRIGHT = _optional(
    f"Copyright {_one_of('c', '©', '')} {_wildcard('copyright')} {_optional('All rights reserved.')}"
)
_GRANT_VERBS = _one_of("licensed", "released", "distributed", "published", "available")
_LICENSED_UNDER = (
    f"{_GRANT_VERBS} under {_optional('the terms of')} {_one_of('the', 'a', 'an', '')}"
)

_GNU_LICENSES = {
    "gpl-2.0": ("GNU General Public License", "2"),
    "gpl-3.0": ("GNU General Public License", "3"),
    "lgpl-2.1": ("GNU Lesser General Public License", "2.1"),
    "lgpl-3.0": ("GNU Lesser General Public License", "3"),
    "agpl-3.0": ("GNU Affero General Public License", "3"),
}

# Creative Commons license conditions, mapped from abbreviation to full name.
_CREATIVE_COMMONS = {
    "by": "Attribution",
    "by-sa": "Attribution-ShareAlike",
    "by-nd": "Attribution-NoDerivatives",
    "by-nc": "Attribution-NonCommercial",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}


def _gnu_notice(name: str, version: str) -> str:
    return f"""
        <<beginOptional>>This {_one_of("program", "library")} is free software: you can redistribute it and/or
        modify it<<endOptional>>
        {_optional(_GRANT_VERBS)} under {_optional("the terms of")} the {name}
        {_optional("as published by the Free Software Foundation,")} {_optional("either")}
        {_one_of(f"version {version}", f"v{version}")} {_optional("of the License,")}
        <<var;name="later";match="or at your option any later version|or any later version|or later|">>"""


def _creative_commons_notice(conditions: str, name: str) -> str:
    name_markup = _one_of(f"CC {conditions}", f"Creative Commons {name}")
    return rf'{_optional(_LICENSED_UNDER)} {name_markup} <<var;name="version";match="1\.0|2\.0|2\.5|3\.0|4\.0">>'


# Notices that declare which license applies to a work.
NOTICE_TEMPLATES = (
    LicenseTemplate(
        "mit", f"{_LICENSED_UNDER} MIT {_one_of('License', 'Licence')}", "notice"
    ),
    LicenseTemplate(
        "apache-2.0",
        f"""{_COPYRIGHT} {_LICENSED_UNDER} Apache License, {_optional("Version")} 2.0
        <<beginOptional>>(the "License"); you may not use this file except in compliance with the License. You may
        obtain a copy of the License at {_one_of("http", "https")}://www.apache.org/licenses/LICENSE-2.0<<endOptional>>
        <<beginOptional>>Unless required by applicable law or agreed to in writing, software distributed under the
        License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
        implied. See the License for the specific language governing permissions and limitations under the
        License.<<endOptional>>""",
        "notice",
    ),
    LicenseTemplate(
        "mpl-2.0",
        f"""This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
        <<beginOptional>>If a copy of the MPL was not distributed with this file, You can obtain one at
        {_one_of("http", "https")}://mozilla.org/MPL/2.0/.<<endOptional>>""",
        "notice",
    ),
    *(
        LicenseTemplate(label, _gnu_notice(*name_and_version), "notice")
        for label, name_and_version in _GNU_LICENSES.items()
    ),
    *(
        LicenseTemplate(
            f"cc-{conditions}", _creative_commons_notice(conditions, name), "notice"
        )
        for conditions, name in _CREATIVE_COMMONS.items()
    ),
    LicenseTemplate(
        "cc0-1.0",
        f"{_optional(_LICENSED_UNDER)} CC0 1.0 {_optional('Universal')}",
        "notice",
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
        "notice",
    ),
    LicenseTemplate("all-rights-reserved", "All rights reserved.", "notice"),
)

_BSD_CONDITIONS = f"""
    {_COPYRIGHT} Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met:
    {_optional("1.")} Redistributions of source code must retain the above copyright notice, this list of conditions
    and the following disclaimer.
    {_optional("2.")} Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided with the
    distribution."""
_BSD_ENDORSEMENT = f"""
    {_optional("3.")} Neither the name of {_wildcard("organization")} nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written permission."""
_BSD_DISCLAIMER = f"""
    THIS SOFTWARE IS PROVIDED BY {_wildcard("provider")} "AS IS" AND ANY {_one_of("EXPRESS", "EXPRESSED")} OR IMPLIED
    WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR
    PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL {_wildcard("liable")} BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
    SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
    SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
    WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE
    USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

# Licenses short enough to include in full.
FULL_TEXT_TEMPLATES = (
    LicenseTemplate(
        "mit",
        f"""{_optional("MIT License")} {_COPYRIGHT}
        Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software, and to permit persons to whom the Software is furnished to do so, subject to the following
        conditions:
        The above copyright notice and this permission notice {_optional("(including the next paragraph)")} shall be
        included in all copies or substantial portions of the Software.
        THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED
        TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL
        {_wildcard("liable")} BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT
        OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
        SOFTWARE.""",
    ),
    LicenseTemplate(
        "isc",
        f"""{_optional("ISC License")} {_COPYRIGHT}
        Permission to use, copy, modify, {_one_of("and", "and/or")} distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission notice appear in
        all copies.
        THE SOFTWARE IS PROVIDED "AS IS" AND {_wildcard("provider")} {_one_of("DISCLAIMS", "DISCLAIM")} ALL WARRANTIES WITH
        REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL
        {_wildcard("liable")} BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
        WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER
        TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.""",
    ),
    LicenseTemplate("bsd-2-clause", _BSD_CONDITIONS + _BSD_DISCLAIMER),
    LicenseTemplate(
        "bsd-3-clause", _BSD_CONDITIONS + _BSD_ENDORSEMENT + _BSD_DISCLAIMER
    ),
)

TEMPLATES = MENTION_TEMPLATES + NOTICE_TEMPLATES + FULL_TEXT_TEMPLATES
