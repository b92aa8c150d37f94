"""Templates for common public licences and notices, written in ``template_automaton`` markup."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """A licence template. ``kind`` is ``mention``, ``notice`` or ``text`` (the full licence)."""

    label: str
    kind: str
    markup: str


def _optional(markup: str) -> str:
    return f"<<beginOptional>>{markup}<<endOptional>>"


def _either(*alternatives: str) -> str:
    return f'<<var;name="wording";match="{"|".join(alternatives)}">>'


_NAME = '<<var;name="name";match=".{1,80}">>'
_BULLET = '<<var;name="bullet";match=".{0,3}">>'
_COPYRIGHT = _optional('Copyright <<var;name="holder";match=".{1,160}">>')
_SUBJECT = _optional(
    f"This {_either('work', 'file', 'program', 'project', 'software')} is"
)
_GRANTED = (
    f"{_SUBJECT} {_either('licensed', 'released', 'distributed', 'available')} under"
)
_THE = _optional(_either("the", "a", "the terms of the"))

_MIT = f"""{_COPYRIGHT}
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice {_optional("(including the next paragraph)")}
shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL {_NAME} BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY,
WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE
SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = f"""{_COPYRIGHT}
Permission to use, copy, modify, and{_optional("/or")} distribute this software for any purpose with
or without fee is hereby granted, provided that the above copyright notice and this permission
notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND {_NAME} DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL {_NAME} BE LIABLE
FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM
LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION,
ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

_BSD_TERMS = f"""{_COPYRIGHT}
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
{_BULLET} Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer.
{_BULLET} Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""

_BSD_ENDORSEMENT = f"""
{_BULLET} Neither the name of {_NAME} nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission."""

_BSD_DISCLAIMER = f"""
THIS SOFTWARE IS PROVIDED BY {_NAME} "AS IS" AND ANY {_either("EXPRESS", "EXPRESSED")} OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR
A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL {_NAME} BE LIABLE FOR ANY DIRECT, INDIRECT,
INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT
OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER
CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING
NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE
POSSIBILITY OF SUCH DAMAGE."""

_APACHE_HEADER = f"""(the "License"); you may not use this file except in compliance with the
License. You may obtain a copy of the License at {_NAME}
Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License."""

_APACHE = f"""{_GRANTED} {_THE} Apache License, {_optional("Version")} 2.0
{_optional(_APACHE_HEADER)}"""
_MOZILLA = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
_UNLICENSE = "This is free and unencumbered software released into the public domain."


def _build_gnu_template(label: str, family: str, version: str) -> Template:
    header = "redistribute it and/or modify it"
    verbs = _either("licensed", "released", "distributed", "available", header)
    publisher = _optional("as published by the Free Software Foundation")
    or_later_clause = _optional("of the License, or (at your option) any later version")
    version_tokens = version.replace(".", " ")
    markup = f"""{_SUBJECT} {verbs} under {_THE} GNU {family} General Public License {publisher}
        {_optional("either")} {_either(f"version {version_tokens}", f"v{version_tokens}")} {or_later_clause}"""
    return Template(label, "notice", markup)


def _build_creative_commons_template(code: str, version: str) -> Template:
    names = {
        "by": "Attribution",
        "nc": "NonCommercial",
        "nd": "NoDerivatives",
        "sa": "ShareAlike",
    }
    full_name = "-".join(names[part] for part in code.split("-"))
    name = _either(f"CC {code}", f"Creative Commons {full_name}")
    markup = f"{_optional(f'{_GRANTED} {_THE}')} {name} {version} {_optional('International')}"
    return Template(f"cc-{code}-{version}", "notice", markup)


MENTIONS = (
    Template("mit", "mention", "MIT License"),
    Template("apache", "mention", "Apache License"),
    Template("gpl", "mention", "General Public License"),
)

TEMPLATES = (
    *MENTIONS,
    Template("mit", "text", _MIT),
    Template("isc", "text", _ISC),
    Template("bsd-2-clause", "text", _BSD_TERMS + _BSD_DISCLAIMER),
    Template("bsd-3-clause", "text", _BSD_TERMS + _BSD_ENDORSEMENT + _BSD_DISCLAIMER),
    Template("mit", "notice", f"{_GRANTED} {_THE} MIT {_either('License', 'Licence')}"),
    Template("apache-2.0", "notice", _APACHE),
    Template("mpl-2.0", "notice", _MOZILLA),
    Template("unlicense", "notice", _UNLICENSE),
    Template("cc0-1.0", "notice", f"CC0 1.0 {_optional('Universal')}"),
    Template("all-rights-reserved", "notice", f"{_COPYRIGHT} All rights reserved."),
    _build_gnu_template("gpl-2.0", "", "2"),
    _build_gnu_template("gpl-3.0", "", "3"),
    _build_gnu_template("lgpl-2.1", "Lesser", "2.1"),
    _build_gnu_template("lgpl-3.0", "Lesser", "3"),
    _build_gnu_template("agpl-3.0", "Affero", "3"),
    *(
        _build_creative_commons_template(code, version)
        for code in ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd")
        for version in ("3.0", "4.0")
    ),
)
