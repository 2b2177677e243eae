"""Licence texts, standard headers and common notices by licence; texts of many pages stand with their opening lines."""

from __future__ import annotations

WARRANTY = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED.
IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS;
OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING
NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and
the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution."""
ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission."""


def _gnu_header(name: str, terms: str) -> str:
    return f"""This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published by
the Free Software Foundation, {terms}. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;
without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more details."""


def _gnu_opening(name: str, version: str, years: str) -> str:
    return f"""GNU {name} {version} Copyright (C) {years} Free Software Foundation, Inc. Everyone is permitted to copy and distribute
verbatim copies of this license document, but changing it is not allowed."""


def _later(version: str) -> str:
    return f"either version {version} of the License, or (at your option) any later version"


TEMPLATES = {
    "AGPL-3.0": ["This work is licensed under the GNU Affero General Public License, version 3.",
                 _gnu_header("Affero General Public License", _later("3")),
                 _gnu_opening("Affero General Public License", "Version 3, 19 November 2007", "2007")],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.",
                   """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
                   the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by
                   applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS,
                   WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language
                   governing permissions and limitations under the License.""",
                   """Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE,
                   REPRODUCTION, AND DISTRIBUTION"""],
    "BSD-2-Clause": [f"{CONDITIONS} {WARRANTY}"],
    "BSD-3-Clause": ["Use of this source code is governed by a BSD-style license.", f"{CONDITIONS} {ENDORSEMENT} {WARRANTY}"],
    "CC-BY-4.0": ["This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0."],
    "CC0-1.0": ["To the extent possible under law, the author has waived all copyright and related rights to this work."],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2.",
                _gnu_header("General Public License", _later("2")),
                _gnu_opening("General Public License", "Version 2, June 1991", "1989, 1991")],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.",
                _gnu_header("General Public License", _later("3")),
                _gnu_opening("General Public License", "Version 3, 29 June 2007", "2007")],
    "LGPL-2.1": [_gnu_header("Lesser General Public License", _later("2.1")),
                 _gnu_opening("Lesser General Public License", "Version 2.1, February 1999", "1991, 1999")],
    "LGPL-3.0": ["This work is licensed under the GNU Lesser General Public License, version 3.",
                 _gnu_header("Lesser General Public License", _later("3")),
                 _gnu_opening("Lesser General Public License", "Version 3, 29 June 2007", "2007")],
    "MIT": ["Released under the MIT License.",
            """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation
            files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy,
            modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software
            is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice shall be
            included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY
            KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
            NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY,
            WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR
            OTHER DEALINGS IN THE SOFTWARE."""],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
                """Mozilla Public License Version 2.0 1. Definitions 1.1. "Contributor" means each individual or legal entity that creates,
                contributes to the creation of, or owns Covered Software."""],
    "Proprietary": ["All rights reserved."],
}
