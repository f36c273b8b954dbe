"""Known licence texts and notices, by SPDX identifier."""

_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE."""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies."""

_ISC_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS
OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER
TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

_BSD_GRANT = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution."""

_BSD_NAMES = """3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission."""

_BSD_WARRANTY = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE
FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER
CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY,
OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and
limitations under the License."""

#: Identifier, and a text that stands for the licence as a whole.
LICENCES: list[tuple[str, str]] = [
    ("MIT", f"MIT License\n\n{_MIT_GRANT}"),
    ("MIT", _MIT_GRANT),
    ("ISC", f"ISC License\n\n{_ISC_GRANT}\n\n{_ISC_WARRANTY}"),
    ("ISC", f"{_ISC_GRANT}\n\n{_ISC_WARRANTY}"),
    ("BSD-2-Clause", f"{_BSD_GRANT}\n\n{_BSD_WARRANTY}"),
    ("BSD-2-Clause", f"BSD 2-Clause License\n\n{_BSD_GRANT}\n\n{_BSD_WARRANTY}"),
    ("BSD-3-Clause", f"{_BSD_GRANT}\n\n{_BSD_NAMES}\n\n{_BSD_WARRANTY}"),
    ("BSD-3-Clause", f"BSD 3-Clause License\n\n{_BSD_GRANT}\n\n{_BSD_NAMES}\n\n{_BSD_WARRANTY}"),
    ("Apache-2.0", _APACHE_HEADER),
]

#: What notices call a licence, after "licensed under" or the like.
NAMES: dict[str, list[str]] = {
    "MIT": ["MIT License", "MIT", "Expat License"],
    "ISC": ["ISC License", "ISC"],
    "Apache-2.0": ["Apache License 2.0", "Apache 2.0 License", "Apache 2.0", "Apache Software License 2.0",
                   "Apache 2 License", "Apache License 2"],
    "BSD-2-Clause": ["BSD 2-Clause License", "BSD 2-Clause", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "BSD 3-Clause", "3-Clause BSD License", "New BSD License",
                     "Modified BSD License"],
    "MPL-1.1": ["Mozilla Public License 1.1", "MPL 1.1"],
    "MPL-2.0": ["Mozilla Public License 2.0", "MPL 2.0", "MPL 2.0 License"],
    "CC0-1.0": ["CC0 1.0", "CC0", "CC0 1.0 Universal", "Creative Commons Zero 1.0"],
    "Unlicense": ["Unlicense"],
}
for _id, _name, _versions in [("GPL", "General Public License", "1.0 2.0 3.0"), ("AGPL", "Affero General Public License", "3.0"),
                              ("LGPL", "Lesser General Public License", "2.1 3.0"),
                              ("LGPL", "Library General Public License", "2.0"),
                              ("GFDL", "Free Documentation License", "1.1 1.2 1.3")]:
    for _version in _versions.split():
        _short = _version.removesuffix(".0")
        NAMES.setdefault(f"{_id}-{_version}", []).extend(
            f"{name} {v}" for name in (f"GNU {_name}", _name, f"GNU {_id}", _id) for v in {_version, _short})
for _id, _name in [("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"),
                   ("BY-NC", "Attribution-NonCommercial"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                   ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")]:
    for _version, _form in [("2.0", "Generic"), ("2.5", "Generic"), ("3.0", "Unported"), ("4.0", "International")]:
        NAMES[f"CC-{_id}-{_version}"] = [f"{name} {_version}{form}{end}" for name in (
            f"CC {_id}", f"Creative Commons {_id}", f"Creative Commons {_name}", _name)
            for form in ("", f" {_form}") for end in ("", " License")]

LICENCES += [(identifier, f"Licensed under {name}") for identifier, names in NAMES.items() for name in names]
LICENCES += [(f"{name}{end}", f"SPDX-License-Identifier: {name}{end}") for name in NAMES
             for end in (("", "-only", "-or-later") if name[:3] in ("GPL", "AGP", "LGP", "GFD") else ("",))]

#: The notice that the GNU licences ask for at the head of each file.
LICENCES += [(f"{_id}-{_version}-or-later", f"""This {_work} is free software; you can redistribute it and/or modify it
under the terms of the GNU {_name} as published by the Free Software Foundation; either version {_form} of the
License, or (at your option) any later version.""")
             for _id, _name, _versions in [("GPL", "General Public License", ["2.0", "3.0"]),
                                           ("LGPL", "Lesser General Public License", ["2.1", "3.0"]),
                                           ("AGPL", "Affero General Public License", ["3.0"])]
             for _version in _versions for _form in {_version, _version.removesuffix(".0")}
             for _work in ("program", "library", "software", "file")]
