"""Texts of common licences, and the names by which one-line notices call them.

Every file of ``licence_files`` is the full text of the licence it is named by.
"""

from __future__ import annotations

from pathlib import Path

MIT = """\
Permission is hereby granted, free of charge, to any person obtaining a copy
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

ISC = """\
Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM
LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR
OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""

BSD_2 = """\
Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation
and/or other materials provided with the distribution.

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE
FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER
CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY,
OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

BSD_3 = BSD_2.replace("\n\nTHIS SOFTWARE", """

3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without
specific prior written permission.

THIS SOFTWARE""")

_SHORT = (
    ("MIT", "MIT License", MIT), ("MIT", "The MIT License", MIT), ("MIT", "The MIT License (MIT)", MIT), ("ISC", "ISC License", ISC),
    ("BSD-2-Clause", "BSD 2-Clause License", BSD_2), ("BSD-3-Clause", "BSD 3-Clause License", BSD_3),
)
_BSD_POINTS = ("1. ", "2. ", "3. ")

#: What may follow "licensed under (the terms of) (the)", with or without "license" behind it.
NAMES = {
    "MIT": ("MIT", "MIT License (MIT)", "Expat"),
    "ISC": ("ISC",),
    "BSD-2-Clause": ("BSD-2-Clause", "BSD 2-Clause", "2-Clause BSD", "Simplified BSD"),
    "BSD-3-Clause": ("BSD-3-Clause", "BSD 3-Clause", "3-Clause BSD", "New BSD", "Modified BSD"),
    "Apache-2.0": ("Apache-2.0", "Apache 2", "Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache v2.0",
                   "Apache Software License, Version 2.0", "Apache Software License 2.0"),
    "MPL-1.1": ("MPL-1.1", "Mozilla Public License, Version 1.1", "Mozilla Public License 1.1"),
    "MPL-2.0": ("MPL-2.0", "MPL 2", "Mozilla Public License, v. 2.0", "Mozilla Public License, Version 2.0", "Mozilla Public License 2.0",
                "Mozilla Public License v2.0"),
    "BSL-1.0": ("BSL-1.0", "Boost Software License, Version 1.0", "Boost Software License 1.0"),
    "Zlib": ("Zlib",),
    "Unlicense": ("Unlicense",),
    "CC0-1.0": ("CC0", "CC0-1.0", "CC0 1.0 Universal", "Creative Commons Zero v1.0 Universal"),
}
for _short, _long, _versions in (("GPL", "General Public", ("2.0", "3.0")), ("LGPL", "Lesser General Public", ("2.1", "3.0")),
                                 ("AGPL", "Affero General Public", ("3.0",))):
    for _full in _versions:
        NAMES[f"{_short}-{_full}"] = tuple(
            name + more for v in {_full, _full.removesuffix(".0")} for more in ("", " only", " or later", " or any later version", "+")
            for name in (f"{_short}-{v}", f"{_short}v{v}", f"{_short} v{v}", f"{_short} version {v}", f"GNU {_short} {v}", f"GNU {_short}v{v}",
                         f"GNU {_short} v{v}", f"GNU {_short} version {v}", f"GNU {_long} License {v}", f"GNU {_long} License v{v}",
                         f"GNU {_long} License, version {v}"))
for _short, _long in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
                      ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                      ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")):
    for _full in ("3.0", "4.0"):
        NAMES[f"CC-{_short}-{_full}"] = tuple(name + more for more in ("", " International", " Unported") for name in (
            f"CC {_short} {_full}", f"Creative Commons {_short} {_full}", f"Creative Commons {_long} {_full}"))

#: Rights notices, which may also stand inside a licence text without changing it.
RIGHTS = ("All rights reserved", "Alle Rechte vorbehalten", "Tous droits réservés", "Todos los derechos reservados",
          "Tutti i diritti riservati", "Todos os direitos reservados")


def known_texts() -> list[tuple[str, str]]:
    """(licence, text) of every known full text, notice and rights notice."""
    found = [(name, head + text) for name, title, text in _SHORT for head in ("", title + "\n\n")]
    for name, text in [x for x in found if x[0].startswith("BSD")]:
        for point in _BSD_POINTS:
            text = text.replace("\n" + point, "\n* ")
        found.append((name, text))
    for path in sorted((Path(__file__).parent / "licence_files").glob("*.txt")):
        text = path.read_text(encoding="utf-8")
        terms, end, appendix = text.partition("END OF TERMS AND CONDITIONS")
        unnamed = "\n".join(line for line in text.split("\n") if "Copyright [yyyy]" not in line)
        found += [(path.stem, t) for t in {text, unnamed, terms, terms + end}]
    found += [(licence, f"Licensed under {name}{tail}") for licence, names in NAMES.items() for name in names for tail in ("", " License")]
    return found + [("All-rights-reserved", text) for text in RIGHTS]
