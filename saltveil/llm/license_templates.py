"""Standard texts and notices for common licenses, as published by their stewards."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A license text variant. A match must include the ``required`` words, which distinguish similar licenses."""

    license: str
    text: str
    required: str = ""


MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED
"AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT
HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution."""

BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies."""

MPL = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any
purpose, commercial or non-commercial, and by any means."""

GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
{name} Public License as published by the Free Software Foundation, either version {version} of the License, or (at your
option) any later version."""
GNU_NOTICE = "Licensed under the GNU {name} Public License, version {version}."
GNU_LICENSES = (
    ("GPL-2.0", "General", "2"),
    ("GPL-3.0", "General", "3"),
    ("LGPL-2.1", "Lesser General", "2.1"),
    ("LGPL-3.0", "Lesser General", "3"),
    ("AGPL-3.0", "Affero General", "3"),
)

CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

TEMPLATES = (
    Template("MIT", MIT),
    Template("MIT", "Released under the MIT License.", "MIT"),
    Template("MIT", "Licensed under the MIT License.", "MIT"),
    Template("Apache-2.0", APACHE, "Apache"),
    Template(
        "Apache-2.0", "Licensed under the Apache License, Version 2.0.", "Apache 2"
    ),
    Template("BSD-2-Clause", BSD),
    Template("BSD-3-Clause", f"{BSD} {BSD_THIRD_CLAUSE}", "endorse"),
    Template("ISC", ISC),
    Template("MPL-2.0", MPL, "Mozilla"),
    Template("Unlicense", UNLICENSE),
    Template("CC0-1.0", "CC0 1.0 Universal Public Domain Dedication", "CC0"),
    Template("All-Rights-Reserved", "All rights reserved."),
    *(
        Template(
            spdx_id,
            template.format(name=name, version=version),
            f"GNU {name} {version}",
        )
        for spdx_id, name, version in GNU_LICENSES
        for template in (GNU_HEADER, GNU_NOTICE)
    ),
    *(
        Template(
            f"CC-{code}-{version}",
            template.format(f"{name} {version}"),
            f"{name} {version}",
        )
        for code, title in CREATIVE_COMMONS.items()
        for version in ("3.0", "4.0")
        for template, name in (
            ("Licensed under CC {}.", code),
            ("Creative Commons {}", title),
        )
    ),
)
