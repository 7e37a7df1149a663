"""Standard notices for common licenses, keyed by SPDX identifier and used as scanning templates."""

from __future__ import annotations

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

_BSD_CLAUSES = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted"
    " provided that the following conditions are met: Redistributions of source code must retain"
    " the above copyright notice, this list of conditions and the following disclaimer."
    " Redistributions in binary form must reproduce the above copyright notice, this list of"
    " conditions and the following disclaimer in the documentation and/or other materials provided"
    " with the distribution."
)
_BSD_NO_ENDORSEMENT = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to"
    " endorse or promote products derived from this software without specific prior written"
    " permission."
)
_BSD_DISCLAIMER = (
    "This software is provided by the copyright holders and contributors as is and any express or"
    " implied warranties, including, but not limited to, the implied warranties of merchantability"
    " and fitness for a particular purpose are disclaimed. In no event shall the copyright holder"
    " or contributors be liable for any direct, indirect, incidental, special, exemplary, or"
    " consequential damages (including, but not limited to, procurement of substitute goods or"
    " services; loss of use, data, or profits; or business interruption) however caused and on any"
    " theory of liability, whether in contract, strict liability, or tort (including negligence or"
    " otherwise) arising in any way out of the use of this software, even if advised of the"
    " possibility of such damage."
)
_MIT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
    " and associated documentation files (the Software), to deal in the Software without"
    " restriction, including without limitation the rights to use, copy, modify, merge, publish,"
    " distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the"
    " Software is furnished to do so, subject to the following conditions: The above copyright"
    " notice and this permission notice shall be included in all copies or substantial portions of"
    " the Software. The Software is provided as is, without warranty of any kind, express or"
    " implied, including but not limited to the warranties of merchantability, fitness for a"
    " particular purpose and noninfringement. In no event shall the authors or copyright holders be"
    " liable for any claim, damages or other liability, whether in an action of contract, tort or"
    " otherwise, arising from, out of or in connection with the Software or the use or other"
    " dealings in the Software."
)
_APACHE = (
    "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except"
    " in compliance with the License. You may obtain a copy of the License at"
    " http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in"
    " writing, software distributed under the License is distributed on an as is basis, without"
    " warranties or conditions of any kind, either express or implied. See the License for the"
    " specific language governing permissions and limitations under the License."
)
_MOZILLA = (
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy"
    " of the MPL was not distributed with this file, You can obtain one at"
    " https://mozilla.org/MPL/2.0/."
)


def _build_gnu_notices(variant: str, version: str) -> tuple[str, ...]:
    name = f"GNU {variant} Public License"
    return (
        f"Licensed under the {name}, version {version}.",
        f"This program is free software: you can redistribute it and/or modify it under the terms"
        f" of the {name} as published by the Free Software Foundation, either version {version} of"
        f" the License, or (at your option) any later version. This program is distributed in the"
        f" hope that it will be useful, but without any warranty; without even the implied warranty"
        f" of merchantability or fitness for a particular purpose. See the {name} for more"
        f" details.",
    )


def _build_creative_commons_notices(code: str, terms: str) -> tuple[str, ...]:
    return (
        f"Licensed under CC {code} 4.0.",
        f"This work is licensed under a Creative Commons {terms} 4.0 International License.",
    )


_NOTICE_TEXTS = {
    "AGPL-3.0": _build_gnu_notices("Affero General", "3"),
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0.", _APACHE),
    "BSD-2-Clause": (f"{_BSD_CLAUSES} {_BSD_DISCLAIMER}",),
    "BSD-3-Clause": (f"{_BSD_CLAUSES} {_BSD_NO_ENDORSEMENT} {_BSD_DISCLAIMER}",),
    "CC-BY-4.0": _build_creative_commons_notices("BY", "Attribution"),
    "CC-BY-NC-4.0": _build_creative_commons_notices(
        "BY-NC", "Attribution-NonCommercial"
    ),
    "CC-BY-NC-SA-4.0": _build_creative_commons_notices(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
    ),
    "CC-BY-ND-4.0": _build_creative_commons_notices(
        "BY-ND", "Attribution-NoDerivatives"
    ),
    "CC-BY-SA-4.0": _build_creative_commons_notices("BY-SA", "Attribution-ShareAlike"),
    "GPL-2.0": _build_gnu_notices("General", "2"),
    "GPL-3.0": _build_gnu_notices("General", "3"),
    "LGPL-2.1": _build_gnu_notices("Lesser General", "2.1"),
    "LGPL-3.0": _build_gnu_notices("Lesser General", "3"),
    "MIT": ("Released under the MIT License.", "Licensed under the MIT License.", _MIT),
    "MPL-2.0": ("Licensed under the Mozilla Public License, Version 2.0.", _MOZILLA),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain.",
    ),
}

NOTICES = {
    **{
        name: (*texts, f"SPDX-License-Identifier: {name}")
        for name, texts in _NOTICE_TEXTS.items()
    },
    ALL_RIGHTS_RESERVED: (
        "All rights reserved.",
        "Copyright (c). All rights reserved.",
    ),
}
