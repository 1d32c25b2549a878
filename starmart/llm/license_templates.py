"""Templates for the standard notices and short names of common licences, labelled by SPDX id."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product


@dataclass(frozen=True)
class LicenseTemplate:
    """One wording of a licence.

    A match must include all ``key_words``, which distinguish the licence from similar licences and
    from its other versions. They are omitted when the text as a whole is unambiguous.
    """

    license: str
    text: str
    key_words: str = ""


_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
file except in compliance with the License. You may obtain a copy of the License at"""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: Redistributions of source code must retain
the above copyright notice, this list of conditions and the following disclaimer. Redistributions in
binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""

_NO_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors may
be used to endorse or promote products derived from this software without specific prior written
permission."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies."""

_MOZILLA = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
If a copy of the MPL was not distributed with this file, You can obtain one at"""

_UNLICENSE = "This is free and unencumbered software released into the public domain."

_GNU = """is free software: you can redistribute it and/or modify it under the terms of the {name}
as published by the Free Software Foundation, either version {version} of the License, or (at your
option) any later version."""

_GNU_LICENSES = (
    ("GPL-2.0", "", "2"),
    ("GPL-3.0", "", "3"),
    ("LGPL-2.1", "Lesser", "2.1"),
    ("LGPL-3.0", "Lesser", "3"),
    ("AGPL-3.0", "Affero", "3"),
)

_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# An unlisted spelling would be treated as an insertion and match a more permissive licence.
_SPELLING_VARIANTS = {
    "ShareAlike": ("Share Alike",),
    "NonCommercial": ("Non Commercial",),
    "NoDerivatives": ("No Derivatives", "No Derivative Works", "NoDerivs", "No Derivs"),
}


def _make_name_template(license_id: str, name: str) -> LicenseTemplate:
    """Build a template for a short licence name in which every word is required."""
    return LicenseTemplate(license_id, name, name)


def _generate_family_templates() -> Iterator[LicenseTemplate]:
    for license_id, variant, version in _GNU_LICENSES:
        name = f"GNU {variant} General Public License"
        key_words = f"{variant} {version}"
        yield LicenseTemplate(license_id, f"{name}, version {version}", key_words)
        yield LicenseTemplate(
            license_id, _GNU.format(name=name, version=version), key_words
        )
        yield _make_name_template(license_id, license_id)
    for code, terms in _CREATIVE_COMMONS.items():
        spellings = [
            (term, *_SPELLING_VARIANTS.get(term, ())) for term in terms.split("-")
        ]
        for version in ("3.0", "4.0"):
            yield _make_name_template(f"CC-{code}-{version}", f"CC {code} {version}")
            for spelling in map("-".join, product(*spellings)):
                yield _make_name_template(
                    f"CC-{code}-{version}", f"Creative Commons {spelling} {version}"
                )


TEMPLATES = (
    LicenseTemplate("MIT", _MIT),
    _make_name_template("MIT", "MIT License"),
    _make_name_template("MIT", "SPDX-License-Identifier: MIT"),
    LicenseTemplate("Apache-2.0", _APACHE, "Apache 2"),
    LicenseTemplate("Apache-2.0", "Apache License, Version 2.0", "Apache License 2"),
    _make_name_template("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    LicenseTemplate("BSD-2-Clause", _BSD),
    _make_name_template("BSD-2-Clause", "BSD 2-Clause"),
    LicenseTemplate("BSD-3-Clause", f"{_BSD} {_NO_ENDORSEMENT}"),
    _make_name_template("BSD-3-Clause", "BSD 3-Clause"),
    LicenseTemplate("ISC", _ISC),
    _make_name_template("ISC", "ISC License"),
    LicenseTemplate("MPL-2.0", _MOZILLA, "Mozilla 2"),
    LicenseTemplate("MPL-2.0", "Mozilla Public License, Version 2.0", "Mozilla 2"),
    # Without the keyword, this would match generic public domain dedications.
    LicenseTemplate("Unlicense", _UNLICENSE, "unencumbered"),
    _make_name_template("CC0-1.0", "CC0 1.0"),
    *_generate_family_templates(),
    _make_name_template("LicenseRef-All-Rights-Reserved", "All rights reserved"),
)
