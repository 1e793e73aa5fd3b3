"""Text templates for common license notices."""

from dataclasses import dataclass

# License categories, ordered from least to most restrictive.
CATEGORIES = ("public_domain", "permissive", "copyleft", "restricted", "proprietary")


@dataclass(frozen=True)
class LicenseTemplate:
    """One variant of a license notice. ``license`` is the SPDX identifier, if one exists."""

    license: str
    category: str
    text: str

    def __post_init__(self) -> None:
        if self.category not in CATEGORIES:
            raise ValueError(f"category must be one of {CATEGORIES}")


# Each entry is (SPDX identifier, category, name used in one-line notices).
_NAMED_LICENSES = (
    ("CC0-1.0", "public_domain", "CC0 1.0"),
    ("MIT", "permissive", "the MIT License"),
    ("ISC", "permissive", "the ISC License"),
    ("BSD-2-Clause", "permissive", "the BSD 2-Clause License"),
    ("BSD-3-Clause", "permissive", "the BSD 3-Clause License"),
    ("Apache-2.0", "permissive", "the Apache License, Version 2.0"),
    ("CC-BY-4.0", "permissive", "CC BY 4.0"),
    (
        "CC-BY-4.0",
        "permissive",
        "a Creative Commons Attribution 4.0 International License",
    ),
    ("MPL-2.0", "copyleft", "the Mozilla Public License, version 2.0"),
    ("LGPL-3.0", "copyleft", "the GNU Lesser General Public License, version 3"),
    ("GPL-2.0", "copyleft", "the GNU General Public License, version 2"),
    ("GPL-3.0", "copyleft", "the GNU General Public License, version 3"),
    ("AGPL-3.0", "copyleft", "the GNU Affero General Public License, version 3"),
    ("CC-BY-SA-4.0", "copyleft", "CC BY-SA 4.0"),
    ("CC-BY-ND-4.0", "restricted", "CC BY-ND 4.0"),
    ("CC-BY-NC-4.0", "restricted", "CC BY-NC 4.0"),
    ("CC-BY-NC-SA-4.0", "restricted", "CC BY-NC-SA 4.0"),
    ("CC-BY-NC-ND-4.0", "restricted", "CC BY-NC-ND 4.0"),
)

# Standard grant clauses and file headers, as specified by each license.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: Redistributions of source code must
retain the above copyright notice, this list of conditions and the following disclaimer.
Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution."""

_BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior
written permission."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
file except in compliance with the License."""

_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of
the GNU {name} Public License as published by the Free Software Foundation, either version {version}
of the License, or (at your option) any later version."""

_MOZILLA = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."

_UNLICENSE = "This is free and unencumbered software released into the public domain."

TEMPLATES = (
    *(
        LicenseTemplate(identifier, category, f"{verb} under {name}.")
        for identifier, category, name in _NAMED_LICENSES
        for verb in ("Licensed", "Released")
    ),
    *dict.fromkeys(
        LicenseTemplate(identifier, category, f"SPDX-License-Identifier: {identifier}")
        for identifier, category, _ in _NAMED_LICENSES
    ),
    LicenseTemplate("Unlicense", "public_domain", _UNLICENSE),
    LicenseTemplate("MIT", "permissive", _MIT),
    LicenseTemplate("ISC", "permissive", _ISC),
    LicenseTemplate("BSD-2-Clause", "permissive", _BSD),
    LicenseTemplate("BSD-3-Clause", "permissive", f"{_BSD} {_BSD_THIRD_CLAUSE}"),
    LicenseTemplate("Apache-2.0", "permissive", _APACHE),
    LicenseTemplate("MPL-2.0", "copyleft", _MOZILLA),
    LicenseTemplate(
        "LGPL-3.0", "copyleft", _GNU.format(name="Lesser General", version=3)
    ),
    LicenseTemplate("GPL-2.0", "copyleft", _GNU.format(name="General", version=2)),
    LicenseTemplate("GPL-3.0", "copyleft", _GNU.format(name="General", version=3)),
    LicenseTemplate(
        "AGPL-3.0", "copyleft", _GNU.format(name="Affero General", version=3)
    ),
    LicenseTemplate("All-Rights-Reserved", "proprietary", "All rights reserved."),
)
