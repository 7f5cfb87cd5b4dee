"""Licence notices as they are commonly put into files and pages."""

from __future__ import annotations

from collections.abc import Iterator

#: Words that tell a licence from its relatives. A notice that has one more or
#: one less is another licence's.
VARIANTS = frozenset("affero lesser later commercial noncommercial sharealike noderivatives noderivs nc sa nd".split())
#: Names of licences. A notice without the one in its template, or without a
#: number in it, is another licence's too.
NAMES = frozenset("apache bsd cc creative gnu isc mit mozilla zlib".split())


def _gnu() -> Iterator[tuple[str, str]]:
    for short, kind, what, versions in (
        ("GPL", "General", "program", ("1", "2", "3")),
        ("LGPL", "Library General", "library", ("2",)),
        ("LGPL", "Lesser General", "library", ("2.1", "3")),
        ("AGPL", "Affero General", "program", ("3",)),
    ):
        title = f"GNU {kind} Public License"
        yield short, f"This work is licensed under the {title}."
        for version in versions:
            name = f"{short}-{version}" if "." in version else f"{short}-{version}.0"
            free = f"This {what} is free software: you can redistribute it and/or modify it under the terms of the {title}"
            yield name, f"This work is licensed under the {title}, version {version}."
            yield name, f"{free} version {version} as published by the Free Software Foundation."
            yield name, f"{free} as published by the Free Software Foundation, version {version} of the License."
            yield f"{name}-or-later", f"This work is licensed under the {title}, version {version} or later."
            yield f"{name}-or-later", f"This work is licensed under the {title}, version {version} or any later version."
            yield (
                f"{name}-or-later",
                f"{free} as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.",
            )


def _creative_commons() -> Iterator[tuple[str, str]]:
    words = {"BY": "Attribution", "NC": "NonCommercial", "SA": "ShareAlike", "ND": "NoDerivatives"}
    for code in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"):
        title = "-".join(words[c] for c in code.split("-"))
        for version, area in (("1.0", "Generic"), ("2.0", "Generic"), ("2.5", "Generic"), ("3.0", "Unported"), ("4.0", "International")):
            yield f"CC-{code}-{version}", f"This work is licensed under a Creative Commons {title} {version} {area} License."
            yield f"CC-{code}-{version}", f"Licensed under CC {code} {version}."
            if "ND" in code and version < "4":
                yield f"CC-{code}-{version}", f"This work is licensed under a Creative Commons {title.replace('Derivatives', 'Derivs')} {version} {area} License."


#: Name of the licence and a notice that declares it.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
        '(the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, '
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
        "subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software.",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that "
        "the above copyright notice and this permission notice appear in all copies.",
    ),
    (
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions "
        "are met: Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    ),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may '
        "obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this "
        "file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    *((name, f"Released under the {name} License.") for name in ("BSD", "ISC", "zlib")),
    ("BSD-2-Clause", "Released under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted."),
    ("Apache-1.0", "Licensed under the Apache License, Version 1.0."),
    ("Apache-1.1", "Licensed under the Apache License, Version 1.1."),
    (
        "MPL-1.1",
        'The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you may not use this file except in '
        "compliance with the License.",
    ),
    *_gnu(),
    *_creative_commons(),
]
