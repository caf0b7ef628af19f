"""Default templates for license scanning.

Each template pairs a license name (its SPDX identifier, if it has one) with a standard notice or
the operative passage of the license text. Square brackets mark the words required for a match.
License names do not indicate whether later versions are allowed.
"""

from collections.abc import Iterator
from itertools import product

# GNU licenses as (abbreviation, title, versions).
_GNU_LICENSES = (
    ("GPL", "General Public License", ("1.0", "2.0", "3.0")),
    ("LGPL", "Library General Public License", ("2.0",)),
    ("LGPL", "Lesser General Public License", ("2.0", "2.1", "3.0")),
    ("AGPL", "Affero General Public License", ("3.0",)),
    ("GFDL", "Free Documentation License", ("1.1", "1.2", "1.3")),
)
_GNU_NOTICES = (
    "[under the GNU {title}, version {version}]",
    "[terms of the GNU {title}, version {version}]",
    "[GNU {title}] as published by the Free [Software Foundation, version {version}]",
    "[GNU {title}] as published by the Free Software [Foundation, either version {version}]",
    """is free software: you can redistribute it and/or modify it under the terms of the
    [GNU {title}] as published by the Free Software Foundation, [either version {version} of] the
    License, or (at your option) any later version.""",
    "[under the GNU {short} v{version}]",
    "[under the {short} v{version}]",
    "[under {short} v{version}]",
)

# Creative Commons licenses: condition codes, their full spellings, and versions.
_CC_LICENSES = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_CC_CONDITIONS = {
    "BY": ("Attribution",),
    "NC": ("NonCommercial", "Non-Commercial"),
    "ND": ("NoDerivatives", "NoDerivs", "No Derivatives", "No Derivative Works"),
    "SA": ("ShareAlike", "Share Alike"),
}
_CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")

# Other licenses that a notice may reference by title alone.
_TITLES = (
    ("Apache-1.1", "Apache Software License, Version 1.1"),
    ("Apache-2.0", "Apache License, Version 2.0"),
    ("Apache-2.0", "Apache 2.0 License"),
    ("Artistic-2.0", "Artistic License 2.0"),
    ("BSD-2-Clause", "BSD 2-Clause License"),
    ("BSD-2-Clause", "2-Clause BSD License"),
    ("BSD-3-Clause", "BSD 3-Clause License"),
    ("BSD-3-Clause", "3-Clause BSD License"),
    ("BSL-1.0", "Boost Software License, Version 1.0"),
    ("BUSL-1.1", "Business Source License 1.1"),
    ("EPL-1.0", "Eclipse Public License v1.0"),
    ("EPL-2.0", "Eclipse Public License 2.0"),
    ("EUPL-1.2", "EUPL, Version 1.2"),
    ("ISC", "ISC License"),
    ("MIT", "MIT License"),
    ("MPL-1.1", "Mozilla Public License Version 1.1"),
    ("MPL-2.0", "Mozilla Public License, v. 2.0"),
    ("ODbL-1.0", "Open Database License v1.0"),
    ("OFL-1.1", "SIL Open Font License, Version 1.1"),
    ("SSPL-1.0", "Server Side Public License, version 1"),
    ("Zlib", "zlib License"),
)
_TITLE_PREFIXES = ("under", "under the", "terms of the", "subject to the")

# BSD license clauses.
_BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are
    permitted provided that the following conditions are met: 1. Redistributions of source code
    must retain the above copyright notice, this list of conditions and the following disclaimer.
    2. Redistributions [in binary form must reproduce] the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""
_ADVERTISING_CLAUSE = """[All advertising materials] mentioning features or use of this software must
    display the following acknowledgement: This product includes software developed by the
    copyright holder."""
_NO_ENDORSEMENT_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors may
    be used to [endorse or promote products] derived from this software without specific prior
    written permission."""

# Grant text that the ISC and MIT licenses share with their no-attribution variants.
_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose
    with or without fee is"""
_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
    software and associated documentation files (the "Software"), to deal in the Software without
    restriction, including without limitation the rights to use, copy, modify, merge, publish,
    distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
    Software is furnished to"""

_PASSAGES = (
    ("0BSD", f'{_ISC_GRANT} [hereby granted. THE SOFTWARE] IS PROVIDED "AS IS"'),
    ("All-Rights-Reserved", "All rights reserved"),
    (
        "Apache-2.0",
        """you may not use this file except in compliance with the License. You may obtain a copy
        of the License at http://www.[apache.org/licenses/LICENSE-2.0]""",
    ),
    ("BSD-2-Clause", _BSD_GRANT),
    ("BSD-3-Clause", f"{_BSD_GRANT} 3. {_NO_ENDORSEMENT_CLAUSE}"),
    (
        "BSD-4-Clause",
        f"{_BSD_GRANT} 3. {_ADVERTISING_CLAUSE} 4. {_NO_ENDORSEMENT_CLAUSE}",
    ),
    ("CC0-1.0", "CC0 1.0 Universal"),
    ("CC0-1.0", "[creativecommons.org/publicdomain/zero/1.0]"),
    (
        "ISC",
        f"""{_ISC_GRANT} [hereby granted, provided that] the above copyright notice and this
        permission notice appear in all copies.""",
    ),
    ("MIT", f"{_MIT_GRANT} [do so, subject to] the following conditions"),
    ("MIT-0", f'{_MIT_GRANT} [do so. THE SOFTWARE] IS PROVIDED "AS IS"'),
    (
        "Unlicense",
        "This is free and unencumbered software released [into the public domain]",
    ),
)


def _generate_notices() -> Iterator[tuple[str, str]]:
    yield from _PASSAGES
    for (name, title), prefix in product(_TITLES, _TITLE_PREFIXES):
        yield name, f"[{prefix} {title}]"
    for abbrev, title, versions in _GNU_LICENSES:
        for version, notice in product(versions, _GNU_NOTICES):
            yield f"{abbrev}-{version}", notice.format(
                short=abbrev, title=title, version=version
            )
    for abbrev, version in product(_CC_LICENSES, _CC_VERSIONS):
        name = f"CC-{abbrev}-{version}"
        yield name, f"[CC {abbrev} {version}]"
        yield name, f"[creativecommons.org/licenses/{abbrev}/{version}]"
        for conditions in product(*map(_CC_CONDITIONS.get, abbrev.split("-"))):
            yield name, f"[Creative Commons {'-'.join(conditions)} {version}]"


_NOTICES = tuple(dict.fromkeys(_generate_notices()))
_SPDX_IDENTIFIERS = sorted({name for name, _ in _NOTICES} - {"All-Rights-Reserved"})

TEMPLATES = (
    *_NOTICES,
    *((name, f"[SPDX-License-Identifier: {name}]") for name in _SPDX_IDENTIFIERS),
)
