"""Default templates for the license scan: common phrases and standard license notices."""

from typing import NamedTuple


class Template(NamedTuple):
    """A license text and the ``label`` for its matches. ``is_exact`` disallows word edits."""

    name: str
    label: str
    text: str
    is_exact: bool = False


# Phrases that identify a license, mapped to their labels.
BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
FURTHER_PHRASES = {
    "all rights reserved": "all-rights-reserved",
    "cc by 4 0": "cc-by",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "cc0 1 0 universal": "cc0",
    "creative commons attribution 4 0": "cc-by",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
    "gnu affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu lesser general public license": "lgpl",
    "mozilla public license version 2": "mpl-2",
    "spdx license identifier apache 2": "apache-2",
    "spdx license identifier bsd 2": "bsd-2-clause",
    "spdx license identifier bsd 3": "bsd-3-clause",
    "spdx license identifier gpl 2": "gpl-2",
    "spdx license identifier gpl 3": "gpl-3",
    "spdx license identifier mit": "mit",
}

_GNU_GRANT = """This {work} is free software: you can redistribute it and/or modify it under the
    terms of the GNU {kind} Public License as published by the Free Software Foundation, either
    version {version} of the License, or (at your option) any later version."""

_BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are
    permitted provided that the following conditions are met: 1. Redistributions of source code must
    retain the above copyright notice, this list of conditions and the following disclaimer.
    2. Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""

# Grant clause of each license's standard notice, keyed by label. Disclaimers are omitted because
# they are shared across licenses and authors often remove them.
NOTICES = {
    "agpl": _GNU_GRANT.format(work="program", kind="Affero General", version="3"),
    "apache-2": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
        this file except in compliance with the License. You may obtain a copy of the License at""",
    "bsd-2-clause": _BSD_GRANT,
    "bsd-3-clause": f"""{_BSD_GRANT} 3. Neither the name of the copyright holder nor the names of
        its contributors may be used to endorse or promote products derived from this software
        without specific prior written permission.""",
    "gpl-2": _GNU_GRANT.format(work="program", kind="General", version="2"),
    "gpl-3": _GNU_GRANT.format(work="program", kind="General", version="3"),
    "isc": """Permission to use, copy, modify, and/or distribute this software for any purpose with
        or without fee is hereby granted, provided that the above copyright notice and this
        permission notice appear in all copies.""",
    "lgpl": _GNU_GRANT.format(work="library", kind="Lesser General", version="2.1"),
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions:""",
    "mpl-2": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
        If a copy of the MPL was not distributed with this file, You can obtain one at""",
    "unlicense": """This is free and unencumbered software released into the public domain. Anyone
        is free to copy, modify, publish, use, compile, sell, or distribute this software, either in
        source code form or as a compiled binary, for any purpose, commercial or non-commercial, and
        by any means.""",
}

TEMPLATES = (
    *(
        Template(text, label, text, is_exact=True)
        for text, label in BASE_PHRASES.items()
    ),
    *(
        Template(text, label, text, is_exact=True)
        for text, label in FURTHER_PHRASES.items()
    ),
    *(Template(f"{label} notice", label, text) for label, text in NOTICES.items()),
)
