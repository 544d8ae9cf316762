"""Phrase and passage templates for detecting common licenses."""

from typing import NamedTuple


class Template(NamedTuple):
    """Reference text for a license ``label``. Phrases match in full; passages allow edits."""

    label: str
    text: str
    is_phrase: bool = False


def _build_phrase_templates(*entries: tuple[str, str]) -> tuple[Template, ...]:
    return tuple(Template(label, text, is_phrase=True) for label, text in entries)


BASE_PHRASES = _build_phrase_templates(
    ("mit", "under the MIT License"),
    ("apache-2", "Apache License, Version 2"),
    ("cc-by-nc", "CC BY-NC"),
)

ADDITIONAL_PHRASES = _build_phrase_templates(
    ("agpl-3", "GNU Affero General Public License, version 3"),
    ("all-rights-reserved", "All rights reserved"),
    ("apache-2", "SPDX-License-Identifier: Apache-2.0"),
    ("bsd-2-clause", "SPDX-License-Identifier: BSD-2-Clause"),
    ("bsd-3-clause", "SPDX-License-Identifier: BSD-3-Clause"),
    ("cc-by", "CC BY 4.0"),
    ("cc-by", "Creative Commons Attribution 4.0"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    ("cc-by-nd", "CC BY-ND"),
    ("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    ("cc-by-sa", "CC BY-SA"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    ("cc0", "CC0 1.0 Universal"),
    ("gpl-2", "GNU General Public License, version 2"),
    ("gpl-2", "SPDX-License-Identifier: GPL-2.0"),
    ("gpl-3", "GNU General Public License, version 3"),
    ("gpl-3", "SPDX-License-Identifier: GPL-3.0"),
    ("lgpl", "GNU Lesser General Public License"),
    ("mit", "SPDX-License-Identifier: MIT"),
    ("mpl-2", "Mozilla Public License, version 2.0"),
)

_BSD_CONDITIONS = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met:
    1. Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer.
    2. Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""

_BSD_THIRD_CONDITION = """
    3. Neither the name of the copyright holder nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written
    permission."""

_GNU_NOTICE = """
    This program is free software: you can redistribute it and/or modify it under the terms of the
    GNU {kind} Public License as published by the Free Software Foundation, either version {version}
    of the License, or (at your option) any later version."""

# The grant clause of each license, or its standard file header.
PASSAGES = (
    Template("agpl-3", _GNU_NOTICE.format(kind="Affero General", version=3)),
    Template(
        "apache-2",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at""",
    ),
    Template("bsd-2-clause", _BSD_CONDITIONS),
    Template("bsd-3-clause", _BSD_CONDITIONS + _BSD_THIRD_CONDITION),
    Template("gpl-2", _GNU_NOTICE.format(kind="General", version=2)),
    Template("gpl-3", _GNU_NOTICE.format(kind="General", version=3)),
    Template(
        "isc",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
    ),
    Template("lgpl", _GNU_NOTICE.format(kind="Lesser General", version="2.1")),
    Template("lgpl", _GNU_NOTICE.format(kind="Lesser General", version=3)),
    Template(
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions:""",
    ),
    Template(
        "mpl-2",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
        copy of the MPL was not distributed with this file, You can obtain one at""",
    ),
    Template(
        "unlicense",
        """This is free and unencumbered software released into the public domain. Anyone is free to
        copy, modify, publish, use, compile, sell, or distribute this software, either in source
        code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
        means.""",
    ),
    Template(
        "zlib",
        """Permission is granted to anyone to use this software for any purpose, including
        commercial applications, and to alter it and redistribute it freely, subject to the
        following restrictions:""",
    ),
)

TEMPLATES = BASE_PHRASES + ADDITIONAL_PHRASES + PASSAGES
