"""Standard licence notices and names used to detect a file's licence."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Notice:
    """A licence notice: its ``wording``, ``required`` phrases, and ``excluded`` phrases that indicate another licence."""

    label: str
    wording: str
    required: tuple[str, ...]
    excluded: tuple[str, ...] = ()


# Phrases that map to a licence label wherever they appear, even outside a notice.
LICENCE_NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Full name and SPDX identifier of each licence.
_TITLES = {
    "mit": ("MIT License", "MIT"),
    "apache": ("Apache License", "Apache-2.0"),
    "gpl": ("GNU General Public License", "GPL"),
    "lgpl": ("GNU Lesser General Public License", "LGPL"),
    "agpl": ("GNU Affero General Public License", "AGPL"),
    "gfdl": ("GNU Free Documentation License", "GFDL"),
    "mpl": ("Mozilla Public License", "MPL"),
    "epl": ("Eclipse Public License", "EPL"),
    "bsd": ("BSD License", "BSD"),
    "isc": ("ISC License", "ISC"),
    "artistic": ("Artistic License", "Artistic"),
}

# Creative Commons licence names, keyed by code.
_CREATIVE_COMMONS = {
    "by": "Attribution",
    "by-sa": "Attribution-ShareAlike",
    "by-nd": "Attribution-NoDerivatives",
    "by-nc": "Attribution-NonCommercial",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}

# Distinctive sentences from the licence texts or their recommended file headers.
_HEADERS = [
    Notice(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        ' documentation files (the "Software"), to deal in the Software without restriction',
        ("permission is hereby granted", "without restriction"),
    ),
    Notice(
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in'
        " compliance with the License.",
        ("apache license", "in compliance with"),
    ),
    Notice(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided"
        " that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    Notice(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
        " hereby granted",
        ("with or without fee", "is hereby granted"),
    ),
    Notice(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ("mozilla public license",),
    ),
    Notice(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
        ("unencumbered software", "public domain"),
    ),
    Notice("cc0", "CC0 1.0 Universal Public Domain Dedication", ("cc0",)),
    Notice("cc0", "Creative Commons Legal Code CC0 1.0 Universal", ("cc0",)),
    Notice(
        "cc0",
        "Affirmer hereby overtly, fully, permanently, irrevocably and unconditionally waives, abandons, and surrenders",
        ("affirmer hereby",),
    ),
    Notice(
        "artistic",
        "the Copyright Holder maintains some semblance of artistic control over the development of the package",
        ("artistic control",),
    ),
    Notice("all-rights-reserved", "All rights reserved.", ("all rights reserved",)),
]


def _standard_notices() -> list[Notice]:
    notices = list(_HEADERS)
    for label, (title, identifier) in _TITLES.items():
        notices += [
            Notice(label, f"{verb} under the {title}", (title,))
            for verb in ("licensed", "released")
        ]
        notices.append(
            Notice(
                label,
                f"SPDX-License-Identifier: {identifier}",
                (f"identifier {identifier}",),
            )
        )
        if label.endswith("gpl"):
            wording = (
                "This program is free software: you can redistribute it and/or modify it under the terms of the"
                f" {title} as published by the Free Software Foundation"
            )
            notices.append(Notice(label, wording, (title, "free software")))
    for names in (
        {code: f"CC {code}" for code in _CREATIVE_COMMONS},
        {c: f"Creative Commons {n}" for c, n in _CREATIVE_COMMONS.items()},
    ):
        for code, name in names.items():
            stricter_variants = tuple(
                other for other in names.values() if other.startswith(f"{name}-")
            )
            notices.append(
                Notice(
                    f"cc-{code}", f"licensed under {name}", (name,), stricter_variants
                )
            )
    return notices


NOTICES = _standard_notices()
