"""Templates for common licence declarations."""

from typing import NamedTuple


class Template(NamedTuple):
    """A licence notice and its required key phrases. With no phrases, the full text must match."""

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


# Standalone licence names.
NAMES = (
    Template("mit", "MIT License"),
    Template("apache", "Apache License"),
    Template("gpl", "General Public License"),
)

# Distinctive sentences from well-known licences and their recommended notices.
NOTICES = (
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        " software and associated documentation files",
        ("permission is hereby granted", "free of charge"),
    ),
    Template(
        "apache",
        "Licensed under the Apache License, Version 2.0",
        ("apache", "2.0"),
    ),
    Template(
        "gpl",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License"
        " as published by the Free Software Foundation",
        ("redistribute it", "gnu general public"),
    ),
    Template("lgpl", "GNU Lesser General Public License", ("lesser general public",)),
    Template("agpl", "GNU Affero General Public License", ("affero general public",)),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
        ("redistribution and use", "source and binary forms", "are permitted"),
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted",
        ("permission to use", "with or without fee"),
    ),
    Template(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License",
        ("mozilla public",),
    ),
    Template(
        "epl", "under the terms of the Eclipse Public License", ("eclipse public",)
    ),
    Template(
        "boost", "Distributed under the Boost Software License", ("boost software",)
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered", "public domain"),
    ),
    Template("cc0", "CC0 1.0 Universal"),
    Template("cc-by", "CC BY 4.0"),
    Template("cc-by", "Creative Commons Attribution 4.0"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template("cc-by-nc", "CC BY-NC"),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    Template("all-rights-reserved", "All rights reserved"),
)

# SPDX tags, whose identifiers begin with the label.
TAGS = tuple(
    Template(label, f"SPDX-License-Identifier: {label}")
    for label in (
        "mit",
        "apache",
        "gpl",
        "lgpl",
        "agpl",
        "bsd",
        "isc",
        "mpl",
        "epl",
        "unlicense",
    )
)

DEFAULT_TEMPLATES = NAMES + NOTICES + TAGS
