"""Default templates for the license scan."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """License text to match and the `label` to assign. A `verbatim` template requires an exact phrase match."""

    label: str
    text: str
    verbatim: bool = False


# The names of the three most common licenses.
LICENSE_NAMES = (
    Template("mit", "MIT License", verbatim=True),
    Template("apache", "Apache License", verbatim=True),
    Template("gpl", "General Public License", verbatim=True),
)

# Titles and opening words of well-known license notices.
LICENSE_NOTICES = (
    Template("agpl", "GNU Affero General Public License"),
    Template("all-rights-reserved", "All rights reserved"),
    Template(
        "apache",
        "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the "
        "License",
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    Template("cc-by-nc", "Licensed under CC BY-NC"),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("cc-by-sa", "Licensed under CC BY-SA"),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template("cc0", "CC0 Public Domain Dedication"),
    Template(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License as published by the Free Software Foundation",
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    Template("lgpl", "GNU Lesser General Public License"),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files",
    ),
    Template(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License",
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)
