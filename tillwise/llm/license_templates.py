"""Text templates used for licence detection."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A licence text and its label. ``min_similarity=1`` requires an exact word match and counts every occurrence."""

    label: str
    text: str
    min_similarity: float = 0.7


BASE_PHRASES = (
    Template("cc-by", "CC BY", 1.0),
    Template("gpl", "General Public License", 1.0),
    Template("reserved", "All rights reserved", 1.0),
)

# Names of common public licences, and the standard notices that their publishers ask users to attach.
NOTICES = (
    Template("apache-2.0", "Apache License, Version 2.0", 1.0),
    Template("cc-by-nc", "CC BY-NC", 1.0),
    Template("cc-by-nd", "CC BY-ND", 1.0),
    Template("cc-by-sa", "CC BY-SA", 1.0),
    Template("cc-by", "Creative Commons Attribution", 1.0),
    Template("cc0", "CC0 1.0 Universal", 1.0),
    Template("agpl", "Affero General Public License", 1.0),
    Template("lgpl", "Lesser General Public License", 1.0),
    Template("gpl-2.0", "GNU General Public License, version 2", 1.0),
    Template("gpl-3.0", "GNU General Public License, version 3", 1.0),
    Template("mit", "MIT License", 1.0),
    Template("mpl", "Mozilla Public License", 1.0),
    Template(
        "apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met: Redistributions of source code must retain the above copyright "
        "notice, this list of conditions and the following disclaimer.",
    ),
    Template(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License as published by the Free Software Foundation",
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software",
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
        "publish, use, compile, sell, or distribute this software",
    ),
)

TEMPLATES = BASE_PHRASES + NOTICES
