"""Default phrases and templates for license detection."""

# License names, matched as consecutive words, mapped to their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# (label, sentence) pairs, taken from each license's standard notice or the opening of its public text.
TEMPLATES = (
    ("all-rights-reserved", "All rights reserved."),
    ("agpl", "under the terms of the GNU Affero General Public License"),
    ("apache", "Licensed under the Apache License, Version 2.0."),
    (
        "apache",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        "distributed on an AS IS basis, without warranties or conditions of any kind, either express or implied.",
    ),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met:",
    ),
    (
        "cc-by",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    ("cc-by-nc", "Licensed under CC BY-NC."),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial License"),
    ("cc-by-nd", "Licensed under CC BY-ND."),
    ("cc-by-nd", "Creative Commons Attribution-NoDerivatives License"),
    ("cc-by-sa", "Licensed under CC BY-SA."),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike License"),
    ("cc0", "CC0 1.0 Universal Public Domain Dedication"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3."),
    (
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation.",
    ),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted.",
    ),
    ("lgpl", "under the terms of the GNU Lesser General Public License"),
    ("mit", "Released under the MIT License."),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files, to deal in the Software without restriction.",
    ),
    (
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)
