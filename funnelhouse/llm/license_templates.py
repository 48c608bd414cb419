"""Phrases and templates for licence detection."""

# (label, phrase) pairs. A phrase identifies a licence wherever its words appear consecutively.
PHRASES = (
    ("mit", "MIT License"),
    ("apache", "Apache License"),
    ("gpl", "General Public License"),
)

# GNU and Creative Commons licence names as they appear in notices, keyed by label.
_GNU = {
    "gpl": "GNU General Public License",
    "lgpl": "GNU Lesser General Public License",
    "agpl": "GNU Affero General Public License",
}
_CREATIVE_COMMONS = {
    "cc-by": "Attribution",
    "cc-by-sa": "Attribution-ShareAlike",
    "cc-by-nd": "Attribution-NoDerivatives",
    "cc-by-nc": "Attribution-NonCommercial",
    "cc-by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "cc-by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}

# (label, text) pairs: standard one-line notices and the opening sentences of public licences.
TEMPLATES = (
    ("mit", "Released under the MIT License."),
    ("mit", "Licensed under the MIT License."),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
    ),
    ("apache", "Licensed under the Apache License, Version 2.0."),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    (
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    ("cc0", "CC0 1.0 Universal Public Domain Dedication"),
    ("all-rights-reserved", "All rights reserved."),
    *((label, f"Licensed under the {name}") for label, name in _GNU.items()),
    *(
        (
            label,
            "is free software: you can redistribute it and/or modify it under the terms of the "
            f"{name} as published by the Free Software Foundation",
        )
        for label, name in _GNU.items()
    ),
    *((label, f"Licensed under {label}") for label in _CREATIVE_COMMONS),
    *((label, f"Creative Commons {name}") for label, name in _CREATIVE_COMMONS.items()),
)
