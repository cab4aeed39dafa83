"""Templates for common licence statements."""

from sensorgrid.llm.licenses import Template

# Phrases that identify a licence family anywhere in a text.
KEY_PHRASES = (
    Template("cc-by", "CC BY", exact=True),
    Template("gpl", "General Public License", exact=True),
    Template("reserved", "All rights reserved", exact=True),
)

# Standard notices and opening sentences of public licences.
NOTICES = (
    Template("agpl", "GNU Affero General Public License", exact=True),
    Template("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
        " the following conditions are met",
    ),
    Template("cc-by", "Creative Commons Attribution", exact=True),
    Template("cc-by-nc", "CC BY-NC", exact=True),
    Template("cc-by-nd", "CC BY-ND", exact=True),
    Template("cc-by-sa", "CC BY-SA", exact=True),
    Template("cc0", "CC0 1.0 Universal", exact=True),
    Template("gfdl", "GNU Free Documentation License", exact=True),
    Template("gpl-2.0", "GNU General Public License, version 2", exact=True),
    Template("gpl-3.0", "GNU General Public License, version 3", exact=True),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
        " hereby granted",
    ),
    Template("lgpl", "GNU Lesser General Public License", exact=True),
    Template("mit", "under the MIT License", exact=True),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        " documentation files",
    ),
    Template(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)
