"""Licence names, clauses and templates used to train the classifier and confirm its matches."""

# Names and identifiers used in notices, by licence family.
LICENCE_NAMES = {
    "MIT": (
        "MIT License",
        "Expat License",
        "License: MIT",
        "SPDX-License-Identifier: MIT",
    ),
    "Apache": ("Apache License", "Apache Software License", "Apache-2.0"),
    "BSD": ("BSD License", "BSD-style license", "BSD-2-Clause", "BSD-3-Clause"),
    "ISC": ("ISC License", "SPDX-License-Identifier: ISC"),
    "GPL": (
        "GNU General Public License",
        "GNU GPL",
        "GPL-2.0",
        "GPL-3.0",
        "GPLv2",
        "GPLv3",
    ),
    "LGPL": (
        "GNU Lesser General Public License",
        "GNU Library General Public License",
        "GNU LGPL",
        "LGPL-2.1",
        "LGPL-3.0",
    ),
    "AGPL": ("GNU Affero General Public License", "GNU AGPL", "AGPL-3.0", "AGPLv3"),
    "GFDL": ("GNU Free Documentation License", "GFDL"),
    "MPL": ("Mozilla Public License", "MPL-2.0"),
    "EPL": ("Eclipse Public License", "EPL-1.0", "EPL-2.0"),
    "CC-BY": ("CC BY", "Creative Commons Attribution"),
    "CC-BY-SA": ("CC BY-SA", "Creative Commons Attribution-ShareAlike"),
    "CC-BY-ND": ("CC BY-ND", "Creative Commons Attribution-NoDerivatives"),
    "CC-BY-NC": (
        "CC BY-NC",
        "CC BY-NC-SA",
        "CC BY-NC-ND",
        "Creative Commons Attribution-NonCommercial",
        "Creative Commons Attribution-NonCommercial-ShareAlike",
        "Creative Commons Attribution-NonCommercial-NoDerivatives",
    ),
    "public-domain": ("CC0", "Creative Commons Zero", "Unlicense"),
    "proprietary": ("proprietary license", "end user license agreement"),
}

# Clauses from the standard notices, by licence family.
LICENCE_CLAUSES = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
        "The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software",
    ),
    "Apache": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License",
        "Licensed to the Apache Software Foundation under one or more contributor license "
        "agreements",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        "Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    "GFDL": ("Permission is granted to copy, distribute and/or modify this document",),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain",
        "Dedicated to the public domain",
        "This work is in the public domain",
        "Released into the public domain",
    ),
    "proprietary": (
        "All rights reserved",
        "Proprietary and confidential",
        "Unauthorized copying of this file, via any medium, is strictly prohibited",
        "No part of this publication may be reproduced",
    ),
}

# Templates for licence notices; {} is the placeholder for the licence name.
NOTICE_TEMPLATES = (
    "{}",
    "License: {}",
    "SPDX-License-Identifier: {}",
    "Licensed under {}",
    "Licensed under the {}",
    "Released under the {}",
    "Published under a {} license",
    "Distributed under the terms of the {}",
    "This work is licensed under the {}",
    "This work is licensed under a {} International License",
    "This project is covered by the {}; see the LICENSE file for details",
    "Text is available under the {}; additional terms may apply",
    "Use of this source code is governed by a {} that can be found in the LICENSE file",
    "This program and the accompanying materials are made available under the terms of the {}",
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the {} as published by the Free Software Foundation",
)

VERSION_SUFFIXES = (
    "",
    "",
    "",
    " 1.0",
    " 2.0",
    " 3.0",
    " 4.0",
    ", version 2.0",
    ", version 3",
    " or later",
)

# Name templates for licences outside the families above; {} is a placeholder for any word.
UNKNOWN_NAME_TEMPLATES = (
    "{} License",
    "{} {} License",
    "{} Public License",
    "{} Software License",
    "Open {} License",
    "{} Community License Agreement",
)

# Synthetic negative examples that share vocabulary with licence notices.
HARD_NEGATIVES = (
    "The pilot's license was in the glove box",
    "They studied physics at MIT and now teach there",
    "The Apache lived in the mountains of the south-west",
    "Restart the Apache server after you modify this file",
    "The general public may use the library free of charge",
    "The bar is licensed to sell wine under the terms of the lease",
    "The prisoner was released under the terms of an agreement",
    "All seats are reserved, and the rights of members apply",
    "Mozilla published version 2.0 of the program",
    "The eclipse was watched from a public park",
    "Permission to build was granted by the House of Commons",
    "A gnu is a large antelope",
    "Please cc me on the reply by Monday",
    "The attribution of this creative work is disputed",
    "You need a license to fish here",
    "The source code of this project is available for details",
    "BSD is a family of operating systems",
    "The domain was registered by a public body",
)
