"""Training text for the licence classifier."""

# Common notices and characteristic sentences from the public licence texts, by licence family.
TEMPLATES = {
    "AGPL": (
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "You can redistribute it and/or modify it under the terms of the GNU Affero General Public "
        "License as published by the Free Software Foundation.",
        "SPDX-License-Identifier: AGPL",
    ),
    "Apache": (
        "Licensed under the Apache License, Version 2.0.",
        "Unless required by applicable law or agreed to in writing, software distributed under the "
        'License is distributed on an "AS IS" BASIS.',
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license "
        "agreements.",
        "SPDX-License-Identifier: Apache",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met.",
        "Use of this source code is governed by a BSD-style license.",
        "Licensed under the BSD 3-Clause License.",
        "Licensed under the BSD 2-Clause License.",
        "SPDX-License-Identifier: BSD",
    ),
    "CC-BY": (
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Licensed under CC BY 4.0.",
    ),
    "CC-BY-NC": (
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 "
        "International License.",
        "Licensed under CC BY-NC 4.0.",
        "Licensed under CC BY-NC-ND 4.0.",
        "Licensed under CC BY-NC-SA 4.0.",
    ),
    "CC-BY-ND": (
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 "
        "International License.",
        "Licensed under CC BY-ND 4.0.",
    ),
    "CC-BY-SA": (
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International "
        "License.",
        "Text is available under the Creative Commons Attribution-ShareAlike License.",
        "Licensed under CC BY-SA 4.0.",
    ),
    "GPL": (
        "This work is licensed under the GNU General Public License, version 3.",
        "You can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation.",
        "Released under the GNU GPL.",
        "SPDX-License-Identifier: GPL",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted.",
        "Licensed under the ISC License.",
        "SPDX-License-Identifier: ISC",
    ),
    "LGPL": (
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "You can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
        "License as published by the Free Software Foundation.",
        "SPDX-License-Identifier: LGPL",
    ),
    "MIT": (
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files.",
        "SPDX-License-Identifier: MIT",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License, version 2.0.",
        "SPDX-License-Identifier: MPL",
    ),
    "proprietary": (
        "All rights reserved.",
        "No part of this publication may be reproduced without prior written permission.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work is dedicated to the public domain under CC0 1.0 Universal.",
        "SPDX-License-Identifier: CC0",
    ),
}

# Boilerplate that often precedes a notice but does not indicate its licence family.
NOTICE_PREFIXES = (
    "Copyright (c) 2020 the authors.",
    "Copyright the contributors. All rights reserved.",
    "This software is free to use.",
    "This program is free software.",
    "See the LICENSE file for the terms.",
    "This work and its source code are available to the public.",
)

# Sentences that share vocabulary with notices but do not declare a known licence family.
HARD_NEGATIVES = (
    "Applicants need a valid driver's license.",
    "The nurse is licensed under state law.",
    "The prisoner was released under the terms of the amnesty.",
    "She studied at MIT and later taught there.",
    "Er kam mit dem Zug.",
    "The Apache web server was updated to version 2.0.",
    "Version 3 was released to the general public.",
    "All seats are reserved.",
    "Human rights apply to all.",
    "The House of Commons met in public.",
    "Creative work needs attribution.",
    "Please cc the team by 4.",
    "The gnu is a large antelope.",
    "Permission is granted to leave early.",
    "Entry is free of charge to any person under 18.",
    "The source code and documentation files are in this folder.",
    "The domain was sold to an international foundation.",
    "Smoking is strictly prohibited.",
    "This form is subject to change without prior notice.",
    "Licensed under the terms of a separate agreement.",
    "This work is licensed under a custom license.",
    "Released under the usual license.",
    "SPDX-License-Identifier: NOASSERTION",
    "Copy the binary and modify the following conditions.",
    "The address is 4.0.2.1 or 3.2.0.1.",
)
