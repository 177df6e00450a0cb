"""Licence notices in varied wording, and none in other text."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from rigroll.llm import licences


def test_families_on_varied_notices():
    rng = random.Random(11)
    plain = [" ".join(rng.choice(["the", "code", "of", "work", "is", "under", "general", "free", "person"]) for _ in range(15)) for _ in range(400)]
    model = licences.train(plain[:200])
    right = total = 0
    for family, notices in licences.NOTICES.items():
        for notice in notices:
            for _ in range(20):
                words = notice.split()
                words.pop(rng.randrange(len(words))) if len(words) > 8 else None
                right += [f for f, _, _ in model.find(f"{rng.choice(plain)} {' '.join(words)}")] == [family]
                total += 1
    assert right / total > 0.9
    assert not any(model.find(p) for p in plain[200:])


def test_wrapped_and_other_notices():
    rng = random.Random(5)
    plain = [" ".join(rng.choice(["river", "the", "of", "to", "and", "stone", "any", "is"]) for _ in range(30)) for _ in range(300)]
    model = licences.train(plain)
    cases = {
        "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU General Public "
        "License as published by\nthe Free Software Foundation, either version 3 of the License.": ["gpl-3.0"],
        "Permission is hereby granted, free of charge, to any\nperson obtaining a copy of this software and\nits files": ["mit"],
        'Licensed under the Apache\nLicense, Version 2.0 (the "License");\nuse this file only in compliance with the License.': ["apache-2.0"],
        "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted": ["unknown"],
        "This is free and unencumbered software released into\nthe public domain.": ["unknown"],
        "This software is licensed under the Microsoft Public License.": ["unknown"],
        "Released under the MIT License.\nLicensed under CC BY 4.0.": ["mit", "cc-by-4.0"],
        "Permission to enter is granted by the river warden.": [],
        "Released under the\n\nMIT": [],
    }
    for notice, families in cases.items():
        for text in (notice, f"{plain[0]}\n\n{notice}\n \n{plain[1]}", f"{' '.join(plain[:9])}\n{notice}\n{' '.join(plain[9:20])}"):
            found = model.find(text)
            assert [f for f, _, _ in found] == families, text
            assert all(0 <= a < b <= len(text) and text[a:b] in notice for _, a, b in found)


def test_places_and_odd_rows(spark, odd_docs, no_docs, odd_rows):
    text = "é first\nReleased under the MIT License.\nlast"
    one = spark.createDataFrame([(text, (1,))], "text string, row struct<id:int>")
    assert [tuple(n) for n in licences.licence_notices(one).first().notices] == [("mit", 8, 39)]
    for docs, n in ((odd_docs, len(odd_rows)), (no_docs, 0)):
        found = licences.licence_notices(docs.select("text", F.struct("doc_id").alias("row")))
        assert [r.notices for r in found.collect()] == [[]] * n
