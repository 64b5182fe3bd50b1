import random

from tidemark.llm import licences, secrets

MIT = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software "
       "without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, "
       "and to permit persons to whom the Software is furnished to do so, subject to the following conditions:")
STATEMENTS = [
    ("mit", MIT),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3."),
    ("lgpl", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("agpl", "Released under the GNU Affero General Public License, version 3."),
    ("lgpl", "modify it under the terms of the GNU Lesser General Public License as published by"),
    ("cc", "Licensed under CC BY 4.0."),
    ("cc-nc", "Licensed under CC BY-NC 4.0."),
]


def _plain(rng, n):
    return " ".join(rng.choice("river house old tree walk stone license plate version 2 3 0 by".split()) for _ in range(n))


def test_licence_texts_and_lesser_licences_are_found(make_docs):
    rng = random.Random(9)
    rows = [(i, _plain(rng, 30)) for i in range(120)] + [(500 + i, f"{_plain(rng, 9)}\n{text}") for i, (_, text) in enumerate(STATEMENTS)]
    got = {(r.doc_id, r.paragraph): r.family for r in licences.find_licences(make_docs(rows)).collect()}
    assert got == {(500 + i, 1): family for i, (family, _) in enumerate(STATEMENTS)}


def test_short_and_letters_only_credentials_are_found(make_docs):
    rng = random.Random(10)
    digits = lambda k, of="0123456789abcdef": "".join(rng.choice(of) for _ in range(k))
    # Made-up credentials, mail addresses and numbers.
    rows = [(i, f"{_plain(rng, 5)} token = \"{digits(40)}\" {_plain(rng, 3)}" if i % 2 else f"{_plain(rng, 5)} bob{digits(2)}.smith@mail7.example.com {digits(16, '0123456789')}")
            for i in range(80)]
    own = ["password=hunter2", "password = CorrectHorseBattery", 'DB_PASSWORD: "hunter2"', '{"client_secret":"abcXYZ"}']
    harmless = ["the secret garden", "a key to the house", "password = None"]
    rows += [(500 + i, f"walk by {text} river") for i, text in enumerate(own)] + [(600 + i, f"walk by {text} river") for i, text in enumerate(harmless)]
    got = {r.doc_id for r in secrets.find_secrets(make_docs(rows)).collect()}
    assert got == {i for i, _ in rows if i < 80 and i % 2 or 500 <= i < 600}


def test_learning_sample_and_threshold_cover_all_paragraphs(spark):
    long = "river " * 100 + "end"
    texts = ["one frequent line"] * 3000 + [f"{long} {i}" for i in range(40)]
    chosen, share, left = licences.learning_sample(spark.createDataFrame([(t,) for t in texts], "text string"))
    rows = chosen.collect()
    assert share == 0.5 and 5 < len(rows) < 36 and left == len(texts) - sum(r.copies for r in rows)
    assert len({tuple(r.words) for r in rows}) == len(rows) and max(len(r.words) for r in rows) == 102
    likely = spark.createDataFrame([(0.5 + i / 1000,) for i in range(101)], "sure double")
    assert licences.confidence_threshold(likely, 20_000) == 0.5
    assert abs(licences.confidence_threshold(likely, 5_000) - 0.55) < 0.002
