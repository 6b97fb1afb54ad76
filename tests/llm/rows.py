"""Small documents and pages, made up for the tests, with the odd cases that operators must stand."""

from __future__ import annotations

from random import Random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, shard string, bits string, kept string, score string, _row string, copies string"
STOP = {"en": "the and of to in that it was for on with as his they be at one have".split(), "de": "der die und das ist nicht ein ich mit auf sich den von zu haben dem".split()}


def prose(seed: int, words: int, lang: str = "en") -> str:
    random = Random(seed)
    letters = "aeiourstnlmdp" if lang == "en" else "eiunrstchgäüß"
    own = ["".join(random.choice(letters) for _ in range(random.randint(3, 9))) for _ in range(words)]
    return " ".join(w if random.random() < 0.6 else random.choice(STOP[lang]) for w in own)


def odd_documents(spark):
    """Null, empty, blank, long and repeated texts, a null id, null sources and columns with clashing names."""
    texts = [prose(k, 80, "de" if k % 4 == 0 else "en") for k in range(40)]
    texts += [None, "", " \n\t", "word", prose(99, 60_000), texts[3], texts[3] + " more", "|||### &&& " * 60, "same words again " * 50, " é  x"]
    clash = ("a",) * 7
    rows = [(k, t, None if k % 7 == 0 else "de" if k % 4 == 0 and k < 40 else "en", None if k % 9 == 0 else f"s{k % 3}", None, *clash) for k, t in enumerate(texts)]
    rows += [rows[5], (None, texts[6], None, None, None, *clash)]
    return spark.createDataFrame(rows, SCHEMA)


def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
