"""Synthetic texts and helpers for the tests."""

import re

from pyspark.sql import functions as F

ODD_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "word",
    "WORD",
    "Été ÉTÉ été",
    "no break spaces\x1cstay",
    "nul\0inside 😀 and 東京",
    "1234 5678 !?",
    "same same same same same same same same",
    "x" * 70_000,
]


def random_text(rng, num_words, vocabulary=5000):
    """Generate a text of ``num_words`` random words."""
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def replace_random_words(rng, text, num_replacements):
    """Return ``text`` with up to ``num_replacements`` randomly chosen words replaced by new ones."""
    words = text.split()
    for _ in range(num_replacements):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


def ascii_lower(text):
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def split(text):
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def with_extra_columns(df, *names):
    """Add the given columns plus ``odd.name``, each holding its own name as a literal."""
    return df.withColumns({name: F.lit(name) for name in (*names, "odd.name")})


def extra_columns_preserved(rows, *names):
    return all(row[name] == name for row in rows for name in (*names, "odd.name"))
