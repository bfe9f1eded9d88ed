"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
import string

from tests.helpers import create_df

DOCUMENT_SCHEMA = "doc_id bigint, text string"
_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(
    seed, num_words, alphabet="abcdefghijklmnopqrstuvwxyzé", vocabulary=3000
):
    """Generate random words from a synthetic vocabulary that is deterministic for a given alphabet."""
    rng = random.Random(seed)

    def generate_word(word_id):
        word_rng = random.Random(f"{alphabet}{word_id}")
        return "".join(word_rng.choices(alphabet, k=word_rng.randint(2, 8)))

    return " ".join(generate_word(rng.randrange(vocabulary)) for _ in range(num_words))


EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\x0b\x0c "),
    (903, "one"),
    (904, "ONE"),
    (905, "12 34 !? \x00"),
    (906, "É é 雪 🙂 " * 30),
    (907, "a" * 5000),
    (908, "a" * 70 + "b"),
    (909, generate_text(909, 40)),
    (909, generate_text(909, 40)),
    (909, generate_text(910, 40)),
    (None, generate_text(909, 40)),
    (None, generate_text(911, 40)),
    (None, None),
    (-(2**63), generate_text(912, 30)),
    (2**62, generate_text(912, 30)),
]


def documents(spark, rows, *conflicting_columns):
    """Create a multi-partition documents DataFrame, with extra columns that collide with an operator's own names."""
    rows = create_df(spark, rows, DOCUMENT_SCHEMA).repartition(3)
    return rows.selectExpr(
        "*", *(f"'clash' AS `{name}`" for name in conflicting_columns)
    )


def lower(text):
    return (text or "").translate(_TO_LOWER)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
