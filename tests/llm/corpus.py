"""Small test corpora. All texts are synthetic."""

import os
import random
import re

from pyspark.sql.functions import lit

from tests.helpers import make_df

SYLLABLES = [
    "an",
    "be",
    "di",
    "én",
    "for",
    "gu",
    "ing",
    "ka",
    "lo",
    "mi",
    "nor",
    "os",
    "pa",
    "ré",
    "st",
    "the",
    "ü",
]

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "doc",
    "row",
    "id",
    "score",
    "kept",
    "fingerprint",
    "removed",
    "group",
    "length",
    "host",
    "rank",
    "a.b",
]


def get_tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_sentence(rng, n_words=10):
    return (
        " ".join(
            "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
        ).capitalize()
        + "."
    )


def generate_text(rng, lines=5):
    return "\n".join(
        " ".join(generate_sentence(rng, rng.randint(8, 14)) for _ in range(2))
        for _ in range(lines)
    )


def documents(spark, texts):
    """Create a multi-partition documents DataFrame with sequential IDs starting at 0."""
    return make_df(spark, "doc_id bigint, text string", enumerate(texts)).repartition(3)


_draw = random.Random(0)
_REPEATED = generate_text(_draw)
_TIED = generate_text(_draw)

# Null IDs and texts, empty and very long texts, a duplicate row, a duplicate ID and a duplicate text.
EDGE_CASE_ROWS = [
    (None, None),
    (None, generate_text(_draw)),
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r"),
    (4, _REPEATED),
    (4, _REPEATED),
    (5, generate_text(_draw)),
    (5, generate_text(_draw)),
    (6, _TIED),
    (7, _TIED),
    (8, generate_text(_draw, lines=17_000)),
    (9, "x" * 70_000),
    (-(2**63), "Éa \x00 😀\u00a0b\u2028c\x85d"),
]


def with_conflicting_columns(df):
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})


def make_edge_case_documents(spark, doc_rows=EDGE_CASE_ROWS):
    return with_conflicting_columns(
        make_df(spark, "doc_id bigint, text string", doc_rows)
    )
