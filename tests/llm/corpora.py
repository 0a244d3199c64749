"""Small test corpora. All text is synthetic."""

import os
import random
import re
from functools import cache

from tokenizers import Tokenizer

from tests.helpers import frame

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
NO_BROADCAST_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.gramsieve.maxBroadcastBytes": "-1",
}
# Large enough to broadcast a membership filter of a few thousand keys, but not a table of more than twenty.
LOW_BROADCAST_LIMIT_SETTINGS = NO_BROADCAST_SETTINGS | {
    "spark.gramsieve.maxBroadcastBytes": "1500"
}
# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMN_NAMES = (
    "label",
    "score",
    "kept",
    "size",
    "length",
    "offset",
    "count",
    "row",
    "root",
    "target",
    "block",
    "origin",
)

_SYLLABLES = "ka lo mi ra ne tu so vi da pe zu go".split()
_VOCABULARY = [
    a + b + c for a in _SYLLABLES for b in _SYLLABLES for c in ("", "n", "l")
]


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed, n_words=80):
    words = random.Random(seed).choices(_VOCABULARY, k=n_words)
    return "\n".join(
        " ".join(words[start : start + 16]).capitalize() + "."
        for start in range(0, n_words, 16)
    )


def make_corrupted_text(seed):
    """Generate prose that is deliberately corrupted in one of three ways."""
    words = words_of(prose(seed))
    return [
        " | ".join(words),
        " ".join(f"{word}###" for word in words),
        "!! ".join(words).upper(),
    ][seed % 3]


def make_toxic_text(seed, insults=("idiot", "moron", "loser", "scum", "stupid")):
    """Generate prose with a few insults inserted at random positions."""
    rng = random.Random(seed)
    words = words_of(prose(seed))
    for insult in rng.choices(insults, k=4):
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


def make_document_rows(texts, first_id=0):
    return [
        (first_id + i, text, "en", f"s{i % 3}", len(text or ""))
        for i, text in enumerate(texts)
    ]


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "One",
    "two  WORDS\n",
    "ÉTÉ été no break wide \x1c zero\x00byte 😀 漢字 it's <|endoftext|> é ́",
    "a line\n\n \na line\na line\r\n \n# * $ % & | < >",
    "go " * 40,
    prose(-1, 30_000),
    "x" * 20_000,
]
EDGE_CASE_ROWS = [
    *make_document_rows(EDGE_CASE_TEXTS, first_id=9000),
    *[(9100, prose(9100), "en", "s0", 5)] * 3,
    (9101, prose(9101), None, None, None),
    (9101, prose(9102), "en", "", 0),
    (None, prose(9103), "en", "s1", -1),
    (None, None, None, None, None),
    (-(2**63), prose(9104), "en", "É", 5),
]


def documents(spark, rows, clashing=False):
    docs = frame(spark, DOCUMENTS_SCHEMA, rows).repartition(3)
    return (
        docs.selectExpr("*", *[f"'own' AS {name}" for name in CONFLICTING_COLUMN_NAMES])
        if clashing
        else docs
    )


def labels(spark, pairs):
    return frame(spark, "doc_id bigint, label int", pairs)


def tokenizer_path(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def load_reference_tokenizer(name):
    return Tokenizer.from_file(tokenizer_path(name))


@cache
def reference_token_ids(text, end_id, name="word_bpe_49k.json"):
    return [
        *load_reference_tokenizer(name)
        .encode(text or "", add_special_tokens=False)
        .ids,
        end_id,
    ]
