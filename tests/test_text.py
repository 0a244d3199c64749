"""Tests for tokenization, path stems, n-grams and token filters."""

import sys

import pytest
from pyspark.sql import functions as F

from gramsieve.functions import filters, text
from gramsieve.functions.filters import (
    ByteTokens,
    ColumnPredicate,
    KeepList,
    Matching,
    PythonPredicate,
)
from gramsieve.operators.terms import TermSpec, extract_occurrences
from tests.helpers import frame, collect_rows

CHARACTERS = [
    chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code <= 0xDFFF
]
WHITE_SPACE = "".join(filter(str.isspace, CHARACTERS))


def evaluate_expression(spark, expression, *values):
    return [
        row[0]
        for row in collect_rows(
            frame(spark, "value string", [(value,) for value in values]).select(
                expression
            )
        )
    ]


def test_tokenization_matches_python_split_for_all_unicode(spark):
    all_chars = "x".join(CHARACTERS)
    assert evaluate_expression(spark, text.tokens("value"), all_chars) == [
        all_chars.split()
    ]


def test_null_and_blank_texts_have_no_tokens(spark):
    assert evaluate_expression(spark, text.tokens("value"), None, "", WHITE_SPACE) == [
        [],
        [],
        [],
    ]
    assert evaluate_expression(
        spark, text.has_tokens("value"), None, WHITE_SPACE, " x"
    ) == [False, False, True]


def test_trim_strips_only_whitespace(spark):
    trimmed = "\N{ZERO WIDTH SPACE}a \t\xe0"
    assert evaluate_expression(
        spark, text.trim("value"), WHITE_SPACE + trimmed + WHITE_SPACE
    ) == [trimmed]


def test_path_stem(spark):
    cases = {
        "/d.x/a.bytes": "a",
        "a.b.c": "a.b",
        "d.x/abc": "abc",
        "a.": "a",
        ".hidden": "",
        "d/ a .b \r": "a ",
    }
    assert evaluate_expression(spark, text.path_stem("value"), *cases) == list(
        cases.values()
    )


@pytest.mark.parametrize(
    "n, terms",
    [
        (1, ["a", "b", "a", "b"]),
        (2, ["a b", "b a", "a b"]),
        (4, ["a b a b"]),
        (5, []),
        (9, []),
    ],
)
def test_ngrams(spark, n, terms):
    assert evaluate_expression(
        spark, text.ngrams(text.tokens("value"), n), "a b\na  b", None
    ) == [terms, []]


@pytest.mark.parametrize("n", [0, -1, 1.5])
def test_invalid_ngram_order_is_rejected(spark, n):
    with pytest.raises(ValueError, match="n must be"):
        text.ngrams(F.col("tokens"), n)
    with pytest.raises(ValueError, match="n must be"):
        TermSpec(n)


@pytest.fixture(
    params=["bytes", "pattern", "column", "python", "short list", "long list"]
)
def byte_filter(request, spark, monkeypatch):
    allowed_tokens = ["44", "56", "8D"]
    if request.param == "long list":
        monkeypatch.setattr(filters, "MAX_INLINE_TOKENS", 2)
    return {
        "bytes": ByteTokens(),
        "pattern": Matching("44|56|8D"),
        "column": ColumnPredicate(lambda token: token.isin(allowed_tokens)),
        "python": PythonPredicate(allowed_tokens.count),
    }.get(
        request.param,
        KeepList(
            frame(
                spark,
                "token string",
                [(token,) for token in [*allowed_tokens, "56", None, "ff "]],
            )
        ),
    )


def test_ngrams_are_built_after_token_filtering(spark, byte_filter):
    texts = [
        (1, "00401000 56 ?? 8D\n00401010 ff 56, x8D 44"),
        (2, None),
        (3, "??"),
        (4, "44 44"),
    ]
    corpus_df = frame(spark, "doc_id int, text string", texts)
    assert dict(collect_rows(byte_filter.tokenize(corpus_df))) == {
        1: ["56", "8D", "44"],
        2: [],
        3: [],
        4: ["44", "44"],
    }
    terms_df = extract_occurrences(corpus_df, TermSpec(2, byte_filter))
    assert sorted(collect_rows(terms_df)) == [
        (1, 1, "56 8D"),
        (1, 2, "8D 44"),
        (4, 1, "44 44"),
    ]


def test_tokenize_does_not_merge_rows_with_duplicate_keys(spark, byte_filter):
    corpus_df = frame(
        spark,
        "doc_id int, text string",
        [(1, "44 56"), (1, "8D 44"), (1, "8D 44"), (1, None), (1, None)],
    )
    token_lists = sorted(
        tokens for _, tokens in collect_rows(byte_filter.tokenize(corpus_df))
    )
    assert token_lists == [[], [], ["44", "56"], ["8D", "44"], ["8D", "44"]]


def test_different_filters_have_distinct_descriptions(spark):
    def describe_filters(allowed_token):
        keep_list = KeepList(frame(spark, "token string", [(allowed_token,)]))
        predicates = ColumnPredicate(
            lambda token: token == allowed_token
        ), PythonPredicate(allowed_token.__eq__, name=allowed_token)
        return {
            TermSpec(1, token_filter).describe()
            for token_filter in (Matching(allowed_token), keep_list, *predicates)
        }

    assert (
        describe_filters("a") == describe_filters("a")
        and len(describe_filters("a") | describe_filters("b")) == 8
    )
    with pytest.raises(ValueError, match="name"):
        PythonPredicate(str.isupper).describe()


def test_empty_keep_list_drops_all_tokens(spark):
    corpus_df = frame(spark, "doc_id int, text string", [(1, "mov")])
    assert collect_rows(
        KeepList(frame(spark, "token string", [(None,)])).tokenize(corpus_df)
    ) == [(1, [])]
