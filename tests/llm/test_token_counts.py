"""Tests comparing token counts with tokenizer library output on unchunked texts."""

from __future__ import annotations

import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models

from stencilmart.llm import queries
from stencilmart.llm.token_counts import (
    DEFAULT_TOKENIZER,
    Encoder,
    count_tokens,
    count_tokens_per_text,
)
from tests.llm.conftest import DOCS_SCHEMA, generate_text
from tests.support import assert_rows

TEXT_FRAGMENTS = [
    *" \n\t\r\x85\xa0\u2003\u3000'.1é中😀\u0301",
    " ",
    " ",
    "'s",
    "the",
    "<|endoftext|>",
    "<s>",
]


def get_tokenizer_path(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def count_tokens_unchunked(name: str, texts: list[str]) -> list[int]:
    path = str(get_tokenizer_path(name))
    if name.endswith(".model"):
        return list(map(len, SentencePieceProcessor(model_file=path).encode(texts)))
    return list(
        map(
            len, Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
        )
    )


def test_sample_documents_match_reference(spark, sample, sample_texts):
    counts = count_tokens_unchunked(DEFAULT_TOKENIZER, list(sample_texts.values()))
    expected = [
        (doc_id, len(text.encode()), count, count > 1024)
        for (doc_id, text), count in zip(sample_texts.items(), counts)
    ]
    assert_rows(queries.document_tokens(spark, sample), expected)


@pytest.mark.parametrize(
    "name", [DEFAULT_TOKENIZER, "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_chunk_and_batch_boundaries_do_not_affect_counts(name):
    rng = random.Random(1)
    path = get_tokenizer_path(name)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(40))) for _ in range(1500)
    ]
    encoder = Encoder(path.read_bytes(), path.suffix)
    assert encoder.allows_cuts()
    for batch_bytes in (97, 1 << 20):
        counts = count_tokens_per_text(
            pa.array(["skipped", *texts])[1:], encoder, batch_bytes, cut=True
        )
        assert counts.tolist() == count_tokens_unchunked(name, texts)


def test_chunking_is_disabled_when_tokens_span_words():
    tokenizer = Tokenizer(models.WordLevel({"?": 0}, unk_token="?"))
    assert not Encoder(tokenizer.to_str().encode(), ".json").allows_cuts()


def test_handles_edge_case_rows(frame):
    schema = f"{DOCS_SCHEMA}, n_tokens string"
    long_text = generate_text(1, 100_000)
    rows = [
        (1, None),
        (None, ""),
        (2, long_text),
        (3, "x" * 30_000),
        (4, "a b"),
        (4, "a b"),
    ]
    result_df = count_tokens(
        frame(schema, *((*row, None) for row in rows)), batch_bytes=20_000
    )
    counts = count_tokens_unchunked(DEFAULT_TOKENIZER, [text or "" for _, text in rows])
    assert_rows(
        result_df.drop("text"), [(row[0], count) for row, count in zip(rows, counts)]
    )
    assert count_tokens(frame(schema)).collect() == []
    with pytest.raises(ValueError, match="not a .json or .model"):
        count_tokens(frame(schema), "ranks.txt")
