"""Test token counts against the tokenizer libraries' output for the full, unchunked texts."""

import os
from pathlib import Path
from random import Random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tallyfit.llm import queries
from tallyfit.llm.token_counts import count_tokens
from tallyfit.sources.tables import read_table
from tests.llm.corpus import collect_by_doc_id, documents, generate_text
from tests.support import assert_rows, physical_plan, collect_rows, get_sample_data_dir

TEXT_FRAGMENTS = [*" \n\r\t▁é😀中文ﬁ\xa0\u0301\x00;'"]
TEXT_FRAGMENTS += [
    "   ",
    "the",
    "in",
    "'s",
    "123",
    "aaaa",
    "<s>",
    "<|endoftext|>",
    " Word",
]


def make_reference_token_counter(filename):
    path = str(Path(os.environ["TOKENIZER_DIR"], filename))
    if filename.endswith(".model"):
        processor = SentencePieceProcessor(model_file=path)
        return path, lambda text: len(processor.encode(text or ""))
    tokenizer = Tokenizer.from_file(path)
    return path, lambda text: len(
        tokenizer.encode(text or "", add_special_tokens=False)
    )


@pytest.mark.parametrize(
    "name", ["piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json"]
)
def test_chunking_preserves_token_counts(spark, name):
    path, reference_counter = make_reference_token_counter(name)
    texts = [
        "".join(Random(seed).choices(TEXT_FRAGMENTS, k=seed)) for seed in range(300)
    ]
    texts += [None, " ", "a" * 5000, " " * 5000, "中文" * 2000, generate_text(5000, 1)]
    counts_df = count_tokens(
        documents(spark, texts), path, part_chars=3, batch_bytes=500
    )
    assert collect_by_doc_id(counts_df, "n_tokens") == [
        reference_counter(text) for text in texts
    ]
    assert collect_by_doc_id(counts_df, "n_bytes") == [
        len((text or "").encode()) for text in texts
    ]
    assert "Exchange" not in physical_plan(counts_df)


def test_sample_document_counts_match_reference(spark):
    _, reference_counter = make_reference_token_counter(queries.TOKENIZER_FILE)
    rows = collect_rows(
        read_table(spark, get_sample_data_dir("sf0.001"), "documents").select(
            "doc_id", "text"
        )
    )
    expected = [
        (
            doc_id,
            len(text.encode()),
            reference_counter(text),
            reference_counter(text) > 4096,
        )
        for doc_id, text in rows
    ]
    assert_rows(queries.token_counts(spark, get_sample_data_dir("sf0.001")), expected)


def test_rejects_unsupported_vocabulary_formats(spark):
    with pytest.raises(ValueError, match=".model or .json"):
        count_tokens(documents(spark, []), "ranks.tiktoken")
