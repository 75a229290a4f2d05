"""Count the tokens in each text with a pretrained tokenizer."""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfit.llm.columns import sanitize_text
from tallyfit.llm.words import byte_slices, counts_to_offsets


class _SentencePieceTokenizer:
    def __init__(self, model_bytes: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=model_bytes)
        pieces = [
            self._model.id_to_piece(i)
            for i in range(len(self._model))
            if not self._model.is_byte(i)
        ]
        self._neighbours = {
            piece[i : i + 2] for piece in pieces for i in range(len(piece) - 1)
        }

    def lengths(self, texts: list[str]) -> list[int]:
        return [len(ids) for ids in self._model.encode(texts, num_threads=1)]

    def separates(self, characters: str) -> bool:
        """Return whether no piece contains the leading character pair and normalisation changes no character."""
        escaped = characters.replace(" ", "▁")
        if escaped[0] == "▁" or escaped[:2] in self._neighbours:
            return False
        return self._model.normalize(characters).endswith(escaped)


class _JsonTokenizer:
    def __init__(self, model_bytes: bytes):
        self._model = tokenizers.Tokenizer.from_buffer(model_bytes)
        self._model.no_truncation()
        self._model.no_padding()
        pre_tokenizer = self._model.pre_tokenizer
        added_tokens = self._model.get_added_tokens_decoder().values()
        splits_words = (
            pre_tokenizer is not None
            and len(pre_tokenizer.pre_tokenize_str("a b")) == 2
        )
        self._ends_at_spaces = splits_words and not any(
            " " in token.content or token.rstrip for token in added_tokens
        )

    def lengths(self, texts: list[str]) -> list[int]:
        return [
            len(encoding)
            for encoding in self._model.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def separates(self, characters: str) -> bool:
        """Return whether the first character ends a word and a single space separates it from the next word."""
        return (
            self._ends_at_spaces and characters[1] == " " and characters[::2].isalnum()
        )


_Tokenizer = _SentencePieceTokenizer | _JsonTokenizer
_TOKENIZERS_BY_SUFFIX = {".model": _SentencePieceTokenizer, ".json": _JsonTokenizer}


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    text: str = "text",
    part_chars: int = 1024,
    batch_bytes: int = 2**20,
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8 length) and ``n_tokens`` (token count without added special tokens).

    ``tokenizer_path`` is a SentencePiece ``.model`` or a ``tokenizers`` ``.json`` file on the driver; it is
    shipped to the executors with the job. Tasks encode about ``batch_bytes`` at a time and return only counts.
    No shuffle is needed. Texts are split into chunks of about ``part_chars`` characters, only at guaranteed token
    boundaries, so chunking does not affect the count. A span with no such boundary is encoded as one chunk.

    Null and empty texts have 0 bytes and 0 tokens. Rows are processed independently, so duplicates are
    preserved and empty input returns no rows. Existing ``n_bytes`` and ``n_tokens`` columns are overwritten.
    """
    path = Path(tokenizer_path)
    if path.suffix not in _TOKENIZERS_BY_SUFFIX:
        raise ValueError(f"expected a .model or .json tokenizer, not {path.name}")
    if part_chars < 2:
        raise ValueError("part_chars must be at least 2")
    tokenizer_cls = _TOKENIZERS_BY_SUFFIX[path.suffix]
    model_bytes = path.read_bytes()

    def token_counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = tokenizer_cls(model_bytes)
        for texts in batches:
            groups = (
                texts[group].to_pylist() for group in byte_slices(texts, batch_bytes)
            )
            yield pa.array(
                np.concatenate(
                    [
                        _count_batch_tokens(tokenizer, group, part_chars, batch_bytes)
                        for group in groups
                    ]
                )
            )

    n_tokens = F.arrow_udf(token_counts, "bigint")(sanitize_text(text))
    n_bytes = F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint")
    return docs.withColumns({"n_bytes": n_bytes, "n_tokens": n_tokens})


def _count_batch_tokens(
    tokenizer: _Tokenizer, texts: list[str], part_chars: int, batch_bytes: int
) -> np.ndarray:
    """Count each text's tokens in chunks. Tokenizers treat the start of a text specially, so consecutive
    chunks overlap by one character, and that character's standalone token count is subtracted.
    """
    chunks_by_text = [list(_split_text(tokenizer, text, part_chars)) for text in texts]
    all_chunks = pa.array(
        [chunk for chunks in chunks_by_text for chunk in chunks], pa.large_string()
    )
    lengths = np.concatenate(
        [
            tokenizer.lengths(all_chunks[batch].to_pylist())
            for batch in byte_slices(all_chunks, batch_bytes)
        ]
    )
    overlaps = tokenizer.lengths(
        [
            chunk[0] if i else ""
            for chunks in chunks_by_text
            for i, chunk in enumerate(chunks)
        ]
    )
    return np.add.reduceat(
        lengths - overlaps,
        counts_to_offsets([len(chunks) for chunks in chunks_by_text])[:-1],
    )


def _split_text(tokenizer: _Tokenizer, text: str, part_chars: int) -> Iterator[str]:
    start, end = 0, part_chars
    while end < len(text) - 1:
        if tokenizer.separates(text[end - 1 : end + 2]):
            yield text[start:end]
            start, end = end - 1, end + part_chars
        else:
            end += 1
    yield text[start:]
