"""Encode and decode a corpus with a byte-level BPE vocabulary that uses an end-of-word suffix.

Text is split into words by the tokenizer file's own normalizer and pre-tokenizer, so Unicode
handling matches the original tokenizer. The automaton converts words to token ids and back.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer
from tokenizers.normalizers import Normalizer
from tokenizers.pre_tokenizers import ByteLevel, PreTokenizer

from abasto.functions.sqltext import quoted
from abasto.llm.arrays import (
    to_list_array,
    list_lengths,
    lengths_to_offsets,
    pack_int32_lists,
    segment_sums,
    split_words,
    to_python_strings,
)
from abasto.llm.batches import (
    add_batch_columns,
    add_batch_columns_chunked,
    iter_slices,
    sanitize_utf8,
)
from abasto.llm.bpe.automaton import NO_TOKEN, TokenAutomaton, compile_merges

# Duplicate chunks are encoded only once per slice, so larger slices are more efficient.
_SLICE_BYTES = 1 << 24
_WALK_BYTES = 1 << 18
_RESULT_BYTES = 1 << 20

# The automaton represents each special token as a single Unicode private-use character.
_PRIVATE_USE_START = 0xF0000


@dataclass(frozen=True)
class WordBpe:
    """A compiled tokenizer. Its size depends only on the vocabulary: a few MB for 50,000 tokens."""

    normalizer: Normalizer
    pre_tokenizer: PreTokenizer
    special_pattern: re.Pattern
    special_words: dict[str, str]
    automaton: TokenAutomaton

    def encode(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        """Yield the token ids of each text, in batches.

        Whitespace is only a delimiter, so texts are first split on it and the resulting chunks,
        which often repeat, are deduplicated before encoding.
        """
        chunks = split_words(texts)
        vocab_slices = [
            chunks.vocabulary[part]
            for part in iter_slices(chunks.vocabulary, _WALK_BYTES)
        ]
        encoded = [
            self._encode_chunks(to_python_strings(part))
            for part in vocab_slices or [chunks.vocabulary]
        ]
        ids_by_chunk = pa.concat_arrays(encoded)
        offsets = lengths_to_offsets(chunks.per_text)
        for part in iter_slices(texts, _RESULT_BYTES):
            ids = ids_by_chunk.take(
                chunks.ids[offsets[part.start] : offsets[part.stop]]
            )
            yield to_list_array(
                segment_sums(chunks.per_text[part], list_lengths(ids)), ids.flatten()
            )

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Join token labels with spaces, the default for a tokenizer file with no decoder."""
        return self.automaton.emit(token_ids, " ")

    def _encode_chunks(self, chunks: Sequence[str]) -> pa.ListArray:
        words_by_chunk = [self._pre_split(chunk) for chunk in chunks]
        words = [word for chunk_words in words_by_chunk for word in chunk_words]
        word_lengths = np.array([len(word) for word in words], np.int64)
        symbols = np.frombuffer("".join(words).encode("utf-32-le"), "<i4") * 2
        symbols[np.cumsum(word_lengths) - 1] += 1
        tokens = self.automaton.walk(symbols, word_lengths)
        tokens_per_word = segment_sums(word_lengths, tokens != NO_TOKEN)
        tokens_per_chunk = segment_sums(
            [len(chunk_words) for chunk_words in words_by_chunk], tokens_per_word
        )
        return to_list_array(tokens_per_chunk, tokens[tokens != NO_TOKEN])

    def _pre_split(self, chunk: str) -> list[str]:
        words = []
        for segment in self.special_pattern.split(chunk):
            if segment in self.special_words:
                words.append(self.special_words[segment])
            else:
                normalized = self.normalizer.normalize_str(segment)
                words += [
                    word for word, _ in self.pre_tokenizer.pre_tokenize_str(normalized)
                ]
        return words


def load_tokenizer(path: str) -> WordBpe:
    """Load and compile a ``tokenizers`` JSON file. The file is only needed on the driver."""
    spec_json = Path(path).read_text(encoding="utf-8")
    spec = json.loads(spec_json)
    hf_tokenizer = Tokenizer.from_str(spec_json)
    _validate_tokenizer_spec(spec, hf_tokenizer, path)
    vocab = spec["model"]["vocab"]
    suffix = spec["model"]["end_of_word_suffix"]
    special_ids = {token["content"]: token["id"] for token in spec["added_tokens"]}
    special_words = {
        text: chr(_PRIVATE_USE_START + index) for index, text in enumerate(special_ids)
    }

    # A symbol is 2 * code point, plus 1 if the character ends a word.
    symbols = {
        special_ids[text]: 2 * ord(word) + 1 for text, word in special_words.items()
    }
    for char in sorted(ByteLevel.alphabet()):
        symbols |= {vocab[char]: 2 * ord(char), vocab[char + suffix]: 2 * ord(char) + 1}
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair
        for pair in spec["model"]["merges"]
    )
    merges = [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
    id_to_label = {token: label for label, token in (vocab | special_ids).items()}
    labels = [id_to_label.get(token, "") for token in range(max(id_to_label) + 1)]

    longest_first = sorted(map(re.escape, special_ids), key=len, reverse=True)
    pattern = re.compile(f"({'|'.join(longest_first) or '(?!)'})")
    automaton = compile_merges(labels, symbols, merges)
    return WordBpe(
        hf_tokenizer.normalizer,
        hf_tokenizer.pre_tokenizer,
        pattern,
        special_words,
        automaton,
    )


def encode(
    docs: DataFrame,
    tokenizer: WordBpe,
    column: str = "text",
    packed: bool = False,
    with_decoded: bool = False,
) -> DataFrame:
    """Add a ``token_ids`` column for the full text, with no added tokens, truncation or padding.

    The ids are an array or, if ``packed``, the little-endian int32 binary that trainers read.
    ``with_decoded`` also adds the output of :func:`decode`, avoiding a second Python worker per
    task.

    Null, empty and blank texts produce no tokens. A special token that appears literally in the
    text is encoded as its id. Running time is linear in text length, even for a single long word.
    """

    def encode_batch(texts: pa.Array) -> Iterator[list[pa.Array]]:
        for ids in tokenizer.encode(texts):
            output_ids = (
                pack_int32_lists(list_lengths(ids), ids.flatten().to_numpy())
                if packed
                else ids
            )
            yield [output_ids, tokenizer.decode(ids)] if with_decoded else [output_ids]

    schema = "token_ids binary" if packed else "token_ids array<int>"
    schema += ", decoded string" if with_decoded else ""
    return add_batch_columns_chunked(
        docs, sanitize_utf8(column), encode_batch, schema, _SLICE_BYTES
    )


def decode(docs: DataFrame, tokenizer: WordBpe, column: str = "token_ids") -> DataFrame:
    """Add a ``decoded`` column, skipping null and unknown ids. Null or empty arrays give ``""``."""
    token_ids = col(quoted(column))
    return add_batch_columns(
        docs, token_ids, lambda ids: [tokenizer.decode(ids)], "decoded string", 1 << 20
    )


def _validate_tokenizer_spec(spec: dict, hf_tokenizer: Tokenizer, path: str) -> None:
    model = spec["model"]
    pre_tokenizer = hf_tokenizer.pre_tokenizer
    suffix = model.get("end_of_word_suffix")
    unsupported_model_options = (
        "dropout",
        "continuing_subword_prefix",
        "ignore_merges",
    )
    unsupported_token_options = ("normalized", "single_word")
    if not (
        model["type"] == "BPE"
        and suffix
        and all(
            {char, char + suffix} <= model["vocab"].keys()
            for char in ByteLevel.alphabet()
        )
        and not any(model.get(option) for option in unsupported_model_options)
        and not any(
            token[option]
            for token in spec["added_tokens"]
            for option in unsupported_token_options
        )
        and hf_tokenizer.normalizer is not None
        and pre_tokenizer is not None
        and [word for word, _ in pre_tokenizer.pre_tokenize_str("a é")] == ["a", "Ã©"]
    ):
        raise ValueError(
            f"{path} is not a plain byte-level BPE with word ends and no white space"
        )
