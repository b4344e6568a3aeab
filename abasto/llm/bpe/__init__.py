"""Byte-pair encoding and decoding with a tokenization automaton."""

from abasto.llm.bpe.codec import WordBpe, decode, encode, load_tokenizer

__all__ = ["WordBpe", "decode", "encode", "load_tokenizer"]
