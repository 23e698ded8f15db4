"""Load tokenizer files and encode individual strings."""

from __future__ import annotations

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers

# Pre-tokenization regex that byte-level tokenizers apply before BPE merges.
_BYTE_LEVEL_SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Bytes that map to themselves in a byte-level vocabulary. The rest map to code points starting at U+0100.
_PRINTABLE_BYTES = [*range(33, 127), *range(161, 173), *range(174, 256)]
# tiktoken's regex engine overflows its stack on longer runs of whitespace.
_FAST_PATH_MAX_CHARS = 2**19
WORD_BOUNDARY_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


class ByteLevelCodec:
    """Byte-level BPE codec that loads a ``tokenizers`` JSON definition and matches that library's output.

    When the merges can be derived from the token ids alone, as in a trained vocabulary, encoding uses ``tiktoken``,
    which is about five times as fast.
    """

    prefix = b""

    def __init__(self, definition: bytes) -> None:
        config = json.loads(definition)
        _require_byte_level(config)
        tokenizer = tokenizers.Tokenizer.from_buffer(definition)
        non_printable_bytes = [
            byte for byte in range(256) if byte not in _PRINTABLE_BYTES
        ]
        to_latin1 = {
            256 + index: byte for index, byte in enumerate(non_printable_bytes)
        }
        self._definition = definition
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        vocab = {
            token: token_id
            for token, token_id in config["model"]["vocab"].items()
            if token not in self._special
        }
        self._ranks = {
            token.translate(to_latin1).encode("latin-1"): token_id
            for token, token_id in vocab.items()
        }
        merged_ids = [
            vocab["".join(pair).replace(" ", "")] for pair in config["model"]["merges"]
        ]
        self._merges_by_id = (
            merged_ids == sorted(set(merged_ids))
            and len(vocab) == 256 + len(merged_ids)
            and all(len(tokenizer.model.tokenize(token)) == 1 for token in vocab)
        )
        id_to_bytes = {token_id: token for token, token_id in self._ranks.items()}
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self._special.items()
        }
        self.spellings = pa.array(
            [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 2)],
            pa.large_binary(),
        )
        # Maximum distance, in bytes, at which a character can affect how the text is split.
        self.reach = 32 + max(
            (len(token.encode()) for token in self._special), default=0
        )
        self._fast: tiktoken.Encoding | None = None
        self._library: tokenizers.Tokenizer | None = None

    def encode(self, text: str) -> np.ndarray:
        """Encode a string as token ids. Special tokens in the text are recognised, but none are added."""
        if self._merges_by_id and len(text) <= _FAST_PATH_MAX_CHARS:
            self._fast = self._fast or tiktoken.Encoding(
                "byte-level",
                pat_str=_BYTE_LEVEL_SPLIT,
                mergeable_ranks=self._ranks,
                special_tokens=self._special,
            )
            return self._fast.encode_to_numpy(text, allowed_special="all").view(
                np.int32
            )
        self._library = self._library or tokenizers.Tokenizer.from_buffer(
            self._definition
        )
        self._library.no_truncation()
        self._library.no_padding()
        return np.array(
            self._library.encode(text, add_special_tokens=False).ids, np.int32
        )

    def spell(self, ids: np.ndarray) -> bytes:
        """Decode token ids to bytes, skipping out-of-vocabulary ids."""
        tokens = self.spellings.take(
            np.minimum(ids.astype(np.uint32), len(self.spellings) - 1)
        )
        return tokens.buffers()[2][: tokens.total_values_length].to_pybytes()

    def lengths(self, pre_tokens: list[bytes]) -> list[int]:
        """Return the token count of each pre-token."""
        return [len(self.encode(pre_token.decode())) for pre_token in pre_tokens]


class SentencePieceCodec:
    """Codec for SentencePiece models with no text normalisation and no pieces that span word boundaries."""

    def __init__(self, definition: bytes) -> None:
        model = sentencepiece.SentencePieceProcessor(model_proto=definition)
        self.prefix = b" " if model.normalize("a") != "a" else b""
        probe = "\N{LATIN SMALL LIGATURE FI}  A\t\n "
        is_verbatim = (
            model.normalize(probe).replace(WORD_BOUNDARY_MARKER, " ")
            == self.prefix.decode() + probe
        )
        pieces = model.id_to_piece(list(range(model.vocab_size())))
        if not is_verbatim or any(
            WORD_BOUNDARY_MARKER in piece.lstrip(WORD_BOUNDARY_MARKER)
            for piece in pieces
        ):
            raise ValueError(
                "The model must neither normalise text nor have pieces that span words."
            )
        self._definition = definition
        self._model: sentencepiece.SentencePieceProcessor | None = None

    def lengths(self, pre_tokens: list[bytes]) -> list[int]:
        """Return the token count of each pre-token. A text's first pre-token must already start with ``prefix``."""
        if self._model is None:
            self._model = sentencepiece.SentencePieceProcessor(
                model_proto=self._definition
            )
        # The model re-adds the prefix except on empty input, where the pre-token was a single space (one piece).
        encoded = self._model.encode(
            [pre_token.removeprefix(self.prefix) for pre_token in pre_tokens],
            num_threads=1,
        )
        return [len(ids) or 1 for ids in encoded]


def _require_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_supported = (
        model["type"] == "BPE"
        and not any(
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            token[flag]
            for token in config["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        )
    )
    if not is_supported:
        raise ValueError(
            "The tokenizer must be a byte-level BPE that neither normalises nor pads its text."
        )
