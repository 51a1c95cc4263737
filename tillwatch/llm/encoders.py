"""Public tokenizers as Arrow kernels that encode each different word of a chunk of texts once.

Neither kind of tokenizer lets a token reach from a visible character into a following space. A text can therefore be
cut at such places into words that each begin with their space, and its tokens are those of its words, end to end.
"""

import os
from abc import ABC, abstractmethod
from functools import cached_property
from itertools import batched, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tillwatch.llm.arrays import (
    CHUNK_BYTES,
    byte_lengths,
    concat_text_bytes,
    chunk_by_size,
    prefix_sums,
)
from tillwatch.llm.vocabularies import tokenizer_file

BYTE_LEVEL_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"

_PIECE_SPACE = "\u2581"
_WORDS_PER_LINE = 64
_LINES_PER_BATCH = 64

# Whether a byte can be the last one of a white character. Leaving a text uncut there is always right.
_WHITESPACE_CHARS = [chr(point) for point in range(0x3001) if chr(point).isspace()] + [
    _PIECE_SPACE
]
_IS_WHITESPACE_END_BYTE = np.isin(
    np.arange(256), [character.encode()[-1] for character in _WHITESPACE_CHARS]
)


class Words(NamedTuple):
    """Texts as numbers of `distinct` words. Those of text `i` are `numbers[bounds[i] : bounds[i + 1]]`."""

    distinct: pa.Array
    numbers: np.ndarray
    bounds: np.ndarray


def _split_before_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    space = pa.scalar(" ", texts.type)
    nothing = pa.scalar("", texts.type)
    data, offsets = concat_text_bytes(
        pc.binary_join_element_wise(space, texts.fill_null(nothing), nothing)
    )
    view = np.frombuffer(data, np.uint8)
    is_cut = np.append(view == ord(" "), True)
    spaces = np.flatnonzero(is_cut[1:])
    is_cut[spaces[_IS_WHITESPACE_END_BYTE[view[spaces]]] + 1] = False
    is_cut[offsets - 1] = False
    is_cut[offsets] = True
    cuts = np.flatnonzero(is_cut).astype(np.int32)
    words = pa.Array.from_buffers(
        pa.binary(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(data)]
    )
    return words, np.diff(np.searchsorted(cuts, offsets))


def split_space_prefixed_words(texts: pa.Array) -> Words:
    """The words of each text with a space before it. Only a null or empty text has a word that is just that space."""
    words, counts = zip(
        *(
            _split_before_spaces(texts[part])
            for part in chunk_by_size(byte_lengths(texts), CHUNK_BYTES)
        )
    )
    encoded = pa.chunked_array(words).dictionary_encode().chunks
    numbers = np.concatenate([chunk.indices for chunk in encoded])
    return Words(
        encoded[-1].dictionary.cast(pa.large_binary()),
        numbers,
        prefix_sums(np.concatenate(counts)),
    )


class Encoder(ABC):
    """A tokenizer. It carries the content of its file, so that executors need no copy of that."""

    def __init__(self, path: str):
        self._definition = Path(path).read_bytes()

    def __getstate__(self) -> dict:
        return {"_definition": self._definition}

    @abstractmethod
    def _spellings(self) -> list[bytes]:
        """The bytes that each id stands for."""

    @abstractmethod
    def _ids(self, lines: list[str]) -> list[list[int]]:
        """The ids of lines that begin with a space, without special tokens."""

    @cached_property
    def token_bytes(self) -> pa.Array:
        """The bytes of each id."""
        return pa.array(self._spellings(), pa.large_binary())

    def encode(
        self, words: pa.Array, words_per_line: int = _WORDS_PER_LINE
    ) -> pa.ListArray:
        """The ids of each of the `Words.distinct`, or none if their bytes do not spell that word again.

        A call of the tokenizer is dear, so words go through it in lines, and the tokens are dealt out again by size.
        """
        data, offsets = concat_text_bytes(words)
        follows_white = _IS_WHITESPACE_END_BYTE[
            np.frombuffer(data, np.uint8)[offsets[:-1] - 1]
        ]
        firsts = np.append(
            np.flatnonzero(
                follows_white | (np.arange(len(words)) % words_per_line == 0)
            ),
            len(words),
        )
        lines = [data[start:stop] for start, stop in pairwise(offsets[firsts])]
        parts = (
            self._ids([line.decode(errors="replace") for line in part])
            for part in batched(lines, _LINES_PER_BATCH)
        )
        of_lines = pa.concat_arrays(
            [pa.array(part, pa.list_(pa.int32())) for part in parts]
        )

        tokens = pa.ListArray.from_arrays(
            of_lines.offsets, self.token_bytes.take(of_lines.values)
        )
        is_spelled = pc.equal(
            pc.binary_join(tokens, pa.scalar(b"", words.type)),
            pa.array(lines, words.type),
        )
        ids = of_lines.filter(is_spelled).values
        is_settled = np.repeat(is_spelled, np.diff(firsts))
        token_offsets = prefix_sums(byte_lengths(self.token_bytes).take(ids))
        bounds = np.searchsorted(
            token_offsets, prefix_sums(np.diff(offsets) * is_settled)
        )
        of_words = pa.ListArray.from_arrays(bounds, ids)
        if words_per_line == 1 or is_settled.all():
            return of_words
        places = np.where(
            is_settled, np.arange(len(words)), len(words) - 1 + np.cumsum(~is_settled)
        )
        return pa.concat_arrays(
            [of_words, self.encode(words.filter(~is_settled), 1)]
        ).take(places)


class ByteLevelEncoder(Encoder):
    """Byte-level BPE from a JSON file of the `tokenizers` library, by default `BYTE_LEVEL_FILE`."""

    def __init__(self, path: str | None = None):
        super().__init__(path or tokenizer_file(BYTE_LEVEL_FILE))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_buffer(self._definition)
        tokenizer.encode_special_tokens = True
        return tokenizer

    def _spellings(self) -> list[bytes]:
        # Entries show a printable Latin-1 byte as itself, and the others as the characters from U+0100 on.
        hidden = [
            byte
            for byte in range(256)
            if byte == ord(" ") or not chr(byte).isprintable()
        ]
        to_latin = dict(enumerate(hidden, 0x100))
        entries = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        return [entry.translate(to_latin).encode("latin-1") for entry in entries]

    def _ids(self, lines: list[str]) -> list[list[int]]:
        # A task has one core, which the library's own threads would not respect.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                lines, add_special_tokens=False
            )
        ]


class PieceEncoder(Encoder):
    """A SentencePiece BPE model that puts a space before its input, by default `PIECE_FILE`."""

    def __init__(self, path: str | None = None):
        super().__init__(path or tokenizer_file(PIECE_FILE))

    @cached_property
    def _model(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._definition)

    def _spellings(self) -> list[bytes]:
        return [
            (
                bytes.fromhex(piece[3:5])
                if self._model.is_byte(number)
                else piece.replace(_PIECE_SPACE, " ").encode()
            )
            for number, piece in enumerate(
                map(self._model.id_to_piece, range(self._model.get_piece_size()))
            )
        ]

    def _ids(self, lines: list[str]) -> list[list[int]]:
        return self._model.encode([line[1:] for line in lines], num_threads=1)
