"""Encode texts with byte-level tokenizers that split words at blanks and keep the blanks.

A text is cut before every blank that follows a word, and before most punctuation that
follows a Latin letter.  No token reaches across such a cut, so each piece, such as blanks
and a word, is encoded once, however often it occurs.
"""

from __future__ import annotations

import re
import zlib
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from scorebook.llm.texts import text_bytes
from scorebook.llm.token_files import SpanEncoder, as_byte_letters

#: A word of Latin letters with at most one space before it, then punctuation that neither starts a contraction nor a special token.
_PLAIN = re.compile(r"( ?[A-Za-zÀ-ÖØ-öø-įĲ-ſ]+)([!-&(-/:;=>?@\[-`{-~]*)")
_BLANKS = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_LETTERS = np.array([chr(byte).isascii() and chr(byte).isalpha() for byte in range(256)])
#: Neither starts a contraction nor occurs in a special token.
_PUNCTUATION = np.isin(np.arange(256), list(b'!"#$%&()*+,-./:;=?@[\\]^_`{}~'))
#: Blanks beyond ASCII, which join the blanks beside them: texts that have any are encoded whole.
_OTHER_BLANKS = r"[\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


class ByteEncoder(SpanEncoder):
    """Encode texts as the tokenizer does, piece by piece."""

    def __init__(self, definition: str) -> None:
        super().__init__(definition, _PLAIN, False, [" Abcde", "THEREFORE,", " Éléphantß!!", "ñandú).", " a"])

    def _part(self, part: str) -> bytes:
        """Ids of letters or of punctuation; the cuts leave few pieces that have both, so none are remembered."""
        return array("i", [one.id for one in self.tokenize(as_byte_letters(part))]).tobytes() if part else b""

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and where each text's ids start (one more at the end)."""
        data, offsets = text_bytes(texts)
        blank = _BLANKS[data]
        cut = blank.copy()
        cut[1:] &= ~blank[:-1]
        cut[1:] |= _PUNCTUATION[data[1:]] & _LETTERS[data[:-1]]
        whole = pc.fill_null(pc.match_substring_regex(texts, _OTHER_BLANKS), False)
        for row in np.flatnonzero(whole.to_numpy(zero_copy_only=False)):
            cut[offsets[row] : offsets[row + 1]] = False
        cut[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
        starts = np.flatnonzero(cut)
        return self.encode_spans(data, starts, np.append(starts[1:], len(data)), np.searchsorted(starts, offsets))


_encoders: dict[int, ByteEncoder] = {}


def byte_encoder(definition: str) -> ByteEncoder:
    """The encoder of a tokenizer definition; a worker builds it once."""
    key = zlib.crc32(definition.encode())
    if key not in _encoders:
        _encoders[key] = ByteEncoder(definition)
    return _encoders[key]
