"""Whole texts to token ids with a ``tokenizers`` file, encoding each distinct piece once.

A text is cut where a blank or line feed follows a visible character, and between a letter and a
mark such as a comma. Byte-level BPE, whose pattern splits there, and BPE with word ends never form
a token across such a place, so the ids of a text are the ids of its pieces in order. Files of other
tokenizers are refused. Ids of pieces are remembered in a table of fixed size, looked up for all
pieces of a block at once; only unknown pieces reach the tokenizer. A piece whose slot is taken moves
on to the next free one; a table that is half full starts anew.
Strings that look like special tokens are encoded as ordinary text.
"""

from __future__ import annotations

import json
import os
from itertools import chain

import numpy as np
from tokenizers import Tokenizer

from effortlens.llm.byte_text import Texts, byte_hashes

_SLOTS, _STEPS = 1 << 21, 16
_MOST_IDS = 1 << 22
#: The library's results take about a kilobyte for each piece, so few are held at a time.
_PIECES_AT_ONCE = 1024
_BEFORE_CUT = np.zeros(256, bool)
_BEFORE_CUT[0x21:0x7F] = True
_BEFORE_CUT[0x80:] = True
#: Letters and the marks that end a word in either kind of tokenizer.
_LETTER, _MARK = np.zeros(256, bool), np.zeros(256, bool)
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
_MARK[list(b".,;:!?")] = True
#: Leading byte pairs of three-byte characters among which are white space characters (U+1680,
#: U+2000..., U+205F, U+3000), and the two-byte ones (U+0085, U+00A0).
_WIDE_LEADS, _WIDE_SPACES = (0xE19A, 0xE280, 0xE281, 0xE380), (0xC285, 0xC2A0)

_encoders: dict[str, PieceEncoder] = {}


def _splits_at_blanks(tokenizer: dict) -> bool:
    """Whether a tokenizer file is of a kind whose tokens never cross from a visible character to a blank."""
    model, first = tokenizer["model"], tokenizer.get("pre_tokenizer") or {}
    steps = first.get("pretokenizers", [first])
    splits = [s for s in steps if s.get("type") == "Split"]
    # White space is either dropped between words, or begins a piece of the byte-level pattern.
    drops = any(s["invert"] and s["behavior"] == "Removed" and "\\s" in s["pattern"].get("Regex", "") for s in splits)
    begins = any(s.get("type") == "ByteLevel" and s.get("use_regex") and not s.get("add_prefix_space") for s in steps)
    return model["type"] == "BPE" and not tokenizer.get("post_processor") and (drops or (begins and not tokenizer.get("normalizer")))


class PieceEncoder:
    def __init__(self, tokenizer_json: str):
        if not _splits_at_blanks(json.loads(tokenizer_json)):
            raise ValueError("the tokenizer may form tokens across blanks, so texts can't be encoded in pieces")
        # Spark's tasks fill the cores already; threads of the library's own would only add memory.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        self._forget()

    @classmethod
    def shared(cls, tokenizer_json: str) -> PieceEncoder:
        """The Python worker's encoder for this tokenizer, kept from task to task."""
        if tokenizer_json not in _encoders:
            _encoders[tokenizer_json] = cls(tokenizer_json)
        return _encoders[tokenizer_json]

    def _forget(self) -> None:
        self.hashes = np.zeros(_SLOTS, np.uint64)
        self.first = np.zeros(_SLOTS, np.int32)
        self.count = np.zeros(_SLOTS, np.int32)
        self.ids = np.zeros(_MOST_IDS, np.uint32)
        self.used = self.known = 0

    def _slots_of(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The slot of each known piece, and the positions of the unknown ones."""
        slots = (hashes & np.uint64(_SLOTS - 1)).astype(np.int64)
        rest = np.flatnonzero(self.hashes[slots] != hashes)
        for _ in range(_STEPS - 1):
            # A free slot ends the search: the piece would have been put there.
            going = rest[self.hashes[slots[rest]] != 0]
            if not len(going):
                break
            slots[going] = (slots[going] + 1) & (_SLOTS - 1)
            rest = rest[self.hashes[slots[rest]] != hashes[rest]]
        return slots, rest

    def _remember(self, new: np.ndarray, first: np.ndarray, count: np.ndarray) -> None:
        """Put distinct pieces into free slots; those that find none are encoded again when met."""
        slots, rest = (new & np.uint64(_SLOTS - 1)).astype(np.int64), np.arange(len(new))
        for _ in range(_STEPS):
            free = rest[self.hashes[slots[rest]] == 0]
            self.hashes[slots[free]] = new[free]  # of several for one slot, one stays
            put = self.hashes[slots[rest]] == new[rest]
            done, rest = rest[put], rest[~put]
            self.first[slots[done]], self.count[slots[done]] = first[done], count[done]
            slots[rest] = (slots[rest] + 1) & (_SLOTS - 1)
        self.known += len(new)

    def _cuts(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Starts of all pieces and of those that begin a text."""
        data = texts.data
        cut = (data == 0x20) | (data == 0x0A)
        cut[1:] &= _BEFORE_CUT[data[:-1]]
        # No cut after a character that may itself be white space.
        wide = np.flatnonzero(cut[1:] & (data[:-1] >= 0x80)) + 1
        last, middle, lead = (data[wide - i].astype(np.int32) for i in (1, 2, 3))
        cut[wide[np.isin(lead << 8 | middle, _WIDE_LEADS) | np.isin(middle << 8 | last, _WIDE_SPACES)]] = False
        cut[1:] |= _MARK[data[1:]] & _LETTER[data[:-1]]
        begins = texts.offsets[:-1][np.diff(texts.offsets) > 0]
        cut[begins] = True
        return np.flatnonzero(cut), begins

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, one text after the other, and the number of ids of each text."""
        if not len(texts.data):
            return np.zeros(0, np.uint32), np.zeros(len(texts), np.int64)
        starts, _ = self._cuts(texts)
        ends = np.append(starts[1:], len(texts.data))
        hashes = byte_hashes(texts.data, starts, ends)
        slots, unknown = self._slots_of(hashes)
        if len(unknown):
            new, where, which = np.unique(hashes[unknown], return_index=True, return_inverse=True)
            if self.known and self.known + len(new) > _SLOTS // 2:
                self._forget()
                return self.encode(texts)
            at = unknown[where]
            pieces = [texts.data[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(starts[at], ends[at])]
            lists = []
            for i in range(0, len(pieces), _PIECES_AT_ONCE):
                encoded = self.tokenizer.encode_batch_fast(pieces[i : i + _PIECES_AT_ONCE], add_special_tokens=False)
                lists += [e.ids for e in encoded]
            count = np.fromiter(map(len, lists), np.int32, len(lists))
            total = int(count.sum())
            if self.used + total > len(self.ids):
                self._forget()
                if total > len(self.ids):
                    self.ids = np.zeros(total, np.uint32)
                return self.encode(texts)
            first = self.used + np.cumsum(count) - count
            self.ids[self.used : self.used + total] = np.fromiter(chain.from_iterable(lists), np.uint32, total)
            self.used += total
        piece_first, piece_count = self.first[slots].astype(np.int64), self.count[slots].astype(np.int64)
        if len(unknown):
            piece_first[unknown], piece_count[unknown] = first[which], count[which]
            self._remember(new, first, count)
        ends_of = np.cumsum(piece_count)
        total = int(ends_of[-1])
        ids = self.ids[np.arange(total) + np.repeat(piece_first - (ends_of - piece_count), piece_count)]
        before = np.append(0, ends_of)[np.searchsorted(starts, texts.offsets)]
        return ids, np.diff(before)
