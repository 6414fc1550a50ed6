"""Tokenize whole texts quickly with a vocabulary file of the ``tokenizers`` library.

Corpora repeat their words, so each piece (a word with the space before it, or a sign after it) is
tokenized once and looked up from then on. Pieces start where the supported vocabularies never join
tokens: at white space, after a single line feed, and between a letter and a full stop or comma. They are found and named for a whole slice of texts at once, and compared byte by byte with the
piece remembered under their name. A text with unusual white space or a special token's marker is
tokenized as it stands, so all ids are those of a plain call.
"""

from __future__ import annotations

import os
import re
from functools import cached_property, lru_cache
from itertools import chain

import numpy as np
from tokenizers import AddedToken, Tokenizer

from carespark.llm.textbytes import IS_SPACE, release_memory, rows_of, span_names

#: White space that is not one of the six ASCII characters, and the character that keeps pieces apart.
_UNUSUAL = re.compile("[\x00\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
#: The first bytes of these characters.
_MAY_BE_UNUSUAL = np.zeros(256, bool)
_MAY_BE_UNUSUAL[[0x00, 0x1C, 0x1D, 0x1E, 0x1F, 0xC2, 0xE1, 0xE2, 0xE3]] = True

#: A sign that follows a letter starts a piece, and so does what follows a single line feed.
_IS_LETTER, _ENDS_WORD = np.zeros(256, bool), np.zeros(256, bool)
_IS_LETTER[65:91] = _IS_LETTER[97:123] = True
_ENDS_WORD[list(b".,;:!?")] = True

#: Stands between pieces that are tokenized in one call, and how many share a call.
_BREAK, _JOINED = "\x00\x01", 50


def _spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions of spans one after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


class TextEncoder:
    """Token ids of texts, with a bounded memory of pieces seen before.

    When it is full, the half of the pieces that were used least is forgotten.
    """

    def __init__(self, path: str, remembered: int = 1_000_000) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.path = path
        self.joiner = Tokenizer.from_file(path)
        self.markers = [t.content.encode() for t in self.joiner.get_added_tokens_decoder().values()]
        self.joiner.add_tokens([AddedToken(_BREAK, normalized=False)])
        self.break_id = self.joiner.token_to_id(_BREAK)
        self.remembered = remembered
        #: Names of the remembered pieces in order, and for each its bytes, ids and number of uses.
        self.names = np.zeros(0, np.uint64)
        self.pieces = {"bytes": np.zeros(0, np.uint8), "ids": np.zeros(0, np.uint32)}
        self.starts = {kind: np.zeros(0, np.int64) for kind in self.pieces}
        self.sizes = {kind: np.zeros(0, np.int64) for kind in self.pieces}
        self.uses = np.zeros(0, np.int64)

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """The vocabulary without the break; few texts need it."""
        return Tokenizer.from_file(self.path)

    def _plain(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)

    def _odd_rows(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Rows that cannot be cut into pieces."""
        content = data.tobytes()
        rows = np.unique(rows_of(np.flatnonzero(_MAY_BE_UNUSUAL[data]), offsets))
        odd = [r for r in rows.tolist() if _UNUSUAL.search(content[offsets[r]:offsets[r + 1]].decode("utf-8", "replace"))]
        for marker in self.markers:
            at = content.find(marker)
            while at >= 0:
                odd.append(int(rows_of(np.array(at), offsets)))
                at = content.find(marker, int(offsets[odd[-1] + 1]))
        return np.unique(np.array(odd, np.int64))

    def _forget_rare(self) -> None:
        kept = np.sort(np.argsort(-self.uses, kind="stable")[:self.remembered // 2])
        for kind, content in self.pieces.items():
            sizes = self.sizes[kind][kept]
            self.pieces[kind] = content[_spread(self.starts[kind][kept], sizes)]
            self.sizes[kind], self.starts[kind] = sizes, np.cumsum(sizes) - sizes
        self.names, self.uses = self.names[kept], self.uses[kept]

    def _learn(self, names: np.ndarray, pieces: list[bytes]) -> None:
        """Tokenize new pieces, many in one call, and remember them. ``names`` are in order."""
        texts = [piece.decode("utf-8", "replace") for piece in pieces]
        joined = (_BREAK.join([*texts[at:at + _JOINED], ""]) for at in range(0, len(texts), _JOINED))
        # One text at a time: the library's result takes many times the memory of the ids.
        ids = np.fromiter(chain.from_iterable(self.joiner.encode_batch_fast([text], add_special_tokens=False)[0].ids for text in joined), np.uint32)
        breaks = ids == self.break_id
        new = {"bytes": (np.frombuffer(b"".join(pieces), np.uint8), np.fromiter(map(len, pieces), np.int64, len(pieces))),
               "ids": (ids[~breaks], np.diff(np.flatnonzero(breaks), prepend=-1) - 1)}
        at = np.searchsorted(self.names, names)
        for kind, (content, sizes) in new.items():
            self.starts[kind] = np.insert(self.starts[kind], at, len(self.pieces[kind]) + np.cumsum(sizes) - sizes)
            self.sizes[kind] = np.insert(self.sizes[kind], at, sizes)
            self.pieces[kind] = np.concatenate([self.pieces[kind], content])
        self.names, self.uses = np.insert(self.names, at, names), np.insert(self.uses, at, 0)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, and where each text ends (starting with 0).

        ``data`` holds the UTF-8 bytes of all texts and ``offsets`` where each begins, with the end.
        """
        if len(self.names) > self.remembered:
            self._forget_rare()
        rows = len(offsets) - 1
        odd = self._odd_rows(data, offsets)
        space = IS_SPACE[data]
        opens = space.copy()
        opens[1:] = (space[1:] & ~space[:-1]) | (_ENDS_WORD[data[1:]] & _IS_LETTER[data[:-1]])
        opens[2:] |= (data[1:-1] == 10) & ~space[2:] & ~space[:-2]
        opens[offsets[:-1][np.diff(offsets) > 0]] = True
        starts = np.flatnonzero(opens)
        ends = np.append(starts[1:], len(data))[:len(starts)]
        row = rows_of(starts, offsets)
        if len(odd):
            cut = ~np.isin(row, odd)
            starts, ends, row = starts[cut], ends[cut], row[cut]
        names, first, which = np.unique(span_names(data, starts, ends), return_index=True, return_inverse=True)
        if len(names):
            at = np.searchsorted(self.names, names)
            new = np.ones(len(names), bool)
            inside = at < len(self.names)
            new[inside] = self.names[at[inside]] != names[inside]
            if new.any():
                content = data.tobytes()
                spans = zip(starts[first[new]].tolist(), ends[first[new]].tolist(), strict=True)
                self._learn(names[new], [content[a:b] for a, b in spans])
                at = np.searchsorted(self.names, names)
            piece = at[which]
            self.uses += np.bincount(piece, minlength=len(self.uses))
            # Different pieces with the same name: their rows are tokenized as they stand.
            sizes = ends - starts
            unlike = self.sizes["bytes"][piece] != sizes
            if not unlike.any():
                same = self.pieces["bytes"][_spread(self.starts["bytes"][piece], sizes)] == data[_spread(starts, sizes)]
                unlike = np.zeros(len(piece), bool) if same.all() else np.minimum.reduceat(same, np.cumsum(sizes) - sizes) == 0
            if unlike.any():
                odd = np.union1d(odd, row[unlike])
                cut = ~np.isin(row, odd)
                piece, row = piece[cut], row[cut]
            counts = self.sizes["ids"][piece]
            ids = self.pieces["ids"][_spread(self.starts["ids"][piece], counts)]
            per_row = np.bincount(row, counts, minlength=rows).astype(np.int64)
        else:
            ids, per_row = np.zeros(0, np.uint32), np.zeros(rows, np.int64)
        if len(odd):
            plain = [self._plain(data[offsets[r]:offsets[r + 1]].tobytes().decode("utf-8", "replace")) for r in odd.tolist()]
            added = np.fromiter(map(len, plain), np.int64, len(plain))
            ids = np.insert(ids, np.repeat(np.cumsum(per_row)[odd], added), np.concatenate(plain))
            per_row[odd] = added
        return ids, np.concatenate([[0], np.cumsum(per_row)])


@lru_cache(maxsize=2)
def text_encoder(path: str, remembered: int = 1_000_000) -> TextEncoder:
    """The encoder of a vocabulary file, kept between the batches of a Python worker."""
    return TextEncoder(path, remembered)


def forget_encoders() -> None:
    """Free what this Python worker remembers of vocabularies, for tasks that only handle token ids."""
    if text_encoder.cache_info().currsize:
        text_encoder.cache_clear()
        release_memory()
