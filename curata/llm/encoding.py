"""Encoding whole texts with a ``tokenizers`` file, each distinct stretch of text only once."""

from __future__ import annotations

import os
import re
from collections.abc import Sequence
from functools import lru_cache
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Characters of text whose ids one encoder remembers before it starts afresh.  Workers keep their
#: encoder while they do other work, so it must stay small.
REMEMBERED_CHARS = 3_000_000

#: Stands between pieces that are encoded together; pieces that hold it are encoded alone.
MARK = "\x01"
#: Pieces encoded together.
TOGETHER = 512
#: Bytes of text to encode at a time: the more there are, the fewer pieces must be looked up.
BYTES_TO_ENCODE = 1 << 21
#: How byte-level vocabularies write a space.
SPACE = "\u0120"


def read_tokenizer(path: str) -> str:
    """The text of a tokenizer file, to be sent to the tasks."""
    with open(path, encoding="utf-8") as f:
        return f.read()


class TextEncoder:
    """Turns texts into token ids, exactly as encoding each whole text would.

    Texts are cut before every single space that stands between two other characters.  Both
    byte-level and word-end vocabularies always start a new token there, so pieces can be encoded
    apart, and the ids of frequent pieces are remembered.  A new token also starts between a letter and
    ASCII punctuation, so a word is encoded once for all marks that may follow it.  Texts that may hold one of the
    vocabulary's own tokens, such as an end mark, are encoded whole.
    """

    def __init__(self, tokenizer_json: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        # Part of each own token that no change of letter case touches; a text without any holds none.
        own = (t.content for t in self.tokenizer.get_added_tokens_decoder().values())
        self.signs = {max(re.findall(r"[\W\d_]+", t), key=len, default="") for t in own}
        self.width = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.known: dict[str, bytes | None] = {}
        self.tails: dict[str, bytes] = {}
        self.remembered = 0
        self.mark = self.tokenizer.encode(f" {MARK}", add_special_tokens=False).ids
        # Either the last token of every word shows that it is the last, or the first that it is the first.
        self.suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.bounds = np.zeros(max(self.tokenizer.get_vocab().values()) + 1, dtype=bool)
        self.bounds[[i for t, i in self.tokenizer.get_vocab().items() if (t.endswith(self.suffix) if self.suffix else t[0] == SPACE)]] = True

    def _plain(self, texts: list[str]) -> list[bytes]:
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, dtype=self.width).tobytes() for e in encoded]

    def _words(self, words: list[str]) -> dict[str, bytes]:
        """The ids of many pieces, each with the space before it, told apart by the tokens at their bounds."""
        ids, size = {}, self.width.itemsize
        groups = [words[i : i + TOGETHER] for i in range(0, len(words), TOGETHER)]
        for group, data in zip(groups, self._plain([f" {' '.join(g)}" for g in groups]), strict=True):
            found = np.flatnonzero(self.bounds[np.frombuffer(data, dtype=self.width)])
            if len(found) != len(group):  # this vocabulary doesn't show where words begin or end
                ids.update(self._marked(group))
                continue
            cuts = [0, *((found + 1) * size).tolist()] if self.suffix else [*(found * size).tolist(), len(data)]
            ids.update((w, data[a:b]) for w, a, b in zip(group, cuts[:-1], cuts[1:], strict=True))
        return ids

    def _pieces(self, pieces: list[str]) -> dict[str, bytes]:
        """The ids of many pieces, each with the space before it."""
        if not self.suffix:  # only the space before a piece can begin a token with a space
            return self._words(pieces)
        return self._words([p for p in pieces if p.isalpha()]) | self._marked([p for p in pieces if not p.isalpha()])

    def _marked(self, pieces: list[str]) -> dict[str, bytes]:
        """The ids of many pieces of any kind, encoded with marks between them."""
        alone = [p for p in pieces if MARK in p]
        ids = dict(zip(alone, self._plain([" " + p for p in alone]), strict=True))
        pieces = [p for p in pieces if MARK not in p]
        groups = [pieces[i : i + TOGETHER] for i in range(0, len(pieces), TOGETHER)]
        joined = self._plain([f" {f' {MARK} '.join(g)} {MARK}" for g in groups])
        size, skip = self.width.itemsize, len(self.mark)
        for group, data in zip(groups, joined, strict=True):
            ends = np.flatnonzero(np.frombuffer(data, dtype=self.width) == self.mark[-1]) + 1
            starts = [0, *(ends[:-1] * size).tolist()]
            stops = ((ends - skip) * size).tolist()
            ids.update((p, data[a:b]) for p, a, b in zip(group, starts, stops, strict=True))
        return ids

    def _remember(self, pieces: list[str]) -> None:
        """Encode pieces that are new; a word is encoded once, whatever punctuation follows it."""
        stems = [p.rstrip(punctuation) for p in pieces]
        stems = [s if s and s[-1].isalpha() else p for p, s in zip(pieces, stems, strict=True)]
        new = set(stems).difference(self.known)
        self.known.update(self._pieces(list(new)))
        self.remembered += sum(map(len, new))
        for piece, stem in zip(pieces, stems, strict=True):
            if piece != stem:
                tail = piece[len(stem) :]
                if tail not in self.tails:
                    self.tails[tail] = self._plain([tail])[0]
                self.known[piece] = self.known[stem] + self.tails[tail]
                self.remembered += len(piece)

    def encode(self, texts: Sequence[str | None]) -> list[np.ndarray]:
        """The ids of each text; null counts as empty."""
        if self.remembered > REMEMBERED_CHARS:
            self.known, self.tails, self.remembered = {}, {}, 0
        known = self.known
        # A text that is encoded whole has no pieces to look up.
        split = pc.split_pattern(pa.array(["" if t is None or any(s in t for s in self.signs) else t for t in texts], pa.large_string()), " ")
        coded = split.flatten().dictionary_encode()
        pieces, at, first = coded.dictionary.to_numpy(zero_copy_only=False).tolist(), coded.indices.to_numpy().astype(np.int64), split.offsets.to_numpy()
        new = [p for p in pieces if p not in known]
        # A piece that is empty or has white space at an end touches a longer run of white space.
        self._remember([p for p in new if p and not p[0].isspace() and not p[-1].isspace()])
        touching = [p for p in new if p not in known]
        known.update(dict.fromkeys(touching))
        self.remembered += sum(map(len, touching))

        # No space stands before the first piece of a text, so it has ids of its own.
        heads = [pieces[i] for i in at[first[:-1]].tolist()]
        at[first[:-1]] = len(pieces) + np.arange(len(texts))
        ids = [known[p] for p in pieces] + self._plain(heads)
        touches = np.array([i is None for i in ids], dtype=bool)
        whole = set((np.searchsorted(first, np.flatnonzero(touches[at]), side="right") - 1).tolist())
        ids = [i or b"" for i in ids]
        lengths = np.array([len(i) for i in ids], dtype=np.int64) // self.width.itemsize
        starts, each = np.cumsum(lengths) - lengths, lengths[at]
        ends = np.concatenate([[0], np.cumsum(each)])
        places = np.repeat(starts[at] - ends[:-1], each) + np.arange(ends[-1])
        joined, cuts = np.frombuffer(b"".join(ids), dtype=self.width)[places], ends[first].tolist()
        out = []
        for k, (text, head) in enumerate(zip(texts, heads, strict=True)):
            if k in whole or (text and not head) or (first[k + 1] - first[k] > 1 and head[-1:].isspace()):
                out.append(np.frombuffer(self._plain([text])[0], dtype=self.width))
            else:
                out.append(joined[cuts[k] : cuts[k + 1]])
        return out


@lru_cache(maxsize=1)
def text_encoder(tokenizer_json: str) -> TextEncoder:
    """An encoder that the tasks of one worker share, with the pieces it remembers."""
    return TextEncoder(tokenizer_json)
