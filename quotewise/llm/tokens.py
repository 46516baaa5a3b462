"""Token ids of whole texts from a ``tokenizers`` file, for vectorised tasks.

A byte-level tokenizer never joins text across the start of a run of white
space, nor from a letter to a sign, so a text falls into chunks (white space
and a word, or the signs after it) whose ids do not depend on their neighbours. Most chunks repeat: each task asks the
tokenizer only for chunks that its worker has not seen and looks up the rest.
Tokens that the file adds to its model, such as ``<|endoftext|>``, are cut out
first; each is a chunk with one id.
"""

from __future__ import annotations

import functools
import json
import os
import re
from itertools import repeat

import numpy as np

from quotewise.llm.textarrays import SpanHash

#: Chunks a worker remembers before it starts afresh.
REMEMBERED = 1_000_000
_JOINED_BYTES = 1 << 16
#: Slots of the table in which most chunks are found without a search.
_SLOT_BITS = 20
#: ASCII letters, and signs that never continue a token which ends in a letter.
_LETTER, _SIGN = np.zeros(256, bool), np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_SIGN[[ord(c) for c in "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"]] = True
#: Bytes of text encoded at a time: longer slices repeat more of their chunks.
TOKEN_SLICE = 1 << 20


class ChunkEncoder:
    def __init__(self, tokenizer_file: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        with open(tokenizer_file, encoding="utf-8") as f:
            parts = json.load(f)
        added = parts["added_tokens"]
        if odd := [t["content"] for t in added if t["single_word"] or t["lstrip"] or t["rstrip"]]:
            raise ValueError(f"tokens that depend on the text around them: {odd}")
        self.added = {t["content"].encode(): t["id"] for t in added}
        # Where several begin, the longest counts.
        self.any_added = re.compile(b"|".join(re.escape(t) for t in sorted(self.added, key=len, reverse=True)))
        # The text between added tokens is the model's alone.
        self.tokenizer = Tokenizer.from_str(json.dumps(parts | {"added_tokens": []}))
        vocabulary = self.tokenizer.get_vocab()
        self.id_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, i in vocabulary.items():
            self.id_bytes[i] = len(token)  # one character stands for one byte
        self.forget()

    def forget(self) -> None:
        self.known: dict[int, int] = {}
        self.begin, self.count = np.zeros(1 << 16, np.int64), np.zeros(1 << 16, np.int64)
        self.pool, self.used = np.zeros(1 << 18, np.uint32), 0
        self.slot_name, self.slot_place = np.zeros(1 << _SLOT_BITS, np.uint64), np.full(1 << _SLOT_BITS, -1)
        for place, (token, i) in enumerate(self.added.items()):
            name = SpanHash(np.frombuffer(token, np.uint8)).of(np.array([0]), np.array([len(token)]))
            self.known[int(name[0])] = place
            self.begin[place], self.count[place], self.pool[place] = place, 1, i
        self.used = len(self.added)

    def _added_spans(self, data: np.ndarray, offsets: np.ndarray) -> list[tuple[int, int]]:
        """Where added tokens stand in the texts of a slice."""
        raw = data.tobytes()
        if not any(token in raw for token in self.added):
            return []
        return [m.span() for i, j in zip(offsets[:-1].tolist(), offsets[1:].tolist()) for m in self.any_added.finditer(raw, i, j)]

    def _ids(self, texts: list[bytes]) -> list[np.ndarray]:
        found = self.tokenizer.encode_batch_fast([t.decode("utf-8", "replace") for t in texts], add_special_tokens=False)
        return [np.array(e.ids, np.uint32) for e in found]

    def _learn(self, names: np.ndarray, data: np.ndarray, start: np.ndarray, end: np.ndarray, free: np.ndarray) -> np.ndarray:
        """Encode new chunks: those that begin and end at safe places in joined
        runs, cut apart again by the length of each id; the others alone.
        Returns the order in which they were added."""
        raw = data.tobytes()
        alone = np.flatnonzero(~free)
        parts = self._ids([raw[i:j] for i, j in zip(start[alone].tolist(), end[alone].tolist())])
        counts, flat = [np.array([len(p) for p in parts], np.int64)], parts
        joined = np.flatnonzero(free)
        sizes = (end - start)[joined]
        group = np.cumsum(sizes) // _JOINED_BYTES
        cuts = np.flatnonzero(np.diff(group, prepend=-1, append=-1)) if len(joined) else np.zeros(1, int)
        runs = [joined[i:j] for i, j in zip(cuts[:-1], cuts[1:])]
        texts = [b"".join([raw[i:j] for i, j in zip(start[r].tolist(), end[r].tolist())]) for r in runs]
        for run, ids in zip(runs, self._ids(texts)):
            last = np.searchsorted(np.cumsum(self.id_bytes[ids]), np.cumsum((end - start)[run])) + 1
            counts.append(np.diff(last, prepend=0))
            flat.append(ids)
        count, ids = np.concatenate(counts), np.concatenate([*flat, np.zeros(0, np.uint32)])
        order = np.concatenate([alone, joined])
        names = names[order].tolist()
        first, n = len(self.known), len(names)
        while self.used + len(ids) > len(self.pool):
            self.pool = np.concatenate([self.pool, np.zeros_like(self.pool)])
        while first + n > len(self.begin):
            self.begin, self.count = (np.concatenate([x, np.zeros_like(x)]) for x in (self.begin, self.count))
        self.pool[self.used : self.used + len(ids)] = ids
        self.begin[first : first + n] = self.used + np.cumsum(count) - count
        self.count[first : first + n] = count
        self.used += len(ids)
        self.known.update(zip(names, range(first, first + n)))
        return order

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of a slice, one after another, and where each text's begin."""
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        if len(self.known) > REMEMBERED:
            self.forget()
        space = (data == 32) | (data == 10)
        # A byte after which a cut is safe: printable ASCII, or the end of a
        # character that is no Unicode space (those start with C2, E1, E2 or E3).
        safe = (data > 32) & (data != 127)
        high = data >= 128
        lead = np.isin(data, np.array([0xC2, 0xE1, 0xE2, 0xE3], np.uint8))
        unsafe = high & lead
        unsafe[1:] |= high[1:] & lead[:-1]
        unsafe[2:] |= high[2:] & lead[:-2]
        safe &= ~unsafe
        cut = np.zeros(len(data), bool)
        cut[1:] = (space[1:] & safe[:-1]) | (_SIGN[data[1:]] & _LETTER[data[:-1]])
        bounds = offsets[:-1][offsets[:-1] < len(data)]
        cut[bounds] = True
        for i, j in self._added_spans(data, offsets):
            cut[i:j] = False
            cut[i] = True
            cut[j : j + 1] = True
        start = np.flatnonzero(cut)
        end = np.append(start[1:], len(data))
        every = SpanHash(data).of(start, end)
        slot = (every >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)
        place = np.where(self.slot_name[slot] == every, self.slot_place[slot], -1)
        rest = np.flatnonzero(place < 0)
        if len(rest):
            names, where, chunk = np.unique(every[rest], return_index=True, return_inverse=True)
            where = rest[where]
            places = np.fromiter(map(self.known.get, names.tolist(), repeat(-1)), np.int64, len(names))
            new = np.flatnonzero(places < 0)
            if len(new):
                s, e = start[where[new]], end[where[new]]
                order = self._learn(names[new], data, s, e, space[s] & safe[e - 1])
                places[new[order]] = np.arange(len(self.known) - len(new), len(self.known))
            place[rest] = places[chunk]
            self.slot_name[slot[where]], self.slot_place[slot[where]] = names, places
        count = self.count[place]
        done = np.concatenate([[0], np.cumsum(count)])
        ids = self.pool[np.repeat(self.begin[place] - done[:-1], count) + np.arange(done[-1])]
        return ids, done[np.searchsorted(start, offsets)]


@functools.cache
def encoder(tokenizer_file: str) -> ChunkEncoder:
    """The worker's encoder for a file; it outlives single tasks."""
    return ChunkEncoder(tokenizer_file)
