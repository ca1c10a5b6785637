"""Token ids of texts, exactly as a tokenizer file's own library gives them.

Two things make this quick and bounded on real corpora:

*   A huge text is encoded in overlapping chunks with offsets, and the chunks
    are spliced where both provably cut the text alike (see ``spliced_ids``).
*   Where the file holds a byte-level tokenizer that numbers its merges in
    order, merging by rank gives the same ids, and ``tiktoken`` does that
    several times faster.  Texts with characters that the two libraries might
    class differently go to ``tokenizers`` all the same.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# The word pattern of byte-level tokenizers (public, part of their definition).
_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# All but the characters whose classes are the same in every Unicode version and
# library: printable ASCII, common white space, Latin letters, general punctuation.
_UNSETTLED = re.compile(r"[^\t\n\r\x20-\x7E\u00A1-\u024F\u2010-\u2027\u20AC]")

CHUNK_CHARS = 65_536
OVERLAP_CHARS = 512


def spliced_ids(tokenizer: Tokenizer, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> np.ndarray:
    """The ids of a long text from overlapping chunks, equal to encoding it whole.

    A boundary between words is stable when both chunks have a word starting
    there: word cutting runs from left to right and looks at nothing before a
    word, so from a common start both go on alike.  In the left chunk only
    words well before its end count, as the end may cut a word, a run of white
    space or a special string; in the right chunk a special string may be cut
    at its start, so the same margin is left there.  If an overlap has no such
    boundary it is widened, at last to the whole left chunk.
    """
    margin = 2 + max((len(t.content) for t in tokenizer.get_added_tokens_decoder().values()), default=0)
    chunk = max(chunk, 4 * margin)

    def encode(start: int, end: int):
        got = tokenizer.encode(text[start:end], add_special_tokens=False)
        words = np.array([-1 if w is None else w for w in got.word_ids], np.int64)
        firsts = np.flatnonzero(np.diff(words, prepend=-2))
        starts = np.array(got.offsets, np.int64).reshape(-1, 2)[firsts, 0] + start
        return np.array(got.ids, np.uint32), firsts, starts

    done = []
    start, end = 0, min(chunk, len(text))
    ids, firsts, starts = encode(start, end)
    while end < len(text):
        width = max(overlap, 2 * margin)
        while True:
            again = max(end - width, start)
            if again == start:  # no stable boundary in the whole chunk: encode on from its start
                end = min(end + max(chunk, end - start), len(text))
                ids, firsts, starts = encode(start, end)
                break
            until = min(again + width + chunk, len(text))
            next_ids, next_firsts, next_starts = encode(again, until)
            # A word is safe on the left if the word after it also starts before the margin.
            safe = starts[:-1][starts[1:] <= end - margin]
            common = np.intersect1d(safe[safe >= again + margin], next_starts)
            if len(common):
                at = common[len(common) // 2]
                done.append(ids[:firsts[np.searchsorted(starts, at)]])
                skip = np.searchsorted(next_starts, at)
                cut = next_firsts[skip]
                ids, firsts, starts = next_ids[cut:], next_firsts[skip:] - cut, next_starts[skip:]
                start, end = int(at), until
                break
            width *= 2
    return np.concatenate([*done, ids])


def _as_ranks(model: dict, special: dict[str, int]) -> dict[bytes, int] | None:
    """The vocabulary as a table of byte strings and ranks, if merging by rank is the same as by the merge list."""
    vocab = {t: i for t, i in model["vocab"].items() if t not in special}
    merged = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
    if any(vocab.get(a + b) != 256 + i for i, (a, b) in enumerate(merged)) or len(vocab) != 256 + len(model["merges"]):
        return None
    # Byte-level vocabularies write printable bytes as themselves and the others as characters from U+0100 on.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_of = {chr(b): b for b in printable}
    byte_of |= {chr(0x100 + i): b for i, b in enumerate(sorted(set(range(256)) - set(printable)))}
    return {bytes(byte_of[c] for c in token): i for token, i in vocab.items()}


class TokenIds:
    """Encodes texts to arrays of unsigned 32-bit ids."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        cut, model = spec.get("pre_tokenizer") or {}, spec["model"]
        special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        byte_level = (spec.get("normalizer") is None and cut.get("type") == "ByteLevel" and cut.get("use_regex", True)
                      and not cut.get("add_prefix_space") and model["type"] == "BPE" and not model.get("dropout"))
        ranks = _as_ranks(model, special) if byte_level else None
        self._by_rank = ranks and tiktoken.Encoding(path, pat_str=_WORDS, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str | None) -> np.ndarray:
        """All ids of ``text`` (null: none) without begin, end or padding; special strings as the library has them."""
        if not text:
            return np.empty(0, np.uint32)
        if len(text) > CHUNK_CHARS:
            return spliced_ids(self.tokenizer, text)
        if self._by_rank and not _UNSETTLED.search(text):
            return self._by_rank.encode_to_numpy(text, allowed_special="all")
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)


@lru_cache(maxsize=2)
def token_ids(path: str) -> TokenIds:
    """The encoder of a tokenizer file, loaded once per Python worker."""
    return TokenIds(path)
