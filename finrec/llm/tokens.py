"""Token ids of texts, with a memory for words that were seen before."""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

_SPACE_AFTER_BLANK = re.compile(r"\s ")
_LETTERS = "".join(chr(i) for i in range(0x100) if chr(i).isalpha() and chr(i) not in "ªº")
#: Words of plain letters with a sign after them, on one or several lines, and what they consist of.
_PLAIN = re.compile(f" ?[{_LETTERS}]+[.,;:!?]?(?:\n[{_LETTERS}]+[.,;:!?]?)*")
_PARTS = re.compile(f" ?[{_LETTERS}]+|[.,;:!?\n]")
_SAMPLE = " and, Ünder. ab;\nthere: É! so?\nWith"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The definition of a tokenizer, read from ``folder`` (by default ``TOKENIZER_DIR``)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


class WordTokenizer:
    """Encodes texts word by word and keeps the ids of the words it has met.

    Made for tokenizers that never join a word with the space after it, so that
    a text's ids are those of its pieces, each starting at a single space. Special
    tokens spelled out in a text get their own ids. A text with a space after other white space is encoded as a whole. The memory
    starts afresh after ``most`` words (about 200 bytes each), which changes
    nothing but the time. Where the tokenizer never cuts a run of letters before its model
    sees it, new words of plain letters go straight to the model, in half the time or less.
    """

    def __init__(self, definition: str, most: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.most = most
        self.model = self.tokenizer.model
        self.forms = self._letter_forms()
        self.signs = {c: self._encoded([c])[0] for c in ".,;:!?\n"}
        if self.forms and any(self._plain_ids(w) != self._encoded([w])[0] for w in (_SAMPLE[:4], *re.split("(?= )", _SAMPLE)) if w):
            self.forms = {}
        self._forget()

    def _letter_forms(self) -> dict[int, str]:
        """How the model gets to see a space before a word, and each letter; empty if words may be cut before that."""
        if any(_PARTS.search(t.content) and _PLAIN.fullmatch(f"a{t.content.strip()}") for t in self.tokenizer.get_added_tokens_decoder().values()):
            return {}
        forms = {}
        for text in [" a", *(f"a{c}a" for c in _LETTERS)]:
            seen = self.tokenizer.normalizer.normalize_str(text) if self.tokenizer.normalizer else text
            parts = self.tokenizer.pre_tokenizer.pre_tokenize_str(seen) if self.tokenizer.pre_tokenizer else []
            if len(parts) != 1:
                return {}
            forms[ord(text[-2])] = parts[0][0][:-1] if text == " a" else parts[0][0][1:-1]
        return forms

    def _encoded(self, words: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def _plain_ids(self, word: str) -> list[int]:
        signs, forms, tokenize = self.signs, self.forms, self.model.tokenize
        return [i for p in _PARTS.findall(word) for i in (signs[p] if p in signs else [t.id for t in tokenize(p.translate(forms))])]

    def _forget(self) -> None:
        self.place: dict[str, int] = {}
        self.ids = np.zeros(0, np.uint32)
        self.end = np.zeros(1, np.int64)

    def _places(self, pieces: list[str]) -> np.ndarray:
        new = list(dict.fromkeys(p for p in pieces if p not in self.place))
        if new:
            plain = [bool(self.forms and _PLAIN.fullmatch(p)) for p in new]
            others = iter(self._encoded([p for p, short in zip(new, plain, strict=True) if not short]))
            found = [self._plain_ids(p) if short else next(others) for p, short in zip(new, plain, strict=True)]
            self.place.update(zip(new, range(len(self.end) - 1, len(self.end) - 1 + len(new)), strict=True))
            self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.uint32)])
            self.end = np.concatenate([self.end, self.end[-1] + np.cumsum([len(ids) for ids in found])])
        return np.fromiter(map(self.place.__getitem__, pieces), np.int64, len(pieces))

    def encode(self, texts: list[str], end_id: int) -> list[np.ndarray]:
        """The ids of each text, followed by ``end_id``."""
        if len(self.place) > self.most:
            self._forget()
        plain = [not _SPACE_AFTER_BLANK.search(t) for t in texts]
        pieces = pc.split_pattern(pa.array([t if p else "" for t, p in zip(texts, plain, strict=True)], pa.large_string()), " ")
        first = pieces.offsets.to_numpy()
        coded = pieces.flatten().dictionary_encode()
        known = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        codes = coded.indices.to_numpy()
        places = self._places([" " + word for word in known])[codes]
        places[first[:-1]] = self._places([known[i] for i in codes[first[:-1]]])
        sizes = self.end[places + 1] - self.end[places]
        after = np.cumsum(sizes)
        ids = self.ids[np.repeat(self.end[places] - after + sizes, sizes) + np.arange(after[-1] if len(after) else 0)]
        border = np.concatenate([[0], after])[first]
        end = np.array([end_id], np.uint32)
        out = []
        for i, text in enumerate(texts):
            own = ids[border[i] : border[i + 1]]
            if not plain[i]:
                own = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
            out.append(np.concatenate([own, end]))
        return out


@lru_cache(maxsize=2)
def word_tokenizer(definition: str, most: int) -> WordTokenizer:
    """One tokenizer per Python worker, whose memory lasts from task to task."""
    return WordTokenizer(definition, most)
