"""Token ids of whole texts, for tokenizers that drop white space."""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Words whose ids a worker keeps at hand at most.
KNOWN_WORDS = 800_000


#: A full stop or comma between a letter and white space.
_STOP = re.compile(rb"(?<=[a-z])([.,])(?=\s|\Z)")


class WordEncoder:
    """Gives the ids that the tokenizer file gives for whole texts, without added special tokens.

    As no token reaches across white space, each different word is encoded once and its ids are kept.
    Words are also cut before a closing full stop or comma, and compared without case, if the tokenizer
    does so as well.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[bytes, bytes] = {}
        added = {i: t.content for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.mark_id, self.mark = min(added.items(), default=(None, ""))
        self.special = [t.encode() for t in added.values()]
        a, b, ab = (self._ids(x) for x in ("of", "the", "of \n\tthe"))
        if not self.mark or [*a, *b] != [*ab]:
            raise ValueError(f"{path}: the tokenizer doesn't encode words by themselves")
        same = lambda x, y: self._ids(x).tolist() == self._ids(y).tolist()
        self.folds = same("OF The", "of the") and same("of. the,", "of . the ,")
        self.model = self.tokenizer.model
        self.bare = self.folds and all(self._model_ids(w) == self._ids(w.decode()).tobytes() for w in (b"the", b"zqxorble"))

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _model_ids(self, word: bytes) -> bytes:
        return np.array([t.id for t in self.model.tokenize(word.decode())], "<u4").tobytes()

    def _learn(self, words: list[bytes]) -> None:
        """Encode new words: those of plain letters by the model alone, others in one go with a special token between them."""
        if self.bare:
            plain = lambda w: w.isalpha() and w.islower()  # of ASCII; nothing to normalize or to cut in them
            letters = [w for w in words if plain(w)]
            self.known.update(zip(letters, map(self._model_ids, letters), strict=True))
            words = [w for w in words if not plain(w)]
        plain = [w for w in words if not any(s in w for s in self.special)]
        for w in set(words).difference(plain):
            self.known[w] = self._ids(w.decode("utf-8", "replace")).tobytes()
        ids = self._ids(self.mark.join(w.decode("utf-8", "replace") for w in plain))
        ends = np.append(np.flatnonzero(ids == self.mark_id), len(ids))
        data, start = ids.tobytes(), 0
        for w, end in zip(plain, (4 * ends).tolist(), strict=True) if plain else ():
            self.known[w] = data[start:end]
            start = end + 4

    def _words(self, text: bytes) -> list[bytes]:
        if self.folds:
            folded = text.lower()
            if not any(s.lower() in folded for s in self.special):  # special tokens count as written only
                text = _STOP.sub(rb" \1", folded)
        return text.split()

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers; null: none."""
        split = [self._words((t or "").encode("utf-8", "replace")) for t in texts]
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        new = set().union(*split).difference(self.known)
        if new:
            self._learn(list(new))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


@functools.cache
def encoder(path: str) -> WordEncoder:
    """The encoder of a tokenizer file, which keeps its words from task to task in the same worker."""
    return WordEncoder(path)


def default_tokenizer() -> str:
    """The path of the word tokenizer in $TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_ids(df: DataFrame, key: str = "doc_id", text: str = "text", tokenizer: str | None = None) -> DataFrame:
    """`key` and `ids` for every row: the text's ids as little-endian unsigned 32-bit integers; null: none."""
    path = tokenizer or default_tokenizer()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(path)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(words.encode(part.column(1).to_pylist()), pa.binary())], names=[key, "ids"])

    return df.select(key, text).mapInArrow(run, f"`{key}` {df.schema[key].dataType.simpleString()}, ids binary")
