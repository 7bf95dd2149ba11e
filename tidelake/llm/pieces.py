"""SentencePiece encoding and decoding of whole texts by backtracking.

A merge-type (BPE) model starts from characters and always joins the neighbours whose joint piece has
the best score, leftmost first.  Its result is the only row of pieces that covers the text and in which
each two neighbours, merged again on their own, come out as the same two pieces.  So the text can be
encoded from left to right: take the longest piece that starts here (an Aho-Corasick automaton lists
them), check it against the piece before it, try shorter ones where they do not fit, and go back a
piece where none does.  The pieces up to a place are the encoding of the text up to there, of which there is only one;
a place that failed once therefore fails always, and is marked so that it is never tried again.

Where no piece holds a blank after another character, or a letter next to a sign, nothing merges across
such places.  Texts are cut there, and the encodings of short cuts (mostly words) are remembered.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelake.llm.words import slices

BLANK = "▁"
_WINDOW = 4096
_REMEMBERED = 1 << 19
_models: dict[str, PieceModel] = {}


class PieceModel(dict):
    """The pieces of a model file; as a dictionary, the ids of the cuts encoded so far.

    While a text is encoded, a piece is known by its id, and a character that is no piece by its code
    point after all ids.
    """

    def __init__(self, path: str):
        import ahocorasick
        import sentencepiece

        file = sentencepiece.SentencePieceProcessor(model_file=path)
        if file.normalize(" a  ﬁ ") != f"{BLANK * 2}a{BLANK * 2}ﬁ{BLANK}":
            raise ValueError(f"{path}: only models that leave texts as they are, with a blank put before them, can be used")
        ids = range(file.vocab_size())
        self.pieces = [file.id_to_piece(i) for i in ids]
        plain = [i for i in ids if not (file.is_byte(i) or file.is_control(i) or file.is_unknown(i) or file.is_unused(i))]
        self.ids = {self.pieces[i]: i for i in plain}
        self.scores = {self.pieces[i]: file.get_score(i) for i in plain}
        self.byte_ids = {int(self.pieces[i][3:5], 16): i for i in ids if file.is_byte(i)}
        self.unknown = file.unk_id()
        self.single = _Characters({p: i for p, i in self.ids.items() if len(p) == 1}, len(self.pieces))
        self.lengths = list(map(len, self.pieces))
        self.longest = max(map(len, self.ids))
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            if len(piece) > 1:
                self.automaton.add_word(piece, (i, len(piece) - 1))
        self.automaton.make_automaton()
        self.cuts = self._cut_pattern()
        self.fitting: dict[int, bool] = {}
        # For decoding: the bytes of each id, and which ids stand for single bytes.
        self.spelled = [b""] * len(self.pieces)
        for i in plain:
            self.spelled[i] = self.pieces[i].replace(BLANK, " ").encode()
        for byte, i in self.byte_ids.items():
            self.spelled[i] = bytes([byte])
        self.spelled[self.unknown] = " ⁇ ".encode()
        self.leading = np.array([p.startswith(BLANK) for p in self.pieces])
        self.is_byte = np.zeros(len(self.pieces), bool)
        self.is_byte[list(self.byte_ids.values())] = True

    def _cut_pattern(self) -> re.Pattern:
        longer = [p for p in self.ids if len(p) > 1]
        if any(BLANK in p.lstrip(BLANK) for p in longer):
            return re.compile(r".+", re.DOTALL)
        mixed = any(len({c.isalpha() for c in p.lstrip(BLANK)}) > 1 for p in longer)
        joining = sorted(set("".join(longer)) - {BLANK})
        groups = [joining] if mixed else [[c for c in joining if c.isalpha() == word] for word in (True, False)]
        runs = [f"{BLANK}*[{''.join(map(re.escape, group))}]+" for group in groups if group]
        return re.compile("|".join([*runs, f"{BLANK}+", "."]), re.DOTALL)

    def merged(self, text: str) -> list[str]:
        """The pieces of a short text, by merging the best neighbours until none can be merged."""
        parts = list(text)
        while len(parts) > 1:
            scores = [self.scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(scores)
            if best == -np.inf:
                break
            at = scores.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def spelling(self, piece: int) -> str:
        return self.pieces[piece] if piece < len(self.pieces) else chr(piece - len(self.pieces))

    def fits(self, before: int, piece: int) -> bool:
        """Whether two neighbours stay as they are when merged again; -1 is the start of the text."""
        parts = [self.spelling(x) for x in (before, piece) if x >= 0]
        return self.merged("".join(parts)) == parts

    def starting(self, text: str, base: int = 0) -> list[list[int]]:
        """For each place of a window, the pieces that start there, from short to long."""
        found = [[one] for one in map(self.single.__getitem__, text[base : base + _WINDOW])]
        if len(text) > base + _WINDOW:  # some pieces start after the window
            found += [[] for _ in range(self.longest)]
        for end, (piece, back) in self.automaton.iter(text, base, min(len(text), base + _WINDOW + self.longest)):
            found[end - back - base].append(piece)
        return found

    def backtracked(self, text: str) -> list[int]:
        """The pieces of a text of any length."""
        starting = self.starting(text) if len(text) <= _WINDOW else _Windows(self, text)
        fitting, lengths, known, size = self.fitting, self.lengths, len(self.pieces), len(text)
        failed = bytearray(size + 1)
        taken: list[int] = []
        places: list[int] = []  # where each piece taken starts
        at, before, options = 0, -1, starting[0][:]
        while at < size:
            while options:
                piece = options.pop()
                end = at + (lengths[piece] if piece < known else 1)
                if failed[end]:
                    continue
                key = before << 21 | piece
                if key not in fitting:
                    if len(fitting) >= _REMEMBERED:
                        fitting.clear()
                    fitting[key] = self.fits(before, piece)
                if fitting[key]:
                    taken.append(piece)
                    places.append(at)
                    at, before = end, piece
                    options = starting[at][:] if at < size else []
                    break
            else:
                failed[at] = 1
                piece, at = taken.pop(), places.pop()
                before = taken[-1] if taken else -1
                options = starting[at]
                options = options[: options.index(piece)]
        return taken

    def __missing__(self, cut: str) -> list[int]:
        ids = self.backtracked(cut)
        size = len(self.pieces)
        if max(ids) >= size:  # characters without a piece are spelled in bytes
            spelled = ([i] if i < size else [self.byte_ids.get(b, self.unknown) for b in chr(i - size).encode()] for i in ids)
            ids = list(chain.from_iterable(spelled))
        if len(cut) <= 64:
            if len(self) >= _REMEMBERED:
                self.clear()
            self[cut] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text, without begin or end ids."""
        if not text:
            return np.zeros(0, np.int32)
        cuts = self.cuts.findall(BLANK + text.replace(" ", BLANK))
        return np.fromiter(chain.from_iterable(map(self.__getitem__, cuts)), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids: the blank put before it is taken away, and byte ids that do not form a
        character become U+FFFD each."""
        spelled = list(map(self.spelled.__getitem__, ids.tolist()))
        try:
            text = b"".join(spelled).decode() if all(spelled) else self._decode_runs(ids)
        except UnicodeDecodeError:
            text = self._decode_runs(ids)
        first = next((i for i in ids.tolist() if self.spelled[i]), None)  # begin ids spell nothing
        return text[1:] if first is not None and self.leading[first] else text

    def _decode_runs(self, ids: np.ndarray) -> str:
        """Decode each run of byte ids on its own: no character reaches over the id between two runs."""
        out, edges = [], np.flatnonzero(np.diff(self.is_byte[ids])) + 1
        for run in np.split(ids, edges):
            rest = b"".join(self.spelled[i] for i in run.tolist())
            while rest:
                try:
                    out.append(rest.decode())
                    break
                except UnicodeDecodeError as wrong:
                    out.append(rest[: wrong.start].decode() + "�")
                    rest = rest[wrong.start + 1 :]
        return "".join(out)


class _Characters(dict):
    """The piece of each character, or its code point after ``known`` pieces."""

    def __init__(self, pieces: dict[str, int], known: int):
        super().__init__(pieces)
        self.known = known

    def __missing__(self, character: str) -> int:
        return self.known + ord(character)


class _Windows:
    """The pieces starting at each place of a long text, found one window at a time."""

    def __init__(self, model: PieceModel, text: str):
        self.model, self.text, self.held = model, text, {}

    def __getitem__(self, place: int) -> list[int]:
        base = place - place % _WINDOW
        if base not in self.held:
            if len(self.held) == 4:
                self.held.clear()
            self.held[base] = self.model.starting(self.text, base)
        return self.held[base][place - base]


def piece_model(path: str) -> PieceModel:
    """The model of a file, loaded once per process."""
    if path not in _models:
        _models[path] = PieceModel(path)
    return _models[path]


def _encoded(path: str, names: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = piece_model(path)
        for batch in slices(batches, "text"):
            texts = [t or "" for t in batch.column(1).to_pylist()]
            ids = [model.encode(t) for t in texts]
            offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.int32), *ids])))
            decoded = pa.array([model.decode(x) for x in ids], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), lists, decoded], names=names)

    return run


def encode_documents(documents: DataFrame, model_path: str | None = None) -> DataFrame:
    """Encode every text with a SentencePiece model and decode it again.

    Returns one row per row of ``documents``: doc_id, ids (without begin or end ids) and decoded, the
    text read back from them.  A null text counts as empty and has no ids.  Repeated rows are encoded
    again, an empty table gives no rows, and other columns are ignored.

    ``model_path`` is a merge-type (BPE) model file without user-defined pieces, by default
    ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names on the executors.
    """
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = documents.select(F.col("doc_id"), "text")
    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(_encoded(path, ["doc_id", "ids", "decoded"]), f"doc_id {kind}, ids array<int>, decoded string")
