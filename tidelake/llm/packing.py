"""Packing documents into training sequences by order-preserving dynamic programming.

The documents of a task are one stream of tokens in their own order.  The stream may be cut at the
end of a document for nothing, at the end of a sentence or line for a small penalty, and inside a
long run without such an end for a larger one.  Windows between cuts hold at most ``size`` tokens.
The cuts chosen have the least total of padding and penalties:

    cost(j) = penalty(j) + size - j + min over i in [j - size, j) of (cost(i) + i)

The minimum over a sliding window comes from a monotone queue, so each place costs constant time.
"""

from __future__ import annotations

import os
import zlib
from base64 import b64decode
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

END_OF_DOCUMENT = 0
#: The split pattern that belongs to the byte-level vocabulary of 50,256 ranks.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
SPECIAL = {"<|endoftext|>": 50256}
_encoders: dict[str, object] = {}


def encoder(ranks_path: str):
    """The byte-level encoder of a rank file, loaded once per process."""
    if ranks_path not in _encoders:
        import tiktoken

        with open(ranks_path, "rb") as lines:
            ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        _encoders[ranks_path] = tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL)
    return _encoders[ranks_path]


def encode(encoding, text: str, ranks_path: str) -> np.ndarray:
    """The ids of a text.

    The fast encoder cannot split texts with some hundred thousand blanks in a row; the vocabulary's
    ``.json`` file, which lies beside its ranks, can.
    """
    try:
        return encoding.encode_to_numpy(text, allowed_special="all")
    except ValueError:
        other = ranks_path.removesuffix(".tiktoken") + ".json"
        if other not in _encoders:
            from tokenizers import Tokenizer

            _encoders[other] = Tokenizer.from_file(other)
        return np.array(_encoders[other].encode(text, add_special_tokens=False).ids, np.uint32)


def sentence_ends(encoding) -> np.ndarray:
    """For each token id, whether a sentence or line ends with it."""
    marks = (b".", b"!", b"?", b"\n", b".\n")
    return np.array([t.endswith(marks) for t in (encoding.decode_single_token_bytes(i) for i in range(encoding.n_vocab))])


def padding(length: int, size: int) -> int:
    """Padding of a window: up to ``size``, but none where its length is a power of two."""
    return 0 if length & (length - 1) == 0 else size - length


def cut_places(ids: np.ndarray, ends: np.ndarray, document_ends: np.ndarray, stride: int) -> tuple[np.ndarray, np.ndarray]:
    """The places where the stream may be cut, and whether each is (0) the end of a document,
    (1) of a sentence or (2) one of the places put every ``stride`` tokens where neither occurs."""
    kind = np.full(len(ids) + 1, 3, np.int8)
    kind[1:][ends[ids]] = 1
    kind[document_ends] = 0
    kind[0] = 0
    known = np.flatnonzero(kind < 3)
    gaps = np.diff(known, append=len(ids))
    for at, gap in zip(known[gaps > stride], gaps[gaps > stride]):
        kind[at + stride : at + gap : stride] = 2
    places = np.flatnonzero(kind < 3)
    return places, kind[places]


def unpadded(places: np.ndarray, size: int) -> dict[int, list[int]]:
    """For each place that has one, the earlier places at a distance that needs no padding.

    Powers of two from an eighth to a half of ``size`` count; shorter windows would cost more
    sequences than they save padding.
    """
    index = np.full(int(places[-1]) + 1, -1)
    index[places] = np.arange(len(places))
    found: dict[int, list[int]] = {}
    for part in (2, 4, 8):
        if size & (size - 1) == 0 and size >= 2 * part:
            far = np.flatnonzero(places >= size // part)
            before = index[places[far] - size // part]
            for j, i in zip(far[before >= 0].tolist(), before[before >= 0].tolist()):
                found.setdefault(j, []).append(i)
    return found


def best_cuts(places: np.ndarray, penalties: np.ndarray, size: int, sequence_cost: float) -> list[int]:
    """Indexes into ``places`` (first 0, last the end of the stream) of the cheapest cuts."""
    shortcuts = unpadded(places, size)
    places, penalties = places.tolist(), (penalties + sequence_cost).tolist()
    cost, came = [0.0], [0]
    queue: deque[tuple[float, int]] = deque([(0.0, 0)])  # (cost + place, index), costs rising
    for j in range(1, len(places)):
        at = places[j]
        while places[queue[0][1]] < at - size:
            queue.popleft()
        low, best = queue[0]
        total = low + size - at
        if j in shortcuts:
            for i in shortcuts[j]:
                if cost[i] < total:
                    total, best = cost[i], i
        total += penalties[j]
        cost.append(total)
        came.append(best)
        value = total + at
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, j))
    cuts = [len(places) - 1]
    while cuts[-1]:
        cuts.append(came[cuts[-1]])
    return cuts[::-1]


def _pack(ranks_path: str, size: int, block: int, sentence_penalty: float, inner_penalty: float, sequence_cost: float):
    penalty = np.array([0.0, sentence_penalty, inner_penalty])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = encoder(ranks_path)
        ends = sentence_ends(encoding)
        sequence = TaskContext.get().partitionId() << 33
        held: list[tuple[int | None, int, int, np.ndarray]] = []  # doc_id, start, all its tokens, ids
        waiting = 0

        def flush(last: bool) -> pa.RecordBatch:
            nonlocal held, waiting, sequence
            lengths = np.array([len(x[3]) for x in held])
            offsets = np.concatenate([[0], np.cumsum(lengths)])
            ids = np.concatenate([x[3] for x in held])
            whole = np.array([x[1] + len(x[3]) == x[2] for x in held])
            places, kinds = cut_places(ids, ends, offsets[1:][whole], size // 32)
            if places[-1] != len(ids):
                places, kinds = np.append(places, len(ids)), np.append(kinds, 0)
            cuts = places[best_cuts(places, penalty[kinds], size, sequence_cost)]
            if not last:  # the last windows may still end better once more tokens are known
                cuts = cuts[: max(2, len(cuts) - 8)]
            rows = []
            for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
                k = int(np.searchsorted(offsets, a, "right")) - 1
                at = a
                while at < b:
                    doc, start, total, tokens = held[k]
                    inside = at - int(offsets[k])
                    piece = tokens[inside : inside + b - at]
                    rows.append((doc, start + inside, len(piece), zlib.crc32(piece.astype("<u4").tobytes()), total, sequence, at - a))
                    at += len(piece)
                    k += 1
                sequence += 1
            end = int(cuts[-1])
            k = int(np.searchsorted(offsets, end, "right")) - 1
            rest = held[k:]
            if rest:
                doc, start, total, tokens = rest[0]
                inside = end - int(offsets[k])
                rest[0] = (doc, start + inside, total, tokens[inside:])
            held, waiting = rest, len(ids) - end
            return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows)], names=COLUMNS)

        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(encode(encoding, text.as_py() or "", ranks_path), np.uint32(END_OF_DOCUMENT))
                held.append((doc, 0, len(ids), ids))
                waiting += len(ids)
                if waiting >= block:
                    yield flush(False)
        while held:
            yield flush(True)

    return run


COLUMNS = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]


def pack_documents(
    documents: DataFrame,
    ranks_path: str | None = None,
    size: int = 1024,
    block: int = 1 << 18,
    sentence_penalty: float = 4.0,
    inner_penalty: float = 32.0,
    sequence_cost: float = 16.0,
) -> DataFrame:
    """Pack all documents, in their order within each input partition, into windows of ``size`` tokens.

    Returns one row per piece: doc_id, start (tokens of its document before it), length, ids_crc32
    (of the piece's ids as little-endian 32-bit integers), doc_tokens (the document's tokens with
    the closing id 0), sequence_id and offset (the piece's place in its sequence, without gaps).
    Every token is in exactly one piece.  A null or empty text is the closing id alone, repeated rows
    are packed again, an empty table gives no rows, and other columns are ignored.

    ``ranks_path`` is the vocabulary's rank file, by default ``byte_bpe_50k.tiktoken`` in the folder
    that TOKENIZER_DIR names on the executors.  Penalties count in padding tokens.  A task solves
    ``block`` tokens at a time and carries its last windows over, so its memory does not grow with
    the partition.
    """
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    schema = ", ".join(f"{c} long" for c in COLUMNS)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(_pack(path, size, block, sentence_penalty, inner_penalty, sequence_cost), schema)
