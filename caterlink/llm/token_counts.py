"""Token counts that follow edits without encoding whole texts again.

A text is cut into segments at places where every tokenizer of this kind starts
a new token: before a blank that follows a letter or mark.  So a segment's count
doesn't depend on its neighbours.  A segment tree keeps lengths and counts;
an edit re-encodes the segments it touches, and those whose cut it may have
undone, and then updates the sums above them.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SEGMENT = 512
CUT = re.compile(r"(?<=\S) ")


class Counter:
    """Counts tokens by a rank file of a byte-level vocabulary."""

    def __init__(self, ranks: bytes):
        import tiktoken

        pairs = (line.split() for line in ranks.splitlines() if line)
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, special_tokens={},
                                          mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs})

    def __call__(self, text: str) -> int:
        return len(self.encoding.encode_ordinary(text))


class SegmentTree:
    """Lengths and token counts of a text's segments, and their sums, as two
    arrays in heap order: the root is at 1, the children of k at 2k and 2k + 1."""

    def __init__(self, nodes: np.ndarray):
        self.nodes = nodes
        self.leaves = nodes.shape[1] // 2

    @classmethod
    def build(cls, text: str, count: Callable[[str], int]) -> "SegmentTree":
        """The tree of a text, which is encoded in full."""
        cuts = [0]
        while cut := CUT.search(text, cuts[-1] + SEGMENT):
            cuts.append(cut.start())
        parts = [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)])]
        return cls.of([(len(p), count(p)) for p in parts])

    @classmethod
    def of(cls, segments: list[tuple[int, int]]) -> "SegmentTree":
        """The tree over segments of known length and token count."""
        leaves = 1 << (len(segments) - 1).bit_length()
        nodes = np.zeros((2, 2 * leaves), np.int32)
        nodes[:, leaves:leaves + len(segments)] = np.array(segments).T
        width = leaves
        while width > 1:
            nodes[:, width // 2:width] = nodes[:, width:2 * width:2] + nodes[:, width + 1:2 * width:2]
            width //= 2
        return cls(nodes)

    def segments(self) -> list[tuple[int, int]]:
        """Length and token count of each segment, without those that edits emptied."""
        held = self.nodes[:, self.leaves:]
        return held[:, held[0] > 0].T.tolist() or [[0, 0]]

    @property
    def tokens(self) -> int:
        return int(self.nodes[1, 1])

    def find(self, place: int) -> tuple[int, int]:
        """The segment that holds a character, and where it starts."""
        node, start = 1, 0
        while node < self.leaves:
            node *= 2
            if place >= start + self.nodes[0, node]:
                start += int(self.nodes[0, node])
                node += 1
        return node - self.leaves, start

    def put(self, leaf: int, length: int, tokens: int) -> None:
        node = leaf + self.leaves
        change = np.array([length, tokens], np.int32) - self.nodes[:, node]
        while node:
            self.nodes[:, node] += change
            node //= 2

    def edit(self, text: str, start: int, stop: int, new: str, count: Callable[[str], int]) -> tuple[str, int]:
        """Replace ``text[start:stop]``; returns the new text and how many
        characters were encoded again."""
        first, low = self.find(max(start - 1, 0))
        last, at = self.find(min(stop, max(len(text) - 1, 0)))
        high = at + int(self.nodes[0, self.leaves + last])
        while first and start <= low:  # the cut before it may be undone
            first, low = self.find(low - 1)
        # The character before the next cut and the blank after it must both stay.
        while high < len(text) and stop >= high:
            last, at = self.find(high)
            high = at + int(self.nodes[0, self.leaves + last])
        region = text[low:start] + new + text[stop:high]
        for leaf in range(first + 1, last + 1):
            if self.nodes[0, self.leaves + leaf]:
                self.put(leaf, 0, 0)
        self.put(first, len(region), count(region))
        return text[:start] + new + text[stop:], len(region)


def known_segments(segments: list[dict] | None, text: str) -> list[tuple[int, int]] | None:
    """Stored segments, if they can be those of the text."""
    known = [(s["length"], s["tokens"]) for s in segments or () if s and None not in s.values()]
    return known if known and len(known) == len(segments) and sum(n for n, _ in known) == len(text) else None


def counted(ranks: bytes) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = Counter(ranks)
        for batch in batches:
            out, trees = [], []
            for doc, text, edits, segments in zip(*batch.columns):
                text, edits = text.as_py() or "", edits.as_py() or []
                known = known_segments(segments.as_py(), text)
                tree = SegmentTree.of(known) if known else SegmentTree.build(text, count)
                before, encoded = tree.tokens, 0
                for e in edits:
                    if e is None:
                        continue
                    start = min(max(e["start"] or 0, 0), len(text))
                    stop = min(max(e["stop"] or 0, start), len(text))
                    text, again = tree.edit(text, start, stop, e["text"] or "", count)
                    encoded += again
                out.append((doc.as_py(), before, tree.tokens, len(text), encoded))
                trees.append([{"length": n, "tokens": t} for n, t in tree.segments()])
            yield pa.RecordBatch.from_arrays([
                *(pa.array([r[k] for r in out], pa.int64()) for k in range(len(COLUMNS))),
                pa.array(trees, pa.list_(pa.struct([("length", pa.int32()), ("tokens", pa.int32())])))],
                names=[*COLUMNS, "segments"])

    return run


COLUMNS = ["doc_id", "n_tokens_before", "n_tokens", "n_chars", "n_chars_encoded"]
SEGMENTS = "array<struct<length:int,tokens:int>>"


def count_tokens(documents: DataFrame, rank_file: str, known: str | None = None) -> DataFrame:
    """Token counts of each whole ``text`` before and after its ``edits``.

    ``edits`` is an array of (``start``, ``stop``, ``text``): in turn, each
    replaces the characters from ``start`` up to ``stop``, as the text then is.
    Places beyond the text mean its end; null texts, edits and fields count as
    empty or 0.  Without that column texts are counted as they are.  Returns one
    row per input row: ``doc_id``, ``n_tokens_before``, ``n_tokens``, ``n_chars``
    (after the edits), ``n_chars_encoded`` (again, for the edits) and ``segments``,
    the leaves of the text's tree after the edits.  Store these beside the edited
    text and name their column as ``known`` with the next edits: then only what those
    touch is encoded.  Segments that are null, or whose lengths don't add up to the
    text's, are ignored and the text is encoded in full.
    ``rank_file`` is the path of a vocabulary in tiktoken's format, which is read
    once and sent to the tasks.
    """
    with open(rank_file, "rb") as file:
        ranks = file.read()
    edits = F.col("edits") if "edits" in documents.columns else F.lit(None)
    segments = F.col(known) if known else F.lit(None)
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                            edits.cast("array<struct<start:int,stop:int,text:string>>").alias("edits"),
                            segments.cast(SEGMENTS).alias("segments")).mapInArrow(counted(ranks), ", ".join([*(f"{c} long" for c in COLUMNS), f"segments {SEGMENTS}"]))
