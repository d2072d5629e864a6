"""Fill-in-the-middle training texts from a store of seekable compressed frames.

A text is stored as independent zstandard frames, each with the number of units
and characters up to its end.  To cut a text at some unit, only the frame that
holds the unit is decompressed; digests are taken over the frames one after
another, so a long text is never whole in memory.  A unit is a word with the
blanks before it, or the blanks at the end of a text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, functions as F

from .texts import BLANKS

FRAME_BYTES = 1 << 16
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
MARK = re.compile(b"<[PSM]>")
BLANK = np.isin(np.arange(256), BLANKS)

FRAMES = pa.list_(pa.struct([("units", pa.int64()), ("chars", pa.int64()), ("data", pa.binary())]))
FORMS = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output_sha256 string, restored_sha256 string"


def unit_starts(text: bytes) -> np.ndarray:
    """The byte at which each unit begins."""
    blank = BLANK[np.frombuffer(text, np.uint8)]
    return np.flatnonzero(blank & ~np.concatenate([blank[:1], blank[:-1]]) | (np.arange(len(blank)) == 0))


def count_chars(text: bytes) -> int:
    return int(np.count_nonzero(np.frombuffer(text, np.uint8) & 0xC0 != 0x80))


def make_frames(text: bytes, compress) -> list[tuple[int, int, bytes]]:
    """Cut a text before the first unit after every ``FRAME_BYTES`` bytes."""
    starts = unit_starts(text)
    first = np.unique(np.searchsorted(starts, np.arange(0, len(text), FRAME_BYTES)))
    cuts = [*starts[first[first < len(starts)]].tolist(), len(text)]
    frames, chars = [], 0
    for begin, end in zip(cuts, cuts[1:]):
        part = text[begin:end]
        chars += count_chars(part)
        frames.append((int(np.searchsorted(starts, end)), chars, compress(part)))
    return frames


def store_texts(documents: DataFrame) -> DataFrame:
    """``doc_id``, the ``frames`` of each text of ``documents`` (``doc_id``, ``text``),
    and whether a mark of the output format occurs in it.

    A null or empty text has no frames.  Other columns are left out.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor(level=1).compress
        for batch in batches:
            texts = [t.as_buffer().to_pybytes() if t.is_valid else b"" for t in batch.column("text").cast(pa.large_binary())]
            frames = [make_frames(text, compress) for text in texts]
            units, chars, data = zip(*(f for own in frames for f in own)) if any(frames) else ((), (), ())
            ends = np.cumsum([0, *map(len, frames)])
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"),
                "marked": pa.array([MARK.search(text) is not None for text in texts], pa.bool_()),
                "frames": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(
                    [pa.array(units, pa.int64()), pa.array(chars, pa.int64()), pa.array(data, pa.binary())],
                    fields=list(FRAMES.value_type)))})

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, marked boolean, frames array<struct<units: long, chars: long, data: binary>>")


class StoredText:
    """One text's frames, read where needed."""

    def __init__(self, frames: list[dict], decompress):
        self.frames, self.decompress = frames, decompress
        self.units = [0, *(f["units"] for f in frames)]
        self.chars = [0, *(f["chars"] for f in frames)]

    def seek(self, unit: int) -> tuple[int, int, int]:
        """The frame and the byte in it at which a unit begins, and the characters before it."""
        frame = int(np.searchsorted(self.units, unit, "right")) - 1
        if self.units[frame] == unit:
            return frame, 0, self.chars[frame]
        part = self.decompress(self.frames[frame]["data"])
        byte = int(unit_starts(part)[unit - self.units[frame]])
        return frame, byte, self.chars[frame] + count_chars(part[:byte])

    def read(self, begin: tuple[int, int, int], end: tuple[int, int, int]) -> Iterator[bytes]:
        """The bytes between two places, frame by frame."""
        for frame in range(begin[0], end[0] + (end[1] > 0)):
            part = self.decompress(self.frames[frame]["data"])
            yield part[begin[1] if frame == begin[0] else 0:end[1] if frame == end[0] else None]


def part_after(mark: bytes, output: Iterable[bytes]) -> Iterator[bytes]:
    """What follows ``mark`` in an output, up to the next mark or the end."""
    inside, held = False, b""
    for piece in output:
        held += piece
        begin = 0
        for found in MARK.finditer(held):
            if inside:
                yield held[begin:found.start()]
            inside, begin = found.group() == mark, found.end()
        rest = max(begin, len(held) - len(mark) + 1)    # a mark may go on in the next piece
        if inside:
            yield held[begin:rest]
        held = held[rest:]
    if inside:
        yield held


def digest(pieces: Iterable[bytes]) -> str:
    whole = hashlib.sha256()
    for piece in pieces:
        whole.update(piece)
    return whole.hexdigest()


def infill(stored: DataFrame, rate: int = 50, suffix_first: int = 80, seed: int = 42, texts: bool = False) -> DataFrame:
    """Turn stored texts into fill-in-the-middle form.

    ``rate`` percent of the texts are cut at two units chosen by seed and doc_id.
    Of these, ``suffix_first`` percent become ``spm``, suffix before prefix, the
    others ``psm``; the middle always comes last, and a mark precedes each part.
    The rest, empty texts and texts with a mark in them stay ``plain``.

    Returns one row for each row of ``stored``: ``doc_id``, its number of units
    ``n``, ``form``, the characters of prefix and middle (null if plain), and the
    digests of the output and of the text rebuilt from it; with ``texts`` also the
    ``output``.  Rows without a doc_id are all cut by the same draw.
    """
    def build(doc_id: int | None, marked: bool, frames: list[dict], decompress) -> tuple:
        text = StoredText(frames, decompress)
        n = text.units[-1]
        drawn = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
        first, second, chance, order = (int(drawn[k:k + 8], 16) for k in range(0, 32, 8))
        start, end = (0, 0, 0), (len(frames), 0, text.chars[-1])
        if not n or marked or chance % 100 >= rate:
            form, cuts, output = "plain", (None, None), lambda: text.read(start, end)
            restored = output
        else:
            a, b = map(text.seek, sorted((first % (n + 1), second % (n + 1))))
            prefix, middle, suffix = (PREFIX, start, a), (MIDDLE, a, b), (SUFFIX, b, end)
            form = "spm" if order % 100 < suffix_first else "psm"
            parts = (suffix, prefix, middle) if form == "spm" else (prefix, suffix, middle)
            cuts = a[2], b[2] - a[2]

            def output() -> Iterator[bytes]:
                for mark, begin, stop in parts:
                    yield mark
                    yield from text.read(begin, stop)

            def restored() -> Iterator[bytes]:
                for mark in (PREFIX, MIDDLE, SUFFIX):
                    yield from part_after(mark, output())

        whole = (b"".join(output()).decode(),) if texts else ()
        return doc_id, n, form, *cuts, digest(output()), digest(restored()), *whole

    schema = FORMS + ", output string" * texts
    types = pa.schema([(c.split()[0], pa.int64() if c.endswith("long") else pa.string()) for c in schema.split(", ")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompress = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            rows = [build(*row.values(), decompress) for row in (batch.slice(i, 1).to_pylist()[0] for i in range(len(batch)))]
            if rows:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types.types)], schema=types)

    return stored.select("doc_id", "marked", "frames").mapInArrow(run, schema)


def document_infilling(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The fill-in-the-middle form of every document, by digests."""
    return infill(store_texts(spark.read.parquet(f"{sf_dir}/documents.parquet")))
