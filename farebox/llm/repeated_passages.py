"""Passages that several documents share, found by a depth-limited radix sort of all suffixes.

Suffixes are told apart by their first WINDOW bytes only.  The sort goes digit by digit, most
significant first, and after each digit drops the groups that lie in one document, so that
what is left after the last digit are exactly the repeated windows.

The first digit is the smallest hash of the byte runs of GRAM bytes inside a window.  Equal
windows have equal digits, and neighbouring windows mostly share theirs.  A first pass sends
these digits alone and finds those that several documents have; only stretches of text with
such a digit travel in the second pass, each once for about twenty windows.  Its digits are the
windows' bytes, eight at a time.

Each task first sorts what its own texts hold and sends on only what no earlier document of the
same texts has: a passage that a third of all documents share arrives once per batch of texts,
not once per document.

Defined results: texts are compared as UTF-8 bytes, a null text as an empty one; no match
crosses documents; a document without doc_id comes after all others; rows that share a doc_id
never take anything from each other.  Other columns of the input are kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

#: Bytes that have to be equal.
WINDOW = 50
GRAM = 16
#: Bytes of text that a task sorts together, and windows that it holds in memory.
TOGETHER = 1 << 22
HELD = 1 << 20
#: Bytes of text for each part of the first digit's range; a part is sorted by one task.
PART_BYTES = 32 << 20
#: Places of the digits after the first; the last two overlap.
PLACES = [*range(0, WINDOW - 8, 8), WINDOW - 8]
LAST = np.iinfo(np.int64).max


def eights(data: np.ndarray, order: str = ">") -> np.ndarray:
    """Eight bytes from every place of ``data`` as a number, without a copy."""
    return np.ndarray((max(0, len(data) - 7),), f"{order}u8", data, strides=(1,))


def first_digits(data: np.ndarray) -> np.ndarray:
    """The first digit of the window at every place of ``data``."""
    n = len(data) - WINDOW + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    eight = eights(data, "<")
    low = eight[:len(data) - GRAM + 1] * np.uint64(0x9E3779B97F4A7C15)
    low ^= low >> np.uint64(29)
    low += eight[GRAM - 8:]
    low *= np.uint64(0xBF58476D1CE4E5B9)
    low ^= low >> np.uint64(32)
    low *= np.uint64(0x94D049BB133111EB)
    width, reach = WINDOW - GRAM + 1, 1
    while reach * 2 <= width:
        low = np.minimum(low[:-reach], low[reach:])
        reach *= 2
    low = np.minimum(low[:n], low[width - reach:width - reach + n])
    low *= np.uint64(0x9E3779B97F4A7C15)  # smallest values crowd at the lower end; this deals them out evenly
    return low


def expanded(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each stretch, ``count`` numbers each."""
    before = np.cumsum(count) - count
    return np.repeat(start - before, count) + np.arange(count.sum())


def several(owner: np.ndarray, new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row, the smallest owner of its group and whether the group has another one."""
    first = np.flatnonzero(new)
    size = np.diff(first, append=len(owner))
    low = np.minimum.reduceat(owner, first)
    return np.repeat(low, size), np.repeat(low < np.maximum.reduceat(owner, first), size)


def changes(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before; the first one does."""
    new = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=new[1:])
    return new


def later_copies(data: np.ndarray, at: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Of the windows at places ``at``, those that a smaller owner has too."""
    eight = eights(data)
    # The outer bytes of a window, mixed into one digit, leave few windows that are not repeated.
    digit = eight[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    digit ^= digit >> np.uint64(31)
    digit += eight[at + PLACES[-1]]
    order = np.argsort(digit)
    new = changes(digit[order])
    alone = new.copy()
    alone[:-1] &= new[1:]
    order, new = order[~alone], new[~alone]
    at, owner = at[order], owner[order]
    for place in (None, *PLACES[:-1]):
        if place is not None:
            digit = eight[at + place].astype(np.uint64)
            differs = changes(digit) & ~new
            if differs.any():  # groups whose windows all agree stay in place
                group = np.cumsum(new) - 1
                mixed = np.zeros(group[-1] + 1, bool)
                mixed[group[differs]] = True
                rows = np.flatnonzero(mixed[group])
                order = rows[np.lexsort((digit[rows], group[rows]))]
                at[rows], owner[rows], digit[rows] = at[order], owner[order], digit[order]
                new |= changes(digit)
        if not len(at):
            return at
        shared = several(owner, new)[1]
        if not shared.all():
            at, owner, new = at[shared], owner[shared], new[shared]
    return at[owner > several(owner, new)[0]] if len(at) else at


def repeated_windows(data: np.ndarray, digit: np.ndarray, start: np.ndarray, count: np.ndarray,
                     owner: np.ndarray) -> Iterator[np.ndarray]:
    """Places in ``data`` of all windows that a smaller owner has too.

    Windows come in stretches: ``count`` windows from ``start``, of one digit and owner.
    """
    if not len(start):
        return
    order = np.argsort(digit)
    new = changes(digit[order])
    shared = several(owner[order], new)[1]
    order, new = order[shared], new[shared]
    first = np.flatnonzero(new)
    windows = np.concatenate([[0], np.cumsum(count[order])])
    ends = np.append(first[1:], len(order))
    i = 0
    while i < len(first):
        j = max(i + 1, int(np.searchsorted(windows[ends], windows[first[i]] + HELD, "right")))
        rows = order[first[i]:ends[j - 1]]
        # One digit with very many windows is sorted a share of them at a time, chosen by their first bytes.
        turns = max(1, int(windows[ends[j - 1]] - windows[first[i]]) // HELD)
        for turn in range(turns):
            at, who = [], []
            for piece in np.array_split(rows, turns):
                places, owners = expanded(start[piece], count[piece]), np.repeat(owner[piece], count[piece])
                if turns > 1:
                    value = eights(data)[places].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
                    chosen = (value >> np.uint64(32)) % np.uint64(turns) == turn
                    places, owners = places[chosen], owners[chosen]
                at.append(places)
                who.append(owners)
            yield later_copies(data, np.concatenate(at), np.concatenate(who))
        i = j


def stretches(inside: np.ndarray, digit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of the runs of marked places over which ``digit`` stays equal."""
    first, last = inside.copy(), inside.copy()
    follows = inside[:-1] & inside[1:] & (digit[1:] == digit[:-1])
    first[1:] &= ~follows
    last[:-1] &= ~follows
    start = np.flatnonzero(first)
    return start, np.flatnonzero(last) + 1 - start


def runs(marked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of the runs of marked places."""
    at = np.flatnonzero(marked)
    first = np.flatnonzero(changes(at - np.arange(len(at))))
    return at[first], np.diff(first, append=len(at))


SENT = "part int, size long, found boolean, body binary"
SHARED = "owner long, mark int, digit int"
SPANS = "owner long, mark int, start long, stop long"


def _packed(codec: pa.Codec, *columns: np.ndarray, text: bytes = b"") -> tuple[int, bytes]:
    """Columns and a text as compressed bytes, and their size before."""
    # Bytes of equal weight lie together: most of the higher ones are 0.
    planes = [np.ascontiguousarray(c.view(np.uint8).reshape(len(c), c.itemsize).T).tobytes() for c in columns]
    raw = b"".join([np.array([len(c) for c in columns], np.int32).tobytes(), *planes, text])
    return len(raw), codec.compress(raw, asbytes=True)


def _unpacked(codec: pa.Codec, size: int, body: bytes, *kinds: type) -> list[np.ndarray]:
    """The columns of the given types, and the text."""
    raw = np.frombuffer(codec.decompress(body, size), np.uint8)
    out, at = [], 4 * len(kinds)
    for n, kind in zip(raw[:at].view(np.int32).tolist(), map(np.dtype, kinds)):
        out.append(np.ascontiguousarray(raw[at:at + n * kind.itemsize].reshape(kind.itemsize, n).T).view(kind).ravel())
        at += n * kind.itemsize
    return [*out, raw[at:]]


def _sent(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
    if rows:
        part, found, packed = zip(*rows)
        size, body = zip(*packed)
        yield pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), pa.array(size, pa.int64()), pa.array(found),
                                          pa.array(body, pa.binary())], names=["part", "size", "found", "body"])


def by_part(digit: np.ndarray, parts: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each part of the first digit's range with the rows that lie in it, in their order."""
    part = ((digit >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    edge = np.searchsorted(part[order], np.arange(parts + 1))
    for k in np.flatnonzero(np.diff(edge)).tolist():
        yield k, order[edge[k]:edge[k + 1]]


class Texts:
    """Some texts or pieces of long ones in a row, cut into stretches of windows with one first digit."""

    def __init__(self, rows: list[tuple]):
        owners, marks, places, pieces, self.digits = zip(*rows)
        self.owner, self.mark, self.place = np.array(owners), np.array(marks, np.int32), np.array(places)
        self.whole = b"".join(pieces)
        self.data = np.frombuffer(self.whole, np.uint8)
        size = np.array([p.size for p in pieces])
        self.begin = np.cumsum(size) - size
        self.digit = first_digits(self.data)
        self.inside = np.ones(len(self.digit), bool)
        for end in (self.begin + size).tolist():
            self.inside[end - WINDOW + 1:end] = False

    def row(self, at: np.ndarray) -> np.ndarray:
        """The text that holds each place."""
        return np.searchsorted(self.begin, at, "right") - 1


def texts_together(batches) -> Iterator[Texts]:
    """Texts (owner, mark, text, digits if any) of about TOGETHER bytes; longer texts come in pieces."""
    rows, size = [], 0
    for batch in batches:
        digits = batch.column(3) if batch.num_columns > 3 else [None] * batch.num_rows
        for owner, mark, text, own in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2), digits):
            whole = text.as_buffer()
            for place in range(0, whole.size - WINDOW + 1, TOGETHER):
                piece = whole.slice(place, min(TOGETHER + WINDOW - 1, whole.size - place))
                if size + piece.size > TOGETHER and rows:
                    yield Texts(rows)
                    rows, size = [], 0
                rows.append((owner, mark, place, piece, own))
                size += piece.size
    if rows:
        yield Texts(rows)


def _by_text(codec, texts: Texts, row: np.ndarray, digit: np.ndarray, alone: np.ndarray) -> tuple[int, bytes]:
    """First digits text by text, and some that stand for several texts."""
    new = np.flatnonzero(changes(row))
    return _packed(codec, np.diff(texts.owner[row[new]], prepend=0), texts.mark[row[new]],
                   np.diff(new, append=len(row)).astype(np.int32), digit.astype(np.uint32), alone.astype(np.uint32))


def _digit_sender(parts: int):
    """Send the first digits of all texts; those that several texts of a batch have go once."""

    def send(batches):
        codec, none = pa.Codec("zstd"), np.zeros(0, np.uint64)
        for turn, texts in enumerate(texts_together(batches)):
            start, _ = stretches(texts.inside, texts.digit)
            digit, row = texts.digit[start], texts.row(start)
            order = np.argsort(digit, kind="stable")
            digit, row = digit[order], row[order]
            new = changes(digit)
            shared = several(row, new)[1]
            found = np.flatnonzero(shared & (new | changes(row)))
            found = found[np.argsort(row[found], kind="stable")]
            out = [(turn % parts, True, _by_text(codec, texts, row[found], digit[found], none))]
            alone = np.flatnonzero(new & ~shared)
            alone = alone[np.argsort(row[alone], kind="stable")]
            once = dict(by_part(digit[new & shared], parts))
            for k, rows in by_part(digit[alone], parts):
                rows = alone[rows]
                out.append((k, False, _by_text(codec, texts, row[rows], digit[rows], digit[new & shared][once.pop(k, [])])))
            out += [(k, False, _by_text(codec, texts, alone[:0], none, digit[new & shared][rows])) for k, rows in once.items()]
            yield from _sent(out)

    return send


def _shared_digits(owner, mark, number, digit, chosen) -> pa.RecordBatch:
    """The chosen digits, each with its text."""
    row = np.repeat(np.arange(len(owner)), number)[chosen]
    return pa.RecordBatch.from_arrays([pa.array(owner[row]), pa.array(mark[row]), pa.array(digit[chosen].view(np.int32))],
                                      names=["owner", "mark", "digit"])


def _receive_digits(batches):
    """Of the first digits in one part, those that several texts have, by text."""
    codec, held = pa.Codec("zstd"), []
    for batch in batches:
        for size, found, body in zip(*[batch.column(i).to_pylist() for i in (1, 2, 3)]):
            owner, mark, number, digit, alone, _ = _unpacked(codec, size, body, np.int64, np.int32, np.int32, np.uint32, np.uint32)
            if found:
                yield _shared_digits(np.cumsum(owner), mark, number, digit, np.ones(len(digit), bool))
            else:
                held.append((np.cumsum(owner), mark, number, digit, alone))
    if held:
        owner, mark, number, digit, alone = (np.concatenate(c) for c in zip(*held))
        held.clear()
        ordered = np.sort(np.concatenate([digit, alone, alone]))
        several_times = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
        yield _shared_digits(owner, mark, number, digit, np.isin(digit, several_times))


def _sender(parts: int):
    """Sort the shared stretches within batches of texts; send on the first copies and what was found."""

    def send(batches):
        codec = pa.Codec("zstd")
        for turn, texts in enumerate(texts_together(batches)):
            start, count = stretches(texts.inside, texts.digit)
            row = texts.row(start)
            key = lambda row, digit: row << 32 | digit.astype(np.uint32).astype(np.int64)
            shared = [d.values.to_numpy().view(np.uint32) for d in texts.digits]
            shared = np.isin(key(row, texts.digit[start]), key(np.repeat(np.arange(len(shared)), [len(d) for d in shared]), np.concatenate(shared)))
            start, count, row = start[shared], count[shared], row[shared]
            inside, removed = np.zeros(len(texts.inside), bool), np.zeros(len(texts.inside), bool)
            inside[expanded(start, count)] = True
            for at in repeated_windows(texts.data, texts.digit[start], start, count, texts.owner[row]):
                removed[at] = True
            start, count = runs(removed)
            row = texts.row(start)
            out = [(turn % parts, True, _packed(codec, np.diff(texts.owner[row], prepend=0), texts.mark[row],
                                                texts.place[row] + start - texts.begin[row], count.astype(np.int32)))] if len(start) else []
            start, count = stretches(inside & ~removed, texts.digit)
            row = texts.row(start)
            place, stop = texts.place[row] + start - texts.begin[row], start + count + WINDOW - 1
            for k, rows in by_part(texts.digit[start], parts):
                text = b"".join(map(texts.whole.__getitem__, map(slice, start[rows].tolist(), stop[rows].tolist())))
                out.append((k, False, _packed(codec, np.diff(texts.owner[row[rows]], prepend=0), texts.mark[row[rows]], place[rows],
                                              count[rows].astype(np.int32), texts.digit[start[rows]].astype(np.uint32), text=text)))
            yield from _sent(out)

    return send


def _spans(owner, mark, start, count) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(owner), pa.array(mark), pa.array(start), pa.array(start + count + WINDOW - 1)],
                                      names=["owner", "mark", "start", "stop"])


def _receive(batches):
    """Sort the windows of one part; return the removed spans of documents."""
    codec, held = pa.Codec("zstd"), []
    for batch in batches:
        for size, found, body in zip(*[batch.column(i).to_pylist() for i in (1, 2, 3)]):
            owner, *columns = _unpacked(codec, size, body, np.int64, np.int32, np.int64, np.int32, *([] if found else [np.uint32]))
            if found:
                yield _spans(np.cumsum(owner), *columns[:3])
            else:
                held.append((np.cumsum(owner), *columns))
    if not held:
        return
    owner, mark, place, count, digit, data = (np.concatenate(c) for c in zip(*held))
    held.clear()
    length = count.astype(np.int64) + WINDOW - 1
    start = np.cumsum(length) - length
    removed = np.zeros(len(data), bool)
    for at in repeated_windows(data, digit, start, count.astype(np.int64), owner):
        removed[at] = True
    at, number = runs(removed)  # the last 49 places of a stretch are never marked, so runs stay within one
    row = np.searchsorted(start, at, "right") - 1
    yield _spans(owner[row], mark[row], place[row] + at - start[row], number)


def _identified(documents: DataFrame) -> DataFrame:
    """Documents with their place in the order and a mark that tells rows of one doc_id apart."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return documents.withColumns({"_owner": F.coalesce(F.col("doc_id").cast("long"), F.lit(int(LAST))),
                                  "_mark": F.hash(text)})


def repeated_spans(documents: DataFrame) -> DataFrame:
    """owner, mark, start, stop of text that a document with a smaller doc_id has; spans may overlap."""
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    others = [F.col(c).alias(f"_{i}") for i, c in enumerate(documents.columns) if c != "text"]
    parts = max(1, -(-size // PART_BYTES))
    documents = _identified(documents)
    text = F.col("text").cast("binary").alias("text")
    digits = documents.where(F.octet_length("text") >= WINDOW).select("_owner", "_mark", text).mapInArrow(
        _digit_sender(parts), SENT).repartitionById(parts, "part").mapInArrow(_receive_digits, SHARED)
    digits = digits.groupBy(F.col("owner").alias("_owner"), F.col("mark").alias("_mark")).agg(
        F.collect_list("digit").alias("_digits"))
    # All columns stay, so that Spark shuffles the documents once for this join and the one with the spans.
    shared = documents.join(digits, ["_owner", "_mark"]).select("_owner", "_mark", text, "_digits", *others)
    return shared.mapInArrow(_sender(parts), SENT).repartitionById(parts, "part").mapInArrow(_receive, SPANS)


def merged(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of spans as maximal runs."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(stops[order])
    new = np.flatnonzero(np.concatenate([[True], starts[1:] > reach[:-1]]))
    return starts[new], reach[np.append(new[1:], len(starts)) - 1]


def without_repeats(documents: DataFrame) -> DataFrame:
    """``documents`` with ``kept``, the bytes that stay, and ``removed``, the spans that went.

    A byte goes if some WINDOW bytes around it also start in a document with a smaller doc_id.
    Spans are maximal, in byte offsets, the end exclusive.
    """
    spans = repeated_spans(documents).groupBy(F.col("owner").alias("_owner"), F.col("mark").alias("_mark")).agg(
        F.collect_list("start").alias("_starts"), F.collect_list("stop").alias("_stops"))
    joined = _identified(documents).join(spans, ["_owner", "_mark"], "left").select(*documents.columns, "_starts", "_stops")
    span = StructType([StructField("start", LongType()), StructField("stop", LongType())])
    schema = StructType([*documents.schema, StructField("kept", BinaryType()), StructField("removed", ArrayType(span))])
    text_at = documents.columns.index("text")

    def cut(batches):
        for batch in batches:
            kept, removed = [], []
            for text, starts, stops in zip(batch.column(text_at), batch.column(batch.num_columns - 2), batch.column(batch.num_columns - 1)):
                text = text.as_buffer().to_pybytes() if text.is_valid else b""
                if not starts.is_valid:
                    kept.append(text)
                    removed.append([])
                    continue
                a, b = (x.tolist() for x in merged(starts.values.to_numpy(), stops.values.to_numpy()))
                kept.append(b"".join(text[i:j] for i, j in zip([0, *b], [*a, len(text)])))
                removed.append([{"start": i, "stop": j} for i, j in zip(a, b)])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-2], pa.array(kept, pa.binary()),
                 pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())])))], names=schema.names)

    return joined.mapInArrow(cut, schema)
