"""Web archives: written with repeated payloads as references, read back past damage.

Archives are standard WARC 1.1 files with one gzip member per record. The
reader also takes uncompressed archives and single-member ones. Where a check
fails it looks for the next member or version line, goes on from there and
reports the bytes it had to leave out.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Callable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.scratch import Scratch

MAGIC = b"\x1f\x8b\x08"
VERSION = re.compile(rb"WARC/1\.[01]\r\n")
#: Bytes read at a time, bytes looked at together, and the longest header taken for one.
CHUNK, PIECE, LONGEST_HEADER = 1 << 20, 1 << 14, 1 << 16

RECORDS = ("archive string, offset long, record_type string, record_id string, target_uri string, "
           "refers_to string, payload_digest string, payload_bytes long, payload binary, "
           "gap_bytes long, problem string")


def record(page_id: int, url: str | None, html: str | None, digest: str, refers_to: int | None) -> bytes:
    """One record: the whole response, or the head of one that repeats page ``refers_to``."""
    payload = (html or "").encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id}>", "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": quote(url or f"urn:page:{page_id}", safe=":/?#[]@!$&'()*+,;=%~"),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type": "application/http;msgtype=response", "Content-Length": str(len(block))}
    if refers_to is not None:
        head |= {"WARC-Refers-To": f"<urn:page:{refers_to}>",
                 "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, scratch: Scratch, least_repeat: int = 100) -> DataFrame:
    """Write every page as a record; returns the archives' paths, one row each.

    Of pages whose payloads are equal and at least ``least_repeat`` bytes long,
    the one with the smallest page_id is stored, and the others refer to it.
    NULL pages count as empty, a NULL url as ``urn:page:<page_id>``, and rows
    that share the smallest page_id are all stored. Each task writes one
    archive under a name of its own attempt; the paths returned are those of
    the attempts that counted, so a lost or repeated task leaves no doubles.
    """
    pages = pages.select("page_id", "url", "html", F.sha2(F.coalesce("html", F.lit("")), 256).alias("digest"))
    firsts = scratch.store(
        pages.where(F.octet_length("html") >= least_repeat).groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    marked = pages.join(firsts, "digest", "left").select(
        "page_id", "url", "html", "digest", F.when(F.col("first") != F.col("page_id"), F.col("first")).alias("refers_to"))
    folder = scratch.folder("archives")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        files, root = fs.FileSystem.from_uri(folder if ":" in folder else f"file://{folder}")
        files.create_dir(root, recursive=True)
        name = f"pages-{task.partitionId():05d}-{task.taskAttemptId()}.warc.gz"
        with files.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in batches:
                for i in range(batch.num_rows):
                    packer = zlib.compressobj(6, wbits=31)
                    out.write(packer.compress(record(*(c[i].as_py() for c in batch.columns))) + packer.flush())
        yield pa.record_batch([pa.array([f"{folder}/{name}"])], names=["path"])

    return scratch.store(marked.mapInArrow(run, "path string"))


class Blocks:
    """A file read in blocks of ``CHUNK`` bytes, the last few of which are kept for the next look."""

    def __init__(self, file: pa.NativeFile, kept: int = 4):
        self._file, self._kept, self._blocks = file, kept, {}
        self.size = file.size()

    def read_at(self, size: int, offset: int) -> bytes:
        """Up to ``size`` bytes from ``offset``; fewer only at the end of the file."""
        parts, end = [], min(offset + size, self.size)
        while offset < end:
            number, start = divmod(offset, CHUNK)
            part = self._block(number)[start:start + end - offset]
            if not part:
                raise OSError(f"the file ends at {offset} bytes instead of {self.size}")
            parts.append(part)
            offset += len(part)
        return b"".join(parts)

    def _block(self, number: int) -> bytes:
        if number not in self._blocks:
            if len(self._blocks) == self._kept:
                del self._blocks[next(iter(self._blocks))]
            self._blocks[number] = self._file.read_at(CHUNK, number * CHUNK)
        return self._blocks[number]


class Bytes:
    """A stream of chunks that can be looked through and gone back in.

    ``ahead``, if there is one, reads bytes further on without those before them.
    """

    def __init__(self, chunks: Iterator[bytes], ahead: Callable[[int, int], bytes] | None = None):
        self._chunks, self._held, self.at, self.ahead = chunks, bytearray(), 0, ahead

    def peek(self, size: int) -> bytes:
        while len(self._held) < size and (more := next(self._chunks, None)) is not None:
            self._held += more
        return bytes(self._held[:size])

    def skip(self, size: int) -> None:
        del self._held[:size]
        self.at += size

    def find_version(self, start: int) -> int:
        """Move to the next version line at or after ``start`` bytes from here; the bytes passed over."""
        passed = self.at
        self.peek(start)
        self.skip(min(start, len(self._held)))
        while block := self.peek(CHUNK):
            if found := VERSION.search(block):
                self.skip(found.start())
                break
            # A version line may straddle two looks.
            self.skip(max(1, len(block) - 9) if len(block) == CHUNK else len(block))
        return self.at - passed


def parse(stream: Bytes, need_digest: bool = False) -> Iterator[tuple[int, dict | None, bytes, int, str | None]]:
    """Records of a stream, and gaps where none could be read.

    Yields position, headers (None for a gap), block, bytes left out and the
    problem. With ``need_digest``, records must carry a block digest.
    """
    while start := stream.peek(LONGEST_HEADER):
        if blank := len(start) - len(start.lstrip(b"\r\n")):
            stream.skip(blank)
            continue
        at, end, problem = stream.at, start.find(b"\r\n\r\n"), None
        head, size, block = {}, 0, b""
        if not VERSION.match(start):
            problem = "no version line"
        elif end < 0:
            problem = "header without end"
        else:
            lines = (x.partition(":") for x in start[:end].decode("utf-8", "replace").split("\r\n")[1:])
            head = {k.strip().lower(): v.strip() for k, _, v in lines}
            length = head.get("content-length", "")
            if not re.fullmatch(r"[0-9]{1,10}", length):
                problem = "no content length"
            else:
                size = end + 4 + int(length)
                # A damaged length would otherwise bring in all that follows.
                ends = stream.ahead is None or stream.ahead(4, at + size) == b"\r\n\r\n"
                whole = stream.peek(size + 4) if ends else b""
                block = whole[end + 4:size]
                kind, _, digest = head.get("warc-block-digest", "").partition(":")
                if whole[size:] != b"\r\n\r\n":
                    problem = "record without end"
                elif kind.lower() == "sha256" and digest.lower() != hashlib.sha256(block).hexdigest():
                    problem = "block digest differs"
                elif need_digest and kind.lower() != "sha256":
                    problem = "no digest in a damaged member"
        if problem:
            yield at, None, b"", stream.find_version(1), problem
        else:
            stream.skip(size + 4)
            yield at, head, block, 0, None


def chunks(file: Blocks, offset: int) -> Iterator[bytes]:
    while piece := file.read_at(PIECE, offset):
        yield piece
        offset += len(piece)


def unpacked(file: Blocks, offset: int) -> Iterator[tuple[bytes, int]]:
    """Contents of the gzip member at ``offset``, piece by piece, with the position after it at its end.

    Raises ``zlib.error`` where the member is damaged or cut off.
    """
    unpacker = zlib.decompressobj(wbits=31)
    for piece in chunks(file, offset):
        offset += len(piece)
        while piece and not unpacker.eof:
            yield unpacker.decompress(piece, CHUNK), 0
            piece = unpacker.unconsumed_tail
        if unpacker.eof:
            yield b"", offset - len(unpacker.unused_data)
            return
    raise zlib.error("member is cut off")


def next_member(file: Blocks, offset: int) -> int:
    """Where the next gzip member that holds a record starts, or the end of the file."""
    while offset < file.size:
        block = file.read_at(CHUNK, offset)
        found = block.find(MAGIC)
        if found < 0:
            offset += max(1, len(block) - 2)
            continue
        offset += found
        try:
            if zlib.decompressobj(wbits=31).decompress(file.read_at(1024, offset), 16).startswith(b"WARC/"):
                return offset
        except zlib.error:
            pass
        offset += 1
    return file.size


def until_damage(file: Blocks, offset: int) -> Iterator[bytes]:
    try:
        for piece, _ in unpacked(file, offset):
            yield piece
    except zlib.error:
        return


def is_plain(file: Blocks) -> bool:
    """Whether an archive is uncompressed; if its start is damaged, what can be read next decides."""
    start = file.read_at(5, 0)
    if start == b"WARC/" or start.startswith(MAGIC):
        return start == b"WARC/"
    return Bytes(chunks(file, 0)).find_version(0) < next_member(file, 0)


def salvage(file: pa.NativeFile) -> Iterator[tuple[int, dict | None, bytes, int, str | None]]:
    """Every record of an archive that can be read, and the gaps between them.

    A member is checked to its end before its records count. Of a damaged one,
    those with a right digest before the damage are still given; the gap then
    covers the member. Holds one record at a time. The file is read forward once;
    only members of several ``CHUNK`` are read again after their check.
    """
    file, offset = Blocks(file), 0
    if is_plain(file):
        yield from parse(Bytes(chunks(file, 0), file.read_at))
        return
    while offset < file.size:
        end, problem = 0, None
        try:
            for _, end in unpacked(file, offset):
                pass
        except zlib.error as e:
            problem = str(e)
        for _, head, block, gap, why in parse(Bytes(until_damage(file, offset)), need_digest=bool(problem)):
            if head or not problem:
                yield offset, head, block, gap, why
        if problem:
            end = next_member(file, offset + 1)
            yield offset, None, b"", end - offset, problem
        offset = end


def read_archives(archives: DataFrame) -> DataFrame:
    """Records of the archives named in column ``path``, and the gaps in them.

    A record has its archive and offset (of its gzip member, if packed), type,
    identifiers, ``payload_digest`` and ``payload_bytes`` of the full payload,
    and the ``payload`` itself unless it is a revisit. A gap has ``gap_bytes``
    and ``problem`` instead; inside a sound gzip member they count unpacked
    bytes. An empty archive gives no rows; a missing one fails the job.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [x.split()[0] for x in RECORDS.split(", ")]
        for path in (p for b in batches for p in b.column(0).to_pylist()):
            files, inner = fs.FileSystem.from_uri(path if ":" in path else f"file://{path}")
            with files.open_input_file(inner) as file:
                rows, held = [], 0
                for offset, head, block, gap, problem in salvage(file):
                    rows.append(_row(path, offset, head, block, gap, problem))
                    held += len(block)
                    if held > 8 * CHUNK or len(rows) >= 5_000:
                        yield _batch(rows, names)
                        rows, held = [], 0
                if rows:
                    yield _batch(rows, names)

    spread = archives.select("path").repartition(max(1, archives.count()), "path")
    return spread.mapInArrow(run, RECORDS)


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    kinds = [pa.int64() if n in ("offset", "payload_bytes", "gap_bytes") else pa.binary() if n == "payload"
             else pa.string() for n in names]
    return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)


def _row(path: str, offset: int, head: dict | None, block: bytes, gap: int, problem: str | None) -> tuple:
    if head is None:
        return path, offset, None, None, None, None, None, None, None, gap, problem
    payload, size = block, len(block)
    if head.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        size = len(payload)
        if head["warc-type"] == "revisit" and (m := re.search(rb"(?im)^content-length:\s*([0-9]+)", http)):
            size = int(m[1])
    revisit = head.get("warc-type") == "revisit"
    digest = head.get("warc-payload-digest", "").partition(":")[2] if revisit else hashlib.sha256(payload).hexdigest()
    return (path, offset, head.get("warc-type"), head.get("warc-record-id"), head.get("warc-target-uri"),
            head.get("warc-refers-to"), digest, size, None if revisit else payload, None, None)
