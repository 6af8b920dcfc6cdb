"""Write pages as WARC archives, and merge their indexes into capture histories.

Many tasks write the archives, in which every record is compressed by itself.  Each is
then read once for its index: a run of captures sorted by URL key and time, with the
place of every record, so that one can be fetched without reading the rest.  The runs
are merged range by range with a loser tree, which gives all captures of all archives
in global order.
"""

from __future__ import annotations

import gzip
import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.lake import Lake
from shoplens.llm.storage import corpus_table, saved

#: Shorter payloads are always stored, as a revisit record saves nothing there.
REVISIT_BYTES = 1000
#: Records of one archive file.
ARCHIVE_RECORDS = 5000
#: Time of the capture with page_id 0; the others follow in seconds.
CRAWL_START = 1704067200

CAPTURE = "url_key string, captured_at string, page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, archive string, offset long, length long"
#: Spark ends every row that it writes; here with a gzip member that holds nothing.
EMPTY_MEMBER = gzip.compress(b"", mtime=0)


def page_records(pages: DataFrame) -> DataFrame:
    """page_id, url, payload, payload_bytes, payload_digest (hexadecimal SHA-1),
    record_type and refers_to.

    A null html is an empty payload.  Of pages with equal payloads of
    REVISIT_BYTES or more, that with the largest id is stored (rows that repeat
    it are, too); the others refer to it.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload"))
    rows = rows.withColumns({"payload_bytes": F.octet_length("payload").cast("long"), "payload_digest": F.sha1("payload")})
    long = rows.where(F.col("payload_bytes") >= REVISIT_BYTES)
    stored = long.groupBy("payload_digest").agg(F.max("page_id").alias("stored"), F.count(F.lit(1)).alias("n"))
    stored = stored.where("n > 1").select(F.col("payload_digest").alias("digest"), "stored")
    again = F.col("stored").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("stored"))
    return rows.join(stored, F.col("payload_digest") == F.col("digest"), "left").select(
        *rows.columns,
        F.when(again, "revisit").otherwise("response").alias("record_type"),
        F.when(again, F.col("stored")).alias("refers_to"),
    )


def warc_record(http: str = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n") -> Column:
    """A row of page_records as WARC text, without the two line ends after it.
    A revisit holds the HTTP head only.  Control characters and blanks in a URL
    are percent-encoded."""
    again = F.col("record_type") == "revisit"
    name = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("none")), F.lit(">"))
    url = F.coalesce("url", F.lit(""))
    for code in (*range(0x21), 0x7F):
        url = F.replace(url, F.lit(chr(code)), F.lit(f"%{code:02X}"))
    seconds = F.lit(CRAWL_START) + F.pmod(F.coalesce("page_id", F.lit(0)), F.lit(10**9))
    head = {
        "WARC-Type": F.col("record_type"),
        "WARC-Record-ID": name("page_id"),
        "WARC-Date": F.date_format(F.timestamp_seconds(seconds), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "payload_digest"),
        "X-Payload-Length": F.col("payload_bytes").cast("string"),
        "WARC-Refers-To": F.when(again, name("refers_to")),
        "WARC-Profile": F.when(again, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": (F.lit(len(http)) + F.when(again, 0).otherwise(F.col("payload_bytes"))).cast("string"),
    }
    lines = [F.concat(F.lit(f"{k}: "), v) for k, v in head.items()]
    body = F.when(again, "").otherwise(F.col("payload"))
    return F.concat(F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines), F.lit("\r\n\r\n" + http), body)


def _compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each record, with the two line ends after it, as a gzip member."""
    for batch in batches:
        for record in batch.column("value"):
            member = gzip.compress(record.as_buffer().to_pybytes() + b"\r\n\r\n", 6, mtime=0)
            yield pa.RecordBatch.from_pydict({"value": pa.array([member], pa.binary())})


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write a record for each page into archive files in ``folder``."""
    records = page_records(pages).select(warc_record().alias("value"))
    members = records.mapInArrow(_compress, "value binary").select(F.col("value").cast("string"))
    writer = members.write.option("encoding", "ISO-8859-1").option("lineSep", EMPTY_MEMBER.decode("latin-1"))
    writer.option("maxRecordsPerFile", ARCHIVE_RECORDS).text(folder)


def read_members(archive: memoryview, chunk: int = 1 << 16) -> Iterator[tuple[int, int, bytes]]:
    """Offset, length and unpacked content of each gzip member that holds something."""
    at = 0
    while at < len(archive):
        unpack, end, parts = zlib.decompressobj(wbits=31), at, []
        while not unpack.eof:
            if end >= len(archive):
                raise ValueError(f"archive ends within the member at byte {at}")
            parts.append(unpack.decompress(archive[end : end + chunk]))
            end += chunk
        end = min(end, len(archive)) - len(unpack.unused_data)
        content = b"".join(parts)
        if content:
            yield at, end - at, content
        at = end


def read_records(content: bytes) -> Iterator[tuple[dict[str, str], memoryview]]:
    """Header fields and block of each record in the content of a member."""
    at = 0
    while at < len(content):
        end = content.index(b"\r\n\r\n", at)
        version, *lines = content[at:end].decode().split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError(f"no WARC record at byte {at}")
        head = dict(x.split(": ", 1) for x in lines)
        start = end + 4
        at = start + int(head["Content-Length"])
        yield head, memoryview(content)[start:at]
        at += 4


def url_key(url: str) -> str:
    """A URL's sort key: host names from the top domain down, then the path."""
    rest = url.lower().split("://", 1)[-1]
    host, slash, path = rest.partition("/")
    return ",".join(reversed(host.split(":")[0].split("."))) + ")/" + path


def _page(urn: str | None) -> int | None:
    number = urn[len("<urn:page:") : -1] if urn else "none"
    return None if number == "none" else int(number)


def _sort_key(capture: tuple) -> tuple:
    return capture[0], capture[1], capture[2] is not None, capture[2] or 0


def _capture(head: dict[str, str], block: memoryview) -> tuple:
    """A record's row in the index.  The payload of a response must be as its header says."""
    digest = head["WARC-Payload-Digest"].removeprefix("sha1:")
    if head["WARC-Type"] == "response":
        payload = bytes(block).split(b"\r\n\r\n", 1)[1]
        if (len(payload), hashlib.sha1(payload).hexdigest()) != (int(head["X-Payload-Length"]), digest):
            raise ValueError(f"damaged payload in record {head['WARC-Record-ID']}")
    return (
        url_key(head["WARC-Target-URI"]), head["WARC-Date"], _page(head["WARC-Record-ID"]),
        int(head["X-Payload-Length"]), digest, head["WARC-Type"], _page(head.get("WARC-Refers-To")),
    )


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One sorted run of captures for each archive."""
    names = [c.split()[0] for c in CAPTURE.split(", ")]
    for batch in batches:
        for path, archive in zip(batch.column("path"), batch.column("content")):
            name = path.as_py().rsplit("/", 1)[-1]
            run = [
                (*_capture(head, block), name, offset, length)
                for offset, length, content in read_members(memoryview(archive.as_buffer()))
                for head, block in read_records(content)
            ]
            run.sort(key=_sort_key)
            yield _batch(run, names)


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    types = dict.fromkeys(["page_id", "payload_bytes", "refers_to", "offset", "length"], pa.int64())
    columns = zip(*rows) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, types.get(n, pa.string())) for n, c in zip(names, columns)], names=names)


def merge_runs(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs of captures with a tree of losers.

    Inner node i keeps the run that lost there, so the next capture takes one
    comparison for each level above the last winner's leaf.
    """
    k = len(runs)
    place = [0] * k
    heads: list = [(0, _sort_key(r[0])) if r else (1,) for r in runs]  # (1,) sorts last: the run is over
    tree = [-1] * max(k, 1)

    def play(run: int) -> int:
        node = (run + k) // 2
        while node:
            other = tree[node]
            if other < 0:
                tree[node] = run
                return -1
            if heads[other] < heads[run]:
                tree[node], run = run, other
            node //= 2
        return run

    winner = -1
    for run in range(k):
        winner = max(winner, play(run))
    while winner >= 0 and heads[winner] != (1,):
        run = runs[winner]
        yield run[place[winner]]
        place[winner] += 1
        at = place[winner]
        heads[winner] = (0, _sort_key(run[at])) if at < len(run) else (1,)
        winner = play(winner)


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge what the runs hold of one range of keys.  Rows of a run arrive in
    its order, so a new run begins wherever the order falls."""
    runs, last, names = [], None, []
    for batch in batches:
        names = batch.schema.names
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            key = _sort_key(row)
            if last is None or key < last:
                runs.append([])
            runs[-1].append(row)
            last = key
    out = []
    for row in merge_runs(runs):
        out.append(row)
        if len(out) == 10_000:
            yield _batch(out, names)
            out = []
    if out:
        yield _batch(out, names)


def capture_histories(spark: SparkSession, folder: str) -> DataFrame:
    """All captures of the archives in ``folder``, ordered by URL key, time and page id
    over all partitions.  A record is the gzip member of ``length`` bytes at ``offset``
    of the file ``archive``."""
    archives = spark.read.format("binaryFile").load(folder).select("path", "content")
    runs = saved(archives.mapInArrow(_index, CAPTURE), "runs")
    return runs.repartitionByRange("url_key", "captured_at", "page_id").mapInArrow(_merge, CAPTURE)


def warc_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, and return what the archives hold of each."""
    folder = Lake.fresh(spark, "corpus").path("warc")
    write_archives(corpus_table(spark, tables_dir, "pages"), folder)
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at", "archive", "offset", "length"]
    return capture_histories(spark, folder).select(columns)
