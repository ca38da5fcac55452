"""Web archives (WARC 1.1): a Spark data source that reads them, and a writer for page tables.

`read_warc` plans one partition for each group of archive files, and is told by
Spark which filters it can apply: equality and IN on `record_type`, equality and
prefixes on `target_uri`. A record's headers are parsed first; where a filter fails,
or payloads are not asked for, the payload is skipped unread (in a compressed file:
read past), never decoded.

`write_warc` stores pages as HTTP responses. Pages with equal payloads keep one
response, that of the largest page_id; the others become revisit records, which carry
the digest and length of the full payload but not its bytes.

Defined results: a null payload is an empty one. Pages that share both the payload
and the largest page_id are all responses. A null page_id is written as an empty one
and is only referred to if the whole group has none. Line breaks in a url are written
percent-encoded; a null url has no WARC-Target-URI header.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from dataclasses import dataclass

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    EqualTo,
    Filter,
    In,
    InputPartition,
    StringStartsWith,
)

from daylog.llm.cluster import ship_package

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_END = "\r\n\r\n"
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "target_uri": "WARC-Target-URI",
    "record_date": "WARC-Date",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
}
SCHEMA = ", ".join(f"{name} string" for name in HEADER_COLUMNS) + ", payload_bytes bigint, payload binary"
PARTITION_BYTES = 128 << 20


@dataclass
class ArchiveFiles(InputPartition):
    """The archive files that one task reads."""

    paths: list[str]


class WarcSource(DataSource):
    """Options: `path` (a file or folder), `payload` (`false` leaves payloads null and unread)."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return WarcReader(self.options["path"], self.options.get("payload", "true").lower() != "false")


class WarcReader(DataSourceReader):
    def __init__(self, path: str, with_payload: bool):
        self.path, self.with_payload = path, with_payload
        self.tests: list[tuple[str, str, object]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Takes the filters that a record's headers can answer, and returns the others to Spark."""
        for f in filters:
            column = f.attribute[0] if hasattr(f, "attribute") and len(f.attribute) == 1 else None
            if column in ("record_type", "target_uri") and isinstance(f, EqualTo):
                self.tests.append((column, "in", (f.value,)))
            elif column == "record_type" and isinstance(f, In):
                self.tests.append((column, "in", tuple(f.value)))
            elif column == "target_uri" and isinstance(f, StringStartsWith):
                self.tests.append((column, "prefix", f.value))
            else:
                yield f

    def partitions(self) -> list[ArchiveFiles]:
        system, root = fs.FileSystem.from_uri(self.path)
        found = [system.get_file_info(root)]
        if found[0].type == fs.FileType.Directory:
            found = system.get_file_info(fs.FileSelector(root, recursive=True))
        groups, filled = [[]], 0
        for file in sorted(found, key=lambda x: x.path):
            if file.type != fs.FileType.File or file.base_name.startswith(("_", ".")) or not file.size:
                continue
            if groups[-1] and filled + file.size > PARTITION_BYTES:
                groups.append([])
                filled = 0
            groups[-1].append(file.path)
            filled += file.size
        return [ArchiveFiles(paths) for paths in groups]

    def wanted(self, headers: dict[str, str]) -> bool:
        for column, how, value in self.tests:
            found = headers.get(HEADER_COLUMNS[column].lower())
            if found is None or not (found.startswith(value) if how == "prefix" else found in value):
                return False
        return True

    def read(self, partition: ArchiveFiles) -> Iterator[tuple]:
        system, _ = fs.FileSystem.from_uri(self.path)
        for path in partition.paths:
            packed = path.endswith(".gz")
            source = system.open_input_stream(path) if packed else system.open_input_file(path)
            with io.BufferedReader(source, 1 << 20) as file:
                yield from self.records(file, seekable=not packed)

    def records(self, file: io.BufferedReader, seekable: bool) -> Iterator[tuple]:
        while line := file.readline():
            if not line.startswith(b"WARC/"):
                continue
            headers, _ = read_headers(file)
            left = int(headers["content-length"])
            if self.wanted(headers):
                size = payload = None
                if "application/http" in headers.get("content-type", ""):
                    left -= len(file.readline())
                    inner, length = read_headers(file)
                    left -= length
                    size = int(inner.get("content-length", left))
                if self.with_payload:
                    payload = file.read(left)
                    left = 0
                yield (
                    *(headers.get(name.lower()) for name in HEADER_COLUMNS.values()),
                    left if size is None else size,
                    payload,
                )
            if seekable:
                file.seek(left, io.SEEK_CUR)
            else:
                while left > 0:
                    left -= len(file.read(min(left, 1 << 20))) or left


def read_headers(file: io.BufferedReader) -> tuple[dict[str, str], int]:
    """Header lines up to the blank one, by lower-case name, and their length in bytes."""
    headers, length = {}, 0
    while line := file.readline():
        length += len(line)
        if not line.strip():
            break
        name, _, value = line.decode("utf-8", "replace").partition(":")
        headers[name.strip().lower()] = value.strip()
    return headers, length


def read_warc(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """The records of the archive file or folder at `path`; turns on filter pushdown to Python sources."""
    ship_package(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    return spark.read.format("warc").option("payload", str(payload).lower()).load(path)


def base32_sha1(data: Column) -> Column:
    """SHA-1 digest in upper-case base32, as archives write it: five bits for each character."""
    digits = F.concat(
        *[F.lpad(F.conv(F.substring(F.sha1(data), 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)]
    )
    return F.translate(digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def record_uri(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def write_warc(pages: DataFrame, path: str, min_revisit_bytes: int = 0, fetched_at: str = "1970-01-01T00:00:00Z") -> None:
    """Writes a record for every row (page_id, url, html) of `pages` to gzip files in the new folder `path`.

    Payloads shorter than `min_revisit_bytes` are always stored in full. Spark's text
    writer ends each row with the blank lines that end a record.
    """
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.select("page_id", "url", html.alias("html"), base32_sha1(html.cast("binary")).alias("digest"))
    shared = (
        rows.groupBy("digest")
        .agg(F.max("page_id").alias("first_id"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .select("digest", F.struct("first_id").alias("first"))
    )
    rows = rows.join(shared, "digest", "left")
    size = F.octet_length("html")
    revisits = F.col("first").isNotNull() & (size >= min_revisit_bytes) & ~F.col("page_id").eqNullSafe(F.col("first.first_id"))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), size, F.lit("\r\n\r\n")
    )
    block = F.when(revisits, http).otherwise(F.concat(http, F.col("html")))
    url = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    headers = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisits, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), record_uri(F.col("page_id"))),
        F.lit(f"WARC-Date: {fetched_at}"),
        F.concat(F.lit("WARC-Target-URI: "), url),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.when(revisits, F.concat(F.lit("WARC-Refers-To: "), record_uri(F.col("first.first_id")))),
        F.when(revisits, F.lit(f"WARC-Profile: {REVISIT_PROFILE}")),
        F.lit("Content-Type: application/http;msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length("block")),
    )
    records = rows.withColumn("block", block).select(F.concat(headers, F.lit(RECORD_END), F.col("block")).alias("value"))
    records.write.option("lineSep", RECORD_END).option("compression", "gzip").text(path)
