"""Write ZIP-packaged web archives (WACZ) and read them by byte range, without extracting them.

A package holds WARC files as stored members, with each record gzipped separately, and a CDXJ index
of record offsets and lengths. Reading has three steps, each returning a DataFrame:
:func:`list_members` parses the ZIP central directories, :func:`read_index` reads the indexes, and
:func:`read_records` fetches records. Filter the index first to read only the matching records.
"""

import gzip
import hashlib
import itertools
import json
import posixpath
import re
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quadbyte.functions.sizes import GIB, MIB
from quadbyte.llm import warc, zip_directory
from quadbyte.parallel.joins import LookupTable, salted_join
from quadbyte.sources import storage, versions
from quadbyte.workspace import qualify_path, task_count

PACKAGE_BYTES = GIB

# A package's index is sorted in memory, so its record count is capped too.
PACKAGE_RECORDS = 100_000

# Records within _MAX_GAP_BYTES of each other are coalesced into reads of up to about _READ_BYTES.
_MAX_GAP_BYTES = 64 << 10
_READ_BYTES = 4 * MIB

_MEMBERS_SCHEMA = "package string, name string, method int, offset long, size long"
_INDEX_SCHEMA = "package string, url string, timestamp string, mime string, offset long, length long"
_RECORDS_SCHEMA = (
    "page_id long, url string, record_id string, record_type string, refers_to long, "
    "refers_to_record string, payload_bytes long, payload_digest string, payload binary"
)
_INDEX_NAME_PATTERN = r"^indexes/.*\.cdxj?(\.gz)?$"
_WARC_NAME = "data.warc.gz"


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    package_bytes: int = PACKAGE_BYTES,
) -> None:
    """Write ``page_id, url, html`` to ``output_dir`` as WACZ packages, one record per row.

    The payload is the UTF-8 encoded html, of any length; null is treated as empty. Identical
    payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is the
    response and the others are revisits. Null ids rank lowest, and rows that tie for the largest id
    are all responses. A page with no URL gets a URN built from its id. Other columns are ignored,
    and empty input produces no packages.
    """
    spark = pages.sparkSession
    capture_time = (captured_at or datetime.now()).astimezone(timezone.utc)
    hashed_pages = pages.select(
        F.col("page_id").cast("long"),
        F.make_valid_utf8("url").alias("url"),
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
    ).withColumn("sha256", F.unhex(F.sha2("payload", 256)))

    by_hash = hashed_pages.where(F.length("payload") >= min_revisit_bytes).groupBy(
        "sha256"
    )
    by_hash = by_hash.agg(
        F.max(F.struct("page_id", "url")).alias("best"), F.count("*").alias("pages")
    )
    originals = by_hash.where("pages > 1").select(
        "sha256",
        F.col("best.page_id").alias("original"),
        F.col("best.url").alias("original_url"),
    )
    refers_to = F.when(
        ~F.col("page_id").eqNullSafe(F.col("original")), F.col("original")
    )
    records = LookupTable(originals, ["sha256"]).join_to(hashed_pages, "left")
    records = records.withColumn("refers_to", refers_to).drop("sha256", "original")

    with versions.replacing(qualify_path(spark, output_dir)) as version_dir:

        def write_partition(rows: Iterator[dict]) -> Iterator[dict]:
            for package_no, first_row in enumerate(rows):
                path = f"{version_dir}/part-{TaskContext.get().partitionId():08d}-{package_no:04d}.wacz"
                with storage.atomic_output(path) as stream:
                    package_rows = itertools.islice(
                        itertools.chain([first_row], rows), PACKAGE_RECORDS
                    )
                    _write_package(stream, package_rows, capture_time, package_bytes)
                yield {"name": posixpath.basename(path)}

        # Spark commits this manifest, so it excludes packages orphaned by failed task attempts.
        _map_rows(records, write_partition, "name string").write.parquet(
            f"{version_dir}/packages"
        )


def list_members(spark: SparkSession, path: str) -> DataFrame:
    """Return ``package, name, method, offset, size`` for every member of every package.

    ``path`` is a package, a directory tree of ``.wacz`` files, or :func:`write_archives` output.
    A missing or corrupt ZIP central directory raises an error that includes the file path.
    """

    def parse_members(packages: Iterator[dict]) -> Iterator[dict]:
        for package in packages:
            with _open_package(package["package"]) as file:
                yield from (
                    package | member._asdict()
                    for member in zip_directory.iter_members(file)
                )

    if version_dir := versions.get_current(qualify_path(spark, path)):
        manifest = spark.read.schema("name string").parquet(f"{version_dir}/packages")
        packages = manifest.select(F.concat(F.lit(f"{version_dir}/"), "name"))
    else:
        reader = spark.read.options(pathGlobFilter="*.wacz", recursiveFileLookup=True)
        packages = reader.format("binaryFile").load(path).select("path")
    return _map_rows(
        packages.toDF("package").repartition(task_count(spark)),
        parse_members,
        _MEMBERS_SCHEMA,
    )


def read_index(members: DataFrame) -> DataFrame:
    """Return ``package, url, timestamp, mime, offset, length`` for every record in the indexes.

    ``offset`` is relative to the start of the package. Indexes may be stored, deflated or gzipped.
    Fails if a package has no index, or if an entry points outside the stored WARC members.
    """

    def parse_indexes(packages: Iterator[dict]) -> Iterator[dict]:
        for package in packages:
            with _open_package(package["package"]) as file:
                zip_members = [
                    zip_directory.Member(**member) for member in package["members"]
                ]
                yield from (
                    package | entry for entry in _read_index_entries(file, zip_members)
                )

    is_index_or_archive = F.col("name").rlike(_INDEX_NAME_PATTERN) | F.col(
        "name"
    ).startswith("archive/")
    member = F.when(is_index_or_archive, F.struct(*zip_directory.Member._fields))
    packages = members.repartition(task_count(members.sparkSession), "package").groupBy(
        "package"
    )
    return _map_rows(
        packages.agg(F.collect_list(member).alias("members")),
        parse_indexes,
        _INDEX_SCHEMA,
    )


def read_records(index: DataFrame) -> DataFrame:
    """Fetch the records listed in ``index``, splitting large packages across tasks.

    Returns ``page_id, url, record_id, record_type, refers_to, refers_to_record, payload_bytes,
    payload_digest, payload``. A revisit has a null payload, but keeps the size and digest of the
    original. A corrupt record raises an error that includes its package path.
    """

    def fetch_records(entries: Iterator[dict]) -> Iterator[dict]:
        for package, package_entries in itertools.groupby(
            entries, lambda entry: entry["package"]
        ):
            with _open_package(package) as file:
                for data in _read_ranges(
                    file, ((e["offset"], e["length"]) for e in package_entries)
                ):
                    is_gzipped = data.startswith(b"\x1f\x8b")
                    yield warc.parse_record(
                        gzip.decompress(data) if is_gzipped else data
                    )

    offset_bucket = F.expr(f"offset div {_READ_BYTES}")
    ranges = index.select("package", "offset", "length")
    ranges = ranges.repartition(
        task_count(index.sparkSession), "package", offset_bucket
    )
    return _map_rows(
        ranges.sortWithinPartitions("package", "offset"), fetch_records, _RECORDS_SCHEMA
    )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Return every indexed record at ``path``. See :func:`read_records` for the schema."""
    return read_records(read_index(list_members(spark, path)))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill in each revisit's payload from the referenced record, if present in ``records``."""
    with_payload = records.where("payload IS NOT NULL")
    payloads = with_payload.select(
        F.col("record_id").alias("refers_to_record"), "payload"
    )
    revisits = records.where("payload IS NULL").drop("payload")
    join_keys = ["refers_to_record"]
    return with_payload.unionByName(
        salted_join(revisits, payloads.dropDuplicates(join_keys), join_keys, "left")
    )


def _map_rows(
    df: DataFrame, partition_fn: Callable[[Iterator[dict]], Iterator[dict]], schema: str
) -> DataFrame:
    """Stream each partition through a generator of dicts, in Arrow batches of bounded size."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for row in partition_fn(row for batch in batches for row in batch.to_pylist()):
            buffer.append(row)
            if (
                buffer_bytes := buffer_bytes + len(row.get("payload") or b"") + 1024
            ) >= _READ_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffer_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(map_batches, schema)


@contextmanager
def _open_package(package: str) -> Iterator[pa.NativeFile]:
    filesystem, path = storage.resolve(package)
    try:
        with filesystem.open_input_file(path) as file:
            yield file
    except (ValueError, EOFError, zlib.error, gzip.BadGzipFile) as error:
        raise ValueError(f"{package} cannot be read: {error}") from error


def _read_ranges(
    file: pa.NativeFile, ranges: Iterable[tuple[int, int]]
) -> Iterator[bytes]:
    """Yield the bytes of each range, coalescing nearby reads. Ranges must be sorted by offset."""

    def read_coalesced(group: list[tuple[int, int]]) -> Iterator[bytes]:
        start = group[0][0]
        data = file.read_at(max(map(sum, group)) - start, start)
        return (
            data[offset - start : offset - start + length] for offset, length in group
        )

    pending = []
    for offset, length in ranges:
        if pending and (
            offset - sum(pending[-1]) > _MAX_GAP_BYTES
            or offset - pending[0][0] > _READ_BYTES
        ):
            yield from read_coalesced(pending)
            pending = []
        pending.append((offset, length))
    if pending:
        yield from read_coalesced(pending)


def _read_index_entries(
    file: pa.NativeFile, members: list[zip_directory.Member]
) -> Iterator[dict]:
    indexes = [
        member for member in members if re.match(_INDEX_NAME_PATTERN, member.name)
    ]
    if not indexes:
        raise ValueError("It has no CDXJ index")
    stored = {
        member.name: member
        for member in members
        if member.method == zip_directory.STORED
    }
    for line in (
        line for index in indexes for line in _read_lines(file, index) if line.strip()
    ):
        if line.startswith(b"!"):
            continue
        _, timestamp, entry_json = line.split(b" ", 2)
        entry = json.loads(entry_json)
        offset = int(entry["offset"])
        length = int(entry["length"])
        member = stored.get(f"archive/{entry['filename']}")
        if member is None or not 0 <= offset <= offset + length <= member.size:
            raise ValueError(
                f"No stored member has {entry['filename']} at byte {offset}"
            )
        byte_range = {"offset": member.offset + offset, "length": length}
        yield byte_range | {
            "url": entry.get("url"),
            "mime": entry.get("mime"),
            "timestamp": timestamp,
        }


def _read_lines(file: pa.NativeFile, member: zip_directory.Member) -> Iterator[bytes]:
    stream = file.get_stream(member.offset, member.size)
    chunks = iter(lambda: stream.read(_MAX_GAP_BYTES), b"")
    if member.method == zip_directory.DEFLATED:
        chunks = _inflate(chunks, -zlib.MAX_WBITS)
    elif member.method != zip_directory.STORED:
        raise ValueError(
            f"{member.name} has the unknown compression method {member.method}"
        )
    if member.name.endswith(".gz"):
        chunks = _inflate(chunks, 16 + zlib.MAX_WBITS)
    partial_line = b""
    for chunk in chunks:
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield from lines
    yield partial_line


def _inflate(chunks: Iterator[bytes], window_bits: int) -> Iterator[bytes]:
    """Decompress one or more concatenated streams."""
    decompressor = zlib.decompressobj(window_bits)
    for chunk in chunks:
        while chunk:
            if decompressor.eof:
                decompressor = zlib.decompressobj(window_bits)
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data
    if not decompressor.eof:
        raise EOFError("A compressed index is cut off")


def _write_package(
    stream: pa.NativeFile,
    pages: Iterator[dict],
    capture_time: datetime,
    target_bytes: int,
) -> None:
    """Write records until they reach ``target_bytes``, then the index, page list and metadata."""
    date = f"{capture_time:%Y-%m-%dT%H:%M:%SZ}"
    timestamp = f"{capture_time:%Y%m%d%H%M%S}"
    index_lines = []
    page_lines = [json.dumps({"format": "json-pages-1.0", "id": "pages"})]

    def serialize_records() -> Iterator[bytes]:
        offset = 0
        for page in pages:
            record, fields = warc.format_record(page, date)
            compressed = gzip.compress(record, compresslevel=1, mtime=0)
            url = fields["WARC-Target-URI"]
            entry = {
                "url": url,
                "mime": "text/html" if page["refers_to"] is None else "warc/revisit",
                "status": 200,
                "digest": fields["WARC-Payload-Digest"],
                "filename": _WARC_NAME,
                "offset": offset,
                "length": len(compressed),
            }
            index_lines.append(f"{_url_sort_key(url)} {timestamp} {json.dumps(entry)}")
            page_lines.append(json.dumps({"url": url, "ts": date}))
            yield compressed
            if (offset := offset + len(compressed)) >= target_bytes:
                return

    with zipfile.ZipFile(stream, "w") as package:
        resources = [
            _add_member(package, f"archive/{_WARC_NAME}", serialize_records()),
            _add_member(
                package,
                "indexes/index.cdxj",
                (f"{line}\n".encode() for line in sorted(index_lines)),
            ),
            _add_member(
                package,
                "pages/pages.jsonl",
                (f"{line}\n".encode() for line in page_lines),
            ),
        ]
        descriptor = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": resources,
        }
        _add_member(package, "datapackage.json", [json.dumps(descriptor).encode()])


def _add_member(package: zipfile.ZipFile, name: str, chunks: Iterable[bytes]) -> dict:
    """Write an uncompressed member of any size and return its ``datapackage.json`` entry."""
    digest, size = hashlib.sha256(), 0
    with package.open(zipfile.ZipInfo(name), "w", force_zip64=True) as member:
        for chunk in chunks:
            size += member.write(chunk)
            digest.update(chunk)
    integrity_fields = {"hash": f"sha256:{digest.hexdigest()}", "bytes": size}
    return {"name": posixpath.basename(name), "path": name} | integrity_fields


def _url_sort_key(url: str) -> str:
    """Return a URL's SURT-style index sort key: the reversed host labels, then the path."""
    host, path = re.match(
        r"(?:[a-z]+://(?:www\.)?([^/?#]*))?([^#]*)", url.lower()
    ).groups("")
    labels = ",".join(reversed(host.replace("!", "%21").split(".")))
    return f"{labels}){path or '/'}"
