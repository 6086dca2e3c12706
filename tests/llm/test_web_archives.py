import base64
import gzip
import hashlib
import io
import json
import zipfile
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException

from quadbyte.llm import jobs, warc, web_archives, zip_directory
from tests.helpers import make_df, current_version_path, collect_sorted
from tests.llm.corpus import read_table_rows, with_conflicting_columns

PAGES_SCHEMA = "page_id bigint, url string, html string"

# Synthetic pages, including one that attempts WARC header and record injection.
PAGE_ROWS = [
    (1, "http://example.org/a", "<p>größe</p>"),
    (9, "http://example.org/b ü", "<p>größe</p>"),
    (9, "http://example.org/b ü", "<p>größe</p>"),
    (None, "!not a url", "<p>größe</p>"),
    (2, None, None),
    (3, "", ""),
    (
        -4,
        "http://example.org/\r\nPage-ID: 7",
        "x\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
    ),
    (5, "http://example.org/long", "long " * 1_000_000),
    *(
        (page_id, f"http://example.org/{page_id}", "a hot page")
        for page_id in range(10, 40)
    ),
]


def compute_expected_records(rows, min_revisit_bytes=0):
    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        canonical_id = max(
            row[0]
            for row in rows
            if (row[2] or "") == (html or "") and row[0] is not None
        )
        is_revisit = page_id != canonical_id and len(payload) >= min_revisit_bytes
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_ref = ("revisit", canonical_id) if is_revisit else ("response", None)
        expected.append((page_id, len(payload), digest, *type_and_ref))
    return Counter(expected)


def build_zip(members, comment=b""):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as package:
        package.comment = comment
        for name, content, compression in members:
            package.writestr(name, content, compression)
    return buffer.getvalue()


def build_third_party_package(
    index_name, index_compression, warc_compression=zipfile.ZIP_STORED
):
    """Build a WACZ package that mimics third-party output: a plain WARC with a folded header."""
    record = (
        b"WARC/1.0\r\nwarc-type:\r\n resource\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    )
    entry = {
        "url": "a:b",
        "filename": "x.warc",
        "offset": "3",
        "length": str(len(record)),
    }
    lines = [b"!meta 0 {}\n", b"a)/ 2025 " + json.dumps(entry).encode()]
    index = b"".join(map(gzip.compress, lines) if index_name.endswith(".gz") else lines)
    return build_zip(
        [
            ("archive/x.warc", b"pad" + record, warc_compression),
            (index_name, index, index_compression),
        ]
    )


@pytest.mark.parametrize("zip64", [False, True])
def test_locates_members_in_zip_and_zip64_directories(monkeypatch, zip64):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 5)
    contents = {"empty": b"", "größe/b": b"PK\x05\x06" * 9, "c": b"abc"}
    members = [
        (name, content, zipfile.ZIP_STORED) for name, content in contents.items()
    ]
    data = build_zip(members, comment=b"PK\x05\x06" + bytes(30))
    assert (b"PK\x06\x06" in data) == zip64
    entries = zip_directory.iter_members(pa.BufferReader(data))
    assert {
        name: data[offset : offset + size] for name, _, offset, size in entries
    } == contents


def test_locates_member_at_offset_beyond_4_gib(tmp_path):
    with (tmp_path / "sparse.zip").open("wb") as file:
        file.seek(2**32)
        with zipfile.ZipFile(file, "w") as package:
            package.writestr("far", b"away")
    with pa.OSFile(str(tmp_path / "sparse.zip")) as file:
        (member,) = zip_directory.iter_members(file)
        assert (
            member.offset > 2**32
            and file.read_at(member.size, member.offset) == b"away"
        )


def test_rejects_corrupt_zip_directories_and_warc_records():
    data = build_zip([("a", b"abc", zipfile.ZIP_STORED)])
    assert list(zip_directory.iter_members(pa.BufferReader(build_zip([])))) == []
    for corrupt_data in (b"", data[:-1], data[1:], b"X" + data[1:]):
        with pytest.raises(ValueError, match="ZIP"):
            list(zip_directory.iter_members(pa.BufferReader(corrupt_data)))

    page = {"page_id": 1, "url": None, "payload": b"original", "refers_to": None}
    record, _ = warc.format_record(page, "2025-03-03T12:00:00Z")
    for corrupt_data in (
        record[:-9],
        record[1:],
        record.replace(b"original", b"tampered"),
    ):
        with pytest.raises(ValueError, match="whole WARC record|digest"):
            warc.parse_record(corrupt_data)


@pytest.mark.usefixtures("either_join")
@pytest.mark.parametrize("least_bytes", [0, 11])
def test_edge_case_pages_round_trip_across_packages(spark, tmp_path, least_bytes):
    pages_df = with_conflicting_columns(make_df(spark, PAGE_ROWS, PAGES_SCHEMA))
    web_archives.write_archives(
        pages_df, str(tmp_path), least_bytes, package_bytes=2000
    )
    assert len(list(current_version_path(tmp_path).glob("*.wacz"))) > 3
    records_df = web_archives.resolve_revisits(
        web_archives.read_archives(spark, str(tmp_path))
    )
    columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    ]
    rows = records_df.select(*columns).collect()
    assert Counter(row[:5] for row in rows) == compute_expected_records(
        PAGE_ROWS, least_bytes
    )
    assert {row[0]: row.payload.decode() for row in rows} == {
        row[0]: row[2] or "" for row in PAGE_ROWS
    }


def test_reads_only_requested_byte_ranges(spark, tmp_path):
    rows = [
        (page_id, f"http://www.example.org/{page_id}", f"page {page_id}")
        for page_id in range(3)
    ]
    web_archives.write_archives(
        make_df(spark, rows, PAGES_SCHEMA).coalesce(1), str(tmp_path)
    )
    (path,) = current_version_path(tmp_path).glob("*.wacz")
    with zipfile.ZipFile(path) as package:
        assert package.read("indexes/index.cdxj").startswith(b"org,example)/0 ")
        assert (
            gzip.decompress(package.read("archive/data.warc.gz")).count(b"WARC/1.1")
            == 3
        )
        for resource in json.loads(package.read("datapackage.json"))["resources"]:
            digest = hashlib.sha256(package.read(resource["path"])).hexdigest()
            assert resource["hash"] == f"sha256:{digest}"

    # Simulate corruption by zeroing part of the first record.
    index_df = web_archives.read_index(web_archives.list_members(spark, str(path)))
    with path.open("r+b") as file:
        file.seek(200)
        file.write(bytes(20))
    selected_df = web_archives.read_records(index_df.filter("url LIKE '%/2'"))
    assert collect_sorted(selected_df.select("page_id", "payload")) == [(2, b"page 2")]
    with pytest.raises(PySparkException, match=f"{path.name} cannot be read"):
        web_archives.read_records(index_df).collect()


def test_reads_third_party_packages(spark, tmp_path):
    (tmp_path / "deep 50%").mkdir()
    (tmp_path / "a.wacz").write_bytes(
        build_third_party_package("indexes/i.cdx", zipfile.ZIP_DEFLATED)
    )
    gzip_index_package = build_third_party_package(
        "indexes/i.cdx.gz", zipfile.ZIP_STORED
    )
    (tmp_path / "deep 50%" / "b.wacz").write_bytes(gzip_index_package)
    records_df = web_archives.read_archives(spark, str(tmp_path))
    assert (
        collect_sorted(records_df.select("record_type", "payload"))
        == [("resource", b"hello")] * 2
    )


@pytest.mark.parametrize(
    ("index_name", "message"),
    [("notes.txt", "no CDXJ index"), ("indexes/i.cdxj", "No stored")],
)
def test_unsupported_range_read_error_includes_package_name(
    spark, tmp_path, index_name, message
):
    package = build_third_party_package(
        index_name, zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED
    )
    (tmp_path / "a.wacz").write_bytes(package)
    with pytest.raises(PySparkException, match=f"a.wacz cannot be read.*{message}"):
        web_archives.read_archives(spark, str(tmp_path)).collect()


def test_empty_input_produces_no_records(spark, tmp_path):
    web_archives.write_archives(make_df(spark, [], PAGES_SCHEMA), str(tmp_path))
    assert web_archives.read_archives(spark, str(tmp_path)).count() == 0


def test_archive_pages_job_round_trips_all_pages(spark, sample_tables):
    pages = [tuple(page.values()) for page in read_table_rows(sample_tables, "pages")]
    assert Counter(
        collect_sorted(jobs.archive_pages(spark, sample_tables))
    ) == compute_expected_records(pages)
