import gzip
import hashlib
import re
import zlib
from pathlib import Path

import pytest

from cutline.llm.warc import WarcWriter, read_warc
from tests.compare import collect_sorted_tuples
from tests.llm.corpora import PAGES_SCHEMA, documents, to_sorted_tuples, generate_text

LARGE, SMALL = "é" * 500, "x" * 999
ROWS = [
    *[
        (n, f"https://example.org/{n}", f"<p>{generate_text(n, 150)}</p>")
        for n in range(10, 70)
    ],
    (1, "https://example.org/a b\r\nWARC-Type: evil", LARGE),
    (80, None, LARGE),
    (80, None, LARGE),
    (None, "https://example.org/ü", LARGE),
    (2, "u", SMALL),
    (3, "u", SMALL),
    (4, "u", None),
    (5, "u", ""),
    (6, "u", "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"),
    (7, "u", generate_text(7, 5000)),
]
WRITER = WarcWriter(n_shards=4, max_file_bytes=6000)


def read_archives(archive_dir):
    return {
        path.name: path.read_bytes()
        for path in sorted(Path(archive_dir).glob("*.warc.gz"))
    }


def iter_gzip_members(compressed):
    while compressed:
        decompressor = zlib.decompressobj(wbits=31)
        yield decompressor.decompress(compressed)
        compressed = decompressor.unused_data


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("warc") / "with blank")
    WRITER.write(documents(spark, ROWS, PAGES_SCHEMA), output_dir)
    return output_dir


def test_round_trip_with_revisit_records_referencing_max_page_id(spark, written):
    def build_expected_record(page_id, html):
        payload = (html or "").encode()
        is_revisit = html == LARGE and page_id != 80
        record_fields = (
            ("revisit", 80, None) if is_revisit else ("response", None, payload)
        )
        return page_id, len(payload), hashlib.sha1(payload).hexdigest(), *record_fields

    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    )
    records = read_warc(spark, written).select(*columns).collect()
    assert to_sorted_tuples(records) == to_sorted_tuples(
        build_expected_record(page_id, html) for page_id, _, html in ROWS
    )


def test_files_are_sorted_and_rolled_by_size_with_one_gzip_member_per_record(written):
    files = read_archives(written)
    headers = [
        member.split(b"\r\n\r\n")[0]
        for data in files.values()
        for member in iter_gzip_members(data)
    ]

    def get_header_values(field):
        return re.findall(rf"\r\n{field}: (\S+)", b"\r\n".join(headers).decode())

    assert (
        len(set(get_header_values("WARC-Record-ID")))
        == len(get_header_values("WARC-Type"))
        == len(ROWS)
    )
    assert set(get_header_values("WARC-Refers-To")) < set(
        get_header_values("WARC-Record-ID")
    )
    assert list(map(int, get_header_values("X-Page-ID"))) == sorted(
        row[0] for row in ROWS if row[0]
    )
    assert len({name.split("-")[1] for name in files}) == 4 < len(files)
    assert all(
        len(data) <= 6000 or len(list(iter_gzip_members(data))) == 1
        for data in files.values()
    )
    assert not list(Path(written).glob(".draft-*"))


def test_output_is_deterministic_across_row_order_and_partitioning(
    spark, written, folder, no_broadcasts
):
    WRITER.write(documents(spark, ROWS[::-1], PAGES_SCHEMA).repartition(7), folder)
    assert read_archives(folder) == read_archives(written)


def test_reads_only_files_in_latest_manifest(spark, folder):
    with pytest.raises(FileNotFoundError):
        read_warc(spark, folder)
    WRITER.write(documents(spark, ROWS[:9], PAGES_SCHEMA), folder)
    WRITER.write(documents(spark, ROWS[:2], PAGES_SCHEMA), folder)
    assert collect_sorted_tuples(read_warc(spark, folder), "page_id") == [(10,), (11,)]
    WRITER.write(documents(spark, [], PAGES_SCHEMA), folder)
    assert read_warc(spark, folder).count() == 0


def test_read_fails_on_corrupt_archive(spark, folder):
    WarcWriter(n_shards=1, compression_level=0).write(
        documents(spark, ROWS[:1], PAGES_SCHEMA), folder
    )
    (path,) = Path(folder).glob("*.warc.gz")
    # Corrupt the payload without changing the file size.
    path.write_bytes(
        gzip.compress(gzip.decompress(path.read_bytes()).replace(b"<p>", b"<q>"), 0)
    )
    with pytest.raises(Exception, match="is damaged"):
        read_warc(spark, folder).collect()
