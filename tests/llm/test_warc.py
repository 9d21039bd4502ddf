"""Test that pages round-trip through WARC archives unchanged and that lookups read only matching records."""

import base64
import gzip
import hashlib
from pathlib import Path

import pyarrow as pa
import pytest

from platterlake.errors import InputError, MissingInputError
from platterlake.llm import queries
from platterlake.llm.frames import read_corpus
from platterlake.llm.warc import WebArchive, url_key
from tests.comparison import assert_rows_equal
from tests.llm import made_up

# Synthetic pages. Page 202 contains text that looks like a WARC record boundary.
PAGES = [
    *(
        (
            page_id,
            f"https://www.site{page_id % 5}.example.org/{page_id}",
            f"<p>{page_id % 30}</p>",
        )
        for page_id in range(60)
    ),
    *(
        (page_id, "http://hot.example.com/", f"<b>{page_id}</b>")
        for page_id in range(100, 130)
    ),
    (200, None, None),
    (201, "", ""),
    (
        202,
        "not a url\r\nWARC-Type: x ü😀",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\né",
    ),
    (203, "https://example.org/long", made_up.generate_text(0, 200_000)),
    (0, "https://www.site0.example.org/0", "<p>0</p>"),
    (31, "https://example.org/again", "<p>1</p>"),
    (None, "https://example.org/no-id", "<p>2</p>"),
]


def pages(spark, rows):
    return made_up.table(
        spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string()
    )


def column(spark, name, values):
    return spark.createDataFrame(pa.table({name: pa.array(values, pa.string())}))


def expected_records(rows, min_bytes=0):
    min_id_by_html = {}
    for page_id, _, html in rows:
        if page_id is not None:
            min_id_by_html[html or ""] = min(
                page_id, min_id_by_html.get(html or "", page_id)
            )
    for page_id, url, html in rows:
        payload = (html or "").encode()
        is_revisit = (
            page_id is not None
            and page_id > min_id_by_html[html or ""]
            and len(payload) >= min_bytes
        )
        yield page_id, url, *(
            ("revisit", min_id_by_html[html or ""])
            if is_revisit
            else ("response", None)
        ), payload


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive = WebArchive(spark, str(tmp_path_factory.mktemp("archive")))
    archive.write(pages(spark, PAGES), block_lines=4)
    return archive


def test_url_key_reverses_host(spark):
    expected_keys = {
        "https://user@WWW.Example.org:443/A b?x=1#top": "org,example)/a%20b?x=1",
        "http://m.example.org:8080": "org,example,m:8080)/",
        "example.org?q": "org,example)/?q",
        None: ")/",
    }
    assert (
        dict(
            column(spark, "url", list(expected_keys)).select("url", url_key()).collect()
        )
        == expected_keys
    )


def test_fetches_every_page_by_url(spark, archive):
    assert_rows_equal(archive.fetch(pages(spark, PAGES)), expected_records(PAGES))


def test_url_and_host_lookups_return_only_matching_captures(spark, archive):
    urls_df = column(
        spark,
        "url",
        ["HTTP://hot.example.com#a", "http://site1.example.org/1", "zz.zz", "a.a"],
    )
    assert sorted(row.page_id for row in archive.fetch(urls_df).collect()) == [
        1,
        *range(100, 130),
    ]
    host_captures_df = archive.scan(
        column(spark, "prefix", ["org,example,site3)", None])
    )
    assert sorted(row.page_id for row in host_captures_df.collect()) == list(
        range(3, 60, 5)
    )


def test_writes_standard_gzip_files_with_sorted_index(archive):
    records = b"".join(
        gzip.decompress(path.read_bytes())
        for path in Path(archive.folder).glob("records/*.warc.gz")
    )
    assert records.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
    assert records.count(b"WARC-Type: revisit") == sum(
        row[2] == "revisit" for row in expected_records(PAGES)
    )
    shards = [
        gzip.decompress(path.read_bytes()).splitlines()
        for path in Path(archive.folder).glob("index/*.cdxj.gz")
    ]
    lines = [line for shard in sorted(shards) for line in shard]
    assert lines == sorted(lines) and len(lines) == len(PAGES)


def test_payloads_below_revisit_min_bytes_are_not_deduplicated(spark, tmp_path):
    archive = WebArchive(spark, str(tmp_path))
    archive.write(pages(spark, PAGES), revisit_min_bytes=9)
    assert_rows_equal(
        archive.scan(column(spark, "prefix", [""])), expected_records(PAGES, 9)
    )


def test_archive_is_write_once_and_may_be_empty(spark, tmp_path):
    archive = WebArchive(spark, str(tmp_path))
    empty_df = pages(spark, [])
    with pytest.raises(MissingInputError):
        archive.fetch(empty_df)
    archive.write(empty_df)
    assert archive.fetch(pages(spark, PAGES)).collect() == []
    with pytest.raises(InputError):
        archive.write(empty_df)


def test_sample_pages_round_trip(spark, sample_dir):
    records = expected_records(read_corpus(spark, sample_dir, "pages").collect())
    expected = [
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            record_type,
            refers_to,
        )
        for page_id, _, record_type, refers_to, payload in records
    ]
    assert_rows_equal(queries.archived_pages(spark, sample_dir), expected)
