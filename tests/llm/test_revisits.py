"""All WARC records in this module are synthetic test data."""

import gzip
from base64 import b32encode
from hashlib import sha1
from itertools import product
from urllib.parse import urljoin

import pytest
from pyspark.errors import PythonException

from spendmill.llm.revisits import canonical_url, resolve_revisits
from spendmill.llm.warc import parse_records, read_warc
from tests.llm.corpus import with_conflicting_columns
from tests.support import evaluate, make_df, collect_tuples, utc

URL = "http://example.com/a"
NOT_MODIFIED = (
    "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/server-not-modified"
)
ETAG_HEADER = 'ETag: "1"'


def record(
    record_id, kind, day, status, headers=(ETAG_HEADER,), body=b"", url=URL, fields=()
) -> bytes:
    block = (
        "\r\n".join([f"HTTP/1.1 {status} Text", *headers, "", ""]).encode("latin-1")
        + body
    )
    warc_headers = [
        "WARC/1.1",
        f"WARC-Type: {kind}",
        f"WARC-Record-ID: {record_id}",
        f"Content-Length: {len(block)}",
        *fields,
    ]
    warc_headers += [f"WARC-Target-URI: {url}"] * bool(url) + [
        f"WARC-Date: 2025-01-{day or 0:02}T00:00:00Z"
    ]
    return "\r\n".join([*warc_headers, "", ""]).encode() + block + b"\r\n\r\n"


def response(
    record_id, day, headers=(ETAG_HEADER,), body=b"page", status=200, **kwargs
) -> bytes:
    return record(record_id, "response", day, status, headers, body, **kwargs)


def revisit(record_id, day, headers=(ETAG_HEADER,), fields=(), **kwargs) -> bytes:
    return record(
        record_id,
        "revisit",
        day,
        304,
        headers,
        fields=[NOT_MODIFIED, *fields],
        **kwargs,
    )


def parsed(spark, records):
    return parse_records(
        make_df(
            spark, "record binary", [(raw_record,) for raw_record in records]
        ).repartition(3)
    )


def collect_outcomes(records, **options) -> list[tuple]:
    resolved = resolve_revisits(records, **options)
    return sorted(
        collect_tuples(
            resolved.select("record_id", "outcome", "original_record_id", "payload")
        )
    )


def test_canonicalizes_urls(spark):
    cases = {
        "HTTP://user@WWW.Example.COM:80/A?b=2&utm_source=x&a=1#top": "example.com/A?a=1&b=2",
        " https://example.com:443 ": "example.com/",
        "https://example.com.:80/?gclid=1&&": "example.com.:80/",
        "http://example.com?x": "example.com/?x",
        "http://example.com/a/": "example.com/a/",
        "dns:example.com": "dns:example.com",
        " ": None,
        None: None,
    }
    assert evaluate(spark, canonical_url, list(cases)) == list(cases.values())


def test_normalizes_percent_encoding(spark):
    cases = {
        "/%7Euser/%61%2fb": "/~user/a%2Fb",
        "/café 😀?q=%c3%a9": "/caf%C3%A9%20%F0%9F%98%80?q=%C3%A9",
        "/100%/%zz/%2541%0a": "/100%/%zz/%2541%0A",
        "/a/%2e%2E/b?%75tm_source=x&to=/../c": "/b?to=/../c",
    }
    urls = [f"http://example.com{path}" for path in cases]
    assert evaluate(spark, canonical_url, urls) == [
        f"example.com{path}" for path in cases.values()
    ]


def test_dot_segment_removal_matches_urljoin(spark):
    paths = [
        "/" + "/".join(segments) + suffix
        for segments in product(["a", ".", "..", ".b"], repeat=4)
        for suffix in ("", "/")
    ]
    expected = [
        urljoin("http://example.com/", path).removeprefix("http://") for path in paths
    ]
    assert (
        evaluate(spark, canonical_url, [f"http://example.com{path}" for path in paths])
        == expected
    )


def test_canonicalizes_very_long_url(spark):
    url = f"http://example.com{'/%61' * 100_000}{'/..' * 99_998}/b"
    assert evaluate(spark, canonical_url, [url]) == ["example.com/a/a/b"]


def test_compares_digests_only_for_non_empty_payloads_with_same_digest_encoding(spark):
    page_digest, other_digest, empty_digest = (
        b32encode(sha1(body).digest()).decode() for body in (b"page", b"other", b"")
    )
    cases = [
        ([], page_digest.lower(), "resolved"),
        ([ETAG_HEADER], other_digest, "validator_mismatch"),
        ([ETAG_HEADER], sha1(b"page").hexdigest(), "resolved"),
        ([ETAG_HEADER], empty_digest, "resolved"),
        (['ETag: "2"'], empty_digest, "validator_mismatch"),
        ([], empty_digest, "no_validator"),
    ]
    records = [response("x", 1, fields=[f"WARC-Payload-Digest: sha1:{page_digest}"])]
    for index, (headers, digest, _) in enumerate(cases):
        records += [revisit(index, 2, headers, [f"WARC-Payload-Digest: sha1:{digest}"])]
    assert [row[1] for row in collect_outcomes(parsed(spark, records))] == [
        outcome for *_, outcome in cases
    ]


def test_resolves_to_latest_prior_complete_response(spark):
    records = [
        revisit("too early", 1),
        response("first", 2, body=b"old"),
        revisit("same instant", 2),
        revisit("between", 3, url="https://WWW.example.com/a#x"),
        response("second", 4, body=b"\xff\r\n\r\nnew"),
        response("error", 5, status=500),
        response("cut", 6, fields=["WARC-Truncated: length"]),
        response("short", 6)[:-6],
        response("elsewhere", 6, url=f"{URL}/b"),
        record(
            "by digest",
            "revisit",
            7,
            200,
            fields=["WARC-Profile: x/identical-payload-digest"],
        ),
        revisit("after", 8),
        response("future", 9),
    ]
    assert collect_outcomes(parsed(spark, records)) == [
        ("after", "resolved", "second", b"\xff\r\n\r\nnew"),
        ("between", "resolved", "first", b"old"),
        ("same instant", "no_original", None, None),
        ("too early", "no_original", None, None),
    ]


def test_checks_cache_validators_against_original(spark):
    monday = "Last-Modified: Monday"
    tuesday = "last-modified: Tuesday"
    cases = [
        ([ETAG_HEADER, monday], ['etag: "1"', tuesday], "resolved"),
        ([ETAG_HEADER, monday], ['ETag: "2"', monday], "validator_mismatch"),
        ([ETAG_HEADER], ['ETag: W/"1"'], "resolved"),
        (['ETag: W/"1"'], [ETAG_HEADER], "validator_mismatch"),
        ([ETAG_HEADER, monday], [monday], "resolved"),
        ([monday], [tuesday], "validator_mismatch"),
        ([ETAG_HEADER], [monday], "no_validator"),
        ([], [], "no_validator"),
    ]
    records = [response("x", 1, fields=["WARC-Payload-Digest: sha1:A"])]
    records += [revisit("z", 2, [ETAG_HEADER], ["WARC-Payload-Digest: sha1:B"])]
    for index, (original_headers, revisit_headers, _) in enumerate(cases):
        records += [
            response("x", 1, original_headers, url=f"{URL}{index}"),
            revisit(index, 2, revisit_headers, url=f"{URL}{index}"),
        ]
    expected = [*(outcome for *_, outcome in cases), "validator_mismatch"]
    assert [row[1] for row in collect_outcomes(parsed(spark, records))] == expected
    lenient = collect_outcomes(parsed(spark, records), require_validator=False)
    assert [row[1] for row in lenient] == [
        outcome.replace("no_validator", "resolved") for outcome in expected
    ]


def test_merges_only_allowed_revisit_headers(spark):
    original_headers = [
        ETAG_HEADER,
        "Content-Type: text/html",
        "Content-Length: 4",
        "Set-Cookie: a",
        "Set-Cookie: b",
        "Server: one",
    ]
    revisit_headers = [
        ETAG_HEADER,
        "content-length: 0",
        "set-cookie: c",
        "Connection: close, X-Hop",
        "X-Hop: 1",
    ]
    revisit_headers += ["Vary: a,\r\n\tb", "Age:"]
    (row,) = resolve_revisits(
        parsed(
            spark,
            [response("a", 1, original_headers), revisit("b", 2, revisit_headers)],
        )
    ).collect()
    assert row.http_status == 200
    assert [tuple(header) for header in row.http_headers] == [
        *[("Content-Type", "text/html"), ("Content-Length", "4"), ("Server", "one")],
        *[("ETag", '"1"'), ("set-cookie", "c"), ("Vary", "a, b"), ("Age", "")],
    ]


def test_handles_edge_case_records(spark):
    large_body = b"x" * 3_000_000
    records = [
        *[None, b"", b"\xff\xfe junk", b"WARC/1.1\r\nContent-Length: -5\r\n\r\n"],
        *[
            response("tie 1", 1),
            response("tie 2", 1, body=large_body),
            response("tie 2", 1, body=large_body),
            response("z", None),
        ],
        *[
            revisit("twice", 2),
            revisit("twice", 2),
            revisit("no date", None),
            revisit("no url", 2, url=None),
        ],
        *[response("blank", 3, body=b""), revisit("of blank", 4)],
    ]
    assert collect_outcomes(
        with_conflicting_columns(parsed(spark, records), "url", "outcome", "capture")
    ) == [
        ("no date", "invalid", None, None),
        ("no url", "invalid", None, None),
        ("of blank", "resolved", "blank", b""),
        *[("twice", "resolved", "tie 2", large_body)] * 2,
    ]
    assert collect_outcomes(parsed(spark, [])) == []


def test_resolves_skewed_url_across_tasks(spark, as_if_large):
    records = [
        response(f"v{day}", day, [f"ETag: {day}"], str(day).encode())
        for day in (1, 11, 21)
    ]
    revisit_days = {
        f"r{index:03}": 2 + index % 9 + 10 * (index % 7 // 3) for index in range(600)
    }
    records += [
        revisit(record_id, day, [f"ETag: {(day - 1) // 10 * 10 + 1}"])
        for record_id, day in revisit_days.items()
    ]
    original_days = {
        record_id: (day - 1) // 10 * 10 + 1 for record_id, day in revisit_days.items()
    }
    expected = [
        (record_id, "resolved", f"v{day}", str(day).encode())
        for record_id, day in original_days.items()
    ]
    assert collect_outcomes(parsed(spark, records)) == expected


def test_splits_plain_and_gzipped_files_by_content_length(spark, tmp_path):
    nested = response(
        "outer", 1, body=b"\r\n\r\n" + response("inner", 1), url=f"<{URL}é>"
    )
    (tmp_path / "a.warc").write_bytes(nested + revisit("plain", 2))
    (tmp_path / "b.warc.gz").write_bytes(
        gzip.compress(revisit("zipped 1", 3)) + gzip.compress(revisit("zipped 2", 4))
    )
    records = parse_records(read_warc(spark, str(tmp_path))).select(
        "date", "record_id", "target_uri", "is_complete"
    )
    record_ids = ["outer", "plain", "zipped 1", "zipped 2"]
    expected = [
        (utc(f"2025-01-0{day}"), record_id, URL + "é" * (day == 1), True)
        for day, record_id in enumerate(record_ids, 1)
    ]
    assert sorted(collect_tuples(records)) == expected

    (tmp_path / "c.warc").write_bytes(nested[:-20])
    with pytest.raises(PythonException, match="ends within a record"):
        read_warc(spark, str(tmp_path)).collect()
