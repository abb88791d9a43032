"""Resolve WARC revisit records for pages that a crawler recorded only as "not modified".

When a server answers a conditional request with 304, the archive stores a revisit record without a body. The page is
reconstructed from the latest earlier full response for the same URL, provided that the validators match. Headers are
merged following the HTTP cache update rules (RFC 9111, sections 3.2 and 4.3.4).
"""

import base64
import hashlib
import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendmill.llm.expressions import let, prefix_scan
from spendmill.llm.warc import header
from spendmill.operators.running import with_running_totals
from spendmill.operators.skew import Lookup, salted_join
from spendmill.sources.scratch import materialize, stage

# Headers that a 304 must not update: hop-by-hop headers and those that describe the stored payload.
HOP_BY_HOP_HEADERS = (
    "connection",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
)
PAYLOAD_HEADERS = (
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
)

# Query parameters used only for campaign and click tracking.
TRACKING_PARAMETERS = (
    r"(?i)^(?:utm_\w+|dclid|fbclid|gclid|mc_cid|mc_eid|msclkid|yclid)(?:=|$)"
)

_WEB_URL = r"(?is)^(https?)://(?:[^/?#]*@)?([^/?#]+)([^?#]*)(?:\?([^#]*))?"
_ESCAPE = "%[0-9A-Fa-f]{2}"
_NEEDS_ESCAPE = "[^!-~]"
_UNRESERVED = "[A-Za-z0-9._~-]"

# Digests of an empty payload in WARC format, lowercased and without padding.
_EMPTY_DIGESTS = [
    f"{algorithm}:{encode(hashlib.new(algorithm).digest()).decode().lower().rstrip('=')}"
    for algorithm in ("md5", "sha1", "sha256", "sha512")
    for encode in (base64.b16encode, base64.b32encode)
]


def canonical_url(url: Column) -> Column:
    """Canonicalize a URL to its host, path and sorted query parameters.

    Lowercases the host and drops the scheme, user info, default port, leading "www.", tracking parameters and fragment.
    Percent-encoding and dot segments are normalized (RFC 3986, section 6.2.2). URLs with a scheme other than http or
    https are only trimmed, and blank URLs become null.
    """
    url = F.trim(url)
    scheme, host, path, query = (
        F.regexp_extract(url, _WEB_URL, group) for group in (1, 2, 3, 4)
    )
    path = let(let(path, _normalize_percent_encoding), _remove_dot_segments)
    query = let(query, _normalize_percent_encoding)
    is_https = F.lower(scheme) == "https"
    host = F.when(is_https, F.regexp_replace(host, ":(443)?$", "")).otherwise(
        F.regexp_replace(host, ":(80)?$", "")
    )
    parameters = F.filter(
        F.split(query, "&"),
        lambda param: (param != "") & ~param.rlike(TRACKING_PARAMETERS),
    )
    base_url = F.concat(
        F.regexp_replace(F.lower(host), r"^www\.|\.$", ""),
        F.lit("/"),
        F.substr(path, F.lit(2)),
    )
    canonical = let(
        F.array_join(F.sort_array(parameters), "&"),
        lambda q: F.concat_ws("?", base_url, F.when(q != "", q)),
    )
    return F.when(url.rlike(_WEB_URL), canonical).when(url != "", url)


def _normalize_percent_encoding(text: Column) -> Column:
    """Decode unreserved characters, percent-encode spaces, control and non-ASCII characters, and uppercase escapes."""

    def normalize_part(part: Column) -> Column:
        character = F.decode(F.unhex(F.substring(part, 2, 2)), "ISO-8859-1")
        return (
            F.when(
                part.rlike(_ESCAPE),
                F.when(character.rlike(_UNRESERVED), character).otherwise(
                    F.upper(part)
                ),
            )
            .when(part.rlike(_NEEDS_ESCAPE), F.regexp_replace(F.hex(part), "..", "%$0"))
            .otherwise(part)
        )

    parts = F.regexp_extract_all(
        text, F.lit(f"{_ESCAPE}|{_NEEDS_ESCAPE}+|%|[!-$&-~]+"), 0
    )
    return F.when(
        text.rlike(f"%|{_NEEDS_ESCAPE}"),
        F.array_join(F.transform(parts, normalize_part), ""),
    ).otherwise(text)


def _remove_dot_segments(path: Column) -> Column:
    """Resolve "." and ".." path segments, using a prefix sum of path depth to avoid a quadratic fold."""

    def resolve_parent_segments(segments: Column) -> Column:
        def is_suffix_min(depths: Column) -> Column:
            return F.zip_with(
                depths,
                F.reverse(prefix_scan(F.reverse(depths), F.least)),
                lambda d, min_d: d == min_d,
            )

        depth_deltas = F.transform(
            segments, lambda segment: F.when(segment == "..", -1).otherwise(1)
        )
        keep_mask = let(prefix_scan(depth_deltas, operator.add), is_suffix_min)
        return let(
            keep_mask,
            lambda mask: F.filter(
                segments, lambda segment, i: mask[i] & (segment != "..")
            ),
        )

    # A path that ends in a dot segment refers to a directory, so it keeps a trailing slash.
    segments = F.array_remove(
        F.split(F.substr(F.regexp_replace(path, r"/\.\.?$", "$0/"), F.lit(2)), "/", -1),
        ".",
    )
    return F.when(
        path.contains("/."),
        F.concat_ws("/", F.lit(""), let(segments, resolve_parent_segments)),
    ).otherwise(path)


def resolve_revisits(records: DataFrame, require_validator: bool = True) -> DataFrame:
    """One row for each revisit record with the profile server-not-modified, among those of `warc.parse_records`.

    Its original is the last complete 200 response for its `canonical_url` with a strictly earlier date. Of several at
    that instant, the greatest record_id wins, and then a hash of the content. The `outcome` is one of:

    - resolved: http_status and payload are the original's, and http_headers are the merged ones. Else they are null.
    - validator_mismatch: the payload digests differ, or else the ETags, or, if a side has none, the Last-Modified
      dates. An older response is not tried, as the archive has then missed a change. Digests are compared only if they
      share algorithm and notation, and not if the revisit's is just that of its own empty body.
    - no_validator: the two have none of those in common. Without `require_validator`, this counts as resolved.
    - no_original: there is no such response.
    - invalid: the revisit has no URL or no date. A response without them is nobody's original.

    Repeated revisits each get their row, and repeated responses count once. An empty payload is a payload like any
    other. Other columns are ignored, and no revisits give no rows.
    """
    record_type = F.col("record_type")
    status = F.col("http_status")
    is_original = (record_type == "response") & (status == 200) & F.col("is_complete")
    is_revisit = (record_type == "revisit") & F.col("profile").endswith(
        "/server-not-modified"
    )
    has_validator = F.exists(
        "http_headers", lambda h: F.lower(h["name"]).isin("etag", "last-modified")
    )
    # A response that cannot be validated can still be matched as an original, but its payload is never needed.
    needs_payload = is_original & (
        has_validator | F.col("payload_digest").isNotNull() | (not require_validator)
    )
    captures = stage(
        records.select(
            *["record_id", "target_uri", "date", "payload_digest", "http_headers"],
            F.monotonically_increasing_id().alias("capture"),
            canonical_url(F.col("target_uri")).alias("url"),
            F.when(is_original, 1).when(is_revisit, 0).alias("is_original"),
            F.when(needs_payload, F.col("payload")).alias("payload"),
            F.xxhash64("http_headers", "payload").alias("content_hash"),
        )
    )
    revisits = Lookup(_as_of_join_originals(captures), ["capture"]).join(
        captures.filter("is_original = 0"), "left"
    )
    stored = F.struct(
        "record_id", "date", "payload_digest", "http_headers", "payload"
    ).alias("stored")
    originals = captures.filter("is_original = 1").select(
        F.col("capture").alias("original"), stored
    )
    # Give unmatched revisits unique negative join keys to avoid null-key skew.
    revisits = revisits.drop("payload").withColumn(
        "original", F.coalesce("original", -1 - F.col("capture"))
    )
    joined = salted_join(revisits, originals, ["original"], "left")

    is_match = _validators_match(
        F.struct("payload_digest", "http_headers"), F.col("stored")
    )
    fallback = "no_validator" if require_validator else "resolved"
    outcome = (
        F.when(F.col("url").isNull() | F.col("date").isNull(), "invalid")
        .when(F.col("stored").isNull(), "no_original")
        .otherwise(
            let(
                is_match,
                lambda m: F.when(m, "resolved")
                .when(~m, "validator_mismatch")
                .otherwise(fallback),
            )
        )
    )
    is_resolved = F.col("outcome") == "resolved"
    return joined.withColumn("outcome", outcome).select(
        *["record_id", "target_uri", "url", "date", "outcome"],
        F.col("stored.record_id").alias("original_record_id"),
        F.col("stored.date").alias("original_date"),
        F.when(is_resolved, 200).alias("http_status"),
        F.when(
            is_resolved,
            _merge_headers(F.col("stored.http_headers"), F.col("http_headers")),
        ).alias("http_headers"),
        F.when(is_resolved, F.col("stored.payload")).alias("payload"),
    )


def _as_of_join_originals(captures: DataFrame) -> DataFrame:
    """Map each revisit's `capture` id to that of its `original`, without shuffling headers or payloads.

    A running count of responses per URL assigns each response a version, and each revisit the latest version as of its
    date. The count is computed over range partitions of the timeline, so it tolerates arbitrary URL skew.
    """
    timeline = captures.select(
        "capture", "url", "date", "is_original", "record_id", "content_hash"
    )
    timeline = timeline.dropna(subset=["url", "date", "is_original"])
    sort_keys = ["date", "is_original", "record_id", "content_hash", "capture"]
    versions = with_running_totals(
        timeline, sort_keys, {"version": F.col("is_original")}, by=["url"]
    )
    versions = materialize(versions.select("url", "version", "is_original", "capture"))
    originals = versions.filter("is_original = 1").select(
        "url", "version", F.col("capture").alias("original")
    )
    pairs = salted_join(
        versions.filter("is_original = 0 AND version > 0"),
        originals,
        ["url", "version"],
        "left",
    )
    return pairs.select("capture", "original")


def _validators_match(revisit: Column, stored: Column) -> Column:
    """Return whether both records describe the same representation, or null if they have no validator in common."""
    new_etag, old_etag = (
        header(record["http_headers"], "etag") for record in (revisit, stored)
    )
    new_opaque, old_opaque = (
        F.regexp_replace(etag, "^W/", "") for etag in (new_etag, old_etag)
    )
    # A weak revisit ETag matches a weak or strong stored ETag, but a strong one requires an exact match.
    same_etag = F.when(new_etag.startswith("W/"), new_opaque == old_opaque).otherwise(
        new_etag == old_etag
    )
    same_date = header(revisit["http_headers"], "last-modified") == header(
        stored["http_headers"], "last-modified"
    )

    new_digest, old_digest = (
        F.btrim(F.lower(record["payload_digest"]), F.lit("="))
        for record in (revisit, stored)
    )
    same_algorithm = F.substring_index(new_digest, ":", 1) == F.substring_index(
        old_digest, ":", 1
    )
    # Base16 and Base32 digests can be distinguished by length.
    same_encoding = F.length(new_digest) == F.length(old_digest)
    same_digest = F.when(
        same_algorithm & same_encoding & ~new_digest.isin(_EMPTY_DIGESTS),
        new_digest == old_digest,
    )
    return F.when(~same_digest, False).otherwise(
        F.coalesce(same_etag, same_date, same_digest)
    )


def _merge_headers(stored: Column, incoming: Column) -> Column:
    """Return the stored headers that the 304 does not override, followed by the 304's permitted header updates."""
    stored, incoming = (
        F.coalesce(headers, F.array()) for headers in (stored, incoming)
    )
    connection_values = F.filter(
        incoming, lambda h: F.lower(h["name"]) == "connection"
    )["value"]
    connection_options = F.split(
        F.lower(F.array_join(connection_values, ",")), r"\s*,\s*"
    )
    excluded_names = F.concat(
        F.lit([*HOP_BY_HOP_HEADERS, *PAYLOAD_HEADERS]), connection_options
    )

    def drop_headers(headers: Column, names: Column) -> Column:
        return let(
            names,
            lambda to_drop: F.filter(
                headers, lambda h: ~F.array_contains(to_drop, F.lower(h["name"]))
            ),
        )

    def apply_updates(updates: Column) -> Column:
        return F.concat(
            drop_headers(stored, F.transform(updates, lambda h: F.lower(h["name"]))),
            updates,
        )

    return let(drop_headers(incoming, excluded_names), apply_updates)
