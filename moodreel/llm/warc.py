"""Parse individual WARC records (ISO 28500) and canonicalize their URLs using Spark expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodreel.functions.values import let

# Query parameters used only for traffic attribution.
TRACKING_PARAMETERS = ("utm_[a-z]+", "gclid", "fbclid", "msclkid", "mc_cid", "mc_eid")
DEFAULT_PORTS = {"http": "80", "https": "443"}

_URL = (
    r"(?s)^([A-Za-z][A-Za-z0-9+.-]*+)://"
    r"(?:[^/?#@]*+@)*+(\[[^\]#]*+\]|[^/?#:]*[^/?#:.])\.?(?::0*+(\d*+))?"
    r"(/[^?#]*+)?(?:\?([^#]*+))?(?:#.*+)?\z"
)
_BLANK_LINE = "\r\n\r\n"


def parse_records(df: DataFrame, column: str = "record") -> DataFrame:
    """Parse a binary column holding one uncompressed WARC record per row.

    Returns `record_id`, `warc_type`, `target_uri`, `warc_date`, `profile` and `is_truncated`, plus the HTTP response's
    `status`, `headers` as ordered (`name`, `value`) pairs, and `payload`. Missing or malformed fields are null, so no
    rows are dropped. A block shorter than its Content-Length is flagged as truncated.
    """
    record = F.col(column)

    def extract_fields(
        warc_head: Column, warc_headers: Column, http_head: Column
    ) -> Column:
        content_length = get_header(warc_headers, "content-length").try_cast("int")
        payload_start = (
            F.length(warc_head) + F.length(http_head) + 2 * len(_BLANK_LINE) + 1
        )
        payload_length = (
            F.coalesce(content_length, F.length(record))
            - F.length(http_head)
            - len(_BLANK_LINE)
        )
        is_incomplete = (
            F.length(record) - F.length(warc_head) - len(_BLANK_LINE) < content_length
        )
        uri_bytes = F.encode(get_header(warc_headers, "warc-target-uri"), "ISO-8859-1")
        return F.struct(
            get_header(warc_headers, "warc-record-id").alias("record_id"),
            F.lower(get_header(warc_headers, "warc-type")).alias("warc_type"),
            F.make_valid_utf8(uri_bytes.cast("string")).alias("target_uri"),
            get_header(warc_headers, "warc-date")
            .try_cast("timestamp")
            .alias("warc_date"),
            get_header(warc_headers, "warc-profile").alias("profile"),
            (
                get_header(warc_headers, "warc-truncated").isNotNull()
                | is_incomplete.eqNullSafe(True)
            ).alias("is_truncated"),
            F.regexp_extract(http_head, r"^HTTP/[\d.]+ +(\d{3})\b", 1)
            .try_cast("int")
            .alias("status"),
            _parse_headers(http_head).alias("headers"),
            F.substring(record, payload_start, payload_length).alias("payload"),
        )

    def parse_header_blocks(blocks: Column) -> Column:
        return let(
            _parse_headers(blocks[0]),
            lambda headers: extract_fields(blocks[0], headers, F.get(blocks, 1)),
        )

    # Decode only the two header blocks. Latin-1 has one character per byte, so their lengths are byte offsets.
    header_text = F.decode(
        F.substring_index(record.cast("string"), _BLANK_LINE, 2).cast("binary"),
        "ISO-8859-1",
    )
    return df.select(
        F.inline(
            F.array(let(F.split(header_text, _BLANK_LINE, 2), parse_header_blocks))
        )
    )


def get_header(headers: Column, name: str) -> Column:
    """Return the value of the first header matching `name` case-insensitively, or null. `name` must be lowercase."""
    return F.get(F.filter(headers, lambda field: F.lower(field["name"]) == name), 0)[
        "value"
    ]


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it is not an absolute URL with a host.

    Lowercases the scheme and host, drops userinfo, default port, fragment and tracking parameters, sorts the remaining
    parameters, and normalizes percent-encoding and dot segments per RFC 3986. Differences that may matter to a server
    are preserved: http vs. https, a leading www, a trailing slash, and path case.
    """
    default_ports = F.create_map(
        *(F.lit(part) for entry in DEFAULT_PORTS.items() for part in entry)
    )
    ignore_pattern = f"(?i)^(?:$|(?:{'|'.join(TRACKING_PARAMETERS)})(?:=|$))"

    def build_url(parts: Column) -> Column:
        scheme = F.lower(parts[0])
        host = F.lower(parts[1])
        port = parts[2]
        path = parts[3]
        query = parts[4]
        non_default_port = F.when(
            (port != "") & ~port.eqNullSafe(default_ports[scheme]), port
        )
        base_url = F.concat(
            scheme,
            F.lit("://"),
            F.concat_ws(":", host, non_default_port),
            let(_normalize_percent_encoding(path), _remove_dot_segments),
        )
        parameters = F.sort_array(
            F.filter(
                F.split(_normalize_percent_encoding(query), "&"),
                lambda pair: ~pair.rlike(ignore_pattern),
            )
        )
        normalized_query = let(
            F.array_join(parameters, "&"), lambda joined: F.when(joined != "", joined)
        )
        return F.when(
            host != "",
            F.concat_ws("?", base_url, F.when(query != "", normalized_query)),
        )

    # No part can contain '#', so it can delimit all parts from a single match. A non-match yields five empty parts.
    parts = F.regexp_replace(
        F.btrim(url, F.lit(" \t\r\n<>")), f"{_URL}|^.*+", "$1#$2#$3#$4#$5"
    )
    return let(F.split(parts, "#"), build_url)


def _parse_headers(header_block: Column) -> Column:
    """Parse a header block into (`name`, `value`) structs, skipping the start line and unfolding continuations."""
    lines = F.split(F.regexp_replace(header_block, "\r\n[ \t]+", " "), "\r\n")

    def parse_field(line: Column) -> Column:
        value = F.btrim(
            F.substring(line, F.instr(line, ":") + 1, 2**31 - 1), F.lit(" \t")
        )
        return F.struct(
            F.substring_index(line, ":", 1).alias("name"), value.alias("value")
        )

    return F.transform(
        F.filter(lines, lambda line, i: (i > 0) & line.contains(":")), parse_field
    )


def _normalize_percent_encoding(text: Column) -> Column:
    """Decode percent-encoded unreserved characters (letters, digits and -._~) and uppercase all other escapes."""

    def normalize(part: Column) -> Column:
        hex_code = F.substring(part, 2, 2)
        decoded = F.when(
            part.rlike("(?i)^%(2[DE]|3[0-9]|[46][1-9A-F]|[57][0-9A]|5F|7E)"),
            F.unhex(hex_code).cast("string"),
        )
        prefix = decoded.when(
            part.rlike(r"^%\p{XDigit}{2}"), F.concat(F.lit("%"), F.upper(hex_code))
        )
        return F.coalesce(F.concat(prefix, F.substring(part, 4, 2**31 - 1)), part)

    return F.when(
        text.contains("%"),
        F.array_join(F.transform(F.split(text, "(?=%)"), normalize), ""),
    ).otherwise(text)


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(stack: Column, segment: Column) -> Column:
        parent = F.when(
            segment == "..", F.slice(stack, 1, F.greatest(F.size(stack) - 1, F.lit(0)))
        )
        return parent.when(segment == ".", stack).otherwise(
            F.array_append(stack, segment)
        )

    # A path ending in a dot segment refers to a directory, so add a trailing slash.
    segments = F.split(
        F.substring(F.regexp_replace(path, r"(/\.\.?)$", "$1/"), 2, 2**31 - 1), "/"
    )
    resolved = F.concat(
        F.lit("/"),
        F.array_join(
            F.aggregate(segments, F.array().cast("array<string>"), apply_segment), "/"
        ),
    )
    return F.when(path.contains("/.") | (path == ""), resolved).otherwise(path)
