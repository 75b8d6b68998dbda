"""Write web pages to WARC files with a capture index, and look them up by URL or domain.

Payloads are deduplicated. Among pages with identical payloads, the one with the smallest ``page_id`` is a
response and the others are revisits that refer to it. Duplicates are found by shuffling digests, not payloads.

Null html becomes an empty payload, and a null or empty URL is archived as ``about:blank``. Every row gets a
record, and identical rows get identical records. Rows that tie for the smallest page_id are all responses,
and a null page_id sorts last.
"""

from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.sql import columns
from millrace.llm.capture_index import (
    BLOCK_LINES,
    FILE_BYTES,
    LOCATION_SCHEMA,
    iter_rows,
    read_task_count,
    search_index,
    write_index,
    write_members,
)
from millrace.llm.frames import broadcast_if_small, settle
from millrace.llm.warc_records import decode_record, encode_record, host_key, url_key
from millrace.runtime import (
    arrow_schema,
    create_small_dataframe,
    repartition_small_scan,
)
from millrace.sources.filesystem import task_output, resolve_task_uri
from millrace.sources.store import get_current_version_path, publish

MIN_REVISIT_BYTES = 100
GZIP_LEVEL = 4

_CAPTURE_SCHEMA = (
    f"key string, url string, record_type string, digest string, {LOCATION_SCHEMA}"
)
_RECORD_SCHEMA = (
    "page_id bigint, url string, record_type string, payload_bytes bigint, payload_digest string,"
    " refers_to bigint, refers_to_url string, payload binary"
)
_BATCH_BYTES = 4 << 20


def _mark_duplicate_payloads(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each page's payload and, for duplicates, the first page with that payload as ``original``."""
    payloads_df = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "make_valid_utf8(url) AS url",
        "binary(coalesce(html, '')) AS payload",
    )
    # Small payloads get a per-page join key, so that they never match and don't skew one partition.
    join_key = f"if(length(payload) >= {min_revisit_bytes}, sha2(payload, 256), string(xxhash64(page_id, url))) AS digest"
    first_pages_df = (
        payloads_df.selectExpr("page_id", "url", join_key)
        .filter("length(digest) = 64")
        .groupBy("digest")
        .agg(
            *columns(
                n_pages="count(*)",
                first="min(struct(page_id, url)) FILTER (WHERE page_id IS NOT NULL)",
            )
        )
    )
    duplicates_df = settle(
        first_pages_df.filter("n_pages > 1 AND first IS NOT NULL").drop("n_pages"),
        "repeated-payloads",
    )
    duplicates_df = broadcast_if_small(
        duplicates_df, "128 + coalesce(octet_length(first.url), 0)"
    )
    return (
        repartition_small_scan(payloads_df)
        .selectExpr("*", join_key)
        .join(duplicates_df, "digest", "left")
        .selectExpr(
            "page_id",
            "url",
            "payload",
            "if(page_id = first.page_id, NULL, first) AS original",
        )
    )


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    file_bytes: int = FILE_BYTES,
    block_lines: int = BLOCK_LINES,
) -> "WebArchive":
    """Publish pages (``page_id``, ``url``, ``html``) as ``.warc.gz`` files and an ``index`` folder.

    Payloads under ``min_revisit_bytes`` are never deduplicated. The index determines which files belong to the archive.
    """
    spark = pages.sparkSession
    output_schema = arrow_schema(_CAPTURE_SCHEMA)
    captured_at_utc = captured_at.astimezone(UTC)
    warc_date = f"{captured_at_utc:%Y-%m-%dT%H:%M:%SZ}"

    def encode_capture(page: dict) -> tuple[bytes, dict]:
        member, header = encode_record(page, warc_date, GZIP_LEVEL)
        url, record_type, digest = itemgetter(
            "WARC-Target-URI", "WARC-Type", "WARC-Payload-Digest"
        )(header)
        return member, {
            "key": url_key(url),
            "url": url,
            "record_type": record_type,
            "digest": digest,
        }

    def write_version(path: str) -> None:
        with task_output(spark, path) as output:

            def write_records(batches):
                for rows in write_members(
                    output.open(),
                    map(encode_capture, iter_rows(batches)),
                    ".warc.gz",
                    file_bytes,
                ):
                    yield pa.RecordBatch.from_pylist(rows, output_schema)

            written_df = _mark_duplicate_payloads(pages, min_revisit_bytes).mapInArrow(
                write_records, _CAPTURE_SCHEMA
            )
            captures = settle(written_df, "captures")
        write_index(
            captures.selectExpr("*", f"'{captured_at_utc:%Y%m%d%H%M%S}' AS timestamp"),
            f"{path}/index",
            block_lines,
        )

    publish(spark, folder, write_version)
    return WebArchive(spark, folder)


def _index_key_prefixes(urls: pa.Array) -> pa.Array:
    return pa.array([f"{url_key(url)} " for url in urls.to_pylist()], pa.string())


class WebArchive:
    """Reader for the current version of an archive. Lookups return captures, and ``read`` fetches their records."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self.path = get_current_version_path(spark, folder)

    def lookup(self, urls: DataFrame) -> DataFrame:
        """Return each capture whose key matches a value in the ``url`` column, once. Unknown URLs produce no rows."""
        prefix = F.arrow_udf(_index_key_prefixes, "string")(
            F.expr("make_valid_utf8(url)")
        )
        return search_index(urls.select(prefix.alias("prefix")), f"{self.path}/index")

    def lookup_domain(self, domain: str) -> DataFrame:
        """Return the captures of a domain and all its subdomains."""
        prefixes = [(host_key(domain) + delimiter,) for delimiter in "),:"]
        return search_index(
            create_small_dataframe(self._spark, prefixes, "prefix string"),
            f"{self.path}/index",
        )

    def read(self, captures: DataFrame) -> DataFrame:
        """Fetch the records for the given captures using range reads.

        ``payload_bytes`` and ``payload_digest`` always describe the full payload. A revisit has a null
        ``payload``, and identifies the original response in ``refers_to`` and ``refers_to_url``.
        """
        uri = resolve_task_uri(self._spark, self.path)
        output_schema = arrow_schema(_RECORD_SCHEMA)

        def read_records(batches):
            filesystem, root = FileSystem.from_uri(uri)
            records, n_bytes = [], 0
            for file_name, locations in groupby(iter_rows(batches), itemgetter("file")):
                with filesystem.open_input_file(f"{root}/{file_name}") as file:
                    for location in locations:
                        records.append(
                            decode_record(
                                file.read_at(location["length"], location["offset"])
                            )
                        )
                        n_bytes += location["length"] + records[-1]["payload_bytes"]
                        if n_bytes >= _BATCH_BYTES:
                            yield pa.RecordBatch.from_pylist(records, output_schema)
                            records, n_bytes = [], 0
            yield pa.RecordBatch.from_pylist(records, output_schema)

        locations_df = settle(
            captures.select("file", "offset", "length"), "wanted-records"
        )
        n_tasks = read_task_count(
            self._spark, locations_df.selectExpr("coalesce(sum(length), 0)").first()[0]
        )
        partitioned_df = locations_df.repartitionByRange(
            n_tasks, "file", "offset"
        ).sortWithinPartitions("file", "offset")
        return partitioned_df.mapInArrow(read_records, _RECORD_SCHEMA)
