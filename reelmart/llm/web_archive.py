"""Read and write web pages as WARC archives with payload deduplication."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    length,
    lit,
    map_from_arrays,
    md5,
    regexp_replace,
    sha2,
    struct,
    to_json,
    try_element_at,
    when,
)

from reelmart.llm.tables import checkpoint_table
from reelmart.llm.warc_source import COLUMNS, register_warc_source
from reelmart.operators.joins import skew_join
from reelmart.paths import SharedPath

# WARC profile URI for a revisit record whose payload is identical to that of the referenced record.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_PAGE_ID_HEADER = "Page-ID"


def read_warc(
    spark: SparkSession, path: str, *columns: str, **options: object
) -> DataFrame:
    """Read the given columns (default: all) from a WARC file or directory. See `warc_source` for the options."""
    register_warc_source(spark)
    schema = ", ".join(f"{name} {COLUMNS[name]}" for name in columns or COLUMNS)
    options = {"partition_bytes": spark._jconf.filesMaxPartitionBytes(), **options}
    return (
        spark.read.format("warc")
        .schema(schema)
        .options(**options)
        .load(str(SharedPath(spark, path).required()))
    )


def archive_pages(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    fetched_at: datetime | None = None,
    **options: object,
) -> None:
    """Append one WARC record to `folder` per (`page_id`, `url`, `html`) row. Null HTML becomes an empty payload.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the lowest ID is written as a response
    record and its duplicates as revisit records that reference it. All other pages are written as responses,
    including those with a null ID or tied for the lowest ID. Identical rows produce identical records.
    """
    spark = pages.sparkSession
    payload = coalesce(col("html"), lit("")).cast("binary")
    df = pages.select(col("page_id").cast("long"), "url", payload.alias("payload"))
    df = df.withColumn("digest", sha2("payload", 256))
    df = df.withColumn(
        "record_id", _record_id(to_json(struct("page_id", "url", "digest")))
    )
    dedup_candidates = df.filter(
        col("page_id").isNotNull() & (length("payload") >= min_revisit_bytes)
    )
    first_page = F.min(struct("page_id", "record_id", "url")).alias("first")
    digest_groups = dedup_candidates.groupBy("digest").agg(
        first_page, F.max("page_id").alias("last")
    )
    originals = checkpoint_table(
        digest_groups.filter("first.page_id < last").drop("last")
    )

    def when_revisit(value: Column | str) -> Column:
        return when(col("page_id") > col("first.page_id"), value)

    headers = {
        _PAGE_ID_HEADER: col("page_id").cast("string"),
        "WARC-Profile": when_revisit(_IDENTICAL_PAYLOAD_PROFILE),
        "WARC-Refers-To-Target-URI": when_revisit(col("first.url")),
    }
    http_head_prefix = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
    )
    records = skew_join(df, originals, "digest", "left").select(
        when_revisit("revisit").otherwise("response").alias("record_type"),
        "record_id",
        lit(
            f"{(fetched_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
        ).alias("date"),
        col("url").alias("target_uri"),
        lit("application/http; msgtype=response").alias("content_type"),
        concat(lit("sha256:"), "digest").alias("payload_digest"),
        when_revisit(col("first.record_id")).alias("refers_to"),
        map_from_arrays(lit(list(headers)), array(*headers.values())).alias("headers"),
        concat(lit(http_head_prefix), length("payload").cast("string")).alias(
            "http_head"
        ),
        when_revisit(lit(b"")).otherwise(col("payload")).alias("payload"),
    )
    register_warc_source(spark)
    records.write.format("warc").mode("append").options(**options).save(
        str(SharedPath(spark, folder))
    )


def _record_id(record_key: Column) -> Column:
    """Build a name-based UUID, so revisits can reference their response and task retries write the same IDs."""
    return regexp_replace(
        md5(record_key),
        "(.{8})(.{4}).(.{3}).(.{3})(.{12})",
        "<urn:uuid:$1-$2-3$3-8$4-$5>",
    )


def read_pages(
    spark: SparkSession, folder: str, content: Column | None = None
) -> DataFrame:
    """Read archived pages as (`page_id`, `url`, `record_type`, `refers_to`, `content`).

    `content` is an expression over a response's `payload` and defaults to the HTML. A revisit resolves to its
    response's `content` and page ID (`refers_to`), or null if that is not in `folder`. Other record types are skipped.
    """
    content = col("payload").cast("string") if content is None else content
    records = read_warc(
        spark,
        folder,
        "record_type",
        "record_id",
        "target_uri",
        "refers_to",
        "headers",
        "payload",
    )
    pages = records.filter(col("record_type").isin("response", "revisit")).select(
        try_element_at("headers", lit(_PAGE_ID_HEADER.lower()))
        .try_cast("long")
        .alias("page_id"),
        col("target_uri").alias("url"),
        "record_type",
        when(col("record_type") == "response", col("record_id"))
        .otherwise(col("refers_to"))
        .alias("holder"),
        content.alias("content"),
    )
    pages = checkpoint_table(pages)
    responses = pages.filter("record_type = 'response'")
    response_lookup = responses.selectExpr(
        "holder", "page_id AS refers_to", "content"
    ).dropDuplicates(["holder"])
    revisits = skew_join(
        pages.filter("record_type = 'revisit'").drop("content"),
        response_lookup,
        "holder",
        "left",
    )
    all_pages = revisits.unionByName(responses, allowMissingColumns=True)
    return all_pages.select("page_id", "url", "record_type", "refers_to", "content")
