"""Archive web pages as WARC files that store each payload once.

Payloads are addressed by their SHA-256. Of the pages that share a payload of
some length, the one with the smallest id is written as a response; the others
are written as revisits that carry their own headers and name that response.
Reading joins them again, and every payload is checked against its digest.

Null pages have an empty payload, and null urls no header. Short payloads are always stored in full.
Rows that repeat the smallest page id are all responses.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstar.llm.bitfilter import BitFilter
from loadstar.llm.tables import read_table, settle
from loadstar.session import work_folder

MIN_SHARED_BYTES = 100
RECORDS_PER_FILE = 2000
END = "\r\n\r\n"
_RECORD = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"


def write_archive(pages: DataFrame, path: str) -> None:
    """Write (page_id, url, html) rows as WARC files under ``path``."""
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.withColumn("digest", F.sha2(F.col("html").cast("binary"), 256)).withColumn("size", F.octet_length("html"))
    first = (pages.where(f"size >= {MIN_SHARED_BYTES}").groupBy("digest")
             .agg(F.min("page_id").alias("first"), F.count("*").alias("copies")).where("copies > 1").drop("copies"))
    first = settle(first, "shared_payloads")
    # Only pages whose payload may be shared go through the join.
    key = F.xxhash64("digest")
    may_share = BitFilter(first.select(key.alias("key")), "key").column(key)
    alone = pages.where(~may_share).withColumn("first", F.lit(None).cast("long"))
    rows = pages.where(may_share).join(first, "digest", "left").unionByName(alone).withColumn("again", F.expr("coalesce(page_id <> first, page_id is null and first is not null)"))
    line = lambda name, value: F.concat(F.lit(f"\r\n{name}: "), value)
    # Line breaks are percent-encoded; a url's own %0A and %0D get one more level, so that reading is exact.
    target = F.regexp_replace("url", "%((?:25)*0[AD])", "%25$1")
    target = F.replace(F.replace(target, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    record = F.concat(
        F.lit("WARC/1.1"), line("WARC-Type", F.when(F.col("again"), "revisit").otherwise("response")),
        line("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"))),
        F.coalesce(line("WARC-Target-URI", target), F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        F.when(F.col("again"), line("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("first").cast("string"), F.lit(">")))
               ).otherwise(""),
        line("Content-Length", F.when(F.col("again"), 0).otherwise(F.col("size")).cast("string")), F.lit(END),
        F.when(F.col("again"), "").otherwise(F.col("html")))
    # The text writer ends each row with the two blank lines that end a WARC record.
    rows.select(record.alias("value")).write.option("lineSep", END).option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def _read_target(text: str | None) -> str | None:
    """Undo the encoding of line breaks in a url; a missing header is a null url."""
    plain = {"A": "\n", "D": "\r"}
    return text and re.sub("%((?:25)*)0([AD])", lambda m: f"%{m[1][2:]}0{m[2]}" if m[1] else plain[m[2]], text)


def parse_records(data: bytes) -> Iterator[tuple]:
    """Read the records of one WARC file, by their content lengths."""
    at, end = 0, END.encode()
    while at < len(data):
        body = data.index(end, at) + len(end)
        head = dict(x.split(": ", 1) for x in data[at:body - len(end)].decode().split("\r\n")[1:])
        size = int(head["Content-Length"])
        page, refers = (head.get(k, "")[10:-1] for k in ("WARC-Record-ID", "WARC-Refers-To"))
        yield (int(page) if page else None, _read_target(head.get("WARC-Target-URI")), head["WARC-Type"], int(refers) if refers else None,
               head["WARC-Payload-Digest"].removeprefix("sha256:"), size, data[body:body + size])
        at = body + size + len(end)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Rebuild every record with its full payload's size; a payload that fails its digest stops the job."""
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for data in batch["content"]:
                rows = list(parse_records(data))
                for r in rows:
                    if r[2] == "response" and hashlib.sha256(r[6]).hexdigest() != r[4]:
                        raise ValueError(f"the payload of page {r[0]} does not match its digest")
                out = pd.DataFrame(rows, columns=[c.split()[0] for c in _RECORD.split(", ")])
                yield out.astype({"page_id": "Int64", "refers_to": "Int64"})

    records = spark.read.format("binaryFile").load(path).select("content").mapInPandas(parse, _RECORD)
    stored = (records.where("record_type = 'response'").select("payload_digest", F.col("page_id").alias("refers_to"),
              F.col("payload_bytes").alias("full"), F.col("payload").alias("body")).dropDuplicates(["payload_digest", "refers_to"]))
    again = records.where("record_type = 'revisit'").join(stored, ["payload_digest", "refers_to"], "left")
    keep = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
    return records.where("record_type = 'response'").select(keep).union(
        again.select("page_id", "url", F.col("full"), "payload_digest", "record_type", "refers_to", "body"))


def web_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages, read the archive back and list its records."""
    path = work_folder(spark, "archive")
    write_archive(read_table(spark, base_dir, "pages"), path)
    return read_archive(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
