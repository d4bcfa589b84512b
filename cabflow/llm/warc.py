"""Web archives (WARC): writing pages with revisit records, and reading archives back in parallel.

A task that starts in the middle of an archive cannot tell a record's start from the same bytes
inside a page. So every task reports each place that looks like a start, together with the offset
where that record would end. The first byte of a file does start a record; following the chain from
there, in jumps that double in length each round, keeps the true starts and no others.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabflow.llm.membership import with_likely_member
from cabflow.llm.staging import staged

MAGIC = "WARC/1.0\r\n"
GAP = "\r\n\r\n"  # after each record, and between headers and content
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS_PER_FILE = 50_000
FIELDS = ("record_type string, record_id string, refers_to string, target_uri string, "
          "payload_digest string, payload_bytes long, payload binary")
FIELD_NAMES = [f.split()[0] for f in FIELDS.split(", ")]


def base32_sha1(data: Column) -> Column:
    """The SHA-1 of bytes in base 32, as archives write it."""
    digits = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
    groups = [F.lpad(F.conv(F.substring(F.sha1(data), at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*groups), digits, "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, path: str, smallest: int = 0) -> None:
    """Write one record per page (page_id, url, html) as uncompressed archives.

    Of pages with equal payloads of at least `smallest` bytes, the one with the largest page_id is
    stored; the others become revisit records that refer to it. A null html is an empty payload.
    Only pages with copies are shuffled to find the stored one.
    """
    html = F.coalesce("html", F.lit(""))
    sized = pages.select("page_id", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "").alias("url"), html.alias("html"),
                         F.octet_length(html).alias("size"), base32_sha1(html.cast("binary")).alias("digest"))
    stored = staged(sized.where(F.col("size") >= smallest).groupBy("digest").agg(
        F.max("page_id").alias("stored"), F.count("*").alias("n")).where("n > 1").select("digest", "stored"), "warc-stored")
    marked = with_likely_member(sized, "digest", stored.select("digest"), "copied")
    known = marked.where("copied").join(stored, "digest", "left").unionByName(marked.where("NOT copied"), allowMissingColumns=True)
    revisits = (F.col("stored") != F.col("page_id")) & (F.col("size") >= smallest)
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), "size", F.lit(GAP))
    parted = known.withColumn("revisits", F.coalesce(revisits, F.lit(False))).withColumn(
        "content", F.concat(http, F.when(F.col("revisits"), "").otherwise(F.col("html"))))
    record = F.concat(
        F.lit(MAGIC + "WARC-Type: "), F.when(F.col("revisits"), "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <urn:page:"), "page_id", F.lit(">\r\nWARC-Target-URI: "), "url",
        F.lit("\r\nWARC-Payload-Digest: sha1:"), "digest",
        F.when(F.col("revisits"), F.concat(F.lit(f"\r\nWARC-Profile: {REVISIT_PROFILE}\r\nWARC-Refers-To: <urn:page:"), "stored", F.lit(">"))).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "), F.octet_length("content"), F.lit(GAP), "content",
    )
    parted.select(record.alias("value")).write.option("lineSep", GAP).option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def _headers(piece: bytes) -> tuple[dict[str, str], int] | None:
    """The header fields after a magic, and where the content starts."""
    end = piece.find(GAP.encode())
    if end < 0:
        return None
    lines = piece[:end].decode("utf-8", "replace").split("\r\n")
    fields = {k.strip().lower(): v.strip() for k, colon, v in (x.partition(":") for x in lines) if colon}
    return (fields, end + len(GAP)) if fields.get("content-length", "").isdigit() else None


def _record(piece: bytes, with_payload: bool) -> tuple:
    """The FIELDS of a whole record. Stored payloads are measured, those of revisits are as declared."""
    fields, start = _headers(piece)
    content = piece[start : start + int(fields["content-length"])]
    payload = content
    if fields.get("content-type", "").startswith("application/http"):
        payload = content.partition(GAP.encode())[2]
    kind = fields.get("warc-type")
    declared = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    return (kind, fields.get("warc-record-id"), fields.get("warc-refers-to"), fields.get("warc-target-uri"),
            declared if kind == "revisit" else base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            None if kind == "revisit" else len(payload), payload if with_payload and kind != "revisit" else None)


def _candidates(pieces: DataFrame, with_payload: bool) -> DataFrame:
    """Each place with a magic: its offset from the block's first piece, and where its record would end.

    `whole` says that the record ends where the next magic follows; only then its fields are filled.
    """
    names = ["file", "block", "at", "stop", "size", *FIELD_NAMES, "whole"]

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for file, block, at, piece in zip(batch["file"], batch["block"], batch["at"], batch["piece"]):
                head = _headers(piece)
                stop = at + head[1] + int(head[0]["content-length"]) + len(GAP) if head else None
                whole = stop == at + len(piece)
                rows.append((file, block, at, stop, len(piece), *(_record(piece, with_payload) if whole else (None,) * len(FIELD_NAMES)), whole))
            yield pd.DataFrame(rows, columns=names).astype({"stop": "Int64", "payload_bytes": "Int64"})

    return pieces.mapInPandas(scan, f"file string, block long, at long, stop long, size long, {FIELDS}, whole boolean")


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """The archives cut at every magic, each piece with its offset from the first one of its block."""
    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place, at = None, 0
        for batch in batches:
            starts = []
            for file, block, size in zip(batch["file"], batch["block"], map(len, batch["piece"])):
                if (file, block) != place:
                    place, at = (file, block), 0
                starts.append(at)
                at += size + len(MAGIC)
            yield batch.assign(at=starts)

    return spark.read.option("lineSep", MAGIC).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.col("value").cast("binary").alias("piece"),
    ).mapInPandas(measure, "file string, block long, piece binary, at long")


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """All records of the uncompressed archives in a folder, whatever bytes their pages hold.

    Columns: FIELDS. Files are read in blocks by any number of tasks. A file that does not start with
    a record yields nothing; a damaged record ends its file's chain.
    """
    found = staged(_candidates(_pieces(spark, path), with_payload), "warc-candidates")
    # pieces tile the file, so a block's first piece starts where those of the blocks before it end
    blocks = found.groupBy("file", "block").agg(F.sum(F.col("size") + len(MAGIC)).alias("length"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("file", "block", F.coalesce(F.sum("length").over(earlier), F.lit(0)).alias("base"))
    placed = found.join(blocks, ["file", "block"]).withColumn("start", F.col("base") + F.col("at")).withColumn(
        "stop", F.col("base") + F.col("stop"))

    # a file that starts with a record has its first piece right after the magic
    jumps = staged(placed.where("stop IS NOT NULL").select("file", "start", (F.col("stop") + len(MAGIC)).alias("next")), "warc-jumps")
    reached = jumps.where(F.col("start") == len(MAGIC)).select("file", "start")
    while not jumps.isEmpty():
        ahead = reached.join(jumps, ["file", "start"]).select("file", F.col("next").alias("start"))
        reached = staged(reached.unionAll(ahead), "warc-reached")
        onward = jumps.select("file", F.col("start").alias("next"), F.col("next").alias("after"))
        jumps = staged(jumps.join(onward, ["file", "next"]).select("file", "start", F.col("after").alias("next")), "warc-jumps")

    marked = placed.join(reached.withColumn("reached", F.lit(True)), ["file", "start"], "left")
    whole = marked.where("reached AND whole").select(*FIELD_NAMES)
    broken = marked.where("start > 0 AND (reached IS NULL OR NOT whole)").select("file", "block", "at", "start", "stop", "reached")
    if broken.isEmpty():
        return whole
    return whole.unionByName(_rebuilt(_pieces(spark, path), broken, with_payload))


def _rebuilt(pieces: DataFrame, broken: DataFrame, with_payload: bool) -> DataFrame:
    """Records whose content holds the magic itself: the archives are read again to join their pieces."""
    in_file = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, 0)
    owned = broken.withColumn("record", F.last(F.when(F.col("reached"), F.struct("start", "stop")), ignorenulls=True).over(in_file))
    inside = owned.where("start < record.stop").join(pieces, ["file", "block", "at"]).groupBy("file", "record").agg(
        F.array_sort(F.collect_list(F.struct("start", "piece"))).alias("parts"),
        F.max(F.col("start") + F.octet_length("piece")).alias("read"))

    def rebuild(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [_record(MAGIC.encode().join(bytes(p["piece"]) for p in parts), with_payload) for parts in batch["parts"]]
            yield pd.DataFrame(rows, columns=FIELD_NAMES).astype({"payload_bytes": "Int64"})

    # a record that its file cuts short is damaged
    return inside.where("read >= record.stop").select("parts").mapInPandas(rebuild, FIELDS)
