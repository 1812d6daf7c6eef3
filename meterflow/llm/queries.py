"""The operators applied to a folder of tables; each returns one row per document or page."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.llm import (byte_bpe, decontamination, jaccard_join, language, pii, piece_bpe, quality, secrets,
                           substring_dedup, vector_codes, warc)
from meterflow.llm.text import ids_are_unique
from meterflow.operators.lookup import lookup
from meterflow.session import work_path
from meterflow.sources.tables import read_table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
MODEL_FILE = "piece_bpe_32k.model"


def listed(spans: str | Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def quality_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Measure every document and say whether the quality rules keep it."""
    docs = quality.measured(read_table(spark, tables, "documents", ["doc_id", "text"]))
    measures = {c: F.col(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines")}
    order = [rule.name for rule in quality.order_rules(docs, quality.prose_rules(F.col("text")))]
    rules = sorted(quality.prose_rules(F.col("text"), measures), key=lambda rule: order.index(rule.name))
    failed = F.lit(False)
    for rule in quality.length_rules(F.col("n_words"), F.col("n_repeat_words")):
        failed = failed | rule.rejects
    judged = quality.cascade(docs.withColumn("base_failed", failed), rules)
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", (~F.col("base_failed") & F.col("rejected_by").isNull()).alias("kept"),
                         "rejected_by")


def secret_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Find the secrets in every document."""
    found = secrets.find_secrets(read_table(spark, tables, "documents", ["doc_id", "text"]))

    def count(kind: str):
        return F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed("base_spans"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def _token_digests(docs: DataFrame, coded: Column) -> DataFrame:
    found = docs.select("doc_id", coded.alias("t"))
    return found.select("doc_id", F.size("t.ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("t.ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                        F.sha2("t.decoded", 256).alias("decoded_sha256"))


def byte_pair_tokens(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Encode every document by byte-level BPE, decode it again, and give digests of both.

    ``tokenizers`` is the folder of the rank file, by default the one in ``TOKENIZER_DIR``.
    """
    ranks = byte_bpe.read_ranks(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], RANK_FILE))
    docs = read_table(spark, tables, "documents", ["doc_id", "text"])
    return _token_digests(docs, byte_bpe.encode_and_decode(F.col("text"), ranks))


def sentence_pieces(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Encode every document by a SentencePiece model, decode it again, and give digests of both.

    ``tokenizers`` is the folder of the model, by default the one in ``TOKENIZER_DIR``.
    """
    model = piece_bpe.read_model(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], MODEL_FILE))
    docs = read_table(spark, tables, "documents", ["doc_id", "text"])
    return _token_digests(docs, piece_bpe.encode_and_decode(F.col("text"), model))


def vector_compression(spark: SparkSession, tables: str) -> DataFrame:
    """Compress every embedding to 16 bytes, with its error and that of all with the same label."""
    found = vector_codes.compressed(read_table(spark, tables, "embeddings", ["vec_id", "embedding", "label"]))
    path = work_path(spark, "vector-codes")
    found.rows.write.parquet(path)
    rows = spark.read.schema(found.rows.schema).parquet(path)
    errors = lookup(rows.groupBy(F.col("label").alias("same_label")).agg(F.sum("error").alias("label_error")))
    return rows.join(errors, F.col("label").eqNullSafe(F.col("same_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(found.digest()).alias("codebooks_sha256"))


def page_archive(spark: SparkSession, tables: str) -> DataFrame:
    """Archive every page below ``spark.checkpoint.dir``, read the archive and describe each record.

    Where page ids are missing or repeated, the payload's hash and a number tell the records apart.
    """
    pages = read_table(spark, tables, "pages", ["page_id", "url", "html"])
    pages = pages.withColumn("payload", F.coalesce("html", F.lit("")).cast("binary"))
    unique = ids_are_unique(pages.select(F.col("page_id").alias("doc_id")))
    if not unique:
        content = F.sha2("payload", 256)
        number = F.row_number().over(Window.partitionBy("page_id", content).orderBy("url"))
        pages = pages.withColumn("name", F.struct("page_id", content.alias("content"), number.alias("number")))
    pages = warc.with_revisits(pages, "page_id" if unique else "name", "payload")

    def urn(name: str) -> Column:
        if unique:
            return F.concat(F.lit("urn:page:"), name)
        parts = F.col(name)
        return F.when(parts.isNotNull(), F.concat_ws(
            ":", F.lit("urn:page"), F.coalesce(parts["page_id"].cast("string"), F.lit("")), parts["content"],
            parts["number"].cast("string")))

    path = work_path(spark, "page-archive")
    warc.write_archive(pages.select(
        urn("page_id" if unique else "name").alias("record_id"), F.col("url").alias("uri"), "payload",
        urn("refers_to").alias("refers_to")), path)
    records = warc.reassembled(warc.read_records(spark, path))

    def page(column: str):
        return F.regexp_extract(column, r"^urn:page:(-?\d+)(:|$)", 1).try_cast("long")

    found = records.select(
        "record_id", F.col("type").alias("record_type"), "whole", "digest", "refers_to",
        F.when(F.col("type") == "response", warc.payload(F.col("block"))).alias("payload"))
    sizes = found.select("record_id", "record_type", "whole", "digest", "refers_to",
                         F.octet_length("payload").cast("long").alias("payload_bytes"))
    originals = sizes.select(F.col("record_id").alias("refers_to"), F.col("payload_bytes").alias("original_bytes"))
    return sizes.join(originals, "refers_to", "left").select(
        page("record_id").alias("page_id"), F.coalesce("payload_bytes", "original_bytes").alias("payload_bytes"),
        F.col("digest").alias("payload_digest"), "record_type", page("refers_to").alias("refers_to"), "whole")


def language_guess(spark: SparkSession, tables: str) -> DataFrame:
    """Predict the language of every document, learning from four fifths of them."""
    docs = read_table(spark, tables, "documents", ["doc_id", "text", "lang"])
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = language.train(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), language.predict(F.col("text"), model).alias("guess")).select(
        "doc_id", "held_out", F.col("guess.lang").alias("lang_pred"), F.col("guess.score").alias("score"),
        F.col("guess.ambiguous").alias("ambiguous"))


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Find the benchmark items that occur in every document, word for word or with words one place off."""
    docs = read_table(spark, tables, "documents", ["doc_id", "text"])
    found = decontamination.contamination(docs, read_table(spark, tables, "benchmark", ["item_id", "text"]), near=1)
    n_hit = decontamination.covered(F.col("hits"))
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        (n_hit > 0).alias("contaminated"), F.array_join("near_ids", ",").alias("near_items"))


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Remove from every document the passages of 50 words and more that earlier documents have."""
    docs = read_table(spark, tables, "documents", ["doc_id", "text"])
    return substring_dedup.without_repeats(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"),
        F.size("factors").cast("long").alias("n_factors"))


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Group all documents that are near copies of each other."""
    return jaccard_join.near_duplicate_groups(read_table(spark, tables, "documents", ["doc_id", "text"]))


def personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Find the personal data in every document."""
    docs = read_table(spark, tables, "documents", ["doc_id", "text"])
    found = docs.select("doc_id", pii.find_personal_data(F.col("text"), pii.train()).alias("found"))

    def count(kind: str):
        return F.size(F.filter("found.base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, pii.KINDS[:4]), F.sha2(listed("found.base"), 256).alias("base_sha256"),
                        listed("found.spans").alias("spans"))
