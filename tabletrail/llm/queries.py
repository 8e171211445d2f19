"""Each corpus operator applied to a whole input table.

Every function takes ``(spark, sf_dir)``, the folder of the Parquet tables, and returns a
DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletrail.llm import (
    chat, language, manifest, mixing, near_dedup, packing, pii, quality, search, secret_scan, token_counts, vectors, warc,
)
from tabletrail.llm.common import read_input
from tabletrail.session import new_work_dir

# Documents judged as too short or too repetitive whatever the other rules say.
_LEAST_WORDS, _MOST_REPEATED_PERCENT = 10, 20


def word_count(text: Column) -> Column:
    """Words of a text: runs of characters other than space and the controls 9 to 13; 0 for null."""
    trimmed = F.btrim(text, F.lit(" \t\n\x0b\f\r"))
    return F.when(F.length(trimmed) > 0, F.size(F.split(trimmed, r"[\x09-\x0D\x20]+"))).otherwise(F.lit(0)).cast("bigint")


def tokenizer_file() -> str:
    """The vocabulary that documents are packed with, in the folder ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every piece of every document goes when documents are packed into sequences of 2048 tokens."""
    return packing.pack_documents(read_input(spark, sf_dir, "documents"), tokenizer_file(), 2048)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Length, symbol and repetition counts of every document, and whether it passes the quality rules."""
    docs = quality.measured(read_input(spark, sf_dir, "documents").select("doc_id", "text", "lang"), lang="lang")
    m = F.col("measures")
    failed = (m["n_words"] < _LEAST_WORDS) | (100 * m["n_repeat_words"] > _MOST_REPEATED_PERCENT * m["n_words"])
    broken = quality.broken_rules(m)
    return docs.select(
        "doc_id", m["n_words"].alias("n_words"), m["word_chars"].alias("word_chars"), m["n_symbols"].alias("n_symbols"),
        m["n_dup_lines"].alias("n_dup_lines"), m["n_repeat_words"].alias("n_repeat_words"), failed.alias("base_failed"),
        (~failed & (F.size(broken) == 0)).alias("kept"), broken.alias("broken_rules"),
    )


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Render every conversation, read it back, and sum up its turns and the text to learn from."""
    messages = chat.fold_events(conversations, "conv_id", "turn", "role", "text")
    chats = chat.format_chats(messages).select(
        F.col("conversation").alias("conv_id"), chat.training_text(F.col("segments")).alias("formatted"),
        chat.learned_text(F.col("segments")).alias("learned"),
    )
    chats = chats.withColumn("turns", chat.read_turns(F.col("formatted")))
    written = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return chats.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(written, 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )


def mixed_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document a mix takes that weighs the sources 5, 2, 1 in turn."""
    docs = read_input(spark, sf_dir, "documents").select("doc_id", "source", word_count(F.col("text")).alias("words"))
    mix = mixing.mix_sources(docs, F.col("words"), weights=(5, 2, 1), max_repeat=3)
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def linked_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links, group and survivor of every embedding at a cosine of 0.95."""
    return vectors.near_vectors(read_input(spark, sf_dir, "embeddings"), "vec_id", "embedding", 0.95)


def documents_without_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its personal data replaced by surrogates.

    The key comes from the setting ``spark.tabletrail.surrogateKey``; set one that is kept
    secret, as the default only serves trial runs.
    """
    key = spark.conf.get("spark.tabletrail.surrogateKey", "trial")
    docs = read_input(spark, sf_dir, "documents").select("doc_id", "text")
    return pii.replace_personal_data(docs, key)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document; a third of the documents is held out from fitting."""
    docs = read_input(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 3 == 1
    dictionaries = language.fit_dictionaries(docs.where(~held_out))
    found = language.identify_languages(docs.select("doc_id", "text"), dictionaries)
    return found.select(
        "doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"),
        F.col("language.score").alias("score"), F.col("language.accepted").alias("accepted"),
    )


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group and survivor of every document among those that share 80 % of their two-word runs."""
    return near_dedup.near_duplicates(read_input(spark, sf_dir, "documents"), shingle_words=2, similarity=0.8)


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Credentials in every document: counts per kind, positions, and how many owners have them."""
    found = secret_scan.scan_secrets(read_input(spark, sf_dir, "documents"))
    base = F.filter("spans", lambda s: s["kind"] != "opaque")
    listed = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda s: s["live"])).cast("bigint").alias("n_live"),
    )


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page written to WARC archives and read back: payload, digest and record type."""
    folder = new_work_dir(spark, "llm-warc")
    warc.write_archives(read_input(spark, sf_dir, "pages"), folder)

    def summary(headers: Column, block: Column) -> dict[str, Column]:
        http = F.substring_index(block, "\r\n\r\n", 1)
        payload = F.substr(block, F.length(http) + 5)
        revisit = warc.header(headers, "WARC-Type") == "revisit"
        page = lambda name: F.regexp_extract(warc.header(headers, name), r"^<urn:page:(-?\d+)>$", 1).try_cast("bigint")
        declared = F.regexp_extract(warc.header(headers, "WARC-Payload-Digest"), "sha1:(.*)", 1)
        return {
            "page_id": page("WARC-Record-ID"),
            "payload_bytes": F.when(revisit, warc.header(http, "Content-Length").cast("bigint")).otherwise(
                F.octet_length(payload).cast("bigint")),
            "payload_digest": F.when(revisit, declared).otherwise(warc.payload_digest(payload)),
            "record_type": warc.header(headers, "WARC-Type"),
            "refers_to": page("WARC-Refers-To"),
        }

    return warc.read_archives(spark, folder, summary).drop("file", "offset")


def ranked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that best match the words of every benchmark item."""
    return search.rank_documents(read_input(spark, sf_dir, "documents"), read_input(spark, sf_dir, "benchmark"))


def dataset_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Leaf, proof and root of every document in a hash tree per source, and whether damage shows.

    The documents whose id has an even checksum are checked as a copy that lost its line
    breaks; the others as they are.
    """
    docs = read_input(spark, sf_dir, "documents")
    damaged = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0, F.translate("text", "\n", "")).otherwise(F.col("text"))
    leaf = lambda text: manifest.leaf_hash([*map(F.col, ("doc_id", "source", "lang", "n_chars")), text])
    leaves = docs.select("doc_id", "source", leaf(F.col("text")).alias("leaf"), leaf(damaged).alias("found"))
    return manifest.build_manifest(leaves, "doc_id", "source", "leaf", "found")


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than 512 tokens."""
    counts = token_counts.count_tokens(
        read_input(spark, sf_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > 512)
