"""From raw documents to packed training sequences.

``run`` applies the stages in turn. Each takes the documents that the one before kept,
written as Parquet, and all but the last return the columns they got.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletrail.llm import language, mixing, near_dedup, packing, secret_scan
from tabletrail.llm.common import read_input, stored
from tabletrail.llm.queries import tokenizer_file, word_count


def _keyed(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a key, and the key's name, which no other column has.

    The key is the id with a hash of the text, as an id may stand for several texts.
    """
    key = max(docs.columns, key=len) + "_key"
    return docs.withColumn(key, F.struct("doc_id", F.xxhash64("text").alias("text_hash"))), key


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be told and set ``lang`` to the one found.

    Each half of the documents is judged with dictionaries fitted on the other, as a text
    always compresses well after itself. Where the other half has no text with a document's
    label, the label stays. Null texts and those without a letter go; repeated rows are
    judged alike; other columns stay as they are, whatever their names.
    """
    half = F.pmod(F.xxhash64("text"), F.lit(2))

    def judged(part: int) -> DataFrame:
        dictionaries = language.fit_dictionaries(docs.where(half != part))
        rows = docs.where(half == part).select("text", F.struct(*docs.columns).alias("doc"))
        found = language.identify_languages(rows, dictionaries)
        given = F.col("doc.lang")
        alone = given.isNotNull() & ~given.isin(*dictionaries) & F.col("text").rlike(r"\p{L}")
        lang = F.when(alone, given).otherwise(F.col("language.lang"))
        kept = found.where(F.col("language.accepted") | alone)
        return kept.select([lang.alias(c) if c == "lang" else F.col("doc")[c].alias(c) for c in docs.columns])

    return judged(0).unionByName(judged(1))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word runs.

    Of repeated rows one stays. Null and empty texts are alike with nothing but their own
    repeats.
    """
    keyed, key = _keyed(docs)
    groups = near_dedup.near_duplicates(keyed, id=key, shingle_words=5, similarity=0.8)
    kept = stored(groups.where("kept").groupBy(key).agg(F.count(F.lit(1)).alias("n")), "pipeline-kept")
    single = keyed.join(kept.where("n = 1").select(key), key, "left_semi")
    repeated = keyed.join(kept.where("n > 1").select(key), key, "left_semi").dropDuplicates([key])
    return single.union(repeated).select(docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace live-looking credentials in the texts; widely copied examples stay.

    All rows stay, repeated ones too. Null texts stay null.
    """
    keyed, key = _keyed(docs)
    found, live = secret_scan.scan_secrets(keyed, id=key), f"{key}_live"
    spans = found.select(key, F.filter("spans", lambda s: s["live"]).alias(live)).where(F.size(live) > 0)
    joined = keyed.join(spans.dropDuplicates([key]), key, "left")
    text = F.when(F.col(live).isNotNull(), secret_scan.redact(F.col("text"), F.col(live))).otherwise(F.col("text"))
    return joined.select([text.alias("text") if c == "text" else F.col(c) for c in docs.columns])


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their target weights.

    A null source is a source of its own. Texts without a word have no size, so they may go.
    """
    keyed, key = _keyed(docs)
    mix = mixing.mix_sources(keyed, word_count(F.col("text")), id=key, weights=(5, 2, 1), max_repeat=3)
    times = f"{key}_times"
    copies = mix.where("copies > 0").groupBy(key).agg(F.max("copies").alias(times))
    taken = keyed.join(copies, key).withColumn(f"{key}_copy", F.explode(F.sequence(F.lit(1), times)))
    return taken.select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document's tokens in training sequences."""
    return packing.pack_documents(docs, tokenizer_file(), 2048)


STAGES = [
    ("language", known_languages),
    ("near_duplicates", without_near_duplicates),
    ("secrets", without_secrets),
    ("mix", mixed),
    ("pack", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder."""
    docs = read_input(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
