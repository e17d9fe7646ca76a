"""From raw documents to training sequences.

Five stages, each reading what the one before it has written: documents in no known language go,
then those of low quality, then all but one of each group of near-duplicates; passages that repeat
are cut out of the texts, and what is left is packed into sequences of tokens.

Any column but ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars`` is passed on as it is, whatever its name. A null
or empty text has no language, so its document goes in the first stage. An empty table passes all
stages and gives no sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placekit.llm import host_quality, jobs, language, repeats, simhash
from placekit.llm.storage import stored

#: A document's most probable language must have at least this share of the probability.
LEAST_SCORE = 0.5


def _with_whole(docs: DataFrame) -> DataFrame:
    """The documents with all their columns in one more, so that no added column can clash."""
    return docs.select("doc_id", "text", "source", "lang", F.struct("*").alias("document"))


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text is in one of the languages that the labelled ones teach."""
    model = jobs.fitted_languages(spark, docs)
    found = language.predict(_with_whole(docs), model, keep=("document",))
    return found.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= LEAST_SCORE)).select("document.*")


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules themselves and whose host does too."""
    judged = host_quality.judge_documents(spark, _with_whole(docs), keep=("document",))
    return judged.where("kept").select("document.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of every near-duplicate group; repeated rows count once.

    Ids may be null or shared by different texts, so a document is known by its id and its text.
    """
    docs = docs.select(F.xxhash64("text").alias("print"), F.struct("*").alias("document"))
    doc_id = F.col("document.doc_id")
    # A null id comes last: it stands for a group only where there is no other.
    key = F.struct(doc_id.isNull().alias("unnamed"), doc_id.alias("id"), "print").alias("key")
    texts = docs.select(key, F.col("document.text").alias("text"))
    groups = simhash.near_duplicates(spark, texts, "key", words_per_shingle=3, radius=3)
    first = groups.where(F.col("key") == F.col("component_id")).select("key.id", F.col("key.print").alias("of")).distinct()
    kept = docs.join(first, doc_id.eqNullSafe(F.col("id")) & (F.col("print") == F.col("of")), "left_semi")
    return kept.withColumn("id", doc_id).dropDuplicates(["id", "print"]).select("document.*")


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that occur elsewhere too; those with no text left go."""
    others = [c for c in docs.columns if c not in ("doc_id", "text", "n_chars")]
    cleaned = repeats.remove_repeats(
        spark, docs.select("doc_id", "text", F.struct(*others).alias("others")), length=200, keep=("others",), whole_characters=True
    )
    cleaned = cleaned.select("doc_id", "others.*", F.col("kept").cast("string").alias("text"))
    return cleaned.where(F.trim("text") != "").withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 1024 tokens."""
    return jobs.pack_documents(spark, docs)


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near duplicates", one_of_each_group),
    ("repeated passages", without_repeats),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
