"""The package's jobs over a folder of tables, each returning its whole result as a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placekit.llm import (
    embedding_links,
    host_quality,
    language,
    packing,
    phrases,
    repeats,
    secrets,
    simhash,
    spelling,
    token_files,
    token_totals,
    url_filter,
    word_bpe,
)
from placekit.llm.byte_bpe import byte_bpe, tokenizer_file
from placekit.sources.versioned import new_run_folder

#: The id that ends a document in token files and sequences.
END_ID = 2


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def host_quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the quality rules, by their own form and by their host's record."""
    return host_quality.judge_documents(spark, _table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "symbols_failed", "lines_failed", "host_rate",
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of documents by 3-word SimHash fingerprints within 3 bits."""
    groups = simhash.near_duplicates(spark, _table(spark, folder, "documents"), words_per_shingle=3, radius=3)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids to packed files and list them as read back from there."""
    target = new_run_folder(spark, "token-files")
    files = token_files.write_token_files(
        spark, _table(spark, folder, "documents"), target, tokenizer_file(), end_id=END_ID
    )
    return token_files.read_documents(spark, files)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in training sequences of 1024 tokens."""
    return pack_documents(spark, _table(spark, folder, "documents"))


def pack_documents(spark: SparkSession, docs: DataFrame, capacity: int = 1024) -> DataFrame:
    """Pack documents into sequences and give each piece a checksum in place of its ids."""
    pieces = packing.token_pieces(docs, tokenizer_file(), END_ID, capacity)
    return packing.pack(spark, pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity)


def token_totals_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer version, kept as committed changes.

    Estimates from the texts' lengths are committed at once, so that totals exist while the texts are
    still being encoded. The exact counts then replace them.
    """
    content = tokenizer_file()
    version = token_totals.tokenizer_version("byte_bpe_50k", content)
    totals = token_totals.TokenTotals(spark, new_run_folder(spark, "token-totals"))
    docs = _table(spark, folder, "documents")
    estimates = token_totals.estimated_counts(docs)
    totals.commit("estimates", inserted=estimates)
    totals.commit("exact", inserted=token_totals.token_counts(docs, content, version), deleted=estimates)
    return totals.totals()


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and the rule that says so."""
    rules = spark.sql(
        """
        SELECT * FROM VALUES
          ('com', '/', 'allow'),
          ('example.com', '/en/', 'block'),
          ('www.example.com', '/en/', 'allow'),
          ('net', '/es/', 'block'),
          ('net', '/fr/', 'block')
        AS rules(host, path, verdict)
        """
    )
    return url_filter.judge_urls(spark, _table(spark, folder, "pages"), rules)


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings that share a label and a cosine of 0.93 or more."""
    return embedding_links.embedding_groups(spark, _table(spark, folder, "embeddings"), cosine=0.93)


def word_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's ids under the word-level BPE vocabulary and of their decoding."""
    return word_bpe.encoded_documents(_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))


def fitted_languages(spark: SparkSession, labelled: DataFrame) -> language.LanguageModel:
    """A language model over the public byte-level vocabulary, learned from labelled documents."""
    tokens = byte_bpe(tokenizer_file()).tokens()
    return language.fit(spark, labelled.select("text", "lang", "doc_id"), language.vocabulary_pieces(tokens))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language by its text, learned from four fifths of the labelled documents."""
    docs = _table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    docs = docs.withColumn("held_out", held_out)
    model = fitted_languages(spark, docs.where(~F.col("held_out")))
    return language.predict(docs, model, keep=("doc_id", "held_out"))


def passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes or more that repeat."""
    cleaned = repeats.remove_repeats(spark, _table(spark, folder, "documents"), length=200)
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Every longer word of all documents with the frequent word that it may be a misspelling of."""
    return spelling.group_variants(spark, spelling.count_words(_table(spark, folder, "documents")))


def leaked_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Passwords, tokens and keys in every document, as counts and as positions in the text."""
    ledger = secrets.SecretLedger(spark, new_run_folder(spark, "secret-ledger"))
    found = ledger.scan("first_load", _table(spark, folder, "documents"))
    kinds = [rule.kind for rule in (secrets.ASSIGNED, secrets.ACCESS_KEY, secrets.HEX_DIGITS)]
    counts = [F.expr(f"CAST(size(filter(findings, f -> f.kind = '{kind}')) AS LONG) AS n_{kind}") for kind in kinds]
    return found.select(
        "doc_id", *counts, F.sha2(secrets.span_list("findings", kinds), 256).alias("base_sha256"),
        secrets.span_list("findings").alias("spans"),
    )


def common_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose words attract each other most."""
    return phrases.collocations(spark, _table(spark, folder, "documents"))
