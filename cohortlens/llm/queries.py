"""The text operators applied to stored tables; each function takes (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import alignment, contamination, ngram_filter, packing, quality, repeats, simhash, topk, toxicity, warc
from cohortlens.llm.common import in_share
from cohortlens.llm.tokens import vocabulary
from cohortlens.sources.tables import read_table

# Three kinds of sources: one that grows in weight during training, one that
# stays and one that fades. Their mean weights are 5, 2 and 1.
CURRICULUM = ((3.0, 4.0, 6.0, 7.0), (2.0, 2.0, 2.0, 2.0), (1.6, 1.2, 0.8, 0.4))
KEEP_QUALITY = 0.3


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors with the largest integer inner product, for every fiftieth vector."""
    vectors = read_table(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    whole = vectors.where(topk.finite(F.col("vector"))).select(
        "id", F.transform("vector", lambda x: F.floor(256 * x.cast("double")).cast("double")).alias("vector"))
    found = topk.exact_topk(whole.where("id % 50 = 0"), whole, k=5)
    return found.select("query_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("vec_id"), F.col("score").cast("long").alias("score"))


def _training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").where(~in_share(F.col("doc_id"), 5, 0))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document and its offending sentences; a fifth of the ids is held out of training."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity.fit_toxicity(docs, _training_labels(spark, data_dir))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", in_share(F.col("doc_id"), 5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "sentences")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; a fifth of the ids is held out of training."""
    docs = read_table(spark, data_dir, "documents")
    model = quality.fit_quality(docs, _training_labels(spark, data_dir))
    scored = quality.score_quality(docs, model, ["doc_id"])
    return scored.select("doc.doc_id", in_share(F.col("doc.doc_id"), 5, 0).alias("held_out"), "score",
                         (F.col("score") >= KEEP_QUALITY).cast("int").alias("predicted"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document; a seventh of the ids is held out of the counts."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_share(F.col("doc_id"), 7, 2)
    model = ngram_filter.fit_ngrams(docs.where(~held_out))
    return ngram_filter.score_ngrams(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What taking out all strings of 200 bytes that occur again leaves of every document."""
    return repeats.removal_report(read_table(spark, data_dir, "documents"), length=200)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and the smallest id among its near duplicates."""
    marks = simhash.stored(simhash.fingerprints(read_table(spark, data_dir, "documents"), shingle=3), "fingerprints")
    found = simhash.near_duplicates(marks, max_bits=3)
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id"))


def derived_web_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain-text conversion and metadata record of every web page, linked to its response."""
    return warc.derive(read_table(spark, data_dir, "pages"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that a document holds, with the share of its five-word shingles found."""
    return contamination.contained_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every tokenized document lies in training sequences of 2048 tokens."""
    pieces = packing.token_pieces(read_table(spark, data_dir, "documents"), vocabulary("word_bpe_49k.json"))
    placed = packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def aligned_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How a byte-level and a SentencePiece tokenizer cut every document, with a digest of the aligned groups."""
    found = alignment.align_tokenizers(read_table(spark, data_dir, "documents"), vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model"),
                                       describe=lambda groups: F.when(groups == "", "").otherwise(F.sha2(groups, 256)))
    return found.select(F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))
