"""One job per operator over a folder of tables: functions of ``(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logsmith.llm import bpe, fingerprints, mixing, near, placement, private, quality, repeats, rules, search, toxicity, vectors, whitening
from logsmith.sources.tables import read_table

SHARDS = tuple(f"shard-{n:03d}" for n in range(64))
GOOD_FROM = 0.3
TOXIC_FROM = 0.5


def vocabulary_path(folder: str | None = None) -> str:
    """The byte-level vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes of each document, with its source's size and target."""
    taken = mixing.mix(read_table(spark, tables_dir, "documents"))
    return taken.select("row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def shard_placement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of each document."""
    placed = placement.place(read_table(spark, tables_dir, "documents"), SHARDS)
    return placed.select("row.doc_id", "slot", "shard")


def token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and digest of each document's token ids, and the digest of the bytes decoded from them."""
    encoded = bpe.encode(read_table(spark, tables_dir, "documents"), bpe.read_ranks(vocabulary_path()))
    return encoded.select(
        "row.doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _held_out(doc_id: Column) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def _train_labels(spark: SparkSession, tables_dir: str, column: str) -> DataFrame:
    labels = read_table(spark, tables_dir, "labels").where(~_held_out(F.col("doc_id")))
    return labels.select("doc_id", F.col(column).alias("label"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels of four fifths of them."""
    docs = read_table(spark, tables_dir, "documents")
    scored = quality.score(docs, quality.train(docs, _train_labels(spark, tables_dir, "quality")))
    return scored.select("row.doc_id", _held_out(F.col("row.doc_id")).alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, with entries learned from the labels of four fifths of them."""
    docs = read_table(spark, tables_dir, "documents")
    scored = toxicity.score(docs, toxicity.train(docs, _train_labels(spark, tables_dir, "toxic")))
    return scored.select("row.doc_id", _held_out(F.col("row.doc_id")).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of 0.95 or more."""
    return vectors.near_vectors(read_table(spark, tables_dir, "embeddings"))


def near_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 % or more of their four-word shingles."""
    found = near.near_duplicates(read_table(spark, tables_dir, "documents"), size=4, percent=85)
    return found.select("doc_id", "n_shingles", "component_id")


def unrepeated_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the 400-byte passages that occur more than once."""
    cut = repeats.without_repeats(read_table(spark, tables_dir, "documents"))
    bounds = F.col("removed")
    lengths = F.transform(bounds, lambda at, i: F.when(i % 2 == 0, -at).otherwise(at))
    return cut.select(
        "row.doc_id",
        "n_bytes",
        F.aggregate(lengths, F.lit(0).cast("long"), lambda total, x: total + x).alias("n_removed"),
        (F.size(bounds) / 2).cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds personal data, and how much of each known kind."""
    found = private.personal_spans(read_table(spark, tables_dir, "documents"))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("row.doc_id", *map(count, ("email", "ip", "card", "phone")), F.sha2(joined("known"), 256).alias("base_sha256"), joined("spans").alias("spans"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of each document and of an edited version, and how alike both and the next document are."""
    found = fingerprints.compare_with_edit_and_next(read_table(spark, tables_dir, "documents"))
    return found.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        fingerprints.as_string(F.col("print")).alias("fingerprint"), fingerprints.as_string(F.col("edited_print")).alias("edited_fingerprint"),
        "near_edited", "near_next",
    )


def ranked_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best, to find items that leaked into the corpus."""
    return search.search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each embedding's whitened coordinates on the eight leading principal components, a row for each."""
    vectors_ = read_table(spark, tables_dir, "embeddings")
    model = whitening.fit(vectors_)
    rows = whitening.whiten(vectors_, model).select("row.vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    shares = (model.variances / model.total_variance).tolist() if model and model.total_variance else [None] * 8
    return rows.select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n if model else 0).cast("long").alias("n"), "deviation", "whitened",
        F.get(F.array(*map(F.lit, shares)).cast("array<double>"), F.col("place")).alias("explained"),
        F.lit(whitening.identity_error(vectors_, model) if model else None).cast("double").alias("identity_error"),
    )


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents pass the quality rules, with the counts that the basic rules use."""
    judged = rules.judge(read_table(spark, tables_dir, "documents"))
    basic = F.array(*[F.lit(rule.name) for rule in rules.RULES[:2]])
    return judged.select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        F.arrays_overlap("failed", basic).alias("base_failed"), "kept", "failed",
    )
