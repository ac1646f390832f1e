"""Queries that run the operators on a corpus directory with production parameters.

Each query takes a Spark session and the directory, which contains ``<table>.parquet``.
"""

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringload.llm import (
    bpe,
    chat,
    forest,
    language_model,
    licenses,
    lines,
    negatives,
    neighbours,
    packing,
    product_codes,
    quality,
    simhash,
    toxicity,
)
from ringload.llm.frames import (
    Workspace,
    null_safe_id_key,
    read_table,
    get_tokenizer_path,
)
from ringload.operators.lookup import join_lookup_tables


def find_nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product, at 0.9 recall, for each vector whose id is divisible by 20."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    with Workspace(spark) as workspace:
        with workspace.owning():
            graph = neighbours.build_graph(embeddings)
        # Recall is estimated from 200 queries, so the target includes a safety margin.
        return neighbours.search(
            graph, embeddings.filter(F.col("vec_id") % 20 == 0), k=20, min_recall=0.92
        )


def fit_toxicity(
    spark: SparkSession, data_dir: str, max_rows: int = 30_000
) -> toxicity.ToxicityChain:
    """Train a classifier chain (derived categories, then ``toxic``) on at most ``max_rows`` labelled documents."""
    labels = (
        spark.read.parquet(f"{data_dir}/labels.parquet")
        .select("doc_id", "toxic")
        .dropna()
    )
    sample = toxicity.labelled_sample(
        read_table(spark, data_dir, "documents"), labels, max_rows
    )
    return toxicity.fit_chain(sample, ["toxic"], max_rows, derive=True)


def rate_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's per-category probabilities and whether it is rejected as toxic."""
    classified = toxicity.classify(
        read_table(spark, data_dir, "documents"), fit_toxicity(spark, data_dir)
    )
    probability_cols = [
        F.col("toxicity")[name].alias(f"p_{name}")
        for name in (*toxicity.DERIVED_CATEGORIES, "toxic")
    ]
    return classified.select("doc_id", *probability_cols, "toxicity.rejected")


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash over 3-word shingles and its connected component at Hamming distance <= 2."""
    groups = simhash.simhash_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=2
    )
    return groups.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def audit_transcripts(turns: DataFrame) -> DataFrame:
    """Format text turns, parse them back, and return digests of each conversation's turns and loss text.

    Formatting distributes a conversation across tasks, but SQL can only hash a single value. This audit therefore
    aggregates each conversation's text into one row, which must be under 2 GB and fit in task memory several times over.
    """
    conversations = (
        _parse_formatted_segments(turns)
        .groupBy("conv_id")
        .agg(
            F.sum("n_turns").alias("n_turns"),
            F.sort_array(F.collect_list(F.struct("segment", "turns", "loss"))).alias(
                "parts"
            ),
            F.sum("formatted_chars").alias("formatted_chars"),
        )
    )
    return conversations.select(
        "conv_id",
        "n_turns",
        F.sha2(F.array_join("parts.turns", ""), 256).alias("turns_sha256"),
        F.length(F.array_join("parts.loss", "")).cast("long").alias("loss_chars"),
        F.sha2(F.array_join("parts.loss", ""), 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _parse_formatted_segments(turns: DataFrame) -> DataFrame:
    """Return the parsed turns, loss text, and turn and character counts of each formatted segment."""
    segments = chat.format_conversations(
        turns.withColumn("parts", chat.text_parts(F.col("text")))
    )
    parsed_turns = chat.parse_turns(F.col("text"))
    rendered = F.transform(
        parsed_turns,
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return segments.select(
        "conv_id",
        "segment",
        F.array_join(rendered, "").alias("turns"),
        chat.extract_loss_text(F.col("text"), F.col("loss_spans")).alias("loss"),
        F.size(parsed_turns).alias("n_turns"),
        F.length("text").alias("formatted_chars"),
    )


def remove_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that share at least 80% of their words with an earlier line, and report their line numbers."""
    deduplicated = lines.dedup_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), threshold=0.8
    )
    return deduplicated.withColumn("n_removed", F.size("removed_lines").cast("long"))


def pack_pieces(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into 1024-token sequences and return each piece's position, token ids and checksum."""
    sequences = packing.pack_documents(
        documents, get_tokenizer_path("byte_bpe_50k.json", tokenizer_dir), capacity=1024
    )
    return packing.list_pieces(sequences).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def pack_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the layout of all documents in training sequences, with a checksum instead of each piece's token ids."""
    return pack_pieces(read_table(spark, data_dir, "documents")).drop("ids")


def label_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact license match positions and labels, all matched labels, and best match score."""
    scanned = licenses.scan_licenses(read_table(spark, data_dir, "documents"))
    exact_matches = F.filter("spans", lambda span: span["exact"])
    return scanned.select(
        "doc_id",
        "n_words",
        F.size(exact_matches).cast("long").alias("n_base"),
        F.array_min(exact_matches["first_word"]).alias("first_word"),
        F.array_max(exact_matches["first_word"]).alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct(exact_matches["label"])), ",").alias(
            "base_labels"
        ),
        F.array_join(F.sort_array(F.array_distinct("spans.label")), ",").alias(
            "labels"
        ),
        F.coalesce(F.array_max("spans.similarity"), F.lit(0.0)).alias("score"),
    )


def link_close_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links and connected component among same-label vectors with cosine similarity >= 0.98."""
    return forest.link_near_duplicates(
        spark.read.parquet(f"{data_dir}/embeddings.parquet"), 0.98, group_col="label"
    )


def round_trip_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of its token ids and decoded bytes."""

    @F.arrow_udf("string")
    def hash_token_ids(ids: pa.Array) -> pa.Array:
        return pa.array(
            [
                hashlib.sha256(row.values.to_numpy().astype("<u4")).hexdigest()
                for row in ids
            ],
            pa.string(),
        )

    vocabulary = bpe.Vocabulary.read(get_tokenizer_path("byte_bpe_50k.tiktoken"))
    encoded = bpe.encode_documents(read_table(spark, data_dir, "documents"), vocabulary)
    return bpe.decode_documents(encoded, vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        hash_token_ids("ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def score_against_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document as its loss under a high-quality bigram model minus its loss under a full-corpus one."""
    high_quality_labels = spark.read.parquet(f"{data_dir}/labels.parquet").filter(
        F.col("quality") == 1
    )
    return language_model.score_documents(
        read_table(spark, data_dir, "documents"), high_quality_labels
    )


def judge_repetition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repeat counts, and whether it passes the quality rules.

    ``base_failed`` covers the two word-count rules. ``kept`` additionally requires the repeated characters and the
    longest repeat to be within their limits.
    """
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    word_count_rules = F.lit([quality.TOO_SHORT, quality.REPEATED_WORDS])
    count_fields = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return quality.assess_quality(documents).select(
        "doc_id",
        *(f"quality.{name}" for name in count_fields),
        F.arrays_overlap("quality.failed", word_count_rules).alias("base_failed"),
        *(f"quality.{name}" for name in ("kept", "repeat_chars", "longest_repeat")),
    )


def mine_negatives(embeddings: DataFrame) -> DataFrame:
    """Mine five positives, each with its five hardest negatives, for every row whose id is divisible by 100."""
    return negatives.mine_hard_negatives(
        embeddings, embeddings.filter(F.col("vec_id") % 100 == 0)
    )


def compress_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's 4-byte code in hex, its quantization error, its label's total error and a codebook digest."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    codes, codebooks, _ = product_codes.compress_vectors(
        embeddings, parts=4, entries=256, rounds=4, carried=["label"]
    )
    labelled = codes.withColumn("label", F.col("carried.label")).withColumn(
        "label", null_safe_id_key("label")
    )
    label_errors = labelled.groupBy("label").agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(
        ",".join(map(str, codebooks.ravel().tolist())).encode()
    ).hexdigest()
    return join_lookup_tables(labelled, {"label": label_errors}, row_bytes=32).select(
        "vec_id",
        F.array_join(
            F.transform("code", lambda index: F.lower(F.lpad(F.hex(index), 2, "0"))), ""
        ).alias("code"),
        "error",
        "label_error",
        F.lit(digest).alias("codebooks_sha256"),
    )
