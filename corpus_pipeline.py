"""Pretraining data pipeline: toxicity filtering, line and document deduplication, then sequence packing.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the corpus tables. All but
the last preserve the input columns, including extra columns of any name. Filtering and packing depend only on
``doc_id`` and ``text``, text is never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringload.functions.columns import column
from ringload.llm import lines, queries, simhash, toxicity
from ringload.llm.frames import Workspace, keep, read_table

# Both the similarity threshold for duplicate lines and the fraction of removed text that marks a duplicate document.
_SIMILARITY_THRESHOLD = 0.8


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out documents rejected by a toxicity classifier chain trained on the corpus labels.

    Rows are classified by text, so duplicate rows get the same result. Null and empty texts contain no toxic terms,
    and a text that scores exactly at the threshold is kept.
    """
    return toxicity.drop_toxic(docs, queries.fit_toxicity(spark, sf_dir))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that duplicate an earlier line, and drop documents that are mostly duplicate lines.

    A document that loses all its words, or over 80% of its characters, is a near-duplicate. It is dropped here because
    the remaining text no longer resembles the original. Null and empty texts are kept, duplicate rows keep the same
    lines, rows with a null id are ordered first, and ``n_chars``, if present, is updated to the new length.
    """
    removed_col, original_length_col = (
        f"_{max(docs.columns, key=len)}_{suffix}" for suffix in ("removed", "before")
    )
    deduped_df = lines.dedup_lines(
        docs.withColumn(original_length_col, F.length("text")),
        _SIMILARITY_THRESHOLD,
        removed_col=removed_col,
    )
    is_mostly_removed = ~F.col("text").rlike(r"\S") | (
        column(original_length_col) - F.length("text")
        > _SIMILARITY_THRESHOLD * column(original_length_col)
    )
    filtered_df = deduped_df.filter(
        (F.size(column(removed_col)) == 0) | ~is_mostly_removed
    ).drop(removed_col, original_length_col)
    return (
        filtered_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else filtered_df
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group (SimHash of 3-word shingles, Hamming distance <= 2).

    All texts with no words form one group. Duplicate rows are reduced to one, and a row with a null id is kept only
    if its group has no alternative.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences, returning one row per chunk with its token ids and position.

    Every row is packed, including duplicates and rows with a null id. Null or empty text yields only the EOS token.
    """
    return queries.pack_pieces(docs)


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("line_dedup", drop_repeated_lines),
    ("simhash_dedup", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory.

    Intermediate results are deleted; only the final one is retained.
    """
    docs = read_table(spark, sf_dir, "documents")
    with Workspace(spark) as results_workspace:
        for stage_number, (_, stage) in enumerate(STAGES, 1):
            with Workspace(spark) as stage_workspace:
                with stage_workspace.owning():
                    result_df = stage(spark, docs, sf_dir)
                previous_df, docs = docs, (
                    keep(result_df)
                    if stage_number == len(STAGES)
                    else results_workspace.save(result_df)
                )
            results_workspace.release(previous_df)
    return docs
