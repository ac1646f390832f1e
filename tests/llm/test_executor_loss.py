"""Check that operators return the same rows when shuffle output is lost and stages are retried. Inputs are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from ringload.llm.bpe import Vocabulary, _encode_distinct, encode_documents
from ringload.llm.frames import keep, get_tokenizer_path
from ringload.llm.language_model import score_documents
from ringload.llm.negatives import mine_hard_negatives
from ringload.llm.product_codes import compress_vectors
from tests.llm.samples import documents, generate_text
from tests.losses import losing_shuffle_output
from tests.support import assert_same_rows


def _sample_doc_ids(rows):
    return rows.sparkSession.range(0, 120, 10).select(F.col("id").alias("doc_id"))


def _encode_after_shuffle(rows):
    """Repartition the documents, then encode them.

    Encoding materialises its blocks before its own first shuffle, so only losing an upstream shuffle
    makes it re-read the input.
    """
    return encode_documents(
        rows.repartition(4),
        Vocabulary.read(get_tokenizer_path("byte_bpe_50k.tiktoken")),
    )


OPERATORS = {
    "encoding": _encode_after_shuffle,
    "scoring": lambda rows: score_documents(rows, _sample_doc_ids(rows)),
    "mining": lambda rows: mine_hard_negatives(
        rows, _sample_doc_ids(rows), id_col="doc_id"
    ),
    "compression": lambda rows: compress_vectors(
        rows, entries=8, rounds=1, id_col="doc_id"
    ).codes,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_recovers_from_lost_shuffle_output(spark, tmp_path, name):
    rng = random.Random(0)
    records = [
        (n, generate_text(rng, 30), [rng.gauss() for _ in range(8)], n % 3)
        for n in range(120)
    ]
    df = spark.sparkContext.parallelize(records, 3).toDF(
        "doc_id long, text string, embedding array<float>, label int"
    )
    with losing_shuffle_output(df, tmp_path) as (source_df, rows_read):
        actual = OPERATORS[name](source_df).toArrow()
    assert rows_read.value > len(records) and len(actual)
    assert_same_rows(OPERATORS[name](df), actual)


def test_encoding_recovers_from_lost_word_shuffle_output(spark, tmp_path, monkeypatch):
    rng = random.Random(0)
    vocabulary = Vocabulary.read(get_tokenizer_path("byte_bpe_50k.tiktoken"))
    df = documents(spark, [(n, generate_text(rng, 30)) for n in range(120)])
    reread_counts = []
    expected = encode_documents(df, vocabulary).toArrow()

    def encode_with_shuffle_loss(words_df, ranks):
        with losing_shuffle_output(words_df, tmp_path) as (source_df, rows_read):
            lexicon_df = keep(_encode_distinct(source_df, ranks))
        reread_counts.append(rows_read.value - words_df.count())
        return lexicon_df

    monkeypatch.setattr("ringload.llm.bpe._encode_distinct", encode_with_shuffle_loss)
    assert_same_rows(
        encode_documents(df, vocabulary, hot_words=20, block_bytes=1000), expected
    )
    assert reread_counts[0] > 0
