import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

import corpus_pipeline
from ringload.sources.scratch import get_scratch_dir
from tests.llm.samples import make_edge_case_rows, generate_text

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)


def write_corpus(data_dir, rows, labels):
    records = [
        {"doc_id": doc_id, "text": text, "n_chars": None if text is None else len(text)}
        for doc_id, text in rows
    ]
    pq.write_table(
        pa.Table.from_pylist(records, SCHEMA), data_dir / "documents.parquet"
    )
    columns = {"doc_id": list(labels), "toxic": list(labels.values())}
    pq.write_table(
        pa.table(columns, pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})),
        data_dir / "labels.parquet",
    )
    return str(data_dir)


def test_each_stage_filters_expected_content(spark, tmp_path):
    rng = random.Random(1)
    clean = {
        n: f"{generate_text(rng, 60)}\n{generate_text(rng, 60)}"
        for n in range(100, 300)
    }
    # Synthetic toxic documents.
    toxic = {
        n: f"{generate_text(rng, 50)} you stupid idiot {generate_text(rng, 50)}"
        for n in range(300, 340)
    }
    duplicates = {
        400: f"{generate_text(rng, 40)}\n{clean[100].splitlines()[0]}",
        401: clean[101],
    }
    # A near-duplicate of a multi-line document with one line replaced.
    clean[99] = "\n".join(generate_text(rng, 30) for _ in range(12))
    duplicates[403] = clean[99].replace(
        clean[99].splitlines()[5], generate_text(rng, 30)
    )
    # Same words with different line breaks: no line matches, but the fingerprint does.
    rewrapped = {402: clean[102].replace("\n", " ")}
    rows = [*make_edge_case_rows(), *(clean | toxic | duplicates | rewrapped).items()]
    data_dir = write_corpus(
        tmp_path, rows, {n: int(n in toxic) for n in range(100, 340, 2)} | {0: None}
    )

    extra_cols = dict.fromkeys(
        ["toxicity", "removed_lines", "fingerprint", "row", "ids", "a.b"],
        F.lit("extra"),
    )
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet").withColumns(
        extra_cols
    )
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, data_dir).write.parquet(f"{data_dir}/{name}")
        docs_df = spark.read.parquet(f"{data_dir}/{name}")
        assert (
            docs_df.columns == [*SCHEMA.names, *extra_cols]
            and docs_df.first()[5:] == ("extra",) * 6
        )
        stage_outputs.append(
            dict(
                docs_df.filter(F.col("doc_id").between(99, 999))
                .select("doc_id", "text")
                .collect()
            )
        )

    trimmed = {400: duplicates[400].splitlines()[0]}
    assert stage_outputs == [
        clean | duplicates | rewrapped,
        clean | trimmed | rewrapped,
        clean | trimmed,
    ]
    assert docs_df.filter(F.col("n_chars") != F.length("text")).isEmpty()
    scratch_dir = Path(str(get_scratch_dir(spark)).removeprefix("file:"))
    paths_before = set(scratch_dir.iterdir())
    first_chunks_df = corpus_pipeline.run(spark, data_dir).filter("start = 0")
    assert len(set(scratch_dir.iterdir()) - paths_before) == 1
    assert sorted(map(str, first_chunks_df.select("doc_id").collect())) == sorted(
        map(str, docs_df.select("doc_id").collect())
    )


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [], {})).count() == 0
