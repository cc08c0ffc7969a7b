import pyarrow.parquet as pq

import corpus_pipeline
from slowfleet.llm.token_files import read_token_files
from slowfleet.scaling.staging import stage
from tests.llm.corpus import documents, generate_text
from tests.support import create_arrow_table, collect_sorted_rows

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string, score string, copy_no string, row string"


def write_corpus(folder, texts: dict, labels: list, benchmark_items: list) -> str:
    rows = [
        (doc_id, text, (None, "web")[i % 2], "x", "y", None)
        for i, (doc_id, text) in enumerate(texts.items())
    ]
    pq.write_table(
        create_arrow_table(DOCUMENTS_SCHEMA, rows + rows[-1:]),
        folder / "documents.parquet",
    )
    pq.write_table(
        create_arrow_table("doc_id bigint, toxic int", labels),
        folder / "labels.parquet",
    )
    pq.write_table(
        create_arrow_table("item_id bigint, text string", benchmark_items),
        folder / "benchmark.parquet",
    )
    return str(folder)


def generate_labelled_texts() -> tuple[dict, list]:
    """Return texts and their toxicity labels. Every fifth text ends in a synthetic insult."""
    texts = {
        doc_id: generate_text(doc_id, 60) + " you idiot" * (doc_id % 5 == 0)
        for doc_id in range(100)
    }
    return texts, [(doc_id, int(doc_id % 5 == 0)) for doc_id in texts]


def test_each_stage_produces_expected_rows(spark, tmp_path):
    texts, labels = generate_labelled_texts()
    benchmark_text = generate_text(500, 20)
    long_text = generate_text(501, 20_000)
    texts |= {
        101: long_text,
        102: f"{long_text} more",
        103: f"{generate_text(502, 40)} {benchmark_text}",
        104: None,
        106: "",
        None: generate_text(503, 60),
    }
    input_dir = write_corpus(tmp_path, texts, labels, [(1, benchmark_text)])

    stage_dfs = [spark.read.parquet(f"{input_dir}/documents.parquet")]
    for _, stage_fn in corpus_pipeline.STAGES:
        stage_dfs.append(stage(stage_fn(spark, stage_dfs[-1], input_dir)))
    (
        input_ids,
        non_toxic_ids,
        deduplicated_ids,
        decontaminated_ids,
        mixed_ids,
        encoded_ids,
    ) = ([row[0] for row in collect_sorted_rows(df, "doc_id")] for df in stage_dfs)
    assert set(input_ids) - set(non_toxic_ids) == set(range(0, 100, 5))
    assert set(non_toxic_ids) - set(deduplicated_ids) == {102, 106} and len(
        deduplicated_ids
    ) == len(set(deduplicated_ids))
    assert set(deduplicated_ids) - set(decontaminated_ids) == {103}
    assert set(mixed_ids) < set(decontaminated_ids) and len(mixed_ids) > len(
        set(mixed_ids)
    )
    assert encoded_ids == mixed_ids
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])


def test_toxicity_stage_filters_new_batch_that_reuses_labelled_ids(spark, tmp_path):
    input_dir = write_corpus(tmp_path, *generate_labelled_texts(), [])
    batch_df = documents(
        spark,
        [
            (5, generate_text(600, 60)),
            (10, generate_text(601, 60)),
            (999, f"{generate_text(602, 60)} you idiot"),
        ],
    )
    assert collect_sorted_rows(
        corpus_pipeline.filter_toxicity(spark, batch_df, input_dir), "doc_id"
    ) == [(5,), (10,)]


def test_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_corpus(tmp_path, {}, [], []), str(tmp_path / "tokens")
        ).collect()
        == []
    )
    assert read_token_files(spark, str(tmp_path / "tokens")).collect() == []
