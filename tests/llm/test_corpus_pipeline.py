"""Per-stage and end-to-end tests for the corpus pipeline."""

from collections import Counter

import corpus_pipeline
from curbflow.llm import plans
from curbflow.storage import stored
from tests.llm.support import replace_words, prose, with_extra_columns

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_data_dir(spark, folder, rows):
    """Write the input tables, labelling documents 0-19 as high quality and 100-119 as low quality."""
    labels = [(n, 1) for n in range(20)] + [(n, 0) for n in range(100, 120)]
    tables = {
        "documents": with_extra_columns(
            spark.createDataFrame(rows, DOCUMENT_SCHEMA), "size", "row", "overlap"
        ),
        "labels": spark.createDataFrame(labels, "doc_id long, quality int"),
        "benchmark": spark.createDataFrame(
            [(1, prose(-1, 12))], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean = [(n, prose(n + 2)) for n in range(48)]
    # Synthetic low-quality documents.
    low_quality = [(n, f"BUY{n}$$$ " * 90) for n in range(100, 120)] + [
        (120, None),
        (121, ""),
    ]
    duplicates = [(200, clean[0][1]), (201, replace_words(clean[1][1], 50)), clean[2]]
    contaminated = [(300, f"{prose(300, 108)} {prose(-1, 12)}")]
    rows = [
        (n, text, None, ["a", "b", None][n % 3], len(text or ""))
        for n, text in clean + low_quality + duplicates + contaminated
    ]
    data_dir = write_data_dir(spark, tmp_path, rows)

    docs_df = plans.read_table(spark, data_dir, "documents")
    stage_outputs = []
    input_columns = docs_df.columns
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_columns
        docs_df = stored(stage(spark, docs_df, data_dir))
        stage_outputs.append(docs_df.collect())
    filtered, deduplicated, decontaminated, mixed, sharded = (
        Counter(row.doc_id for row in output) for output in stage_outputs
    )

    assert filtered == Counter(n for n, _ in clean + duplicates + contaminated)
    assert deduplicated == Counter(n for n, _ in clean + contaminated)
    assert decontaminated == Counter(n for n, _ in clean)
    assert Counter(row.source for row in stage_outputs[3]) == {
        "a": 30,
        "b": 12,
        None: 6,
    }
    assert sharded == mixed
    assert len({(row.shard, row.slot) for row in stage_outputs[4]}) == 48


def test_pipeline_produces_forty_balanced_shards(spark, small_dir):
    shard_sizes = Counter(
        row.shard for row in corpus_pipeline.run(spark, small_dir).collect()
    )
    assert sorted(shard_sizes) == list(range(40))
    assert max(shard_sizes.values()) - min(shard_sizes.values()) <= 1


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_data_dir(spark, tmp_path, [])).count() == 0
