import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run
from hazemart.files import Location
from hazemart.llm.queries import quality_scores, toxicity_scores
from tests.llm.corpus import documents, generate_text, split_words
from tests.llm.test_odd_input import CONFLICTING_COLUMNS, make_edge_case_documents
from tests.support import checks_in_flight, rows_of

QUESTION = generate_text(1000, 25)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame([(1, QUESTION)], "item_id long, text string").write.parquet(
        f"{path}/benchmark.parquet"
    )
    return str(path)


def test_applies_every_stage_and_keeps_clean_documents(spark, folder):
    clean_texts = [generate_text(n, 40) for n in range(8)] + [generate_text(8, 3000)]
    # The token is a dummy value, not a real credential.
    text_with_secret = f"{generate_text(9, 40)} token = madeup123"
    rejected_texts = [
        None,
        "too short",
        "spam " * 50,
        clean_texts[1],
        f"{clean_texts[8]} more",
        f"{generate_text(10, 30)} {QUESTION}",
    ]
    docs = documents(
        spark,
        [f"Home | About\n{text}" for text in clean_texts]
        + [text_with_secret, *rejected_texts],
    )
    docs.withColumn("n_chars", F.length("text").cast("long")).write.parquet(
        f"{folder}/documents.parquet"
    )

    mixed_df = run(spark, folder)
    expected = [*clean_texts, f"{generate_text(9, 40)} [REDACTED]"]
    assert mixed_df.columns == [*docs.columns, "n_chars", "epoch"]
    assert rows_of(mixed_df.filter("epoch = 0"), "doc_id", "text") == list(
        enumerate(expected)
    )
    assert all(
        row.n_chars == len(row.text) and expected[row.doc_id].startswith(row.text)
        for row in mixed_df.collect()
    )
    total_words = sum(len(split_words(row.text)) for row in mixed_df.collect())
    assert total_words == pytest.approx(
        1.5 * len(split_words(" ".join(expected))), abs=0.5
    )


def test_deletes_superseded_intermediate_results_and_keeps_input(
    spark, tables_dir, monkeypatch
):
    input_files, exists_by_stage = [], []

    def record_input_files(spark, docs, sf_dir):
        input_files.append(Location(spark, docs.inputFiles()[0]))
        exists_by_stage.append([file.exists() for file in input_files])
        return docs

    monkeypatch.setattr(
        "corpus_pipeline.STAGES", [("look_back", record_input_files)] * 4
    )
    result = run(spark, f"{tables_dir}/sf0.001")
    assert exists_by_stage[-1] == [True, False, False, True]
    assert rows_of(result) == rows_of(
        spark.read.parquet(f"{tables_dir}/sf0.001/documents.parquet")
    )


@pytest.fixture(scope="module")
def on_odd_rows(request, spark, folder):
    def check(name):
        stage = dict(STAGES)[name]
        docs = make_edge_case_documents(spark).withColumns(
            dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine"))
        )
        result = stage(spark, docs, folder)
        assert result.drop("epoch").dtypes == docs.dtypes
        assert {
            row[column]
            for row in result.drop("text").collect()
            for column in CONFLICTING_COLUMNS
        } == {"mine"}
        assert stage(spark, documents(spark, []), folder).collect() == []

    with checks_in_flight(request, check) as futures:
        yield futures


@pytest.mark.parametrize("name", dict(STAGES))
def test_stage_preserves_columns_of_edge_case_rows_and_handles_empty_input(
    on_odd_rows, name
):
    on_odd_rows[name].result()


@pytest.mark.parametrize(
    ("query", "label"), [(toxicity_scores, "toxic"), (quality_scores, "quality")]
)
def test_scores_are_independent_of_held_out_labels_language_and_source(
    spark, tables_dir, tmp_path, query, label
):
    source_dir = f"{tables_dir}/sf0.01"
    scores = query(spark, source_dir)
    labels = spark.read.parquet(f"{source_dir}/labels.parquet").join(
        scores.select("doc_id", "held_out"), "doc_id"
    )
    flipped_labels = labels.withColumn(
        label, F.when(F.col("held_out"), 1 - F.col(label)).otherwise(F.col(label))
    )
    flipped_labels.drop("held_out").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    docs.select("doc_id", "text").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert rows_of(query(spark, str(tmp_path))) == rows_of(scores)
