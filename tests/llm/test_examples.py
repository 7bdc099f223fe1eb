from hazemart.llm.examples import sample_labelled_texts
from tests.llm.corpus import documents, generate_text
from tests.support import rows_of


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, good int")


def test_deduplicates_examples_and_drops_invalid_labels(spark):
    docs = documents(spark, ["a", "a", None, "b", "c", "d"], [0, 1, 2, 3, 4, None])
    labels_df = labels(
        spark, [(0, 1), (0, 1), (1, 1), (2, 0), (3, None), (4, 7), (None, 1)]
    )
    assert rows_of(
        sample_labelled_texts(docs, labels_df, "good", 10), "text", "label"
    ) == [("", 0), ("a", 1)]


def test_respects_sample_limit_when_many_texts_share_a_labelled_id(spark):
    docs = documents(spark, [generate_text(n, 5) for n in range(300)], [7] * 300)
    labels_df = labels(spark, [(7, 1)])
    sample = rows_of(sample_labelled_texts(docs, labels_df, "good", 20), "text")
    assert len(sample) == 20 and sample == rows_of(
        sample_labelled_texts(docs.repartition(5), labels_df, "good", 20), "text"
    )
