import numpy as np
from pyspark.sql import functions as F

from fleetstream.llm.quality import GRADES, TEXT_FEATURES, features, fit, graded_documents, grades, only_good, train
from fleetstream.sources.tables import read_table


def test_held_out_documents_get_their_grade(spark, data_dir):
    docs = read_table(spark, f"{data_dir}/sf0.1", "documents")
    graded = grades(read_table(spark, f"{data_dir}/sf0.1", "labels"))
    held_out = F.col("doc_id") % 4 == 0
    model = train(docs, graded.where(~held_out))
    rows = graded_documents(docs.where(held_out), model).join(graded, "doc_id").collect()
    good = [r.keep for r in rows if r.grade == 2]
    poor = [r.keep for r in rows if r.grade == 1]
    assert np.mean(good) > 0.97 and np.mean(poor) < 0.12
    assert np.mean([r.expected_grade for r in rows if r.grade == 0]) < 1.2
    assert all(0 <= r.expected_grade <= GRADES - 1 and 0 <= r.good_probability <= 1 for r in rows)


def test_features_depend_on_the_text_alone():
    texts = ["One two, one TWO!".encode(), b"", b"two", "é one".encode()]
    together, starts = features(texts)
    for text, ids in zip(texts, np.split(together, starts[1:])):
        assert (features([text])[0] == ids).all()
    words = [set(ids[ids < TEXT_FEATURES]) for ids in np.split(together, starts[1:])]
    assert len(words[0]) == 4 and words[2] < words[0] and len(words[3] & words[0]) == 1 and not words[1]


def test_thresholds_stay_in_order_and_separate_grades():
    grade = np.arange(300) % 3
    model = fit(np.repeat(grade, 1), np.arange(300), grade)
    assert model.thresholds[0] < model.thresholds[1]
    assert model.weights[0] < model.thresholds[0] < model.weights[1] < model.thresholds[1] < model.weights[2]


def test_labels_with_nulls_and_repeats(spark):
    labels = spark.createDataFrame(
        [(1, 1, 0), (1, 0, 0), (2, 1, 1), (3, None, 0), (4, None, 1), (5, 1, None), (None, 1, 0)],
        "doc_id long, quality int, toxic int")
    assert {r.doc_id: r.grade for r in grades(labels).collect()} == {1: 1, 2: 0, 4: 0, 5: 2}


def test_odd_rows(odd_docs, no_docs, spark):
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(12)], "doc_id long, quality int, toxic int")
    model = train(odd_docs, grades(labels))
    rows = graded_documents(odd_docs, model).collect()
    assert len(rows) == odd_docs.count()
    kept = only_good(odd_docs, model)
    assert kept.columns == odd_docs.columns and kept.count() == sum(r.keep for r in rows)
    assert graded_documents(no_docs, model).count() == only_good(no_docs, model).count() == 0
    untrained = train(no_docs, grades(labels.where("false")))
    assert only_good(odd_docs, untrained).count() == odd_docs.count()
