import random

from clickpulse.llm import grade_model as G


def made_up_documents(seed):
    """Texts of random words: some with rude words, some shouted, the rest good."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    rows = []
    for i in range(600):
        words = rng.choices(vocabulary, k=rng.randrange(30, 80))
        grade = rng.choice([0, 1, 2, 2, 2])
        if grade == 0:
            for _ in range(3):
                words[rng.randrange(len(words))] = rng.choice(["rude", "nasty", "vile"])
        if grade == 1:
            words = [w.upper() + "!!" for w in words]
        rows.append((seed * 1000 + i, " ".join(words), grade))
    return rows


def test_held_out_grades(spark, nothing):
    columns = "doc_id bigint, text string, grade int"
    train, test = (spark.createDataFrame(made_up_documents(seed), columns) for seed in (1, 2))
    odd = spark.createDataFrame([(None, "a", 1), (1, None, 1), (5, "b", None)], columns)
    model = G.train(train.union(odd), train.union(odd))
    assert (model.thresholds[1:] > model.thresholds[:-1]).all()
    truth = {r.doc_id: r.grade for r in test.collect()}
    found = G.grade_documents(test, model).collect()
    assert len(found) == len(truth)
    assert sum(r.kept == (truth[r.doc_id] == 2) for r in found) >= 0.95 * len(found)
    assert sum(round(r.expected_grade) == truth[r.doc_id] for r in found) >= 0.9 * len(found)
    kept = G.well_graded(test, model)
    assert kept.columns == test.columns
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in found if r.kept}
    assert G.grade_documents(nothing, model).count() == 0


def test_without_ratings_all_are_kept(spark, documents):
    ratings = spark.createDataFrame([], "doc_id bigint, grade int")
    model = G.train(documents, ratings)
    assert model is None
    found = G.grade_documents(documents, model)
    assert found.where("kept").count() == documents.count() == G.well_graded(documents, model).count()
