"""Test held-out accuracy and invariants of the word vectors and the classifier."""

import math
import re
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import to_multiset, index_by_key, record, make_df
from vitrine.ml.classifier import PREDICTED, Settings, TextClassifier
from vitrine.ml.tuning import cross_validate
from vitrine.ml.word_vectors import SkipGram, embed, fit_word_vectors
from vitrine.plans import classification
from vitrine.plans.labelling import objects, tokenize
from vitrine.plans.records import filter_valid_records
from vitrine.plans.schedules import schedule_per_object
from vitrine.queries import AS_OF
from vitrine.queries import classification as queries
from vitrine.schema import CLASS, KEY, TYPE_TEXT
from vitrine.sources.tables import read_records_and_dictionary, read_table


@pytest.fixture(scope="module")
def collection(spark, medium_dir):
    return read_records_and_dictionary(spark, medium_dir)


@pytest.fixture(scope="module")
def labelled(collection):
    return classification.labelled_objects(*collection)


@pytest.fixture(scope="module")
def labels(labelled):
    labels_by_key = defaultdict(set)
    for row in labelled.collect():
        labels_by_key[row[KEY]].add(row[CLASS])
    return dict(labels_by_key)


@pytest.fixture(scope="module")
def classifier(labelled):
    return classification.train(labelled)


def unit(vector):
    return np.array(vector) / np.linalg.norm(vector)


def test_split_is_by_object_balanced_and_independent_of_row_order(
    collection, labelled, labels
):
    splits = index_by_key(labelled.select(KEY, "side").distinct())
    for name in [None, *set.union(*labels.values())]:
        assignments = [
            splits[key].side for key in labels if name is None or name in labels[key]
        ]
        assert abs(
            assignments.count("train") - 0.3 * len(assignments)
        ) <= 2 * math.sqrt(len(assignments))

    records, dictionary = collection
    assert to_multiset(
        classification.labelled_objects(records.repartition(5), dictionary)
    ) == to_multiset(labelled)


def test_classifier_is_accurate_on_held_out_objects(classifier, labelled):
    scored = classification.predict(classifier, labelled)
    cells = (
        classification.compute_confusion_matrix(scored)
        .filter("side = 'test'")
        .collect()
    )

    total = sum(cell.pairs for cell in cells)
    correct = sum(
        cell.pairs for cell in cells if cell.actual_class == cell.predicted_class
    )
    assert total == labelled.filter("side = 'test'").count()
    assert {cell.accuracy for cell in cells} == {correct / total}
    assert correct / total > 0.75


def test_class_metrics_distinguish_false_negatives_from_false_positives(spark):
    pairs = [("Clay", "Clay")] * 3 + [
        ("Clay", "Wood"),
        ("Glass", "Clay"),
        ("Glass", "Clay"),
    ]
    metrics_df = classification.compute_class_metrics(
        spark.createDataFrame(pairs, [CLASS, "predicted_class"])
    )
    assert to_multiset(metrics_df) == to_multiset(
        [
            ("Clay", 4, 5, 3, 0.6, 0.75, 2 / 3),
            ("Glass", 2, 0, 0, None, 0.0, 0.0),
            ("Wood", 0, 1, 0, 0.0, None, 0.0),
        ]
    )


def test_single_fit_gets_full_iteration_budget(classifier):
    network = classifier.model.stages[-2]
    assert network.getMaxIter() == Settings().max_iterations
    assert network.summary().totalIterations > 64


@pytest.mark.parametrize("size", [10, 300_000])
def test_word2vec_hyperparameters_are_independent_of_corpus_size(spark, size):
    texts = spark.range(size).selectExpr("concat('pot lid', id % 7) AS text")
    word2vec = fit_word_vectors(
        texts, 2, skip_gram=SkipGram(epochs=3, partitions=4)
    ).stages[-1]
    assert (word2vec.getMaxIter(), word2vec.getNumPartitions()) == (3, 4)
    assert word2vec.getVectors().count() == 8 and word2vec.getVectorSize() == 2


def collect_word_vectors(model):
    return {
        word: vector.tolist()
        for word, vector in model.stages[-1].getVectors().collect()
    }


def test_count_based_vectors_depend_on_seed_not_partitioning(spark):
    texts = spark.range(5000).selectExpr(
        "concat('pot lid', id % 7, ' rim', id % 91) AS text"
    )
    baseline, repartitioned, reseeded = (
        collect_word_vectors(
            fit_word_vectors(texts.repartition(partitions), width=8, seed=seed)
        )
        for partitions, seed in [(1, 0), (13, 0), (13, 1)]
    )
    assert baseline == repartitioned != reseeded and len(baseline) == 99


def test_count_based_vectors_preserve_cosine_similarity_of_ppmi_rows(spark):
    sentences = [
        [f"w{(n + step * step) % 40}" for step in range(n % 9)] for n in range(200)
    ]
    sentences += [["always", "together"]] * 3
    vocab = sorted({word for sentence in sentences for word in sentence})
    counts = np.zeros((len(vocab), len(vocab)))
    for sentence in sentences:
        for position, word in enumerate(sentence):
            for neighbour in sentence[max(position - 5, 0) : position + 6]:
                counts[vocab.index(word), vocab.index(neighbour)] += 1
    lift = counts * counts.sum() / np.outer(counts.sum(axis=0), counts.sum(axis=0))
    rows = np.hstack(
        (np.log(np.maximum(lift, 1)) * np.log1p(counts), np.eye(len(vocab)))
    )

    texts = spark.createDataFrame(
        [(" ".join(sentence),) for sentence in sentences], ["text"]
    )
    vectors = collect_word_vectors(fit_word_vectors(texts, width=400))
    actual = np.array([vectors[word] for word in vocab])
    expected = np.array([*map(unit, rows)])
    assert np.abs(actual @ actual.T - expected @ expected.T).mean() < 1 / math.sqrt(400)
    assert vectors["always"] != vectors["together"]


def test_cross_validation_does_not_leak_validation_vocabulary(spark, monkeypatch):
    rows = [
        (f"word{n}", [name], n % 2)
        for n, name in enumerate(["Clay", "Clay", "Wood", "Wood"])
    ]
    examples = spark.createDataFrame(rows * 5, ["text", "class_names", "fold"])
    vocabularies = []

    def fit_and_record_vocabulary(*args):
        model = fit_word_vectors(*args)
        vocabularies.append(
            sorted(row.word for row in model.stages[-1].getVectors().collect())
        )
        return model

    monkeypatch.setattr(
        "vitrine.ml.classifier.fit_word_vectors", fit_and_record_vocabulary
    )
    accuracy, best, _ = cross_validate(
        examples, ["Clay", "Wood"], [Settings(4, (3,), 10)], 2
    )
    assert accuracy[best] == 0.5
    assert sorted(vocabularies[:2]) == [["word0", "word2"], ["word1", "word3"]]


def test_classifier_has_documented_layer_sizes_and_class_order(classifier, labelled):
    class_index = (
        classification.index_classes(labelled).orderBy("label_index").collect()
    )
    assert classifier.classes == [row[CLASS] for row in class_index]
    assert classifier.model.stages[-2].getLayers() == [100, 6, 5, len(class_index)]


def test_training_is_independent_of_test_rows_and_row_order(classifier, labelled):
    masked_text = F.when(F.col("side") == "train", F.col(TYPE_TEXT)).otherwise("hidden")
    retrained = classification.train(
        labelled.withColumn(TYPE_TEXT, masked_text).repartition(3)
    )
    weights, retrained_weights = (
        model.model.stages[-2].weights.toArray() for model in (classifier, retrained)
    )
    np.testing.assert_allclose(weights, retrained_weights, atol=1e-3)


def test_saved_model_predictions_match_fitted_model(
    spark, medium_dir, collection, labels
):
    scored = index_by_key(queries.score_with_saved_model(spark, medium_dir))

    assert set(scored) == set(index_by_key(objects(collection[0])))
    assert {key for key, row in scored.items() if row.labelled} == set(labels)
    assert all(row.fitted_class == row.predicted_class for row in scored.values())
    assert all(0 < row.probability <= 1 for row in scored.values())


def test_save_overwrites_only_model_directories(classifier, tmp_path, folder):
    classifier.save(folder)
    TextClassifier.fit(None, []).save(folder)
    assert TextClassifier.load(folder).classes == []
    with pytest.raises(FileExistsError):
        classifier.save(str(tmp_path))


def test_unlabelled_objects_get_three_ranked_suggestions(
    collection, classifier, labels
):
    suggestions_by_key = defaultdict(list)
    suggestions = classification.suggest_classes(*collection, classifier)
    for row in suggestions.orderBy("position").collect():
        suggestions_by_key[row[KEY]].append(row)
    predictions = index_by_key(
        classification.predict(classifier, objects(collection[0]))
    )

    assert set(suggestions_by_key) == set(predictions) - set(labels)
    for key, rows in suggestions_by_key.items():
        _, positions, classes, probabilities = zip(*rows)
        assert positions == (1, 2, 3) and len(set(classes)) == 3
        assert classes[0] == predictions[key].predicted_class
        assert (
            list(probabilities)
            == sorted(predictions[key].probabilities, reverse=True)[:3]
        )


def test_records_without_type_text_are_classified_by_description(
    spark, medium_dir, collection, labels
):
    classified = index_by_key(queries.classify_untyped_records(spark, medium_dir))
    records = index_by_key(filter_valid_records(collection[0]))

    assert {key: row.untyped for key, row in classified.items()} == {
        key: not row[TYPE_TEXT] for key, row in records.items()
    }
    assert {key for key, row in classified.items() if row.side != "unlabelled"} == set(
        labels
    )
    assert all(row.predicted_class for row in classified.values())
    held_out = [row for row in classified.values() if row.side == "test"]
    assert np.mean([row.predicted_class in labels[row[KEY]] for row in held_out]) > 0.75


def test_label_disagreements_are_predictions_matching_no_label(
    classifier, labelled, labels
):
    predicted = dict(
        classification.predict(classifier, labelled)[[KEY, PREDICTED]].collect()
    )
    expected = [
        (key, name, sorted(labels[key]))
        for key, name in predicted.items()
        if name not in labels[key]
    ]
    disagreements_df = classification.find_label_disagreements(labelled, classifier)
    assert expected and to_multiset(
        disagreements_df.select(KEY, PREDICTED, "labels")
    ) == to_multiset(expected)


def test_schedule_falls_back_to_model_only_without_dictionary_match(collection, labels):
    schedule = index_by_key(
        classification.schedule_every_record(*collection, AS_OF.date())
    )
    dictionary_schedule = index_by_key(
        schedule_per_object(*collection, AS_OF.date()).dropna(subset=CLASS)
    )
    dates_by_class = {row[CLASS]: row[-2:] for row in dictionary_schedule.values()}

    assert (
        set(schedule)
        == set(index_by_key(filter_valid_records(collection[0])))
        > set(labels)
    )
    assert {
        key for key, row in schedule.items() if row.classified_by == "dictionary"
    } == set(labels)
    assert all(
        schedule[key][CLASS] == row[CLASS] for key, row in dictionary_schedule.items()
    )
    assert all(row[-2:] == dates_by_class[row[CLASS]] for row in schedule.values())


def test_schedule_has_one_row_per_dictionary_entry_of_predicted_class(
    spark, awkward_dir, folder
):
    records, dictionary = read_records_and_dictionary(spark, awkward_dir)
    schedule = classification.classify_and_schedule(
        records, dictionary, AS_OF.date(), folder
    )
    predictions = index_by_key(
        schedule.select(KEY, TYPE_TEXT, "predicted_class").distinct()
    )

    def get_due_date(interval):
        is_valid = re.fullmatch(" *[+-]?[0-9]{1,5} *", str(interval))
        return AS_OF.date() + timedelta(int(interval)) if is_valid else None

    expected = [
        (
            *row,
            entry.entry_id,
            entry[CLASS],
            get_due_date(entry[3]),
            get_due_date(entry[4]),
        )
        for entry in dictionary.dropna(subset=CLASS).collect()
        for row in predictions.values()
        if entry[CLASS] in row.predicted_class
    ]
    assert set(predictions) == set(index_by_key(objects(records)))
    assert to_multiset(schedule) == to_multiset(expected)
    written_df = spark.read.csv(folder, header=True, multiLine=True, escape='"')
    assert written_df.columns[:4] == [
        "id",
        KEY,
        TYPE_TEXT,
        CLASS,
    ] and written_df.count() == len(expected)


@pytest.mark.parametrize(
    "count, text", [(1, "pots"), (20, "(?)")], ids=["no rows", "no words"]
)
def test_predicts_class_when_training_split_has_no_rows_or_tokens(spark, count, text):
    records = [
        record(f"2001-{number}", object_work_type=text) for number in range(count)
    ]
    labelled = classification.labelled_objects(
        make_df(spark, "catalogue_records", records),
        make_df(spark, "object_types", [(1, text, "Clay")]),
    )
    if count == 1:
        labelled = labelled.withColumn("side", F.lit("test"))
    scored = classification.predict(classification.train(labelled), labelled)
    assert [row.predicted_class for row in scored.collect()] == ["Clay"] * count


def test_tuning_saves_candidate_with_best_validation_accuracy(labelled, folder):
    candidates = [Settings(2, (1,), 2), Settings(24, (16,), 40)]
    weak, strong = (
        classification.tune_classifier(labelled, folder, candidates)
        .orderBy("vector_width")
        .collect()
    )

    assert (weak.chosen, weak.test_accuracy, strong.chosen) == (False, None, True)
    assert (
        weak.validation_accuracy
        < 0.5
        < min(strong.validation_accuracy, strong.test_accuracy)
    )
    assert TextClassifier.load(folder).model.stages[-2].getLayers()[:2] == [24, 16]


def test_tuning_labels_each_object_only_once(spark, folder):
    call_count = spark.sparkContext.accumulator(0)

    @F.udf
    def label(text):
        call_count.add(1)
        return text.title()

    texts = spark.range(40).selectExpr(
        f"'2001-' || id AS {KEY}", f"IF(id % 2 = 0, 'clay', 'wood') AS {TYPE_TEXT}"
    )
    labelled = texts.withColumns(
        {CLASS: label(TYPE_TEXT), "side": classification.side()}
    )
    classification.tune_classifier(labelled, folder, [Settings(2, (2,), 2)], folds=2)
    assert call_count.value == 40


def test_cross_validation_reports_accuracy_per_candidate(spark):
    classes = ["Clay", "Silk", "Tin", "Wood"]
    rows = [(name, [name], fold) for name in classes for fold in (0, 1)]
    examples = spark.createDataFrame(rows, ["text", "class_names", "fold"])
    weak = Settings(8, (1,), 1)
    strong = Settings(8, (8,), 30)
    accuracy, best, _ = cross_validate(examples, classes, [weak, strong], 2)
    assert best == strong and accuracy[weak] < accuracy[strong] == 1


def test_cooccurring_words_have_similar_vectors(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    texts = [
        row[2]
        for row in tokenize(read_table(spark, data_dir, "catalogue_records")).collect()
    ]
    counts = Counter(token for text in texts for token in text)
    vectors = index_by_key(queries.learn_word_vectors(spark, data_dir), "token")
    assert {token: row.occurrences for token, row in vectors.items()} == counts

    top_tokens = sorted(token for token, _ in counts.most_common(100))
    cooccurrences = Counter(
        pair for text in texts for pair in combinations(sorted(set(text)), 2)
    )
    pairs = list(combinations(top_tokens, 2))
    cosines = [
        unit(vectors[a].word_vector) @ unit(vectors[b].word_vector) for a, b in pairs
    ]
    weighted_mean = np.average(cosines, weights=[cooccurrences[pair] for pair in pairs])
    assert weighted_mean > np.mean(cosines) + 0.1


def test_features_are_mean_of_token_vectors(spark, awkward_dir):
    tokens = index_by_key(tokenize(read_table(spark, awkward_dir, "catalogue_records")))
    vocab = index_by_key(queries.learn_word_vectors(spark, awkward_dir), "token")
    embeddings = index_by_key(queries.embed_object_types(spark, awkward_dir))

    assert set(embeddings) == set(tokens)
    for key, row in embeddings.items():
        vectors = [vocab[token].word_vector for token in tokens[key].kept_tokens]
        assert row.token_count == len(vectors)
        np.testing.assert_allclose(
            row.features, np.mean(vectors or [[0] * 100], 0), atol=1e-6
        )


def test_token_vectors_are_distinct_and_oversized_vocabulary_is_rejected(spark):
    texts = spark.range(61).selectExpr("concat('word', id) AS text")
    model = fit_word_vectors(texts.limit(60), width=8, max_vocabulary=60)
    vectors = [
        tuple(row.v) for row in embed(model, texts, F.col("text"), "v").collect()
    ]

    assert len(set(vectors)) == 61 and sum(map(any, vectors)) == 60
    with pytest.raises(ValueError, match="61 distinct tokens"):
        fit_word_vectors(texts, max_vocabulary=60)
