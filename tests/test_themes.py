"""Groups of similar books, checked against means worked out from the result."""

import os

import numpy as np
import pytest

from eventide.operators.vectors import CONTENT
from eventide.plans import books, themes


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_books_are_nearest_to_their_own_group(spark, data_root, size):
    folder = os.path.join(data_root, size)
    placed = {tuple(r[c] for c in CONTENT): r for r in themes.book_topic_groups_job(spark, folder).collect()}
    collection = books.vector_ingest_job(spark, folder).collect()
    assert len(placed) == len(collection) and {r.group_no for r in placed.values()} == set(range(1, 21))
    vectors = np.array([r.vector for r in collection], float)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    rows = [placed[tuple(r[c] for c in CONTENT)] for r in collection]
    own = np.array([r.group_no for r in rows]) - 1
    means = np.array([vectors[own == g].mean(axis=0) for g in range(20)])
    likeness = vectors @ (means / np.linalg.norm(means, axis=1, keepdims=True)).T
    mine = likeness[np.arange(len(own)), own]
    assert np.allclose(mine, [r.similarity for r in rows], atol=1e-6)
    assert (likeness.max(axis=1) <= mine + 1e-6).mean() >= 0.99


def test_few_vectors_and_stored_centres(spark, tmp_path):
    schema = "doc_name string, doc_descr string, doc_author string, doc_year int, vector array<float>"
    few = spark.createDataFrame([(str(i), "", "", None, v) for i, v in enumerate([[1.0, 0.0], [2.0, 0.0], [0.0, 1.0]])], schema)
    centres, means = themes.find_groups(few)
    groups = {r.doc_name: r.group_no for r in themes.place_books(few, centres, means).collect()}
    assert groups["0"] == groups["1"] != groups["2"] and set(groups.values()) == {1, 2}
    themes.store_centres(spark, means, str(tmp_path / "centres"))
    assert themes.nearest(np.array([[0.6, 0.8]]), themes.stored_centres(spark, str(tmp_path / "centres")))[0] + 1 == groups["2"]
    nothing = few.limit(0)
    assert themes.place_books(nothing, *themes.find_groups(nothing)).count() == 0
