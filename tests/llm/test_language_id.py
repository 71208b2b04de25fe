"""Language identification: accuracy on held-out documents, codewords, and odd rows."""

from itertools import combinations

import numpy as np
import pytest

from pointcluster.llm import language_id
from pointcluster.llm.language_id import codewords, gram_counts, identify_languages, learn_languages

# Made-up sentences, a few words for each language.
SAID = {
    "de": "der hund und die katze schlafen nicht auf dem tisch",
    "en": "the dog and the cat do not sleep on the table",
    "es": "el perro y el gato no duermen encima de la mesa",
    "fr": "le chien et le chat ne dorment pas sur la table",
    "it": "il cane e il gatto non dormono sopra il tavolo",
    "ru": "собака и кошка не спят на столе",
}


def test_held_out_documents(spark, data_root):
    tables = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang")
    found = language_id.language_id_job(spark, tables).join(docs, "doc_id").where("held_out AND lang IS NOT NULL")
    row = found.selectExpr("avg(cast(lang_pred = lang AS int)) AS right", "avg(cast(ambiguous AS int)) AS unclear", "count(*) AS n").first()
    assert row.right > 0.99 and row.unclear < 0.05 and row.n > 200


@pytest.mark.parametrize("n, apart", [(2, 1), (3, 2), (4, 4), (5, 4), (8, 4), (9, 8), (100, 64)])
def test_codewords_differ(n, apart):
    codes = codewords(n)
    assert min((a != b).sum() for a, b in combinations(codes, 2)) == apart
    assert not (codes == codes[0]).all(axis=0).any()


def test_wrong_bits_are_corrected(spark):
    docs = spark.createDataFrame(list(SAID.items()), "lang string, text string")
    model = learn_languages(docs)
    counts = gram_counts(list(SAID.values()), range(len(SAID)), len(SAID))
    assert [model.languages[i] for i in model.judge(counts)[0]] == list(SAID)
    for bit in range(model.codes.shape[1]):
        weights = model.weights.copy()
        weights[:, bit] *= -1
        wrong = language_id.LanguageModel(model.languages, model.codes, weights)
        assert [model.languages[i] for i in wrong.judge(counts)[0]] == list(SAID)


def test_odd_rows(spark, odd_docs):
    rows = [("en", None), (None, "the"), ("xx", "123 !"), *SAID.items()]
    model = learn_languages(spark.createDataFrame(rows, "lang string, text string").selectExpr("*", "1 AS n", "2 AS bucket"))
    assert model.languages == sorted(SAID)
    asked = [(1, "THE DOG"), (1, "THE DOG"), (None, "der Hund und"), (2, None), (3, ""), (4, "12 — !"), (5, "кошка " * 300_000)]
    docs = spark.createDataFrame(asked, "doc_id long, text string").selectExpr("*", "'x' AS lang_pred", "0 AS score")
    got = [(r.doc_id, r.lang_pred) for r in identify_languages(docs, model).collect()]
    assert sorted(got, key=repr) == sorted([(1, "en"), (1, "en"), (None, "de"), (2, "und"), (3, "und"), (4, "und"), (5, "ru")], key=repr)
    assert all(0 <= r.score <= 1 for r in identify_languages(odd_docs, model).collect())
    assert identify_languages(docs.where("false"), model).count() == 0
    nothing = learn_languages(spark.createDataFrame([], "lang string, text string"))
    assert {(r.lang_pred, r.score) for r in identify_languages(docs, nothing).collect()} == {("und", 0.0)}


def test_texts_are_counted_apart():
    together = gram_counts(["ab c", "", "ça\n1", "ab c"], [0, 1, 2, 3], 4)
    assert np.array_equal(together[0], gram_counts(["ab c"], [0], 1)[0]) and np.array_equal(together[0], together[3])
    assert together.sum(axis=1).tolist() == [3 + 5 + 3, 0, 2 + 3 + 2, 11]
