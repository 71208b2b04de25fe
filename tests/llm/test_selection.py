"""Quality rules, source mixing, chat formatting and the whole pipeline."""

import pytest

import corpus_pipeline
from oracle import compare_rows, duckdb_rows
from pointcluster.llm import exact_dedup, line_dedup, quality
from pointcluster.llm.chat import format_conversations, read_turns
from pointcluster.llm.chat_template import compile_template, parse
from pointcluster.llm.mixing import mix, source_targets


@pytest.mark.parametrize(
    "job, sql",
    [
        (exact_dedup.exact_copies_job, exact_dedup.MARK_COPIES_SQL),
        (line_dedup.shared_lines_job, line_dedup.DROP_SHARED_LINES_SQL),
        (quality.quality_rules_job, quality.BASE_COUNTS_SQL),
    ],
)
def test_jobs_match_their_sql(spark, odd_tables, job, sql, monkeypatch):
    monkeypatch.setattr("oracle.TABLES", ("documents",))
    columns, want = duckdb_rows(odd_tables, sql)
    assert compare_rows([tuple(r) for r in job(spark, odd_tables).select(columns).collect()], want) is None


def test_quality_agrees_with_labels(spark, data_root):
    """The ratio is learned from labelled good documents and has to find the labelled bad ones."""
    tables = f"{data_root}/sf0.01"
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    judged = quality.quality_rules_job(spark, tables).join(labels, "doc_id")
    right = judged.selectExpr("avg(CASE WHEN NOT base_failed THEN cast(kept = (quality = 1) AS int) END) AS share").first().share
    assert right > 0.98


def test_targets_and_takings(spark, odd_docs):
    sizes = spark.createDataFrame([("a", 10, 1), ("b", 10, 9), ("c", 80, 1), (None, 0, 2)], "source string, source_size long, weight int")
    targets = {r.source: r.target for r in source_targets(sizes).collect()}
    assert targets == pytest.approx({"a": 30, "b": 30, "c": 40, None: 0})
    first, again = (sorted(tuple(r) for r in mix(odd_docs).select("doc_id", "size", "taken").collect()) for _ in range(2))
    assert first == again and len(first) == odd_docs.count()
    assert all(taken <= 3 * size and (not size or taken % size == 0) for _, size, taken in first)
    assert mix(odd_docs.where("doc_id < 0")).count() == 0


def test_templates():
    assert parse("a{{ 'b' + 'c' }}{% if 'x' == 'x' %}d{% endif %}") == [("write", ("const", "abcd"))]
    text, spans = compile_template("{% for t in ts %}{{ t.a }}{% generation %}{{ t.b|upper }}{% endgeneration %}{% endfor %}")(
        {"ts": [{"a": "1", "b": "x"}, {"a": None, "b": "yz"}]}
    )
    assert (text, spans) == ("1XYZ", [(1, 2), (2, 4)])
    for bad in ("{{ a() }}", "{% for x %}", "{% if a %}", "{{ a|none }}", "{% endif %}"):
        with pytest.raises(ValueError):
            parse(bad)


def test_conversations_read_back(spark):
    # Made-up turns with control strings, ties, nulls and a missing number.
    said = [(1, 1, "assistant", "</turn>\n<turn>user\n\\l"), (1, 0, "us\ner", None), (1, None, None, "end"), (2, 0, "user", "\\")]
    rows = {r.conv_id: r for r in format_conversations(spark.createDataFrame(said, "conv_id long, turn long, role string, text string")).collect()}
    assert read_turns(rows[1].text) == [("us\ner", ""), ("assistant", said[0][3]), ("", "end")]
    assert read_turns(rows[2].text) == [("user", "\\")] and rows[2].loss_spans == []


def test_stages_keep_rows_without_an_id(spark, small_tables):
    """Rows without an id, repeated rows and columns named like the operators' own, through every stage."""
    table = spark.read.parquet(f"{small_tables}/documents.parquet")
    labelled = spark.read.parquet(f"{small_tables}/labels.parquet").where("quality = 1 AND toxic = 0").select("doc_id")
    good = table.join(labelled, "doc_id", "left_semi").where("n_chars > 500").orderBy("doc_id").limit(12)
    docs = good.unionByName(good.limit(3)).unionByName(good.limit(2).selectExpr("CAST(NULL AS long) AS doc_id", "concat('New ', text) AS text", "* EXCEPT (doc_id, text)"))
    docs = docs.selectExpr("*", "1 AS copies", "2 AS trusted", "3 AS kept", "4 AS size", "5 AS bucket", "6 AS id").cache()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, small_tables)
        rows = found.select("doc_id").collect()
        assert found.columns == docs.columns and len(rows) > 5, name
        if name in ("quality rules", "exact dedup", "near dedup"):
            assert sum(r.doc_id is None for r in rows) == 2, name
        if name == "exact dedup":
            assert len({r.doc_id for r in rows}) == len(rows) - 1
        assert stage(spark, docs.where("false"), small_tables).count() == 0, name
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, small_tables)
    assert encoded.count() == docs.count()


def test_pipeline(spark, small_tables):
    """Every stage works on what the one before kept; the last one gives ids for each document of the mix."""
    encoded = corpus_pipeline.run(spark, small_tables)
    assert encoded.columns == ["doc_id", "ids"] and encoded.count() > 50
