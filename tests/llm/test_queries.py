"""Tests for the corpus queries and pipeline on stored tables, empty tables and edge-case rows."""

import base64
import hashlib
import html
import re
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from blotter.cluster import checkpoint_to_parquet
from blotter.llm import queries, queries_sql
from blotter.llm.bpe import ByteBpe
from blotter.llm.quality import ImportanceResampler
from blotter.sources.tables import read_table
from tests.llm.samples import (
    COLLIDING_COLUMNS,
    find_connected_components,
    build_tiktoken_encoder,
    generate_words,
    shingles,
    with_colliding_columns,
    words_of,
)
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    losing_shuffle_outputs,
    query_duckdb,
    to_sorted_tuples,
)

QUERIES = [
    queries.near_copy_components,
    queries.quality_selection,
    queries.document_shards,
    queries.page_texts,
    queries.archive_round_trip,
    queries.exact_copies,
    queries.source_mix,
    queries.similar_embeddings,
    queries.token_round_trip,
]


def run_pipeline_stages(spark, documents_df, data_dir):
    outputs = [documents_df]
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(checkpoint_to_parquet(stage(spark, outputs[-1], data_dir)))
    assert all(output.dtypes == documents_df.dtypes for output in outputs[:-1])
    return outputs[1:]


def read_parquet_rows(data_dir, table_name, *columns):
    return to_sorted_tuples(
        pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    )


@pytest.fixture(scope="module")
def empty_dir(small_dir, tmp_path_factory):
    target_dir = tmp_path_factory.mktemp("empty")
    for name in ("documents", "labels", "pages", "embeddings"):
        schema = pq.read_schema(f"{small_dir}/{name}.parquet")
        pq.write_table(schema.empty_table(), target_dir / f"{name}.parquet")
    return str(target_dir)


@pytest.fixture(scope="module")
def result(spark, medium_dir, empty_dir):
    """Yield a function that returns a query's result.

    The queries run concurrently because they spend most of their time waiting on small inputs.
    """
    runs = [(query, medium_dir) for query in QUERIES]
    runs += [(query, empty_dir) for query in [corpus_pipeline.run, *QUERIES]]
    with ThreadPoolExecutor(4) as pool:
        futures = {
            (query, data_dir): pool.submit(query, spark, data_dir)
            for query, data_dir in runs
        }
        yield lambda query, data_dir=medium_dir: futures[query, data_dir].result()


def test_each_stage_transforms_previous_stage_output(spark, medium_dir, result):
    outputs = run_pipeline_stages(
        spark, read_table(spark, medium_dir, "documents"), medium_dir
    )
    filtered, exact_deduped, near_deduped, mixed = (
        to_sorted_tuples(df.select("doc_id", "text")) for df in outputs[:4]
    )
    selected_df = result(queries.quality_selection).where("kept").select("doc_id")
    assert_rows_equal(selected_df, [row[:1] for row in filtered])

    rows_by_priority = sorted(filtered, key=lambda row: (len(row[1]), -row[0]))
    assert_rows_equal(
        exact_deduped,
        {"".join(words_of(row[1])): row for row in rows_by_priority}.values(),
    )

    shingles_by_id = {
        doc_id: set(map(hash, shingles(text, 5))) for doc_id, text in exact_deduped
    }
    edges = [
        (a, b)
        for a, x in shingles_by_id.items()
        for b, y in shingles_by_id.items()
        if 4 * len(y) <= 5 * len(x) <= 5 * len(y)
        and 9 * len(x & y) >= 4 * (len(x) + len(y))
    ]
    assert {doc_id for doc_id, _ in near_deduped} == set(
        find_connected_components(shingles_by_id, edges).values()
    )

    assert len(filtered) > len(exact_deduped) > len(near_deduped) and set(mixed) < set(
        near_deduped
    )
    words_before, words_after = (
        sum(len(words_of(text)) for _, text in rows) for rows in (near_deduped, mixed)
    )
    assert (
        words_after / words_before == pytest.approx(1.5, abs=0.1)
        and max(Counter(mixed).values()) == 2
    )
    encode = build_tiktoken_encoder(ByteBpe.load(queries.VOCABULARY_FILE))
    expected_tokens = [(doc_id, encode(text)) for doc_id, text in mixed]
    assert_rows_equal(outputs[4].select("doc_id", "token_ids"), expected_tokens)


def test_pipeline_handles_edge_case_rows(spark, frame, empty_dir):
    long_text = " ".join(generate_words(0, 50_000))
    rows = [
        (1, None, None),
        (2, "", None),
        (3, long_text, "s"),
        (3, long_text, "s"),
        (4, f"{long_text} x", "s"),
    ]
    rows += [(None, "no key", None), (5, "a tie", "s"), (6, "at ie", "s")]
    documents_df = with_colliding_columns(
        frame(rows, "doc_id long, text string, source string")
    )
    filtered_df, exact_deduped_df, near_deduped_df, mixed_df, tokenized_df = (
        run_pipeline_stages(spark, documents_df, empty_dir)
    )
    assert filtered_df.count() == len(rows)
    assert_rows_equal(exact_deduped_df.select("doc_id"), zip([1, 3, 4, 5, None]))
    assert_rows_equal(
        near_deduped_df, [(*rows[i], *COLLIDING_COLUMNS) for i in (0, 2, 5, 6)]
    )
    assert set(to_sorted_tuples(mixed_df)) == set(to_sorted_tuples(near_deduped_df))
    assert_rows_equal(
        tokenized_df.select("doc_id"), to_sorted_tuples(mixed_df.select("doc_id"))
    )


@pytest.mark.parametrize("query", [*QUERIES, corpus_pipeline.run])
def test_empty_input_returns_no_rows(result, empty_dir, query):
    assert result(query, empty_dir).collect() == []


def test_duplicate_detection_matches_reference_sql(result, medium_dir):
    near_duplicates_df = result(queries.near_copy_components)
    exact_duplicates_df = result(queries.exact_copies)
    assert_matches_sql(
        near_duplicates_df, queries_sql.NEAR_DUPLICATE_COMPONENTS_SQL, medium_dir
    )
    assert_matches_sql(
        exact_duplicates_df, queries_sql.EXACT_DUPLICATES_SQL, medium_dir
    )


def test_quality_selection_is_accurate_on_held_out_labels(spark, medium_dir):
    documents_df, labels_df = (
        read_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    train_labels_df = labels_df.where("doc_id % 2 = 0")
    scored_df = ImportanceResampler.fit(documents_df, train_labels_df).resample(
        documents_df
    )
    holdout_df = scored_df.join(labels_df.where("doc_id % 2 = 1"), "doc_id")
    keep_rates = holdout_df.toArrow().to_pandas().groupby("quality").kept.mean()
    assert keep_rates[1] > 0.98 and keep_rates[0] < 0.1


def test_shard_metadata_matches_texts_and_rows_move_only_to_new_shard(
    result, medium_dir
):
    shards_df = result(queries.document_shards)
    documents = read_parquet_rows(medium_dir, "documents", "doc_id", "text")
    encoded_texts = [(doc_id, text.encode()) for doc_id, text in documents]
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "key")
        for doc_id, text in encoded_texts
    ]
    assert_rows_equal(shards_df.select("doc_id", "size", "text_crc32", "law"), expected)
    assert_rows_equal(
        shards_df.where("shard <> grown_shard").select("grown_shard").distinct(), [(8,)]
    )


def test_page_texts_match_article_elements(result, medium_dir):
    def extract_article(page):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        block_words = (
            html.unescape(re.sub("<[^>]*>", "", block)).split() for block in blocks
        )
        text = "\n\n".join(map(" ".join, filter(None, block_words)))
        return text, len(text)

    pages = read_parquet_rows(medium_dir, "pages", "page_id", "url", "html")
    expected = [(page_id, url, *extract_article(page)) for page_id, url, page in pages]
    assert_rows_equal(result(queries.page_texts), expected)


def test_archive_round_trip_preserves_every_page(result, medium_dir):
    expected, first_id_by_html = [], {}
    for page_id, page in sorted(
        read_parquet_rows(medium_dir, "pages", "page_id", "html")
    ):
        digest = base64.b32encode(hashlib.sha1(page.encode()).digest()).decode()
        type_and_original_id = (
            ("revisit", first_id_by_html[page])
            if page in first_id_by_html
            else ("response", None)
        )
        first_id_by_html.setdefault(page, page_id)
        expected.append((page_id, len(page.encode()), digest, *type_and_original_id))
    assert_rows_equal(result(queries.archive_round_trip), expected)


def test_source_mix_allocates_budget_by_weight_up_to_max_repeats(result, medium_dir):
    mix_pdf = result(queries.source_mix).toArrow().to_pandas().set_index("doc_id")
    texts = query_duckdb(medium_dir, "FROM documents").set_index("doc_id").text
    assert dict(mix_pdf["size"]) == dict(texts.map(words_of).map(len))
    sources_pdf = mix_pdf.groupby("source").agg(
        {"size": "sum", "taken": "sum", "target": "first"}
    )
    weights = [(3, 1, 2)[i % 3] for i in range(len(sources_pdf))]
    budget_per_weight = max(sources_pdf.target / weights)
    expected_targets = [
        min(2 * size, budget_per_weight * weight)
        for size, weight in zip(sources_pdf["size"], weights)
    ]
    assert list(sources_pdf.target) == pytest.approx(expected_targets)
    assert sum(expected_targets) == pytest.approx(1.5 * mix_pdf["size"].sum())
    assert (mix_pdf.taken <= 2 * mix_pdf["size"]).all()
    max_stddev = (mix_pdf["size"] ** 2 / 4).groupby(mix_pdf.source).sum() ** 0.5
    assert ((sources_pdf.taken - sources_pdf.target).abs() <= 3.5 * max_stddev).all()


def test_embedding_neighbour_counts_match_brute_force(result, medium_dir):
    join_condition = (
        "list_cosine_similarity(a.embedding::DOUBLE[], b.embedding::DOUBLE[]) >= 0.9"
    )
    self_join_sql = f"embeddings a JOIN embeddings b ON {join_condition}"
    count_sql = f"SELECT a.vec_id, count(*) - 1 AS n_links FROM {self_join_sql}"
    neighbour_counts_df = result(queries.similar_embeddings).select("vec_id", "n_links")
    assert_matches_sql(neighbour_counts_df, f"{count_sql} GROUP BY ALL", medium_dir)


def test_token_digests_match_tiktoken(result, medium_dir):
    encode = build_tiktoken_encoder(ByteBpe.load(queries.VOCABULARY_FILE))
    expected = []
    for doc_id, text in read_parquet_rows(medium_dir, "documents", "doc_id", "text"):
        hash_inputs = (" ".join(map(str, encode(text))), text)
        digests = [hashlib.sha256(part.encode()).hexdigest() for part in hash_inputs]
        expected.append((doc_id, len(encode(text)), *digests))
    assert_rows_equal(result(queries.token_round_trip), expected)


@pytest.mark.parametrize("query", [queries.exact_copies, queries.archive_round_trip])
def test_results_are_unchanged_after_shuffle_output_loss(
    spark, result, medium_dir, many_ranges, query
):
    baseline_rows = to_sorted_tuples(result(query))
    with losing_shuffle_outputs(spark):
        assert_rows_equal(query(spark, medium_dir), baseline_rows)
