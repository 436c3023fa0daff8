"""Every query that has a SQL statement of what it returns is compared with DuckDB
running that SQL over the same Parquet tables: the small tables and the odd ones
(nulls, repeated rows, repeated keys)."""

import os

import pytest

from buzzline.plans import (discussions, evaluate, factors, forecasts, ingest, languages, pipeline, posts, profile,
                            text, topics)
from tests.conftest import data_root
from tests.oracle import assert_same

PAIRS = [
    (discussions.discussion_features, discussions.DISCUSSION_FEATURES_SQL),
    (forecasts.input_drift, forecasts.INPUT_DRIFT_SQL),
    (posts.flatten_dump, posts.FLATTEN_DUMP_SQL),
    (posts.clean_flat_posts, posts.CLEAN_FLAT_POSTS_SQL),
    (posts.normalize_links, posts.NORMALIZE_LINKS_SQL),
    (posts.index_categories, posts.INDEX_CATEGORIES_SQL),
    (posts.encode_flags, posts.ENCODE_FLAGS_SQL),
    (posts.upvote_bins, posts.UPVOTE_BINS_SQL),
    (posts.dedupe_clean_rows, posts.DEDUPE_CLEAN_ROWS_SQL),
    (posts.index_label, posts.INDEX_LABEL_SQL),
    (posts.counter_features, posts.COUNTER_ROWS_SQL),
    (posts.vector_text, posts.VECTOR_TEXT_SQL),
    (posts.detect_categorical_features, posts.DETECT_CATEGORICAL_FEATURES_SQL),
    (posts.engagement_by_upvote_bin, posts.ENGAGEMENT_BY_UPVOTE_BIN_SQL),
    (posts.posts_only, posts.POSTS_ONLY_SQL),
    (posts.preview_rows, posts.PREVIEW_ROWS_SQL),
    (pipeline.prepare_posts, pipeline.PREPARE_POSTS_SQL),
    (pipeline.training_table, pipeline.TRAINING_TABLE_SQL),
    (pipeline.upvote_histogram_before_after, pipeline.UPVOTE_HISTOGRAM_BEFORE_AFTER_SQL),
    (profile.upvote_histogram, profile.UPVOTE_HISTOGRAM_SQL),
    (profile.histogram_shares, profile.HISTOGRAM_SHARES_SQL),
    (profile.class_balance, profile.CLASS_BALANCE_SQL),
    (profile.undersample_posts, profile.UNDERSAMPLE_POSTS_SQL),
    (profile.sample_posts, profile.SAMPLE_POSTS_SQL),
    (profile.split_posts, profile.SPLIT_POSTS_SQL),
    (profile.row_index, profile.ROW_INDEX_SQL),
    (text.top_words, text.TOP_WORDS_SQL),
    (text.word_counts, text.WORD_COUNTS_SQL),
    (text.tokenize_bodies, text.TOKENIZE_BODIES_SQL),
    (text.hashing_term_buckets, text.HASHING_TERM_BUCKETS_SQL),
    (text.idf_weights, text.IDF_WEIGHTS_SQL),
    (text.body_significance, text.BODY_SIGNIFICANCE_SQL),
    (text.word_rarity_tfidf, text.WORD_RARITY_TFIDF_SQL),
    (text.hashtag_significance, text.HASHTAG_SIGNIFICANCE_SQL),
    (text.sentiment_scores, text.SENTIMENT_SCORES_SQL),
    (text.sentiment_by_bin, text.SENTIMENT_BY_BIN_SQL),
    (evaluate.accuracy_by_run, evaluate.ACCURACY_BY_RUN_SQL),
    (evaluate.confusion_matrix, evaluate.CONFUSION_MATRIX_SQL),
    (evaluate.class_metrics, evaluate.CLASS_METRICS_SQL),
    (evaluate.regression_metrics, evaluate.REGRESSION_METRICS_SQL),
    (evaluate.explained_variance_score, evaluate.EXPLAINED_VARIANCE_SCORE_SQL),
    (evaluate.weighted_metrics, evaluate.WEIGHTED_METRICS_SQL),
    (evaluate.forest_metrics_report, evaluate.FOREST_METRICS_REPORT_SQL),
    (evaluate.distinct_values, evaluate.DISTINCT_VALUES_SQL),
    (evaluate.linear_metrics_report, evaluate.LINEAR_METRICS_REPORT_SQL),
    (evaluate.local_metrics_report, evaluate.LOCAL_METRICS_REPORT_SQL),
    (evaluate.model_comparison, evaluate.MODEL_COMPARISON_SQL),
    (evaluate.fit_points, evaluate.FIT_POINTS_SQL),
    (evaluate.prediction_comparison, evaluate.PREDICTION_COMPARISON_SQL),
    (ingest.ingest_dump_lines, ingest.INGEST_DUMP_LINES_SQL),
    (ingest.union_dump_shards, ingest.UNION_DUMP_SHARDS_SQL),
    (ingest.merge_rescraped_posts, ingest.MERGE_RESCRAPED_POSTS_SQL),
    (ingest.export_posts_csv, ingest.EXPORT_POSTS_CSV_SQL),
    (ingest.export_predictions_csv, ingest.EXPORT_PREDICTIONS_CSV_SQL),
    (factors.popular_post_words, factors.POPULAR_POST_WORDS_SQL),
    (factors.author_history_features, factors.AUTHOR_HISTORY_SQL),
    (languages.regional_record_languages, languages.REGIONAL_RECORD_LANGUAGES_SQL),
    (languages.english_regional_records, languages.ENGLISH_REGIONAL_RECORDS_SQL),
    (languages.language_engagement, languages.LANGUAGE_ENGAGEMENT_SQL),
    (topics.top_hashtags, topics.TOP_HASHTAGS_SQL),
    (topics.hashtag_engagement, topics.HASHTAG_ENGAGEMENT_SQL),
    (topics.domain_engagement, topics.DOMAIN_ENGAGEMENT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", PAIRS, ids=[q.__name__ for q, _ in PAIRS])
def test_query_matches_sql(spark, query, sql, folder):
    path = os.path.join(data_root(), folder)
    assert_same(query(spark, path), path, sql)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_quarantined_lines_are_the_invalid_ones(spark, folder):
    """The reason text is free, so only the set of quarantined line ids is compared."""
    path = os.path.join(data_root(), folder)
    bad = ingest.quarantine_dump_lines(spark, path).select("line_id")
    assert_same(bad, path, ingest.QUARANTINE_LINE_IDS_SQL)
